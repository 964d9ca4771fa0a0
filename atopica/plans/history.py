"""Scored-history jobs: label canonicalisation, recent records, per-segment daily means,
transitions, coverage, severity, risk rules, per-user snapshots, profile scoring, response
shaping, guide lookup, long form, and agreement between panel and scored segments.

``as_of`` is a naive UTC instant; when omitted it is the latest ``created_at`` in the history,
computed as a one-row aggregate and joined in, so no value passes through the driver.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atopica.functions.labels import (
    SEGMENTS,
    canonical_segment,
    is_legacy_label,
    normalized_label,
    segment_ordinal,
)
from atopica.functions.scores import (
    SCORE_COLUMNS,
    SYMPTOMS,
    risk_rules,
    score_share,
    severity,
    severity_band,
    total_score,
    worst_level,
)
from atopica.operators.profiles import SEGMENT_PROFILES, profile_frame, profile_probabilities
from atopica.operators.ranking import latest_per_group, top_k_per_group
from atopica.plans.common import output_dir, store
from atopica.sources.tables import read_table

HISTORY_COLUMNS = (
    "id",
    "user_id",
    "cluster_label",
    *SCORE_COLUMNS,
    "pm10",
    "pm25",
    "humidity",
    "temperature",
)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_history")


def with_as_of(df: DataFrame, as_of: dt.datetime | str | None, ts_col: str = "created_at") -> DataFrame:
    """Add ``__as_of``: the given instant, or the latest ``ts_col`` of ``df``."""
    if as_of is not None:
        return df.withColumn("__as_of", F.lit(as_of).cast("timestamp_ntz"))
    latest = df.agg(F.max(ts_col).alias("__as_of"))
    return df.crossJoin(F.broadcast(latest))


def _days_before(days: int) -> Column:
    return F.col("__as_of") - F.make_dt_interval(F.lit(days))


def with_segment(df: DataFrame) -> DataFrame:
    return df.withColumn("segment", canonical_segment("cluster_label"))


def canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's label mapped to a segment code, its ordinal, and whether it was legacy."""
    h = with_segment(_history(spark, data_dir))
    return h.select(
        "id",
        "cluster_label",
        "segment",
        segment_ordinal("segment").cast("int").alias("ordinal"),
        is_legacy_label("cluster_label").alias("legacy"),
    )


def recent_history(
    spark: SparkSession, data_dir: str, as_of=None, days: int = 7, user_id: str | None = None
) -> DataFrame:
    """Records with created_at >= as_of - days (no upper bound), oldest first."""
    h = _history(spark, data_dir)
    if user_id is not None:
        h = h.where(F.col("user_id") == user_id)
    h = with_as_of(h, as_of).where(F.col("created_at") >= _days_before(days))
    return h.select(*HISTORY_COLUMNS, F.col("created_at").alias("timestamp")).orderBy("timestamp", "id")


def daily_segment_means(history: DataFrame) -> DataFrame:
    """Per (segment, UTC day): records and mean of each score; the segment must be known."""
    known = with_segment(history).where(F.col("segment").isNotNull())
    return known.groupBy("segment", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in SCORE_COLUMNS]
    )


def segment_daily_means(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Daily mean scores of each segment (legacy aliases included) over the last ``days`` days."""
    h = with_as_of(_history(spark, data_dir), as_of).where(F.col("created_at") >= _days_before(days))
    return daily_segment_means(h)


def segment_daily_means_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean scores of each segment (legacy aliases included) over the whole history."""
    return daily_segment_means(_history(spark, data_dir))


def transitions(history: DataFrame) -> DataFrame:
    """Per user, the two latest records with a known segment and what explains a change."""
    known = with_segment(history).where(F.col("segment").isNotNull())
    last_two = top_k_per_group(
        known.select("user_id", "id", "created_at", "segment", "pm10", "humidity"),
        ["user_id"],
        [F.col("created_at").desc(), F.col("id").desc()],
        2,
        rank_col="__r",
    )
    rec = F.struct("id", "segment", "pm10", "humidity")
    pairs = last_two.groupBy("user_id").agg(
        F.max(F.when(F.col("__r") == 1, rec)).alias("curr"),
        F.max(F.when(F.col("__r") == 2, rec)).alias("prev"),
    ).where(F.col("prev").isNotNull())
    changed = F.col("prev.segment") != F.col("curr.segment")
    cause = (
        F.when(~changed, F.lit("stable"))
        .when(F.coalesce(F.col("curr.pm10") > F.col("prev.pm10") + 20, F.lit(False)), F.lit("dust"))
        .when(F.coalesce(F.col("curr.humidity") < F.col("prev.humidity") - 10, F.lit(False)), F.lit("dryness"))
        .otherwise(F.lit("none"))
    )
    return pairs.select(
        "user_id",
        F.col("prev.id").alias("prev_id"),
        F.col("curr.id").alias("curr_id"),
        F.col("prev.segment").alias("prev_segment"),
        F.col("curr.segment").alias("curr_segment"),
        changed.alias("changed"),
        cause.alias("cause"),
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same segment or changed between each user's two latest scored records, and why."""
    return transitions(_history(spark, data_dir))


def history_coverage(spark: SparkSession, data_dir: str, as_of=None, days: int = 7, min_recent: int = 3) -> DataFrame:
    """Panel users with too few records in the last ``days`` days ('sparse') or none ('none')."""
    h = with_as_of(_history(spark, data_dir), as_of)
    recent = (F.col("created_at") >= _days_before(days)) & (F.col("created_at") <= F.col("__as_of"))
    counts = h.groupBy("user_id").agg(F.count_if(recent).alias("n_recent"), F.count(F.lit(1)).alias("n_all"))
    panel = read_table(spark, data_dir, "diary_panel").select("user_id")
    joined = panel.join(counts, "user_id", "left").select(
        "user_id",
        F.coalesce("n_recent", F.lit(0)).cast("bigint").alias("n_recent"),
        F.coalesce("n_all", F.lit(0)).cast("bigint").alias("n_all"),
    )
    status = (
        F.when(F.col("n_all") == 0, F.lit("none"))
        .when(F.col("n_recent") < min_recent, F.lit("sparse"))
        .otherwise(F.lit("ok"))
    )
    return joined.withColumn("status", status)


def compare_to_segment(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Each user's daily scores beside their current segment's daily mean or static profile."""
    h = with_as_of(_history(spark, data_dir), as_of).where(F.col("created_at") >= _days_before(days))
    h = with_segment(h).withColumn("day", F.to_date("created_at"))
    current = latest_per_group(h, ["user_id"], ["created_at", "id"], ["segment"]).where(
        F.col("segment").isNotNull()
    )
    long_cols = [F.struct(F.lit(s).alias("symptom"), F.col(c).cast("double").alias("score")) for s, c in zip(SYMPTOMS, SCORE_COLUMNS)]
    user_daily = (
        h.select("user_id", "day", F.explode(F.array(*long_cols)).alias("x"))
        .groupBy("user_id", "day", F.col("x.symptom").alias("symptom"))
        .agg(F.avg("x.score").alias("user_score"))
    )
    seg_daily = daily_segment_means(h).select(
        "segment", "day", F.explode(F.array(*long_cols)).alias("x")
    ).select("segment", "day", F.col("x.symptom").alias("symptom"), F.col("x.score").alias("segment_score"))
    # Broadcast: one row per segment, symptom and day of the last days.
    seg_present = seg_daily.select("segment").distinct().withColumn("__has", F.lit(True))
    profiles = profile_frame(spark)
    return (
        user_daily.join(current, "user_id")
        .join(F.broadcast(seg_daily), ["segment", "day", "symptom"], "left")
        .join(F.broadcast(seg_present), "segment", "left")
        .join(F.broadcast(profiles), ["segment", "symptom"], "left")
        .select(
            "user_id",
            "day",
            "symptom",
            "segment",
            "user_score",
            F.when(F.col("__has"), F.col("segment_score")).otherwise(F.col("profile_score")).alias("segment_score"),
            F.when(F.col("__has"), F.lit("history")).otherwise(F.lit("profile")).alias("source"),
        )
    )


def with_severity(df: DataFrame) -> DataFrame:
    return df.withColumn("severity", severity()).withColumn("band", severity_band("severity"))


def severity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity percentage and band of each record, and each symptom's share of the total."""
    h = with_severity(_history(spark, data_dir)).withColumn("__total", total_score())
    return h.select(
        "id",
        "severity",
        "band",
        *[score_share(c, "__total").alias(f"share_{s}") for s, c in zip(SYMPTOMS, SCORE_COLUMNS)],
    )


def with_risk(df: DataFrame) -> DataFrame:
    """Add ``__risk``: the fired rules (array of struct<rule, level>) of each record."""
    return df.withColumn(
        "__risk",
        risk_rules("segment", "severity", "pm10", "pm25", "humidity", *SCORE_COLUMNS),
    )


def risk_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fired risk rule of each record, in rule order."""
    h = with_risk(with_severity(with_segment(_history(spark, data_dir))))
    return h.select("id", F.posexplode("__risk").alias("pos", "r")).select(
        "id", (F.col("pos") + 1).cast("int").alias("position"), F.col("r.rule").alias("rule"), F.col("r.level").alias("level")
    )


def user_trend_snapshot(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """One status line per user at ``as_of``: latest segment, severity, cause, alerts, recent count."""
    h = with_as_of(_history(spark, data_dir), as_of).where(F.col("created_at") <= F.col("__as_of"))
    recent = h.groupBy("user_id").agg(F.count_if(F.col("created_at") >= _days_before(days)).alias("n_recent"))
    latest = latest_per_group(h, ["user_id"], ["created_at", "id"], [*HISTORY_COLUMNS, "created_at"])
    latest = with_risk(with_severity(with_segment(latest)))
    causes = transitions(h.drop("__as_of")).select(F.col("user_id").alias("__cu"), "cause")
    recent = recent.select(F.col("user_id").alias("__ru"), "n_recent")
    return (
        latest.join(causes, latest["user_id"] == causes["__cu"], "left")
        .join(recent, latest["user_id"] == recent["__ru"])
        .select(
            "user_id",
            F.col("id").alias("latest_id"),
            "segment",
            "severity",
            "band",
            "cause",
            F.size("__risk").cast("int").alias("n_alerts"),
            worst_level(F.transform("__risk", lambda r: r["level"])).alias("worst_level"),
            F.col("n_recent").cast("bigint"),
        )
    )


def soft_segment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of each record against the segment profiles, nearest segment, confidence."""
    scored = profile_probabilities(_history(spark, data_dir))
    return scored.select("id", *[f"p_{s}" for s in SEGMENT_PROFILES], "segment", "confidence")


def _guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment guide: a fixed dimension of one row per segment, broadcast in joins."""
    return read_table(spark, data_dir, "segment_guide")


def prediction_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile-scored record shaped as the nested scoring response."""
    scored = profile_probabilities(_history(spark, data_dir))
    guide = _guide(spark, data_dir).select(
        F.col("label").alias("segment"), "ordinal", "description", "tips"
    )
    probs = F.map_from_arrays(
        F.array(*[F.lit(s) for s in SEGMENT_PROFILES]), F.array(*[F.col(f"p_{s}") for s in SEGMENT_PROFILES])
    )
    joined = scored.join(F.broadcast(guide), "segment", "left")
    result = F.struct(
        (F.col("ordinal") - 1).cast("int").alias("cluster_id"),
        F.col("segment").alias("cluster_label"),
        F.col("confidence").alias("confidence"),
        probs.alias("cluster_probs"),
        F.col("description").alias("description"),
        F.col("tips").alias("guide"),
        F.lit("profile").alias("model_type"),
    )
    summary = F.format_string("%s (%.1f%%)", F.col("segment"), F.bround(F.col("confidence") * 100, 1))
    return joined.select("id", F.lit("success").alias("status"), summary.alias("summary"), result.alias("result"))


def attach_guide(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each record's segment description and ordered tips; unknown labels are flagged and counted."""
    h = with_segment(_history(spark, data_dir))
    guide = _guide(spark, data_dir).select(F.col("label").alias("segment"), "ordinal", "description", "tips")
    joined = h.join(F.broadcast(guide), "segment", "left")
    known = F.col("ordinal").isNotNull()
    out = output_dir(spark, "attach_guide", out_dir)
    unknown = (
        h.where(F.col("segment").isNull())
        .groupBy(normalized_label("cluster_label").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    store(unknown, f"{out}/unknown_labels")
    return joined.select(
        "id",
        F.col("segment").alias("label"),
        F.col("ordinal").cast("int").alias("ordinal"),
        "description",
        F.when(known, F.col("tips")).otherwise(F.array().cast("array<string>")).alias("tips"),
        known.alias("known"),
    )


def score_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """History scores from wide to long: one row per record and symptom."""
    h = _history(spark, data_dir).select("id", "user_id", "created_at", *[F.col(c).alias(s) for s, c in zip(SYMPTOMS, SCORE_COLUMNS)])
    return h.unpivot(["id", "user_id", "created_at"], list(SYMPTOMS), "symptom", "score")


def truth_and_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a panel segment and a known scored segment: (user_id, truth, pred).

    pred is the segment of the user's latest record with a known label (created_at, then id).
    """
    known = with_segment(_history(spark, data_dir)).where(F.col("segment").isNotNull())
    latest = latest_per_group(known, ["user_id"], ["created_at", "id"], ["segment"])
    panel = read_table(spark, data_dir, "diary_panel").where(F.col("segment").isNotNull())
    return panel.select("user_id", F.col("segment").alias("truth")).join(
        latest.select("user_id", F.col("segment").alias("pred")), "user_id"
    )


def confusion_counts(pairs: DataFrame, classes=SEGMENTS) -> DataFrame:
    """Counts of (truth, pred) over the fixed class grid, zeros kept."""
    spark = pairs.sparkSession
    grid = spark.createDataFrame([(t, p) for t in classes for p in classes], "truth string, pred string")
    counts = pairs.groupBy("truth", "pred").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["truth", "pred"], "left").select(
        "truth", "pred", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel segment against latest scored segment over the three classes, zeros kept."""
    return confusion_counts(truth_and_prediction(spark, data_dir))


def report_from_confusion(conf: DataFrame, classes=SEGMENTS) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted means.

    Works on the (truth, pred, n) grid, which has one row per class pair, so the whole report
    is a handful of aggregates over at most k² rows.
    """
    per_class = []
    for c in classes:
        per_class.append(
            F.struct(
                F.lit(c).alias("label"),
                F.sum(F.when((F.col("truth") == c) & (F.col("pred") == c), F.col("n")).otherwise(0)).alias("tp"),
                F.sum(F.when(F.col("pred") == c, F.col("n")).otherwise(0)).alias("predicted"),
                F.sum(F.when(F.col("truth") == c, F.col("n")).otherwise(0)).alias("support"),
            )
        )
    stats_row = conf.agg(
        F.array(*per_class).alias("cls"),
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("truth") == F.col("pred"), F.col("n")).otherwise(0)).alias("correct"),
    )
    cls = stats_row.select(F.inline("cls"), "total", "correct")
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    cls = cls.withColumn("precision", prec).withColumn("recall", rec)
    cls = cls.withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0),
    )
    rows = cls.select("label", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"), "total", "correct")
    k = len(classes)
    acc = F.when(F.first("total") > 0, F.first("correct") / F.first("total")).otherwise(0.0)
    summary = rows.agg(
        acc.alias("acc"),
        F.first("total").alias("total"),
        (F.sum("precision") / k).alias("mp"),
        (F.sum("recall") / k).alias("mr"),
        (F.sum("f1") / k).alias("mf"),
        F.when(F.sum("support") > 0, F.sum(F.col("precision") * F.col("support")) / F.sum("support")).otherwise(0.0).alias("wp"),
        F.when(F.sum("support") > 0, F.sum(F.col("recall") * F.col("support")) / F.sum("support")).otherwise(0.0).alias("wr"),
        F.when(F.sum("support") > 0, F.sum(F.col("f1") * F.col("support")) / F.sum("support")).otherwise(0.0).alias("wf"),
    )
    tail = summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("accuracy").alias("label"), F.col("acc").alias("precision"), F.col("acc").alias("recall"), F.col("acc").alias("f1"), F.col("total").cast("bigint").alias("support")),
                F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("total").cast("bigint").alias("support")),
                F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("total").cast("bigint").alias("support")),
            )
        )
    )
    return rows.select("label", "precision", "recall", "f1", "support").unionByName(tail)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment precision, recall, F1 and support of latest scored segments against the panel."""
    return report_from_confusion(confusion_counts(truth_and_prediction(spark, data_dir)))


def matched_jaccard(conf: DataFrame, classes=SEGMENTS) -> DataFrame:
    """Mean Jaccard over the one-to-one matching of classes with the largest summed overlap.

    Among matchings with equal overlap the highest mean Jaccard wins. The k! matchings are a
    small literal table joined to the k² overlap counts; an empty union scores 0.
    """
    spark = conf.sparkSession
    k = len(classes)
    perms = [
        (i, a, b) for i, perm in enumerate(itertools.permutations(classes)) for a, b in zip(classes, perm)
    ]
    ptab = spark.createDataFrame(perms, "perm int, truth string, pred string")
    sizes_t = conf.groupBy("truth").agg(F.sum("n").alias("nt"))
    sizes_p = conf.groupBy("pred").agg(F.sum("n").alias("np"))
    cells = (
        conf.join(sizes_t, "truth").join(sizes_p, "pred")
        .withColumn("union", F.col("nt") + F.col("np") - F.col("n"))
        .withColumn("jac", F.when(F.col("union") > 0, F.col("n") / F.col("union")).otherwise(0.0))
    )
    scored = ptab.join(cells, ["truth", "pred"]).groupBy("perm").agg(
        F.sum("n").alias("overlap"), (F.sum("jac") / k).alias("jaccard")
    )
    best = scored.agg(F.max_by("jaccard", F.struct("overlap", "jaccard")).alias("jaccard"))
    users = conf.agg(F.sum("n").cast("bigint").alias("n_users"))
    return users.crossJoin(best)


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of panel and latest scored segments as matched mean Jaccard."""
    return matched_jaccard(confusion_counts(truth_and_prediction(spark, data_dir)))


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.

CANONICAL_SEGMENT_SQL = """CASE lower(trim(cluster_label))
  WHEN 'respiratory' THEN 'respiratory' WHEN 'asthma_combined' THEN 'asthma_combined' WHEN 'atopic_march' THEN 'atopic_march'
  WHEN 'runny_sneezing' THEN 'respiratory' WHEN 'congestion' THEN 'asthma_combined' WHEN 'hypersensitive' THEN 'atopic_march'
  END"""

CANONICAL_LABELS_SQL = f"""
SELECT id, cluster_label, segment,
  CASE segment WHEN 'respiratory' THEN 1 WHEN 'asthma_combined' THEN 2 WHEN 'atopic_march' THEN 3 END AS ordinal,
  coalesce(lower(trim(cluster_label)) IN ('runny_sneezing', 'congestion', 'hypersensitive'), false) AS legacy
FROM (SELECT *, {CANONICAL_SEGMENT_SQL} AS segment FROM score_history)
"""

SEVERITY_SCORES_SQL = """
SELECT id, severity,
  CASE WHEN severity IS NULL THEN NULL WHEN severity < 25 THEN 'mild' WHEN severity < 50 THEN 'moderate'
       WHEN severity < 75 THEN 'caution' ELSE 'severe' END AS band,
  CASE WHEN symptom_rhinorrhea > 0 AND total > 0 THEN symptom_rhinorrhea / total END AS share_rhinorrhea,
  CASE WHEN symptom_congestion > 0 AND total > 0 THEN symptom_congestion / total END AS share_congestion,
  CASE WHEN symptom_sneezing > 0 AND total > 0 THEN symptom_sneezing / total END AS share_sneezing,
  CASE WHEN symptom_ocular > 0 AND total > 0 THEN symptom_ocular / total END AS share_ocular
FROM (SELECT *, (symptom_rhinorrhea + symptom_congestion + symptom_sneezing + symptom_ocular)::DOUBLE AS total,
             (symptom_rhinorrhea + symptom_congestion + symptom_sneezing + symptom_ocular)::DOUBLE / 40.0 * 100.0 AS severity
      FROM score_history)
"""


def _soft_scores_sql() -> str:
    names = list(SEGMENT_PROFILES)
    x = [f"coalesce({c}, 0)::DOUBLE" for c in SCORE_COLUMNS]
    w = {
        n: "1.0 / (1.0 + sqrt(" + " + ".join(f"({xi} - {float(ci)}) * ({xi} - {float(ci)})" for xi, ci in zip(x, SEGMENT_PROFILES[n])) + "))"
        for n in names
    }
    total = " + ".join(f"w_{n}" for n in names)
    best = f"""CASE WHEN u_{names[0]} >= u_{names[1]} AND u_{names[0]} >= u_{names[2]} THEN '{names[0]}'
                   WHEN u_{names[1]} >= u_{names[2]} THEN '{names[1]}' ELSE '{names[2]}' END"""
    return f"""
SELECT id, {", ".join(f"round_even(u_{n}, 4) AS p_{n}" for n in names)}, segment,
  CASE segment {" ".join(f"WHEN '{n}' THEN round_even(u_{n}, 4)" for n in names)} END AS confidence
FROM (SELECT *, {best} AS segment FROM (
  SELECT id, {", ".join(f"w_{n} / ({total}) AS u_{n}" for n in names)}
  FROM (SELECT id, {", ".join(f"{w[n]} AS w_{n}" for n in names)} FROM score_history)))
"""


SOFT_SEGMENT_SCORES_SQL = _soft_scores_sql()

LATEST_KNOWN_SQL = f"""
SELECT user_id, arg_max(segment, (created_at, id)) AS pred FROM (
  SELECT user_id, created_at, id, {CANONICAL_SEGMENT_SQL} AS segment FROM score_history) WHERE segment IS NOT NULL
GROUP BY user_id
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS (SELECT d.segment AS truth, l.pred FROM diary_panel d JOIN ({LATEST_KNOWN_SQL}) l USING (user_id)
           WHERE d.segment IS NOT NULL),
g AS (SELECT t.s AS truth, q.s AS pred FROM (VALUES ('respiratory'), ('asthma_combined'), ('atopic_march')) t(s),
      (VALUES ('respiratory'), ('asthma_combined'), ('atopic_march')) q(s))
SELECT g.truth, g.pred, (SELECT count(*) FROM p WHERE p.truth = g.truth AND p.pred = g.pred)::BIGINT AS n FROM g
"""

HISTORY_COVERAGE_SQL = """
WITH a AS (SELECT max(created_at) AS as_of FROM score_history),
c AS (SELECT user_id, count(*) FILTER (WHERE created_at >= as_of - INTERVAL 7 DAY AND created_at <= as_of) AS n_recent,
             count(*) AS n_all FROM score_history, a GROUP BY user_id)
SELECT p.user_id, coalesce(c.n_recent, 0)::BIGINT AS n_recent, coalesce(c.n_all, 0)::BIGINT AS n_all,
  CASE WHEN coalesce(c.n_all, 0) = 0 THEN 'none' WHEN coalesce(c.n_recent, 0) < 3 THEN 'sparse' ELSE 'ok' END AS status
FROM diary_panel p LEFT JOIN c USING (user_id)
"""

SEGMENT_DAILY_MEANS_SQL = f"""
SELECT segment, created_at::DATE AS day, count(*)::BIGINT AS n,
  avg(symptom_rhinorrhea) AS symptom_rhinorrhea, avg(symptom_congestion) AS symptom_congestion,
  avg(symptom_sneezing) AS symptom_sneezing, avg(symptom_ocular) AS symptom_ocular
FROM (SELECT *, {CANONICAL_SEGMENT_SQL} AS segment FROM score_history), (SELECT max(created_at) AS as_of FROM score_history)
WHERE segment IS NOT NULL AND created_at >= as_of - INTERVAL 7 DAY
GROUP BY ALL
"""

SEGMENT_DAILY_MEANS_ALL_SQL = f"""
SELECT segment, created_at::DATE AS day, count(*)::BIGINT AS n,
  avg(symptom_rhinorrhea) AS symptom_rhinorrhea, avg(symptom_congestion) AS symptom_congestion,
  avg(symptom_sneezing) AS symptom_sneezing, avg(symptom_ocular) AS symptom_ocular
FROM (SELECT *, {CANONICAL_SEGMENT_SQL} AS segment FROM score_history)
WHERE segment IS NOT NULL
GROUP BY ALL
"""

SEGMENT_TRANSITIONS_SQL = f"""
WITH k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS r
           FROM (SELECT *, {CANONICAL_SEGMENT_SQL} AS segment FROM score_history) WHERE segment IS NOT NULL),
c AS (SELECT * FROM k WHERE r = 1), p AS (SELECT * FROM k WHERE r = 2)
SELECT c.user_id, p.id AS prev_id, c.id AS curr_id, p.segment AS prev_segment, c.segment AS curr_segment,
  p.segment <> c.segment AS changed,
  CASE WHEN p.segment = c.segment THEN 'stable'
       WHEN coalesce(c.pm10 > p.pm10 + 20, false) THEN 'dust'
       WHEN coalesce(c.humidity < p.humidity - 10, false) THEN 'dryness' ELSE 'none' END AS cause
FROM c JOIN p USING (user_id)
"""

SCORE_LONG_FORM_SQL = "\nUNION ALL\n".join(
    f"SELECT id, user_id, created_at, '{s}' AS symptom, {c} AS score FROM score_history" for s, c in zip(SYMPTOMS, SCORE_COLUMNS)
)
