"""Symptom-diary jobs: daily and rolling means, per-user fills, keep-first deduplication,
missing-value counts, frequent medications, histograms, visual-analogue bands, the combined
score table and fixed-length symptom sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atopica.functions.labels import segment_id
from atopica.functions.numbers import clip, nan_to_null
from atopica.functions.scores import DIARY_SCORES, SCORE_COLUMNS, vas_band
from atopica.operators import cleaning, sampling, stats
from atopica.operators.ranking import top_k_per_group
from atopica.sources.tables import read_table


def _diary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "diary")


def daily_means(diary: DataFrame) -> DataFrame:
    """Per date: rows and the mean of each score over non-null, non-NaN values."""
    return diary.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(nan_to_null(c)).alias(c) for c in DIARY_SCORES]
    )


def daily_symptom_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each diary score per calendar date over all users and entries."""
    return daily_means(_diary(spark, data_dir))


def rolling_symptom_means(spark: SparkSession, data_dir: str, rows: int = 7) -> DataFrame:
    """Trailing mean over ``rows`` daily rows; null unless all of them hold a value.

    The window runs over one row per calendar date, so its single partition is bounded by the
    number of dates, not by the diary's size.
    """
    daily = daily_means(_diary(spark, data_dir))
    w = Window.orderBy("date").rowsBetween(-(rows - 1), 0)
    out = {c: F.when(F.count(c).over(w) == rows, F.avg(c).over(w)) for c in DIARY_SCORES}
    return daily.select("date", *[out[c].alias(c) for c in DIARY_SCORES])


def diary_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, in (date, entry_id) order: linear interpolation of missing scores by position."""
    diary = cleaning.nan_as_null(_diary(spark, data_dir), DIARY_SCORES)
    filled = cleaning.ordered_fill(diary, DIARY_SCORES, order_by=["date", "entry_id"], partition_by=["user_id"])
    return filled.select("entry_id", "date", "user_id", *DIARY_SCORES)


FILLED_COLUMNS = (*DIARY_SCORES, "medication", "notes")


def diary_fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, in (date, entry_id) order: previous non-null value, else the next, for every column."""
    diary = cleaning.nan_as_null(_diary(spark, data_dir), DIARY_SCORES)
    filled = cleaning.ordered_fill(
        diary, FILLED_COLUMNS, order_by=["date", "entry_id"], partition_by=["user_id"], method="ffill_bfill"
    )
    return filled.select("entry_id", "date", "user_id", *FILLED_COLUMNS)


def diary_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per (user_id, date): the one with the lowest entry_id."""
    diary = _diary(spark, data_dir)
    kept = cleaning.dedupe_first(diary, ["user_id", "date"], ["entry_id"])
    return kept.select(
        "user_id", "date", "entry_id", *DIARY_SCORES, "medication", "notes", "logged_at"
    )


def diary_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per diary column (NaN counts as missing for the scores)."""
    return stats.null_counts(_diary(spark, data_dir), nan_columns=DIARY_SCORES)


def top_medications(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most frequent medications, trimmed and lower-cased, empty values left out."""
    meds = _diary(spark, data_dir).select(F.lower(F.trim("medication")).alias("medication"))
    return stats.top_values(meds.where(F.col("medication") != ""), "medication", n)


def score_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of each diary score with the score's mean."""
    diary = cleaning.nan_as_null(_diary(spark, data_dir), DIARY_SCORES)
    return stats.equal_width_histogram(diary, DIARY_SCORES, bins)


def vas_band_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per diary row and score, with the score's visual-analogue band."""
    diary = _diary(spark, data_dir)
    long = diary.unpivot("entry_id", list(DIARY_SCORES), "symptom", "score")
    return long.select("entry_id", "symptom", "score", vas_band("score").alias("band"))


STACK_NAMES = ("rhinorrhea", "congestion", "sneezing", "ocular")


def symptom_score_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diary and history scores in one table, clipped to 0-10 and rounded to one decimal."""
    diary = _diary(spark, data_dir).select(
        F.lit("diary").alias("source"),
        F.col("entry_id").alias("record_id"),
        *[F.col(src).cast("double").alias(dst) for src, dst in zip(DIARY_SCORES, STACK_NAMES)],
    )
    history = read_table(spark, data_dir, "score_history").select(
        F.lit("history").alias("source"),
        F.col("id").alias("record_id"),
        *[F.col(src).cast("double").alias(dst) for src, dst in zip(SCORE_COLUMNS, STACK_NAMES)],
    )
    both = diary.unionByName(history)
    return both.withColumns({c: F.bround(clip(nan_to_null(c), 0.0, 10.0), 1) for c in STACK_NAMES})


def complete_entries(diary: DataFrame) -> DataFrame:
    """Entries with all four scores present, not NaN and within 0-10."""
    ok = F.lit(True)
    for c in DIARY_SCORES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) >= 0) & (F.col(c) <= 10)
    return diary.where(ok)


def build_sequences(diary: DataFrame, panel: DataFrame, steps: int = 10) -> DataFrame:
    """One sequence of the ``steps`` latest complete diary days per labelled user.

    Per user and date the complete entry with the lowest entry_id counts. The latest dates are
    picked with a salted two-stage top-k, so a user with very many entries does not pin one task.
    """
    labelled = panel.where(F.col("segment").isNotNull()).select("user_id", "segment")
    entries = complete_entries(diary).join(labelled.select("user_id"), "user_id", "left_semi")
    daily = cleaning.dedupe_first(
        entries.select("user_id", "date", "entry_id", *DIARY_SCORES), ["user_id", "date"], ["entry_id"]
    )
    latest = top_k_per_group(daily, ["user_id"], [F.col("date").desc()], steps, rank_col="__rank")
    seqs = latest.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("date", F.array(*[F.col(c) for c in DIARY_SCORES]).alias("v")))).alias("s"),
        F.count(F.lit(1)).alias("__n"),
    )
    return (
        seqs.where(F.col("__n") == steps)
        .join(labelled, "user_id")
        .select(
            "user_id",
            F.transform("s", lambda x: x["v"]).alias("steps"),
            F.col("segment").alias("label"),
            segment_id("segment").cast("int").alias("label_id"),
            F.col("s")[0]["date"].alias("first_date"),
            F.try_element_at("s", F.lit(-1))["date"].alias("last_date"),
        )
    )


def diary_sequences(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Fixed-length ten-day symptom sequences of labelled diary users."""
    return build_sequences(_diary(spark, data_dir), read_table(spark, data_dir, "diary_panel"), steps)


def _labelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = read_table(spark, data_dir, "diary_panel")
    return panel.where(F.col("segment").isNotNull()).select("user_id", "segment").dropDuplicates(["user_id"])


def stratified_split(spark: SparkSession, data_dir: str, seed=42) -> DataFrame:
    """Labelled diary users split into train, validation and test within each segment."""
    split = sampling.stratified_split(_labelled_users(spark, data_dir), "user_id", "segment", 0.15, 0.15, seed)
    return split.select("user_id", "segment", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed=42) -> DataFrame:
    """Labelled diary users dealt into k folds that keep each segment's share."""
    return sampling.stratified_folds(_labelled_users(spark, data_dir), "user_id", "segment", k, seed).select(
        "user_id", "segment", "fold"
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.

_CLEAN_SCORE_SQL = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

DAILY_SYMPTOM_MEANS_SQL = (
    "SELECT date, count(*)::BIGINT AS n_rows, "
    + ", ".join(f"avg({_CLEAN_SCORE_SQL.format(c=c)}) AS {c}" for c in DIARY_SCORES)
    + " FROM diary GROUP BY date"
)

ROLLING_SYMPTOM_MEANS_SQL = (
    f"WITH d AS ({DAILY_SYMPTOM_MEANS_SQL}) SELECT date, "
    + ", ".join(
        f"CASE WHEN count({c}) OVER w = 7 THEN avg({c}) OVER w END AS {c}" for c in DIARY_SCORES
    )
    + " FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
)

DIARY_DEDUPE_SQL = """
SELECT DISTINCT d.user_id, d.date, d.entry_id, d.nasal_discharge, d.nasal_congestion, d.sneezing, d.eye_itching,
       d.medication, d.notes, d.logged_at
FROM diary d JOIN (SELECT user_id, date, min(entry_id) AS e FROM diary GROUP BY user_id, date) m
  ON d.user_id = m.user_id AND d.date = m.date AND d.entry_id = m.e
"""

DIARY_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count_if({c} IS NULL"
    + (f" OR isnan({c})" if c in DIARY_SCORES else "")
    + ")::BIGINT AS n_null, count(*)::BIGINT AS n_rows FROM diary"
    for c in ("entry_id", "date", "user_id", *DIARY_SCORES, "medication", "notes", "logged_at")
)

TOP_MEDICATIONS_SQL = """
SELECT (row_number() OVER (ORDER BY n DESC, medication))::INT AS rank, medication, n FROM (
  SELECT lower(trim(medication)) AS medication, count(*)::BIGINT AS n FROM diary
  WHERE medication IS NOT NULL AND lower(trim(medication)) <> '' GROUP BY 1)
ORDER BY n DESC, medication LIMIT 5
"""

VAS_BAND_LABELS_SQL = "\nUNION ALL\n".join(
    f"""SELECT entry_id, '{c}' AS symptom, {c} AS score, CASE
      WHEN {c} IS NULL OR isnan({c}) THEN ''
      WHEN {c} = 0 THEN '0' WHEN {c} BETWEEN 1 AND 2 THEN '1-2' WHEN {c} BETWEEN 3 AND 4 THEN '3-4'
      WHEN {c} BETWEEN 5 AND 6 THEN '5-6' WHEN {c} BETWEEN 7 AND 8 THEN '7-8' WHEN {c} BETWEEN 9 AND 10 THEN '9-10'
      ELSE '' END AS band FROM diary"""
    for c in DIARY_SCORES
)

def _stack_value_sql(v: str) -> str:
    return f"round_even(CASE WHEN {v} < 0 THEN 0.0 WHEN {v} > 10 THEN 10.0 ELSE {v} END, 1)"


SYMPTOM_SCORE_STACK_SQL = (
    "SELECT 'diary' AS source, entry_id AS record_id, "
    + ", ".join(f"{_stack_value_sql(_CLEAN_SCORE_SQL.format(c=src))} AS {dst}" for src, dst in zip(DIARY_SCORES, STACK_NAMES))
    + " FROM diary UNION ALL SELECT 'history', id, "
    + ", ".join(f"{_stack_value_sql(f'{src}::DOUBLE')} AS {dst}" for src, dst in zip(SCORE_COLUMNS, STACK_NAMES))
    + " FROM score_history"
)

