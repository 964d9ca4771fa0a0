"""Cohort jobs: the rhinitis feature table, rule segments, prevalence, cleaning funnel,
summary statistics, demographic keys and repeatable subject samples.

Every job takes ``(spark, data_dir)``, reads ``<data_dir>/cohort.parquet`` and returns a
DataFrame; jobs that store results also take an optional ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atopica.functions.labels import RULE_SEGMENTS
from atopica.functions.text import gender_key
from atopica.operators import cleaning, sampling, stats
from atopica.operators.features import (
    CLIN8,
    ONSET,
    clinical_features,
    rhinitis_patients,
    symptom_scores,
)
from atopica.plans.common import output_dir, store
from atopica.session import run_dir
from atopica.sources.tables import ALLERGENS, read_table

CLIPPED_FEATURES = ("rhinitis_onset_age", "rhinitis_duration", "food_allergy_count")
DESCRIBED_AGES = (
    "AGE_START_YEARS",
    "AGE_END_YEARS",
    "ALLERGIC_RHINITIS_START",
    "ALLERGIC_RHINITIS_END",
    "ASTHMA_START",
    "ATOPIC_DERM_START",
)
FEATURE_TABLE_COLUMNS = (
    "SUBJECT_ID",
    "has_asthma",
    "has_atopic_derm",
    "has_food_allergy",
    "food_allergy_count",
    "rhinitis_onset_age",
    "rhinitis_duration",
    "atopic_march",
    "is_female",
    "symptom_rhinorrhea",
    "symptom_congestion",
    "symptom_sneezing",
    "symptom_ocular",
)


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohort")


def build_feature_table(cohort: DataFrame) -> DataFrame:
    """The per-subject feature table of rhinitis patients.

    Missing durations are interpolated in SUBJECT_ID order; onset age, duration and food-allergy
    count are then clipped to their IQR fences; symptom scores are seeded per subject.
    """
    feats = clinical_features(rhinitis_patients(cohort)).select(
        "SUBJECT_ID",
        "has_asthma",
        "has_atopic_derm",
        "has_food_allergy",
        F.col("food_allergy_count").cast("double").alias("food_allergy_count"),
        "rhinitis_onset_age",
        "rhinitis_duration",
        "atopic_march",
        "is_female",
    )
    filled = cleaning.ordered_fill(feats, ["rhinitis_duration"], order_by=["SUBJECT_ID"], method="linear")
    filled = store(filled, run_dir(filled.sparkSession, "filled"))
    fences = cleaning.iqr_fences(filled, CLIPPED_FEATURES)
    clipped = cleaning.clip_to_fences(filled, CLIPPED_FEATURES, fences)
    return symptom_scores(clipped).select(*FEATURE_TABLE_COLUMNS)


def cohort_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the rhinitis feature table and store it as Parquet."""
    out = output_dir(spark, "cohort_features", out_dir)
    return store(build_feature_table(_cohort(spark, data_dir)), f"{out}/features")


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical_features(rhinitis_patients(_cohort(spark, data_dir)))


def rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rhinitis patient's comorbidity segment: asthma, else eczema, else rhinitis only."""
    return _segmented(spark, data_dir).select("SUBJECT_ID", "segment")


def _segment_list(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s, i) for i, s in enumerate(RULE_SEGMENTS)], "segment string, __order int")


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of rhinitis patients per segment, empty segments kept as 0."""
    counts = _segmented(spark, data_dir).groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
    sized = _segment_list(spark).join(F.broadcast(counts), "segment", "left").withColumn(
        "n", F.coalesce("n", F.lit(0)).cast("bigint")
    )
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return sized.select(
        "segment",
        "n",
        F.when(total > 0, F.bround(F.col("n") * 100.0 / total, 1)).alias("pct"),
    )


def segment_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each clinical feature per segment, rounded half to even to 3 decimals."""
    seg = _segmented(spark, data_dir)
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.bround(F.avg(F.col(c).cast("double")), 3).alias(f"{c}_mean") for c in CLIN8],
    )


def segment_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of onset age, duration and food count per segment, 2 decimals."""
    seg = _segmented(spark, data_dir)
    aggs = []
    for c in ("rhinitis_onset_age", "rhinitis_duration", "food_allergy_count"):
        v = F.col(c).cast("double")
        aggs += [F.bround(F.avg(v), 2).alias(f"{c}_mean"), F.bround(F.stddev_samp(v), 2).alias(f"{c}_std")]
    return seg.groupBy("segment").agg(*aggs)


def cohort_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with each diagnosis (non-null start) and their share of all subjects."""
    cohort = _cohort(spark, data_dir)
    names = ["ALLERGIC_RHINITIS", "ASTHMA", "ATOPIC_DERM"] + [f"{a}_ALG" for a in ALLERGENS]
    any_food = F.lit(False)
    for a in ALLERGENS:
        any_food = any_food | F.col(f"{a}_ALG_START").isNotNull()
    wide = cohort.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count(f"{n}_START").alias(n) for n in names],
        F.count_if(any_food).alias("ANY_FOOD"),
    )
    rows = [
        F.struct(
            F.lit(n).alias("condition"),
            F.col("__total").alias("n_total"),
            F.col(n).cast("bigint").alias("n_with"),
            F.when(F.col("__total") > 0, F.col(n) / F.col("__total")).alias("share"),
        )
        for n in names + ["ANY_FOOD"]
    ]
    return wide.select(F.inline(F.array(*rows)))


FUNNEL_STAGES = ("all", "rhinitis", "complete", "first_per_subject", "plausible_age")


def cleaning_funnel(spark: SparkSession, data_dir: str, age_lo: float = 0.0, age_hi: float = 120.0) -> DataFrame:
    """Rows left after each cleaning stage of the profile preparation, in order.

    One pass groups rows by SUBJECT_ID (map-side combined), counting per subject how many rows
    survive stages 1 to 3 and checking stage 5 on the subject's kept row (its earliest onset
    among complete rows), then one final aggregation sums the per-subject counts.
    """
    cohort = _cohort(spark, data_dir)
    rh = F.col(ONSET).isNotNull()
    complete = rh & F.col("GENDER_FACTOR").isNotNull() & F.col("AGE_START_YEARS").isNotNull()
    per_subject = cohort.groupBy("SUBJECT_ID").agg(
        F.count(F.lit(1)).alias("n1"),
        F.count_if(rh).alias("n2"),
        F.count_if(complete).alias("n3"),
        F.min(F.when(complete, F.col(ONSET))).alias("onset"),
    )
    totals = per_subject.agg(
        F.sum("n1").alias("s1"),
        F.sum("n2").alias("s2"),
        F.sum("n3").alias("s3"),
        F.count_if(F.col("n3") > 0).alias("s4"),
        F.count_if((F.col("onset") > age_lo) & (F.col("onset") < age_hi)).alias("s5"),
    )
    rows = [
        F.struct(
            F.lit(i + 1).alias("stage"),
            F.lit(name).alias("stage_name"),
            F.coalesce(F.col(f"s{i + 1}"), F.lit(0)).cast("bigint").alias("rows"),
        )
        for i, name in enumerate(FUNNEL_STAGES)
    ]
    return totals.select(F.inline(F.array(*rows)))


def feature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the cohort's age columns."""
    return stats.describe(_cohort(spark, data_dir), DESCRIBED_AGES)


def approx_feature_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every DOUBLE cohort column, with exact non-null counts."""
    cohort = _cohort(spark, data_dir)
    doubles = [f.name for f in cohort.schema.fields if f.dataType.typeName() == "double"]
    described = stats.describe(cohort, doubles, approx=True, accuracy=accuracy)
    return described.select("column", "n", "q25", "q50", "q75")


def demographic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rhinitis subjects' join keys: age rounded half to even, harmonised gender."""
    rh = rhinitis_patients(_cohort(spark, data_dir))
    return rh.select(
        "SUBJECT_ID",
        F.bround("AGE_START_YEARS", 0).cast("bigint").alias("age"),
        gender_key("GENDER_FACTOR").alias("gender"),
    )


def _subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rhinitis_patients(_cohort(spark, data_dir)).select("SUBJECT_ID").distinct()


def holdout_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed=42) -> DataFrame:
    """Shuffled split: exactly ceil(test_share * N) rhinitis subjects in 'test', the rest in 'train'."""
    return sampling.holdout_split(_subjects(spark, data_dir), "SUBJECT_ID", test_share, seed)


def exact_sample(spark: SparkSession, data_dir: str, n: int = 10000, seed=42) -> DataFrame:
    """Exactly min(n, N) distinct rhinitis subjects, the same for the same seed."""
    return sampling.exact_sample(_subjects(spark, data_dir), "SUBJECT_ID", n, seed)


def bootstrap_draws(spark: SparkSession, data_dir: str, rounds: int = 50, seed=42) -> DataFrame:
    """Per round, N draws with replacement from the N rhinitis subjects, as weights."""
    return sampling.bootstrap_weights(_subjects(spark, data_dir), "SUBJECT_ID", rounds, seed)


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.

RHINITIS_FEATURES_SQL = """
SELECT *,
  CASE WHEN ASTHMA_START IS NOT NULL THEN 'rhinitis_asthma'
       WHEN ATOPIC_DERM_START IS NOT NULL THEN 'rhinitis_eczema'
       ELSE 'rhinitis_only' END AS segment,
  (ASTHMA_START IS NOT NULL)::INT AS has_asthma,
  (ATOPIC_DERM_START IS NOT NULL)::INT AS has_atopic_derm,
  ((PEANUT_ALG_START IS NOT NULL)::INT + (MILK_ALG_START IS NOT NULL)::INT + (EGG_ALG_START IS NOT NULL)::INT
   + (WHEAT_ALG_START IS NOT NULL)::INT + (SHELLFISH_ALG_START IS NOT NULL)::INT) AS food_allergy_count,
  (PEANUT_ALG_START IS NOT NULL OR MILK_ALG_START IS NOT NULL OR EGG_ALG_START IS NOT NULL
   OR WHEAT_ALG_START IS NOT NULL OR SHELLFISH_ALG_START IS NOT NULL)::INT AS has_food_allergy,
  ALLERGIC_RHINITIS_START AS rhinitis_onset_age,
  CASE WHEN ALLERGIC_RHINITIS_END - ALLERGIC_RHINITIS_START < 0 THEN 0.0
       ELSE ALLERGIC_RHINITIS_END - ALLERGIC_RHINITIS_START END AS rhinitis_duration,
  coalesce(least(PEANUT_ALG_START, MILK_ALG_START, EGG_ALG_START, WHEAT_ALG_START, SHELLFISH_ALG_START) < ATOPIC_DERM_START
           AND ATOPIC_DERM_START < ALLERGIC_RHINITIS_START, false)::INT AS atopic_march,
  coalesce(GENDER_FACTOR = 'S1 - Female', false)::INT AS is_female
FROM cohort WHERE ALLERGIC_RHINITIS_START IS NOT NULL
"""

RULE_SEGMENTS_SQL = f"SELECT SUBJECT_ID, segment FROM ({RHINITIS_FEATURES_SQL})"

SEGMENT_SIZES_SQL = f"""
WITH r AS ({RHINITIS_FEATURES_SQL}),
s AS (SELECT * FROM (VALUES ('rhinitis_asthma'), ('rhinitis_eczema'), ('rhinitis_only')) t(segment)),
c AS (SELECT segment, count(*) AS n FROM r GROUP BY segment),
t AS (SELECT count(*) AS total FROM r)
SELECT s.segment, coalesce(c.n, 0)::BIGINT AS n,
       CASE WHEN t.total > 0 THEN round_even(coalesce(c.n, 0) * 100.0::DOUBLE / t.total, 1) END AS pct
FROM s LEFT JOIN c USING (segment) CROSS JOIN t
"""

SEGMENT_FEATURE_MEANS_SQL = f"""
SELECT segment, count(*)::BIGINT AS n,
  round_even(avg(has_asthma::DOUBLE), 3) AS has_asthma_mean,
  round_even(avg(has_atopic_derm::DOUBLE), 3) AS has_atopic_derm_mean,
  round_even(avg(has_food_allergy::DOUBLE), 3) AS has_food_allergy_mean,
  round_even(avg(food_allergy_count::DOUBLE), 3) AS food_allergy_count_mean,
  round_even(avg(rhinitis_onset_age), 3) AS rhinitis_onset_age_mean,
  round_even(avg(rhinitis_duration), 3) AS rhinitis_duration_mean,
  round_even(avg(atopic_march::DOUBLE), 3) AS atopic_march_mean,
  round_even(avg(is_female::DOUBLE), 3) AS is_female_mean
FROM ({RHINITIS_FEATURES_SQL}) GROUP BY segment
"""

SEGMENT_FEATURE_SUMMARY_SQL = f"""
SELECT segment,
  round_even(avg(rhinitis_onset_age), 2) AS rhinitis_onset_age_mean,
  round_even(stddev_samp(rhinitis_onset_age), 2) AS rhinitis_onset_age_std,
  round_even(avg(rhinitis_duration), 2) AS rhinitis_duration_mean,
  round_even(stddev_samp(rhinitis_duration), 2) AS rhinitis_duration_std,
  round_even(avg(food_allergy_count::DOUBLE), 2) AS food_allergy_count_mean,
  round_even(stddev_samp(food_allergy_count::DOUBLE), 2) AS food_allergy_count_std
FROM ({RHINITIS_FEATURES_SQL}) GROUP BY segment
"""

COHORT_PREVALENCE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{name}' AS condition, count(*)::BIGINT AS n_total, count({name}_START)::BIGINT AS n_with, "
        f"CASE WHEN count(*) > 0 THEN count({name}_START) / count(*) END AS share FROM cohort"
        for name in ["ALLERGIC_RHINITIS", "ASTHMA", "ATOPIC_DERM"] + [f"{a}_ALG" for a in ALLERGENS]
    ]
    + [
        "SELECT 'ANY_FOOD', count(*)::BIGINT, count_if("
        + " OR ".join(f"{a}_ALG_START IS NOT NULL" for a in ALLERGENS)
        + ")::BIGINT, CASE WHEN count(*) > 0 THEN count_if("
        + " OR ".join(f"{a}_ALG_START IS NOT NULL" for a in ALLERGENS)
        + ") / count(*) END FROM cohort"
    ]
)

FEATURE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c})::BIGINT AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM cohort"
    for c in DESCRIBED_AGES
)

CLEANING_FUNNEL_SQL = """
WITH s2 AS (SELECT * FROM cohort WHERE ALLERGIC_RHINITIS_START IS NOT NULL),
s3 AS (SELECT * FROM s2 WHERE GENDER_FACTOR IS NOT NULL AND AGE_START_YEARS IS NOT NULL),
s4 AS (SELECT SUBJECT_ID, min(ALLERGIC_RHINITIS_START) AS onset FROM s3 GROUP BY SUBJECT_ID)
SELECT 1 AS stage, 'all' AS stage_name, (SELECT count(*) FROM cohort)::BIGINT AS rows
UNION ALL SELECT 2, 'rhinitis', (SELECT count(*) FROM s2)::BIGINT
UNION ALL SELECT 3, 'complete', (SELECT count(*) FROM s3)::BIGINT
UNION ALL SELECT 4, 'first_per_subject', (SELECT count(*) FROM s4)::BIGINT
UNION ALL SELECT 5, 'plausible_age', (SELECT count(*) FROM s4 WHERE onset > 0 AND onset < 120)::BIGINT
"""

GENDER_KEY_SQL = """CASE
  WHEN {g} IN ('0', 'M', 'male') THEN 'Male'
  WHEN {g} IN ('1', 'F', 'female') THEN 'Female'
  WHEN regexp_matches({g}, '^S[0-9]+ - (Male|Female)$') THEN regexp_extract({g}, '^S[0-9]+ - (Male|Female)$', 1)
  ELSE {g} END"""

DEMOGRAPHIC_KEYS_SQL = f"""
SELECT SUBJECT_ID, round_even(AGE_START_YEARS, 0)::BIGINT AS age, {GENDER_KEY_SQL.format(g="GENDER_FACTOR")} AS gender
FROM cohort WHERE ALLERGIC_RHINITIS_START IS NOT NULL
"""
