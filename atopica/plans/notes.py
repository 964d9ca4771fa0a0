"""Free-text symptom-note jobs: keyword profiles, frequent profiles, and matching rhinitis
subjects to notes on harmonised age and gender.

The many-to-many match is never materialised: each side is counted per join key first, and
pair counts are products of those counts, so the work grows with the number of distinct keys
rather than with the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.functions.text import gender_key, symptom_profile
from atopica.operators import stats
from atopica.operators.features import clinical_features, rhinitis_patients
from atopica.plans.common import output_dir, store
from atopica.sources.tables import read_table


def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "symptom_notes")


def tagged_notes(notes: DataFrame) -> DataFrame:
    return notes.withColumn("profile", symptom_profile("Symptoms"))


def symptom_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each note's symptom profile from keyword matching."""
    return tagged_notes(_notes(spark, data_dir)).select("note_id", "profile")


def top_symptom_profiles(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most frequent symptom profiles among all notes."""
    return stats.top_values(tagged_notes(_notes(spark, data_dir)).select("profile"), "profile", n)


def cohort_keys(cohort: DataFrame) -> DataFrame:
    """Rhinitis subjects with join keys (age, gender) and their comorbidity segment."""
    feats = clinical_features(rhinitis_patients(cohort))
    return feats.select(
        "SUBJECT_ID",
        F.bround("AGE_START_YEARS", 0).cast("bigint").alias("age"),
        gender_key("GENDER_FACTOR").alias("gender"),
        "segment",
    )


def note_keys(notes: DataFrame) -> DataFrame:
    return tagged_notes(notes).select("note_id", F.col("Age").alias("age"), gender_key("Gender").alias("gender"), "profile")


def _null_safe_key_join(a: DataFrame, b: DataFrame) -> DataFrame:
    cond = a["age"].eqNullSafe(b["__age"]) & a["gender"].eqNullSafe(b["__gender"])
    return a.join(b, cond).drop("__age", "__gender")


def demographic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (age, gender) on both sides: subjects, notes and the number of subject-note pairs."""
    left = cohort_keys(read_table(spark, data_dir, "cohort")).groupBy("age", "gender").agg(
        F.count(F.lit(1)).alias("n_cohort")
    )
    right = note_keys(_notes(spark, data_dir)).groupBy(
        F.col("age").alias("__age"), F.col("gender").alias("__gender")
    ).agg(F.count(F.lit(1)).alias("n_notes"))
    matched = _null_safe_key_join(left, right)
    return matched.select("age", "gender", "n_cohort", "n_notes", (F.col("n_cohort") * F.col("n_notes")).alias("pairs"))


def profile_report(cohort: DataFrame, notes: DataFrame) -> DataFrame:
    """Pairs per (segment, profile) over subjects and notes of equal (age, gender); when no pair
    exists, separate counts per segment and per profile instead."""
    subj = cohort_keys(cohort)
    nts = note_keys(notes)
    left = subj.groupBy("age", "gender", "segment").agg(F.count(F.lit(1)).alias("nl"))
    right = nts.groupBy(F.col("age").alias("__age"), F.col("gender").alias("__gender"), "profile").agg(
        F.count(F.lit(1)).alias("nr")
    )
    cross = (
        _null_safe_key_join(left, right)
        .groupBy("segment", "profile")
        .agg(F.sum(F.col("nl") * F.col("nr")).alias("n"))
        .select(F.lit("cross").alias("kind"), "segment", "profile", F.col("n").cast("bigint").alias("n"))
    )
    has_pairs = cross.agg((F.count(F.lit(1)) > 0).alias("__any"))
    seg_rows = subj.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("segment").alias("kind"), "segment", F.lit(None).cast("string").alias("profile"), "n"
    )
    prof_rows = nts.groupBy("profile").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("profile").alias("kind"), F.lit(None).cast("string").alias("segment"), "profile", "n"
    )
    fallback = seg_rows.unionByName(prof_rows).crossJoin(F.broadcast(has_pairs)).where(~F.col("__any")).drop("__any")
    return cross.unionByName(fallback)


def symptom_profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comorbidity segments cross-counted against symptom profiles; the report is stored."""
    report = profile_report(read_table(spark, data_dir, "cohort"), _notes(spark, data_dir))
    return store(report, f"{output_dir(spark, 'symptom_profile_report', out_dir)}/report")


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs return.

SYMPTOM_PROFILE_SQL = (
    "coalesce(nullif(concat_ws(',', "
    + ", ".join(
        f"CASE WHEN contains(lower(coalesce(Symptoms, '')), '{k}') THEN '{tag}' END"
        for k, tag in (
            ("runny nose", "rhinorrhea"),
            ("sneezing", "sneezing"),
            ("nasal congestion", "congestion"),
            ("congestion", "congestion"),
            ("eye itching", "eye_itching"),
            ("itchy eyes", "eye_itching"),
        )
    )
    + "), ''), 'other')"
)

SYMPTOM_TAGS_SQL = f"SELECT note_id, {SYMPTOM_PROFILE_SQL} AS profile FROM symptom_notes"

TOP_SYMPTOM_PROFILES_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, profile))::INT AS rank, profile, n FROM (
  SELECT {SYMPTOM_PROFILE_SQL} AS profile, count(*)::BIGINT AS n FROM symptom_notes GROUP BY 1)
ORDER BY n DESC, profile LIMIT 5
"""


def _demographic_match_sql() -> str:
    from atopica.plans.cohort import GENDER_KEY_SQL

    return f"""
WITH l AS (SELECT round_even(AGE_START_YEARS, 0)::BIGINT AS age, {GENDER_KEY_SQL.format(g="GENDER_FACTOR")} AS gender, count(*) AS n_cohort
           FROM cohort WHERE ALLERGIC_RHINITIS_START IS NOT NULL GROUP BY ALL),
r AS (SELECT Age AS age, {GENDER_KEY_SQL.format(g="Gender")} AS gender, count(*) AS n_notes FROM symptom_notes GROUP BY ALL)
SELECT l.age, l.gender, l.n_cohort::BIGINT AS n_cohort, r.n_notes::BIGINT AS n_notes, (l.n_cohort * r.n_notes)::BIGINT AS pairs
FROM l JOIN r ON l.age IS NOT DISTINCT FROM r.age AND l.gender IS NOT DISTINCT FROM r.gender
"""


DEMOGRAPHIC_MATCH_SQL = _demographic_match_sql()
