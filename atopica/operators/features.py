"""Cohort feature derivation: rhinitis selection, comorbidity flags, onset and duration,
atopic march, and seeded symptom scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atopica.functions.labels import rule_segment
from atopica.functions.numbers import clip, keyed_uniform_int

# Food allergies counted as "food allergy" in the features.
FOOD_ALLERGENS = ("PEANUT", "MILK", "EGG", "WHEAT", "SHELLFISH")
ONSET = "ALLERGIC_RHINITIS_START"

CLINICAL_FEATURES = (
    "has_asthma",
    "has_atopic_derm",
    "has_food_allergy",
    "food_allergy_count",
    "rhinitis_onset_age",
    "rhinitis_duration",
    "atopic_march",
)
CLIN8 = CLINICAL_FEATURES + ("is_female",)
SYMPTOM_FEATURES = ("symptom_rhinorrhea", "symptom_congestion", "symptom_sneezing", "symptom_ocular")
# Features the cohort segmentation clusters on.
SEGMENTATION_FEATURES = (
    "has_asthma",
    "has_atopic_derm",
    "has_food_allergy",
    "rhinitis_onset_age",
    "atopic_march",
) + SYMPTOM_FEATURES

# Seeded base symptom scores: (feature, lowest, highest), drawn per subject.
SYMPTOM_BASE = (
    ("symptom_rhinorrhea", 2, 7),
    ("symptom_congestion", 1, 6),
    ("symptom_sneezing", 2, 7),
    ("symptom_ocular", 0, 4),
)


def rhinitis_patients(cohort: DataFrame) -> DataFrame:
    """Subjects with a rhinitis onset; a null start means never diagnosed."""
    return cohort.where(F.col(ONSET).isNotNull())


def clinical_features(cohort: DataFrame) -> DataFrame:
    """Add the eight clinical features and the rule segment to cohort rows.

    rhinitis_duration is END - START floored at 0, and null where END is null.
    """
    food = [F.col(f"{a}_ALG_START") for a in FOOD_ALLERGENS]
    count = sum((f.isNotNull().cast("int") for f in food), F.lit(0))
    duration = F.col("ALLERGIC_RHINITIS_END") - F.col(ONSET)
    earliest_food = F.least(*food)
    march = (earliest_food < F.col("ATOPIC_DERM_START")) & (F.col("ATOPIC_DERM_START") < F.col(ONSET))
    return cohort.withColumns(
        {
            "has_asthma": F.col("ASTHMA_START").isNotNull().cast("int"),
            "has_atopic_derm": F.col("ATOPIC_DERM_START").isNotNull().cast("int"),
            "food_allergy_count": count.cast("int"),
            "has_food_allergy": (count > 0).cast("int"),
            "rhinitis_onset_age": F.col(ONSET),
            "rhinitis_duration": F.when(duration < 0, F.lit(0.0)).otherwise(duration),
            "atopic_march": F.coalesce(march, F.lit(False)).cast("int"),
            "is_female": F.coalesce(F.col("GENDER_FACTOR") == "S1 - Female", F.lit(False)).cast("int"),
            "segment": rule_segment("ASTHMA_START", "ATOPIC_DERM_START"),
        }
    )


def symptom_scores(features: DataFrame, key: str = "SUBJECT_ID") -> DataFrame:
    """Seeded per-subject base scores plus comorbidity bonuses, clipped to 0-10.

    congestion +3 with asthma; sneezing +2 with food allergy and +2 with eczema; ocular +3 with
    food allergy. The base is a keyed hash, so it is the same on every run and partitioning.
    """
    bonus = {
        "symptom_rhinorrhea": F.lit(0),
        "symptom_congestion": F.col("has_asthma") * 3,
        "symptom_sneezing": F.col("has_food_allergy") * 2 + F.col("has_atopic_derm") * 2,
        "symptom_ocular": F.col("has_food_allergy") * 3,
    }
    return features.withColumns(
        {
            name: clip(keyed_uniform_int(key, name, lo, hi) + bonus[name], 0, 10).cast("int")
            for name, lo, hi in SYMPTOM_BASE
        }
    )
