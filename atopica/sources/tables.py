"""Explicit schemas for the project's tables and a reader that applies them.

Reading with a declared schema keeps types stable across files and lets the Parquet scan prune
columns and push filters without sampling the data. Timestamps are naive UTC wall-clock values
(``timestamp_ntz``), which is how the tables store them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


# Diagnoses recorded in the cohort, in table order; each has <NAME>_START and <NAME>_END ages.
ALLERGENS = ["SHELLFISH", "FISH", "MILK", "SOY", "EGG", "WHEAT", "PEANUT", "SESAME", "TREENUT"]
CONDITIONS = ["ATOPIC_DERM", "ALLERGIC_RHINITIS", "ASTHMA"]

COHORT = _fields(
    ("SUBJECT_ID", L),
    ("BIRTH_YEAR", I),
    ("GENDER_FACTOR", S),
    ("RACE_FACTOR", S),
    ("ETHNICITY_FACTOR", S),
    ("PAYER_FACTOR", S),
    ("ATOPIC_MARCH_COHORT", T.BooleanType()),
    ("AGE_START_YEARS", D),
    ("AGE_END_YEARS", D),
    *[(f"{a}_ALG_{e}", D) for a in ALLERGENS for e in ("START", "END")],
    *[(f"{c}_{e}", D) for c in CONDITIONS for e in ("START", "END")],
    ("FIRST_ASTHMARX", D),
    ("LAST_ASTHMARX", D),
    ("NUM_ASTHMARX", D),
)

DIARY_PANEL = _fields(
    ("user_id", S), ("enrolled_on", T.DateType()), ("birth_year", I), ("gender", S), ("place", S), ("segment", S)
)

DIARY = _fields(
    ("entry_id", L),
    ("date", T.DateType()),
    ("user_id", S),
    ("nasal_discharge", D),
    ("nasal_congestion", D),
    ("sneezing", D),
    ("eye_itching", D),
    ("medication", S),
    ("notes", S),
    ("logged_at", TS),
)

ENV_DAILY = _fields(
    ("date", T.DateType()), ("pm10", D), ("pm25", D), ("temperature", D), ("humidity", D), ("pollen_index", D)
)

SYMPTOM_NOTES = _fields(("note_id", L), ("Age", L), ("Gender", S), ("Symptoms", S), ("Disease", S))

SCORE_REQUESTS = _fields(("request_id", L), ("user_id", S), ("requested_at", TS), ("place", S), ("body", S))

SCORE_HISTORY = _fields(
    ("id", L),
    ("user_id", S),
    ("cluster_label", S),
    ("symptom_rhinorrhea", I),
    ("symptom_congestion", I),
    ("symptom_sneezing", I),
    ("symptom_ocular", I),
    ("pm10", D),
    ("pm25", D),
    ("humidity", D),
    ("temperature", D),
    ("created_at", TS),
)

AIR_FEED = _fields(("payload_id", L), ("station", S), ("fetched_at", TS), ("payload", S))

FORECAST_FEED = _fields(
    ("payload_id", L), ("nx", I), ("ny", I), ("base_date", S), ("base_time", S), ("fetched_at", TS), ("payload", S)
)

POLLEN_FEED = _fields(
    ("payload_id", L), ("area_no", S), ("species", S), ("slot", S), ("fetched_at", TS), ("payload", S)
)

STATIONS = _fields(("place", S), ("station", S), ("nx", I), ("ny", I), ("province", S), ("area_no", S))

SEGMENT_GUIDE = _fields(
    ("label", S), ("ordinal", I), ("legacy_label", S), ("description", S), ("tips", T.ArrayType(S))
)

SCHEMAS: dict[str, T.StructType] = {
    "cohort": COHORT,
    "diary_panel": DIARY_PANEL,
    "diary": DIARY,
    "env_daily": ENV_DAILY,
    "symptom_notes": SYMPTOM_NOTES,
    "score_requests": SCORE_REQUESTS,
    "score_history": SCORE_HISTORY,
    "air_feed": AIR_FEED,
    "forecast_feed": FORECAST_FEED,
    "pollen_feed": POLLEN_FEED,
    "stations": STATIONS,
    "segment_guide": SEGMENT_GUIDE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
