"""Scoring-request jobs: validation, assessment of every valid request (segment, guide,
location, air, forecast, severity, risks) and appending the scored records to the history.

The segment of a request comes from its symptom scores and the fixed segment profiles (the
inverse-distance scorer). The environment comes from the archive of parsed responses, of which only
the days around the requests are read; the lookups are the calendar-bounded as-of joins of ``plans.environment``.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atopica.functions.requests import FIELD_NAMES, validate_frame
from atopica.functions.scores import SCORE_COLUMNS, risk_rules, severity, severity_band
from atopica.functions.times import to_local
from atopica.operators.profiles import profile_probabilities
from atopica.plans import environment as env
from atopica.plans.archive import archive_path, needed_readings, update_archive
from atopica.plans.common import output_dir, store
from atopica.session import run_dir, storage_root
from atopica.sources.tables import SCORE_HISTORY, read_table

# History ids of scored requests have this bit set.
REQUEST_IDS = 1 << 62
HISTORY_LOG = T.StructType([T.StructField("request_id", T.LongType()), *SCORE_HISTORY.fields, T.StructField("created_date", T.DateType())])
# Stored in the history when a reading is missing at scoring time.
HISTORY_DEFAULTS = {"pm10": 0.0, "pm25": 0.0, "humidity": 50.0, "temperature": 20.0}


def validated(requests: DataFrame) -> DataFrame:
    """Requests with ``valid``, ``reasons`` and the typed request fields."""
    checked = validate_frame(requests, "body")
    return checked.select(
        "request_id", "user_id", "requested_at", "place", "valid", "reasons", *FIELD_NAMES
    )


def validate_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every request checked against the schema; valid requests and rejects are stored apart."""
    out = output_dir(spark, "validate_requests", out_dir)
    checked = store(validated(read_table(spark, data_dir, "score_requests")), f"{out}/checked")
    store(checked.where("valid"), f"{out}/valid")
    store(checked.where("NOT valid").select("request_id", "user_id", "requested_at", "reasons"), f"{out}/rejects")
    first = ["request_id", "user_id", "requested_at", "valid", "reasons", "has_asthma", "has_atopic_derm", "has_food_allergy", "food_allergy_count"]
    return checked.select(*first, *[c for c in FIELD_NAMES if c not in first])


def located_requests(requests: DataFrame, stations: DataFrame) -> DataFrame:
    """Valid requests with their local time, station and forecast cell."""
    return located(validated(requests), stations)


def located(checked: DataFrame, stations: DataFrame) -> DataFrame:
    return env.resolve_places(checked.where("valid").withColumn("local_time", to_local("requested_at")), stations, "place")


def enriched(scored: DataFrame, archive: str, guide: DataFrame) -> DataFrame:
    """Located requests that have a ``segment``, with guide, air, forecast, severity and risks.

    The environment comes from the archive at ``archive``. Without a reading its columns stay null and the request is kept.
    """
    readings, hourly = needed_readings(scored.sparkSession, archive, scored)
    with_env = env.next_forecast_for(env.latest_air(scored, readings), hourly)
    entry = guide.select(F.col("label").alias("segment"), "description", "tips")
    known = with_env.join(F.broadcast(entry), "segment", "left").withColumns(
        {
            "severity": severity(),
            "pm10": F.col("air.pm10"),
            "pm25": F.col("air.pm25"),
            "humidity": F.col("forecast.humidity"),
            "temperature": F.col("forecast.temperature"),
        }
    )
    return known.withColumn("risks", risk_rules("segment", "severity", "pm10", "pm25", "humidity", *SCORE_COLUMNS))


def assess(requests: DataFrame, stations: DataFrame, archive: str, guide: DataFrame) -> DataFrame:
    """Score every valid request by the segment profiles and enrich it."""
    return assess_checked(store(validated(requests), run_dir(requests.sparkSession, "requests-checked")), stations, archive, guide)


def assess_checked(checked: DataFrame, stations: DataFrame, archive: str, guide: DataFrame) -> DataFrame:
    """``assess`` for requests that were ``validated`` and stored before."""
    return enriched(profile_probabilities(located(checked, stations)), archive, guide).withColumn("band", severity_band("severity")).select(
        "request_id",
        "user_id",
        "requested_at",
        "segment",
        "confidence",
        "description",
        "tips",
        "place_used",
        "station",
        "fallback",
        F.col("air.reading_time").alias("reading_time"),
        "pm10",
        "pm25",
        F.col("air.o3").alias("o3"),
        F.col("forecast.forecast_time").alias("forecast_time"),
        "temperature",
        "humidity",
        F.col("forecast.precipitation").alias("precipitation"),
        *SCORE_COLUMNS,
        "severity",
        "band",
        "risks",
    )


def history_records(assessed: DataFrame) -> DataFrame:
    """Assessed requests as history rows, with defaults for missing readings.

    The id is the request id in a range of its own, so it is stable and meets no other record's id.
    """
    return assessed.select(
        "request_id",
        F.lit(REQUEST_IDS).bitwiseOR(F.col("request_id")).alias("id"),
        "user_id",
        F.col("segment").alias("cluster_label"),
        *SCORE_COLUMNS,
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in HISTORY_DEFAULTS.items()],
        F.col("requested_at").alias("created_at"),
    )


def history_path(spark: SparkSession, data_dir: str) -> str:
    """The history that all runs over ``data_dir`` share, batch and stream alike."""
    return f"{storage_root(spark)}/history/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history at ``path`` with one record per request.

    Writers that run at once can each append the same request. Every reader then takes the same one of these records.
    """
    keys = ["created_date", "request_id"]
    values = [c for c in HISTORY_LOG.names if c not in keys]
    log = spark.read.schema(HISTORY_LOG).parquet(path)
    return log.groupBy(*keys).agg(F.min(F.struct(*values)).alias("r")).select("request_id", *[f"r.{c}" for c in values], "created_date")


def append_history(records: DataFrame, path: str) -> DataFrame:
    """Append the records of requests that the history at ``path`` does not hold yet; returns all ``records``.

    A repeated or resumed run therefore adds only what is missing. Only the days of the new records are compared.
    """
    spark = records.sparkSession
    dated = store(records.withColumn("created_date", F.to_date("created_at")), run_dir(spark, "history-staged"))
    first, last = dated.agg(F.min("created_date"), F.max("created_date")).first()
    new = dated.dropDuplicates(["request_id"])
    try:
        known = read_history(spark, path).where(F.col("created_date").between(first, last)).select("request_id")
        new = new.join(known, "request_id", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    # Few files per day, while a busy day is still split over several tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    new.repartitionByRange(parts, "created_date", "id").write.mode("append").partitionBy("created_date").parquet(path)
    return dated.drop("request_id", "created_date")


def _assessed(spark: SparkSession, data_dir: str, archive: str) -> DataFrame:
    update_archive(spark, data_dir, archive, ("air", "forecast"))
    tables = {n: read_table(spark, data_dir, n) for n in ("score_requests", "stations", "segment_guide")}
    return assess(tables["score_requests"], tables["stations"], archive, tables["segment_guide"])


def request_assessment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assess every valid request and append the scored records to the history."""
    out = output_dir(spark, "request_assessment", out_dir)
    archive = f"{out_dir}/archive" if out_dir else archive_path(spark, data_dir)
    assessed = store(_assessed(spark, data_dir, archive), f"{out}/assessed")
    append_history(history_records(assessed), f"{out_dir}/history" if out_dir else history_path(spark, data_dir))
    return assessed


def history_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append each scored request to the history, unless the log or the ``score_history`` table has it; returns the records."""
    known = read_table(spark, data_dir, "score_history").select("id")
    archive = f"{out_dir}/archive" if out_dir else archive_path(spark, data_dir)
    records = history_records(_assessed(spark, data_dir, archive)).join(known, "id", "left_anti")
    return append_history(records, f"{out_dir}/history" if out_dir else history_path(spark, data_dir))
