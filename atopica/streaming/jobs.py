"""Structured Streaming jobs that keep results current as stored feeds and records arrive.

Each job reads its table as a file stream, checkpoints progress under the storage root and
writes to sinks that survive restarts without losing or repeating input:

- ``stream_air_conditions``: a stateful aggregation holds one row per station (the latest
  valid reading by a total order, so arrival order does not matter); every micro-batch
  publishes a version of the current table, and unparsable payloads go to an exactly-once file sink.
- ``stream_segment_means``: per (segment, day) counts and means in update mode with a 7-day
  watermark, so state older than the allowance is dropped. Each micro-batch merges its updated rows
  into the previous version of the current table and publishes the result.
- ``stream_trained_assessment``: the same with the newest trained model, so a retrained one is used without a restart.
- ``stream_request_scoring``: each micro-batch of requests runs the batch assessment (validation,
  profile scoring, as-of environment lookups) and is appended to the history that batch runs use too;
  a replayed batch adds only the requests that are missing there.

Current tables are small: a row per station, or per segment and day. A version is one file in a folder of its own, named by
the micro-batch, so readers see it whole or not at all, and a replayed batch writes the same version again.

``availableNow`` runs process everything present and stop; the same queries run continuously
with a processing-time trigger.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.functions.labels import canonical_segment
from atopica.functions.scores import SCORE_COLUMNS
from atopica.plans import environment as env
from atopica.plans import requests as req_jobs
from atopica.plans import scoring
from atopica.plans.archive import archive_path, update_archive
from atopica.plans.common import output_dir, store
from atopica.session import run_dir
from atopica.sources import feeds
from atopica.sources.tables import SCHEMAS, read_table


def stream_source(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream; the path matches a single Parquet file or a folder of them."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def publish_version(table: DataFrame, path: str, epoch: int) -> None:
    """Write the small ``table`` as one file. Its partitions are computed in tasks of their own; only the finished rows meet in one."""
    table.repartition(1).write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest published version, or the newest one before the micro-batch ``before``."""
    epochs = {int(n) for f in spark.read.parquet(path).inputFiles() for n in re.findall(r"/epoch=(\d+)/", f)}
    return spark.read.parquet(f"{path}/epoch={max(e for e in epochs if before is None or e < before)}")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def air_conditions_query(spark: SparkSession, data_dir: str, out: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the air-conditions stream; returns the two running queries (current table, rejects)."""
    readings, rejects = feeds.parse_air(stream_source(spark, data_dir, "air_feed", max_files_per_trigger))
    valid = readings.where(F.col("pm10").isNotNull() & F.col("reading_time").isNotNull())
    order = F.struct("reading_time", "fetched_at", "payload_id", (-F.col("item")).alias("neg_item"))
    latest = valid.groupBy("station").agg(
        F.max_by(F.struct("reading_time", "pm10", "pm25", "o3"), order).alias("r")
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        current = env.with_air_grades(batch.select("station", "r.*")).select(
            "station", "reading_time", "pm10", "pm25", "o3", "pm10_grade", "pm25_grade", "o3_grade", "ozone_alert", "dust_alert"
        )
        publish_version(current, f"{out}/current", epoch)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    q1 = (
        latest.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out}/checkpoints/current")
        .trigger(**trigger)
        .start()
    )
    q2 = (
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/rejects")
        .option("checkpointLocation", f"{out}/checkpoints/rejects")
        .trigger(**trigger)
        .start()
    )
    return q1, q2


def stream_air_conditions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each station's latest valid air reading with grades and alerts, kept by a stream."""
    out = output_dir(spark, "stream_air_conditions", out_dir)
    for q in air_conditions_query(spark, data_dir, out):
        _run(q)
    return newest_version(spark, f"{out}/current")


MEANS_KEYS = ("segment", "day", "window_start")


def segment_means_query(spark: SparkSession, data_dir: str, out: str, available_now: bool = True, max_files_per_trigger: int | None = None, allowance: str = "7 days"):
    """Start the per-segment daily means stream (update mode with an event-time watermark)."""
    history = stream_source(spark, data_dir, "score_history", max_files_per_trigger)
    known = history.withColumn("segment", canonical_segment("cluster_label")).where(F.col("segment").isNotNull())
    timed = known.withColumn("day", F.to_date("created_at")).withColumn("event_time", F.col("created_at").cast("timestamp"))
    agg = (
        timed.withWatermark("event_time", allowance)
        .groupBy("segment", "day", F.window("event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"{c}__sum") for c in SCORE_COLUMNS], *[F.count(c).alias(f"{c}__cnt") for c in SCORE_COLUMNS])
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumn("window_start", F.col("w.start")).drop("w").withColumn("new", F.lit(True))
        if epoch:
            rows = rows.unionByName(newest_version(batch.sparkSession, f"{out}/sums", epoch).withColumn("new", F.lit(False)))
        values = [c for c in rows.columns if c not in (*MEANS_KEYS, "new")]
        merged = rows.groupBy(*MEANS_KEYS).agg(F.max_by(F.struct(*values), "new").alias("r")).select(*MEANS_KEYS, "r.*")
        publish_version(merged, f"{out}/sums", epoch)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out}/checkpoints/means")
        .trigger(**trigger)
        .start()
    )


def current_segment_means(spark: SparkSession, out: str) -> DataFrame:
    """The means per (segment, day) from the newest version of the sums.

    One (segment, day) may straddle two watermark windows when the session clock is not UTC,
    so partial sums are added up across windows before dividing.
    """
    newest = newest_version(spark, f"{out}/sums")
    sums = newest.groupBy("segment", "day").agg(*[F.sum(c).alias(c) for c in newest.columns if c not in MEANS_KEYS])
    return sums.select(
        "segment",
        "day",
        F.col("n").cast("bigint").alias("n"),
        *[(F.col(f"{c}__sum") / F.col(f"{c}__cnt")).alias(c) for c in SCORE_COLUMNS],
    )


def stream_segment_means(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-segment daily mean scores kept current from the history read as a stream."""
    out = output_dir(spark, "stream_segment_means", out_dir)
    _run(segment_means_query(spark, data_dir, out))
    return current_segment_means(spark, out)


def request_scoring_query(
    spark: SparkSession, data_dir: str, out: str, history: str, archive: str, available_now: bool = True, max_files_per_trigger: int | None = None
):
    """Start the request-scoring stream: each micro-batch is assessed and appended to ``history``.

    Air and forecast responses that arrived since the last micro-batch are added to ``archive`` first.
    """
    stations = read_table(spark, data_dir, "stations")
    guide = read_table(spark, data_dir, "segment_guide")
    requests = stream_source(spark, data_dir, "score_requests", max_files_per_trigger)

    def publish(batch: DataFrame, epoch: int) -> None:
        update_archive(spark, data_dir, archive, ("air", "forecast"))
        checked = store(req_jobs.validated(batch), run_dir(spark, "requests-checked"))
        assessed = req_jobs.assess_checked(checked, stations, archive, guide)
        req_jobs.append_history(req_jobs.history_records(assessed), history)
        rejected = checked.where("NOT valid").select("request_id", "user_id", "requested_at", "reasons")
        rejected.write.mode("overwrite").parquet(f"{out}/rejects/epoch={epoch}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        requests.writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{out}/checkpoints/requests")
        .trigger(**trigger)
        .start()
    )


def stream_request_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and score requests as they arrive; returns the history records written."""
    out = output_dir(spark, "stream_request_scoring", out_dir)
    history = f"{out_dir}/history" if out_dir else req_jobs.history_path(spark, data_dir)
    archive = f"{out_dir}/archive" if out_dir else archive_path(spark, data_dir)
    _run(request_scoring_query(spark, data_dir, out, history, archive))
    return req_jobs.read_history(spark, history).drop("request_id", "created_date")


def trained_assessment_query(
    spark: SparkSession, data_dir: str, out: str, registry: str, archive: str, history: str, available_now: bool = True, max_files_per_trigger: int | None = None
):
    """Start the stream that assesses requests with the newest model in ``registry``, which may change while it runs.

    Each micro-batch has a folder of its own below ``out``, so one that is replayed replaces its results.
    """

    def publish(batch: DataFrame, epoch: int) -> None:
        scoring.assess_and_append(batch, data_dir, registry, archive, history, f"{out}/assessed/epoch={epoch}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        stream_source(spark, data_dir, "score_requests", max_files_per_trigger).writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{out}/checkpoints/assessed").trigger(**trigger).start()
    )


def stream_trained_assessment(spark: SparkSession, data_dir: str, out_dir: str, registry: str) -> DataFrame:
    """Assess the requests that have arrived since the last call; returns all results so far."""
    _run(trained_assessment_query(spark, data_dir, out_dir, registry, f"{out_dir}/archive", f"{out_dir}/history"))
    return scoring.trained_columns(spark.read.parquet(f"{out_dir}/assessed"))
