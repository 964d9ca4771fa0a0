"""Rewriting the grown scoring history as a clean table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atopica.functions.labels import canonical_segment
from atopica.functions.scores import SCORE_COLUMNS
from atopica.plans.common import output_dir, store
from atopica.sources.tables import read_table

RETRY_SECONDS = 10
MEASURES = ("pm10", "pm25", "humidity", "temperature")
# Records are alike if they are equal in all of these.
ALIKE = ("user_id", "segment", *SCORE_COLUMNS, *MEASURES)


def _chains(pieces: DataFrame, pause, within: Sequence[str] = ()) -> DataFrame:
    """Join pieces of alike records that follow each other within ``pause``; each has its first record, last time and size.

    A chain is kept as its last piece, which knows where the chain began and how many records came before it.
    """
    by_time = Window.partitionBy(*ALIKE, *within).orderBy("first")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag("last").over(by_time)
    marked = pieces.withColumns({"begins": before.isNull() | (F.col("first.created_at") > before + pause), "total": F.sum("n").over(so_far)})
    start = F.when(F.col("begins"), F.struct("first", (F.col("total") - F.col("n")).alias("earlier")))
    known = marked.withColumns({"start": F.last(start, ignorenulls=True).over(so_far), "ends": F.lead("begins", 1, True).over(by_time)})
    return known.where("ends").select(*ALIKE, *within, "start.first", "last", (F.col("total") - F.col("start.earlier")).alias("n"))


def without_retries(records: DataFrame, out: str, seconds: int = RETRY_SECONDS) -> DataFrame:
    """One row per scoring with the number of its records, where a record soon after an alike one repeats it.

    Chains of repeats are found hour by hour, so a user with very many records is spread over tasks. Only chains that touch the
    edge of their hour can go on in another; of these there are at most two per hour.
    """
    pause, hour = F.make_dt_interval(secs=F.lit(seconds)), F.make_dt_interval(hours=F.lit(1))
    # Records with 0.0 and -0.0 are alike; adding 0 makes them one value.
    measures = {c: F.col(c) + F.lit(0.0) for c in MEASURES}
    rows = records.withColumns({"segment": canonical_segment("cluster_label"), **measures}).select(
        *ALIKE, F.struct("created_at", "id").alias("first"), F.col("created_at").alias("last"), F.lit(1).cast("bigint").alias("n"),
        F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour"),
    )
    chains = store(_chains(rows, pause, ["hour"]), f"{out}/chains")
    at_edge = (F.col("first.created_at") <= F.col("hour") + pause) | (F.col("last") + pause >= F.col("hour") + hour)
    whole = chains.where(~at_edge).drop("hour").unionByName(_chains(chains.where(at_edge).drop("hour"), pause))
    return whole.select("first.id", *ALIKE, "first.created_at", F.col("n").alias("n_copies"))


def history_compaction(spark: SparkSession, data_dir: str, out_dir: str | None = None, seconds: int = RETRY_SECONDS) -> DataFrame:
    """The scoring history without retried appends and with one code per segment, written by date."""
    out = output_dir(spark, "history_compaction", out_dir)
    clean = without_retries(read_table(spark, data_dir, "score_history"), out, seconds)
    dated = clean.withColumn("created_date", F.to_date("created_at"))
    # Few files per day, while a busy day is still split over several tasks.
    dated.hint("rebalance", F.col("created_date")).write.mode("overwrite").partitionBy("created_date").parquet(f"{out}/history")
    return spark.read.schema(dated.schema).parquet(f"{out}/history").drop("created_date")
