"""A first look at the source tables: some rows, and what each column holds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atopica.plans.common import output_dir, store
from atopica.sources.tables import read_table

TABLES = (
    "cohort", "diary_panel", "diary", "env_daily", "symptom_notes", "score_requests",
    "score_history", "air_feed", "forecast_feed", "pollen_feed", "stations", "segment_guide",
)
PREVIEW_ROWS = 5
HASH_BYTES = 32


def preview(table: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first rows of a table; Spark stops reading once it has them."""
    return table.sparkSession.createDataFrame(table.take(rows), table.schema)


def _digest(field: T.StructField) -> Column:
    """The same for equal values only, and at most as long as a hash; null for missing values.

    Shorter texts stand for themselves, so they can't meet the hash of a long one.
    """
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        # Adding 0 turns -0.0 into 0.0.
        value = F.when(~F.isnan(value), value + F.lit(0.0))
    text = F.to_json(value) if isinstance(field.dataType, T.ArrayType) else value.cast("string")
    return F.when(F.octet_length(text) < HASH_BYTES, text.cast("binary")).otherwise(F.unhex(F.sha2(text, 8 * HASH_BYTES)))


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: rows, missing values, different values, and rows with the commonest value. A table without rows has zeros.

    Equal values are counted before they are compared, so a value that fills a column is added up where it is read.
    """
    fields = list(enumerate(table.schema, 1))
    names = table.sparkSession.createDataFrame([(i, f.name) for i, f in fields], "position int, column string")
    digests = table.select(*[_digest(f).alias(str(i)) for i, f in fields])
    values = digests.select(F.inline(F.array(*[F.struct(F.lit(i).alias("position"), F.col(str(i)).alias("value")) for i, _ in fields])))
    counts = values.groupBy("position", "value").agg(F.count("*").alias("n"))
    known = F.col("value").isNotNull()
    found = counts.groupBy("position").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(~known, F.col("n"))).alias("n_missing"),
        F.count_if(known).alias("n_distinct"), F.max(F.when(known, F.col("n"))).alias("n_top"),
    )
    return names.join(found, "position", "left").na.fill(0)


def source_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None, tables: Sequence[str] = TABLES) -> DataFrame:
    """Profile every column of the source tables; the first rows of each table are stored beside the result."""
    out = output_dir(spark, "source_profile", out_dir)
    profiles = []
    for name in tables:
        table = read_table(spark, data_dir, name)
        store(preview(table), f"{out}/preview/{name}")
        profiles.append(column_profile(table).select(F.lit(name).alias("table"), "*"))
    return store(reduce(DataFrame.unionByName, profiles), f"{out}/profile")
