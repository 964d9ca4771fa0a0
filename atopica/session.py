"""Session helpers: building a session and resolving where jobs keep their outputs.

Jobs that store tables, models or reports write below one *storage root*. The root is taken
from the session so that a cluster can point it at shared storage:

1. ``atopica.storage.dir`` if set,
2. else ``spark.checkpoint.dir``,
3. else, in local mode only, ``<spark.sql.warehouse.dir>/atopica``. On a cluster that folder may not be shared, so one of the
   other two must be set.

Every run of a job writes to a fresh sub-folder named after the job and a run token, so a job
never overwrites or removes anything it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "atopica.storage.dir"


def build_session(
    master: str = "local[*]", partitions: int = 8, app: str = "atopica", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def storage_root(spark: SparkSession) -> str:
    """The folder below which jobs write their tables, models and reports."""
    root = spark.conf.get(STORAGE_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"set {STORAGE_CONF} or spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/") + "/atopica"
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{storage_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Write ``df`` to ``path`` (overwriting) and return the stored table read back.

    Reading the written table back cuts the lineage, so later actions on the result do not
    recompute the job.
    """
    writer = df.write.mode("overwrite")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.schema(df.schema).option("header", options.get("header", "true"))
    return reader.load(path)


def spread(df):
    """Repartition ``df`` across all cores when it has fewer input splits than cores.

    Parsing JSON payloads is CPU-bound per row; a small table stored as one file would otherwise
    be parsed by one task. Large inputs already have more splits than cores and pass unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
