"""Repeatable sampling and splitting.

Every draw is decided by a keyed hash of (seed, key), so results depend on neither row order
nor partitioning. Exact sizes need global ranks; ``global_rank`` computes them without a
single-task window: equal ranges of hash values form buckets, rows are ranked inside each bucket,
and shifted by the row counts of earlier buckets. Hashes are uniform, so the buckets are even. The offset table has one row per
(bucket, group) pair, at most ``buckets + groups`` rows, and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atopica.functions.numbers import seeded_hash

_B = "__bucket"
# Number of values that ``seeded_hash`` can take.
HASHES = 1 << 32


def global_rank(
    df: DataFrame, key: str, seed, partition_by: Sequence[str] = (), rank_col: str = "rank", buckets: int | None = None
) -> DataFrame:
    """Add a 1-based row number in seeded-hash order of ``key`` (ties by the key itself), over the
    table or within each group."""
    part = list(partition_by)
    n = int(buckets or df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    hashed = df.withColumn("__hash", seeded_hash(key, seed))
    bucketed = hashed.withColumn(_B, F.coalesce(F.floor(F.col("__hash") * n / HASHES), F.lit(0)))
    local = bucketed.withColumn("__local", F.row_number().over(Window.partitionBy(_B, *part).orderBy("__hash", key)))
    sizes = bucketed.groupBy(_B, *part).agg(F.count(F.lit(1)).alias("__cnt"))
    across = (Window.partitionBy(*part) if part else Window.partitionBy(F.lit(0))).orderBy(_B)
    before = F.sum("__cnt").over(across.rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(
        F.coalesce(before, F.lit(0)).alias("__off"), *[F.col(c).alias(f"__of_{c}") for c in (_B, *part)]
    )
    same = [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in (_B, *part)]
    ranked = local.join(F.broadcast(offsets), same)
    return ranked.withColumn(rank_col, (F.col("__off") + F.col("__local")).cast("bigint")).select(*df.columns, rank_col)


def exact_sample(df: DataFrame, key: str, n: int, seed=42) -> DataFrame:
    """Exactly min(n, N) distinct rows: the n smallest seeded hashes of ``key``."""
    ranked = global_rank(df, key, seed, rank_col="__r")
    return ranked.where(F.col("__r") <= n).drop("__r")


def holdout_split(df: DataFrame, key: str, test_share: float = 0.2, seed=42, part_col: str = "part") -> DataFrame:
    """'test' for exactly ceil(test_share * N) rows by seeded hash, 'train' for the rest."""
    ranked = global_rank(df, key, seed, rank_col="__r")
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    return (
        ranked.crossJoin(F.broadcast(total))
        .withColumn(
            part_col,
            F.when(F.col("__r") <= F.ceil(F.col("__n") * F.lit(test_share)), F.lit("test")).otherwise(F.lit("train")),
        )
        .drop("__r", "__n")
    )


def _class_sizes(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))


def stratified_split(
    df: DataFrame, key: str, label: str, test_share: float = 0.15, val_share: float = 0.15, seed=42
) -> DataFrame:
    """Per class of n rows: test ceil(test_share·n), validation ceil(val_share·(n - test)), train the rest."""
    ranked = global_rank(df, key, seed, partition_by=[label], rank_col="__r")
    sizes = _class_sizes(df, label)
    n_test = F.ceil(F.col("__n") * F.lit(test_share))
    n_val = F.ceil((F.col("__n") - n_test) * F.lit(val_share))
    return (
        ranked.join(F.broadcast(sizes), label)
        .withColumn(
            "split",
            F.when(F.col("__r") <= n_test, F.lit("test"))
            .when(F.col("__r") <= n_test + n_val, F.lit("validation"))
            .otherwise(F.lit("train")),
        )
        .drop("__r", "__n")
    )


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed=42, fold_col: str = "fold") -> DataFrame:
    """Fold 0..k-1 dealt round-robin in seeded-hash order within each class: sizes differ by <= 1."""
    ranked = global_rank(df, key, seed, partition_by=[label], rank_col="__r")
    return ranked.withColumn(fold_col, F.pmod(F.col("__r") - 1, F.lit(k)).cast("int")).drop("__r")


def bootstrap_weights(df: DataFrame, key: str, rounds: int = 50, seed=42) -> DataFrame:
    """Per round, N draws with replacement from the N rows of ``df``, as (round, key, weight).

    Draw j of round r picks the row whose hash rank is xxhash64(seed, r, j) mod N + 1; the
    draws are generated by ``spark.range`` and joined to the ranked rows on that index.
    """
    spark = df.sparkSession
    ranked = global_rank(df.select(key), key, seed, rank_col="__idx")
    n = ranked.count()
    if n == 0:
        return spark.createDataFrame([], f"round int, {key} {dict(df.dtypes)[key]}, weight int")
    draws = spark.range(0, rounds * n).select(
        (F.col("id") / F.lit(n)).cast("int").alias("round"),
        (F.pmod(F.xxhash64(F.lit(str(seed)), F.col("id")), F.lit(n)) + 1).alias("__idx"),
    )
    return (
        draws.join(ranked, "__idx")
        .groupBy("round", key)
        .agg(F.count(F.lit(1)).cast("int").alias("weight"))
    )
