"""Per-group ranking that stays balanced when one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 32,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, ranked 1..k.

    Stage one ranks inside (group, salt) sub-groups, so a hot group is spread over
    ``salt_buckets`` tasks and each keeps at most k rows; stage two ranks the at most
    ``salt_buckets * k`` survivors per group. ``order_by`` must be a total order within a group;
    the salt is a hash of the whole row, so the result is deterministic.
    """
    groups = list(group_by)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    first = (
        df.withColumn("__salt", salt)
        .withColumn("__r1", F.row_number().over(Window.partitionBy(*groups, "__salt").orderBy(*order_by)))
        .where(F.col("__r1") <= k)
        .drop("__salt", "__r1")
    )
    ranked = first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by)))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def latest_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_by`` values per group, as a map-side-combined aggregate."""
    columns = [c for c in columns if c not in group_by]
    row = F.struct(*[F.col(c) for c in columns])
    key = F.struct(*[F.col(c) for c in order_by])
    picked = df.groupBy(*group_by).agg(F.max_by(row, key).alias("__row"))
    return picked.select(*group_by, *[F.col("__row")[c].alias(c) for c in columns])
