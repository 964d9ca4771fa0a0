"""Cleaning operators: ordered fills, keep-first deduplication, IQR clipping, z-scores.

Ordered fills (linear interpolation by row position, forward-then-backward fill) need every row's
nearest non-null neighbours in a given order, possibly across the whole table. A plain window
with no partition key (or a partition key with one hot value) runs in a single task, so
``ordered_fill`` instead:

1. range-partitions the rows on (group keys, order keys) into buckets, which splits a hot group
   across many tasks, and stores them: Spark samples the range bounds anew for every plan that
   repartitions, so rows and carry table must both come from one stored division;
2. fills inside each bucket with ordinary windows over (bucket, group);
3. repairs the bucket edges from a small carry table: only the first and last group of each
   bucket can continue into a neighbouring bucket, so the table has at most two rows per bucket
   and is broadcast with a size bound of ``2 * buckets`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atopica.functions.numbers import nan_to_null
from atopica.operators.quantiles import exact_quantiles
from atopica.session import run_dir, store

_B, _P, _N, _OFF = "__bucket", "__pos", "__npos", "__offset"


def nan_as_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN by null in the given double columns."""
    return df.withColumns({c: nan_to_null(c) for c in columns})


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    method: str = "linear",
    buckets: int | None = None,
) -> DataFrame:
    """Fill nulls in ``columns`` from the nearest non-null values in ``order_by`` order.

    ``method='linear'``: interpolate by row position between the previous and next non-null
    value of the same group; leading and trailing gaps take the nearest value; a group with no
    value stays null. ``method='ffill_bfill'``: previous non-null value, else the next one.
    Rows that tie on every order key share one position, so exact copies get equal results.
    Non-null values are never changed. The row multiset is preserved.
    """
    if method not in ("linear", "ffill_bfill"):
        raise ValueError(f"unknown fill method: {method!r}")
    part = list(partition_by)
    order = list(order_by)
    cols = list(columns)
    n = _bucket_count(df, buckets)

    divided = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in part + order])
    ranged = store(divided.withColumn(_B, F.spark_partition_id()), run_dir(df.sparkSession, "ordered-fill"))
    local = Window.partitionBy(_B, *part).orderBy(*order)
    rows = ranged.withColumn(_P, F.dense_rank().over(local))

    # Per (bucket, group): number of positions and first/last non-null (position, value) per column.
    aggs = [F.max(_P).alias(_N)]
    for c in cols:
        valid = F.when(F.col(c).isNotNull(), F.col(_P))
        aggs += [
            F.min(valid).alias(f"{c}__fp"),
            F.min_by(F.col(c), valid).alias(f"{c}__fv"),
            F.max(valid).alias(f"{c}__lp"),
            F.max_by(F.col(c), valid).alias(f"{c}__lv"),
        ]
    summary = rows.groupBy(_B, *part).agg(*aggs)

    # Only a bucket's first and last group can continue into a neighbouring bucket.
    key = F.struct(*[F.col(c) for c in part]) if part else F.lit(0)
    per_bucket = Window.partitionBy(_B)
    edges = (
        summary.withColumn("__k", key)
        .withColumn("__kmin", F.min("__k").over(per_bucket))
        .withColumn("__kmax", F.max("__k").over(per_bucket))
        .where((F.col("__k") == F.col("__kmin")) | (F.col("__k") == F.col("__kmax")))
        .drop("__k", "__kmin", "__kmax")
    )
    across = Window.partitionBy(*part).orderBy(_B) if part else Window.orderBy(_B)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    after = across.rowsBetween(1, Window.unboundedFollowing)
    edges = edges.withColumn(_OFF, F.coalesce(F.sum(_N).over(before), F.lit(0)))
    carry_cols = [_B, *part, _OFF]
    for c in cols:
        last_valid = F.when(
            F.col(f"{c}__lp").isNotNull(),
            F.struct((F.col(_OFF) + F.col(f"{c}__lp")).alias("p"), F.col(f"{c}__lv").alias("v")),
        )
        first_valid = F.when(
            F.col(f"{c}__fp").isNotNull(),
            F.struct((F.col(_OFF) + F.col(f"{c}__fp")).alias("p"), F.col(f"{c}__fv").alias("v")),
        )
        edges = edges.withColumn(f"{c}__cin", F.last(last_valid, ignorenulls=True).over(before)).withColumn(
            f"{c}__cout", F.first(first_valid, ignorenulls=True).over(after)
        )
        carry_cols += [f"{c}__cin", f"{c}__cout"]
    # Rows without a group key form a group as well, so keys match null-safely.
    keys = {c: f"__key_{i}" for i, c in enumerate([_B, *part])}
    carries = F.broadcast(edges.select(*carry_cols).withColumnsRenamed(keys))
    same_group = [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]
    joined = rows.join(carries, on=same_group, how="left").withColumn("__g", F.coalesce(F.col(_OFF), F.lit(0)) + F.col(_P))
    # Previous and next non-null (position, value) inside the bucket, as flat columns. Both
    # use running frames (the next value runs over the reversed order): a frame that reaches
    # forward to the end of the partition is re-aggregated for every row, which is quadratic.
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    reverse = (
        Window.partitionBy(_B, *part)
        .orderBy(*[F.col(c).desc() for c in order])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    inner = {}
    for c in cols:
        valid_pos = F.when(F.col(c).isNotNull(), F.col("__g"))
        inner[f"{c}__pp"] = F.last(valid_pos, ignorenulls=True).over(upto)
        inner[f"{c}__pv"] = F.last(F.col(c), ignorenulls=True).over(upto)
    joined = joined.withColumns(inner)
    after = {}
    for c in cols:
        valid_pos = F.when(F.col(c).isNotNull(), F.col("__g"))
        after[f"{c}__np"] = F.last(valid_pos, ignorenulls=True).over(reverse)
        after[f"{c}__nv"] = F.last(F.col(c), ignorenulls=True).over(reverse)
    joined = joined.withColumns(after)
    # Fall back to the carries from neighbouring buckets.
    edge = {}
    for c in cols:
        has_prev = F.col(f"{c}__pp").isNotNull()
        has_next = F.col(f"{c}__np").isNotNull()
        edge[f"{c}__pp"] = F.when(has_prev, F.col(f"{c}__pp")).otherwise(F.col(f"{c}__cin")["p"])
        edge[f"{c}__pv"] = F.when(has_prev, F.col(f"{c}__pv")).otherwise(F.col(f"{c}__cin")["v"])
        edge[f"{c}__np"] = F.when(has_next, F.col(f"{c}__np")).otherwise(F.col(f"{c}__cout")["p"])
        edge[f"{c}__nv"] = F.when(has_next, F.col(f"{c}__nv")).otherwise(F.col(f"{c}__cout")["v"])
    joined = joined.withColumns(edge)
    out = {}
    for c in cols:
        pp, pv, np_, nv = (F.col(f"{c}__{k}") for k in ("pp", "pv", "np", "nv"))
        if method == "linear":
            interp = pv + (nv - pv) * F.try_divide((F.col("__g") - pp).cast("double"), (np_ - pp).cast("double"))
            out[c] = (
                F.when(F.col(c).isNotNull(), F.col(c))
                .when(pp.isNotNull() & np_.isNotNull() & (np_ == pp), pv)
                .when(pp.isNotNull() & np_.isNotNull(), interp)
                .otherwise(F.coalesce(pv, nv))
            )
        else:
            out[c] = F.coalesce(F.col(c), pv, nv)
    filled = joined.withColumns(out)
    return filled.select(*df.columns)


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key in ``order_by`` order (exact copies of it count once).

    ``min_by`` over a struct of the row is an ordinary aggregate, so Spark combines it map-side
    before the shuffle and a hot key never gathers its rows in one task.
    """
    others = [c for c in df.columns if c not in keys]
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    rank = F.struct(*order) if len(order) > 1 else order[0]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), rank).alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)


def iqr_fences(
    df: DataFrame, columns: Sequence[str], factor: float = 1.5, approx: bool = False, accuracy: int = 10000
) -> DataFrame:
    """One row with ``<c>__lo`` and ``<c>__hi``: Q1 - factor·IQR and Q3 + factor·IQR per column.

    Exact quartiles interpolate linearly between order statistics; with ``approx=True`` they come from
    ``percentile_approx`` and are values of the column.
    """
    if approx:
        quart = df.agg(*[F.percentile_approx(c, [0.25, 0.75], accuracy).alias(c) for c in columns])
    else:
        quart = exact_quantiles(df, columns, [0.25, 0.75])
    out = []
    for c in columns:
        q1, q3 = F.col(c)[0], F.col(c)[1]
        out += [(q1 - factor * (q3 - q1)).alias(f"{c}__lo"), (q3 + factor * (q3 - q1)).alias(f"{c}__hi")]
    return quart.select(*out)


def clip_to_fences(df: DataFrame, columns: Sequence[str], fences: DataFrame) -> DataFrame:
    """Clip each column into its fences (a one-row frame from ``iqr_fences``); nulls stay null."""
    joined = df.crossJoin(F.broadcast(fences))
    clipped = {
        c: F.when(F.col(c) < F.col(f"{c}__lo"), F.col(f"{c}__lo"))
        .when(F.col(c) > F.col(f"{c}__hi"), F.col(f"{c}__hi"))
        .otherwise(F.col(c))
        for c in columns
    }
    return joined.withColumns(clipped).select(*df.columns)


def clip_report(df: DataFrame, columns: Sequence[str], fences: DataFrame) -> DataFrame:
    """Per column: the fences and how many values fall below and above them."""
    joined = df.crossJoin(F.broadcast(fences))
    aggs = []
    for c in columns:
        aggs += [
            F.first(f"{c}__lo").alias(f"{c}__lo"),
            F.first(f"{c}__hi").alias(f"{c}__hi"),
            F.count_if(F.col(c) < F.col(f"{c}__lo")).alias(f"{c}__below"),
            F.count_if(F.col(c) > F.col(f"{c}__hi")).alias(f"{c}__above"),
        ]
    wide = joined.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__lo`, `{c}__hi`, `{c}__below`, `{c}__above`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (measure, lo, hi, n_below, n_above)")


def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``<c>__mean`` and ``<c>__sd`` (population deviation) per column."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    return df.agg(*aggs)


def apply_standardizer(df: DataFrame, columns: Sequence[str], params: DataFrame, suffix: str = "") -> DataFrame:
    """z = (x - mean) / sd; 0 where sd is 0; null where x is null."""
    joined = df.crossJoin(F.broadcast(params))
    z = {
        f"{c}{suffix}": F.when(F.col(c).isNull(), F.lit(None).cast("double"))
        .when(F.col(f"{c}__sd") == 0, F.lit(0.0))
        .otherwise((F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__sd"))
        for c in columns
    }
    keep = list(dict.fromkeys([*df.columns, *z]))
    return joined.withColumns(z).select(*keep)


def standardizer_params_long(params: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The fitted standardizer as rows (column, mean, sd)."""
    stack = ", ".join(f"'{c}', `{c}__mean`, `{c}__sd`" for c in columns)
    return params.selectExpr(f"stack({len(columns)}, {stack}) as (column, mean, sd)")
