"""Statistics operators. Each shares one scan across all its columns or pairs: every statistic
is an ordinary aggregate, so Spark computes partial results per task and merges them after a
single small shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atopica.operators.quantiles import exact_quantiles
from atopica.shipping import ship_by_value

ship_by_value(__name__)


def describe(df: DataFrame, columns: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per column: n, mean, sample deviation, min, quartiles and max over non-null values."""
    if approx:
        quartiles = df.agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q") for c in columns])
    else:
        quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75]).toDF(*[f"{c}__q" for c in columns])
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__sd"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs).crossJoin(quartiles)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__sd").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].cast("double").alias("q25"),
            F.col(f"{c}__q")[1].cast("double").alias("q50"),
            F.col(f"{c}__q")[2].cast("double").alias("q75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame, nan_columns: Sequence[str] = ()) -> DataFrame:
    """Per column, in table order: nulls (and NaN for ``nan_columns``) and all rows."""
    nan_set = set(nan_columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        cond = F.col(c).isNull() | F.isnan(c) if c in nan_set else F.col(c).isNull()
        aggs.append(F.count_if(cond).alias(f"{c}__null"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__null").alias("n_null"), F.col("__rows").alias("n_rows"))
        for c in df.columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def pairwise_pearson(df: DataFrame, pairs: Sequence[tuple[str, str]], names=("col_a", "col_b")) -> DataFrame:
    """Per pair (x, y): pairwise-complete n, Pearson r, slope, intercept and the x range.

    r is null when either side is constant (or n < 2); slope and intercept are null when x is
    constant. Each row is expanded into one (pair, x, y) entry per pair with both values
    present, and a single aggregation grouped by pair computes every pair; the expansion feeds
    the map-side partial aggregation directly, so only one small row per pair and task is
    shuffled.
    """
    entries = F.array(
        *[
            F.when(
                F.col(x).isNotNull() & F.col(y).isNotNull(),
                F.struct(F.lit(i).alias("i"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")),
            )
            for i, (x, y) in enumerate(pairs)
        ]
    )
    long = df.select(F.explode(F.array_compact(entries)).alias("e")).select("e.*")
    agg = long.groupBy("i").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.avg("x").alias("ax"),
        F.avg("y").alias("ay"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.min("y").alias("y_min"),
        F.max("y").alias("y_max"),
    )
    return _correlation_rows(agg, pairs, names)


def daily_pearson(rows: DataFrame, table: DataFrame, pairs: Sequence[tuple[str, str]], on: str = "date", names=("col_a", "col_b")) -> DataFrame:
    """``pairwise_pearson`` over ``rows`` joined to ``table`` by ``on``, for pairs whose x is a column of ``table``.

    Such an x is the same for all rows of a day. So the rows are reduced to sums per day, and only these are joined and
    expanded into pairs. The y of a pair may come from either side.
    """

    def sums(n, total, squares, low, high):
        parts = {"n": n, "total": total, "squares": squares, "low": low, "high": high}
        return F.struct(*[c.cast("double").alias(k) for k, c in parts.items()])

    of_rows = [y for y in dict.fromkeys(y for _, y in pairs) if y in rows.columns]
    daily = rows.groupBy(on).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[sums(F.count(y), F.sum(y), F.sum(F.col(y) * F.col(y)), F.min(y), F.max(y)).alias(y) for y in of_rows],
    )

    def y_sums(y: str):
        if y in of_rows:
            return F.col(y)
        v, n = F.col(y), F.col("__rows")
        return F.when(v.isNotNull(), sums(n, n * v, n * v * v, v, v))

    entries = F.array(*[
        F.when(F.col(x).isNotNull() & (y_sums(y)["n"] > 0), F.struct(F.lit(i).alias("i"), F.col(x).cast("double").alias("x"), y_sums(y).alias("y")))
        for i, (x, y) in enumerate(pairs)
    ])
    long = daily.join(table, on).select(F.explode(F.array_compact(entries)).alias("e")).select("e.i", "e.x", "e.y.*")
    agg = long.groupBy("i").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("x")).alias("sx"), F.sum("total").alias("sy"),
        F.sum(F.col("n") * F.col("x") * F.col("x")).alias("xx"), F.sum("squares").alias("yy"), F.sum(F.col("x") * F.col("total")).alias("xy"),
        F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.min("low").alias("y_min"), F.max("high").alias("y_max"),
    )
    centred = agg.select(
        "i", "n", "x_min", "x_max", "y_min", "y_max", (F.col("sx") / F.col("n")).alias("ax"), (F.col("sy") / F.col("n")).alias("ay"),
        (F.col("xx") - F.col("sx") * F.col("sx") / F.col("n")).alias("sxx"),
        (F.col("yy") - F.col("sy") * F.col("sy") / F.col("n")).alias("syy"),
        (F.col("xy") - F.col("sx") * F.col("sy") / F.col("n")).alias("sxy"),
    )
    return _correlation_rows(centred, pairs, names)


def _correlation_rows(agg: DataFrame, pairs: Sequence[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    """One row per pair from its number ``i``, n, means, ranges and sums of centred squares and products.

    A column is constant when its range is empty; its sum of squares need not be exactly 0 then.
    """
    labels = agg.sparkSession.createDataFrame(
        [(i, x, y) for i, (x, y) in enumerate(pairs)], f"i int, {names[0]} string, {names[1]} string"
    )
    full = labels.join(F.broadcast(agg), "i", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    sxx, syy = [F.when(F.col(f"{c}_min") < F.col(f"{c}_max"), F.col(f"s{c}{c}")).otherwise(0.0) for c in "xy"]
    sxy = F.col("sxy")
    # The bounds stand inside the condition: greatest and least skip nulls.
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0)))
    slope = F.when((n >= 2) & (sxx > 0), sxy / sxx)
    return full.select(
        names[0],
        names[1],
        n.cast("bigint").alias("n"),
        r.alias("r"),
        slope.alias("slope"),
        (F.col("ay") - slope * F.col("ax")).alias("intercept"),
        "x_min",
        "x_max",
    )


# Degrees of freedom from which Student's t is taken as normal; p then differs by less than one part in a million.
NORMAL_FROM = 1e7


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularized incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            return h
    raise ArithmeticError(f"no convergence for a={a}, b={b}, x={x}")


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b) for 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def correlation_p_value(r: float | None, n: int | None) -> float | None:
    """Two-sided p of Pearson r under Student's t with n - 2 degrees of freedom."""
    if r is None or n is None or (isinstance(r, float) and math.isnan(r)) or n < 3:
        return None
    dof = n - 2.0
    r2 = min(r * r, 1.0)
    if r2 >= 1.0:
        return 0.0
    if dof > NORMAL_FROM:
        return math.erfc(math.sqrt(r2 / (1.0 - r2) * dof / 2.0))
    return regularized_beta(1.0 - r2, dof / 2.0, 0.5)


@F.pandas_udf(T.DoubleType())
def t_test_p(r: pd.Series, n: pd.Series) -> pd.Series:
    """Vectorised wrapper of ``correlation_p_value`` for aggregated correlation rows."""
    out = [
        correlation_p_value(None if pd.isna(ri) else float(ri), None if pd.isna(ni) else int(ni))
        for ri, ni in zip(r, n)
    ]
    return pd.Series(np.array([np.nan if v is None else v for v in out], dtype="float64"))


def significance_stars(p) -> F.Column:
    p = F.col(p) if isinstance(p, str) else p
    return (
        F.when(p < 0.001, F.lit("***"))
        .when(p < 0.01, F.lit("**"))
        .when(p < 0.05, F.lit("*"))
        .otherwise(F.lit("n.s."))
    )


def equal_width_histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Per column and bin 1..bins: edges, count (empty bins kept) and the column mean.

    Bins split [min, max] into equal widths; the last bin also holds max; min = max puts
    everything in bin 1.
    """
    stats = df.agg(
        *[
            F.struct(F.min(c).alias("lo"), F.max(c).alias("hi"), F.avg(c).alias("mean")).alias(c)
            for c in columns
        ]
    )
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])).alias("x")).select("x.*").where(F.col("v").isNotNull())
    st = stats.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c)["lo"].alias("mn"), F.col(c)["hi"].alias("mx"), F.col(c)["mean"].alias("mean")) for c in columns])).alias("s")
    ).select("s.*")
    width = (F.col("mx") - F.col("mn")) / bins
    binned = (
        long.join(F.broadcast(st), "column")
        .withColumn(
            "bin",
            F.when(F.col("mx") == F.col("mn"), F.lit(1)).otherwise(
                F.least(F.floor((F.col("v") - F.col("mn")) / width).cast("int") + 1, F.lit(bins))
            ),
        )
        .groupBy("column", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = st.crossJoin(F.broadcast(df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))))
    grid = grid.withColumn("lo", F.col("mn") + (F.col("bin") - 1) * width).withColumn(
        "hi", F.when(F.col("bin") == bins, F.col("mx")).otherwise(F.col("mn") + F.col("bin") * width)
    )
    return (
        grid.join(binned, ["column", "bin"], "left")
        .select("column", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean")
    )


def top_values(df: DataFrame, value_col: str, n: int = 5, rank_name: str = "rank") -> DataFrame:
    """The n most frequent non-null values: rank by count descending, ties by value ascending.

    Counting is a map-side-combined aggregation; the ranking runs over one row per distinct
    value, and ``limit`` after the sort becomes a top-k that keeps n rows per task.
    """
    counts = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(value_col).asc()).limit(n)
    w = Window.orderBy(F.col("n").desc(), F.col(value_col).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank_name), value_col, "n")
