"""Clustering operators: scaled features, K-Means fits, nearest-centroid assignment, exact
Euclidean silhouette, rule and centroid naming, and matched Jaccard agreement.

K-Means runs (starts, values of k, seeds) advance together: each step is one pass over the points in which every task adds up
its points by run and nearest centroid, and only these sums are shuffled and reach the driver. Fits to a sample of bounded size run
side by side instead, one task each.

The silhouette is quadratic in the number of points, so it is only computed on bounded samples:
points are split into blocks, each block task receives the whole sample next to its own points
and sums distances per cluster with NumPy; point pairs are never materialised as rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atopica.shipping import ship_by_value

ship_by_value(__name__)


# ---------------------------------------------------------------------------------------------
# Scaling and assignment (Column expressions)


def fit_scaler(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per feature (one aggregate; model-sized result)."""
    row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)], *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(features)]).first()
    return {c: (float(row[f"m_{i}"] or 0.0), float(row[f"s_{i}"] or 0.0)) for i, c in enumerate(features)}


def scaled_array(features: Sequence[str], scaler: dict[str, tuple[float, float]], null_as_zero: bool = True) -> Column:
    """array<double> of z-scores; a constant feature scores 0; nulls count as 0 before scaling."""
    parts = []
    for c in features:
        mean, sd = scaler[c]
        x = F.col(c).cast("double")
        if null_as_zero:
            x = F.coalesce(x, F.lit(0.0))
        parts.append(F.lit(0.0) if sd == 0 else (x - F.lit(mean)) / F.lit(sd))
    return F.array(*parts)


def nearest_centroid(vec: Column, centroids: np.ndarray) -> Column:
    """0-based id of the nearest centroid by Euclidean distance (ties to the lower id)."""
    dists = []
    for j, c in enumerate(centroids):
        sq = None
        for i, v in enumerate(c):
            term = (vec[i] - F.lit(float(v))) * (vec[i] - F.lit(float(v)))
            sq = term if sq is None else sq + term
        dists.append(F.struct(sq.alias("d"), F.lit(j).alias("id")))
    return F.array_min(F.array(*dists))["id"]


# ---------------------------------------------------------------------------------------------
# K-Means: many runs advance together

# Passes that look for starting centroids, and rows drawn in each, per cluster wanted.
SEARCHES = 3
DRAWN = 2


def spread_centroids(x: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` rows of ``x`` that lie far apart: each is drawn with its weight times the squared distance to the nearest earlier one."""
    rng = np.random.default_rng(seed)
    chosen = [x[rng.choice(len(x), p=weights / weights.sum())]]
    while len(chosen) < k:
        gap = weights * np.min([((x - c) ** 2).sum(1) for c in chosen], axis=0)
        chosen.append(x[rng.choice(len(x), p=gap / gap.sum()) if gap.any() else rng.integers(len(x))])
    return np.array(chosen)


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sums_by_nearest(x: np.ndarray, weights: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """[cluster, d + 2]: the sum of each cluster's points, their weight and their summed squared distance."""
    gaps = np.stack([((x - c) ** 2).sum(1) for c in centroids], axis=1)
    near = gaps.argmin(1)
    member = (near[:, None] == np.arange(len(centroids))) * weights[:, None]
    return np.column_stack([member.T @ x, member.sum(0), member.T @ gaps[np.arange(len(x)), near]])


def cluster_sums(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """``sums_by_nearest`` of all ``points`` (v, n) for each run of ``centroids`` [run, cluster, d].

    Tasks send one table of sums each, whatever the number of rows.
    """
    runs, k, d = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((runs, k, d + 2))
        for batch in batches:
            x, n = _vectors(batch["v"], d), batch["n"].to_numpy()
            total += np.stack([sums_by_nearest(x, n, c) for c in centroids])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = points.select("v", "n").mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    out = np.zeros(runs * k * (d + 2))
    for row in sums.collect():
        out[row["place"]] = row["total"]
    return out.reshape(runs, k, d + 2)


def draw_far_points(points: DataFrame, chosen: np.ndarray, seeds: Sequence[int], count: int, search: int) -> np.ndarray:
    """[run, count, d]: per run, rows drawn from all ``points`` with chances that grow with the squared distance to ``chosen``.

    Every row runs a race whose time depends on its values, the run's seed and its distance; the first ``count`` win. So the draw is the same
    however rows are stored, and one pass serves all runs. With no row chosen yet, all rows have equal chances.
    """
    runs, _, d = chosen.shape
    factors = np.array([np.random.default_rng([seed, search]).integers(1 << 62) * 2 + 1 for seed in seeds], np.uint64)

    def race(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, n = _vectors(batch["v"], d), batch["n"].to_numpy()
            ticket = batch["ticket"].to_numpy().view(np.uint64)
            for r in range(runs):
                gap = np.min([((x - c) ** 2).sum(1) for c in chosen[r]], axis=0) if chosen.shape[1] else np.ones(len(x))
                luck = ((ticket * factors[r] >> np.uint64(12)).astype(float) + 0.5) / 2**52
                with np.errstate(divide="ignore"):
                    time = -np.log(luck) / (n * gap)
                first = np.argsort(time, kind="stable")[:count]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), r)), pa.array(time[first]), batch["v"].take(pa.array(first))], ["run", "time", "v"])

    drawn = points.select("v", "n", F.xxhash64("v", F.lit(search)).alias("ticket")).mapInArrow(race, "run long, time double, v array<double>")
    place = F.row_number().over(Window.partitionBy("run").orderBy("time", "v"))
    # Where fewer rows than wanted exist, the missing places stay infinitely far away.
    out = np.full((runs, count, d), np.inf)
    for row in drawn.withColumn("place", place).where(F.col("place") <= count).collect():
        out[row["run"], row["place"] - 1] = row["v"]
    return out


def settle(sums: Callable[[np.ndarray], np.ndarray], centroids: np.ndarray, tol: float, max_steps: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Move all runs' centroids to the means of their clusters until none moves by more than ``tol``: (centroids, costs).

    ``sums`` adds up the points for the runs that still move. A cluster that empties keeps its centroid.
    """
    cents, costs = centroids.copy(), np.zeros(len(centroids))
    moving = np.arange(len(cents))
    for _ in range(max_steps):
        found = sums(cents[moving])
        size = found[:, :, -2:-1]
        means = np.where(size > 0, found[:, :, :-2] / np.where(size > 0, size, 1), cents[moving])
        costs[moving] = found[:, :, -1].sum(1)
        still = np.isclose(means, cents[moving], rtol=0, atol=tol).all(axis=(1, 2))
        cents[moving] = means
        moving = moving[~still]
        if not len(moving):
            return cents, costs
    raise RuntimeError(f"centroids still move after {max_steps} steps")


def fit_kmeans(df: DataFrame, vec_col: str, plans: Sequence[tuple[int, int]], starts: int = 10) -> tuple[list[np.ndarray], list[float]]:
    """Centroids and cost of the best of ``starts`` fits for each (k, seed) of ``plans``.

    Starting centroids come from all rows: a few passes draw rows far from those drawn before, each drawn row is weighed by the rows nearest to
    it, and ``k`` of them that lie far apart start a fit. The best fit of each plan is refined until its centroids stand still, so every row ends
    nearest to its own cluster's mean. Equal rows are one point with a weight, and nothing depends on how rows are divided over files.
    """
    points = df.groupBy(F.col(vec_col).alias("v")).agg(F.count("*").cast("double").alias("n")).persist()
    try:
        first = points.first()
        if first is None:
            raise ValueError("no rows to cluster")
        seeds = [abs(seed) * starts + j for _, seed in plans for j in range(starts)]
        most = max(k for k, _ in plans)
        drawn = draw_far_points(points, np.zeros((len(seeds), 0, len(first["v"]))), seeds, 1, 0)
        for search in range(1, SEARCHES + 1):
            drawn = np.concatenate([drawn, draw_far_points(points, drawn, seeds, DRAWN * most, search)], axis=1)
        weights = cluster_sums(points, drawn)[:, :, -2]
        # Plans with fewer clusters are filled up with centroids that no row is nearest to.
        cents = np.full((len(seeds), most, drawn.shape[2]), np.inf)
        for r, seed in enumerate(seeds):
            k, real = plans[r // starts][0], weights[r] > 0
            cents[r, :k] = spread_centroids(drawn[r, real], weights[r, real], k, seed)
        cents, costs = settle(lambda c: cluster_sums(points, c), cents, 1e-3)
        best = [i * starts + int(costs[i * starts : (i + 1) * starts].argmin()) for i in range(len(plans))]
        cents, costs = settle(lambda c: cluster_sums(points, c), cents[best], 1e-12)
    finally:
        points.unpersist()
    return [c[:k] for c, (k, _) in zip(cents, plans)], costs.tolist()


def fit_sample(
    sample: DataFrame, vec_col: str, plans: Sequence[tuple[int, int]], starts: int = 10, weights_col: str | None = None
) -> tuple[list[np.ndarray], list[float]]:
    """``fit_kmeans`` for a sample of bounded size: each plan is fitted by a task of its own that holds the whole sample.

    With ``weights_col``, an array per row, plan i weighs each row by item i.
    """
    spark = sample.sparkSession
    weights = F.col(weights_col) if weights_col else F.array(F.lit(1))
    held = sample.select(F.col(vec_col).alias("v"), weights.cast("array<double>").alias("w")).orderBy("v", "w").toArrow()
    if not len(held):
        raise ValueError("no rows to cluster")
    x, w = (_vectors(held[c].combine_chunks(), len(held[c][0])) for c in ("v", "w"))
    shared = spark.sparkContext.broadcast((x, w))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        x, w = shared.value
        for i in (int(i) for batch in batches for i in batch["id"]):
            (k, seed), n = plans[i], w[:, i if weights_col else 0]
            near = lambda cents: np.stack([sums_by_nearest(x, n, c) for c in cents])
            cents, costs = settle(near, np.stack([spread_centroids(x, n, k, abs(seed) * starts + j) for j in range(starts)]), 1e-3)
            cents, costs = settle(near, cents[[costs.argmin()]], 1e-12)
            yield pd.DataFrame({"id": [i], "centroids": [cents[0].tolist()], "cost": [float(costs[0])]})

    fits = spark.range(0, len(plans), numPartitions=len(plans)).mapInPandas(fit, "id long, centroids array<array<double>>, cost double")
    rows = sorted(fits.collect(), key=lambda r: r["id"])
    return [np.array(r["centroids"]) for r in rows], [r["cost"] for r in rows]


def fit_kmeans_best(df: DataFrame, vec_col: str, k: int, starts: int = 10, seed: int = 42) -> np.ndarray:
    """Centroids of the best of ``starts`` fits."""
    return fit_kmeans(df, vec_col, [(k, seed)], starts)[0][0]


def with_clusters(df: DataFrame, vec_col: str, fits: Sequence[np.ndarray]) -> DataFrame:
    """``df`` repeated per fit, with ``run`` (the fit's position) and ``cluster``."""

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        x = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, fits[0].shape[1]))
        near = [np.stack([((x - c) ** 2).sum(1) for c in fit], axis=1).argmin(1) for fit in fits]
        return pd.Series(list(np.stack(near, axis=1)))

    return df.select("*", F.posexplode(nearest(F.col(vec_col))).alias("run", "cluster"))


# ---------------------------------------------------------------------------------------------
# NumPy kernels for bounded samples (run inside tasks)


def silhouette_values(x: np.ndarray, labels: np.ndarray, ref_x: np.ndarray, ref_labels: np.ndarray, block: int = 512) -> np.ndarray:
    """Silhouette of each row of ``x`` against the reference points (which include the rows).

    a: mean Euclidean distance to the other members of its cluster; b: smallest mean distance
    to another cluster; s = (b - a) / max(a, b); 0 for a single-member cluster or a = b = 0.
    """
    ids = np.unique(ref_labels)
    if len(ids) < 2:
        return np.full(len(x), np.nan)
    pos = {c: i for i, c in enumerate(ids)}
    counts = np.array([(ref_labels == c).sum() for c in ids], dtype=float)
    out = np.empty(len(x))
    for s in range(0, len(x), block):
        xb = x[s : s + block]
        d = np.sqrt(np.maximum(((xb[:, None, :] - ref_x[None, :, :]) ** 2).sum(2), 0.0))
        sums = np.stack([d[:, ref_labels == c].sum(1) for c in ids], axis=1)
        own = np.array([pos[c] for c in labels[s : s + block]])
        own_n = counts[own]
        a = np.where(own_n > 1, sums[np.arange(len(xb)), own] / np.maximum(own_n - 1, 1), 0.0)
        means = sums / counts[None, :]
        means[np.arange(len(xb)), own] = np.inf
        b = means.min(1)
        denom = np.maximum(a, b)
        sil = np.where((own_n > 1) & (denom > 0), (b - a) / np.where(denom > 0, denom, 1.0), 0.0)
        out[s : s + block] = sil
    return out


def best_matching_jaccard(a: np.ndarray, b: np.ndarray, k: int, weights: np.ndarray | None = None) -> float:
    """Mean Jaccard over the one-to-one matching with the largest total overlap (ties: higher
    mean Jaccard); an empty union scores 0."""
    w = np.ones(len(a)) if weights is None else np.asarray(weights, dtype=float)
    overlap = np.zeros((k, k))
    np.add.at(overlap, (a.astype(int), b.astype(int)), w)
    sa, sb = overlap.sum(1), overlap.sum(0)
    best = None
    for perm in itertools.permutations(range(k)):
        inter = np.array([overlap[i, perm[i]] for i in range(k)])
        union = np.array([sa[i] + sb[perm[i]] - overlap[i, perm[i]] for i in range(k)])
        jac = np.where(union > 0, inter / np.where(union > 0, union, 1.0), 0.0).mean()
        key = (inter.sum(), jac)
        if best is None or key > best:
            best = key
    return float(best[1])


# ---------------------------------------------------------------------------------------------
# Silhouettes and agreement between clusterings


SIL_RESULT = T.StructType([T.StructField("group", T.LongType()), T.StructField("n", T.LongType()), T.StructField("s_sum", T.DoubleType()), T.StructField("n_labels", T.IntegerType())])


def silhouette(points: DataFrame, key: str, vec_col: str, label_col: str, group_col: str | None = None, blocks: int = 8) -> DataFrame:
    """Mean exact Euclidean silhouette per group (or overall): columns group, n, silhouette.

    Each of ``blocks`` tasks per group receives the group's whole sample next to its own share of
    points, so the sample size bounds every task; pairs are summed in NumPy, never emitted.
    """
    g = F.col(group_col) if group_col else F.lit(0).cast("bigint")
    base = points.select(g.cast("bigint").alias("group"), F.col(key).alias("key"), F.col(vec_col).alias("v"), F.col(label_col).cast("long").alias("label"))
    base = base.withColumn("own", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"))
    rep = base.withColumn("blk", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def per_block(pdf: pd.DataFrame) -> pd.DataFrame:
        ref_x = np.array(pdf["v"].tolist(), dtype=float)
        ref_l = pdf["label"].to_numpy()
        mine = (pdf["own"] == pdf["blk"]).to_numpy()
        n_labels = len(np.unique(ref_l))
        if not mine.any():
            return pd.DataFrame({"group": [], "n": [], "s_sum": [], "n_labels": []})
        vals = silhouette_values(ref_x[mine], ref_l[mine], ref_x, ref_l)
        return pd.DataFrame({"group": [int(pdf["group"].iloc[0])], "n": [int(mine.sum())], "s_sum": [float(np.nansum(vals))], "n_labels": [n_labels]})

    parts = rep.groupBy("group", "blk").applyInPandas(per_block, SIL_RESULT)
    return parts.groupBy("group").agg(
        F.sum("n").alias("n"),
        F.when(F.max("n_labels") >= 2, F.sum("s_sum") / F.sum("n")).alias("silhouette"),
    )


def matched_jaccard(labelled: DataFrame, k: int, base_col: str = "base", weight_col: str = "weight") -> DataFrame:
    """(run, jaccard): per run, how well its clusters agree with the base clusters, counting each row ``weight`` times.

    Rows are added up by run and pair of clusters first, so a task sees k * k numbers per run.
    """

    def score(overlap: pd.DataFrame) -> pd.DataFrame:
        jaccard = best_matching_jaccard(overlap["base"].to_numpy(), overlap["cluster"].to_numpy(), k, overlap["n"].to_numpy())
        return pd.DataFrame({"run": [int(overlap["run"].iloc[0])], "jaccard": [jaccard]})

    overlaps = labelled.groupBy("run", F.col(base_col).alias("base"), "cluster").agg(F.sum(weight_col).cast("double").alias("n"))
    return overlaps.groupBy("run").applyInPandas(score, "run int, jaccard double")


def squared_silhouette(df: DataFrame, vec: str, label: str) -> float | None:
    """Mean silhouette by squared Euclidean distance over all rows; null with fewer than two clusters."""
    if df.select(label).distinct().limit(2).count() < 2:
        return None
    points = df.select(array_to_vector(vec).alias("features"), F.col(label).cast("double").alias("prediction"))
    return ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(points)


# ---------------------------------------------------------------------------------------------
# Naming


# Segment names in order of precedence, each with the cluster means that earn it (any one above its limit).
SEGMENT_RULES = {
    "asthma_combined": {"has_asthma": 0.8},
    "atopic_march": {"has_food_allergy": 0.7, "atopic_march": 0.3},
}
OTHER_SEGMENT = "respiratory"


def name_by_rules(means: dict[int, dict[str, float]]) -> dict[int, str]:
    """Name clusters by ``SEGMENT_RULES``: in id order, each takes the first name still free that its
    means, rounded to 3 decimals, earn; clusters that earn none are ``OTHER_SEGMENT``."""
    free = dict(SEGMENT_RULES)

    def earned(mean: dict[str, float]) -> str:
        fits = [name for name, limits in free.items() if any(round(mean.get(c) or 0.0, 3) > top for c, top in limits.items())]
        if not fits:
            return OTHER_SEGMENT
        free.pop(fits[0])
        return fits[0]

    return {cluster: earned(means[cluster]) for cluster in sorted(means)}


def name_by_centroids(centroids: np.ndarray, congestion_idx: int, ocular_idx: int) -> dict[int, str]:
    """'congestion' goes to the cluster highest in congestion, 'hypersensitive' to the highest in ocular symptoms
    among the others; the rest are 'runny_sneezing'. Ties go to the lower cluster id."""
    names: dict[int, str] = {}
    for name, column in (("congestion", congestion_idx), ("hypersensitive", ocular_idx)):
        ranked = np.argsort(-centroids[:, column], kind="stable").tolist()
        names[next(c for c in ranked if c not in names)] = name
    return {c: names.get(c, "runny_sneezing") for c in range(len(centroids))}


def label_map_frame(spark, names: dict[int, str]) -> DataFrame:
    return spark.createDataFrame([(int(k), v) for k, v in names.items()], "cluster int, cluster_label string")
