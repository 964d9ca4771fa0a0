"""Multiclass boosted trees, model bundles, and scoring.

Spark reduces the training rows to counts per class for every combination of binned feature values. The number of such cells is
limited by the bins, not by the rows, so one task can boost on them while all rows count. Each round grows one tree with a value
per class in every leaf, and the loss on the validation rows after each round decides which rounds the model keeps.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atopica.session import run_dir, store
from atopica.shipping import ship_by_value

ship_by_value(__name__)

SETTINGS = {
    "rounds": 500, "patience": 50, "learning_rate": 0.05, "depth": 5, "min_rows": 50,
    "row_share": 0.8, "feature_share": 0.8, "bins": 64, "seed": 42,
}
# Added to the second derivatives, so that a leaf without rows has the value 0.
SMOOTHING = 1e-3
ROUND = "round int, train_loss double, valid_loss double, kept boolean, feature array<int>, bin array<int>, leaf array<double>, gain array<double>"


def with_absent_as_zero(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` with a column of 0 for every feature that it lacks."""
    return df.withColumns({c: F.lit(0.0) for c in features if c not in df.columns})


def hashed_share(key: str, seed: int = 42) -> Column:
    """A repeatable number from 0 up to 1 for each key, for dividing rows by shares."""
    return F.pmod(F.xxhash64(F.lit(f"val:{seed}"), F.col(key)), F.lit(1000)) / 1000


def _values(features: Sequence[str]) -> list[Column]:
    """Features as numbers; missing ones count as 0."""
    return [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(f"f{i}") for i, c in enumerate(features)]


def _bin_of(column: str, cuts: Sequence[float]) -> Column:
    """How many of the cuts lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(column))) if cuts else F.lit(0)


def grow_tree(bins: np.ndarray, stats: np.ndarray, features: Sequence[int], n_bins: int, depth: int, min_rows: int):
    """The tree that best explains ``stats`` (rows, then first and second derivatives per class, for each cell).

    Nodes are numbered level by level. A cell goes right if its bin lies above the node's; nodes that don't split send all left.
    Returns feature and bin per node, value per leaf and class, gain per feature, and each cell's leaf.
    """
    k = (stats.shape[1] - 1) // 2
    feature, split = np.zeros(2**depth - 1, int), np.full(2**depth - 1, n_bins)
    gains, node = np.zeros(bins.shape[1]), np.zeros(len(bins), int)

    def score(s):
        return (s[1 : k + 1] ** 2 / (s[k + 1 :] + SMOOTHING)).sum(0)

    for level in range(depth):
        width = 2**level
        here, best = slice(width - 1, 2 * width - 1), np.full(width, 1e-9)
        for j in features:
            place = node * n_bins + bins[:, j]
            sums = np.stack([np.bincount(place, s, width * n_bins).reshape(width, n_bins) for s in stats.T])
            left = sums.cumsum(2)
            total = left[:, :, -1:]
            gain = score(left) + score(total - left) - score(total)
            gain[(left[0] < min_rows) | (total[0] - left[0] < min_rows)] = 0
            top = gain.argmax(1)
            found = gain[np.arange(width), top]
            better = found > best
            feature[here][better], split[here][better], best[better] = j, top[better], found[better]
        np.add.at(gains, feature[here], np.where(split[here] < n_bins, best, 0))
        at = width - 1 + node
        node = 2 * node + (bins[np.arange(len(bins)), feature[at]] > split[at])
    sums = np.stack([np.bincount(node, s, 2**depth) for s in stats.T])
    return feature, split, (sums[1 : k + 1] / (sums[k + 1 :] + SMOOTHING)).T, gains, node


def shares_of(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(1, keepdims=True))
    return weights / weights.sum(1, keepdims=True)


def boost(bins: np.ndarray, train: np.ndarray, valid: np.ndarray, params: dict) -> pd.DataFrame:
    """One row per round of boosting on cells with their ``train`` and ``valid`` rows per class.

    Ends after ``rounds``, or once ``patience`` rounds in a row brought no lower validation loss. The first round with the lowest
    is the last one kept. Without validation rows all rounds run and are kept.
    """
    rng = np.random.default_rng(params["seed"])
    scores, out, best, best_round = np.zeros(train.shape), [], np.inf, 0
    n_features = bins.shape[1]
    for number in range(1, params["rounds"] + 1):
        rows = rng.binomial(train, params["row_share"])
        some = rng.permutation(n_features)[: max(1, round(params["feature_share"] * n_features))]
        shares, n = shares_of(scores), rows.sum(1, keepdims=True)
        stats = np.hstack([n, rows - n * shares, n * shares * (1 - shares)])
        feature, split, leaf, gain, node = grow_tree(bins, stats, some, params["bins"], params["depth"], params["min_rows"])
        leaf = leaf * params["learning_rate"]
        scores += leaf[node]
        logs = np.log(np.maximum(shares_of(scores), 1e-300))
        train_loss, valid_loss = (-(c * logs).sum() / c.sum() if c.sum() else None for c in (train, valid))
        out.append((number, train_loss, valid_loss, True, feature, split, leaf.ravel(), gain))
        if valid_loss is None or valid_loss < best:
            best, best_round = np.inf if valid_loss is None else valid_loss, number
        elif number - best_round >= params["patience"]:
            break
    table = pd.DataFrame(out, columns=["round", "train_loss", "valid_loss", "kept", "feature", "bin", "leaf", "gain"])
    return table.assign(kept=table["round"] <= best_round)


def fit_boosted(rows: DataFrame, features: Sequence[str], label: str, classes: Sequence[int], valid: Column, settings: dict | None = None) -> dict:
    """Boosted trees that predict ``label`` from ``features``. Rows where ``valid`` holds only decide how many rounds are kept.

    An empty table gives a model without trees, for which all classes are equally likely.
    """
    params = SETTINGS | (settings or {})
    names = [f"f{i}" for i in range(len(features))]
    data = rows.select(*_values(features), F.col(label).alias("y"), F.coalesce(valid, F.lit(False)).alias("valid"))
    shares = [i / params["bins"] for i in range(params["bins"] - 1)]
    # Values up to the first cut are in bin 0, those above the last cut in the last bin.
    quantiles = data.where("not valid").agg(*[F.percentile_approx(n, shares, 10000) for n in names]).first()
    cuts = [sorted(set(q or [])) for q in quantiles]
    binned = [_bin_of(n, c).alias(n) for n, c in zip(names, cuts)]
    counts = [F.count_if((F.col("y") == c) & (F.col("valid") == v)).alias(f"{'valid' if v else 'train'}{c}") for v in (False, True) for c in classes]
    cells = data.select(*binned, "y", "valid").groupBy(*names).agg(*counts)

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(names)
        train, valid = (cells[[f"{role}{c}" for c in classes]].to_numpy() for role in ("train", "valid"))
        return boost(cells[names].to_numpy(), train, valid, params)

    rounds = store(cells.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(fit, ROUND), run_dir(rows.sparkSession, "boosting"))
    return {"features": list(features), "classes": [int(c) for c in classes], "cuts": cuts, "rounds": rounds}


def kept_trees(model: dict) -> list:
    """The trees of the kept rounds, in order: at most as many small rows as there are rounds."""
    return model["rounds"].where("kept").orderBy("round").select("feature", "bin", "leaf", "gain").collect()


def predict_boosted(df: DataFrame, model: dict) -> DataFrame:
    """Add p<c> for every class c (they sum to 1), ``predicted`` (the smallest class on ties) and ``confidence``."""
    cuts, classes = model["cuts"], model["classes"]
    trees = [(np.array(t.feature), np.array(t.bin), np.array(t.leaf).reshape(-1, len(classes))) for t in kept_trees(model)]

    def probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            values = np.stack(batch.to_list()) if len(batch) else np.zeros((0, len(cuts)))
            bins = np.stack([np.searchsorted(c, values[:, j], side="left") for j, c in enumerate(cuts)], axis=1)
            # Rows in the same cell get the same scores, so each cell is scored once.
            cells, cell = np.unique(bins, axis=0, return_inverse=True)
            scores, row = np.zeros((len(cells), len(classes))), np.arange(len(cells))
            for feature, split, leaf in trees:
                node = np.zeros(len(cells), int)
                while len(node) and node[0] < len(feature):
                    node = 2 * node + 1 + (cells[row, feature[node]] > split[node])
                scores += leaf[node - len(feature)]
            yield pd.Series(list(shares_of(scores)[cell.ravel()]) if len(cells) else [], dtype=object)

    score = F.pandas_udf(probabilities, "array<double>")
    best = F.array_max("__p")
    return df.withColumn("__p", score(F.array(*_values(model["features"])))).withColumns({
        **{f"p{c}": F.col("__p")[i] for i, c in enumerate(classes)},
        "predicted": F.array(*map(F.lit, classes))[F.array_position("__p", best).cast("int") - 1].cast("int"), "confidence": best,
    }).drop("__p")


def save_bundle(path: str, model: dict, label_map: dict[int, str], scores: dict | None = None) -> None:
    """Save every round with its losses and tree, and a JSON row with features, bins, label map and scores."""
    spark = model["rounds"].sparkSession
    model["rounds"].coalesce(1).write.mode("overwrite").parquet(f"{path}/rounds")
    meta = {c: model[c] for c in ("features", "classes", "cuts")} | {"label_map": {str(k): v for k, v in label_map.items()}, "scores": scores or {}}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load_bundle(spark, path: str) -> dict:
    """The saved model with its label map and scores; raises an error if a part is missing."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
    if not (meta["classes"] and meta["features"] and meta["label_map"]):
        raise ValueError(f"{path}: incomplete bundle")
    return meta | {"rounds": spark.read.parquet(f"{path}/rounds")}


def importances(model: dict) -> np.ndarray:
    """Each feature's share of the gain of all kept trees."""
    gains = sum((np.array(t.gain) for t in kept_trees(model)), np.zeros(len(model["features"])))
    return gains / (gains.sum() or 1.0)
