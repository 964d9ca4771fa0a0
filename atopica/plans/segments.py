"""Segmentation jobs: clustering rhinitis patients and diary entries, choosing and comparing k,
and testing how stable the segments are (holdout drift, seed sweeps, bootstrap Jaccard).

Fits to all rows advance together in each pass over them; fits to a bounded sample run side by side (see
``operators.clustering``). Only model-sized values (centroids, scalers, per-cluster means) and such samples reach the driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.functions.labels import RULE_SEGMENTS
from atopica.functions.scores import DIARY_SCORES
from atopica.operators import clustering as cl
from atopica.operators import sampling
from atopica.operators.features import CLIN8, CLINICAL_FEATURES, SEGMENTATION_FEATURES, clinical_features, rhinitis_patients
from atopica.plans.cohort import build_feature_table
from atopica.plans.common import output_dir, store
from atopica.sources.tables import read_table

SEGMENT_K = 3
STARTS = 10
SEED = 42
SAMPLE_N = 10000
# Seeds of the seed-stability sweep.
STABILITY_SEEDS = (0, 7, 13, 21, 42, 55, 77, 88, 99, 123)


def save_model(spark: SparkSession, path: str, **bundle) -> None:
    """Write a model bundle (centroids, scaler, features, label map, scores) as one JSON row."""
    payload = json.dumps(bundle, default=lambda o: o.tolist() if isinstance(o, np.ndarray) else str(o))
    spark.createDataFrame([(payload,)], "bundle string").coalesce(1).write.mode("overwrite").text(path)


def load_model(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def feature_table(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    return store(build_feature_table(read_table(spark, data_dir, "cohort")), f"{out}/features")


def segment_features(features: DataFrame, k: int = SEGMENT_K, starts: int = STARTS, seed: int = SEED):
    """Cluster the feature table on the segmentation features; returns (labelled, bundle)."""
    spark = features.sparkSession
    feats = list(SEGMENTATION_FEATURES)
    scaler = cl.fit_scaler(features, feats)
    data = features.withColumn("v", cl.scaled_array(feats, scaler))
    cents = cl.fit_kmeans_best(data, "v", k, starts=starts, seed=seed)
    assigned = data.withColumn("cluster", cl.nearest_centroid(F.col("v"), cents).cast("int"))
    rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in feats]).collect()
    names = cl.name_by_rules({int(r["cluster"]): {c: r[c] for c in feats} for r in rows})
    labelled = assigned.join(F.broadcast(cl.label_map_frame(spark, names)), "cluster", "left")
    bundle = {
        "kind": "kmeans",
        "features": feats,
        "scaler": {c: list(v) for c, v in scaler.items()},
        "centroids": cents.tolist(),
        "label_map": {str(c): n for c, n in names.items()},
    }
    return labelled, bundle


def store_segments(features: DataFrame, out: str) -> tuple[DataFrame, dict[int, str]]:
    """Cluster the feature table; store model, cluster sizes and labelled subjects below ``out``.

    Returns the subjects with the classifier's features, cluster and cluster_label, and the label of each cluster.
    """
    spark = features.sparkSession
    labelled, bundle = segment_features(features)
    result = store(labelled.select("SUBJECT_ID", *CLIN8, "cluster", "cluster_label"), f"{out}/labelled")
    save_model(spark, f"{out}/model", **bundle)
    sizes = result.groupBy("cluster", "cluster_label").agg(F.count(F.lit(1)).alias("n"))
    total = result.agg(F.count(F.lit(1)).alias("__t"))
    store(sizes.crossJoin(F.broadcast(total)).withColumn("share", F.col("n") / F.col("__t")).drop("__t"), f"{out}/sizes")
    return result, {int(c): name for c, name in bundle["label_map"].items()}


def cohort_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three segments of rhinitis patients on nine scaled features, named by rules and stored."""
    out = output_dir(spark, "cohort_segments", out_dir)
    return store_segments(feature_table(spark, data_dir, out), out)[0].select("SUBJECT_ID", "cluster", "cluster_label")


def diary_symptom_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = SEGMENT_K) -> DataFrame:
    """Three symptom patterns over diary entries, named by their centroids; the model is stored."""
    out = output_dir(spark, "diary_symptom_segments", out_dir)
    diary = read_table(spark, data_dir, "diary")
    usable_cond = F.lit(True)
    for c in DIARY_SCORES:
        usable_cond = usable_cond & F.col(c).isNotNull() & ~F.isnan(c)
    usable = store(diary.where(usable_cond).select("entry_id", *DIARY_SCORES), f"{out}/usable")
    scaler = cl.fit_scaler(usable, DIARY_SCORES)
    data = usable.withColumn("v", cl.scaled_array(DIARY_SCORES, scaler))
    cents = cl.fit_kmeans_best(data, "v", k, starts=STARTS, seed=SEED)
    names = cl.name_by_centroids(cents, DIARY_SCORES.index("nasal_congestion"), DIARY_SCORES.index("eye_itching"))
    save_model(
        spark,
        f"{out}/model",
        kind="kmeans",
        features=list(DIARY_SCORES),
        scaler={c: list(v) for c, v in scaler.items()},
        centroids=cents.tolist(),
        label_map={str(c): n for c, n in names.items()},
    )
    vec = cl.scaled_array(DIARY_SCORES, scaler, null_as_zero=False)
    assigned = diary.withColumn(
        "cluster", F.when(usable_cond, cl.nearest_centroid(vec, cents)).cast("int")
    ).join(F.broadcast(cl.label_map_frame(spark, names).withColumnRenamed("cluster_label", "label")), "cluster", "left")
    return assigned.select("entry_id", "cluster", "label")


def _scaled_clinical(spark: SparkSession, data_dir: str, features=CLINICAL_FEATURES) -> tuple[DataFrame, dict]:
    """Rhinitis subjects with the clinical features, scaled over all of them (nulls as 0)."""
    feats = clinical_features(rhinitis_patients(read_table(spark, data_dir, "cohort")))
    feats = feats.select("SUBJECT_ID", "segment", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    scaler = cl.fit_scaler(feats, list(features))
    return feats.withColumn("v", cl.scaled_array(list(features), scaler)), scaler


def silhouette_score(spark: SparkSession, data_dir: str, n: int = SAMPLE_N, seed: int = SEED) -> DataFrame:
    """Euclidean silhouette of the rule segments on the fixed sample of scaled clinical features."""
    data, _ = _scaled_clinical(spark, data_dir)
    ids = F.create_map(*[F.lit(x) for i, name in enumerate(RULE_SEGMENTS) for x in (name, i)])
    sample = sampling.exact_sample(data, "SUBJECT_ID", n, seed).withColumn("label", ids[F.col("segment")])
    sil = cl.silhouette(sample, "SUBJECT_ID", "v", "label")
    total = sample.agg(F.count(F.lit(1)).alias("n"))
    return total.join(sil.select("silhouette"), how="left").select("n", "silhouette")


def _fit_sample(sample: DataFrame, plans: list[tuple[int, int]]) -> tuple[DataFrame, DataFrame]:
    """Fit each (k, seed) on the sample: (run, k, seed, inertia, silhouette), and the sample with run and cluster."""
    fits, costs = cl.fit_sample(sample, "v", plans, STARTS)
    labelled = cl.with_clusters(sample, "v", fits)
    rows = [(i, k, seed, cost) for i, ((k, seed), cost) in enumerate(zip(plans, costs))]
    runs = sample.sparkSession.createDataFrame(rows, "run int, k int, seed long, inertia double")
    scores = cl.silhouette(labelled, "SUBJECT_ID", "v", "cluster", group_col="run").select(F.col("group").cast("int").alias("run"), "silhouette")
    return runs.join(scores, "run"), labelled


def choose_k(spark: SparkSession, data_dir: str, out_dir: str | None = None, ks=range(2, 9), n: int = SAMPLE_N, seed: int = SEED) -> DataFrame:
    """Inertia and silhouette of the best fit for each k on the scaled sample; flags the first
    k with the highest silhouette."""
    data, _ = _scaled_clinical(spark, data_dir)
    out = output_dir(spark, "choose_k", out_dir)
    sample = store(sampling.exact_sample(data, "SUBJECT_ID", n, seed).select("SUBJECT_ID", "v"), f"{out}/sample")
    fits, _ = _fit_sample(sample, [(k, seed) for k in ks])
    res = store(fits.select("k", "inertia", "silhouette"), f"{out}/fits")
    best = res.agg(F.min_by("k", F.struct((-F.col("silhouette")).alias("s"), F.col("k"))).alias("best_k"))
    return res.crossJoin(best).withColumn("best", F.col("k") == F.col("best_k")).orderBy("k")


def compare_k(spark: SparkSession, data_dir: str, out_dir: str | None = None, ks=(2, 3, 4), n: int = SAMPLE_N, seed: int = SEED) -> DataFrame:
    """For each k: sizes, shares and feature means of a full-data fit with its sample silhouette,
    and the silhouette of a refit on the sample."""
    out = output_dir(spark, "compare_k", out_dir)
    scaled, _ = _scaled_clinical(spark, data_dir)
    data = store(scaled, f"{out}/scaled")
    sample = store(sampling.exact_sample(data, "SUBJECT_ID", n, seed).select("SUBJECT_ID", "v"), f"{out}/sample")
    plans = [(k, seed) for k in ks]
    fits, _ = cl.fit_kmeans(data, "v", plans, STARTS)
    k_of_run = F.array(*[F.lit(k) for k in ks])[F.col("run")]
    sizes = cl.with_clusters(data, "v", fits).groupBy(k_of_run.alias("k"), "cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.bround(F.avg(c), 3).alias(f"{c}_mean") for c in CLINICAL_FEATURES]
    )
    total = data.agg(F.count(F.lit(1)).alias("rows"))
    of_sample = cl.silhouette(cl.with_clusters(sample, "v", fits), "SUBJECT_ID", "v", "cluster", group_col="run")
    of_sample = of_sample.withColumn("run", F.col("group").cast("int")).select(k_of_run.alias("k"), F.col("silhouette").alias("sample_silhouette"))
    refits, _ = _fit_sample(sample, plans)
    return (
        sizes.crossJoin(total).withColumn("share", F.col("n") / F.col("rows"))
        .join(of_sample, "k", "left").join(refits.select("k", F.col("silhouette").alias("refit_silhouette")), "k", "left")
        .select("k", "cluster", "n", "share", *[f"{c}_mean" for c in CLINICAL_FEATURES], "sample_silhouette", "refit_silhouette")
    )


def _mix_scaled(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    return _scaled(feature_table(spark, data_dir, out))


def _scaled(feats: DataFrame) -> DataFrame:
    scaler = cl.fit_scaler(feats, list(SEGMENTATION_FEATURES))
    return feats.withColumn("v", cl.scaled_array(list(SEGMENTATION_FEATURES), scaler))


def drift_verdict(max_drift) -> F.Column:
    m = F.col(max_drift) if isinstance(max_drift, str) else max_drift
    return F.when(m < 0.05, F.lit("very stable")).when(m < 0.10, F.lit("stable")).otherwise(F.lit("unstable"))


def holdout_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = SEGMENT_K, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """Fit on 80% of subjects, assign the other 20%, and compare cluster shares and silhouettes.

    Both silhouettes use squared distances, which takes one pass over all subjects of a part.
    """
    out = output_dir(spark, "holdout_drift", out_dir)
    return drift_report(feature_table(spark, data_dir, out), out, k, test_share, seed)


def drift_report(features: DataFrame, out: str, k: int = SEGMENT_K, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    """``holdout_drift`` of a feature table; the split is stored below ``out``."""
    spark = features.sparkSession
    split = sampling.holdout_split(_scaled(features), "SUBJECT_ID", test_share, seed)
    data = store(split.select("SUBJECT_ID", "v", "part"), f"{out}/split")
    cents = cl.fit_kmeans_best(data.where(F.col("part") == "train"), "v", k, starts=STARTS, seed=seed)
    assigned = data.withColumn("cluster", cl.nearest_centroid(F.col("v"), cents).cast("int"))
    grid = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    counts = assigned.groupBy("cluster").agg(
        F.count_if(F.col("part") == "train").alias("n_train"), F.count_if(F.col("part") == "test").alias("n_test")
    )
    totals = assigned.agg(F.count_if(F.col("part") == "train").alias("__tr"), F.count_if(F.col("part") == "test").alias("__te"))
    shares = (
        grid.join(counts, "cluster", "left")
        .crossJoin(totals)
        .select(
            "cluster",
            (F.coalesce("n_train", F.lit(0)) / F.col("__tr")).alias("train_share"),
            (F.coalesce("n_test", F.lit(0)) / F.col("__te")).alias("test_share"),
        )
        .withColumn("drift", F.abs(F.col("train_share") - F.col("test_share")))
    )
    sils = spark.range(1).select(
        *[F.lit(cl.squared_silhouette(assigned.where(F.col("part") == p), "v", "cluster")).cast("double").alias(f"{p}_silhouette") for p in ("train", "test")]
    )
    mx = shares.agg(F.max("drift").alias("max_drift"))
    return shares.crossJoin(mx).crossJoin(sils).withColumn("verdict", drift_verdict("max_drift")).orderBy("cluster")


def seed_stability(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = SEGMENT_K, seeds=STABILITY_SEEDS, n: int = SAMPLE_N) -> DataFrame:
    """Refit one sample for each seed: silhouette and sizes per seed, their spread and a verdict."""
    out = output_dir(spark, "seed_stability", out_dir)
    sample = store(sampling.exact_sample(_mix_scaled(spark, data_dir, out), "SUBJECT_ID", n, SEED).select("SUBJECT_ID", "v"), f"{out}/sample")
    fits, labelled = _fit_sample(sample, [(k, s) for s in seeds])
    sizes = labelled.groupBy("run").pivot("cluster", list(range(k))).count()
    per_seed = store(fits.select("run", "seed", "silhouette").join(sizes, "run"), f"{out}/seeds")
    summary = per_seed.agg(
        F.avg("silhouette").alias("mean_silhouette"),
        F.stddev_pop("silhouette").alias("std_silhouette"),
        F.min("silhouette").alias("min_silhouette"),
        F.max("silhouette").alias("max_silhouette"),
    ).withColumn(
        "verdict",
        F.when(F.col("std_silhouette") < 0.01, F.lit("very robust")).when(F.col("std_silhouette") < 0.02, F.lit("stable")).otherwise(F.lit("sensitive")),
    )
    renamed = per_seed.select("seed", "silhouette", *[F.coalesce(F.col(str(c)), F.lit(0)).alias(f"size_{c}") for c in range(k)])
    return renamed.crossJoin(summary).orderBy("seed")


def bootstrap_stability(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = SEGMENT_K, rounds: int = 50, pool_n: int = 5000, seed: int = SEED) -> DataFrame:
    """Refit on bootstrap resamples of a pool and compare each with the base clustering by
    matched Jaccard over the drawn subjects; mean, spread and a verdict."""
    out = output_dir(spark, "bootstrap_stability", out_dir)
    pool = sampling.exact_sample(_mix_scaled(spark, data_dir, out), "SUBJECT_ID", pool_n, seed).select("SUBJECT_ID", "v")
    pool = store(pool, f"{out}/pool")
    base = cl.fit_sample(pool, "v", [(k, seed)], STARTS)[0][0]
    draws = sampling.bootstrap_weights(pool, "SUBJECT_ID", rounds, seed).groupBy("SUBJECT_ID").agg(
        F.map_from_entries(F.collect_list(F.struct("round", "weight"))).alias("drawn")
    )
    times = F.transform(F.sequence(F.lit(0), F.lit(rounds - 1)), lambda r: F.coalesce(F.try_element_at("drawn", r), F.lit(0)))
    points = pool.join(draws, "SUBJECT_ID").select("v", times.alias("times"), cl.nearest_centroid(F.col("v"), base).alias("base"))
    points = store(points, f"{out}/draws")
    fits, _ = cl.fit_sample(points, "v", [(k, r) for r in range(rounds)], starts=5, weights_col="times")
    labelled = cl.with_clusters(points, "v", fits).withColumn("weight", F.col("times")[F.col("run")])
    per_round = store(cl.matched_jaccard(labelled, k), f"{out}/rounds")
    summary = per_round.agg(
        F.avg("jaccard").alias("mean_jaccard"),
        F.stddev_pop("jaccard").alias("std_jaccard"),
        F.min("jaccard").alias("min_jaccard"),
        F.max("jaccard").alias("max_jaccard"),
    ).withColumn(
        "verdict",
        F.when(F.col("mean_jaccard") >= 0.75, F.lit("good")).when(F.col("mean_jaccard") >= 0.60, F.lit("fair")).otherwise(F.lit("low")),
    )
    return per_round.withColumnRenamed("run", "round").crossJoin(summary).orderBy("round")
