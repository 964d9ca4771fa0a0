"""Classification jobs: the segment classifier (boosted trees on the clinical features), its
stratified cross-validation, scoring with the saved bundle, feature importance, the diary
sequence classifier, and the end-to-end offline training run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.functions.labels import SEGMENTS
from atopica.operators import classify, sampling
from atopica.operators.features import CLIN8
from atopica.plans import diary as diary_jobs
from atopica.plans import history, segments
from atopica.plans.common import output_dir, store
from atopica.sources.tables import read_table

CLASSES = (0, 1, 2)
FOLDS = 5
VALIDATION_SHARE = 0.2
TEST_SHARE = 0.1


def _training_table(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, dict[int, str]]:
    """Feature table with the segmentation cluster as target, and the cluster label map; the segmentation is stored."""
    table, label_map = segments.store_segments(segments.feature_table(spark, data_dir, out), f"{out}/segments")
    return table.drop("cluster_label"), label_map


def fit_classifier(table: DataFrame, key: str = "SUBJECT_ID", test_share: float = 0.0) -> dict:
    """The segment classifier of ``table``; by hash of the key, a fifth of the rows decides when it stops and ``test_share`` is left out."""
    place = classify.hashed_share(key)
    return classify.fit_boosted(table.where(place < 1 - test_share), CLIN8, "cluster", CLASSES, place < VALIDATION_SHARE)


def segment_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the boosted-tree segment classifier, save it as a bundle, score the training subjects."""
    out = output_dir(spark, "segment_classifier", out_dir)
    return train_and_save(*_training_table(spark, data_dir, out), out)


def train_and_save(table: DataFrame, label_map: dict[int, str], out: str) -> DataFrame:
    """Fit the classifier to ``table``, save it with its accuracy on each part of the rows, and return the table's scores.

    The test rows neither trained the model nor decided when it stops.
    """
    model = fit_classifier(table, test_share=TEST_SHARE)
    scored = store(classify.predict_boosted(table, model).select("SUBJECT_ID", "cluster", "predicted", "p0", "p1", "p2", "confidence"), f"{out}/scores")
    right, place = (F.col("predicted") == F.col("cluster")).cast("double"), classify.hashed_share("SUBJECT_ID")
    valid, test = place < VALIDATION_SHARE, place >= 1 - TEST_SHARE
    scores = scored.agg(
        F.avg(F.when(~valid & ~test, right)).alias("train_accuracy"), F.avg(F.when(valid, right)).alias("validation_accuracy"),
        F.avg(F.when(test, right)).alias("test_accuracy"), F.count_if(test).alias("test_rows"), F.count("*").alias("rows"),
    ).first().asDict()
    classify.save_bundle(f"{out}/classifier", model, label_map, {**scores, "best_iteration": best_round(model)})
    return scored


def best_round(model: dict) -> int:
    return model["rounds"].where("kept").count()


def classifier_learning_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log loss of the segment classifier after every round of its training, and which rounds the saved model keeps."""
    out = output_dir(spark, "classifier_learning_curve", out_dir)
    train_and_save(*_training_table(spark, data_dir, out), out)
    return spark.read.parquet(f"{out}/classifier/rounds").select("round", "train_loss", "valid_loss", "kept")


def score_with_bundle(spark: SparkSession, records: DataFrame, bundle_path: str) -> DataFrame:
    """Class id, label ('cluster N' when unmapped), probabilities and confidence to 4 decimals."""
    meta = classify.load_bundle(spark, bundle_path)
    scored = classify.predict_boosted(records, meta)
    labels = F.create_map(*[F.lit(x) for k, v in meta["label_map"].items() for x in (int(k), v)])
    classes = meta["classes"]
    return scored.select(
        *[c for c in records.columns if c not in meta["features"]],
        F.col("predicted").alias("class_id"),
        F.coalesce(F.try_element_at(labels, F.col("predicted")), F.concat(F.lit("cluster "), F.col("predicted").cast("string"))).alias("label"),
        *[F.bround(F.col(f"p{c}"), 4).alias(f"p{c}") for c in classes],
        F.bround("confidence", 4).alias("confidence"),
    )


def classifier_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the rhinitis feature table with a freshly saved classifier bundle."""
    out = output_dir(spark, "classifier_scores", out_dir)
    table, label_map = _training_table(spark, data_dir, out)
    classify.save_bundle(f"{out}/classifier", fit_classifier(table), label_map)
    return score_with_bundle(spark, table.drop("cluster"), f"{out}/classifier")


def feature_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None, quantile: float = 0.6) -> DataFrame:
    """Features ranked by their share of the gain of all splits; top three named and
    those at or above the ``quantile`` of importances flagged."""
    out = output_dir(spark, "feature_importance", out_dir)
    imps = classify.importances(fit_classifier(_training_table(spark, data_dir, out)[0]))
    cut = float(np.quantile(imps, quantile))
    order = sorted(range(len(CLIN8)), key=lambda i: (-imps[i], i))
    rows = [(r + 1, CLIN8[i], float(imps[i]), r < 3, bool(imps[i] >= cut)) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double, top3 boolean, above_quantile boolean")


def classifier_cross_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = FOLDS, seed: int = 42) -> DataFrame:
    """Five stratified folds: accuracy, weighted F1 and best iteration per fold, mean and spread;
    the summed confusion matrix is stored."""
    out = output_dir(spark, "classifier_cross_validation", out_dir)
    return cross_validate(_training_table(spark, data_dir, out)[0], out, k, seed)


def cross_validate(table: DataFrame, out: str, k: int = FOLDS, seed: int = 42) -> DataFrame:
    """``classifier_cross_validation`` of a table with the classifier's features and target."""
    spark = table.sparkSession
    folded = store(sampling.stratified_folds(table, "SUBJECT_ID", "cluster", k, seed), f"{out}/folds")

    def fit_and_test(fold: int) -> tuple[int, int]:
        model = fit_classifier(folded.where(F.col("fold") != fold))
        scored = classify.predict_boosted(folded.where(F.col("fold") == fold), model)
        store(scored.select(F.col("cluster").alias("truth"), F.col("predicted").alias("pred")), f"{out}/predictions/fold={fold + 1}")
        return fold + 1, best_round(model)

    # The folds don't depend on each other, so their Spark jobs run side by side.
    with ThreadPoolExecutor(k) as pool:
        stats = list(pool.map(inheritable_thread_target(spark)(fit_and_test), range(k)))
    allp = spark.read.parquet(f"{out}/predictions")
    conf = allp.groupBy("truth", "pred").agg(F.count(F.lit(1)).alias("n"))
    store(conf, f"{out}/confusion")
    per_fold = fold_metrics(allp)
    best = spark.createDataFrame(stats, "fold int, best_iteration int")
    per_fold = per_fold.join(best, "fold").select(
        F.col("fold").cast("string").alias("fold"), "n_test", "accuracy", "f1_weighted", "best_iteration"
    )
    summary = per_fold.agg(
        F.sum("n_test").alias("n_test"),
        F.avg("accuracy").alias("acc_mean"),
        F.avg("f1_weighted").alias("f1_mean"),
        F.stddev_pop("accuracy").alias("acc_std"),
        F.stddev_pop("f1_weighted").alias("f1_std"),
    )
    tail = summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("mean").alias("fold"), F.col("n_test"), F.col("acc_mean").alias("accuracy"), F.col("f1_mean").alias("f1_weighted"), F.lit(None).cast("int").alias("best_iteration")),
                F.struct(F.lit("std").alias("fold"), F.col("n_test"), F.col("acc_std").alias("accuracy"), F.col("f1_std").alias("f1_weighted"), F.lit(None).cast("int").alias("best_iteration")),
            )
        )
    )
    return per_fold.unionByName(tail)


def fold_metrics(preds: DataFrame) -> DataFrame:
    """Per fold: n_test, accuracy and support-weighted F1 (undefined ratios count as 0)."""
    cells = preds.groupBy("fold", "truth", "pred").agg(F.count(F.lit(1)).alias("n"))
    per_class = []
    for c in CLASSES:
        tp = F.sum(F.when((F.col("truth") == c) & (F.col("pred") == c), F.col("n")).otherwise(0))
        predicted = F.sum(F.when(F.col("pred") == c, F.col("n")).otherwise(0))
        support = F.sum(F.when(F.col("truth") == c, F.col("n")).otherwise(0))
        per_class += [tp.alias(f"tp{c}"), predicted.alias(f"pr{c}"), support.alias(f"su{c}")]
    agg = cells.groupBy("fold").agg(
        F.sum("n").alias("n_test"), F.sum(F.when(F.col("truth") == F.col("pred"), F.col("n")).otherwise(0)).alias("correct"), *per_class
    )
    f1_terms = []
    for c in CLASSES:
        p = F.when(F.col(f"pr{c}") > 0, F.col(f"tp{c}") / F.col(f"pr{c}")).otherwise(0.0)
        r = F.when(F.col(f"su{c}") > 0, F.col(f"tp{c}") / F.col(f"su{c}")).otherwise(0.0)
        f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)
        f1_terms.append(f1 * F.col(f"su{c}"))
    weighted = sum(f1_terms, F.lit(0.0)) / F.col("n_test")
    return agg.select("fold", F.col("n_test").cast("bigint"), (F.col("correct") / F.col("n_test")).alias("accuracy"), weighted.alias("f1_weighted"))


def sequence_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42, max_iter: int = 200) -> DataFrame:
    """A perceptron on the ten-day diary sequences; per-class metrics on held-out test users."""
    out = output_dir(spark, "sequence_classifier", out_dir)
    seqs = diary_jobs.build_sequences(read_table(spark, data_dir, "diary"), read_table(spark, data_dir, "diary_panel"))
    split = sampling.stratified_split(seqs.where(F.col("label_id").isNotNull()), "user_id", "label", seed=seed)
    data = store(
        split.select("user_id", "label", F.col("label_id").cast("double").alias("y"), array_to_vector(F.flatten("steps")).alias("features"), "split"),
        f"{out}/data",
    )
    n_in = len(data.first()["features"]) if data.first() is not None else 40
    mlp = MultilayerPerceptronClassifier(layers=[n_in, 64, len(SEGMENTS)], maxIter=max_iter, seed=seed, labelCol="y", featuresCol="features")
    model = mlp.fit(data.where(F.col("split") == "train"))
    model.write().overwrite().save(f"{out}/model")
    test = model.transform(data.where(F.col("split") == "test"))
    names = F.create_map(*[F.lit(x) for i, s in enumerate(SEGMENTS) for x in (float(i), s)])
    pairs = test.select(F.col("label").alias("truth"), F.try_element_at(names, F.col("prediction")).alias("pred"))
    return history.report_from_confusion(history.confusion_counts(pairs))


def model_training_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build features, segment, check holdout stability, train and cross-validate the
    classifier; every table, model and report is stored under one run folder.

    Returns one row per step with where its output went and its headline figure.
    """
    out = output_dir(spark, "model_training_run", out_dir)
    features = segments.feature_table(spark, data_dir, out)
    seg, label_map = segments.store_segments(features, f"{out}/segments")
    drift = segments.drift_report(features, f"{out}/holdout")
    clf = train_and_save(seg.drop("cluster_label"), label_map, f"{out}/classifier")
    cv = cross_validate(seg.drop("cluster_label"), f"{out}/cross_validation")
    store(drift, f"{out}/holdout/report")
    store(cv, f"{out}/cross_validation/report")
    rows = [
        ("features", f"{out}/features", "subjects", float(seg.count())),
        ("segments", f"{out}/segments/model", "clusters", float(seg.select("cluster").distinct().count())),
        ("holdout", f"{out}/holdout/report", "max_drift", float(drift.agg(F.max("max_drift")).first()[0] or 0.0)),
        ("classifier", f"{out}/classifier/classifier", "train_accuracy", float(clf.agg(F.avg((F.col("predicted") == F.col("cluster")).cast("double"))).first()[0] or 0.0)),
        ("cross_validation", f"{out}/cross_validation/report", "mean_accuracy", float(cv.where(F.col("fold") == "mean").first()["accuracy"] or 0.0)),
    ]
    return spark.createDataFrame(rows, "step string, output string, metric string, value double")
