"""Scoring with saved models: requests by the segment model, history records by the diary's symptom patterns.

Trained models live in a registry folder, one version per training run. A version counts once it is complete, and every assessment, in
batch or of a stream's micro-batch, scores with the newest one.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.functions.scores import DIARY_SCORES
from atopica.operators import classify
from atopica.operators import clustering as cl
from atopica.plans import classifier, segments
from atopica.plans.archive import update_archive
from atopica.plans.common import output_dir, store
from atopica.plans.requests import append_history, enriched, history_records, located_requests, validated
from atopica.session import run_dir
from atopica.sources.tables import read_table

log = logging.getLogger(__name__)
NOT_LOADED = (PySparkException, Py4JJavaError, KeyError, TypeError, ValueError)
CLASSES = classifier.CLASSES


def score_with_clustering(records: DataFrame, bundle: dict) -> DataFrame:
    """Add p0, p1, ... from inverse distances to the saved centroids in scaled space, ``predicted`` and ``confidence``."""
    vector = cl.scaled_array(bundle["features"], bundle["scaler"])
    data = classify.with_absent_as_zero(records, bundle["features"]).withColumn("_v", vector)
    weights = [1 / (1 + F.sqrt(sum(((F.col("_v")[i] - x) ** 2 for i, x in enumerate(c)), F.lit(0.0)))) for c in bundle["centroids"]]
    data = data.withColumn("_w", F.array(*weights)).withColumn("_sum", F.aggregate("_w", F.lit(0.0), lambda a, b: a + b))
    return data.withColumns({
        **{f"p{i}": F.col("_w")[i] / F.col("_sum") for i in range(len(weights))},
        "predicted": (F.array_position("_w", F.array_max("_w")) - 1).cast("int"), "confidence": F.array_max("_w") / F.col("_sum"),
    }).select(*records.columns, *[f"p{i}" for i in range(len(weights))], "predicted", "confidence")


def score_with_saved_model(spark: SparkSession, records: DataFrame, classifier_path: str, clustering_path: str) -> DataFrame:
    """``records`` with model_type, cluster_id, cluster_label, p0 to p2 and confidence.

    The classifier scores if its bundle loads whole, else the clustering; if neither loads, its error is raised.
    """
    try:
        meta = classify.load_bundle(spark, classifier_path)
        labels, kind = meta["label_map"], "classifier"
        scored = classify.predict_boosted(classify.with_absent_as_zero(records, meta["features"]), meta)
    except NOT_LOADED as error:
        log.warning("no classifier at %s (%s); scoring with the clustering", classifier_path, type(error).__name__)
        bundle = segments.load_model(spark, clustering_path)
        labels, kind = bundle["label_map"], "kmeans"
        scored = score_with_clustering(records, bundle)
    names = F.create_map(*[F.lit(x) for c, name in labels.items() for x in (int(c), name)])
    label = F.coalesce(F.try_element_at(names, F.col("predicted")), F.concat(F.lit("cluster "), F.col("predicted").cast("string")))
    return scored.select(
        *records.columns, F.lit(kind).alias("model_type"), F.col("predicted").alias("cluster_id"), label.alias("cluster_label"),
        *[F.bround(f"p{c}", 4).alias(f"p{c}") for c in CLASSES], F.bround("confidence", 4).alias("confidence"),
    )


def counted_allergies() -> Column:
    """The food-allergy count that is scored: 0 without a food allergy."""
    return F.when(F.col("has_food_allergy") == 0, 0).otherwise(F.col("food_allergy_count")).cast("int")


def new_version() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"


def mark_complete(spark: SparkSession, registry: str, version: str) -> str:
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.text(f"{registry}/{version}/complete")
    return version


def publish_model(spark: SparkSession, data_dir: str, registry: str) -> str:
    """Train the segment model on the cohort and add it to the registry; returns the version's name."""
    version = new_version()
    classifier.segment_classifier(spark, data_dir, f"{registry}/{version}")
    return mark_complete(spark, registry, version)


def newest_model(spark: SparkSession, registry: str) -> str:
    """Folder of the newest complete version; an error if there is none."""
    return f"{registry}/{spark.read.text(f'{registry}/*/complete').agg(F.max('value')).first()[0]}"


def assess_with_model(requests: DataFrame, stations: DataFrame, guide: DataFrame, registry: str, archive: str) -> DataFrame:
    """Segment by the newest saved model, guide, local environment, severity and risks of every valid request."""
    spark, model = requests.sparkSession, newest_model(requests.sparkSession, registry)
    located = located_requests(requests, stations).withColumn("food_allergy_count", counted_allergies())
    scored = score_with_saved_model(spark, located, f"{model}/classifier", f"{model}/segments/model")
    stored = store(scored.withColumn("segment", F.col("cluster_label")), run_dir(spark, "requests-scored"))
    return enriched(stored, archive, guide)


ASSESSED = ("request_id", "user_id", "cluster_id", "cluster_label", "confidence", "description", "tips", "pm10", "pm25", "temperature", "humidity", "severity", "risks")


def assess_and_append(requests: DataFrame, data_dir: str, registry: str, archive: str, history: str, out: str) -> DataFrame:
    """Assess ``requests`` with all responses that have arrived by now, store the result at ``out``, and append what the history lacks."""
    spark = requests.sparkSession
    update_archive(spark, data_dir, archive, ("air", "forecast"))
    known = store(assess_with_model(requests, read_table(spark, data_dir, "stations"), read_table(spark, data_dir, "segment_guide"), registry, archive), out)
    append_history(history_records(known), history)
    return trained_columns(known)


def trained_columns(assessed: DataFrame) -> DataFrame:
    return assessed.withColumns({"tips": F.coalesce("tips", F.array()), "risks": F.col("risks.level")}).select(*ASSESSED)


def trained_assessment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save the segment model, then assess every valid request with it and append the results to the history."""
    out = output_dir(spark, "trained_assessment", out_dir)
    publish_model(spark, data_dir, f"{out}/models")
    return assess_and_append(read_table(spark, data_dir, "score_requests"), data_dir, f"{out}/models", f"{out}/archive", f"{out}/history", f"{out}/assessed")


def request_model_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Segment of every valid request by the saved model. A food-allergy count without a food allergy counts as 0."""
    out = output_dir(spark, "request_model_scores", out_dir)
    classifier.segment_classifier(spark, data_dir, out)
    requests = validated(read_table(spark, data_dir, "score_requests")).where("valid").withColumn("food_allergy_count", counted_allergies())
    return score_with_saved_model(spark, requests, f"{out}/classifier", f"{out}/segments/model").select(
        "request_id", "food_allergy_count", "model_type", "cluster_id", "cluster_label", *[f"p{c}" for c in CLASSES], "confidence"
    )


def history_symptom_patterns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each history record's symptom pattern by the saved clustering of the diary; null scores count as 0."""
    out = output_dir(spark, "history_symptom_patterns", out_dir)
    segments.diary_symptom_segments(spark, data_dir, out)
    bundle = segments.load_model(spark, f"{out}/model")
    pairs = {"nasal_discharge": "symptom_rhinorrhea", "nasal_congestion": "symptom_congestion", "sneezing": "symptom_sneezing", "eye_itching": "symptom_ocular"}
    records = read_table(spark, data_dir, "score_history").select("id", *[F.col(pairs[c]).cast("double").alias(c) for c in DIARY_SCORES])
    near = cl.nearest_centroid(cl.scaled_array(bundle["features"], bundle["scaler"]), bundle["centroids"])
    names = F.create_map(*[F.lit(x) for c, name in bundle["label_map"].items() for x in (int(c), name)])
    return records.select("id", near.cast("int").alias("cluster")).withColumn("label", names[F.col("cluster")])
