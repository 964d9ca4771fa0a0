"""Keeping the segment model up to date: how far requests have moved from its cohort, and retraining on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atopica.operators import classify
from atopica.operators import clustering as cl
from atopica.operators.features import CLIN8, clinical_features, rhinitis_patients
from atopica.plans import classifier, segments
from atopica.plans.common import output_dir, store
from atopica.plans.requests import validated
from atopica.plans.scoring import mark_complete, new_version, newest_model, publish_model
from atopica.session import run_dir
from atopica.sources.tables import read_table

CUTOFF = "2025-07-01"
# New requests that are needed for another training.
LEAST_NEW = 1000
REPORT = "model string, n_train bigint, n_test bigint, accuracy double, f1_weighted double, kept boolean"


def feature_drift(requests: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per month and feature of ``requests``: means, and the greatest distance between its distribution and that of ``subjects``.

    Equal values are counted first, so the running counts go over different values only. Between two values of a month its own
    share stands still, so the greatest distance lies at one of them or just before it.
    """
    entries = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in CLIN8]))
    rows = requests.select("month", entries).unionByName(subjects.select(F.lit(None).cast("date").alias("month"), entries))
    counts = rows.groupBy("month", "feature", "x").agg(F.count("*").alias("n"))
    known = F.when(F.col("x").isNotNull(), F.col("n")).otherwise(0)
    subject = F.when(F.col("month").isNull(), known).otherwise(0)
    feature, own = Window.partitionBy("feature"), Window.partitionBy("feature", "month")
    placed = counts.withColumns({
        "known": known, "upto": F.sum(known).over(own.orderBy("x")), "total": F.sum(known).over(own),
        "subjects_upto": F.sum(subject).over(feature.orderBy("x")), "subjects_here": F.sum(subject).over(Window.partitionBy("feature", "x")),
        "subjects_total": F.sum(subject).over(feature), "subjects_sum": F.sum(subject * F.col("x")).over(feature),
    }).where("month is not null")

    def distance(upto, subjects_upto):
        return F.abs(F.try_divide(upto, F.col("total")) - F.try_divide(subjects_upto, F.col("subjects_total")))

    at = distance(F.col("upto"), F.col("subjects_upto"))
    before = distance(F.col("upto") - F.col("known"), F.col("subjects_upto") - F.col("subjects_here"))
    return placed.groupBy("month", "feature").agg(
        F.sum("n").alias("n"), F.try_divide(F.sum(F.col("x") * F.col("n")), F.sum("known")).alias("mean"),
        F.max(F.try_divide("subjects_sum", "subjects_total")).alias("cohort_mean"),
        F.max(F.when(F.col("x").isNotNull(), F.greatest(at, before))).alias("distance"),
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of each month's valid requests have moved away from the rhinitis subjects of the cohort."""
    requests = validated(read_table(spark, data_dir, "score_requests")).where("valid")
    subjects = clinical_features(rhinitis_patients(read_table(spark, data_dir, "cohort")))
    return feature_drift(requests.withColumn("month", F.trunc(F.to_date("requested_at"), "month")), subjects)


def refresh_model(spark: SparkSession, data_dir: str, registry: str, cutoff: str = CUTOFF, least: int = LEAST_NEW) -> DataFrame:
    """Retrain the newest model in ``registry`` with the valid requests before ``cutoff``, and compare both on the later ones.

    With fewer than ``least`` earlier requests nothing is trained. The retrained model becomes the registry's newest version only if
    it is right more often. What is right is told by the clustering that the current model was trained on.
    """
    current = newest_model(spark, registry)
    clustering = segments.load_model(spark, f"{current}/segments/model")
    cluster = cl.nearest_centroid(cl.scaled_array(clustering["features"], clustering["scaler"]), clustering["centroids"]).cast("int")
    out = run_dir(spark, "model-refresh")
    requests = validated(read_table(spark, data_dir, "score_requests")).where("valid")
    columns = [*CLIN8, cluster.alias("cluster")]
    asked = store(requests.select(F.concat(F.lit("request "), "request_id").alias("key"), "requested_at", *columns), f"{out}/requests")
    early = F.col("requested_at") < F.lit(cutoff).cast("timestamp_ntz")
    new, tests = asked.where(early).drop("requested_at"), asked.where(~early)

    bundle = classify.load_bundle(spark, f"{current}/classifier")
    models, sizes = {"current": bundle}, {"current": bundle["scores"]["rows"]}
    if new.count() >= least:
        subjects = segments.feature_table(spark, data_dir, out).select(F.concat(F.lit("subject "), "SUBJECT_ID").alias("key"), *columns)
        rows = store(subjects.unionByName(new), f"{out}/training")
        models["retrained"], sizes["retrained"] = classifier.fit_classifier(rows, "key", classifier.TEST_SHARE), rows.count()

    report = {}
    for name, model in models.items():
        scored = classify.predict_boosted(tests, model).select(F.lit(name).alias("fold"), F.col("cluster").alias("truth"), F.col("predicted").alias("pred"))
        report[name] = classifier.fold_metrics(scored).select("n_test", "accuracy", "f1_weighted").first() or (0, None, None)
    better = "retrained" in report and (report["retrained"][1] or 0) > (report["current"][1] or 0)
    if better:
        version = new_version()
        scores = {"rows": sizes["retrained"], "test_accuracy": report["retrained"][1], "best_iteration": classifier.best_round(models["retrained"])}
        classify.save_bundle(f"{registry}/{version}/classifier", models["retrained"], bundle["label_map"], scores)
        segments.save_model(spark, f"{registry}/{version}/segments/model", **clustering)
        mark_complete(spark, registry, version)
    return spark.createDataFrame([(name, sizes[name], *row, (name == "retrained") == better) for name, row in report.items()], REPORT)


def model_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = CUTOFF) -> DataFrame:
    """Train the segment model on the cohort, then refresh it with the requests that have come in."""
    out = output_dir(spark, "model_refresh", out_dir)
    publish_model(spark, data_dir, f"{out}/models")
    return refresh_model(spark, data_dir, f"{out}/models", cutoff)
