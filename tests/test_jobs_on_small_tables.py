"""Jobs on small made-up tables, with expected rows written by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from atopica.operators import stats
from atopica.plans import history, notes, requests
from atopica.sources.tables import SCHEMAS, read_table, table_path
from atopica.streaming import jobs

DAY = [date(2025, 3, d) for d in range(1, 9)]


def table(spark, name, *rows):
    """Rows given as dicts; other columns are null."""
    names = SCHEMAS[name].names
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])


def save(spark, folder, name, *rows):
    table(spark, name, *rows).write.mode("append").parquet(table_path(str(folder), name))


def record(n, user, label, day, score, **more):
    scores = dict.fromkeys(("symptom_rhinorrhea", "symptom_congestion", "symptom_sneezing", "symptom_ocular"), score)
    return {"id": n, "user_id": user, "cluster_label": label, "created_at": datetime(2025, 3, day, 12), **scores, **more}


def test_daily_sums_give_the_correlations_of_joined_rows(spark):
    rows = spark.range(400).selectExpr(
        "id % 9 AS day", "if(id % 7 = 0, null, double(id * id % 11)) AS a", "double(id % 5 + id % 9) AS b", "0.1D AS same"
    )
    days = spark.createDataFrame([(0, 1.5, 2.0), (1, 7.0, None), (2, None, 1.0), (3, 4.0, 3.5), (3, 2.0, 9.0), (8, 0.1, 0.3), (99, 5.0, 5.0)], "day long, x double, y double")
    pairs = [("x", "a"), ("x", "b"), ("y", "a"), ("x", "same"), ("x", "y"), ("x", "x")]
    want = stats.pairwise_pearson(rows.join(days, "day"), pairs).collect()
    got = {(r.col_a, r.col_b): r for r in stats.daily_pearson(rows, days, pairs, on="day").collect()}
    for w in want:
        g = got[w.col_a, w.col_b]
        assert (g.n, g.x_min, g.x_max) == (w.n, w.x_min, w.x_max)
        assert [g.r, g.slope, g.intercept] == pytest.approx([w.r, w.slope, w.intercept], abs=1e-9)
    assert got["x", "same"].r is None
    assert {r.n for r in stats.daily_pearson(rows, days.limit(0), pairs, on="day").collect()} == {0}


def test_users_beside_their_segment(spark, tmp_path):
    save(
        spark, tmp_path, "score_history", record(1, "u", "congestion", 7, 2), record(2, "u", "Respiratory ", 8, 4), record(3, "v", "respiratory", 8, 8),
        record(4, "w", "unheard of", 8, 1), record(5, "v", "respiratory", 1, 10),
    )
    got = {(r.user_id, r.day.day): (r.segment, r.user_score, r.segment_score, r.source) for r in history.compare_to_segment(spark, str(tmp_path), days=2).where("symptom = 'sneezing'").collect()}
    assert got == {("u", 7): ("respiratory", 2.0, None, "history"), ("u", 8): ("respiratory", 4.0, 6.0, "history"), ("v", 8): ("respiratory", 8.0, 6.0, "history")}


def test_guide_and_response(spark, tmp_path):
    save(spark, tmp_path, "score_history", record(1, "u", "hypersensitive", 1, 2), record(2, "u", "unheard of", 1, 2))
    guide = [("respiratory", 1), ("asthma_combined", 2), ("atopic_march", 3)]
    save(spark, tmp_path, "segment_guide", *[{"label": s, "ordinal": n, "description": f"about {s}", "tips": ["b", "a"]} for s, n in guide])
    known, unknown = history.attach_guide(spark, str(tmp_path)).orderBy("id").collect()
    assert tuple(known) == (1, "atopic_march", 3, "about atopic_march", ["b", "a"], True)
    assert tuple(unknown) == (2, None, None, None, [], False)
    answer = history.prediction_response(spark, str(tmp_path)).where("id = 1").first()
    result = answer.result
    assert sum(result.cluster_probs.values()) == pytest.approx(1) and result.confidence == max(result.cluster_probs.values())
    assert (result.cluster_id, result.description) == (dict(guide)[result.cluster_label] - 1, f"about {result.cluster_label}")
    assert answer.status == "success" and answer.summary == f"{result.cluster_label} ({result.confidence * 100:.1f}%)"


def test_profiles_per_segment(spark):
    subject = lambda n, age, **more: {"SUBJECT_ID": n, "AGE_START_YEARS": age, "GENDER_FACTOR": "S0 - Male", "ALLERGIC_RHINITIS_START": 3.0, **more}
    cohort = table(spark, "cohort", subject(1, 4.0), subject(2, 4.2, ASTHMA_START=1.0), subject(3, 9.0), subject(4, 4.0, ALLERGIC_RHINITIS_START=None))
    note = lambda n, age, text: {"note_id": n, "Age": age, "Gender": "male", "Symptoms": text}
    both = notes.profile_report(cohort, table(spark, "symptom_notes", note(1, 4, "Sneezing"), note(2, 4, "sneezing a lot"), note(3, 5, "?")))
    alone = notes.profile_report(cohort, table(spark, "symptom_notes", note(1, 70, "Sneezing")))
    if both.where("kind = 'cross'").isEmpty():
        pytest.fail("equal ages and genders must match")
    assert {tuple(r) for r in both.collect()} == {("cross", "rhinitis_only", "sneezing", 2), ("cross", "rhinitis_asthma", "sneezing", 2)}
    assert {tuple(r) for r in alone.collect()} == {("segment", "rhinitis_only", None, 2), ("segment", "rhinitis_asthma", None, 1), ("profile", None, "sneezing", 1)}


def test_segment_means_stream_goes_on_after_a_stop(spark, tmp_path):
    out, data = str(tmp_path / "out"), str(tmp_path)
    for batch in ([record(1, "u", "respiratory", 1, 2), record(2, "v", "congestion", 1, 4)], [record(3, "w", "respiratory", 1, 8), record(4, "w", "?", 2, 8)]):
        save(spark, tmp_path, "score_history", *batch)
        got = {(r.segment, r.day, r.n, r.symptom_sneezing) for r in jobs.stream_segment_means(spark, data, out).collect()}
        want = {(r.segment, r.day, r.n, r.symptom_sneezing) for r in history.segment_daily_means_all(spark, data).collect()}
        assert got == want
    assert ("respiratory", DAY[0], 2, 5.0) in got


def test_a_version_is_one_file_computed_by_many_tasks(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    jobs.publish_version(spark.range(0, 4, 1, 4).select("id", task("id").alias("task")), str(tmp_path), 3)
    written = jobs.newest_version(spark, str(tmp_path))
    assert len(written.inputFiles()) == 1 and {(r.id, r.task) for r in written.collect()} == {(i, i) for i in range(4)}


def test_batch_and_stream_score_requests_alike(spark, sf0001, tmp_path):
    batch = requests.request_assessment(spark, sf0001, str(tmp_path / "batch"))
    valid = requests.validated(read_table(spark, sf0001, "score_requests")).where("valid")
    assert batch.count() == batch.select("request_id").distinct().count() == valid.count() > 0
    stream = str(tmp_path / "stream")
    of_stream = jobs.stream_request_scoring(spark, sf0001, stream)
    of_batch = requests.read_history(spark, f"{tmp_path}/batch/history").select(*of_stream.columns)
    assert of_stream.exceptAll(of_batch).isEmpty() and of_stream.count() == of_batch.count()
    assert jobs.stream_request_scoring(spark, sf0001, stream).count() == of_batch.count()
