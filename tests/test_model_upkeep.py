"""Boosting rounds, history compaction, drift and retraining on small rows made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from atopica.operators import classify
from atopica.operators.features import CLIN8
from atopica.plans import compaction, refresh, requests

SCORED = "symptom_rhinorrhea int, symptom_congestion int, symptom_sneezing int, symptom_ocular int, pm10 double, pm25 double, humidity double, temperature double"


def test_boosting_keeps_the_rounds_up_to_the_lowest_loss(spark):
    rng = random.Random(3)
    made_up = [(i, a := rng.random(), b := rng.random(), int(a > 0.4) + int(b > 0.7) if rng.random() < 0.8 else rng.randrange(3)) for i in range(2000)]
    rows = spark.createDataFrame(made_up, "id long, a double, b double, y int")
    settings = {"rounds": 200, "patience": 20}
    models = [classify.fit_boosted(rows.repartition(n), ["a", "b"], "y", (0, 1, 2), F.col("id") % 5 == 0, settings) for n in (1, 7)]
    curve, again = (m["rounds"].orderBy("round").collect() for m in models)
    assert curve == again
    losses = [r.valid_loss for r in curve]
    best = losses.index(min(losses)) + 1
    assert [r.round for r in curve] == list(range(1, len(curve) + 1)) and len(curve) == min(200, best + 20)
    assert [r.kept for r in curve] == [r.round <= best for r in curve]

    scored = classify.predict_boosted(rows, models[0]).where("id % 5 = 0").collect()
    assert -np.mean([np.log(r[f"p{r.y}"]) for r in scored]) == pytest.approx(min(losses))
    assert np.mean([r.predicted == r.y for r in scored]) > 0.8
    assert all(r.confidence == r[f"p{r.predicted}"] and r.p0 + r.p1 + r.p2 == pytest.approx(1) for r in scored)


def test_boosting_without_rows_or_values(spark):
    none = spark.createDataFrame([], "id long, a double, y int")
    model = classify.fit_boosted(none, ["a"], "y", (0, 1), F.lit(False))
    odd = spark.createDataFrame([(None,), (float("nan"),)], "a double")
    assert {(r.p0, r.p1, r.predicted) for r in classify.predict_boosted(odd, model).collect()} == {(0.5, 0.5, 0)}
    assert classify.predict_boosted(none, model).count() == 0


def scorings_by_hand(rows, seconds=10):
    """Ids and sizes of chains, found by going through each group of alike records in order of time."""
    groups, found = {}, {}
    for r in sorted(rows, key=lambda r: (r[-1], r[0])):
        last, head = groups.get(r[1], (None, None))
        if last is None or r[-1] - last > timedelta(seconds=seconds):
            head = r[0]
        groups[r[1]] = (r[-1], head)
        found[head] = found.get(head, 0) + 1
    return found


def test_retries_are_found_across_hours_and_days(spark, tmp_path):
    rng = random.Random(5)
    start = datetime(2025, 3, 1, 23, 59, 0)
    rows = [(i, rng.choice(["u", "U", "v"]), start + timedelta(seconds=rng.randrange(0, 240) + 3600 * rng.randrange(2))) for i in range(300)]
    # One chain of retries that goes on for more than an hour.
    rows += [(1000 + i, "w", start + timedelta(seconds=9 * i)) for i in range(900)]
    values = [(i, user, rng.choice([" Respiratory", "runny_sneezing"]), 1, None, 3, 4, None, float("nan"), 0.0, 1.0, at) for i, user, at in rows]
    table = spark.createDataFrame(values, f"id long, user_id string, cluster_label string, {SCORED}, created_at timestamp_ntz")
    table.write.parquet(f"{tmp_path}/score_history.parquet")
    got = compaction.history_compaction(spark, str(tmp_path), f"{tmp_path}/out")
    assert {r.id: r.n_copies for r in got.collect()} == scorings_by_hand(rows)
    assert got.select("segment").distinct().collect() == [("respiratory",)]
    again = compaction.without_retries(got.withColumnRenamed("segment", "cluster_label"), f"{tmp_path}/again")
    assert again.count() == got.count()


def test_alike_records_with_odd_values(spark, tmp_path):
    at = datetime(2025, 3, 1, 12, 59, 55)
    records = [(1, -0.0, at), (2, 0.0, at + timedelta(seconds=9)), (2, 0.0, at + timedelta(seconds=9)), (3, -0.0, at + timedelta(seconds=20)), (4, None, at), (5, None, at), (6, 0.0, None)]
    table = spark.createDataFrame([(i, None, None, None, 2, 3, 4, pm10, None, float("nan"), 1.0, t) for i, pm10, t in records], f"id long, user_id string, cluster_label string, {SCORED}, created_at timestamp_ntz")
    got = compaction.without_retries(table, f"{tmp_path}/out").orderBy("id").collect()
    assert [(r.id, str(r.pm10), r.created_at, r.n_copies) for r in got] == [(1, "0.0", at, 3), (3, "0.0", at + timedelta(seconds=20), 1), (4, "None", at, 2)]


def test_chains_are_joined_in_one_shuffle_and_a_small_day_is_one_file(spark, tmp_path, capsys):
    at = datetime(2025, 3, 1, 12)
    rows = [(i, f"u{i % 7}", "respiratory", 1, 2, 3, 4, 5.0, 6.0, 7.0, 8.0, at + timedelta(minutes=i)) for i in range(500)]
    table = spark.createDataFrame(rows, f"id long, user_id string, cluster_label string, {SCORED}, created_at timestamp_ntz")
    pieces = table.withColumnRenamed("cluster_label", "segment").select(
        *compaction.ALIKE, F.struct("created_at", "id").alias("first"), F.col("created_at").alias("last"), F.lit(1).cast("bigint").alias("n"))
    compaction._chains(pieces, F.expr("INTERVAL '10' SECOND")).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1

    table.write.parquet(f"{tmp_path}/score_history.parquet")
    compaction.history_compaction(spark, str(tmp_path), f"{tmp_path}/out")
    days = {p.name: len(list(p.glob("*.parquet"))) for p in (tmp_path / "out/history").glob("created_date=*")}
    assert days == {"created_date=2025-03-01": 1}


def test_drift_is_the_greatest_distance_between_distributions(spark):
    rng = random.Random(7)
    asked = [(date(2025, 1 + i % 2, 1), *[float(rng.randrange(6)) for _ in CLIN8]) for i in range(60)]
    known = [tuple(float(rng.randrange(2, 9)) if rng.random() < 0.9 else None for _ in CLIN8) for _ in range(80)]
    names = ", ".join(f"{c} double" for c in CLIN8)
    got = refresh.feature_drift(spark.createDataFrame(asked, f"month date, {names}"), spark.createDataFrame(known, names)).collect()
    assert len(got) == 2 * len(CLIN8)
    for r in got:
        i = CLIN8.index(r.feature)
        mine, theirs = np.array([a[i + 1] for a in asked if a[0] == r.month]), np.array([k[i] for k in known if k[i] is not None])
        gaps = [abs((mine <= x).mean() - (theirs <= x).mean()) for x in range(10)]
        assert (r.n, r.mean, r.cohort_mean, r.distance) == pytest.approx((30, mine.mean(), theirs.mean(), max(gaps)))


def test_readers_take_one_record_of_a_request_that_two_writers_added(spark, tmp_path):
    at = datetime(2025, 3, 1, 12)
    for pm10 in (7.0, 3.0):
        row = spark.createDataFrame([(1, 9, "u", "respiratory", 1, 2, 3, 4, pm10, 1.0, 2.0, 3.0, at, at.date())], requests.HISTORY_LOG)
        row.write.mode("append").partitionBy("created_date").parquet(f"{tmp_path}/log")
    assert [(r.request_id, r.pm10) for r in requests.read_history(spark, f"{tmp_path}/log").collect()] == [(1, 3.0)]
