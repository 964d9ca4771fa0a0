"""Operators on small frames built here: worked boundary cases and brute-force comparisons.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from atopica.functions import grades, scores, text, times
from atopica.functions.numbers import variant_number
from atopica.functions.requests import validate_frame
from atopica.operators import cleaning, clustering, ranking, sampling, stats
from atopica.operators.asof import asof_backward
from atopica.operators.features import clinical_features
from atopica.operators.profiles import profile_probabilities
from atopica.plans.environment import next_forecast_for
from atopica.plans.history import confusion_counts, matched_jaccard, transitions


def _fill_frame(spark, values, group="g"):
    rows = [(i, group, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "pos long, grp string, x double")


@pytest.mark.parametrize("buckets", [1, 2, 3, 6])
def test_linear_fill_worked_case(spark, buckets):
    df = _fill_frame(spark, [None, 1.0, None, None, 7.0, None])
    out = cleaning.ordered_fill(df, ["x"], ["pos"], buckets=buckets).orderBy("pos").collect()
    assert [r.x for r in out] == [1.0, 1.0, 3.0, 5.0, 7.0, 7.0]


def test_forward_fill_worked_case(spark):
    df = _fill_frame(spark, [None, 1.0, None, None, 7.0, None])
    out = cleaning.ordered_fill(df, ["x"], ["pos"], method="ffill_bfill", buckets=4).orderBy("pos").collect()
    assert [r.x for r in out] == [1.0, 1.0, 1.0, 1.0, 7.0, 7.0]


def test_fill_rejects_unknown_method(spark):
    with pytest.raises(ValueError):
        cleaning.ordered_fill(_fill_frame(spark, [1.0]), ["x"], ["pos"], method="spline")


def _pandas_fill(pdf: pd.DataFrame) -> pd.Series:
    out = []
    for _, g in pdf.sort_values(["grp", "pos"]).groupby("grp", sort=False):
        s = g["x"].reset_index(drop=True)
        if s.notna().any():
            filled = s.interpolate(method="linear", limit_direction="both")
        else:
            filled = s
        out.extend(zip(g["pos"], filled))
    return pd.Series(dict(out))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grouped_fill_matches_pandas_with_hot_group(spark, seed):
    rng = random.Random(seed)
    rows = []
    pos = 0
    # One group holds most rows so that it spans several range buckets.
    for grp, n in (("hot", 120), ("a", 7), ("b", 1), ("c", 15), ("empty", 4)):
        for _ in range(n):
            v = None if grp == "empty" or rng.random() < 0.4 else float(rng.randint(0, 100))
            rows.append((pos, grp, v))
            pos += 1
    df = spark.createDataFrame(rows, "pos long, grp string, x double")
    got = {r.pos: r.x for r in cleaning.ordered_fill(df, ["x"], ["pos"], ["grp"], buckets=7).collect()}
    want = _pandas_fill(pd.DataFrame(rows, columns=["pos", "grp", "x"]))
    for p, v in want.items():
        if pd.isna(v):
            assert got[p] is None
        else:
            assert got[p] == pytest.approx(v)


def test_copies_get_equal_fill(spark):
    rows = [(1, "u", 1.0), (2, "u", None), (2, "u", None), (3, "u", 4.0)]
    df = spark.createDataFrame(rows, "pos long, grp string, x double")
    got = sorted(r.x for r in cleaning.ordered_fill(df, ["x"], ["pos"], ["grp"], buckets=2).collect())
    assert got == [1.0, 2.5, 2.5, 4.0]


def test_duration_march_and_female_flags(spark):
    cols = "SUBJECT_ID long, ALLERGIC_RHINITIS_START double, ALLERGIC_RHINITIS_END double, ASTHMA_START double, ATOPIC_DERM_START double, PEANUT_ALG_START double, MILK_ALG_START double, EGG_ALG_START double, WHEAT_ALG_START double, SHELLFISH_ALG_START double, GENDER_FACTOR string"
    rows = [
        (1, 5.0, 3.0, None, None, None, None, None, None, None, "S1 - Female"),
        (2, 5.0, None, 1.0, None, None, None, None, None, None, "S0 - Male"),
        (3, 5.0, 7.5, None, 2.0, 1.0, None, None, None, None, None),
        (4, 3.0, 3.0, None, 2.0, 2.0, None, None, None, None, "S1 - Female"),
        (5, 3.0, 3.0, None, 2.0, None, None, None, None, None, "s1 - female"),
    ]
    out = {r.SUBJECT_ID: r for r in clinical_features(spark.createDataFrame(rows, cols)).collect()}
    assert [out[i].rhinitis_duration for i in (1, 2, 3)] == [0.0, None, 2.5]
    assert [out[i].atopic_march for i in (3, 4, 5)] == [1, 0, 0]
    assert [out[i].is_female for i in (1, 2, 5)] == [1, 0, 0]
    assert [out[i].segment for i in (1, 2, 3)] == ["rhinitis_only", "rhinitis_asthma", "rhinitis_eczema"]


@pytest.mark.parametrize(
    "values,expected",
    [([1.0, 2.0, 4.0, 100.0, None], [1.0, 2.0, 4.0, 67.375, None]), ([0.0, 0.0, 0.0, 0.0, 3.0], [0.0] * 5)],
)
def test_iqr_clip(spark, values, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")
    fences = cleaning.iqr_fences(df, ["x"])
    out = cleaning.clip_to_fences(df, ["x"], fences).orderBy("i").collect()
    assert [r.x for r in out] == expected


def test_half_even_age_keys(spark):
    df = spark.createDataFrame([(2.5,), (3.5,)], "a double")
    assert [r[0] for r in df.select(F.bround("a", 0).cast("bigint")).collect()] == [2, 4]


def test_p_value_of_worked_case(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 1, 4, 3, 5])], "x double, y double")
    row = stats.pairwise_pearson(df, [("x", "y")]).first()
    assert row.r == pytest.approx(0.8)
    assert row.slope == pytest.approx(0.8)
    assert row.intercept == pytest.approx(0.6)
    assert stats.correlation_p_value(0.8, 5) == pytest.approx(0.1041, abs=5e-5)
    p = df.sparkSession.createDataFrame([(0.8, 5)], "r double, n long").select(stats.t_test_p("r", "n")).first()[0]
    assert p == pytest.approx(0.1041, abs=5e-5)


def test_p_value_against_numeric_integration():
    for r, n in [(0.3, 12), (-0.55, 30), (0.05, 200)]:
        dof = n - 2
        t = abs(r) * math.sqrt(dof / (1 - r * r))
        xs = np.linspace(t, t + 200, 400001)
        dens = np.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi) * (1 + xs**2 / dof) ** (-(dof + 1) / 2)
        tail = float(np.sum((dens[1:] + dens[:-1]) / 2 * np.diff(xs)))
        assert stats.correlation_p_value(r, n) == pytest.approx(2 * tail, rel=1e-4, abs=1e-7)


def test_hour24_and_issue_slots(spark):
    df = spark.createDataFrame([("2024-12-31 24:00",), ("2024-03-02 21:00",), ("bad",)], "t string")
    got = [r[0] for r in df.select(times.hour24_timestamp("t")).collect()]
    assert got == [dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2024, 3, 2, 21, 0), None]
    local = spark.createDataFrame(
        [(dt.datetime(2024, 5, 2, 2, 9),), (dt.datetime(2024, 5, 2, 2, 10),), (dt.datetime(2024, 5, 2, 23, 10),)], "t timestamp_ntz"
    )
    issues = [r[0] for r in local.select(times.forecast_issue("t")).collect()]
    assert issues == [dt.datetime(2024, 5, 1, 23), dt.datetime(2024, 5, 2, 2), dt.datetime(2024, 5, 2, 23)]
    slots = [r[0] for r in local.select(times.pollen_slot("t")).collect()]
    assert slots == ["2024050206", "2024050206", "2024050218"]


def test_symptom_tags_and_gender_keys(spark):
    df = spark.createDataFrame([("Sneezing, nasal congestion",), ("fever",), (None,), ("ＳＮＥＥＺＩＮＧ",)], "s string")
    assert [r[0] for r in df.select(text.symptom_profile("s")).collect()] == ["sneezing,congestion,congestion", "other", "other", "other"]
    g = spark.createDataFrame([("0",), ("male",), ("F",), ("S1 - Female",), ("S12 - Male",), ("Female ",), (None,)], "g string")
    assert [r[0] for r in g.select(text.gender_key("g")).collect()] == ["Male", "Male", "Female", "Female", "Male", "Female ", None]


def test_grades_and_alerts(spark):
    df = spark.createDataFrame([(30.0, None), (80.0, 36.0), (150.0, 10.0), (151.0, None), (None, None)], "pm10 double, pm25 double")
    out = df.select(grades.grade("pm10", grades.PM10_BOUNDS), grades.dust_alert("pm10", "pm25")).collect()
    assert [r[0] for r in out] == ["good", "moderate", "bad", "very_bad", None]
    assert [r[1] for r in out] == ["good", "bad", "bad", "bad", None]
    o3 = spark.createDataFrame([(0.5,), (0.3,), (0.12,), (0.0901,), (0.09,), (None,)], "o3 double")
    assert [r[0] for r in o3.select(grades.ozone_alert("o3")).collect()] == ["emergency", "warning", "advisory", "bad", "none", None]


def test_severity_bands_and_risk_rules(spark):
    rows = [(9, 0, 0, 0), (10, 0, 0, 0), (20, 0, 0, 0), (30, 0, 0, 0)]
    df = spark.createDataFrame(rows, "symptom_rhinorrhea int, symptom_congestion int, symptom_sneezing int, symptom_ocular int")
    out = df.select(scores.severity().alias("s")).select("s", scores.severity_band("s")).collect()
    assert [r[1] for r in out] == ["mild", "moderate", "caution", "severe"]
    case = spark.createDataFrame(
        [("asthma_combined", 5, 9, 5, 3, 90.0, 20.0, 35.0)],
        "segment string, symptom_rhinorrhea int, symptom_congestion int, symptom_sneezing int, symptom_ocular int, pm10 double, pm25 double, humidity double",
    )
    fired = case.select(scores.risk_rules("segment", scores.severity(), "pm10", "pm25", "humidity", *scores.SCORE_COLUMNS).alias("r")).first().r
    assert [x.rule for x in fired] == [2, 4, 11, 12, 13]


def test_vas_bands_and_precipitation(spark):
    df = spark.createDataFrame([(0.0,), (1.5,), (2.5,), (-1.0,), (99.0,), (float("nan"),), (None,), (10.0,)], "x double")
    assert [r[0] for r in df.select(scores.vas_band("x")).collect()] == ["0", "1-2", "", "", "", "", "", "9-10"]
    p = spark.createDataFrame([(None,), (0.0,), (2.25,), (2.5,), (float("nan"),)], "x double")
    assert [r[0] for r in p.select(scores.precipitation_label("x")).collect()] == ["none", "none", "2.2 mm", "2.5 mm", "none"]


def test_variant_numbers(spark):
    # Made-up payload fragments with the value shapes the feeds send.
    df = spark.createDataFrame(
        [('{"v": "28"}',), ('{"v": 28}',), ('{"v": "-"}',), ('{"v": "1.0mm"}',), ('{"v": null}',), ("{}",), ('{"v": true}',), ('{"v": "NaN"}',)],
        "j string",
    )
    got = [r[0] for r in df.select(variant_number(F.try_parse_json("j"), "$.v")).collect()]
    assert got == [28.0, 28.0, None, None, None, None, None, None]


def test_request_validation(spark):
    # Made-up request bodies covering defaults, ranges, types and missing fields.
    bodies = [
        '{"has_asthma":0,"has_atopic_derm":0,"has_food_allergy":0,"rhinitis_onset_age":8.0,"rhinitis_duration":2.0}',
        '{"has_asthma":2,"has_atopic_derm":0,"has_food_allergy":0,"rhinitis_onset_age":-0.1,"food_allergy_count":11}',
        '{"has_atopic_derm":"1","has_food_allergy":1.0,"rhinitis_onset_age":"21","symptom_ocular":true}',
        '{"has_asthma":1,"has_atopic_derm":0',
        None,
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    out = {r.i: r for r in validate_frame(df, "body").collect()}
    assert out[0].valid and out[0].food_allergy_count == 0 and out[0].atopic_march == 0 and out[0].rhinitis_duration == 2.0
    assert out[1].reasons == ["has_asthma:range", "rhinitis_onset_age:range", "food_allergy_count:range"]
    assert out[1].has_asthma is None
    assert out[2].reasons == ["has_asthma:missing", "symptom_ocular:type"]
    assert out[3].reasons == ["body:unparsable"]
    assert out[4].reasons == ["body:unparsable"]


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [("hot", i, rng.random()) for i in range(300)] + [("cold", i, rng.random()) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, i long, v double")
    got = {(r.g, r.rank): r.i for r in ranking.top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("i")], 10, salt_buckets=8).collect()}
    for g in ("hot", "cold"):
        want = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        assert [got[(g, k + 1)] for k in range(len(want))] == [r[1] for r in want]


def test_asof_backward_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    right = [("s1" if rng.random() < 0.8 else "s2", base + dt.timedelta(minutes=rng.randint(0, 3000)), float(i)) for i in range(60)]
    left = [(i, "s1" if rng.random() < 0.7 else "s2", base + dt.timedelta(minutes=rng.randint(-100, 3200))) for i in range(80)]
    left.append((999, "s1", right[0][1]))
    rdf = spark.createDataFrame(right, "station string, rt timestamp_ntz, val double").dropDuplicates(["station", "rt"])
    ldf = spark.createDataFrame(left, "k long, station string, t timestamp_ntz")
    got = {r.k: (r.m.rt if r.m else None) for r in asof_backward(ldf, rdf, "k", ["station"], "t", "rt", ["val"], out="m").collect()}
    rights = {(r.station, r.rt) for r in rdf.collect()}
    for k, st, t in left:
        cands = [rt for s, rt in rights if s == st and rt <= t]
        assert got[k] == (max(cands) if cands else None)


def test_next_forecast_worked_case(spark):
    hourly = spark.createDataFrame(
        [(1, 60, 100, "20240301", "0800", dt.datetime(2024, 2, 29, 23, 0), dt.datetime(2024, 3, 1, 9), 5.0, 50.0, 0.0),
         (1, 60, 100, "20240301", "0800", dt.datetime(2024, 2, 29, 23, 0), dt.datetime(2024, 3, 1, 12), 7.0, 40.0, 0.0)],
        "payload_id long, nx int, ny int, base_date string, base_time string, fetched_at timestamp_ntz, forecast_time timestamp_ntz, temperature double, humidity double, precipitation double",
    )
    asks = spark.createDataFrame(
        [(1, 60, 100, dt.datetime(2024, 3, 1, 9)), (2, 60, 100, dt.datetime(2024, 3, 1, 10)), (3, 60, 100, dt.datetime(2024, 3, 1, 13))],
        "k long, nx int, ny int, t timestamp_ntz",
    )
    got = {r.k: r.forecast.forecast_time for r in next_forecast_for(asks, hourly, key="k", time_col="t").collect()}
    assert got == {1: dt.datetime(2024, 3, 1, 9), 2: dt.datetime(2024, 3, 1, 12), 3: dt.datetime(2024, 3, 1, 12)}


def test_rows_meet_only_the_hours_that_can_apply(spark):
    hours = [(n, 60, 100, "20240301", "0800", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 9) + dt.timedelta(hours=n), float(n), 50.0, 0.0) for n in range(60)]
    hourly = spark.createDataFrame(hours, "payload_id long, nx int, ny int, base_date string, base_time string, fetched_at timestamp_ntz, forecast_time timestamp_ntz, temperature double, humidity double, precipitation double")
    # Rows share their key.
    asks = spark.createDataFrame([(1, 60, 100, dt.datetime(2024, 3, 1, h, 30)) for h in (8, 9, 10)], "k long, nx int, ny int, t timestamp_ntz")
    found = next_forecast_for(asks, hourly, key="k", time_col="t")
    assert sorted((r.t.hour, r.forecast.temperature) for r in found.collect()) == [(8, 0.0), (9, 1.0), (10, 2.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by(struct(issue_time" not in plan and "Aggregate [k#" not in plan


def test_checks_run_once_under_a_filter(spark):
    requests = spark.createDataFrame([(1, '{"has_asthma": "1", "has_atopic_derm": 0, "has_food_allergy": 0, "rhinitis_onset_age": 2.5}'), (2, "{}"), (3, "?")], "k long, body string")
    valid = validate_frame(requests).where("valid")
    assert [(r.k, r.has_asthma, r.rhinitis_onset_age) for r in valid.collect()] == [(1, 1, 2.5)]
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_transition_causes(spark):
    rows = [
        (1, "u", "respiratory", 40.0, 50.0, dt.datetime(2024, 1, 1)),
        (2, "u", "Congestion ", 60.0, 39.0, dt.datetime(2024, 1, 2)),
        (3, "v", "atopic_march", 10.0, 50.0, dt.datetime(2024, 1, 1)),
        (4, "v", "hypersensitive", 90.0, 50.0, dt.datetime(2024, 1, 3)),
        (5, "w", "respiratory", 10.0, 50.0, dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id long, user_id string, cluster_label string, pm10 double, humidity double, created_at timestamp_ntz")
    out = {r.user_id: r for r in transitions(df).collect()}
    assert out["u"].changed and out["u"].cause == "dryness"
    assert not out["v"].changed and out["v"].cause == "stable"
    assert "w" not in out


def test_silhouette_worked_case(spark):
    x = np.array([[0.0], [1.0], [4.0], [6.0]])
    labels = np.array([0, 0, 1, 1])
    assert float(clustering.silhouette_values(x, labels, x, labels).mean()) == pytest.approx(0.6537, abs=1e-4)
    pts = spark.createDataFrame([(i, [float(v[0])], int(lab)) for i, (v, lab) in enumerate(zip(x, labels))], "k long, v array<double>, c int")
    got = clustering.silhouette(pts, "k", "v", "c", blocks=3).first()
    assert got.silhouette == pytest.approx(0.6537, abs=1e-4)
    assert got.n == 4


def test_inverse_distance_probabilities(spark):
    profiles = {"a": (0.1, 0, 0, 0), "b": (0.5, 0, 0, 0), "c": (0.8, 0, 0, 0)}
    df = spark.createDataFrame([(0, 0, 0, 0)], "symptom_rhinorrhea int, symptom_congestion int, symptom_sneezing int, symptom_ocular int")
    r = profile_probabilities(df, profiles=profiles).first()
    assert (r.p_a, r.p_b, r.p_c) == (0.4265, 0.3128, 0.2607)
    assert r.segment == "a" and r.confidence == 0.4265


def test_matched_jaccard_worked_case(spark):
    a, b = np.array([0, 0, 1, 1]), np.array([1, 1, 1, 0])
    assert clustering.best_matching_jaccard(a, b, 2) == pytest.approx((2 / 3 + 1 / 2) / 2)
    pairs = spark.createDataFrame([("x", "y"), ("x", "y"), ("y", "y"), ("y", "x")], "truth string, pred string")
    row = matched_jaccard(confusion_counts(pairs, ("x", "y")), ("x", "y")).first()
    assert row.n_users == 4 and row.jaccard == pytest.approx((2 / 3 + 1 / 2) / 2)


def test_sampling_laws(spark):
    users = spark.createDataFrame([(f"u{i}", ["a", "b", "c"][i % 3] if i % 7 else "a") for i in range(101)], "user_id string, segment string")
    folds = sampling.stratified_folds(users, "user_id", "segment", 5, seed=42).groupBy("segment", "fold").count().collect()
    by_seg = {}
    for r in folds:
        by_seg.setdefault(r.segment, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_seg.values())
    split = sampling.stratified_split(users, "user_id", "segment", seed=1).groupBy("segment", "split").count().collect()
    sizes = {(r.segment, r.split): r["count"] for r in split}
    for seg in ("a", "b", "c"):
        n = sum(v for (s, _), v in sizes.items() if s == seg)
        test = math.ceil(0.15 * n)
        assert sizes[(seg, "test")] == test
        assert sizes.get((seg, "validation"), 0) == math.ceil(0.15 * (n - test))
    subjects = spark.range(57).withColumnRenamed("id", "SUBJECT_ID")
    assert sampling.holdout_split(subjects, "SUBJECT_ID", 0.2, 42).where("part = 'test'").count() == math.ceil(0.2 * 57)
    assert sampling.exact_sample(subjects, "SUBJECT_ID", 10, 42).count() == 10
    assert sampling.exact_sample(subjects, "SUBJECT_ID", 100, 42).count() == 57
    weights = sampling.bootstrap_weights(subjects, "SUBJECT_ID", 4, 42).groupBy("round").agg(F.sum("weight").alias("w"), F.min("weight").alias("m")).collect()
    assert sorted(r["round"] for r in weights) == [0, 1, 2, 3]
    assert all(r.w == 57 and r.m >= 1 for r in weights)


def test_dedupe_keeps_lowest_and_counts_copies_once(spark):
    rows = [("u", 1, 5, "x"), ("u", 1, 3, "y"), ("u", 1, 3, "y"), ("v", 1, 9, None)]
    df = spark.createDataFrame(rows, "user_id string, d int, entry_id long, note string")
    out = sorted(cleaning.dedupe_first(df, ["user_id", "d"], ["entry_id"]).collect())
    assert [(r.user_id, r.entry_id, r.note) for r in out] == [("u", 3, "y"), ("v", 9, None)]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (5.0,), (None,)], "x double")
    rows = {r.bin: r for r in stats.equal_width_histogram(df, ["x"], bins=4).collect()}
    assert [rows[b].n for b in (1, 2, 3, 4)] == [1, 0, 1, 1]
    assert rows[4].hi == 10.0 and rows[1].lo == 0.0
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    out = {r.bin: r.n for r in stats.equal_width_histogram(same, ["x"], bins=3).collect()}
    assert out == {1: 2, 2: 0, 3: 0}
