"""Feed parsers, the shared history, saved models and stream restarts, on small rows written by hand."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from atopica.operators import classify
from atopica.plans import environment, requests, scoring, segments
from atopica.plans.forecast import forecast_rows
from atopica.sources import feeds
from atopica.streaming import jobs

NOON = datetime(2025, 3, 1, 12)


def answer(items) -> str:
    return json.dumps({"response": {"body": {"items": items}}})


def air_feed(spark, *payloads, first_id: int = 1):
    rows = [(i, "st", NOON, p) for i, p in enumerate(payloads, first_id)]
    return spark.createDataFrame(rows, "payload_id long, station string, fetched_at timestamp_ntz, payload string")


def test_air_payloads(spark):
    good = answer([{"dataTime": "2025-03-01 24:00", "pm10Value": "-", "pm25Value": 7, "o3Value": "0.03"}, {"dataTime": None, "pm10Value": "5"}])
    readings, rejects = feeds.parse_air(air_feed(spark, good, "{", '{"response": {}}', answer([])))
    first, second = readings.orderBy("item").collect()
    assert (first.reading_time, first.pm10, first.pm25, first.o3) == (datetime(2025, 3, 2), None, 7.0, 0.03)
    assert (second.reading_time, second.pm10) == (None, 5.0)
    assert [r.reason for r in rejects.orderBy("payload_id").collect()] == ["unparsable", "error response", "empty items"]


def test_forecast_payloads(spark):
    hour = {"fcstDate": "20250301", "fcstTime": "1500"}
    items = [hour | {"category": "TMP", "fcstValue": "4"}, hour | {"category": "TMP", "fcstValue": 5}, hour | {"category": "SKY", "fcstValue": 1}]
    rows = [(1, 1, 2, "20250301", "1100", NOON, answer({"item": items})), (2, 1, 2, "20250301", "1100", NOON, answer({"item": items[0]})), (3, 1, 2, "20250301", "1100", NOON, "")]
    feed = spark.createDataFrame(rows, "payload_id long, nx int, ny int, base_date string, base_time string, fetched_at timestamp_ntz, payload string")
    hourly, rejects = feeds.parse_forecast(feed)
    assert [(r.payload_id, r.forecast_time.hour, r.temperature, r.humidity) for r in hourly.orderBy("payload_id").collect()] == [(1, 15, 5.0, None), (2, 15, 4.0, None)]
    assert [r.payload_id for r in rejects.collect()] == [3]


def test_pollen_payloads(spark):
    shapes = {"pine": {"item": [{"h0": "", "today": 0, "value": "3"}]}, "oak": {"item": {"h0": 2}}, "birch": [{"today": "1"}], "mugwort": "none"}
    rows = [(i, "a", "2025030106", s, NOON, answer(p)) for i, (s, p) in enumerate(shapes.items())]
    rows.append((9, "a", "2025030106", "oak", datetime(2025, 3, 1, 11), answer([{"h0": 1}])))
    feed = spark.createDataFrame(rows, "payload_id long, area_no string, slot string, species string, fetched_at timestamp_ntz, payload string")
    assert feeds.parse_pollen(feed).select("pine", "oak", "birch", "mugwort").collect() == [(3, 2, 1, None)]


def test_history_grows_by_new_requests_only(spark, tmp_path):
    def records(*ids):
        values = "'u' AS user_id, 'respiratory' AS segment, 1 AS symptom_rhinorrhea, 2 AS symptom_congestion, 3 AS symptom_sneezing, 4 AS symptom_ocular"
        rows = spark.createDataFrame([(i,) for i in ids], "request_id long").selectExpr(
            "*", values.split(", ")[0], *values.split(", ")[1:], "double(null) AS pm10", "1D AS pm25", "double(null) AS humidity", "3D AS temperature",
            "timestamp_ntz'2025-03-01 12:00:00' + make_dt_interval(request_id) AS requested_at",
        )
        return requests.history_records(rows)

    path = str(tmp_path / "history")
    requests.append_history(records(1, 2), path)
    assert requests.append_history(records(1, 2), path).count() == 2
    requests.append_history(records(2, 3, 3), path)
    log = requests.read_history(spark, path)
    assert sorted(r.request_id for r in log.collect()) == [1, 2, 3]
    assert log.select("id").distinct().count() == 3 and {(r.pm10, r.humidity) for r in log.collect()} == {(0.0, 50.0)}


def test_saved_classifier_scores_alike_and_clustering_stands_in(spark, tmp_path):
    rows = spark.range(400).select("id", (F.col("id") % 3).cast("int").alias("y"), (F.col("id") % 3 * 10.0).alias("x"))
    model = classify.fit_boosted(rows, ["x"], "y", (0, 1, 2), F.col("id") < 40, {"rounds": 3, "min_rows": 1})
    saved, clusters = str(tmp_path / "classifier"), str(tmp_path / "clusters")
    classify.save_bundle(saved, model, {0: "low", 1: "mid"})
    segments.save_model(spark, clusters, features=["x", "absent"], scaler={"x": [10.0, 10.0], "absent": [0.0, 1.0]}, centroids=[[-1, 0], [0, 0], [1, 0]], label_map={"0": "low"})
    want = {r.id: round(r.p0, 4) for r in classify.predict_boosted(rows, model).collect()}
    got = scoring.score_with_saved_model(spark, rows, saved, clusters).collect()
    assert {r.id: r.p0 for r in got} == pytest.approx(want, abs=1e-4)
    assert {(r.y, r.model_type, r.cluster_label) for r in got} == {(0, "classifier", "low"), (1, "classifier", "mid"), (2, "classifier", "cluster 2")}
    other = scoring.score_with_saved_model(spark, rows, str(tmp_path / "gone"), clusters).where("id = 0").first()
    assert (other.model_type, other.cluster_id, other.cluster_label) == ("kmeans", 0, "low")
    assert other.p0 == pytest.approx(1 / (1 + 1 / 2 + 1 / 3), abs=1e-4)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        scoring.score_with_saved_model(spark, rows, str(tmp_path / "gone"), str(tmp_path / "gone too"))


def test_air_stream_goes_on_after_a_stop(spark, tmp_path):
    feed, out = f"{tmp_path}/air_feed.parquet", str(tmp_path / "out")
    for day, pm10 in ((1, 20), (2, 90)):
        payload = answer([{"dataTime": f"2025-03-0{day} 10:00", "pm10Value": pm10}])
        air_feed(spark, payload, "{", first_id=10 * day).write.mode("append").parquet(feed)
        current = jobs.stream_air_conditions(spark, str(tmp_path), out).collect()
        assert [(r.station, r.reading_time.day, r.pm10) for r in current] == [("st", day, float(pm10))]
    assert spark.read.parquet(f"{out}/rejects").count() == 2


def test_dust_backfill_and_local_days(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    air_feed(spark, answer([{"dataTime": "2025-03-01 10:00", "pm10Value": 20, "pm25Value": "-"}])).write.parquet(f"{tmp_path}/air_feed.parquet")
    save("stations", [("Home", "st", 1, 2, "p", None)], "place string, station string, nx int, ny int, province string, area_no string")
    save("diary_panel", [("u", " home ")], "user_id string, place string")
    times = [datetime(2025, 3, 1, 1), datetime(2025, 3, 2, 1), datetime(2025, 3, 2, 2), datetime(2025, 3, 1, 2)]
    rows = [(1, "u", 0.0, 0.0, times[0]), (2, "u", None, 3.0, times[1]), (3, "u", 0.0, 3.0, times[2]), (4, "other", 5.0, float("nan"), times[3])]
    save("score_history", rows, "id long, user_id string, pm10 double, pm25 double, created_at timestamp_ntz")
    got = environment.history_dust_backfill(spark, str(tmp_path)).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, 20.0, None, True), (2, 20.0, 3.0, True), (3, None, 3.0, False), (4, 5.0, None, False)]


def test_forecast_rows_use_earlier_entries_only(spark):
    diary = spark.createDataFrame(
        [(i, date(2025, 1, 1 + i), "u", float(i % 5), 0.0, 0.0, None if i == 3 else 0.0) for i in range(13)],
        "entry_id long, date date, user_id string, nasal_discharge double, nasal_congestion double, sneezing double, eye_itching double",
    )
    env = spark.createDataFrame([(date(2025, 1, 12), 1.0, None, 1.0, 1.0, 1.0)], "date date, pm10 double, pm25 double, temperature double, humidity double, pollen_index double")
    first, second = forecast_rows(diary, env).orderBy("date").collect()
    assert (first.date.day, first.actual, first.previous, first.no_pm10, first.no_pm25) == (12, 2.5, 0.0, 0, 1)
    assert (second.previous, second.mean3) == (2.5, pytest.approx((10.0 + 0 + 2.5) / 3))
