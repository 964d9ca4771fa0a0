"""The archive of parsed responses, and assessments that read it, on small made-up feeds."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from atopica.plans import environment, requests, scoring
from atopica.sources.tables import SCHEMAS, read_table, table_path
from atopica.streaming import jobs

NOON = datetime(2025, 3, 1, 12)


def answer(items) -> str:
    return json.dumps({"response": {"body": {"items": items}}})


def table(spark, name, *rows):
    names = SCHEMAS[name].names
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])


def air(n, hour, pm10, fetched=0, **more):
    reading = {"dataTime": f"2025-03-01 {hour:02}:00", "pm10Value": pm10, "pm25Value": "7", **more}
    return {"payload_id": n, "station": "st", "fetched_at": NOON + timedelta(hours=fetched), "payload": answer([reading])}


def test_archive_gives_the_same_environment_as_the_feeds(spark, sf0001, tmp_path):
    got = requests.request_assessment(spark, sf0001, str(tmp_path))
    air_columns, hour_columns = ("request_id", "station", "reading_time", "pm10", "pm25", "o3"), ("request_id", "forecast_time", "temperature", "humidity")
    for want, columns in ((environment.latest_air_reading(spark, sf0001), air_columns), (environment.next_forecast(spark, sf0001), hour_columns)):
        want = want.join(got.select("request_id"), "request_id", "left_semi").select(*columns)
        assert got.count() == want.count() and got.select(*columns).exceptAll(want).isEmpty()


@pytest.fixture
def registry(spark, tmp_path):
    """A registry whose versions are clusterings that give every request one label."""

    def publish(version, label, complete=True):
        scoring.segments.save_model(
            spark, f"{tmp_path}/models/{version}/segments/model", features=["has_asthma"], scaler={"has_asthma": [0.0, 1.0]},
            centroids=[[0.0], [90.0], [90.0]], label_map={"0": label},
        )
        if complete:
            spark.createDataFrame([(version,)], "version string").write.text(f"{tmp_path}/models/{version}/complete")

    return publish


def test_stream_takes_up_a_new_model(spark, tmp_path, registry):
    body = {"has_asthma": 0, "has_atopic_derm": 0, "has_food_allergy": 0, "rhinitis_onset_age": 3, "symptom_sneezing": 10}
    ask = lambda n: {"request_id": n, "user_id": "u", "requested_at": datetime(2025, 3, 1, 1), "place": "Home", "body": json.dumps(body)}
    save = lambda name, *rows: table(spark, name, *rows).write.mode("append").parquet(table_path(str(tmp_path), name))
    save("stations", {"place": "Home", "station": "st", "nx": 1, "ny": 2, "province": "p"})
    save("segment_guide", {"label": "respiratory", "ordinal": 1, "description": "about", "tips": ["b", "a"]})
    save("air_feed", air(1, 9, "90"))
    save("forecast_feed")
    save("score_requests", ask(1), {**ask(2), "body": "{"})
    registry("1", "respiratory")
    run = lambda: jobs.stream_trained_assessment(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/models").orderBy("request_id").collect()
    (first,) = run()
    assert tuple(first)[:4] == (1, "u", 0, "respiratory") and first.tips == ["b", "a"] and first.severity == 25.0
    assert (first.pm10, first.temperature, first.risks) == (90.0, None, ["warning", "info", "warning"])

    registry("2", "atopic_march")
    registry("3", "asthma_combined", complete=False)
    save("score_requests", ask(3))
    assert [(r.request_id, r.cluster_label, r.tips) for r in run()] == [(1, "respiratory", ["b", "a"]), (3, "atopic_march", [])]
    assert requests.read_history(spark, f"{tmp_path}/out/history").count() == 2
    batch = scoring.assess_and_append(
        read_table(spark, str(tmp_path), "score_requests"), str(tmp_path), f"{tmp_path}/models", f"{tmp_path}/out/archive", f"{tmp_path}/out/history", f"{tmp_path}/batch"
    )
    assert {r.cluster_label for r in batch.collect()} == {"atopic_march"} and requests.read_history(spark, f"{tmp_path}/out/history").count() == 2
