"""Exact quantiles against pandas, K-Means on planted clusters, and CSV files with awkward texts."""

from __future__ import annotations

import gzip
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from atopica.operators import clustering
from atopica.operators.quantiles import exact_quantiles
from atopica.sources import csv_files
from atopica.sources.csv_files import header_orders, read_csv_table


def test_quantiles_equal_pandas(spark):
    rng = np.random.default_rng(1)
    data = pd.DataFrame({"a": rng.normal(size=30_001), "b": rng.integers(0, 3, 30_001).astype(float)})
    data.loc[::7, "b"] = np.nan
    df = spark.createDataFrame(data).withColumn("b", F.nanvl("b", F.lit(None))).withColumn("none", F.lit(None).cast("double"))
    row = exact_quantiles(df.repartition(6), ["a", "b", "none"], [0, 0.25, 0.5, 0.9, 1]).first()
    for c in "ab":
        assert row[c] == pytest.approx(data[c].quantile([0, 0.25, 0.5, 0.9, 1]).tolist())
    assert row["none"] is None
    assert exact_quantiles(df.limit(0), ["a"], [0.5]).collect() == [(None,)]


def test_planted_clusters_are_found_for_each_k(spark):
    rng = np.random.default_rng(2)
    centres = np.array([[0, 0], [9, 0], [0, 9], [9, 9]], float)
    x = np.repeat(centres, 50, 0) + rng.normal(0, 0.1, (200, 2))
    df = spark.createDataFrame(pd.DataFrame({"v": x.tolist(), "w": [[1, int(i < 150)] for i in range(200)]}))
    fits, costs = clustering.fit_sample(df, "v", [(4, 1), (3, 1)], starts=5, weights_col="w")
    for fit, k in zip(fits, (4, 3)):
        means = x.reshape(4, 50, 2).mean(axis=1)[:k]
        assert np.allclose(sorted(fit.tolist()), sorted(means.tolist()))
    assert costs[0] == pytest.approx(((x.reshape(4, 50, 2) - x.reshape(4, 50, 2).mean(axis=1)[:, None]) ** 2).sum())
    runs = clustering.with_clusters(df, "v", fits).groupBy("run", "cluster").count().toPandas()
    assert runs[runs["run"] == 0]["count"].tolist() == [50] * 4
    for fit, want in zip(clustering.fit_kmeans(df, "v", [(4, 1), (2, 3)], starts=3)[0], clustering.fit_sample(df, "v", [(4, 1), (2, 3)])[0]):
        assert len(fit) == len(want) and np.isfinite(fit).all()
    assert np.allclose(sorted(clustering.fit_kmeans_best(df, "v", 4, 3).tolist()), sorted(fits[0].tolist()))


@pytest.mark.parametrize("starts", [1, 4])
def test_clusters_do_not_depend_on_how_rows_are_stored(spark, starts):
    # Rows without clear clusters, so that other starts would end elsewhere.
    x = np.random.default_rng(4).normal(0, 1, (3000, 5)).round(1)
    df = spark.createDataFrame(pd.DataFrame({"v": x.tolist()}))
    fits, costs = zip(*(clustering.fit_kmeans(df.repartition(n), "v", [(6, 1), (3, 2)], starts) for n in (3, 7)))
    assert costs[0] == pytest.approx(costs[1], rel=1e-9)
    assert all(np.allclose(a, b) for a, b in zip(*fits))


def test_few_rows_fill_few_clusters(spark):
    df = spark.createDataFrame([([1.0, 2.0],)] * 5 + [([3.0, 4.0],)], "v array<double>")
    fits, costs = clustering.fit_kmeans(df, "v", [(4, 0)], starts=2)
    assert {tuple(c) for c in fits[0]} == {(1.0, 2.0), (3.0, 4.0)} and costs == [0.0]
    with pytest.raises(ValueError, match="no rows"):
        clustering.fit_kmeans(df.limit(0), "v", [(2, 0)])


@pytest.mark.parametrize("large", [1, 1 << 20])
def test_csv_files_with_different_column_orders(spark, tmp_path, monkeypatch, large):
    monkeypatch.setattr(csv_files, "LARGE_FILE", large)
    # Made-up diary rows with text that is hard to quote.
    first = '\n User_ID ,DATE,entry_id,nasal_discharge,nasal_congestion,sneezing,eye_itching,medication,notes,logged_at\nu1,2025-01-02,1,1.5,,NaN,3," a, ""b"" \\ \nc\r\nd ","",2025-01-02 03:04:05.000006\n'
    second = 'notes,logged_at,entry_id,date,user_id,nasal_discharge,nasal_congestion,sneezing,eye_itching,medication,extra\nσ😀,,2,2025-01-03,u2,0,1,2,3,,x\n'
    (tmp_path / "a 1%20.csv").write_bytes(first.encode())
    (tmp_path / "b.csv").write_bytes(second.encode())
    (tmp_path / "empty.csv").touch()
    rows = read_csv_table(spark, str(tmp_path), "diary").orderBy("entry_id").collect()
    assert [r["medication"] for r in rows] == [' a, "b" \\ \nc\r\nd ', None]
    assert [r["notes"] for r in rows] == [None, "σ😀"]
    assert rows[0]["logged_at"].microsecond == 6 and rows[0]["sneezing"] is None and rows[1]["user_id"] == "u2"
    (tmp_path / "c.csv").write_text("entry_id,date\n1,2025-01-01\n")
    with pytest.raises(ValueError, match="c.csv"):
        read_csv_table(spark, str(tmp_path), "diary")


def test_large_files_are_read_up_to_their_header(spark, tmp_path):
    # A made-up compressed file that breaks off, so reading all of it fails.
    rng = random.Random(1)
    lines = ["B, a ", *[rng.randbytes(60).hex() for _ in range(100_000)]]
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode(), 1)[: 5 << 20])
    [(columns, files)] = header_orders(spark, str(tmp_path), ["a", "b"]).items()
    assert columns == ("b", "a") and [f.rpartition("/")[2] for f in files] == ["a.csv.gz"]
