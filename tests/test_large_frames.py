"""Fills, ranks and splits on frames that Spark divides by sampled bounds, compared with pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from atopica.operators import cleaning, clustering, sampling
from atopica.operators.stats import correlation_p_value
from atopica.plans.environment import resolve_places

ROWS = 40_000


@pytest.fixture(scope="module")
def wide(spark):
    """Rows with further columns of some width, which take part in no order."""
    value = F.when(F.pmod(F.hash("id"), F.lit(5)) < 2, F.pmod(F.xxhash64("id"), F.lit(1000)).cast("double"))
    extra = {f"extra_{k}": F.sha2(F.concat(F.lit(k), F.col("id").cast("string")), 256) for k in range(4)}
    return spark.range(ROWS).repartition(6).withColumns({"x": value, "grp": F.pmod("id", F.lit(3)), **extra})


def test_fill_matches_pandas(wide):
    got = cleaning.ordered_fill(wide, ["x"], ["id"], buckets=8).select("id", "x").toPandas().sort_values("id")
    want = wide.select("id", "x").toPandas().sort_values("id")["x"].interpolate(limit_direction="both")
    assert np.allclose(got["x"], want)


@pytest.mark.parametrize("method", ["linear", "ffill_bfill"])
def test_fill_keeps_rows_without_group_key_together(wide, method):
    keyed = wide.withColumn("grp", F.when(F.col("grp") > 0, F.col("grp")))
    got = cleaning.ordered_fill(keyed, ["x"], ["id"], ["grp"], method, buckets=8).select("id", "x").toPandas().sort_values("id")
    fill = {"linear": lambda x: x.interpolate(limit_direction="both"), "ffill_bfill": lambda x: x.ffill().bfill()}[method]
    want = keyed.select("id", "grp", "x").toPandas().sort_values("id").groupby("grp", dropna=False)["x"].transform(fill)
    assert np.allclose(got["x"], want)


def test_sample_and_splits_are_exact(spark, wide):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        assert sampling.exact_sample(wide, "id", 2000).select("id").distinct().count() == 2000
        parts = sampling.holdout_split(wide, "id", 0.2).groupBy("part").count().toPandas().set_index("part")["count"]
        assert parts.to_dict() == {"test": ROWS // 5, "train": ROWS - ROWS // 5}
        folds = sampling.stratified_folds(wide, "id", "grp").groupBy("grp", "fold").count().toPandas()
        assert folds.groupby("grp")["count"].agg(lambda n: n.max() - n.min()).max() <= 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_ranks_keep_rows_without_key_or_group(spark):
    df = spark.createDataFrame([(None, "a"), (1, None), (2, None), (3, "a")], "id int, grp string")
    ranked = sampling.global_rank(df, "id", 1, ["grp"]).toPandas()
    assert sorted(ranked["rank"]) == [1, 1, 2, 2]


def test_segment_names_by_rules():
    high = {"has_asthma": 0.9, "has_food_allergy": 0.9}
    assert clustering.name_by_rules({0: high, 1: high, 2: high}) == {0: "asthma_combined", 1: "atopic_march", 2: "respiratory"}
    edge = {"has_asthma": 0.8004, "atopic_march": None}
    assert clustering.name_by_rules({0: edge, 1: {"atopic_march": 0.31}}) == {0: "respiratory", 1: "atopic_march"}


def test_segment_names_by_centroids():
    both = np.array([[5.0, 5.0], [1.0, 4.0], [0.0, 4.0]])
    assert clustering.name_by_centroids(both, 0, 1) == {0: "congestion", 1: "hypersensitive", 2: "runny_sneezing"}


def test_rows_stay_when_the_fallback_place_is_absent(spark):
    stations = spark.createDataFrame(
        [(" Here ", "st", 1, 2, "p", None)], "place string, station string, nx int, ny int, province string, area_no string"
    )
    rows = spark.createDataFrame([("here",), ("elsewhere",), (None,)], "place string")
    assert [r.station for r in resolve_places(rows, stations, fallback="gone").orderBy(F.desc("place")).collect()] == ["st", None, None]
    assert {r.station for r in resolve_places(rows, stations, fallback="HERE").collect()} == {"st"}


def test_squared_silhouette_of_planted_clusters(spark):
    rng = np.random.default_rng(0)
    data = pd.DataFrame({"v": (rng.normal(0, 0.1, (200, 2)) + np.repeat([[0, 0], [9, 9]], 100, 0)).tolist(), "c": np.repeat([0, 1], 100)})
    df = spark.createDataFrame(data)
    assert clustering.squared_silhouette(df, "v", "c") > 0.99
    assert clustering.squared_silhouette(df.where("c = 0"), "v", "c") is None


def test_p_value_of_very_many_rows():
    n = 10**11
    assert correlation_p_value(2.0 / n**0.5, n) == pytest.approx(0.0455003, abs=1e-6)
