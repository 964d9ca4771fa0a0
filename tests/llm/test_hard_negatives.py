"""Hard negatives against sorting all scores, on small made-up vectors with many ties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from atopica.llm import hard_negatives


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    made = [(k, [float(x) for x in rng.integers(-1, 4, 6) / 4], int(rng.integers(0, 3))) for k in range(150)]
    odd = [(None, [1.0] * 6, 1), (200, None, 1), (201, [1.0] * 6, None), (202, [1.0, None], 0), (203, [math.nan], 0), (204, [math.inf], 0),
           (210, [], 1), (220, [0.5, 0.5], 2), (230, [1.0] * 9, 2), (240, [-0.1] * 6, 9), made[10], made[20]]
    return made + odd


def brute_force(rows):
    usable = [(k, label, [math.floor(256 * x) for x in v]) for k, v, label in rows if None not in (v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (anchor, label, vector) in enumerate(usable):
        if anchor is None or anchor % 10:
            continue
        scored = sorted(
            ((-sum(a * b for a, b in zip(vector, v)), math.inf if k is None else k, other) for n, (k, other, v) in enumerate(usable) if n != at)
        )
        for plus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * plus >= 100 * s[0] >= 90 * plus][:10]
            found += [(anchor, positive, rank, k, -plus, -s) for rank, (s, k, _) in enumerate(fits, 1)]
    return [tuple(None if x == math.inf else x for x in f) for f in found]


@pytest.mark.parametrize("block", [hard_negatives.BLOCK, 40])
def test_matches_sorted_scores(spark, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id int, embedding array<double>, label int, row int, id string").repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted(brute_force(rows), key=str) and found


def test_no_rows_and_no_anchors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0
