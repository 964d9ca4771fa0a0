"""Column profiles and previews of a small table made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from atopica.plans.profile import HASH_BYTES, _digest, column_profile, preview

ROWS = [("a", 0.0, ["x", None]), ("a ", -0.0, ["x", None]), ("", float("nan"), ["x"]), (None, None, None), ("a", 1.5, [])]


def test_missing_distinct_and_commonest_values(spark):
    table = spark.createDataFrame(ROWS, "text string, number double, list array<string>")
    want = [(1, "text", 5, 1, 3, 2), (2, "number", 5, 2, 2, 2), (3, "list", 5, 1, 3, 2)]
    assert [tuple(r) for r in column_profile(table).orderBy("position").collect()] == want
    twice = column_profile(table.unionAll(table)).orderBy("position").collect()
    assert [tuple(r) for r in twice] == [(p, c, 2 * n, 2 * m, d, 2 * t) for p, c, n, m, d, t in want]
    assert preview(table, 2).collect() == table.take(2)


def test_a_table_without_rows(spark):
    assert [tuple(r) for r in column_profile(spark.createDataFrame([], "a int")).collect()] == [(1, "a", 0, 0, 0, 0)]


def test_values_are_compared_in_a_short_form(spark):
    """Long texts that differ only at their end, and texts about as long as a hash, stay different values."""
    long = "é" * 5000
    texts = [long, long + "a", long, "x" * (HASH_BYTES - 1), "x" * HASH_BYTES, "é" * (HASH_BYTES // 2), "é" * (HASH_BYTES // 2 - 1), "7", "", None]
    table = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, id long")
    hashes = table.where("id < 2").select(F.sha2("text", 256), F.col("id") + 100)
    found = column_profile(table.unionAll(hashes)).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(1, "text", 12, 1, 10, 2), (2, "id", 12, 0, 12, 1)]
    sizes = table.select(*[F.octet_length(_digest(f)).alias(f.name) for f in table.schema]).orderBy("id", "text").collect()
    assert max(r.text or 0 for r in sizes) == HASH_BYTES
    assert {r.id for r in sizes} == {1}
