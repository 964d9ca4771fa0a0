"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprint: lower-cased words, three-word shingles, XXH64 of each; a bit is 1 where more than half of the
hashes have it. Two fingerprints link when at most ``radius`` bits differ, and linked fingerprints form classes.

Candidates: if two fingerprints differ in at most 3 of 64 bits, then of four groups of bits one agrees. The rest
of the bits can again be parted into four groups, one of which agrees, and so on. Fingerprints therefore meet in
buckets that fix ever more bits. A bucket that holds too many is parted further, and once few bits are free it
cannot hold more than their combinations, so every bucket is small and no pair is lost.

Inside a bucket the fingerprints are compared bit-sliced: plane b holds bit b of all of them in one integer. For one
fingerprint, the planes of differing bits are added into carry-save counters, so that each step updates the distance to
the whole bucket, and the comparison stops as soon as all others are beyond the radius. Buckets return links to one
representative, not all pairs.

Only distinct fingerprints are compared, so exact copies cost nothing; they and all links are joined as rows of a few
bytes. Intermediate tables are written below the session's storage root, which executors share.

Odd input: null and wordless texts have fingerprint 0 and link like any other. Null ids take part; the id of a class is
its smallest non-null id. Repeated rows are returned each. Further columns are ignored by ``near_duplicates`` and kept by
``keep_one_of_each``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.plans.common import store
from atopica.session import run_dir

SHINGLE = 3
RADIUS = 3
SEED = 42
BUCKET = 1024
FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint as a signed integer."""
    words = text.encode("utf-8", "surrogatepass").translate(FOLD).split() if text else []
    if not words:
        return 0
    runs = zip(*[words[k:] for k in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint_of(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def near(planes: list[int], value: int, everyone: int, radius: int) -> int:
    """Members (as bits) whose fingerprint differs from ``value`` in at most ``radius`` bits.

    The distance to every member is counted at once: counter k holds binary digit k of all distances. A member
    whose count passes the radius is out for good, and the rest of the planes is skipped when all are out.
    """
    digits = [0] * (radius + 1).bit_length()
    alive = everyone
    for bit, plane in enumerate(planes):
        carry = (plane ^ everyone if value >> bit & 1 else plane) & alive
        for k, digit in enumerate(digits):
            digits[k], carry = digit ^ carry, digit & carry
        over = everyone
        for k, digit in enumerate(digits):
            over &= digit if (radius + 1) >> k & 1 else ~digit
        alive &= ~over
        if alive & (alive - 1) == 0:
            break
    return alive


def link_bucket(values: list[int], radius: int) -> list[tuple[int, int]]:
    """(member, representative) for every member of a bucket that is linked to others in it."""
    unsigned = [v & (1 << 64) - 1 for v in values]
    planes = [sum((v >> b & 1) << i for i, v in enumerate(unsigned)) for b in range(64)] if len(values) > 2 else None
    if planes is None:
        return [(values[1], values[0])] if (unsigned[0] ^ unsigned[1]).bit_count() <= radius else []
    left, links = (1 << len(values)) - 1, []
    everyone = left
    while left:
        first = (left & -left).bit_length() - 1
        group = todo = 1 << first
        while todo:
            at = (todo & -todo).bit_length() - 1
            todo &= todo - 1
            new = near(planes, unsigned[at], everyone, radius) & left & ~group
            group |= new
            todo |= new
        left &= ~group
        group &= group - 1
        while group:
            links.append((values[(group & -group).bit_length() - 1], values[first]))
            group &= group - 1
    return links


def bit_groups(fixed: int, parts: int) -> list[int]:
    """``fixed`` with each of ``parts`` equal groups of its free bits added."""
    free = [b for b in range(64) if not fixed >> b & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return [fixed | sum(1 << b for b in free[i:j]) for i, j in zip(cuts, cuts[1:])]


def link_fingerprints(values: DataFrame, path: str, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """(a, b) links that connect all fingerprints of the column ``fp`` that lie within ``radius``.

    ``values`` must be a stored table of distinct fingerprints. Each level of buckets is stored as well.
    """
    spark = values.sparkSession
    signed = lambda m: m - (1 << 64) if m >> 63 else m

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def compare(buckets: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in link_bucket(v.tolist(), radius)] for v in buckets])

    masks = [m for g in bit_groups(0, radius + 1) for m in bit_groups(g, radius + 1)]
    todo, links, level = values.withColumn("mask", F.explode(F.array(*[F.lit(signed(m)) for m in masks]))), None, 0
    while True:
        keyed = todo.withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
        free = 64 - min(m.bit_count() for m in masks)
        sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        sized = store(keyed.join(sizes, ["mask", "key"]), f"{path}/level-{level}")
        small = sized if 1 << free <= bucket else sized.where(F.col("n") <= bucket)
        found = small.groupBy("mask", "key").agg(F.collect_list("fp").alias("fps")).select(F.inline(compare("fps")))
        links = found if links is None else links.unionByName(found)
        large = sized.where(F.col("n") > bucket)
        if 1 << free <= bucket or large.isEmpty():
            return links.distinct()
        children = {m: bit_groups(m, radius + 1) for m in masks}
        table = F.create_map(*[x for m, c in children.items() for x in (F.lit(signed(m)), F.array(*[F.lit(signed(k)) for k in c]))])
        masks = sorted({k for c in children.values() for k in c})
        todo = large.select("fp", F.explode(table[F.col("mask")]).alias("mask")).distinct()
        level += 1


def connected(links: DataFrame, path: str) -> DataFrame:
    """(node, root): the smallest node of the component of every node in ``links`` of (a, b).

    Each round moves all neighbours of a node that are larger than it to the smallest neighbour, then does the same for
    smaller neighbours, until every component is a star. Rounds are stored; minima are aggregated before they are joined.
    """

    def rewire(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        if not larger:
            both = both.where("b < a")
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        moved = both.join(least, "a")
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else moved.select(
            F.col("b").alias("a"), F.col("m").alias("b")
        ).unionByName(least.select("a", F.col("m").alias("b")))
        return moved.where("a <> b").distinct()

    state, turn = None, 0
    edges = store(links.where("a <> b"), f"{path}/edges-0")
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, turn = now, turn + 1
        edges = store(rewire(rewire(edges, True), False), f"{path}/edges-{turn}")


def classify(rows: DataFrame, least: Column, path: str, radius: int = RADIUS) -> DataFrame:
    """(fp, class): per fingerprint of the stored ``rows``, the smallest ``least`` in its class."""
    values = store(rows.groupBy("fp").agg(F.min(least).alias("least")), f"{path}/values")
    roots = connected(link_fingerprints(values.select("fp"), path, radius), path)
    joined = values.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    placed = store(joined.select("fp", "root", "least"), f"{path}/roots")
    return placed.select("fp", "root").join(placed.groupBy("root").agg(F.min("least").alias("class")), "root").select("fp", "class")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """Per document: its id, fingerprint and the smallest id among the documents it is linked to, itself included."""
    path = run_dir(docs.sparkSession, "near-duplicates")
    rows = store(docs.select(F.col(id_col).alias("id"), fingerprint_of(F.col(text_col), shingle).alias("fp")), f"{path}/fingerprints")
    classes = classify(rows, F.col("id"), path, radius)
    return rows.join(classes, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), F.col("class").alias("component_id"))


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """``docs`` with one row left of each class of near-duplicates: the one with the smallest id (null last)."""
    path = run_dir(docs.sparkSession, "near-duplicates")
    marks = {"_row": F.monotonically_increasing_id(), "_fp": fingerprint_of(F.col(text_col), shingle)}
    rows = store(docs.withColumns(marks), f"{path}/documents")
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_row").alias("row"))
    slim = rows.select(F.col("_fp").alias("fp"), order.alias("at"))
    kept = classify(slim, F.col("at"), path, radius).select(F.col("class.row").alias("_row")).distinct()
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
