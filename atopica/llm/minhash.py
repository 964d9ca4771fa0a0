"""Near-duplicate documents by word shingles: SuperMinHash signatures, bands, and a check on full sets.

A document is the set of its distinct four-word shingles; documents link when their sets overlap by ``similarity`` or more.
Every shingle ranks the signature's places by a random permutation of its own and offers each place rank plus a random
fraction; a place keeps the least offer. As the ranks of a shingle are all different, places are more even than with
independent hashes, and once every place holds an offer below the current rank, higher ranks can't matter and the rest is skipped.

1. Equal sets are one from here on, so exact copies cost nothing.
2. Sets that agree in a band of four places meet in a bucket. Of two sets that overlap by 0.8, all 32 bands differ with a chance of
   5e-8. Inside a bucket, whole signatures are compared, and those that agree in at least ``LIKELY`` places join a family; at an
   overlap of 0.8, fewer agree with a chance of about 1e-7.
3. Full sets are compared inside families only. A family is searched from one member to the next, so that linked sets are found
   without listing all their pairs.

Buckets and families of any size are searched whole: large ones are cut into slices, and each pair of slices is a task of its own.

Odd input: null and wordless texts have an empty set and link with nothing, not even each other; texts of fewer words than a
shingle are one shingle. Null ids take part; the id of a component is its smallest non-null id. Repeated rows are returned each.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.llm.simhash import FOLD, connected
from atopica.plans.common import store
from atopica.session import run_dir

SHINGLE = 4
SIMILARITY = 80
PLACES = 128
BAND = 4
LIKELY = 79
# Work held at once: shingles of a task's current documents, members of a bucket slice, shingles of a family slice.
GROUP_SHINGLES = 500_000
BUCKET_SLICE = 1024
FAMILY_SLICE = 1_000_000
WORD_LIMIT = 400_000
STEP = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def scramble(x: np.ndarray) -> np.ndarray:
    """A random-looking, reversible image of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles."""
    words = text.encode("utf-8", "surrogatepass").translate(FOLD).split() if text else []
    if len(hashes) > WORD_LIMIT:
        hashes.clear()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    weights = scramble(np.arange(1, size + 1, dtype=np.uint64))
    if len(words) < size:
        return (values * weights[: len(words)]).sum(keepdims=bool(words), dtype=np.uint64).reshape(-1)[: len(words)]
    count = len(words) - size + 1
    return np.unique(sum(values[k : k + count] * weights[k] for k in range(size)))


def signatures(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """One row of ``places`` values per set. Ranks are taken in turn, each for all shingles of all sets that still need it."""
    shingles = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    least = np.full((len(sets), places), MASK, np.uint64)
    swaps: list[np.ndarray] = []
    for rank in range(places):
        if not len(shingles):
            break
        draw = scramble(shingles + np.uint64((rank + 1) * STEP & MASK))
        # Step ``rank`` of a shuffle swaps place ``rank`` with a random later one; earlier swaps tell what stands there.
        swap = rank + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % (places - rank)
        place = swap.copy()
        for earlier in range(rank - 1, -1, -1):
            place[swaps[earlier] == place] = earlier
        np.minimum.at(least.reshape(-1), owner * places + place, np.uint64(rank << 32) | draw >> np.uint64(32))
        unfinished = (least.max(axis=1) >= np.uint64(rank + 1 << 32))[owner]
        shingles, owner = shingles[unfinished], owner[unfinished]
        swaps = [s[unfinished] for s in [*swaps, swap]]
    return least


def band_keys(least: np.ndarray, band: int = BAND) -> np.ndarray:
    """Per set, a 64-bit key for every ``band`` neighbouring places, different from band to band."""
    at = np.arange(least.shape[1], dtype=np.uint64)
    return scramble(least + at * np.uint64(STEP)).reshape(len(least), -1, band).sum(axis=2, dtype=np.uint64).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()

    def described(rows: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        least = signatures(sets)
        keys = [k if len(s) else [] for k, s in zip(band_keys(least), sets)]
        added = {
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([xxhash.xxh128_digest(s.tobytes()) for s in sets], pa.binary()),
            "bands": pa.array(keys, pa.list_(pa.int64())),
            "signature": pa.array([row.tobytes() for row in least.astype(np.uint8)], pa.binary()),
        }
        return pa.RecordBatch.from_arrays([rows["id"], rows["text_hash"], *added.values()], ["id", "text_hash", *added])

    for batch in batches:
        sets, start, held = [], 0, 0
        for at, text in enumerate(batch["text"]):
            sets.append(shingle_set(text.as_py(), hashes))
            held += len(sets[-1])
            if held >= GROUP_SHINGLES or at == batch.num_rows - 1:
                yield described(batch.slice(start, len(sets)), sets)
                sets, start, held = [], at + 1, 0


def in_slices(rows: DataFrame, slices: Column, member: str) -> DataFrame:
    """``rows`` with a column ``slices`` that names the pairs of slices of its group in which a row is compared.

    Every two members of a group share a pair. A group of one slice has just one pair.
    """
    own = F.pmod(F.xxhash64(member), slices).cast("int")
    others = F.filter(F.sequence(F.lit(0), slices - 1), lambda s: (s != own) | (slices == 1))
    return rows.withColumn("slices", F.explode(F.transform(others, lambda s: F.struct(F.least(s, own).alias("a"), F.greatest(s, own).alias("b")))))


def spanning_links(size: int, linked: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """(member, first member) for all members that can be reached from another; ``linked`` tells whom a member links to."""
    left, links = np.ones(size, bool), []
    for first in range(size):
        todo = [first] if left[first] else []
        left[first] = False
        while todo:
            found = np.flatnonzero(linked(todo.pop()) & left).tolist()
            left[found] = False
            links += [(f, first) for f in found]
            todo += found
    return links


def likely_links(buckets: Column) -> Column:
    """Links that join the members of each bucket whose signatures agree in at least ``LIKELY`` places."""

    def search(members) -> list[dict]:
        rows = np.frombuffer(b"".join([m["signature"] for m in members]), np.uint8).reshape(len(members), -1)
        links = spanning_links(len(rows), lambda at: (rows == rows[at]).sum(axis=1) >= LIKELY)
        return [{"a": members[x]["digest"], "b": members[y]["digest"]} for x, y in links]

    @F.pandas_udf("array<struct<a:binary,b:binary>>")
    def of(column: pd.Series) -> pd.Series:
        return pd.Series([search(m) for m in column])

    return of(buckets)


def find_families(sets: DataFrame, path: str) -> DataFrame:
    """(node, root): the sets that may link to others, by the family they share."""
    keyed = sets.select("digest", F.explode("bands").alias("band"))
    sizes = keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    sliced = in_slices(keyed.join(sizes, "band"), F.ceil(F.col("n") / BUCKET_SLICE).cast("int"), "digest")
    members = sliced.join(sets.select("digest", "signature"), "digest")
    buckets = members.groupBy("band", "slices").agg(F.collect_list(F.struct("digest", "signature")).alias("members"))
    return connected(buckets.select(F.inline(likely_links(F.col("members")))).distinct(), path)


def _confirm(similarity: int):
    def confirm(family: pa.Table) -> pa.Table:
        """Links that join the members of a family whose full sets overlap enough."""
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in family["shingles"]]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        names, every = np.unique(np.concatenate(sets), return_inverse=True)

        def linked(at: int) -> np.ndarray:
            mine = np.zeros(len(names), bool)
            mine[every[starts[at] : starts[at] + sizes[at]]] = True
            shared = np.add.reduceat(mine[every], starts, dtype=np.int64)
            return 100 * shared >= similarity * (sizes + sizes[at] - shared)

        links = np.array(spanning_links(len(sets), linked), np.int64).reshape(-1, 2)
        return pa.table({"a": family["digest"].take(links[:, 0]), "b": family["digest"].take(links[:, 1])})

    return confirm


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        shingles = pa.array([shingle_set(t.as_py(), hashes).tobytes() for t in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], shingles], [*batch.schema.names[:-1], "shingles"])


def shingle_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """Per document: its id, n_shingles and component_id, the smallest id among the documents it is linked to, itself included.

    ``similarity`` is the least overlap in per cent; bands and signatures are sized for 80 or more.
    """
    path = run_dir(docs.sparkSession, "shingle-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    described = f"id {id_type}, text_hash long, n_shingles long, digest binary, bands array<long>, signature binary"
    rows = store(texts.mapInArrow(_sketch, described), f"{path}/documents")

    holder = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("holder")
    each = rows.where("n_shingles > 0").groupBy("digest").agg(
        holder, F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("signature").alias("signature")
    )
    sets = store(each, f"{path}/sets")
    families = store(find_families(sets, f"{path}/families"), f"{path}/members")

    # The root of a family is a member that has no row of its own.
    named = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    placed = named.join(sets.select(F.col("digest").alias("node"), "holder", "n_shingles"), "node")
    sizes = placed.groupBy("root").agg(F.ceil(F.sum("n_shingles") / FAMILY_SLICE).cast("int").alias("n"))
    members = placed.join(sizes, "root").select("root", "n", F.col("node").alias("digest"), "holder.id", "holder.text_hash")
    found = members.join(
        texts.select(F.col("id").alias("doc"), F.col("text_hash").alias("hash"), "text"),
        (F.col("hash") == F.col("text_hash")) & F.col("doc").eqNullSafe(F.col("id")),
    ).select("root", "n", "digest", "text")
    full = found.mapInArrow(_full_sets, "root binary, n int, digest binary, shingles binary")
    links = in_slices(full, F.col("n"), "digest").groupBy("root", "slices").applyInArrow(_confirm(similarity), "a binary, b binary")
    roots = connected(links.distinct(), f"{path}/components")

    joined = store(
        sets.select("digest", "holder.id").join(roots, F.col("digest") == F.col("node"), "left").select("digest", "id", F.coalesce("root", "digest").alias("root")),
        f"{path}/roots",
    )
    components = joined.select("digest", "root").join(joined.groupBy("root").agg(F.min("id").alias("component")), "root")
    linked = rows.where("n_shingles > 0").join(components, "digest").select("id", "n_shingles", "component")
    empty = rows.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component"))
    return linked.unionByName(empty).select(F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"))


def document_shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document; the document that names its component is the one to keep."""
    found = shingle_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
