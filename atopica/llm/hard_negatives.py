"""Hard negatives for contrastive training, found by exact search in score slots.

Every anchor is paired with its best-scoring rows of the same label, its positives. A positive's hard negatives are the best rows
of other labels whose score lies between ``low`` and ``high`` per cent of the positive's score: close, but not so close that
they may be unmarked positives. Scores are inner products of whole-numbered vectors: each component becomes floor(``scale`` * x).

The windows of an anchor's positives overlap. Their upper limits part all scores into disjoint slots, and a row is a candidate in
one slot only. Tasks keep the best few rows per slot of the part of the table that they read, and the best of these are merged. What lies
under a limit is the best of its slot and all lower ones, so one pass over the slots, from the lowest limit up, answers every window.
The lower limit then only cuts the end of an answer.

All rows are searched for all anchors. Anchors take turns in blocks of about ``BLOCK`` numbers, which is all that the driver and
the tasks hold of them; each block passes twice over the table, for positives and for negatives. Only candidates are shuffled.

Odd input: rows with a null label, a null vector or a null or non-finite component take no part. Shorter vectors count as
filled up with zeros. Null ids come after all others in a tie. Repeated rows are anchors, positives and negatives in their own right; an anchor is never
its own positive. Scores are exact below 2^53. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atopica.plans.common import store
from atopica.session import run_dir

# Vector components in a block of anchors.
BLOCK = 1_000_000
# Anchors scored at once, against one Arrow batch of rows.
STRIPE = 128
# Rows whose best scores give a first bound on what can be among the best of a batch.
SAMPLE = 1024
HELD = 2_000_000
FOUND = "anchor int, slot int, score long, id long"
NO_ID = np.iinfo(np.int64).max


def whole_vectors(column: pa.ListArray, scale: int, width: int) -> np.ndarray:
    """A matrix of floor(scale * x) with ``width`` columns."""
    sizes = np.diff(column.offsets.to_numpy())
    made = np.zeros((len(column), width))
    made[np.arange(width) < sizes[:, None]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return made


def best(anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> list[np.ndarray]:
    """The ``count`` best entries of every anchor and slot."""
    order = np.lexsort((ids, -score, slot, anchor))
    group = anchor[order] * (slot.max(initial=0) + 1) + slot[order]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return [x[order[place < count]] for x in (anchor, slot, score, ids)]


class AnchorBlock:
    """Anchors with the upper limits of their slots, highest first; scores above the first limit belong nowhere."""

    def __init__(self, rows: pa.Table, limits: np.ndarray, scale: int, same_label: bool, count: int):
        self.width = int(np.diff(rows["vector"].combine_chunks().offsets.to_numpy()).max(initial=0))
        self.vectors = whole_vectors(rows["vector"].combine_chunks(), scale, self.width)
        self.labels, self.rows = rows["label"].to_numpy(), rows["row"].to_numpy()
        self.limits, self.scale, self.same_label, self.count = limits, scale, same_label, count

    def candidates(self, batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        """For some anchors at a time, rows of the batch that may be among the best of a slot."""
        vectors = whole_vectors(batch["vector"], self.scale, max(self.width, int(np.diff(batch["vector"].offsets.to_numpy()).max(initial=0))))
        vectors = vectors[:, : self.width]
        ids = np.where(np.asarray(batch["id"].is_null()), NO_ID, batch["id"].fill_null(0).to_numpy())
        labels, rows = batch["label"].to_numpy(), batch["row"].to_numpy()
        # Sums below 2^24 are exact in half the space.
        norm = lambda m: np.sqrt(np.square(m).sum(axis=1).max(initial=0))
        kind = np.float32 if norm(vectors) * norm(self.vectors) < 1 << 24 else np.float64
        columns = vectors.astype(kind).T
        for start in range(0, len(self.vectors), STRIPE):
            part = slice(start, start + STRIPE)
            limits = self.limits[part]
            scores = self.vectors[part].astype(kind) @ columns
            scores[(labels == self.labels[part, None]) != self.same_label] = -np.inf
            _, own, itself = np.intersect1d(self.rows[part], rows, return_indices=True)
            scores[own, itself] = -np.inf
            # Every slot but the lowest is searched whole; in the lowest, a row must match the best of a sample.
            lowest = np.where(scores[:, :SAMPLE] <= limits[:, -1:], scores[:, :SAMPLE], -np.inf)
            kept = min(self.count, lowest.shape[1])
            bound = np.partition(lowest, -kept, axis=1)[:, [-kept]] if kept == self.count else -np.inf
            at, found = np.nonzero((scores >= bound) & (scores <= limits[:, :1]) & (scores > -np.inf))
            score = scores[at, found]
            slot = (score[:, None] <= limits[at]).sum(axis=1) - 1
            yield best(at + start, slot, score.astype(np.int64), ids[found], self.count)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows per anchor and slot among all that a task reads."""
        held: list[list[np.ndarray]] = []
        for batch in batches:
            held += self.candidates(batch)
            if sum(len(h[0]) for h in held) > HELD:
                held = [best(*map(np.concatenate, zip(*held)), self.count)]
        if held:
            anchor, slot, score, ids = best(*map(np.concatenate, zip(*held)), self.count)
            for at in range(0, len(anchor), 100_000):
                anchors, slots, scores, numbers = (x[at : at + 100_000] for x in (anchor, slot, score, ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors, pa.int32()), pa.array(slots, pa.int32()), pa.array(scores, pa.int64()), pa.array(numbers, pa.int64(), mask=numbers == NO_ID)],
                    ["anchor", "slot", "score", "id"],
                )


def leading(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best entries per anchor and slot over all tasks, with their ``place``."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def answers(slots: Column, count: int) -> Column:
    """Per slot, lowest limit first, the best ``count`` of it and all slots before it."""
    merged = lambda below, own: F.slice(F.array_sort(F.concat(below, own)), 1, count)
    none_yet = F.array().cast("array<array<struct<minus:long,no_id:boolean,id:long>>>")
    return F.aggregate(slots, none_yet, lambda done, own: F.concat(done, F.array(merged(F.flatten(F.slice(done, -1, 1)), own))))


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` marks."""
    spark = rows.sparkSession
    path = run_dir(spark, "hard-negatives")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    table = store(
        usable.select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.monotonically_increasing_id().alias("row"),
        ),
        f"{path}/rows",
    )
    anchors = table.where("is_anchor")
    numbers = anchors.agg(F.count("*") * F.greatest(F.max(F.size("vector")), F.lit(1))).first()[0] or 0
    blocks = -(-numbers // BLOCK)
    for n in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == n).select("id", "label", "vector", "row").toArrow()
        _mine_block(table, block, f"{path}/positives-{n}", f"{path}/negatives/block={n}", positives, negatives, low, high, scale)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.read.schema(schema).parquet(f"{path}/negatives/*") if blocks else spark.createDataFrame([], schema)


def _mine_block(
    table: DataFrame, block: pa.Table, kept: str, out: str, positives: int, negatives: int, low: int, high: int, scale: int
) -> None:
    """Write the hard negatives of a block of anchors to ``out``."""
    searched = table.select("id", "label", "vector", "row")
    one_slot = np.full((len(block), 1), np.inf)
    near = searched.mapInArrow(AnchorBlock(block, one_slot, scale, True, positives).search, FOUND)
    near = store(leading(near, positives).select("anchor", F.col("place").alias("positive"), "score", "id"), kept)

    # Positives come best first, so their limits are in falling order too; missing ones leave an empty slot at the end.
    limits = np.full((len(block), positives), -np.inf)
    for part in near.select("anchor", "positive", "score").toArrow().to_batches():
        anchor, place, score = (c.to_numpy() for c in part.columns)
        limits[anchor, place - 1] = high * score // 100
    found = searched.mapInArrow(AnchorBlock(block, limits, scale, False, negatives).search, FOUND)
    best_first = F.struct((-F.col("score")).alias("minus"), F.col("id").isNull().alias("no_id"), "id")
    by_slot = leading(found, negatives).groupBy("anchor", "slot").agg(F.collect_list(best_first).alias("rows"))
    by_anchor = by_slot.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("slot", "rows"))).alias("slots"))
    upward = F.transform(F.sequence(F.lit(positives - 1), F.lit(0), F.lit(-1)), lambda s: F.coalesce(F.try_element_at("slots", s), F.array()))
    windows = by_anchor.select("anchor", answers(upward, negatives).alias("answers"))

    ids = table.sparkSession.createDataFrame(pa.table({"anchor": pa.array(range(len(block)), pa.int32()), "anchor_id": block["id"]}))
    mined = near.join(windows, "anchor").join(ids, "anchor").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.posexplode(F.filter(F.element_at("answers", positives + 1 - F.col("positive")), lambda r: -100 * r["minus"] >= low * F.col("score"))).alias("place", "row"),
    )
    store(
        mined.select(
            "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("row.id").alias("negative_id"), "positive_score",
            (-F.col("row.minus")).alias("negative_score"),
        ),
        out,
    )
