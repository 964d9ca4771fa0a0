"""Packed token ids: documents cut and packed into rows of equal length for training.

Documents are encoded, and those longer than a row are split into full rows and a rest, so no token is
lost. Pieces are then packed best-fit-decreasing: the longest piece first, each into the fullest row that
still has room. A segment tree over the possible free capacities finds that row in logarithmic time.

Packing works on pools of consecutive documents inside each task, so it needs no shuffle, memory is bounded
by ``POOL_TOKENS`` plus one document, and a lost task is simply run again.

Odd input: null and empty texts have no tokens and appear in no row; repeated rows are packed each; a null id
stays null in ``segments``. Columns other than id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atopica.llm.tokens import read_ranks, tokenizer

ROW_TOKENS = 4096
POOL_TOKENS = 1 << 21
PACKS = """
    ids binary, cu_seqlens array<int>, position_resets array<int>,
    segments array<struct<doc_id:{id_type},first_token:int,length:int>>
"""


class CapacityTree:
    """Which free capacities some open row has; finds the smallest one that is large enough."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, capacity: int, n: int) -> None:
        at = capacity + self.size
        while at:
            self.count[at] += n
            at >>= 1

    def at_least(self, capacity: int) -> int | None:
        """Climb from the leaf until a right neighbour holds an open row, then walk down to its left end."""
        at = capacity + self.size
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.size


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows as lists of piece numbers, pieces in decreasing length; no piece may exceed ``capacity``."""
    tree, rows, open_rows = CapacityTree(capacity), [], {}
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        free = tree.at_least(lengths[piece])
        if free is None:
            free, row = capacity, len(rows)
            rows.append([])
        else:
            row = open_rows[free].pop()
            tree.add(free, -1)
        rows[row].append(piece)
        left = free - lengths[piece]
        if left:
            open_rows.setdefault(left, []).append(row)
            tree.add(left, 1)
    return rows


def pack(docs: list[tuple], row_tokens: int, pad_id: int, dtype: np.dtype) -> Iterator[dict]:
    """Pack (id, token array) documents into rows."""
    pieces = [(doc, at, ids[at : at + row_tokens]) for doc, ids in docs for at in range(0, len(ids), row_tokens)]
    for row in best_fit([len(p[2]) for p in pieces], row_tokens):
        ids, ends = np.full(row_tokens, pad_id, dtype), [0]
        for piece in row:
            ids[ends[-1] : ends[-1] + len(pieces[piece][2])] = pieces[piece][2]
            ends.append(ends[-1] + len(pieces[piece][2]))
        yield {
            "ids": ids.tobytes(), "cu_seqlens": ends, "position_resets": ends[:-1],
            "segments": [{"doc_id": pieces[p][0], "first_token": pieces[p][1], "length": len(pieces[p][2])} for p in row],
        }


def pack_documents(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
    row_tokens: int = ROW_TOKENS, pad_id: int = 0, pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Rows of ``row_tokens`` ids.

    ids: the row's token ids as little-endian unsigned integers, padded at its end. cu_seqlens: cumulative
    segment lengths from 0. position_resets: offsets at which positions start again at 0. segments: the
    document, the offset in it and the length of each segment, in row order.
    """
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    schema = PACKS.format(id_type=id_type)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t, pool, held, layout = tokenizer(ranks), [], 0, None

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(list(pack(pool, row_tokens, pad_id, t.dtype)), schema=layout)

        for batch in batches:
            layout = layout or pa.schema([
                ("ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())), ("position_resets", pa.list_(pa.int32())),
                ("segments", pa.list_(pa.struct([("doc_id", batch.schema.field("doc_id").type), ("first_token", pa.int32()), ("length", pa.int32())]))),
            ])
            for doc, ids in zip(batch["doc_id"].to_pylist(), t.encode(text.as_py() for text in batch["text"])):
                pool.append((doc, np.frombuffer(ids, t.dtype)))
                held += len(pool[-1][1])
                if held >= pool_tokens:
                    yield flush()
                    pool, held = [], 0
        if pool:
            yield flush()

    return chosen.mapInArrow(pack_task, schema)


def packed_documents(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All documents as packed rows."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks(ranks_path))
