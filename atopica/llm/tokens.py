"""Byte-level BPE token ids of texts, encoded inside Spark tasks.

Tasks import this package, so it must be on the executors' path (``--py-files`` or installed).

White-space-delimited chunks recur very often, so each worker keeps the ids of chunks it has met. A text
may be cut before every single space: no token of the split pattern crosses from text into a space, and
the pattern looks ahead only past runs of white space. Texts with longer runs are encoded whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import functions as F

# Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same pattern for texts in which every run of white space is one character: no looking ahead.
NARROW_PATTERN = PATTERN.replace(r"\s+(?!\S)|\s+", r"\s")
CUT = "\r"
GROUP = 256
WIDE_SPACE = re.compile(r"\s\s")
CACHE_LIMIT = 400_000


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content, read where the job is planned and sent along with it."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class ByteTokenizer:
    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.narrow = tiktoken.Encoding("narrow", pat_str=NARROW_PATTERN, mergeable_ranks=table, special_tokens={})
        self.dtype = np.dtype("<u2" if max(table.values()) < 1 << 16 else "<u4")
        self.cut = table[CUT.encode()]
        self.chunks: dict[str, bytes] = {}

    def _ids(self, encoding: tiktoken.Encoding, text: str) -> np.ndarray:
        return np.array(encoding.encode_ordinary(text), self.dtype)

    def _learn(self, chunks: list[str]) -> None:
        """Encode unseen chunks in one go, parted by a character that is a token of its own."""
        ids = self._ids(self.narrow, CUT.join([f" {c}" for c in chunks]))
        data, size = ids.tobytes(), self.dtype.itemsize
        ends = (np.flatnonzero(ids == self.cut) * size).tolist() + [len(data)]
        starts = [0] + [e + size for e in ends[:-1]]
        self.chunks.update((c, data[i:j]) for c, i, j in zip(chunks, starts, ends))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned integers of ``dtype``; null counts as empty."""
        texts = iter(texts)
        while group := list(islice(texts, GROUP)):
            parts = [None if not t or WIDE_SPACE.search(t) or CUT in t else t.split(" ") for t in group]
            if len(self.chunks) > CACHE_LIMIT:
                self.chunks.clear()
            known = self.chunks
            if unseen := {c for p in parts if p for c in p[1:] if c not in known}:
                self._learn(list(unseen))
            for text, part in zip(group, parts):
                if part:
                    yield self._ids(self.narrow, part[0]).tobytes() + b"".join([known[c] for c in part[1:]])
                else:
                    yield self._ids(self.whole, text or "").tobytes()


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> ByteTokenizer:
    return ByteTokenizer(ranks)


def count_tokens(ranks: bytes):
    """A column function: number of tokens of a text."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        t = tokenizer(ranks)
        return pd.Series([len(ids) // t.dtype.itemsize for ids in t.encode(texts)], dtype="int64")

    return count
