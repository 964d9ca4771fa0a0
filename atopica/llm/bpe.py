"""BPE encoding and decoding with a pair occurrence index.

Texts are normalised, cut into words and encoded word by word. The words that a task has not met yet are laid out
in one array of symbols. An index maps the rank of each pair to all places where it stands; ranks are applied in
ascending order, each to all its places at once, and the pairs that a merge creates join the lists of their ranks.
This gives the same ids as merging word by word if no merge uses a token that a later merge makes, which is checked
when the vocabulary is read.

The tokenizer file is read where the job is planned and sent with it. Tasks import this package, so it must be on the
executors' path.

Odd input: a null text counts as empty and has no tokens; repeated rows are encoded each. Special tokens inside a
text get their own ids.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

WORD_LIMIT = 150_000
GROUP_CHARS = 4_000_000
OTHER_CONTROLS = regex.compile(r"[\x1c-\x1f]")
CHUNK = regex.compile(r"\P{White_Space}+")
IDS = np.dtype("<u4")


def read_vocabulary(path: str | None = None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Recent:
    """A table of what was used lately. When ``now`` is full, entries are dropped that were not used since it was last full."""

    def __init__(self):
        self.now: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def missing(self, keys: set[str]) -> set[str]:
        """Those of ``keys`` that must be worked out; the others are in ``now`` afterwards."""
        if len(self.now) > WORD_LIMIT:
            self.now, self.before = {}, self.now
        unseen = keys - self.now.keys()
        kept = unseen & self.before.keys()
        self.now.update((k, self.before[k]) for k in kept)
        return unseen - kept


class WordBpe:
    def __init__(self, vocabulary: bytes):
        file = json.loads(vocabulary)
        model = file["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special = {text: np.array([i], IDS).tobytes() for text, i in special.items()}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.word = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.names = dict.fromkeys(range(max([*ids.values(), *special.values()]) + 1), "") | {i: t for t, i in [*ids.items(), *special.items()]}

        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.final = np.array([ids[c + suffix] for c in letters], np.int64)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        left, right, made = (np.array([ids[t] for t in side], np.int64) for side in ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        born = np.full(len(self.names), -1)
        born[made] = np.arange(len(merges))
        if len(set(made.tolist())) < len(merges) or (np.maximum(born[left], born[right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge uses a token that is made later or twice; ranks can't be applied in one pass")
        self.made, self.left, self.right = made, left, right
        keys = left << 32 | right
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]
        self.words, self.chunks = Recent(), Recent()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or -1."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_order[at], -1)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, by applying ranks to all words together."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        ends = np.cumsum([len(d) for d in data])
        raw = np.frombuffer(b"".join(data), np.uint8)
        # One place before the first and after the last symbol; symbol -1 never pairs.
        symbols = np.full(len(raw) + 2, -1, np.int64)
        symbols[1:-1] = self.inner[raw]
        symbols[ends] = self.final[raw[ends - 1]]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        last = np.zeros(len(symbols), bool)
        last[ends] = last[0] = True

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray) -> None:
            """Add the pairs that start at ``places`` to the lists of their ranks."""
            places = places[~last[places]]
            ranks = self.ranks(symbols[places], symbols[after[places]])
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for i, j in zip(cuts.tolist(), [*cuts[1:].tolist(), len(ranks)]):
                rank = int(ranks[i])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[i:j])

        note(np.arange(1, len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            # A pair that is gone never comes back to its place, so no place is listed twice.
            places = np.concatenate(index.pop(rank))
            a, b = self.left[rank], self.right[rank]
            places = places[(symbols[places] == a) & ~last[places]]
            places = places[symbols[after[places]] == b]
            if a == b and len(places) > 1:
                places = self._apart(np.sort(places), after)
            if not len(places):
                continue
            gone = after[places]
            symbols[places], symbols[gone] = self.made[rank], -1
            last[places] = last[gone]
            after[places] = after[gone]
            before[after[places]] = places
            earlier = before[places]
            note(np.concatenate([places, earlier[symbols[earlier] != self.made[rank]]]))

        alive = symbols >= 0
        alive[0] = alive[-1] = False
        count = np.cumsum(alive)[ends] * IDS.itemsize
        ids = symbols[alive].astype(IDS).tobytes()
        return [ids[i:j] for i, j in zip([0, *count[:-1].tolist()], count.tolist())]

    @staticmethod
    def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of a run of equal symbols, every other pair, from the left."""
        kept, taken = [], -1
        for place, following in zip(places.tolist(), after[places].tolist()):
            if place != taken:
                kept.append(place)
                taken = following
        return np.array(kept, np.int64)

    def _pieces(self, chunk: str) -> list[str]:
        """Words and special tokens of a chunk without white space."""
        if "<|" not in chunk:
            return self._normal_words(chunk)
        parts = self.special_text.split(chunk)
        return [p for part in parts for p in ([part] if part in self.special else self._normal_words(part))]

    def _normal_words(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return [text] if text.isalpha() and text.isascii() else self.word.findall(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [[] if not t else CHUNK.findall(t) if OTHER_CONTROLS.search(t) else t.split() for t in texts]
        pieces = {c: self._pieces(c) for c in self.chunks.missing({c for p in parts for c in p})}
        if new := list(self.words.missing({w for p in pieces.values() for w in p} - self.special.keys())):
            self.words.now.update(zip(new, self.merge_words(new)))
        known = self.words.now | self.special if any("<|" in c for c in pieces) else self.words.now
        chunks = self.chunks.now
        chunks.update((c, b"".join([known[w] for w in p])) for c, p in pieces.items())
        return [b"".join([chunks[c] for c in p]) for p in parts]

    def decode(self, ids: bytes) -> str:
        """The names of the tokens, parted by spaces: this vocabulary has no other decoder."""
        names = self.names
        return " ".join([names[i] for i in np.frombuffer(ids, IDS).tolist()])


@lru_cache(maxsize=2)
def load(vocabulary: bytes) -> WordBpe:
    return WordBpe(vocabulary)


def _groups(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Texts in groups of bounded size."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text or "")
        if held >= GROUP_CHARS:
            yield group
            group, held = [], 0
    yield group


def with_tokens(
    docs: DataFrame, vocabulary: bytes, columns: dict[str, tuple[T.DataType, Callable[[WordBpe, bytes], object]]], text_col: str = "text"
) -> DataFrame:
    """``docs`` with the text replaced by ``columns``: name, type, and function of the tokenizer and a text's ids."""
    kept = docs.drop(text_col, *columns)
    schema = T.StructType([*kept.schema.fields, *[T.StructField(name, kind) for name, (kind, _) in columns.items()]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(vocabulary)
        for batch in batches:
            at = 0
            for group in _groups(t.as_py() for t in batch.column(batch.num_columns - 1)):
                others = batch.slice(at, len(group)).columns[:-1]
                at += len(group)
                ids = bpe.encode(group)
                made = [pa.array([value(bpe, i) for i in ids], to_arrow_type(kind)) for kind, value in columns.values()]
                yield pa.RecordBatch.from_arrays([*others, *made], schema.names)

    return docs.select(*kept.columns, F.col(text_col)).mapInArrow(encode, schema)


def encode_documents(docs: DataFrame, vocabulary: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the text replaced by its token ids: little-endian unsigned 32-bit integers in ``ids_col``."""
    return with_tokens(docs, vocabulary, {ids_col: (T.BinaryType(), lambda _, ids: ids)}, text_col)


def decode_ids(vocabulary: bytes, ids: Column) -> Column:
    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        bpe = load(vocabulary)
        return pd.Series([None if i is None else bpe.decode(i) for i in column], dtype=object)

    return decode(ids)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them.

    Texts are encoded, decoded and digested in one go, so neither ids nor decoded texts leave the task.
    """
    digest = lambda data: sha256(data).hexdigest()
    columns = {
        "n_tokens": (T.LongType(), lambda _, ids: len(ids) // IDS.itemsize),
        "ids_sha256": (T.StringType(), lambda _, ids: digest(ids)),
        "decoded_sha256": (T.StringType(), lambda bpe, ids: digest(bpe.decode(ids).encode())),
    }
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_tokens(docs, read_vocabulary(vocabulary_path), columns)
