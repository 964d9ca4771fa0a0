"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton recognises every word sequence that occurs in an item. A document's words are streamed through
it; at each word the automaton knows the longest item passage that ends there. Passages of ``window`` words or
more, and items shorter than that when they occur whole, are hits.

Items are dealt into blocks of bounded size. Each block's automaton is built where the job is planned and sent to
all tasks; documents run through every block, so the benchmark may grow without one automaton outgrowing a task.

Words are runs of letters and digits with A-Z in lower case; characters beyond ASCII belong to words.

Odd input: null or wordless texts have no words and no hits; null or wordless items are ignored; items with equal
ids count once; repeated documents are handled one by one; an empty benchmark hits nothing. Other columns pass
through; a column that bears an added name is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
BLOCK_WORDS = 200_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# ASCII bytes: letters and digits map to their lower case, everything else to a space.
FOLD = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
MATCH = "struct<n_words:long,spans:array<struct<first:int,last:int>>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split() if text else []


class SuffixAutomaton:
    """States are sets of passages that end at the same places; ``step`` edges add a word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items = [set() for _ in self.step]
        self.short: list[tuple] = [() for _ in self.step]
        for item, words in items:
            state = 0
            for word in words:
                state = self.step[state][word]
                above = state
                while above > 0 and item not in self.items[above]:
                    self.items[above].add(item)
                    above = self.link[above]
            if 0 < len(words) < window:
                self.short[state] += ((len(words), item),)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.short[state] += self.short[self.link[state]]

    def _add(self, length: int, link: int, step: dict) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the passages ``state`` + word, split off from a state that holds longer ones."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.step[target]))
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans (first, last word) that lie in item passages, and the items hit."""
        step, link, length, short, window = self.step, self.link, self.length, self.short, self.window
        spans, found, state, size = [], set(), 0, 0
        for at, word in enumerate(words):
            following = step[state].get(word)
            if following is None:
                while following is None and state:
                    state = link[state]
                    following = step[state].get(word)
                if following is None:
                    size = 0
                    continue
                size = length[state]
            state, size = following, size + 1
            hit = 0
            if size >= window:
                hit, exact = size, state
                while length[link[exact]] >= window:
                    exact = link[exact]
                found |= self.items[exact]
            for n, item in short[state]:
                if n <= size:
                    hit = max(hit, n)
                    found.add(item)
            if hit:
                first = at - hit + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append((first, at))
        return spans, found


def build_automata(benchmark: DataFrame, window: int, block_words: int = BLOCK_WORDS) -> Iterator[SuffixAutomaton]:
    """One automaton per block of about ``block_words`` words, read block by block."""
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((row[0] or "", words_of(row[1])))
        held += len(block[-1][1])
        if held >= block_words:
            yield SuffixAutomaton(block, window)
            block, held = [], 0
    if block:
        yield SuffixAutomaton(block, window)


def _match_udf(automata: list[Broadcast]):
    @F.pandas_udf(MATCH)
    def match(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words, spans, items = words_of(text), [], set()
            for automaton in automata:
                more, found = automaton.value.match(words)
                spans += more
                items |= found
            rows.append((len(words), merge(spans), sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return match


def merge(spans: list[tuple[int, int]]) -> list[dict]:
    """Spans in order, those that touch or overlap joined."""
    out: list[dict] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(last, out[-1]["last"])
        else:
            out.append({"first": first, "last": last})
    return out


def _send(spark: SparkSession, benchmark: DataFrame, window: int) -> list[Broadcast]:
    return [spark.sparkContext.broadcast(a) for a in build_automata(benchmark, window)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, spans (first and last word of each hit passage) and items (ids hit, sorted)."""
    match = _match_udf(_send(docs.sparkSession, benchmark, window))
    found = docs.withColumn("_match", match(F.col(text_col)))
    return found.withColumns({c: F.col("_match")[c] for c in ("n_words", "spans", "items")}).drop("_match")


def _clean_udf(automata: list[Broadcast], max_words: int, max_coverage: float):
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            at_first = len(words := words_of(text))
            removed = 0
            while spans := merge([s for a in automata for s in a.value.match(words)[0]]):
                removed += sum(s["last"] - s["first"] + 1 for s in spans)
                if removed > max_coverage * at_first:
                    return None
                places = [m.span() for m in WORD.finditer(text.translate(LOWER))]
                for s in reversed([s for s in spans if s["last"] - s["first"] + 1 > max_words]):
                    text = text[: places[s["first"]][0]] + text[places[s["last"]][1] :]
                if all(s["last"] - s["first"] + 1 <= max_words for s in spans):
                    break
                words = words_of(text)
            return text

        return texts.map(lambda t: "" if t is None else one(t)).astype(object)

    # Otherwise the filter on the result would have every text cleaned twice.
    return clean.asNondeterministic()


LOWER = {c: c + 32 for c in range(65, 91)}


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW,
    max_words: int = 0, max_coverage: float = 0.5,
) -> DataFrame:
    """``docs`` without benchmark passages.

    Hit spans of more than ``max_words`` words are cut from the text, again if the cut joins a new passage. A document
    of whose words more than the share ``max_coverage`` is hit is dropped. Untouched texts, nulls included, stay as they are.
    """
    clean = _clean_udf(_send(docs.sparkSession, benchmark, window), max_words, max_coverage)
    cleaned = docs.withColumn("_clean", clean(F.col(text_col))).where("_clean is not null")
    return cleaned.withColumn(text_col, F.when(F.col(text_col).isNotNull(), F.col("_clean"))).drop("_clean")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.withColumn("n_hit", n_hit).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
