"""Near-duplicates by word shingles, against all pairs of full sets, on made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest

from atopica.llm import minhash


def brute_force(rows):
    """(id, set size, component) from all pairs of documents."""

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((k for (k, _), h in zip(rows, group) if h == g and k is not None), default=None) for g in group}
    return sorted(((k, len(s), least[g]) for (k, _), s, g in zip(rows, sets, group)), key=str)


@pytest.fixture(scope="module")
def texts():
    # Made-up texts: odd ones, and families of copies in which one to four words in sixty differ.
    rng = np.random.default_rng(7)
    made = [None, "", " \t\n", "One", "one", "one two three", "ONE two\nthree", "one two three four", "Größe 漢字 🙂 ok", "Größe 漢字 🙂 Ok"]
    for _ in range(6):
        base = [f"w{k}" for k in rng.integers(0, 500, 60)]
        for _ in range(12):
            copy = list(base)
            for at in rng.integers(0, 60, rng.integers(0, 5)):
                copy[at] = "x"
            made.append(" ".join(copy))
    made.append(" ".join(f"w{k % 977}" for k in range(30_000)))
    rows = [(k if k != 5 else None, t) for k, t in enumerate(made)]
    return [*rows, rows[12], rows[3]]


@pytest.mark.parametrize("slices", [None, (4, 300)])
def test_components_match_all_pairs(spark, texts, monkeypatch, slices):
    if slices:
        monkeypatch.setattr(minhash, "BUCKET_SLICE", slices[0])
        monkeypatch.setattr(minhash, "FAMILY_SLICE", slices[1])
    docs = spark.createDataFrame([(*r, "z", 1) for r in texts], "doc_id long, text string, digest string, n int")
    found = minhash.shingle_duplicates(docs).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force(texts)


def test_no_documents(spark):
    assert minhash.shingle_duplicates(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_signatures_match_whole_permutations():
    sets = [np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for n in (1, 3, 40, 900)] + [np.zeros(0, np.uint64)]
    for elements, got in zip(sets, minhash.signatures(sets, 16)):
        want = [minhash.MASK] * 16
        for element in elements:
            places = list(range(16))
            for rank in range(16):
                draw = int(minhash.scramble(element[None] + np.uint64((rank + 1) * minhash.STEP & minhash.MASK))[0])
                swap = rank + (draw & 0xFFFFFFFF) % (16 - rank)
                places[rank], places[swap] = places[swap], places[rank]
                want[places[rank]] = min(want[places[rank]], rank << 32 | draw >> 32)
        assert got.tolist() == want
    # The share of equal places estimates the overlap, here 900 of 1100.
    a, b = (minhash.scramble(np.arange(k, k + 1000, dtype=np.uint64)) for k in (0, 100))
    assert (np.equal(*minhash.signatures([a, b], 4096))).mean() == pytest.approx(900 / 1100, abs=0.03)
