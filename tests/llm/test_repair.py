"""Conversation repair against a search through all edits, on made-up conversations."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from atopica.llm import repair

NAMES = {"u": "user", "a": "assistant"}
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        body = (text or "").strip(" \t\n\x0b\f\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns, costs):
    """Least (cost, edits, remaining turns) over all edits, with up to two inserts in a row."""
    fault = faults(turns)

    @lru_cache(None)
    def best(at, last, inserts):
        options = [(0, "", ())] if at == len(turns) and last in ("", "a") else []

        def add(price, edit, rest, turn=None):
            if rest:
                options.append((price + rest[0], edit + rest[1], ((turn,) if turn else ()) + rest[2]))

        new = next(r for r in NEXT[last] if r in NAMES)
        if inserts < 2:
            add(costs.insert, "I", best(at, new, inserts + 1), (NAMES[new], ""))
        if at < len(turns):
            role, text = turns[at]
            add(costs.delete, "D", best(at + 1, last, 0))
            if fault[at] in ("", "truncated"):
                stay = costs.truncated if fault[at] else 0
                if role and role[0] in NEXT[last]:
                    add(stay, "K", best(at + 1, role[0], 0), (role, text))
                add(stay + costs.rerole, "R", best(at + 1, new, 0), (NAMES[new], text))
        return min(options, default=None)

    return best(0, "", 0)


@pytest.mark.parametrize("costs", [repair.EditCosts(), repair.EditCosts(rerole=3, delete=4, insert=1, truncated=1)])
def test_repairs_are_cheapest(spark, costs):
    rng = np.random.default_rng(11)
    pick = lambda values: values[rng.integers(len(values))]
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "One. ", "cut off", "more", "", " \n", None]
    talks = {k: [(pick(roles), pick(texts)) for _ in range(rng.integers(1, 8))] for k in range(150)}
    talks[None] = [("user", "Hi."), ("assistant", "Hello.")] * 200
    rows = [(k, 3 * n if n else None, *t, "x") for k, talk in talks.items() for n, t in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, signature string").repartition(3)
    found = {r.conv_id: r for r in repair.repair_conversations(turns, costs=costs).collect()}
    assert len(found) == len(talks)
    for k, talk in talks.items():
        row, fault = found[k], faults(talk)
        if k is not None:
            assert (row.cost, row.audit, tuple(map(tuple, row.repaired))) == cheapest(talk, costs)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(fault.count, ("blank", "duplicate", "truncated")))
        pairs = [(a or " ")[0] + (b or " ")[0] for (a, _), (b, _) in zip(talk, talk[1:])]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert row.gaps == 2 * max(0, len(talk) - 2)
    assert found[None].audit == "KK" + "D" * 398


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "assistant", "Ho.")], "conv_id int, turn int, role string, text string")
    one, two = repair.repair_digests(repair.repair_conversations(turns, F.col("conv_id") > 1)).orderBy("conv_id").collect()
    assert tuple(one)[1:8] == (0, 0, 0, 0, 0, 0, "") and one.repaired_sha256.startswith("e3b0c442")
    assert two.audit == "KK" and repair.repair_conversations(turns.limit(0)).count() == 0


def test_equal_endings_are_solved_once(monkeypatch):
    built = []
    before = repair.node_before
    monkeypatch.setattr(repair, "node_before", lambda letter, *rest: built.append(letter) or before(letter, *rest))
    signatures = sorted(["uaua", "xua", "sua", "ua", "", "UAua"], key=lambda s: s[::-1])
    assert [s[0] for s in repair.solve(iter(signatures), repair.EditCosts())] == signatures
    assert len(built) == len({s[k:] for s in signatures for k in range(len(s))})
