"""Repair of damaged conversations with the fewest edits.

A sound conversation is empty or has an optional system turn and then user and assistant turns in pairs. Turns can be kept, given the other
role, deleted, or inserted without text. Blank turns and exact repeats must go; keeping a turn whose text breaks off has a price.

What must be done depends only on the turns' roles and faults, one letter per turn: the conversation's signature. Signatures
that end alike need the same edits from there on. All distinct signatures are therefore sorted by their reversed letters and form an automaton in
which equal endings are one node. A node stores, for each state of the role grammar, the least cost of repairing the rest and the
edit that starts it, so each ending is solved once for all conversations that share it.

Cheapest repairs that tie are told apart by their edits' initials (Delete, Insert, Keep, Rerole); the first in ASCII order wins.

Odd input: null roles are unknown roles, null texts are blank. A null turn number sorts first; turns that tie are ordered by
role, then text. A null conversation id is one conversation. Repeated rows are repeated turns. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atopica.plans.common import store
from atopica.session import run_dir

SPACE = " \t\n\x0b\f\r"
SOUND_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
# Grammar states by the last role: what may follow, and where a conversation may end.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOW = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
FINAL = {START, ASSISTANT}
# Signature letters: the role's initial, in upper case if the text breaks off; other roles; turns that must go.
OTHER, MUST_GO = "o", "x"
NEVER = 1 << 60


@dataclass(frozen=True)
class EditCosts:
    """Prices of edits; each must be positive. ``truncated`` is added for a broken-off turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def examine(roles: list[str | None], texts: list[str | None]) -> dict:
    """Signature of a conversation, and how many turns have each fault; only the first fault of a turn counts."""
    letters, seen, found = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts):
        body = (text or "").rstrip(SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        initial = role[0] if role and role[0] in "sua" else OTHER
        letters.append(MUST_GO if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        if fault:
            found[fault] += 1
    initials = [(r or " ")[0] for r in roles]
    illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:]))
    return {"signature": "".join(letters), **found, "illegal": illegal}


def examined(roles: Column, texts: Column) -> Column:
    @F.pandas_udf("signature string, blank long, duplicate long, truncated long, illegal long")
    def of(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([examine(r, t) for r, t in zip(roles, texts)], columns=["signature", "blank", "duplicate", "truncated", "illegal"])

    return of(roles, texts)


# Per grammar state: least cost, initial of the first edit, state after it.
Node = list[tuple[int, str, int]]


def with_inserts(node: Node, costs: EditCosts) -> Node:
    """``node`` after trying to insert turns before the next one; two in a row lead from any state to any other."""
    for _ in range(2):
        for state, follow in enumerate(FOLLOW):
            after = min(follow[r] for r in ROLES if r in follow)
            node[state] = min(node[state], (costs.insert + node[after][0], "I", after))
    return node


def end_node(costs: EditCosts) -> Node:
    return with_inserts([(0 if state in FINAL else NEVER, "", state) for state in range(4)], costs)


def node_before(letter: str, rest: Node, costs: EditCosts) -> Node:
    """The node of the ending that starts with a turn of signature ``letter`` and goes on as ``rest``."""
    node = []
    for state, follow in enumerate(FOLLOW):
        options = [(costs.delete + rest[state][0], "D", state)]
        if letter != MUST_GO:
            stay = costs.truncated if letter.isupper() else 0
            after = follow.get(letter.lower())
            if after is not None:
                options.append((stay + rest[after][0], "K", after))
            options += [(stay + costs.rerole + rest[after][0], "R", after) for role, after in follow.items() if role in ROLES]
        node.append(min(options))
    return with_inserts(node, costs)


def solve(signatures: Iterator[str], costs: EditCosts) -> Iterator[tuple[str, int, str, list[dict]]]:
    """(signature, cost, edits, turns that remain) of signatures that are sorted by their reversed letters.

    ``path`` holds the nodes of the last signature, from its end; those of the ending it shares with the next are used again.
    """
    path, last = [end_node(costs)], ""
    for signature in signatures:
        letters = signature[::-1]
        shared = next((k for k, (a, b) in enumerate(zip(letters, last)) if a != b), min(len(letters), len(last)))
        del path[shared + 1 :]
        for letter in letters[shared:]:
            path.append(node_before(letter, path[-1], costs))
        last = letters

        edits, turns, state, at = [], [], START, 0
        while True:
            _, edit, after = path[len(signature) - at][state]
            if not edit:
                break
            edits.append(edit)
            if edit in "IR":
                turns.append({"at": at if edit == "R" else None, "role": ROLES["a" if after == ASSISTANT else "u"]})
            elif edit == "K":
                turns.append({"at": at, "role": None})
            at += edit != "I"
            state = after
        yield signature, path[-1][START][0], "".join(edits), turns


def solve_signatures(signatures: DataFrame, costs: EditCosts) -> DataFrame:
    """(signature, cost, audit, plan) for the distinct values of the column ``signature``.

    Tasks take ranges of reversed signatures, so that like endings meet; an ending is solved again only where a range starts.
    """
    plan = pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())]))
    schema = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("plan", plan)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in solve((s.as_py() for b in batches for s in b["signature"]), costs):
            rows.append(dict(zip(schema.names, row)))
            held += len(row[0]) + 1
            if held > 500_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    ordered = signatures.distinct().repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
    return ordered.mapInArrow(run, "signature string, cost long, audit string, plan array<struct<at:int,role:string>>")


def repair_conversations(turns: DataFrame, present: Column | None = None, costs: EditCosts = EditCosts()) -> DataFrame:
    """One row per conversation from turns of (conv_id, turn, role, text).

    gaps: turn numbers missing between the first and the last. blank, duplicate, truncated: turns with each fault. illegal: neighbours
    whose roles may not follow each other. cost and audit: price and initials of the edits. repaired: the (role, text) turns after them.
    A row for which ``present`` is false names a conversation without adding a turn to it.
    """
    path = run_dir(turns.sparkSession, "conversation-repair")
    turn = F.struct("turn", "role", "text")
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn if present is None else F.when(present, turn))).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    known = store(
        grouped.withColumn("found", examined(F.col("turns.role"), F.col("turns.text"))).select("conv_id", "turns", gaps.alias("gaps"), "found.*"),
        f"{path}/examined",
    )
    solved = known.join(solve_signatures(known.select("signature"), costs), "signature")

    def after_edit(p: Column) -> Column:
        old = F.get("turns", p["at"])
        return F.struct(F.coalesce(p["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return solved.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.transform("plan", after_edit).alias("repaired")
    )


def repair_digests(repaired: DataFrame) -> DataFrame:
    """``repaired`` with the turns replaced by a digest of their lines of role, colon and text."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
