"""The prefix tree of conversations against a plain version over dictionaries."""

import hashlib
from collections import defaultdict

import pytest

from armscope.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, a string, place string, n_leaves string"


def plain_trie(said):
    """The rows expected for conversations given as a dictionary from id to its turns."""
    members = defaultdict(list)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = sum(n for n, _ in below) or 1, saved + sum(s for _, s in below)
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(said[c]) == len(node)).encode()).hexdigest())
            for node, m in members.items()}


# Made-up turns: shared openings, null roles, texts and turn numbers, repeated rows, and one long conversation.
ROWS = [(c, t, "user" if t % 2 else "bot", f"turn {t} of {c if t > c % 5 else 0}") for c in range(60) for t in range(1 + c % 7)]
ROWS += [(100, None, None, None), (100, 0, "", "é" * 40_000), (101, None, "", ""), (101, 0, None, "é" * 40_000)]
ROWS += [(102, 3, "user", "again")] * 3 + [(103, t, "user", "again") for t in (7, 8)]
ROWS += [(104, t, "user", "x" * (t % 9)) for t in range(2500)] + [(105, 5 * t, "user", "x" * (t % 9)) for t in range(1700)]
ROWS += [(5000 + c, 0, "user", "very common") for c in range(0, 5000, 2)] + [(None, 0, "user", "of no conversation")]


@pytest.mark.parametrize("band", [3, 8])
def test_equals_plain_version(spark, band):
    said = defaultdict(list)
    for c, turn, role, text in sorted(ROWS, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1])):
        if c is not None:
            said[c].append((role or "", text or ""))
    said[7000001] = []
    turns = spark.createDataFrame([(*r, "x", "y", None) for r in ROWS], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(7000001,), (7000001,), (3,), (None,)], "conv_id long")
    got = [tuple(r) for r in conversation_trie(turns, ids, band=band).collect()]
    want = plain_trie(said)
    assert len(got) == len(want)
    assert set(got) == want


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).collect() == []
    only = conversation_trie(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == list(plain_trie({4: []}))
