"""Shared openings of conversations against a plain dictionary of prefixes, on made-up chats."""

from __future__ import annotations

import hashlib
import random

import pytest

from helixframe.llm import conversation_trie
from helixframe.llm.common import placed

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(chats):
    members = {}
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(path))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children), len(leaves),
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def chats():
    """Made-up chats: shared openings of every length, whole copies, and one chat without a turn."""
    rng, chats = random.Random(6), {99: []}
    for i in range(70):
        turns = list(chats[rng.choice(list(chats))])
        turns = turns[:rng.randrange(len(turns) + 1)]
        turns += [(rng.choice(["user", "assistant", ""]), rng.choice(["é", "b", ""])) for _ in range(rng.choice([0, 1, 1, 9]))]
        chats[1000 - i] = turns
    return chats


@pytest.mark.parametrize("run, held", [(1024, 1 << 18), (3, 5)])
def test_nodes_equal_a_plain_dictionary(spark, chats, monkeypatch, run, held):
    monkeypatch.setattr(conversation_trie, "RUN", run)
    monkeypatch.setattr(conversation_trie, "HELD", held)
    rows = [(c, None if i == 0 else i * 2, role or None, text or None, -5) for c, turns in chats.items()
            for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "of no chat", 1)], "conv_id long, turn long, role string, text string, depth int")
    named = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = conversation_trie.shared_openings(turns.repartition(5), named)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == plain(chats)


def test_repeated_turns_stay_and_empty_tables_give_nothing(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hm")] * 3 + [(2, 0, "user", "hm")], "conv_id long, turn long, role string, text string")
    assert {(r.depth, r.n_convs) for r in conversation_trie.shared_openings(turns).collect()} == {(0, 2), (1, 2), (2, 1), (3, 1)}
    assert conversation_trie.shared_openings(turns.limit(0)).count() == 0


def test_places_of_a_key_in_many_ranges(spark):
    rows = spark.range(3000).selectExpr("if(id % 7 = 0, id % 5, 9) as k", "nullif(id * 37 % 3000, 5) as v", "id as place_of")
    got = placed(rows, "k", ["v"]).toPandas()
    got["v"] = got.v.fillna(-1)
    for _, part in got.sort_values("v").groupby("k"):
        assert part.place.tolist() == list(range(len(part)))
