"""The tree of conversation beginnings against one built with dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from quarry.llm.prefix_tree import place_turns, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_tree(conversations: dict) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = {other for other in below if len(other) == len(node) + 1}
        leaves = sum(not any(x[: len(o)] == o and len(x) > len(o) for x in below) for o in below)
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(convs), len(node), parent, len(convs), len(children), leaves, saved, digest))
    return rows


def made_up_chats(rng: random.Random, count: int, longest: int) -> dict:
    """Chats from a small stock of texts, many a copy or a continuation of an earlier one."""
    chats = {}
    for conv in rng.sample(range(-50, 5000), count):
        begun = list(rng.choice(list(chats.values()))) if chats and rng.random() < 0.8 else []
        begun = begun[: rng.randrange(longest + 1)]
        chats[conv] = begun + [(rng.choice("ua"), rng.choice(["hi", "", "a|b", "é" * 9])) for _ in range(rng.randrange(3))]
    return chats


@pytest.mark.parametrize("longest, band", [(6, 4), (30, 2)])
def test_equals_a_plain_tree(spark, longest, band):
    chats = made_up_chats(random.Random(longest), 150, longest)
    rows = [(conv, n, *turn) for conv, turns in chats.items() for n, turn in enumerate(turns)]
    ids = spark.createDataFrame([(conv,) for conv in chats], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, band=band).collect()
    assert max(row.depth for row in found) > band
    expected = plain_tree(chats)
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_places_of_nulls_ties_and_repeated_rows(spark):
    rows = [(1, 2, "u", "b"), (1, None, None, None), (1, 2, "a", "c"), (1, 2, "a", "c"), (1, 0, "u", "z"), (None, 1, "u", "x")]
    placed = place_turns(spark.createDataFrame(rows, SCHEMA)).filter("conv_id = 1").orderBy("place").collect()
    assert [(r.place, r.n_turns, r.role, r.text) for r in placed] == [
        (1, 5, "", ""), (2, 5, "u", "z"), (3, 5, "a", "c"), (4, 5, "a", "c"), (5, 5, "u", "b"),
    ]


def test_a_long_conversation_is_numbered_over_several_ranges(spark):
    turns = spark.range(20_000).selectExpr("7L AS conv_id", "CAST(id AS int) AS turn", "'u' AS role", "CAST(id AS string) AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = place_turns(turns)
        assert placed.filter("place <> CAST(text AS long) + 1 OR n_turns <> 20000").isEmpty()
        assert placed.select("part").distinct().count() > 4
        tree = prefix_tree(turns, band=16)
        assert tree.filter("depth = 0").select("n_convs", "n_leaves", "conv_id").first() == (1, 1, 7)
        assert tree.count() == 20_001
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_missing_ids_other_columns_and_empty_tables(spark):
    rows = [(None, 0, "u", "x", 1), (5, 0, "u", "x", 2)]
    turns = spark.createDataFrame(rows, "c long, t int, r string, node string, depth int")
    tree = prefix_tree(turns, conv_id="c", turn="t", role="r", text="node").orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in tree] == [(5, 0, 2, 1), (5, 1, 2, 1)]
    assert tree[1].ends_sha256 == hashlib.sha256(b"5").hexdigest()
    assert prefix_tree(turns.limit(0), conv_id="c", turn="t", role="r", text="node").count() == 0
