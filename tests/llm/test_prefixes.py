"""The prefix trie against one built from Python tuples."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ordersift.llm import prefixes

TURNS = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    below: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            below[node[:-1]].append(node)
    totals: dict[tuple, tuple[int, int]] = {}
    rows = []
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(totals[n][0] for n in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = leaves, own + sum(totals[n][1] for n in below[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(below[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def same(found, want) -> bool:
    return sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, want))


@pytest.mark.parametrize("shard_members, last_shard", [(4096, 50_000), (3, 5)])
def test_matches_plain_trie(spark, monkeypatch, shard_members, last_shard):
    """Also with shards so small that totals pass through several of them."""
    monkeypatch.setattr(prefixes, "SHARD_MEMBERS", shard_members)
    monkeypatch.setattr(prefixes, "LAST_SHARD", last_shard)
    rng = random.Random(3)
    # Made-up turns from a tiny vocabulary, so that conversations share openings; some are equal.
    talks = {c: [(rng.choice("us"), rng.choice(["a", "bb", "é"])) for _ in range(rng.randint(0, 6))] for c in range(-20, 200)}
    talks |= {c: [("s", "same")] * 3 for c in range(5000, 5100)}
    rows = [(c, n, *turn) for c, turns in talks.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    assert same(prefixes.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect(), plain_trie(talks))


def test_odd_turns(spark):
    """Null turns come first, null roles and texts are empty, repeated rows are turns of their own."""
    rows = [(1, 0, "u", "hi"), (1, None, None, None), (2, 5, "u", "hi"), (2, None, "", ""), (3, 1, "u", "x" * 100_000), (3, 1, "u", "x" * 100_000),
            (None, 1, "u", "lost")]
    turns = spark.createDataFrame(rows, TURNS).withColumn("node", F.lit(1)).withColumn("depth", F.lit("x"))
    want = plain_trie({1: [("", ""), ("u", "hi")], 2: [("", ""), ("u", "hi")], 3: [("u", "x" * 100_000)] * 2})
    assert same(prefixes.prefix_trie(turns).collect(), want)
    assert prefixes.prefix_trie(turns.where("false")).collect() == []


def test_queue_pops_in_order_when_it_spills():
    rng = random.Random(4)
    queue, held, popped = prefixes.SpillingQueue(limit=50), [], []
    for _ in range(5000):
        if held and rng.random() < 0.3:
            popped.append(queue.pop() == min(held))
            held.remove(min(held))
        else:
            item = (rng.randrange(1000), rng.random())
            queue.push(item)
            held.append(item)
        assert queue.first() == min(held, default=None)
    assert all(popped) and [queue.pop() for _ in held] == sorted(held)
    assert queue.first() is None
