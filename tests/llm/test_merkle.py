"""Merkle proofs against a plain recursive tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ordersift.llm import merkle
from .rows import ODD_TEXTS, documents

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    values = [row[c] for c in COLUMNS]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def plain_roots(rows) -> tuple[dict, str]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, plain_leaf(r))):
        groups.setdefault(row["lang"], []).append(plain_leaf(row))
    subroots = {lang: top(leaves) for lang, leaves in groups.items()}
    order = sorted(subroots, key=lambda lang: (lang is not None, (lang or "").encode()))
    return subroots, top([subroots[lang] for lang in order])


def check(docs, **options):
    """Every proof leads from its leaf to the plain version's root; returns the proven rows."""
    rows = docs.collect()
    subroots, root = plain_roots(rows)
    proven = merkle.prove_rows(docs, **options).withColumn("found", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r["leaf"] for r in proven) == sorted(plain_leaf(r) for r in rows)
    assert {r["found"] for r in proven} == {r["root"] for r in proven} == {root}
    assert {r["subroot"] for r in proven} == set(subroots.values())
    return proven


@pytest.mark.parametrize("slots", [12, 2])
def test_proofs_lead_to_the_plain_root(spark, slots):
    rng = random.Random(1)
    # Ids close together, scattered over 64 bits and negative ones.
    ids = [*range(100, 160), *(rng.randrange(-(1 << 62), 1 << 62) for _ in range(40)), -1, 0, 32767, 32768]
    rng.shuffle(ids)
    langs = ["en", None, "de", "", "é"]
    check(documents(spark, [(i, f"text {i}", langs[i % 5 if i % 3 else 0], "site") for i in ids]), slot_bits=slots)


def test_odd_rows(spark):
    """Missing and repeated ids, repeated rows, a group of one, and clashing column names."""
    rows = [(7, t) for t in ODD_TEXTS] + [(None, t) for t in ODD_TEXTS] + [(8, "same")] * 5 + [(9, "alone", None, None)]
    docs = documents(spark, rows)
    for name in ("tree", "node", "number", "at", "carried", "proof"):
        docs = docs.withColumn(name, F.lit(name))
    assert len(check(docs)) == len(rows)


def test_single_row_and_empty_table(spark):
    docs = documents(spark, [(1, "only")])
    (row,) = check(docs)
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
    assert merkle.prove_rows(docs.where("false")).collect() == []


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(9)])
    changed = merkle.leaf_digest("doc_id", "source", "lang", F.when(F.col("doc_id") == 4, 0).otherwise(F.col("n_chars")), "text")
    proven = merkle.prove_rows(docs, carry=changed)
    wrong = proven.where(merkle.folded(F.col("carried"), F.col("proof")) != F.col("root"))
    assert [r["row_id"] for r in wrong.collect()] == [4]
