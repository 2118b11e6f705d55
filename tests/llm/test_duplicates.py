"""SimHash groups, components and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from ordersift.llm import passages, simhash, suffixes, vantage
from ordersift.llm.components import connected_components

from .rows import ODD_TEXTS, documents, prose


def groups(pairs: list[tuple], nodes: list) -> dict:
    root = {n: n for n in nodes}
    for a, b in pairs:
        a, b = root[a], root[b]
        root = {n: min(a, b) if r in (a, b) else r for n, r in root.items()}
    return root


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(200, 200), (7, None), (301, 300), (301, 300)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {(i, 0) for i in range(61)} | {(100 + i, 100) for i in range(50)} | {(300, 300), (301, 300)}
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_vantage_trees_lose_no_close_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    near = base[:700] ^ (np.uint64(1) << rng.integers(0, 64, 700, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 700, dtype=np.uint64))
    dense = base[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    values = np.unique(np.concatenate([base, near, dense]))
    a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3, 1))
    nodes = values.tolist()
    wanted = groups(list(zip(values[a].tolist(), values[b].tolist(), strict=True)), nodes)
    found = np.concatenate([vantage.links(values, 3, part, leaf_size=60) for part in vantage.segments(3)], axis=1)
    assert (np.bitwise_count(found[0] ^ found[1]) <= 3).all() and found.shape[1] < 20 * len(values)
    assert groups(list(zip(*found.tolist(), strict=True)), nodes) == wanted


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))]
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_every_shingle_of_a_long_text():
    # One shingle more of the second kind than of the first decides every bit in which they differ.
    text = "a " * (1 << 16) + "b " * ((1 << 16) + 1)
    assert simhash.fingerprint(text.encode(), 1) == plain_fingerprint(text, 1) == xxh64_intdigest(b"b", 42)
    text = prose(4, 70_000)
    assert simhash.fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_near_duplicates_match_brute_force(spark):
    long = prose(1, 900)
    texts = [*ODD_TEXTS, long, long + " more", long.replace(" ", "  "), prose(2, 300), prose(3, 300), "two words", "TWO  words"]
    rows = [*enumerate(texts), (3, long), (None, long)]
    prints = {t: plain_fingerprint(t) for _, t in rows}
    values = sorted(set(prints.values()))
    root = groups([(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3], values)
    first = {}
    for i, t in rows:
        if i is not None:
            first[root[prints[t]]] = min(first.get(root[prints[t]], i), i)
    got = Counter((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(spark, rows)).collect())
    assert got == Counter((i, f"{prints[t]:016x}", first[root[prints[t]]]) for i, t in rows)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_suffix_arrays_match_sorting():
    rng = random.Random(6)
    for _ in range(500):
        text = bytes(rng.choice(b"ab\xff") for _ in range(rng.randint(1, 70)))
        assert suffixes.suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_arrays_of_repeats_within_repeats():
    words = [b"a", b"ab"]
    while len(words[-1]) < 3000:  # every piece repeats, and so do the pieces of their ranks
        words.append(words[-1] + words[-2])
    for text in [words[-1], b"ab" * 900 + b"b", prose(5, 150).encode() * 3, bytes(2000)]:
        assert suffixes.suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_match_brute_force(spark):
    shared = prose(11, 60)
    texts = [*ODD_TEXTS, prose(12, 50) + shared + prose(13, 50), "é" + shared[3:] + "end", shared[:199], prose(14, 25) * 3, prose(15, 90)]
    rows = [*enumerate(texts), (4, prose(16, 80)), (4, prose(16, 80)), (None, texts[-1][:300])]
    whole = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[p : p + 200] for _, t in whole for p in range(len(t) - 199))
    wanted = Counter()
    for i, t in whole:
        gone = {p + k for p in range(len(t) - 199) if seen[t[p : p + 200]] > 1 for k in range(200)}
        spans = sum(p - 1 not in gone for p in gone)
        wanted[i, len(t), len(gone), spans, hashlib.sha256(bytes(c for p, c in enumerate(t) if p not in gone)).digest()] += 1
    # The usual way; with every crowded owner spread out; with every owner counted as a busy one; with both.
    for way in [(20_000, 0.02, 0.002), (1, 0.02, 0.002), (20_000, 1.0, 0.0), (1, 1.0, 0.0)]:
        named = passages.repeated_spans.__defaults__
        passages.repeated_spans.__defaults__ = way
        got = passages.remove_repeated_passages(documents(spark, rows)).collect()
        passages.repeated_spans.__defaults__ = named
        assert Counter((*r[:4], hashlib.sha256(r.kept).digest()) for r in got) == wanted
    assert passages.remove_repeated_passages(documents(spark, [])).count() == 0


def test_few_copies_of_a_passage_are_left_to_compare(spark, monkeypatch):
    texts = documents(spark, [(i, prose(17, 60)) for i in range(300)]).selectExpr("doc_id AS row", "text")
    compared = {}

    def staged(df, name):
        compared[name] = df.localCheckpoint()
        return compared[name]

    monkeypatch.setattr(passages, "staged", staged)
    monkeypatch.setattr(passages, "BUSY_PARTS", 4)
    spans = passages.repeated_spans(texts, 200, sampled=1.0, busy_share=0.0)
    assert {r.row for r in spans.collect()} == set(range(300))
    assert compared["busy-runs"].agg({"n": "max"}).first()[0] <= 4
