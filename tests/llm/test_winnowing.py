"""Benchmark hits against a brute-force search of every window."""

from __future__ import annotations

import re

from ordersift.llm.winnowing import find_contamination

from .rows import ODD_TEXTS, documents, prose


def cut(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text: str | None, items: list[tuple], window: int = 10) -> tuple:
    words, hit, found = cut(text), set(), set()
    for item, item_text in items:
        w = cut(item_text)
        n = min(len(w), window)
        grams = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in grams:
                hit |= set(range(i, i + n))
                if item is not None:
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_hits_match_brute_force(spark):
    item = prose(5, 80, 400)
    words = item.split()
    items = [(1, item), (2, prose(6, 12)), (3, "Short item"), (3, "Short item"), (10, "ÉTÉ 中文"), (None, prose(7, 20))]
    items += [(4, None), (5, "..."), (6, prose(6, 12)), (7, "the the the the the the the the the the the the")]
    texts = [
        *ODD_TEXTS,
        prose(8, 100) + " " + " ".join(words[20:30]) + " " + prose(9, 30),
        prose(8, 100) + " " + " ".join(words[20:29]) + " " + prose(9, 30),
        " ".join(words[3:13]).upper().replace(" ", ", - "),
        item + "\n" + item,
        prose(6, 12) + "\nfoo " + prose(7, 20),
        "a short item, or SHORT-ITEM; short items",
        "the " * 500,
        prose(10, 400),
    ]
    rows = list(enumerate(texts)) + [(3, texts[9]), (None, item)]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = find_contamination(documents(spark, rows), bench).collect()
    found = sorted(((r.doc_id is None, r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str)
    wanted = sorted(((i is None, i, *expected(t, items)) for i, t in rows), key=str)
    assert found == wanted


def test_empty_tables(spark):
    some = documents(spark, [(1, prose(1, 30)), (2, None)])
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in find_contamination(some, none).collect()) == [(1, 30, 0), (2, 0, 0)]
    assert find_contamination(documents(spark, []), none).count() == 0
