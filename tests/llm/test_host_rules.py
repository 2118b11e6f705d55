"""Document counts against a plain Python count, and host verdicts on hand-built hosts."""

from __future__ import annotations

import random
import re

from ordersift.llm.host_rules import apply_host_rules, prior_weight

from .rows import ODD_TEXTS, documents, prose


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, twice = set(), set()
    for g in grams:
        (twice if g in seen else seen).add(g)
    inside = {i + k for i, g in enumerate(grams) if g in twice for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (
        n,
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(inside),
        n < 50 or 100 * len(inside) > 50 * n,
    )


def test_counts_match_plain_python(spark):
    base = prose(1, 200)
    texts = [*ODD_TEXTS, base, base + "\n" + base, base + "\n" + base[:300], "a b c a b c a b\n\n a\n a\na", "<b>#1</b> & 5%"]
    rows = {i: t for i, t in enumerate(texts)}
    got = apply_host_rules(documents(spark, list(rows.items())), ["doc_id"]).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:7] == expected(rows[r.doc_id]), rows[r.doc_id]


def test_a_failing_host_takes_its_documents_down(spark):
    good = [prose(i, 60) for i in range(60)]
    rows = [(i, "short", "en", "junk") for i in range(50)] + [(50, good[0], "en", "junk")]
    rows += [(100 + i, t, "en", f"fine{i % 5}") for i, t in enumerate(good)]
    rows += [(200, "short", "en", "tiny"), (201, good[1], None, None), (202, "short", None, None), (203, good[2], "en", "")]
    rows += [(203, good[2], "en", "")]
    got = {r.doc_id: (r.base_failed, r.kept) for r in apply_host_rules(documents(spark, rows), ["doc_id"]).collect()}
    assert got[50] == (False, False)
    assert all(got[100 + i] == (False, True) for i in range(60))
    assert got[200] == (True, False) and got[201] == (False, True) and got[202] == (True, False)
    assert got[203] == (False, True)


def test_hosts_that_differ_by_chance_alone_count_as_equal():
    rng = random.Random(7)

    def weight(rates: list[float], size: int) -> float:
        found = [sum(rng.random() < rate for _ in range(size)) for rate in rates]
        shares = [f / size for f in found]
        mean = sum(shares) / len(shares)
        spread = sum((s - mean) ** 2 for s in shares) / len(shares)
        return prior_weight(size * len(rates), sum(found), spread, 1 / size)

    assert weight([0.2] * 5000, 5) > 50
    # Rates drawn from a beta distribution worth six documents.
    assert 5 < weight([rng.betavariate(2, 4) for _ in range(20_000)], 10) < 7
    assert prior_weight(0, 0, 0.0, 1.0) == prior_weight(9, 0, 0.0, 0.5) == 1e6 and prior_weight(100, 50, 0.25, 0.02) == 1


def test_empty_table(spark):
    assert apply_host_rules(documents(spark, []), ["doc_id"]).count() == 0
