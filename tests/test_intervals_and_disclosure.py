"""Intervals against plain simulation, and published revenue against a brute-force version."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from ordersift.operators.disclosure import publishable_revenue
from ordersift.operators.intervals import revenue_change_intervals

SALES = "category string, month string, revenue double"
DIMENSIONS = ["month", "category", "country", "payment_method", "channel"]
ORDERS = ", ".join(f"{d} string" for d in [*DIMENSIONS, "customer_id"]) + ", revenue double"


def test_intervals_agree_with_plain_redraws(spark):
    base, current = [1.0] * 150 + [90.0, 45.5], [2.0] * 80 + [30.0]
    rows = [("Toys", "2024-04", r) for r in base] + [("Toys", "2024-08", r) for r in current]
    rows += [("New", "2024-07", 5.0), (None, "2024-05", 8.0), ("Unpriced", "2024-05", None), ("Old", "2023-05", 1.0), ("Toys", "2024-05", None)]
    orders = spark.createDataFrame(rows, SALES)
    found = revenue_change_intervals(orders).collect()
    assert [tuple(r)[:3] for r in found] == [(None, 8.0, 0.0), ("New", 0.0, 5.0), ("Toys", 285.5, 190.0), ("Unpriced", 0.0, 0.0)]
    assert tuple(found[0])[3:] == (-100.0, -100.0, -100.0)
    assert tuple(found[1])[3:] == tuple(found[3])[3:] == (None, None, None)

    rng = np.random.default_rng(9)
    b, c = (rng.poisson(1, (20_000, len(side))) @ np.array(side) for side in (base, current))
    lowest, low, high, highest = np.quantile(100 * (c - b) / b, [0.01, 0.05, 0.95, 0.99])
    toys = found[2]
    assert toys.change_pct == pytest.approx(100 * (190 - 285.5) / 285.5)
    assert lowest < toys.low < low and high < toys.high < highest
    assert revenue_change_intervals(orders.repartition(5, "revenue")).collect() == found


def test_periods_that_share_a_month_are_refused(spark):
    with pytest.raises(ValueError, match="share a month"):
        revenue_change_intervals(spark.createDataFrame([], SALES), ["2024-04"], ["2024-04"])


def brute_force_levels(rows, least):
    out, left = [], rows
    for kept in range(5, -1, -1):
        groups = defaultdict(list)
        for row in left:
            groups[tuple("(missing)" if v is None else v for v in row[:kept])].append(row)
        left = []
        for labels, members in groups.items():
            customers = {m[5] for m in members} - {"UNKNOWN"}
            if len(customers) >= least:
                out.append((*labels, *["(other)"] * (5 - kept), len(customers), len(members), sum(m[6] or 0.0 for m in members)))
            else:
                left += members
    return sorted(out), left


def test_published_revenue_matches_brute_force(spark):
    rng = random.Random(2)
    labels = [["2024-04", "2024-05"], ["Toys", "Books", None], ["India", "France"], ["Cod", "Upi", None], ["Website", "App", "Shop"]]
    rows = [(*(rng.choice(v[: rng.randint(1, len(v))]) for v in labels), rng.choice(["UNKNOWN", *"abcdefghijABC"]), rng.choice([None, 2.0, 7.5]))
            for _ in range(400)]
    for least in (4, 8, 12):
        want, _ = brute_force_levels(rows, least)
        assert sorted(map(tuple, publishable_revenue(spark.createDataFrame(rows, ORDERS), min_customers=least).collect())) == want
        assert len({r[:5].count("(other)") for r in want}) > 1
    assert publishable_revenue(spark.createDataFrame(rows[:9], ORDERS)).collect() == []
    assert publishable_revenue(spark.createDataFrame([], ORDERS)).collect() == []
