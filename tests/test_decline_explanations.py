"""Explanations of a decline on small hand-built orders, with hand-computed or brute-force answers."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import combinations

from ordersift.operators import cleaning, customers, declines, effects, filters, profiling
from ordersift.schema import ORDER_COLUMNS, RAW_SCHEMA

DIMENSIONS = ["category", "country", "payment_method", "channel"]
SLICES = "category string, country string, payment_method string, channel string, month string, revenue double"
SALES = "product_name string, order_date date, revenue double"
MIX = "category string, product_name string, month string, quantity double, revenue double"
CUSTOMERS = "customer_id string, category string, month string, revenue double"
CATALOG = "product_name string, category string, list_low double, list_high double"


def brute_force_slices(rows, min_share=0.01, max_change=-20.0):
    """Every slice of every row's labels, tried one by one."""
    sums: dict[tuple, list[float]] = {}
    for row in rows:
        for n in range(5):
            for fixed in combinations(range(4), n):
                period = 0 if row[4] < "2024-07" else 1
                sums.setdefault(tuple((i, row[i]) for i in fixed), [0.0, 0.0])[period] += row[5] or 0.0
    total = sums[()][0]
    falling = {s for s, (b, c) in sums.items() if s and b > 0 and b >= min_share * total and 100 * (c - b) / b <= max_change}
    widest = [s for s in falling if not any(set(w) < set(s) for w in falling)]
    shown = [{i: "(missing)" if v is None else v for i, v in s} for s in widest]
    return sorted((*[s.get(i, "(all)") for i in range(4)], *sums[own]) for s, own in zip(shown, widest, strict=True))


def test_hidden_declines_match_brute_force(spark):
    rng = random.Random(5)
    labels = [["Toys", "Books", "(all)"], ["India", None, "France"], ["Cod", "Upi"], ["Website", "Mobile App"]]
    rows = [(*map(rng.choice, labels), rng.choice(["2024-04", "2024-05", "2024-08"]), float(rng.choice([0, 1, 5, 40])))
            for _ in range(300)] + [("Toys", "India", "Cod", "Website", "2024-06", None)]
    found = declines.hidden_declines(spark.createDataFrame(rows, SLICES)).drop("change_pct").collect()
    want = brute_force_slices(rows)
    assert len(want) > 5
    assert sorted(map(tuple, found)) == want


def test_hidden_declines_of_nothing(spark):
    assert declines.hidden_declines(spark.createDataFrame([], SLICES)).collect() == []


def test_stockouts_at_both_ends_and_without_any_order(spark):
    start, check = date(2024, 4, 1), date(2024, 7, 1)
    # Four orders a week of 10 each, then: two empty weeks, a normal one, one with a single order, and an empty last one.
    normal = [("Lamp", start + timedelta(days=7 * w + d), 10.0) for w in range(13) for d in range(4)]
    later = [("Lamp - blue", check + timedelta(days=7 * w + d), 10.0) for w in range(2, 12) if w != 5 for d in range(4)]
    rows = normal + later + [("Lamp", check + timedelta(weeks=5), 5.0), ("Lampshade", check, 1.0), ("New", check, 1.0), ("Gone", start, None)]
    catalog = spark.createDataFrame([(n, "Home", 1.0, 9.0) for n in ("Lamp", "New", "Gone")], CATALOG)
    found = declines.stockout_episodes(spark.createDataFrame(rows, SALES), catalog).collect()
    assert [tuple(r) for r in found] == [
        ("Gone", check, 13, 0, 1.0, None, None),
        ("Lamp", check, 2, 0, 8.0, 80.0, None),
        ("Lamp", check + timedelta(weeks=5), 1, 1, 4.0, 30.0, 0.5),
        ("Lamp", check + timedelta(weeks=12), 1, 0, 4.0, 40.0, None),
    ]


def test_exactly_half_the_orders_is_not_low(spark):
    days = [date(2024, 4, 1) + timedelta(weeks=w) for w in range(13) for _ in range(2)]
    days += [date(2024, 7, 1) + timedelta(weeks=w) for w in range(13)]
    catalog = spark.createDataFrame([("Lamp", "Home", 1.0, 9.0)], CATALOG)
    assert declines.stockout_episodes(spark.createDataFrame([("Lamp", d, 1.0) for d in days], SALES), catalog).collect() == []


def test_reexported_rows_count_at_their_first_arrival(spark):
    from datetime import datetime, timezone

    def order(number, price, *exported):
        row = dict.fromkeys(ORDER_COLUMNS) | {"order_id": number, "order_date": "2024-04-30", "category": "Toys", "product_name": "Car",
                                             "unit_price": price, "quantity": 1.0, "order_status": "Delivered"}
        return [(*row.values(), datetime(*e, tzinfo=timezone.utc)) for e in exported]

    raw = order("a", 10.0, (2024, 9, 1), (2024, 4, 30, 23, 59, 59)) + order("b", 5.0, (2024, 5, 1)) + order("c", 2.0, (2024, 7, 30), (2024, 7, 29, 12))
    cleaned = cleaning.clean_orders(spark.createDataFrame(raw, RAW_SCHEMA), earliest="exported_at")
    found = profiling.revenue_completeness(filters.completed_orders(cleaned)).collect()
    assert [tuple(r) for r in found] == [("2024-04", 17.0, 10.0, 15.0, 17.0, 10 / 17)]


def test_effects_add_up_with_new_and_dropped_products(spark):
    rows = [
        ("Toys", "Car", "2024-04", 10.0, 100.0), ("Toys", "Car", "2024-07", 5.0, 60.0),
        ("Toys", "Kite", "2024-05", 10.0, 50.0), ("Toys", "Robot", "2024-08", 5.0, 200.0), ("Toys", "Car", "2024-08", 1.0, None),
        ("Books", "Atlas", "2024-09", 2.0, 30.0), (None, "Car", "2024-06", 1.0, 8.0),
    ]
    catalog = spark.createDataFrame([("Car", "Toys", 1.0, 9.0)], CATALOG)
    found = {r["category"]: tuple(r)[1:] for r in effects.price_volume_mix(spark.createDataFrame(rows, MIX), catalog).collect()}
    # 20 units at 7.50 became 10; five cars cost 2 more each.
    assert found == {"Toys": (150.0, 260.0, -75.0, 10.0, 175.0), "Books": (0.0, 30.0, None, None, None), None: (8.0, 0.0, -8.0, 0.0, 0.0)}


def test_every_base_customer_is_in_one_group(spark):
    rows = [
        ("a", "Toys", "2024-04", 1.0), ("a", "Toys", "2024-07", 2.0), ("b", "Toys", "2024-05", 1.0), ("b", None, "2024-08", 4.0),
        ("b", "Books", "2024-08", None), ("c", "Toys", "2024-06", 1.0), ("c", None, "2024-06", 1.0), ("c", "Toys", "2024-10", 9.0),
        ("d", "Books", "2024-07", 5.0), ("b", None, "2024-04", 1.0),
    ]
    found = customers.customer_switching(spark.createDataFrame(rows, CUSTOMERS)).collect()
    assert [tuple(r) for r in found] == [(None, 2, 1, 0, 1, 0.0), ("Toys", 3, 1, 1, 1, 4.0)]


def test_cohorts_count_months_over_the_turn_of_the_year(spark):
    rows = [("a", "Toys", "2023-11", 1.0), ("a", "Toys", "2024-02", 2.0), ("a", "Books", "2024-02", None), ("A", "Toys", "2023-11", None),
            ("b", "Toys", "2024-02", 4.0)]
    found = customers.cohort_retention(spark.createDataFrame(rows, CUSTOMERS)).collect()
    assert [tuple(r) for r in found] == [
        ("2023-11", 0, 2, 2, 1.0, 1.0), ("2023-11", 3, 2, 1, 0.5, 2.0), ("2024-02", 0, 1, 1, 1.0, 4.0)]
