"""Drill-down reports on small hand-built completed orders, with hand-computed answers."""

from __future__ import annotations

from ordersift.operators import compare, segments

COLS = "customer_id string, category string, product_name string, order_status string, " \
       "revenue double, month string, quarter int, year int"


def _orders(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_product_change_groups_by_category_and_product(spark):
    df = _orders(spark, [
        ("c1", "Beauty", "Lipstick", "Delivered", 100.0, "2024-04", 2, 2024),
        ("c1", "Beauty", "Lipstick", "Delivered", 50.0, "2024-07", 3, 2024),
        ("c2", "Beauty", "Serum", "Returned", 10.0, "2024-05", 2, 2024),
        ("c2", "Beauty", "Serum", "Delivered", 30.0, "2024-08", 3, 2024),
        ("c3", None, "Serum", "Delivered", 5.0, "2024-08", 3, 2024),
        ("c3", "Beauty", "Serum", "Delivered", 999.0, "2024-01", 1, 2024),
    ])
    got = [tuple(r) for r in compare.category_change(df, ["category", "product_name"]).collect()]
    assert got == [
        (None, "Serum", 0.0, 5.0, None),
        ("Beauty", "Lipstick", 100.0, 50.0, -50.0),
        ("Beauty", "Serum", 10.0, 30.0, 200.0),
    ]


def test_return_rates_count_rows_and_revenue(spark):
    df = _orders(spark, [
        ("c1", "Home", "Lamp", "Delivered", 30.0, "2024-04", 2, 2024),
        ("c1", "Home", "Lamp", "Returned", 10.0, "2024-04", 2, 2024),
        ("c2", "Home", "Rug", "Returned", None, "2024-04", 2, 2024),
        ("c2", "Home", "Rug", "Delivered", None, "2024-05", 2, 2024),
    ])
    got = [tuple(r) for r in compare.return_rates(df).collect()]
    assert got == [
        ("Home", "2024-04", 3, 2, 2 / 3, 40.0, 10.0, 0.25),
        ("Home", "2024-05", 1, 0, 0.0, 0.0, 0.0, None),
    ]


def test_new_vs_returning_marks_only_the_first_quarter_new(spark):
    df = _orders(spark, [
        ("c1", "Home", "Lamp", "Delivered", 10.0, "2024-02", 1, 2024),
        ("c1", "Home", "Lamp", "Delivered", 20.0, "2024-05", 2, 2024),
        ("c1", "Home", "Lamp", "Returned", 5.0, "2024-06", 2, 2024),
        ("c2", "Home", "Rug", "Delivered", 7.0, "2024-04", 2, 2024),
        ("c2", "Home", "Rug", "Delivered", 1.0, "2023-11", 4, 2023),
    ])
    got = [tuple(r) for r in segments.new_vs_returning_revenue(df).collect()]
    assert got == [
        (2023, 4, "New", 1, 1, 1.0),
        (2024, 1, "New", 1, 1, 10.0),
        (2024, 2, "Returning", 2, 3, 32.0),
    ]
