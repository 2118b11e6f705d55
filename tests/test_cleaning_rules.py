"""Hand-computed cases for the cleaning rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordersift.functions.dates import parse_mixed_date
from ordersift.functions.text import normalize_label
from ordersift.operators import cleaning, compare, filters, measures
from ordersift.schema import ORDER_SCHEMA


def test_label_normalising(spark):
    df = spark.createDataFrame(
        [("e-wallet",), ("o'neil",), ("home&kitchen",), ("2nd day",), ("\tdelivered\n",), (" india",),
         ("MOBILE APP",), ("UPI",), ("usa",), (" France ",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(normalize_label("v")).collect()]
    assert got == ["E-Wallet", "O'Neil", "Home&Kitchen", "2Nd Day", "Delivered", "India",
                   "Mobile App", "Upi", "Usa", "France", "", None]


def test_normalising_twice_equals_once(spark):
    df = spark.createDataFrame([(" mIxEd-CASE\t",), ("a1b2",), ("élan vital",)], "v string")
    once = df.select(normalize_label("v").alias("v"))
    twice = once.select(normalize_label("v").alias("v"))
    assert once.collect() == twice.collect()


@pytest.mark.parametrize("text,expected", [
    ("2024-03-04", dt.date(2024, 3, 4)), ("2024-3-4", dt.date(2024, 3, 4)), ("03-04-2024", dt.date(2024, 3, 4)),
    ("03/04/2024", dt.date(2024, 4, 3)), ("3/4/2024", dt.date(2024, 4, 3)), ("29/02/2024", dt.date(2024, 2, 29)),
    ("31/02/2024", None), ("13-01-2024", None), ("03-04-24", None), ("", None), (None, None),
    ("2024-13-05", None), (" 2024-01-01", None), ("TBD", None),
])
def test_mixed_dates(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(parse_mixed_date("v")).first()[0]
    assert got == expected


# A ten-row export with one exact repeat, one impossible date, missing values and
# dirty labels; the expected figures are worked out by hand.
TEN_ROWS = [
    ("o1", "c1", "2024-04-03", "Fashion", "p", 100.0, 2.0, "india", "UPI", "website", "Delivered"),
    ("o1", "c1", "2024-04-03", "Fashion", "p", 100.0, 2.0, "india", "UPI", "website", "Delivered"),
    ("o2", "c1", "03/07/2024", " fashion ", "p", 300.0, None, "USA", None, "MOBILE APP", "Delivered "),
    ("o3", None, "05-06-2024", "Fashion", "p", None, 1.0, "UK", "COD", "Website", "Returned"),
    ("o4", "c2", "31/02/2024", "Fashion", "p", 800.0, 1.0, "UAE", "PayPal", "Website", "Delivered"),
    ("o5", "c2", "2024-08-15", "Fashion", "p", 500.0, 1.0, "UAE", "PayPal", "Marketplace", "Cancelled"),
    ("o6", "c3", "2024-09-01", "Books", "p", 50.0, 3.0, None, "credit card", "Website", "delivered"),
    ("o6", "c3", "2024-09-01", "Books", "p", 50.0, 3.0, None, "Credit Card", "Website", "Delivered"),
    ("o7", "c2", "2024-06-30", "Toys", "p", 40.0, 1.0, "Germany", " none ", "Website", "Delivered"),
    ("o8", "c4", "2024-05-01", "Beauty", "p", None, 1.0, "France", "UPI", "Website", "Delivered"),
]


@pytest.fixture
def ten(spark):
    return spark.createDataFrame(TEN_ROWS, ORDER_SCHEMA)


def test_ten_row_audit(ten):
    audit = cleaning.cleaning_audit(ten).first().asDict()
    assert audit == {"rows_in": 10, "duplicates_dropped": 1, "undated_dropped": 1, "rows_out": 8, "completed_rows": 7}


def test_ten_row_cleaning(ten):
    by_id = {}
    for r in cleaning.clean_orders(ten).collect():
        by_id.setdefault(r["order_id"], []).append(r)
    assert len(by_id["o6"]) == 2
    assert by_id["o2"][0]["order_date"] == dt.date(2024, 7, 3)
    assert by_id["o3"][0]["order_date"] == dt.date(2024, 5, 6)
    assert by_id["o2"][0]["payment_method"] == "Unknown" and by_id["o7"][0]["payment_method"] == "Unknown"
    assert by_id["o3"][0]["customer_id"] == "UNKNOWN"
    # Median of 100, 300, 500 and 800: the undated and cancelled rows count.
    assert by_id["o3"][0]["unit_price"] == 400.0
    assert by_id["o8"][0]["unit_price"] is None
    assert by_id["o2"][0]["country"] == "United States" and by_id["o3"][0]["country"] == "United Kingdom"
    assert "o4" not in by_id


def test_ten_row_reports(ten):
    done = filters.completed_orders(cleaning.clean_orders(ten))
    q = {r["qtr"]: (r["total_revenue"], r["order_count"]) for r in compare.quarter_summary(done).collect()}
    assert q == {"Q2": (640.0, 4), "Q3": (600.0, 3)}
    kpi = measures.kpi_summary(done).first()
    assert kpi["growth"] == pytest.approx(-0.0625)
    assert kpi["average_order_value"] == pytest.approx(1240 / 7)
    change = {r["category"]: (r["q2_revenue"], r["q3_revenue"], r["pct_change"])
              for r in compare.category_change(done).collect()}
    assert change["Fashion"] == (600.0, 300.0, -50.0)
    assert change["Toys"] == (40.0, 0.0, -100.0)
    assert change["Books"] == (0.0, 300.0, None)
    aligned = {r["category"]: (r["base_revenue"], r["current_revenue"], r["change_pct"])
               for r in compare.category_change_aligned(done).collect()}
    assert aligned["Toys"] == (40.0, None, None)
    assert aligned["Books"] == (None, 300.0, None)
    growth = {r["category"]: r["growth"] for r in measures.period_growth(done).collect()}
    assert growth["Fashion"] == -0.5 and growth["Toys"] == -1.0 and growth["Books"] == 0.0


@pytest.mark.parametrize("rows,outliers,replaced", [(81, 1, False), (82, 1, True), (200, 2, True), (200, 3, False)])
def test_outlier_rule_boundaries(spark, rows, outliers, replaced):
    data = [("g", 10.0)] * (rows - outliers) + [("g", 1000.0)] * outliers
    df = spark.createDataFrame(data, "category string, unit_price double")
    out = cleaning.replace_group_outliers(df)
    high = out.where(F.col("unit_price") > 100).count()
    assert (high == 0) == replaced


def test_null_group_keeps_its_price(spark):
    df = spark.createDataFrame([(None, None), (None, 5.0), ("a", None), ("a", 2.0), ("a", 4.0), ("b", None)],
                               "category string, unit_price double")
    got = sorted((str(r[0]), -1.0 if r[1] is None else r[1]) for r in cleaning.impute_group_median(df).collect())
    assert got == [("None", -1.0), ("None", 5.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("b", -1.0)]
