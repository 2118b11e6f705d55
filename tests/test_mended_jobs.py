"""Failures that must not lose or change data, and reports over hand-built orders."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from ordersift.functions.text import normalize_label
from ordersift.operators import compare, measures, synth
from ordersift.plans import jobs, orders
from ordersift.session import remove_staged, staged
from ordersift.sources.tables import publish_table

ORDERS = "order_id string, customer_id string, category string, channel string, revenue double, month string, quarter int, year int"


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n", "\u0085", " ", " ", "\t", " "])
def test_line_breaks_at_the_end_of_plain_labels_go(spark, end):
    row = spark.createDataFrame([("mobile app" + end,)], "label string").select(normalize_label("label")).first()
    assert row[0] == "Mobile App"


def test_export_files_have_counts(spark, small_dir, scratch_dir):
    accepted = jobs.load_export_files(spark, small_dir, scratch_dir).groupBy("file_name").count().collect()
    rejected = spark.read.parquet(f"{scratch_dir}/quarantine").groupBy("file_name").count().collect()
    counts = {r.file_name: (r.accepted, r.rejected) for r in spark.read.parquet(f"{scratch_dir}/counts").collect()}
    for i, rows in enumerate((accepted, rejected)):
        assert {r.file_name: r["count"] for r in rows} == {f: n[i] for f, n in counts.items() if n[i]}


def test_csv_folder_with_headers_in_any_order(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    names = "order_id,customer_id,order_date,category,product_name,unit_price,quantity,country,payment_method,channel,order_status"
    with open(f"{scratch_dir}/in/a.csv", "w", encoding="utf-8") as f:
        f.write("﻿" + names + '\nO1,C1,2024-05-01,books,"a ""b"",\nc",12.5,2,usa,UPI,website,delivered \nO2,C1\n')
    with open(f"{scratch_dir}/in/b.csv", "w", encoding="utf-8") as f:
        f.write(",".join(reversed(names.split(","))) + "\nReturned,Website,NA,India,1.0,4,d,Toys,01/06/2024,C2,O3\n,,,,x,,,,,,O4\n")
    for _ in range(2):
        table = jobs.clean_csv_folder(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    found = {(r.order_id, r.product_name, r.country, r.revenue, r.order_status) for r in table.collect()}
    assert found == {("O1", 'a "b",\nc', "United States", 25.0, "Delivered"), ("O3", "d", "India", 4.0, "Returned")}
    reasons = {(r.file_name, r.reason) for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()}
    assert reasons == {("a.csv", "field_count"), ("b.csv", "bad_number")}


def hand_built(spark):
    rows = [
        ("a", "C1", "Toys", "Web", 10.0, "2024-04", 2, 2024),
        ("b", "C1", "Toys", "Web", None, "2024-05", 2, 2024),
        ("c", "C2", "Books", None, 30.0, "2024-06", 2, 2024),
        ("d", "C2", "Books", "Web", 60.0, "2024-07", 3, 2024),
    ]
    return spark.createDataFrame(rows, ORDERS)


def test_measures_without_grouping(spark):
    for rows, wanted in ((hand_built(spark), (100.0, 40.0, 60.0, 0.5, 4, 25.0)), (hand_built(spark).limit(0), (None, None, None, 0.0, 0, 0.0))):
        calls = (measures.total_revenue, measures.period_revenue, measures.period_growth, measures.total_orders, measures.average_order_value)
        found = [f(rows, []).collect() for f in calls]
        assert all(len(r) == 1 for r in found)
        assert tuple(v for r in found for v in r[0]) == wanted


def test_quarters_and_months_by_hand(spark):
    assert [tuple(r) for r in compare.quarter_summary(hand_built(spark)).collect()] == [("Q2", 40.0, 3), ("Q3", 60.0, 1)]
    months = compare.volume_vs_aov(hand_built(spark), ["Toys", "Books"]).collect()
    assert [tuple(r) for r in months] == [
        ("2024-06", "Books", 1, 30.0), ("2024-07", "Books", 1, 60.0),
        ("2024-04", "Toys", 1, 10.0), ("2024-05", "Toys", 1, None),
    ]


def test_channel_shares(spark):
    found = {r.channel: tuple(r)[1:] for r in compare.share_change(hand_built(spark)).collect()}
    assert found == {"Web": (10.0, 60.0, 0.25, 1.0, 0.75), None: (30.0, 0.0, 0.75, 0.0, -0.75)}


def test_grown_exports_keep_repeats_and_hot_customers(spark):
    rows = [(f"O{i // 2}", "HOT" if i % 3 else f"C{i // 10}") for i in range(600)] + [(None, None)]
    raw = spark.createDataFrame(rows, "order_id string, customer_id string")
    grown = synth.grow_orders(raw, 3, hot_share=0.1)
    assert grown.count() == 3 * 601
    sizes = grown.groupBy("order_id").count().groupBy("count").count().collect()
    assert {tuple(r) for r in sizes} == {(2, 900), (3, 1)}
    assert grown.where(F.col("customer_id") == "HOT").count() == 1200
    assert grown.where("customer_id != 'HOT'").select("customer_id").distinct().count() == 3 * 60


def test_staged_folders_are_removed(spark):
    path = staged(spark.range(5), "numbers").inputFiles()[0].removeprefix("file:").rpartition("/")[0]
    assert os.path.isdir(path)
    assert remove_staged(spark) >= 1 and not os.path.exists(path)


def test_defects_in_equal_rows_are_independent(spark):
    """4,000 equal rows: each draws for itself, and the shares don't depend on the partitions."""
    equal = spark.range(4000).selectExpr("'a' AS customer_id", "10.0D AS unit_price", "1.0D AS quantity", "'Beauty' AS category", "'2024-08' AS month")
    changed = [synth.inject_outliers(equal.repartition(n), rate=0.3).where("unit_price > 10").count() for n in (1, 7)]
    assert changed[0] == changed[1] and abs(changed[0] - 1200) < 90
    assert abs(synth.inject_nulls(equal, {"quantity": 0.3}).where("quantity is null").count() - 1200) < 90
    assert abs(synth.thin_rows(equal, rate=0.3).count() - 2800) < 90
    assert abs(synth.inject_duplicates(equal, 0.3).count() - 5200) < 90
    assert synth.inject_nulls(equal).columns == equal.columns


def test_reports_on_the_same_export_clean_it_once(spark, small_dir, scratch_dir):
    spark.read.parquet(f"{small_dir}/order_export.parquet").write.parquet(f"{scratch_dir}/order_export.parquet")
    first = orders.standardized(spark, scratch_dir)
    assert set(orders.standardized(spark, scratch_dir).inputFiles()) == set(first.inputFiles())
    count = orders.cleaned(spark, scratch_dir).count()
    # More files are another export.
    spark.read.parquet(f"{small_dir}/order_export.parquet").withColumn("order_id", F.concat("order_id", F.lit("x"))).write.mode(
        "append").parquet(f"{scratch_dir}/order_export.parquet")
    assert orders.cleaned(spark, scratch_dir).count() == 2 * count
    remove_staged(spark)
    assert orders.cleaned(spark, scratch_dir).count() == 2 * count


def test_published_tables_leave_two_versions(spark, scratch_dir):
    for n in (3, 4, 5):
        assert publish_table(spark.range(n), "short_history", scratch_dir).count() == n
    assert len(glob.glob(f"{scratch_dir}/version_*")) == 2
