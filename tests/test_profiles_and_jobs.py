"""Summaries, lookups, publishing, report jobs and generated exports, checked by value."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordersift.operators import catalog, profiling
from ordersift.operators.joins import join_lookup
from ordersift.plans import jobs, reports
from ordersift.sources.tables import publish_table


def test_numeric_summaries_match_numpy(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1.5, 1.5, rng.random() * 100]), i, None) for i in range(502)]
    table = spark.createDataFrame(rows, "price double, n int, nothing double").repartition(5)
    got = {r.column_name: r for r in profiling.describe_numeric(table).collect()}
    for name, values in (("price", [r[0] for r in rows if r[0] is not None]), ("n", [r[1] for r in rows])):
        assert [got[name].p25, got[name].p50, got[name].p75] == pytest.approx(list(np.percentile(values, [25, 50, 75])))
        assert (got[name]["count"], got[name].min, got[name].max) == (len(values), min(values), max(values))
    assert list(got) == ["price", "n", "nothing"] and tuple(got["nothing"])[1:] == (0, *[None] * 7)


def test_text_summaries_by_hand(spark):
    rows = [("a", None, None), ("b", "x", None), ("b", "x", None), ("a", None, None), (None, "y", None)]
    got = profiling.describe_categorical(spark.createDataFrame(rows, "s string, t string, u string")).collect()
    assert [tuple(r) for r in got] == [("s", 4, 2, "b", 2), ("t", 3, 2, "x", 2), ("u", 0, 0, None, None)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_keys_join_like_any_other(spark, how):
    keys = ["hot"] * 1500 + ["hot without a match"] * 900 + [f"k{i}" for i in range(2000)] + [None] * 5
    big = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int")
    known = {"hot": 1, **{f"k{i}": i for i in range(0, 2000, 3)}}
    lookup = spark.createDataFrame(list(known.items()), "k string, v int")
    got = join_lookup(big, lookup, "k", how, max_rows=1).collect()
    want = {(k, i, known.get(k)) for i, k in enumerate(keys) if how == "left" or k in known}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_products_are_found_under_their_longest_entry(spark):
    entries = [(n, "Home", 1.0, 9.0) for n in ("Lamp", "Lamp - Desk", "Set -")]
    listed = spark.createDataFrame(entries, "product_name string, category string, list_low double, list_high double")
    wanted = {
        "Lamp": "Lamp", "Lamp - Desk": "Lamp - Desk", "Lamp - Desk - red": "Lamp - Desk", "Lamp - red": "Lamp",
        "Lamp -red": None, "Lampshade": None, "Set - - big": "Set -", "": None, None: None,
    }
    orders = spark.createDataFrame([(n,) for n in wanted], "product_name string")
    got = catalog.with_catalog_entry(orders, listed).select("product_name", "_entry.name").collect()
    assert {r.product_name: r.name for r in got} == wanted and len(got) == len(wanted)


def test_a_failed_write_keeps_the_published_table(spark, scratch_dir):
    publish_table(spark.range(7).withColumn("part", F.col("id") % 2), "kept_numbers", scratch_dir, ["part"])
    with pytest.raises(Exception, match="made up"):
        publish_table(spark.range(3).select(F.raise_error(F.lit("made up")).cast("int").alias("id")), "kept_numbers", scratch_dir)
    assert spark.table("kept_numbers").count() == 7
    assert publish_table(spark.range(3), "kept_numbers", scratch_dir).count() == 3


def test_approximate_figures_are_near(spark):
    rows = spark.range(4000).select((F.col("id") % 2).alias("category"), F.expr("double(id div 2)").alias("unit_price"))
    for r in profiling.approx_group_quantiles(rows).collect():
        assert r.n == 2000 and abs(r.p50 - 999.5) <= 2 and abs(r.p99 - 1979) <= 2
    for r in profiling.approx_distinct_per_group(rows, "unit_price", "category").collect():
        assert r.rows == 2000 and abs(r.customers - 2000) <= 100


def test_report_jobs_hold_the_reports(spark, small_dir):
    cases = [
        (jobs.sql_report_job, "category_change", reports.category_change),
        (jobs.sql_report_job, "top_customers", reports.top_customers),
        (jobs.analysis_report_job, "monthly_revenue", reports.monthly_revenue),
    ]
    found = {job: job(spark, small_dir).orderBy("report", "row").collect() for job in {c[0] for c in cases}}
    for job, name, report in cases:
        want = [{k: v for k, v in r.asDict().items() if v is not None} for r in report(spark, small_dir).collect()]
        assert [json.loads(r["values"]) for r in found[job] if r.report == name] == want


def test_generated_exports_have_the_planted_shares(spark, small_dir):
    clean = jobs.clean_orders_job(spark, small_dir)
    dirty = jobs.synthesize_dirty_orders(spark, small_dir).toPandas()
    once = dirty.drop_duplicates()
    assert 0.01 < 1 - len(once) / len(dirty) < 0.035
    assert 0.11 < once.order_date.str.contains("/").mean() < 0.19
    assert 0.015 < once.unit_price.isna().mean() < 0.045 and 0.005 < once.quantity.isna().mean() < 0.035
    prices = clean.select("order_id", F.col("unit_price").alias("was")).dropDuplicates(["order_id"]).toPandas()
    ratio = once.merge(prices, on="order_id").eval("unit_price / was").dropna()
    assert 0.003 < (abs(ratio - 100) < 1e-6).mean() < 0.02
    late = clean.where("category in ('Fashion', 'Beauty') and month in ('2024-08', '2024-09')").count()
    gone = clean.count() - len(once)
    assert 0.35 * late < gone < 0.75 * late
