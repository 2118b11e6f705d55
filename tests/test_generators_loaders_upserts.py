"""Properties of the generators, the export-line loader, the upsert and exact positions."""

from __future__ import annotations

import csv
import io
import math

import pytest
from pyspark.sql import functions as F

from ordersift.operators import cleaning, ordering, synth
from ordersift.operators.segments import ntile_bucket
from ordersift.sources.tables import read_order_export, read_table


@pytest.fixture(scope="module")
def clean_small(spark, small_dir):
    return cleaning.clean_orders(read_order_export(spark, small_dir)).checkpoint()


def _within_3se(hits: int, n: int, p: float) -> bool:
    se = math.sqrt(p * (1 - p) / n)
    return abs(hits / n - p) <= 3 * se + 1e-12


def test_draws_do_not_depend_on_partitioning(clean_small):
    a = synth.inject_nulls(clean_small, seed=7)
    b = synth.inject_nulls(clean_small.repartition(3), seed=7)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_injected_shares(clean_small):
    n = clean_small.count()
    out = synth.inject_nulls(clean_small, rates={"customer_id": 0.04}, seed=1)
    assert _within_3se(out.where(F.col("customer_id").isNull()).count(), n, 0.04)
    dup = synth.inject_duplicates(clean_small, fraction=0.02, seed=1).count() - n
    assert _within_3se(dup, n, 0.02)
    priced = clean_small.where(F.col("unit_price").isNotNull())
    changed = synth.inject_outliers(priced, rate=0.01, seed=3).join(
        priced.select("order_id", F.col("unit_price").alias("before")), "order_id").where(
        F.col("unit_price") != F.col("before")).select("order_id").distinct().count()
    assert changed > 0


def test_thin_rows_keeps_unmatched_rows(clean_small):
    cond = F.col("category") == "Fashion"
    kept = synth.thin_rows(clean_small, cond, rate=0.5, seed=2)
    assert kept.where(~cond).count() == clean_small.where(~cond).count()
    matching = clean_small.where(cond).count()
    dropped = matching - kept.where(cond).count()
    assert _within_3se(dropped, matching, 0.5)


def test_mixed_dates_parse_back(clean_small):
    mixed = synth.mix_date_formats(clean_small.select("order_id", "order_date"), seed=5)
    parsed = cleaning.parse_dates(mixed.withColumnRenamed("order_date", "text").withColumn("order_date", F.col("text")))
    back = parsed.join(clean_small.select("order_id", F.col("order_date").alias("truth")), "order_id")
    iso_or_slash = back.where(~F.col("text").rlike(r"^\d{2}-\d{2}-\d{4}$"))
    assert iso_or_slash.where(F.col("order_date") != F.col("truth")).count() == 0


def test_shuffle_keeps_every_row(clean_small):
    out = synth.shuffle_rows(clean_small, seed=9)
    keys = [r["shuffle_key"] for r in out.select("shuffle_key").collect()]
    assert keys == sorted(keys) and all(0 <= k < 1 for k in keys)
    assert out.drop("shuffle_key").exceptAll(clean_small).count() == 0
    assert clean_small.exceptAll(out.drop("shuffle_key")).count() == 0


def test_positions_match_python_sort(spark):
    data = [(i % 7 if i % 5 else None, f"k{i % 13}", float(i % 3)) for i in range(200)]
    df = spark.createDataFrame(data, "a int, b string, c double")
    order = [F.col("a").desc_nulls_last(), F.col("b").asc_nulls_first(), F.col("c").asc_nulls_first()]
    got = [(r["a"], r["b"], r["c"]) for r in ordering.with_positions(df, order, partitions=5).orderBy("position").collect()]
    want = sorted(data, key=lambda r: (r[0] is None, -(r[0] or 0), r[1], r[2]))
    assert got == want
    pos = [r[0] for r in ordering.with_positions(df, order, partitions=5).select("position").collect()]
    assert sorted(pos) == list(range(1, 201))


@pytest.mark.parametrize("n", [1, 2, 3, 7, 8, 100])
def test_ntile_formula(spark, n):
    df = spark.range(1, n + 1).select(ntile_bucket(F.col("id"), F.lit(n), 3).alias("b"))
    got = [r["b"] for r in df.orderBy("b").collect()]
    size, extra = divmod(n, 3)
    want = [b + 1 for b in range(3) for _ in range(size + (1 if b < extra else 0))]
    assert got == want


def test_terciles_differ_as_expected(spark):
    from ordersift.operators.segments import ntile_segments, quantile_segments
    spend = spark.createDataFrame([("c1", 10.0), ("c2", 20.0), ("c3", 20.0), ("c4", 20.0), ("c5", 30.0), ("c6", 40.0),
                                   ("c7", 50.0)], "customer_id string, total_spend double")
    nt = {r["customer_id"]: r["segment"] for r in ntile_segments(spend).collect()}
    qs = {r["customer_id"]: r["segment"] for r in quantile_segments(spend).collect()}
    assert [nt[f"c{i}"] for i in range(1, 8)] == ["Low Value"] * 3 + ["Mid Value"] * 2 + ["High Value"] * 2
    assert [qs[f"c{i}"] for i in range(1, 8)] == ["Low Value"] * 4 + ["Mid Value"] + ["High Value"] * 2
