"""What keeps large exports within the memory and disk of a task: how rows are dealt out and written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ordersift.operators import dealing, ordering, profiling, synth
from ordersift.operators.cleaning import drop_exact_duplicates
from ordersift.plans.orders import materialized
from ordersift.schema import ORDER_COLUMNS, ORDER_SCHEMA

ROW = ("o1", None, "2024-04-01", "Beauty", "Soap", 0.0, 1.0, "India", "Card", "Web", "Delivered")
OTHER = ("o1", None, "2024-04-01", "Beauty", "Soap", 2.0, 1.0, "India", "Card", "Web", "Returned")
MINUS_ZERO = (*ROW[:5], -0.0, *ROW[6:])


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame([ROW, MINUS_ZERO, ROW, OTHER], ORDER_SCHEMA)


@pytest.mark.parametrize(
    "find",
    [
        drop_exact_duplicates,
        lambda df: drop_exact_duplicates(df, ORDER_COLUMNS[1:], earliest="order_id"),
        profiling.count_duplicate_rows,
        profiling.conflicting_order_ids,
    ],
)
def test_rows_are_dealt_out_before_repeats_are_looked_for(orders, find):
    """Otherwise each task holds nearly all the distinct rows of its part of the input."""
    plan = find(orders)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan
    assert "Aggregate" not in plan.split("Exchange")[-1]


def test_repeats_with_nulls_and_negative_zero_are_found(orders):
    assert drop_exact_duplicates(orders).count() == 2
    assert profiling.count_duplicate_rows(orders).first()[0] == 2
    assert profiling.count_duplicate_rows(orders.limit(0)).first()[0] == 0
    assert [tuple(r) for r in profiling.conflicting_order_ids(orders).collect()] == [("o1", 4, 2, ["Delivered", "Returned"])]


def test_a_task_gets_no_more_rows_when_a_table_grows(spark, monkeypatch):
    """However few shuffle partitions the session has."""
    monkeypatch.setattr(dealing, "ROWS_PER_PART", 50)
    rows = spark.range(2_000).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in ORDER_SCHEMA])
    for whole in (drop_exact_duplicates(rows), synth.shuffle_rows(rows), ordering.sort_rows(rows, [("quantity", True, None)])):
        sizes = [n for n in whole.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]
        assert sum(sizes) == 2_000 and max(sizes) <= 150
    keys = [r["shuffle_key"] for r in synth.shuffle_rows(rows).collect()]
    assert keys == sorted(keys)


def test_orders_for_several_branches_are_kept_as_a_table(orders):
    """Of which each branch reads its own columns only."""
    kept = materialized(orders)
    assert kept.inputFiles()
    assert sorted(kept.collect(), key=str) == sorted(orders.collect(), key=str)
