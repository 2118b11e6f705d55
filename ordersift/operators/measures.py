"""Dashboard measures and the datasets behind the dashboard's cards and charts.

A measure is an aggregate expression evaluated under any grouping and slicer
selection; ratios are recomputed at each grain, never averaged.  The quarter
measures fix the quarter themselves, so ``quarter`` may not be a grouping column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.money import as_money, exact_sum, to_double
from ordersift.operators.filters import slice_orders
from ordersift.operators.joins import join_lookup
from ordersift.session import checkpoint_root
from ordersift.schema import BASE_QUARTER, CURRENT_QUARTER, MEASURE_GROUP_COLUMNS, SLICER_COLUMNS


def _check_grouping(by: Sequence[str]) -> list[str]:
    by = [by] if isinstance(by, str) else list(by)
    bad = [c for c in by if c not in MEASURE_GROUP_COLUMNS]
    if bad:
        raise ValueError(f"cannot group measures by {bad}; allowed: {MEASURE_GROUP_COLUMNS}")
    return by


def _growth(q2: Column, q3: Column) -> Column:
    """(q3 - q2) / q2 with a missing q3 taken as 0; 0 when q2 is null or 0."""
    b = q2.cast("double")
    return F.when(b.isNull() | (b == 0), F.lit(0.0)).otherwise(
        (F.coalesce(q3.cast("double"), F.lit(0.0)) - b) / b
    )


def _aov(total: Column, rows: Column) -> Column:
    return F.when(total.isNull(), F.lit(0.0)).otherwise(total.cast("double") / rows)


def measure(name: str) -> Column:
    """The aggregate for a named measure."""
    q = F.col("quarter")
    total = exact_sum("revenue")
    q2 = F.sum(F.when(q == BASE_QUARTER, as_money("revenue")))
    q3 = F.sum(F.when(q == CURRENT_QUARTER, as_money("revenue")))
    rows = F.count(F.lit(1))
    exprs = {
        "total_revenue": to_double(total),
        "total_orders": rows,
        "average_order_value": _aov(total, rows),
        "q2_revenue": to_double(q2),
        "q3_revenue": to_double(q3),
        "growth": _growth(q2, q3),
    }
    if name not in exprs:
        raise ValueError(f"unknown measure {name!r}; known: {sorted(exprs)}")
    return exprs[name].alias(name)


def _by_group(completed: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """The named measures per group; without grouping columns one row for all orders."""
    by = _check_grouping(by)
    found = completed.groupBy(*by).agg(*[measure(n) for n in names])
    return found.orderBy(*by) if by else found


def total_revenue(completed: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    """Sum of revenue per group; null when every revenue is null."""
    return _by_group(completed, by, ["total_revenue"])


def period_revenue(completed: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    """Quarter 2 and quarter 3 revenue per group, years pooled; null when a quarter has none."""
    return _by_group(completed, by, ["q2_revenue", "q3_revenue"])


def period_growth(completed: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    """Quarter 2 to 3 growth ratio per group; -1 without quarter 3, 0 without quarter 2."""
    return _by_group(completed, by, ["growth"])


def total_orders(completed: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    """Number of rows per group (not distinct order ids)."""
    return _by_group(completed, by, ["total_orders"])


def average_order_value(completed: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    """Total revenue over row count per group; rows without revenue count; 0 when undefined."""
    return _by_group(completed, by, ["average_order_value"])


def kpi_summary(completed: DataFrame, selections: Mapping[str, Sequence[str] | None] | None = None) -> DataFrame:
    """One row of KPI cards under slicer selections."""
    sliced = slice_orders(completed, selections)
    return sliced.agg(*[measure(n) for n in ["total_revenue", "total_orders", "average_order_value", "growth"]])


def growth_alerts(completed: DataFrame, by: str = "category") -> DataFrame:
    """Growth per group, with ``alert`` true when it is negative."""
    return period_growth(completed, [by]).withColumn("alert", F.col("growth") < 0)


def measure_trend(
    completed: DataFrame,
    measures: Sequence[str] = ("total_orders", "average_order_value"),
    legend: str | None = "category",
    selections: Mapping[str, Sequence[str] | None] | None = None,
) -> DataFrame:
    """Chosen measures by month and an optional legend column, under slicers."""
    if selections is None:
        selections = {"category": ["Fashion", "Beauty"]}
    keys = ["month"] + ([legend] if legend else [])
    _check_grouping(keys)
    sliced = slice_orders(completed, selections)
    return sliced.groupBy(*keys).agg(*[measure(n) for n in measures]).orderBy(*keys)


def dashboard_refresh(
    completed: DataFrame, states: DataFrame, dimensions: Sequence[str] = SLICER_COLUMNS
) -> DataFrame:
    """KPI cards for every saved filter state, in one distributed pass.

    ``states`` has ``state_id`` and one array column per dimension (named by the
    dimension in plural, e.g. ``categories``, or by the dimension itself).  Orders are
    first summed per combination of the slicer dimensions, a table whose size depends
    on label variety only.  A combination matches a state when every dimension with a
    non-empty list matches; matches are found with equi-joins on each listed value
    and counted per (state, combination), so no state is ever paired with every row.
    States that list nothing take the grand total.
    """
    checkpoint_root(completed.sparkSession)
    q = F.col("quarter")
    cube = completed.groupBy(*dimensions).agg(
        exact_sum("revenue").alias("_rev"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(q == BASE_QUARTER, as_money("revenue"))).alias("_q2"),
        F.sum(F.when(q == CURRENT_QUARTER, as_money("revenue"))).alias("_q3"),
    ).checkpoint()
    lists = {d: _list_column(states, d) for d in dimensions}
    listed = {d: F.coalesce(F.size(lists[d]), F.lit(0)) > 0 for d in dimensions}
    need = sum(F.when(listed[d], 1).otherwise(0) for d in dimensions)
    wanted = states.select("state_id", need.alias("_need"))

    pairs = None
    for d in dimensions:
        values = states.where(listed[d]).select("state_id", F.explode(F.array_distinct(lists[d])).alias(d))
        hit = join_lookup(cube, values, d, "inner").select("state_id", *dimensions, "_rev", "_n", "_q2", "_q3",
                                                           F.lit(d).alias("_dim"))
        pairs = hit if pairs is None else pairs.unionByName(hit)
    matched = (
        pairs.groupBy("state_id", *dimensions)
        .agg(F.count_distinct("_dim").alias("_hits"), F.first("_rev").alias("_rev"), F.first("_n").alias("_n"),
             F.first("_q2").alias("_q2"), F.first("_q3").alias("_q3"))
        .join(wanted, "state_id")
        .where(F.col("_hits") == F.col("_need"))
        .groupBy("state_id")
        .agg(F.sum("_rev").alias("_rev"), F.sum("_n").alias("_n"), F.sum("_q2").alias("_q2"), F.sum("_q3").alias("_q3"))
    )
    grand = cube.agg(F.sum("_rev").alias("_rev"), F.sum("_n").alias("_n"),
                     F.sum("_q2").alias("_q2"), F.sum("_q3").alias("_q3"))
    joined = wanted.join(matched, "state_id", "left")
    every = F.col("_need") == 0

    def pick(c: str) -> Column:
        return F.when(every, grand.select(c).scalar()).otherwise(F.col(c))

    rev, n, q2, q3 = pick("_rev"), F.coalesce(pick("_n"), F.lit(0)), pick("_q2"), pick("_q3")
    return joined.select(
        "state_id",
        to_double(rev).alias("total_revenue"),
        n.cast("bigint").alias("total_orders"),
        _aov(rev, n).alias("average_order_value"),
        to_double(q2).alias("q2_revenue"),
        to_double(q3).alias("q3_revenue"),
        _growth(q2, q3).alias("growth"),
    ).orderBy("state_id")


_PLURALS = {"category": "categories", "country": "countries", "payment_method": "payment_methods", "channel": "channels"}


def _list_column(states: DataFrame, dimension: str) -> Column:
    for name in (_PLURALS.get(dimension), dimension):
        if name and name in states.columns:
            return F.col(name)
    return F.lit(None).cast("array<string>")
