"""Period comparisons, trends and volume-versus-value crosstabs over completed orders.

Three definitions of "change" are kept apart on purpose:

* ``category_change`` (report style): a missing quarter counts as 0, percent change
  rounded to one decimal, null when the base is 0, nulls sorted first;
* ``align_periods`` / ``category_change_aligned`` (analysis style): month lists, a
  missing period stays null, unrounded, nulls sorted last;
* the dashboard ``period_growth`` measure (in ``measures``): a ratio, 0 when undefined.

Every comparison is one conditional aggregation, so both periods come from a single
pass with map-side partial aggregation; no per-period scans and no joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.money import as_money, exact_sum, percent_change, ratio, rounded, to_double
from ordersift.schema import BASE_MONTHS, BASE_QUARTER, CURRENT_MONTHS, CURRENT_QUARTER


def _sum_where(cond: Column, value: str = "revenue") -> Column:
    return F.sum(F.when(cond, as_money(value)))


def monthly_revenue(completed: DataFrame) -> DataFrame:
    """month, revenue: revenue per month with rows, in month order; 0 when all null."""
    return (
        completed.groupBy("month")
        .agg(to_double(F.coalesce(exact_sum("revenue"), F.lit(0))).alias("revenue"))
        .orderBy("month")
    )


def total_period_change(
    completed: DataFrame,
    base: Sequence[str] = BASE_MONTHS,
    current: Sequence[str] = CURRENT_MONTHS,
) -> DataFrame:
    """One row: revenue of the base and current month lists and their relative change."""
    m = F.col("month")
    out = completed.where(m.isin(list(base) + list(current))).agg(
        F.coalesce(_sum_where(m.isin(list(base))), F.lit(0)).alias("b"),
        F.coalesce(_sum_where(m.isin(list(current))), F.lit(0)).alias("c"),
    )
    return out.select(
        to_double(F.col("b")).alias("base_revenue"),
        to_double(F.col("c")).alias("current_revenue"),
        ratio(F.col("c") - F.col("b"), F.col("b")).alias("change"),
    )


def quarter_summary(completed: DataFrame, quarters: Sequence[int] = (BASE_QUARTER, CURRENT_QUARTER)) -> DataFrame:
    """qtr ('Q2'...), total_revenue (2 dp), order_count per quarter number, all years pooled."""
    return (
        completed.where(F.col("quarter").isin(list(quarters)))
        .groupBy("quarter")
        .agg(rounded(exact_sum("revenue")).alias("total_revenue"), F.count(F.lit(1)).alias("order_count"))
        .select(F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("qtr"), "total_revenue", "order_count")
        .orderBy("qtr")
    )


def category_quarter_revenue(
    completed: DataFrame, by: str = "category", quarters: Sequence[int] = (BASE_QUARTER, CURRENT_QUARTER)
) -> DataFrame:
    """Long form: one row per (group, quarter) with rows; revenue unrounded."""
    return (
        completed.where(F.col("quarter").isin(list(quarters)))
        .groupBy(by, "quarter")
        .agg(to_double(exact_sum("revenue")).alias("revenue"))
        .orderBy(by, "quarter")
    )


def category_change(
    completed: DataFrame,
    by: str | Sequence[str] = "category",
    base: int = BASE_QUARTER,
    current: int = CURRENT_QUARTER,
) -> DataFrame:
    """Base-quarter versus current-quarter revenue per group, worst change first.

    ``by`` is one column or several (for example category and product, to drill into a
    declining category).  A group appears if it has rows in either quarter (a null
    group is its own row).  A quarter without rows counts as 0.  Totals are rounded to
    2 decimals, the percent change (from unrounded totals) to 1 decimal and is null
    when the base is 0.
    """
    keys = [by] if isinstance(by, str) else list(by)
    q = F.col("quarter")
    base_name, cur_name = f"q{base}_revenue", f"q{current}_revenue"
    sums = completed.where(q.isin(base, current)).groupBy(*keys).agg(
        F.coalesce(_sum_where(q == base), F.lit(0)).alias("_b"),
        F.coalesce(_sum_where(q == current), F.lit(0)).alias("_c"),
    )
    return sums.select(
        *keys,
        rounded(F.col("_b")).alias(base_name),
        rounded(F.col("_c")).alias(cur_name),
        F.round(percent_change(F.col("_b"), F.col("_c")), 1).alias("pct_change"),
    ).orderBy(F.col("pct_change").asc_nulls_first(), *[F.col(k).asc_nulls_first() for k in keys])


def align_periods(
    completed: DataFrame,
    base: Sequence[str] = BASE_MONTHS,
    current: Sequence[str] = CURRENT_MONTHS,
    key: str = "category",
) -> DataFrame:
    """Base and current revenue per key, side by side over the union of keys.

    A key absent from a period gets null there; a key whose rows in a period all lack
    revenue gets 0.  Rows with a null key are left out.
    """
    m = F.col("month")
    in_b, in_c = m.isin(list(base)), m.isin(list(current))

    def side(cond: Column) -> Column:
        return F.when(F.count_if(cond) > 0, F.coalesce(_sum_where(cond), F.lit(0)))

    sums = (
        completed.where(F.col(key).isNotNull() & (in_b | in_c))
        .groupBy(key)
        .agg(side(in_b).alias("_b"), side(in_c).alias("_c"))
    )
    return sums.select(key, to_double(F.col("_b")).alias("base_revenue"), to_double(F.col("_c")).alias("current_revenue"))


def share_change(
    completed: DataFrame,
    base: Sequence[str] = BASE_MONTHS,
    current: Sequence[str] = CURRENT_MONTHS,
    key: str = "channel",
) -> DataFrame:
    """Each key's revenue and share of the total in two periods, and how the share moved.

    Tells a shift between channels from lost demand.  A null key is a row of its own; a key
    without revenue in a period has 0 there.  Shares are null when the period's total is 0.
    """
    in_b, in_c = F.col("month").isin(list(base)), F.col("month").isin(list(current))
    sums = completed.where(in_b | in_c).groupBy(key).agg(
        F.coalesce(_sum_where(in_b), F.lit(0)).alias("_b"), F.coalesce(_sum_where(in_c), F.lit(0)).alias("_c")
    )
    totals = sums.agg(F.sum("_b").alias("b"), F.sum("_c").alias("c")).first()
    shares = {
        "base_share": ratio(F.col("_b"), F.lit(totals["b"])),
        "current_share": ratio(F.col("_c"), F.lit(totals["c"])),
    }
    moved = F.round(F.col("current_share") - F.col("base_share"), 6)
    revenue = [to_double(F.col("_b")).alias("base_revenue"), to_double(F.col("_c")).alias("current_revenue")]
    return sums.withColumns(shares).select(key, *revenue, *shares, moved.alias("share_change"))


def category_change_aligned(
    completed: DataFrame,
    base: Sequence[str] = BASE_MONTHS,
    current: Sequence[str] = CURRENT_MONTHS,
    by: str = "category",
) -> DataFrame:
    """``align_periods`` plus change_pct (unrounded, null if a side is null or base is 0)."""
    aligned = align_periods(completed, base, current, key=by)
    return aligned.withColumn(
        "change_pct", percent_change(F.col("base_revenue"), F.col("current_revenue"))
    ).orderBy(F.col("change_pct").asc_nulls_last(), F.col(by))


def order_count_matrix(
    completed: DataFrame, row: str = "month", col: str = "category", values: Sequence[str] = ("Fashion", "Beauty")
) -> DataFrame:
    """Crosstab of row counts: one row per ``row`` value with any rows, a column per value, 0 when empty."""
    c = F.col(col)
    return (
        completed.groupBy(row)
        .agg(*[F.count(F.when(c == v, F.lit(1))).alias(v) for v in values])
        .orderBy(row)
    )


def aov_matrix(
    completed: DataFrame, row: str = "month", col: str = "category", values: Sequence[str] = ("Fashion", "Beauty")
) -> DataFrame:
    """Crosstab of mean order value; 0 for an empty cell, null when its rows all lack revenue."""
    c = F.col(col)
    cells = []
    for v in values:
        hit = c == v
        mean = to_double(_sum_where(hit)) / F.count(F.when(hit, F.col("revenue")))
        cells.append(F.when(F.count_if(hit) == 0, F.lit(0.0)).otherwise(mean).alias(v))
    return completed.groupBy(row).agg(*cells).orderBy(row)


def volume_vs_aov(completed: DataFrame, categories: Sequence[str] = ("Fashion", "Beauty")) -> DataFrame:
    """Per (month, category) of the chosen categories: row count and mean order value (2 dp)."""
    sums = (
        completed.where(F.col("category").isin(list(categories)))
        .groupBy("month", "category")
        .agg(F.count(F.lit(1)).alias("order_count"), exact_sum("revenue").alias("_s"), F.count("revenue").alias("_n"))
    )
    return sums.select(
        "month",
        "category",
        "order_count",
        F.when(F.col("_n") > 0, rounded(F.col("_s") / F.col("_n"))).alias("avg_order_value"),
    ).orderBy("category", "month")


def change_by_dimensions(
    completed: DataFrame,
    dimensions: Sequence[str],
    base: int = BASE_QUARTER,
    current: int = CURRENT_QUARTER,
) -> DataFrame:
    """Base and current quarter revenue per (dimension, value), from one pre-aggregation.

    Rows are first summed per combination of all dimensions and quarter (a table whose
    size depends on label variety, not on row count), then unpivoted so that each
    dimension's values are re-summed from it.
    """
    q = F.col("quarter")
    pre = completed.where(q.isin(base, current)).groupBy(*dimensions).agg(
        _sum_where(q == base).alias("_b"), _sum_where(q == current).alias("_c")
    )
    long = pre.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"),
                             F.col("_b").alias("_b"), F.col("_c").alias("_c"))
                    for d in dimensions
                ]
            )
        )
    )
    return long.groupBy("dimension", "value").agg(
        F.coalesce(F.sum("_b"), F.lit(0)).alias("_b"), F.coalesce(F.sum("_c"), F.lit(0)).alias("_c")
    )


def revenue_decline_diagnosis(
    completed: DataFrame,
    dimensions: Sequence[str] = ("category", "country", "payment_method", "channel"),
    base: int = BASE_QUARTER,
    current: int = CURRENT_QUARTER,
    segment_of=None,
) -> DataFrame:
    """Which values of each dimension, and which spend segment, drive the change between quarters.

    One pass over the orders uses grouping sets: one set over all ``dimensions``
    (revenue per quarter) and one per identified customer (spend over all dates and
    revenue per quarter).  The dimension set is unpivoted and re-summed per (dimension,
    value); the customer set is cut into segments by ``segment_of`` (a function from a
    customer spend table to the same table with a ``segment`` column) and summed per
    segment.  contribution_pts is the value's change in points of the total base
    revenue, so within one dimension they add up to the total's percent change.
    """
    q = F.col("quarter")
    customer = F.when(F.col("customer_id") != F.lit("UNKNOWN"), F.col("customer_id"))
    sets = [list(dimensions), ["_customer"]]
    pre = (
        completed.withColumn("_customer", customer)
        .groupingSets(sets, *dimensions, "_customer")
        .agg(
            F.grouping_id().alias("_gid"),
            _sum_where(q == base).alias("_b"),
            _sum_where(q == current).alias("_c"),
            F.count_if(q.isin(base, current)).alias("_n"),
            F.coalesce(exact_sum("revenue"), F.lit(0)).alias("_spend"),
        )
        .checkpoint()
    )
    by_dims = pre.where(F.col("_customer").isNull() & (F.col("_gid") == 1))
    long = by_dims.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"),
                 F.col("_b").alias("_b"), F.col("_c").alias("_c"), F.col("_n").alias("_n"))
        for d in dimensions
    ])))
    dims = long.groupBy("dimension", "value").agg(
        F.coalesce(F.sum("_b"), F.lit(0)).alias("_b"), F.coalesce(F.sum("_c"), F.lit(0)).alias("_c"),
        F.sum("_n").alias("_n"),
    )
    parts = dims
    if segment_of is not None:
        customers = pre.where(F.col("_customer").isNotNull()).select(
            F.col("_customer").alias("customer_id"), to_double(F.col("_spend")).alias("total_spend"), "_b", "_c", "_n")
        seg = segment_of(customers).groupBy("segment").agg(
            F.coalesce(F.sum("_b"), F.lit(0)).alias("_b"), F.coalesce(F.sum("_c"), F.lit(0)).alias("_c"),
            F.sum("_n").alias("_n"),
        ).select(F.lit("segment").alias("dimension"), F.col("segment").alias("value"), "_b", "_c", "_n")
        parts = dims.unionByName(seg)
    total_base = by_dims.agg(F.sum("_b").cast("double")).scalar()
    b, c = F.col("_b").cast("double"), F.col("_c").cast("double")
    return parts.where(F.col("_n") > 0).select(
        "dimension", "value", b.alias("q2_revenue"), c.alias("q3_revenue"),
        F.when(b != 0, F.lit(100.0) * (c - b) / b).alias("change_pct"),
        F.when(total_base != 0, F.lit(100.0) * (c - b) / total_base).alias("contribution_pts"),
    ).orderBy("dimension", F.col("contribution_pts").asc_nulls_first(), "value")


def return_rates(completed: DataFrame, by: str = "category", period: str = "month",
                 returned: str = "Returned") -> DataFrame:
    """Per group and period: completed and returned rows and revenue, and the return shares.

    Returns count as positive revenue, so a rise in returns can hide inside a flat
    total; this report shows it.  One aggregation, combined map-side before the shuffle.
    Revenue sums are exact and unrounded (0 when every value is null); ``return_rate``
    is returned over completed rows, ``returned_revenue_share`` returned over total
    revenue, null when the total is 0.
    """
    is_returned = F.col("order_status") == F.lit(returned)
    sums = completed.groupBy(by, period).agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.count_if(is_returned).alias("returned_orders"),
        F.coalesce(exact_sum("revenue"), F.lit(0)).alias("_rev"),
        F.coalesce(exact_sum(F.when(is_returned, F.col("revenue"))), F.lit(0)).alias("_ret"),
    )
    return sums.select(
        by, period, "completed_orders", "returned_orders",
        ratio(F.col("returned_orders"), F.col("completed_orders")).alias("return_rate"),
        to_double(F.col("_rev")).alias("revenue"),
        to_double(F.col("_ret")).alias("returned_revenue"),
        ratio(F.col("_ret"), F.col("_rev")).alias("returned_revenue_share"),
    ).orderBy(F.col(by).asc_nulls_first(), F.col(period).asc_nulls_first())
