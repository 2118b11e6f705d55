"""Finding declines that a steady total hides: in combinations of labels, and in weeks without stock."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.functions.money import exact_sum, percent_change, ratio
from ordersift.operators.catalog import with_catalog_entry
from ordersift.operators.filters import period_condition
from ordersift.schema import BASE_MONTHS, CURRENT_MONTHS, SLICER_COLUMNS
from ordersift.session import staged

FREE, MISSING = "(all)", "(missing)"


def _kept(dimensions: Sequence[str], some: Sequence[str]) -> Column:
    """A row's slice with only ``some`` of its dimensions fixed."""
    return F.struct(*[(F.col(d) if d in some else F.lit("*")).alias(d) for d in dimensions])


def hidden_declines(
    completed: DataFrame,
    dimensions: Sequence[str] = SLICER_COLUMNS,
    base: Sequence[str] = BASE_MONTHS,
    current: Sequence[str] = CURRENT_MONTHS,
    min_share: float = 0.01,
    max_change: float = -20.0,
) -> DataFrame:
    """The widest slices whose revenue fell by a fifth or more between two lists of months.

    A slice fixes the value of one or more ``dimensions``; a null counts as a value and shows as
    ``(missing)``, a free dimension as ``(all)``.  It counts if it had at least ``min_share`` of all base
    revenue and changed by ``max_change`` percent or less, and if no slice that fixes only some of
    the same values does so, too: its decline would only repeat the wider one.

    Orders are summed per combination of all dimensions first.  Every set of dimensions is then
    summed from that table, whose size depends on the variety of labels, not on the number of orders.
    """
    months, in_base = period_condition([*base, *current]), period_condition(base)
    revenue = {"_b": F.when(in_base, F.col("revenue")), "_c": F.when(period_condition(current), F.col("revenue"))}
    # Fixed values start with "=" or are "-" for null, so that no value can be mistaken for a free dimension.
    marked = {d: F.coalesce(F.concat(F.lit("="), F.col(d)), F.lit("-")).alias(d) for d in dimensions}
    cells = completed.where(months).groupBy(*marked.values()).agg(*[exact_sum(c).alias(n) for n, c in revenue.items()])
    slices = cells.cube(*dimensions).agg(
        F.grouping_id().alias("_free"), *[F.coalesce(F.sum(n), F.lit(0)).cast("double").alias(n) for n in revenue]
    )
    enough = min_share * F.coalesce(cells.agg(F.sum("_b").cast("double")).scalar(), F.lit(0.0))
    change = percent_change(F.col("_b"), F.col("_c"))
    # The cube names free dimensions null.  Its widest cell fixes nothing and is no slice.
    declining = slices.where((F.col("_free") < (1 << len(dimensions)) - 1) & (F.col("_b") > 0) & (F.col("_b") >= enough))
    declining = declining.fillna("*", list(dimensions)).withColumn("change_pct", change).where(F.col("change_pct") <= max_change)
    named = staged(declining.withColumn("_slice", _kept(dimensions, dimensions)), "declining-slices")

    wider = [_kept(dimensions, some) for n in range(1, len(dimensions)) for some in combinations(dimensions, n)]
    repeats = (
        named.select("_slice", F.explode(F.array(*wider)).alias("_part"))
        .where(F.col("_part") != F.col("_slice"))
        .join(named.select(F.col("_slice").alias("_part")), "_part", "left_semi")
        .select("_slice")
        .distinct()
    )

    def shown(value: Column) -> Column:
        return F.when(value == "*", FREE).when(value == "-", MISSING).otherwise(F.substring(value, 2, 1 << 30))

    widest = named.join(repeats, "_slice", "left_anti")
    return widest.select(
        *[shown(F.col(d)).alias(d) for d in dimensions],
        F.col("_b").alias("base_revenue"),
        F.col("_c").alias("current_revenue"),
        "change_pct",
    ).orderBy("change_pct", *dimensions)


def stockout_episodes(
    completed: DataFrame,
    catalog: DataFrame,
    base_from: date = date(2024, 4, 1),
    base_weeks: int = 13,
    check_from: date = date(2024, 7, 1),
    check_weeks: int = 13,
) -> DataFrame:
    """Runs of weeks in which a product had fewer than half its normal orders.

    Products are catalog entries.  A normal week is the mean of ``base_weeks`` weeks from
    ``base_from``; products without an order in them are left out.  Each of the ``check_weeks`` weeks
    from ``check_from`` counts, also those without any order, and neighbouring low weeks are one
    run.  ``lost_revenue`` values the missing orders at the product's mean base revenue.  A
    ``value_ratio`` near 1 says that those who could still buy spent as much as before, which
    speaks for missing stock rather than weak demand.

    Orders are summed per product and week before anything else, so what follows handles as many
    rows as the catalog has products, times the weeks.
    """

    day = F.col("order_date")

    def within(start: date, weeks: int) -> Column:
        return (day >= F.lit(start)) & (day < F.lit(start + timedelta(weeks=weeks)))

    in_base, in_check = within(base_from, base_weeks), within(check_from, check_weeks)
    # Base weeks are summed as one, numbered -1.  Should the periods overlap, an order counts in both.
    weeks = F.array_compact(F.array(F.when(in_base, -1), F.when(in_check, F.floor(F.datediff(day, F.lit(check_from)) / 7).cast("int"))))
    listed = with_catalog_entry(completed.where(in_base | in_check), catalog).where(F.col("_entry").isNotNull())
    sums = (
        listed.select(F.col("_entry.name").alias("product_name"), F.explode(weeks).alias("_week"), "revenue")
        .groupBy("product_name", "_week")
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum("revenue").alias("_sum"), F.count("revenue").alias("_valued"))
    )
    normal = sums.where("_week = -1").select(
        "product_name", F.col("_n").alias("_normal"), ratio(F.col("_sum"), F.col("_valued")).alias("_value")
    )
    grid = normal.withColumn("_week", F.explode(F.sequence(F.lit(0), F.lit(check_weeks - 1))))
    checked = grid.join(sums, ["product_name", "_week"], "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    low = checked.where(F.col("_n") * 2 * base_weeks < F.col("_normal"))
    # Within a run, the week's number and its place among the low weeks grow together.
    place = F.row_number().over(Window.partitionBy("product_name").orderBy("_week"))
    runs = low.withColumn("_run", F.col("_week") - place).groupBy("product_name", "_run").agg(
        F.min("_week").alias("_first"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
        F.sum("_n").alias("orders"),
        F.max("_normal").alias("_normal"),
        F.max("_value").alias("_value"),
        ratio(F.sum("_sum"), F.sum("_valued")).alias("_run_value"),
    )
    expected = F.col("weeks") * F.col("_normal") / F.lit(float(base_weeks))
    return runs.select(
        "product_name",
        F.date_add(F.lit(check_from), F.col("_first") * 7).alias("first_week"),
        "weeks",
        "orders",
        expected.alias("expected_orders"),
        ((expected - F.col("orders")) * F.col("_value")).alias("lost_revenue"),
        ratio(F.col("_run_value"), F.col("_value")).alias("value_ratio"),
    ).orderBy("product_name", "first_week")
