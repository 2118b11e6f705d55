"""What customers did next: whether they came back, switched to other categories or left.

Both reports first sum the orders per customer and category or month.  A customer with a tenth of all
orders is then a handful of rows, like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.functions.money import exact_sum, ratio, to_double
from ordersift.operators.filters import period_condition
from ordersift.schema import BASE_MONTHS, CURRENT_MONTHS


def customer_switching(
    known: DataFrame, base: Sequence[str] = BASE_MONTHS, current: Sequence[str] = CURRENT_MONTHS
) -> DataFrame:
    """Per category: how many of its customers in the base months bought it again, bought only others, or left.

    ``known`` are orders of identified customers.  A null category is a category of its own.
    ``switched_revenue`` is what those who switched spent in the current months.
    """
    in_base, in_current = period_condition(base), period_condition(current)
    bought = known.where(in_base | in_current).groupBy("customer_id", "category").agg(
        F.max(in_base).alias("_before"),
        F.max(in_current).alias("_again"),
        exact_sum(F.when(in_current, F.col("revenue"))).alias("_spent"),
    )
    anything = Window.partitionBy("customer_id")
    each = bought.withColumns({"_any": F.max("_again").over(anything), "_total": F.sum("_spent").over(anything)})
    switched = ~F.col("_again") & F.col("_any")
    return (
        each.where("_before")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("base_customers"),
            F.count_if("_again").alias("stayed"),
            F.count_if(switched).alias("switched"),
            F.count_if(~F.col("_any")).alias("left"),
            to_double(F.coalesce(F.sum(F.when(switched, F.col("_total"))), F.lit(0))).alias("switched_revenue"),
        )
        .orderBy(F.col("category").asc_nulls_first())
    )


def cohort_retention(known: DataFrame) -> DataFrame:
    """How many customers of each first month still bought in the months after it, and for how much.

    ``known`` are orders of identified customers.  ``months_since`` counts calendar months from the
    first order's month; months in which no customer of the cohort bought have no row.
    """
    active = known.groupBy("customer_id", "month").agg(exact_sum("revenue").alias("_revenue"))
    first = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = first.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("_revenue"), F.lit(0)).alias("_revenue")
    )
    # Everyone buys in the cohort's own month.
    members = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers")))

    def number(month: str) -> Column:
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")

    return (
        cells.withColumn("cohort_customers", members.over(Window.partitionBy("cohort_month")))
        .select(
            "cohort_month",
            (number("month") - number("cohort_month")).alias("months_since"),
            "cohort_customers",
            "active_customers",
            ratio(F.col("active_customers"), F.col("cohort_customers")).alias("retention"),
            to_double(F.col("_revenue")).alias("revenue"),
        )
        .orderBy("cohort_month", "months_since")
    )
