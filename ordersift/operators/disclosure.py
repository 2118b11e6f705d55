"""Publishing revenue in detail without figures that rest on a few customers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.money import exact_sum
from ordersift.schema import SLICER_COLUMNS, UNKNOWN_CUSTOMER
from ordersift.session import staged

MISSING, OTHER = "(missing)", "(other)"


def publishable_revenue(
    completed: DataFrame, dimensions: Sequence[str] = ("month", *SLICER_COLUMNS), min_customers: int = 10
) -> DataFrame:
    """Revenue per combination of ``dimensions``, each row resting on at least ``min_customers`` customers.

    Combinations with fewer are pooled without the last dimension, which then shows as ``(other)``; what
    is still too small goes on without the one before, and so on.  Orders that are left when no dimension
    is are not published.  Each order counts in one row at most.  Nulls show as ``(missing)``.  Orders
    without a known customer count in ``orders`` and ``revenue`` but not as a customer.

    Orders are summed per combination and customer once; each level reads only what the levels before
    have left.
    """
    customer = F.when(F.col("customer_id") != UNKNOWN_CUSTOMER, F.col("customer_id")).alias("_customer")
    named = [F.coalesce(d, F.lit(MISSING)).alias(d) for d in dimensions]
    sums = [F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")]
    left = staged(
        completed.groupBy(*named, customer).agg(F.count(F.lit(1)).alias("orders"), exact_sum("revenue").alias("revenue")),
        "orders-by-customer",
    )
    levels = []
    for kept in range(len(dimensions), -1, -1):
        fixed = list(dimensions[:kept])
        groups = left.groupBy(*fixed, "_customer").agg(*sums).groupBy(*fixed).agg(F.count("_customer").alias("customers"), *sums)
        enough = staged(groups.where(F.col("customers") >= min_customers), "publishable-groups")
        levels.append(
            enough.select(
                *[F.col(d) if d in fixed else F.lit(OTHER).alias(d) for d in dimensions],
                "customers",
                "orders",
                F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
            )
        )
        if fixed:
            left = staged(left.join(enough, fixed, "left_anti"), "unpublished-orders")
    return reduce(DataFrame.union, levels)
