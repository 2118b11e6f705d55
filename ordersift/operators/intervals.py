"""How far a revenue change could come from chance: intervals from random redraws of the orders."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.money import as_money, percent_change
from ordersift.operators.filters import period_condition
from ordersift.schema import BASE_MONTHS, CURRENT_MONTHS

MICROS = 1_000_000


def revenue_change_intervals(
    completed: DataFrame,
    base: Sequence[str] = BASE_MONTHS,
    current: Sequence[str] = CURRENT_MONTHS,
    redraws: int = 4000,
    seed: int = 1,
) -> DataFrame:
    """Each category's revenue change between two lists of months, with a 95 % interval.

    In a redraw every order counts a random number of times, Poisson distributed with mean 1.  ``low``
    and ``high`` are the 2.5 % and 97.5 % quantiles of the change over all redraws with base revenue.
    An interval that lies below 0 speaks for a real decline, a wide one for a few large orders.

    Orders of one category, period and revenue are counted first: together they count a Poisson
    distributed number of times, too, with their number as its mean.  So the draws grow with the
    variety of amounts, not with the orders.  Each amount has a seed of its own, and sums are exact,
    so the result doesn't depend on partitioning.
    """
    if set(base) & set(current):
        raise ValueError("the two periods must not share a month")
    amounts = (
        completed.where(period_condition([*base, *current]))
        .groupBy("category", period_condition(base).alias("in_base"), as_money("revenue").alias("amount"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "category", "in_base", "n",
            F.coalesce(F.col("amount") * MICROS, F.lit(0)).cast("bigint").alias("amount"),
            F.xxhash64("category", "in_base", "amount").alias("own_seed"),
        )
    )

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Revenue per category, period and redraw; redraw 0 is the revenue as it is."""
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total = totals.setdefault((row["category"], row["in_base"]), np.zeros(redraws + 1, np.int64))
                total[0] += row["amount"] * row["n"]
                if row["amount"]:
                    times = np.random.default_rng([seed, row["own_seed"] % (1 << 64)]).poisson(row["n"], redraws)
                    total[1:] += row["amount"] * times
        for (category, in_base), total in totals.items():
            columns = [pa.array([v] * len(total), t) for v, t in [(category, pa.string()), (in_base, pa.bool_())]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["category", "in_base", "redraw", "micros"]
            )

    money = F.col("micros").cast("decimal(20,0)")
    sums = (
        amounts.mapInArrow(draw, "category string, in_base boolean, redraw int, micros bigint")
        .groupBy("category", "redraw")
        .agg(*[F.coalesce(F.sum(F.when(side, money)), F.lit(0)).alias(n) for n, side in [("b", F.col("in_base")), ("c", ~F.col("in_base"))]])
        .withColumn("change", percent_change(F.col("b"), F.col("c")))
    )
    real, redrawn = F.col("redraw") == 0, F.when(F.col("redraw") > 0, F.col("change"))
    return (
        sums.groupBy("category")
        .agg(
            *[F.max(F.when(real, F.col(c))).alias(c) for c in ("b", "c", "change")],
            F.percentile(redrawn, F.array(F.lit(0.025), F.lit(0.975))).alias("range"),
        )
        .select(
            "category",
            (F.col("b") / MICROS).cast("double").alias("base_revenue"),
            (F.col("c") / MICROS).cast("double").alias("current_revenue"),
            F.col("change").alias("change_pct"),
            *[F.when(F.col("change").isNotNull(), F.get("range", F.lit(i))).alias(n) for i, n in enumerate(["low", "high"])],
        )
        .orderBy(F.col("category").asc_nulls_first())
    )
