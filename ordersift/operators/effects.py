"""What a change in revenue is made of: volume, price and product mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.money import exact_sum, ratio, rounded
from ordersift.operators.catalog import with_catalog_entry
from ordersift.operators.filters import period_condition
from ordersift.schema import BASE_MONTHS, CURRENT_MONTHS


def price_volume_mix(
    completed: DataFrame,
    catalog: DataFrame,
    base: Sequence[str] = BASE_MONTHS,
    current: Sequence[str] = CURRENT_MONTHS,
) -> DataFrame:
    """Each category's revenue change between two lists of months, split into three effects.

    - ``volume_effect``: more or fewer units, at the category's average base price
    - ``price_effect``: what products sold in both periods cost more or less, for the units sold now
    - ``mix_effect``: the rest, from dearer or cheaper products taking a larger share, and from new
      and dropped products

    Products are catalog entries, or their own names where the catalog has none.  Orders without a
    revenue are left out.  The effects add up to the change before they are rounded; they are null
    for a category without units in the base months.
    """
    in_base, in_current = period_condition(base), period_condition(current)
    valued = completed.where((in_base | in_current) & F.col("revenue").isNotNull())

    def sums(value: str) -> tuple[Column, Column]:
        return exact_sum(F.when(in_base, F.col(value))), exact_sum(F.when(in_current, F.col(value)))

    names = ["_base", "_current", "_base_units", "_current_units"]
    products = (
        with_catalog_entry(valued, catalog)
        .groupBy("category", F.coalesce("_entry.name", "product_name").alias("_product"))
        .agg(*[F.coalesce(c, F.lit(0)).alias(n) for n, c in zip(names, [*sums("revenue"), *sums("quantity")], strict=True)])
    )
    # Current units x (current price - base price), where the current price is revenue / units.
    dearer = F.col("_current").cast("double") - F.col("_current_units") * ratio(F.col("_base"), F.col("_base_units"))
    in_both = (F.col("_base_units") > 0) & (F.col("_current_units") > 0)
    totals = products.groupBy("category").agg(
        *[F.sum(n).alias(n) for n in names], F.coalesce(F.sum(F.when(in_both, dearer)), F.lit(0.0)).alias("_price")
    )
    volume = (F.col("_current_units") - F.col("_base_units")) * ratio(F.col("_base"), F.col("_base_units"))
    effects = totals.withColumns({"_volume": volume, "_change": (F.col("_current") - F.col("_base")).cast("double")})
    price = F.when(F.col("_volume").isNotNull(), F.col("_price"))
    return effects.select(
        "category",
        rounded(F.col("_base")).alias("base_revenue"),
        rounded(F.col("_current")).alias("current_revenue"),
        F.round("_volume", 2).alias("volume_effect"),
        F.round(price, 2).alias("price_effect"),
        F.round(F.col("_change") - F.col("_volume") - price, 2).alias("mix_effect"),
    ).orderBy(F.col("category").asc_nulls_first())
