"""Checking cleaned orders against the product catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.operators.joins import join_lookup

SUFFIX_SEPARATOR = " - "


def _start(name: Column) -> Column:
    """What precedes the first dash after a space: a product shares it with the entry it is listed under."""
    return F.substring_index(name, SUFFIX_SEPARATOR.rstrip(), 1)


def with_catalog_entry(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``_entry``, the catalog entry that each order's product is listed under, or null.

    A product is listed under its own name, else under the longest catalog name that, followed by
    " - ", begins it.  Orders meet the few entries with the same start, so only the catalog is
    looked up and no order row is multiplied or shuffled.
    """
    entry = F.struct(
        F.length("product_name").alias("length"), F.col("product_name").alias("name"), "category", "list_low", "list_high"
    )
    entries = catalog.groupBy(_start(F.col("product_name")).alias("_start")).agg(F.collect_set(entry).alias("_entries"))
    name = F.col("product_name")
    fits = F.filter(
        "_entries", lambda e: (e["name"] == name) | F.startswith(name, F.concat(e["name"], F.lit(SUFFIX_SEPARATOR)))
    )
    found = join_lookup(orders.withColumn("_start", _start(name)), entries, "_start", "left")
    return found.withColumn("_entry", F.array_max(fits)).drop("_start", "_entries")


def validate_orders_against_catalog(cleaned: DataFrame, catalog: DataFrame) -> DataFrame:
    """order_id, product_name, problem for cleaned orders that disagree with the catalog.

    problem is the first that applies: ``unknown_product`` (no catalog entry is the
    name or, followed by " - ", begins it), ``category_mismatch``, or
    ``price_out_of_range`` (price null or outside list_low..list_high).
    """
    price, entry = F.col("unit_price"), F.col("_entry")
    problem = (
        F.when(entry.isNull(), F.lit("unknown_product"))
        .when(~F.col("category").eqNullSafe(entry["category"]), F.lit("category_mismatch"))
        .when(price.isNull() | (price < entry["list_low"]) | (price > entry["list_high"]), F.lit("price_out_of_range"))
    )
    checked = with_catalog_entry(cleaned, catalog)
    return checked.select("order_id", "product_name", problem.alias("problem")).where(F.col("problem").isNotNull())
