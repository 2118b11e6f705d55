"""Shared starting points: raw, cleaned, completed and known-customer orders of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersift.operators.cleaning import (
    clean_orders,
    drop_exact_duplicates,
    finish_orders,
    normalize_labels,
    nullify_sentinels,
    standardize,
)
from ordersift.operators.filters import completed_orders, known_customers
from ordersift.schema import CLEAN_COLUMNS
from ordersift.session import shared, staged
from ordersift.sources.tables import read_order_export, table_path


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_order_export(spark, data_dir)


def clean(raw_rows: DataFrame) -> DataFrame:
    """``clean_orders`` with the deduplicated, standardised rows written once and reused."""
    return clean_orders(raw_rows, stage=lambda df: staged(df, "standardized"))


def standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, standardised orders of an export, each with the earliest ``exported_at`` of its repeats.

    They are written once.  All reports and jobs on the same export files read that table, as long
    as the session lasts, so an export is deduplicated once however many reports run.
    """

    def make() -> DataFrame:
        distinct = drop_exact_duplicates(read_order_export(spark, data_dir), earliest="exported_at")
        return staged(standardize(distinct), "standardized")

    return shared(spark, "standardized", table_path(data_dir, "order_export"), make)


def arrived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders with ``exported_at``, when the first of their repeats reached the export."""

    def make() -> DataFrame:
        return finish_orders(standardized(spark, data_dir), stage=lambda df: staged(df, "price-statistics"))

    return shared(spark, "cleaned", table_path(data_dir, "order_export"), make)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows with clean labels, written once: the price steps read them several times."""

    def make() -> DataFrame:
        distinct = drop_exact_duplicates(read_order_export(spark, data_dir))
        return staged(nullify_sentinels(normalize_labels(distinct)), "labelled")

    return shared(spark, "labelled", table_path(data_dir, "order_export"), make)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrived(spark, data_dir).select(*CLEAN_COLUMNS)


def completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return completed_orders(cleaned(spark, data_dir))


def known(spark: SparkSession, data_dir: str) -> DataFrame:
    return known_customers(completed(spark, data_dir))


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a compressed table and read it from there.

    Used where one intermediate feeds several branches of a plan: each branch then
    reads the columns it needs instead of recomputing the cleaning.
    """
    return staged(df, "orders")
