"""Row filters: completed orders, identified customers, periods and dashboard slicers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.schema import COMPLETED_STATUSES, CURRENT_MONTHS, UNKNOWN_CUSTOMER


def completed_orders(df: DataFrame, statuses: Sequence[str] = COMPLETED_STATUSES) -> DataFrame:
    """Orders whose cleaned status is exactly one of ``statuses``.

    Returned orders stay in with positive revenue, as in the revenue reports.
    """
    return df.where(F.col("order_status").isin(list(statuses)))


def known_customers(df: DataFrame) -> DataFrame:
    """Orders with an identified customer: drops the fill value for missing customers."""
    return df.where(F.col("customer_id") != UNKNOWN_CUSTOMER)


def period_condition(months: Sequence[str] | None = None, quarters: Sequence[int] | None = None) -> Column:
    """A period as a predicate: a list of 'yyyy-MM' months or of quarter numbers (all years)."""
    if quarters is not None:
        return F.col("quarter").isin([int(q) for q in quarters])
    return F.col("month").isin(list(months if months is not None else CURRENT_MONTHS))


def filter_period(
    df: DataFrame, months: Sequence[str] | None = None, quarters: Sequence[int] | None = None
) -> DataFrame:
    """Rows in a period given by months (default July-September 2024) or quarter numbers."""
    return df.where(period_condition(months, quarters))


def slicer_condition(selections: Mapping[str, Sequence[str] | None] | None) -> Column:
    """Any listed value within a dimension, all dimensions together.

    A missing, null or empty list does not filter; a null value matches no list.
    """
    cond = F.lit(True)
    for column, values in (selections or {}).items():
        if values:
            cond = cond & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return cond


def slice_orders(
    df: DataFrame,
    selections: Mapping[str, Sequence[str] | None] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply dashboard slicers, optionally keeping only some columns."""
    out = df.where(slicer_condition(selections))
    return out.select(*columns) if columns else out
