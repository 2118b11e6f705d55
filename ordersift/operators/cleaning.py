"""Cleaning a raw order export into typed, deduplicated orders with derived fields.

Step order matters and follows the cleaning rules: exact duplicates go first (so rows
that differ only in case both survive), labels are normalised before any grouping,
price statistics include cancelled and undated rows, and undated rows are dropped
last.  The price statistics are computed once per category from a compact table of
(category, price, count), which is small however many rows the export has, and
joined back with a broadcast whose size is checked first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.dates import parse_mixed_date
from ordersift.functions.text import normalize_label
from ordersift.operators.dealing import deal_out
from ordersift.operators.joins import MAX_BROADCAST_ROWS, distinct_at_most, join_lookup
from ordersift.schema import (
    CLEAN_COLUMNS,
    COMPLETED_STATUSES,
    COUNTRY_ALIASES,
    FILL_VALUES,
    LABEL_COLUMNS,
    ORDER_COLUMNS,
    OUTLIER_FACTOR,
    OUTLIER_QUANTILE,
    SENTINEL_LABELS,
)

_N = "_rows"


def drop_exact_duplicates(
    df: DataFrame, columns: list[str] = ORDER_COLUMNS, earliest: str | None = None
) -> DataFrame:
    """One row per distinct combination of ``columns``; null equals null, text is exact.

    ``earliest`` names a further column of which the smallest value among the repeats is kept.

    Rows are dealt out by their values first.  Few rows repeat, so looking for repeats in each part
    of the input before that would hold nearly all of its rows in memory and save little.
    """
    dealt = deal_out(df, *columns)
    if earliest is None:
        return dealt.select(*columns).dropDuplicates()
    return dealt.groupBy(*columns).agg(F.min(earliest).alias(earliest))


def normalize_labels(df: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Trim Unicode white space and title-case each label column; nulls stay null."""
    return df.withColumns({c: normalize_label(c) for c in columns if c in df.columns})


def nullify_sentinels(
    df: DataFrame, columns: list[str] = LABEL_COLUMNS, tokens: list[str] = SENTINEL_LABELS
) -> DataFrame:
    """Turn placeholder labels meaning "missing" into nulls."""
    return df.withColumns(
        {c: F.when(~F.col(c).isin(tokens), F.col(c)) for c in columns if c in df.columns}
    )


def replace_aliases(
    df: DataFrame, column: str = "country", mapping: dict[str, str] = COUNTRY_ALIASES
) -> DataFrame:
    """Whole-value recode of ``column``; values not in ``mapping`` pass unchanged."""
    c = F.col(column)
    expr = None
    for alias, canonical in mapping.items():
        expr = (F.when(c == alias, F.lit(canonical)) if expr is None
                else expr.when(c == alias, F.lit(canonical)))
    return df if expr is None else df.withColumn(column, expr.otherwise(c))


def parse_dates(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Replace date text by the date it names, or null."""
    return df.withColumn(column, parse_mixed_date(column))


def fill_constants(df: DataFrame, values: dict[str, object] = FILL_VALUES) -> DataFrame:
    """Fill nulls with fixed defaults: unknown customer, one unit, unknown payment."""
    return df.fillna({k: v for k, v in values.items() if k in df.columns})


def drop_null_rows(df: DataFrame, columns: list[str] = ["order_date"]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.dropna(subset=columns)


def add_revenue(df: DataFrame) -> DataFrame:
    """revenue = unit_price x quantity, unrounded; null if either is null."""
    return df.withColumn("revenue", F.col("unit_price") * F.col("quantity"))


def add_calendar(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Add month ('yyyy-MM'), calendar quarter (1-4) and year of a date column."""
    d = F.col(column)
    return df.withColumns(
        {
            "month": F.date_format(d, "yyyy-MM"),
            "quarter": F.quarter(d).cast("int"),
            "year": F.year(d).cast("int"),
        }
    )


def add_revenue_calendar(df: DataFrame) -> DataFrame:
    return add_calendar(add_revenue(df))


def _value_counts(df: DataFrame, column: str, by: str) -> DataFrame:
    """(group, value, rows): the compact form every exact group quantile is read from."""
    return df.groupBy(by, column).agg(F.count(F.lit(1)).alias(_N))


def _quantiles(counts: DataFrame, column: str, by: str, qs: list[float], names: list[str]) -> DataFrame:
    """Exact, linearly interpolated quantiles per group from a value-count table."""
    q = F.percentile(column, F.array(*[F.lit(float(x)) for x in qs]), F.col(_N))
    out = counts.where(F.col(column).isNotNull()).groupBy(by).agg(q.alias("_q"))
    return out.select(by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _bound(df: DataFrame, by: str, rows_bound: int | None) -> int:
    if rows_bound is not None:
        return rows_bound
    found = distinct_at_most(df, [by], MAX_BROADCAST_ROWS)
    return found if found is not None else MAX_BROADCAST_ROWS + 1


def impute_group_median(
    df: DataFrame, column: str = "unit_price", by: str = "category", *, rows_bound: int | None = None
) -> DataFrame:
    """Fill nulls of ``column`` with the exact median of the row's group.

    A group with no values stays null; rows with a null group keep their value.
    """
    med = _quantiles(_value_counts(df, column, by), column, by, [0.5], ["_median"])
    joined = join_lookup(df, med, by, "left", rows_bound=_bound(df, by, rows_bound))
    return joined.withColumn(column, F.coalesce(F.col(column), F.col("_median"))).select(*df.columns)


def replace_group_outliers(
    df: DataFrame,
    column: str = "unit_price",
    by: str = "category",
    q: float = OUTLIER_QUANTILE,
    factor: float = OUTLIER_FACTOR,
    *,
    rows_bound: int | None = None,
) -> DataFrame:
    """Replace values strictly above ``factor`` x the group's ``q`` quantile by the group median.

    Both statistics are exact and interpolate linearly over the group's non-null
    values, outliers included.  The rule is one-sided; nulls and rows with a null
    group are left alone.
    """
    stats = _quantiles(_value_counts(df, column, by), column, by, [0.5, q], ["_median", "_upper"])
    joined = join_lookup(df, stats, by, "left", rows_bound=_bound(df, by, rows_bound))
    c = F.col(column)
    fixed = F.when(c > F.lit(factor) * F.col("_upper"), F.col("_median")).otherwise(c)
    return joined.withColumn(column, fixed).select(*df.columns)


def price_counts(df: DataFrame, column: str = "unit_price", by: str = "category") -> DataFrame:
    """(group, price, rows) over ``df``: everything the price statistics need.

    Counts from separate batches can be unioned and summed again, which is how the
    streaming jobs keep the statistics current.
    """
    return _value_counts(df, column, by)


def price_stats(
    counts: DataFrame, column: str = "unit_price", by: str = "category", q: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Per group: ``_median`` of the prices and ``_upper``, the ``q`` quantile after imputation.

    ``counts`` holds (group, price, rows), possibly several rows per (group, price),
    null prices included.  The first aggregation gives each group's median and its
    number of missing prices k; the second takes the upper quantile over the counts
    plus a (median, k) entry, i.e. over the prices as they are after imputation
    (``percentile`` skips null values and zero frequencies).  Imputation does not move
    the median, so the same median serves both steps.  Both aggregations read the
    same count table, without filters, so its exchange is computed once.
    """
    c = F.col(column)
    med = counts.groupBy(by).agg(
        F.percentile(c, F.lit(0.5), F.col(_N)).alias("_median"),
        F.coalesce(F.sum(F.when(c.isNull(), F.col(_N))), F.lit(0)).alias("_missing"),
    )
    values = counts.select(by, column, F.col(_N).cast("long").alias(_N), F.lit(None).cast("double").alias("_median"))
    imputed = med.select(by, F.col("_median").alias(column), F.col("_missing").cast("long").alias(_N), "_median")
    both = values.unionByName(imputed)
    return both.groupBy(by).agg(
        F.max("_median").alias("_median"),
        F.percentile(c, F.lit(float(q)), F.col(_N)).alias("_upper"),
    ).where(F.col("_median").isNotNull())


def apply_price_stats(
    df: DataFrame,
    stats: DataFrame,
    column: str = "unit_price",
    by: str = "category",
    factor: float = OUTLIER_FACTOR,
    *,
    rows_bound: int | None = None,
) -> DataFrame:
    """Fill missing prices with the group median, then replace prices above factor x upper."""
    joined = join_lookup(df, stats, by, "left", rows_bound=_bound(df, by, rows_bound))
    filled = F.coalesce(F.col(column), F.col("_median"))
    fixed = F.when(filled > F.lit(factor) * F.col("_upper"), F.col("_median")).otherwise(filled)
    return joined.withColumn(column, fixed).select(*df.columns)


def repair_prices(
    df: DataFrame,
    column: str = "unit_price",
    by: str = "category",
    q: float = OUTLIER_QUANTILE,
    factor: float = OUTLIER_FACTOR,
    *,
    rows_bound: int | None = None,
) -> DataFrame:
    """Median imputation followed by outlier replacement, reading the data once.

    Both statistics come from the compact (group, price, count) table, which is small
    however many rows share a group, and are joined back with a checked broadcast.
    """
    stats = price_stats(price_counts(df, column, by), column, by, q)
    return apply_price_stats(df, stats, column, by, factor, rows_bound=rows_bound)


def standardize(df: DataFrame) -> DataFrame:
    """Row-local cleaning: labels, placeholders, country aliases, dates and fills."""
    return (
        df.transform(normalize_labels)
        .transform(nullify_sentinels)
        .transform(replace_aliases)
        .transform(parse_dates)
        .transform(fill_constants)
    )


def clean_orders(
    raw: DataFrame,
    *,
    rows_bound: int | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
    earliest: str | None = None,
) -> DataFrame:
    """The whole cleaning pipeline: raw export (11 or more columns) to 15 cleaned columns.

    1. drop exact repeats of the 11 order columns (null equals null);
    2-4. normalise labels, null placeholders, map country aliases;
    5. parse order dates; 6. fill customer, quantity and payment method;
    7-8. impute prices with the category median, then replace outliers;
    9. drop undated rows, and add revenue, month, quarter and year.

    ``rows_bound`` bounds the number of categories; by default it is read off the raw
    category column, which has at least as many distinct values as the cleaned one.

    ``stage``, if given, materialises the deduplicated, standardised rows (for example by
    writing them to a shared folder and reading them back), and then the few price statistics.
    The statistics and the repaired rows both read that table, so the deduplicating shuffle runs
    once instead of once per branch, and the statistics read only the two columns they need.

    ``earliest`` names a column to keep besides: its smallest value among a row's repeats.
    """
    bound = _bound(raw, "category", rows_bound)
    standardized = standardize(drop_exact_duplicates(raw, earliest=earliest))
    if stage is not None:
        standardized = stage(standardized)
    return finish_orders(standardized, rows_bound=bound, stage=stage)


def finish_orders(
    standardized: DataFrame,
    *,
    rows_bound: int | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Steps 7 to 9 of ``clean_orders`` on rows that are already deduplicated and standardised.

    Columns besides the order's own are kept behind the derived ones.
    """
    stats = price_stats(price_counts(standardized))
    bound = _bound(standardized, "category", rows_bound)
    repaired = apply_price_stats(standardized, stats if stage is None else stage(stats), rows_bound=bound)
    more = [c for c in standardized.columns if c not in ORDER_COLUMNS]
    return add_revenue_calendar(repaired.where(F.col("order_date").isNotNull())).select(*CLEAN_COLUMNS, *more)


def audit_cleaning(rows_in: int, standardized: DataFrame) -> DataFrame:
    """Rows read, dropped as duplicates, dropped as undated, kept, and kept as completed.

    ``standardized`` are the distinct, standardised rows of an export of ``rows_in`` rows, so nothing is
    deduplicated again.  rows_in = duplicates_dropped + undated_dropped + rows_out.
    """
    dated = F.col("order_date").isNotNull()
    counts = {
        "rows_in": F.lit(rows_in),
        "duplicates_dropped": F.lit(rows_in) - F.count(F.lit(1)),
        "undated_dropped": F.count_if(~dated),
        "rows_out": F.count_if(dated),
        "completed_rows": F.count_if(dated & F.col("order_status").isin(COMPLETED_STATUSES)),
    }
    return standardized.agg(*[count.cast("bigint").alias(name) for name, count in counts.items()])


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """``audit_cleaning`` of a raw export whose rows are not standardised yet."""
    return audit_cleaning(raw.count(), standardize(drop_exact_duplicates(raw)))
