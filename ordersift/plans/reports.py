"""Analysis reports, measures and profiles of a data folder's order export.

Each function takes ``(spark, data_dir)`` and optional parameters with the standard
defaults, and returns a DataFrame.  Functions that start from cleaned orders run the
cleaning pipeline of ``operators.cleaning.clean_orders`` on ``order_export``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordersift.operators import (
    cleaning,
    compare,
    customers,
    declines,
    drift,
    effects,
    filters,
    intervals,
    measures,
    ordering,
    profiling,
    segments,
)
from ordersift.plans.orders import arrived, cleaned, completed, known, labelled, materialized, raw, standardized
from ordersift.schema import BASE_MONTHS, CLEAN_COLUMNS, CURRENT_MONTHS, RAW_COLUMNS
from ordersift.sources.tables import read_table

# --- period comparisons and trends -------------------------------------------------


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per calendar month, in month order (the trend chart)."""
    return compare.monthly_revenue(completed(spark, data_dir))


def total_period_change(spark: SparkSession, data_dir: str, base: Sequence[str] = BASE_MONTHS,
                        current: Sequence[str] = CURRENT_MONTHS) -> DataFrame:
    """Total completed revenue of a base and a current month list, with relative change."""
    return compare.total_period_change(completed(spark, data_dir), base, current)


def quarter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue (2 dp) and order count for quarters 2 and 3, years pooled."""
    return compare.quarter_summary(completed(spark, data_dir))


def category_quarter_revenue(spark: SparkSession, data_dir: str, by: str = "category") -> DataFrame:
    """Completed revenue per group and quarter (2 and 3), long form."""
    return compare.category_quarter_revenue(completed(spark, data_dir), by)


def category_change(spark: SparkSession, data_dir: str, by: str = "category") -> DataFrame:
    """Quarter 2 versus quarter 3 revenue per category with percent change, worst first."""
    return compare.category_change(completed(spark, data_dir), by)


def product_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter 2 versus quarter 3 revenue per product within each category, worst first.

    Drills into a declining category: shows whether a few products or all of them fell.
    """
    return compare.category_change(completed(spark, data_dir), ["category", "product_name"])


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly revenue of identified customers split into first-time and returning customers."""
    return segments.new_vs_returning_revenue(known(spark, data_dir))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of completed rows and revenue that are returns, per category and month."""
    return compare.return_rates(completed(spark, data_dir))


def align_periods(spark: SparkSession, data_dir: str, base: Sequence[str] = BASE_MONTHS,
                  current: Sequence[str] = CURRENT_MONTHS) -> DataFrame:
    """Base and current month-list revenue per category over the union of categories."""
    return compare.align_periods(completed(spark, data_dir), base, current).orderBy("category")


def category_change_aligned(spark: SparkSession, data_dir: str, base: Sequence[str] = BASE_MONTHS,
                            current: Sequence[str] = CURRENT_MONTHS) -> DataFrame:
    """Month-list category comparison, unrounded, a missing period left null."""
    return compare.category_change_aligned(completed(spark, data_dir), base, current)


def order_count_matrix(spark: SparkSession, data_dir: str, values: Sequence[str] = ("Fashion", "Beauty")) -> DataFrame:
    """Months by categories: completed order counts, empty cells 0."""
    return compare.order_count_matrix(completed(spark, data_dir), values=values)


def aov_matrix(spark: SparkSession, data_dir: str, values: Sequence[str] = ("Fashion", "Beauty")) -> DataFrame:
    """Months by categories: mean completed order value, empty cells 0."""
    return compare.aov_matrix(completed(spark, data_dir), values=values)


def volume_vs_aov(spark: SparkSession, data_dir: str, categories: Sequence[str] = ("Fashion", "Beauty")) -> DataFrame:
    """Monthly order count and average order value for chosen categories."""
    return compare.volume_vs_aov(completed(spark, data_dir), categories)


def revenue_decline_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which values of each dimension drive the quarter 2 to 3 change behind the total.

    For category, country, payment method, channel and equal-count spend segment:
    both quarters' revenue, percent change, and contribution in points of the total's
    quarter 2 revenue (within one dimension the contributions add up to the total's
    percent change).
    """
    return compare.revenue_decline_diagnosis(completed(spark, data_dir), segment_of=segments.ntile_segments)


# --- customers and segments ------------------------------------------------------------


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total completed spend per identified customer over all dates, highest first."""
    return segments.customer_lifetime_value(known(spark, data_dir))


def ntile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known customers in three equal-count spend groups."""
    seg = segments.ntile_segments(segments.customer_spend(known(spark, data_dir)))
    return seg.select("customer_id", "total_spend", "segment")


def quantile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known customers in three spend groups cut at the 1/3 and 2/3 spend quantiles."""
    seg = segments.quantile_segments(segments.customer_spend(known(spark, data_dir)))
    return seg.select("customer_id", "total_spend", "segment")


def join_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-customer orders with their equal-count segment."""
    k = materialized(known(spark, data_dir))
    return segments.join_segments(k, segments.ntile_segments(segments.customer_spend(k)))


def lookup_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-customer orders labelled with their value-quantile segment."""
    k = materialized(known(spark, data_dir))
    return segments.lookup_segments(k, segments.quantile_segments(segments.customer_spend(k)))


def segment_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of equal-count spend segments in quarters 2 and 3."""
    return segments.segment_quarter_revenue(known(spark, data_dir))


def segment_change(spark: SparkSession, data_dir: str, base: Sequence[str] = BASE_MONTHS,
                   current: Sequence[str] = CURRENT_MONTHS) -> DataFrame:
    """Base versus current month-list revenue per value-quantile segment."""
    return segments.segment_change(known(spark, data_dir), base, current)


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k identified customers with the highest completed lifetime revenue."""
    return segments.top_customers(known(spark, data_dir), k)


# --- measures and dashboard ------------------------------------------------------------


def total_revenue_measure(spark: SparkSession, data_dir: str, by: Sequence[str] = ("category",)) -> DataFrame:
    """Total completed revenue per group."""
    return measures.total_revenue(completed(spark, data_dir), by)


def period_revenue(spark: SparkSession, data_dir: str, by: Sequence[str] = ("category",)) -> DataFrame:
    """Quarter 2 and quarter 3 completed revenue per group."""
    return measures.period_revenue(completed(spark, data_dir), by)


def period_growth(spark: SparkSession, data_dir: str, by: Sequence[str] = ("category",)) -> DataFrame:
    """Quarter 2 to 3 growth ratio per group, 0 when undefined."""
    return measures.period_growth(completed(spark, data_dir), by)


def total_orders_measure(spark: SparkSession, data_dir: str, by: Sequence[str] = ("category",)) -> DataFrame:
    """Completed order rows per group."""
    return measures.total_orders(completed(spark, data_dir), by)


def average_order_value_measure(spark: SparkSession, data_dir: str, by: Sequence[str] = ("category",)) -> DataFrame:
    """Completed revenue over completed rows per group."""
    return measures.average_order_value(completed(spark, data_dir), by)


def kpi_summary(spark: SparkSession, data_dir: str,
                selections: Mapping[str, Sequence[str] | None] | None = None) -> DataFrame:
    """KPI cards under slicer selections (default: no selection)."""
    return measures.kpi_summary(completed(spark, data_dir), selections)


def growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter growth per category, flagged when negative."""
    return measures.growth_alerts(completed(spark, data_dir))


def measure_trend(spark: SparkSession, data_dir: str,
                  measure_names: Sequence[str] = ("total_orders", "average_order_value"),
                  legend: str | None = "category",
                  selections: Mapping[str, Sequence[str] | None] | None = None) -> DataFrame:
    """Chosen measures by month and legend under slicers (the dashboard line charts)."""
    return measures.measure_trend(completed(spark, data_dir), measure_names, legend, selections)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI cards for every saved dashboard filter state."""
    return measures.dashboard_refresh(completed(spark, data_dir), read_table(spark, data_dir, "slicer_states"))


# --- filters ------------------------------------------------------------------------------


def completed_orders(spark: SparkSession, data_dir: str, statuses: Sequence[str] = ("Delivered", "Returned")) -> DataFrame:
    """Cleaned orders that were delivered or returned."""
    return filters.completed_orders(cleaned(spark, data_dir), statuses)


def known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders of identified customers."""
    return known(spark, data_dir)


def filter_period(spark: SparkSession, data_dir: str, months: Sequence[str] | None = None,
                  quarters: Sequence[int] | None = None) -> DataFrame:
    """Completed orders in a period of months (default July-September 2024) or quarter numbers."""
    return filters.filter_period(completed(spark, data_dir), months, quarters)


DEFAULT_SLICERS = {"country": ["India", "United States"], "channel": ["Mobile App"]}


def slice_orders(spark: SparkSession, data_dir: str,
                 selections: Mapping[str, Sequence[str] | None] | None = None) -> DataFrame:
    """Completed orders under dashboard slicers (default India or United States, Mobile App)."""
    return filters.slice_orders(completed(spark, data_dir), DEFAULT_SLICERS if selections is None else selections)


def sort_rows(spark: SparkSession, data_dir: str,
              keys: Sequence[tuple[str, bool, bool | None]] = (("revenue", False, False),)) -> DataFrame:
    """Cleaned orders in a total order with their 1-based position."""
    c = cleaned(spark, data_dir)
    tie = ["order_id"] + [x for x in CLEAN_COLUMNS if x != "order_id"]
    return ordering.sort_rows(c, keys, tie_columns=tie)


# --- cleaning steps -----------------------------------------------------------------------


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows over the 11 order columns."""
    return cleaning.drop_exact_duplicates(raw(spark, data_dir))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the five label columns trimmed and title-cased."""
    return cleaning.normalize_labels(raw(spark, data_dir))


def nullify_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised raw rows with placeholder labels turned into nulls."""
    return cleaning.nullify_sentinels(cleaning.normalize_labels(raw(spark, data_dir)))


def replace_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised raw rows with country abbreviations mapped to full names."""
    return cleaning.replace_aliases(nullify_sentinels(spark, data_dir))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with order_date parsed from its three text formats (null if no real day)."""
    return cleaning.parse_dates(raw(spark, data_dir))


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised raw rows with missing customer, quantity and payment method filled."""
    return cleaning.fill_constants(nullify_sentinels(spark, data_dir))


def impute_category_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, normalised rows with missing prices set to their category's median."""
    return cleaning.impute_group_median(labelled(spark, data_dir))


def replace_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed rows with prices above 5 x their category's 99th percentile set to the median."""
    return cleaning.repair_prices(labelled(spark, data_dir))


def drop_undated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a parsed order date; rows whose date text names no day are dropped."""
    return cleaning.drop_null_rows(parse_mixed_dates(spark, data_dir))


def add_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated raw rows with revenue, month, quarter and year."""
    return cleaning.add_revenue_calendar(drop_undated_rows(spark, data_dir))


# --- profiles -------------------------------------------------------------------------------


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw export."""
    return profiling.profile_shape(raw(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of each raw column."""
    return profiling.profile_schema(raw(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per raw column, most first."""
    return profiling.profile_nulls(raw(spark, data_dir))


def profile_nulls_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per cleaned column, in column order."""
    return profiling.profile_nulls(cleaned(spark, data_dir), sort=False)


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that repeat an earlier row in the 11 order columns."""
    return profiling.count_duplicate_rows(raw(spark, data_dir))


def count_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose order id already occurred."""
    return profiling.count_duplicate_keys(raw(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the raw numeric columns."""
    return profiling.describe_numeric(raw(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, top value and its frequency of the raw text columns."""
    return profiling.describe_categorical(raw(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, dropped as duplicates, dropped as undated, kept and completed."""
    return cleaning.audit_cleaning(raw(spark, data_dir).count(), standardized(spark, data_dir))


def cleaning_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and distinct values per column before and after cleaning."""
    return profiling.cleaning_quality_report(raw(spark, data_dir), cleaned(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n raw rows by order_id, exported_at and the other columns."""
    r = raw(spark, data_dir)
    return ordering.preview_rows(r, n, order_by=["order_id", "exported_at"]).select(*RAW_COLUMNS)


def conflicting_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids exported with different contents."""
    return profiling.conflicting_order_ids(raw(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows land in the export, per order month."""
    return profiling.late_rows_report(raw(spark, data_dir))


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's export is from all earlier ones, column by column."""
    rows = cleaning.nullify_sentinels(cleaning.normalize_labels(raw(spark, data_dir)))
    return drift.export_drift(cleaning.replace_aliases(rows))


def approx_category_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of raw unit price per category."""
    df = cleaning.normalize_labels(cleaning.drop_exact_duplicates(raw(spark, data_dir)))
    return profiling.approx_group_quantiles(df)


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct identified customers per month among completed orders."""
    return profiling.approx_distinct_per_group(known(spark, data_dir))


def channel_mix_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of completed revenue per sales channel, quarter 2 against quarter 3 of 2024."""
    return compare.share_change(materialized(completed(spark, data_dir)))


# --- explanations of a decline ----------------------------------------------------------------


def hidden_decline_search(spark: SparkSession, data_dir: str, base: Sequence[str] = BASE_MONTHS,
                          current: Sequence[str] = CURRENT_MONTHS) -> DataFrame:
    """The widest combinations of category, country, payment method and channel that lost a fifth or more."""
    return declines.hidden_declines(completed(spark, data_dir), base=base, current=current)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weeks in the third quarter of 2024 in which a product's orders collapsed."""
    return declines.stockout_episodes(completed(spark, data_dir), read_table(spark, data_dir, "product_catalog"))


def revenue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's revenue had reached the export at month end, and 30 and 90 days later."""
    return profiling.revenue_completeness(filters.completed_orders(arrived(spark, data_dir)))


def price_volume_mix(spark: SparkSession, data_dir: str, base: Sequence[str] = BASE_MONTHS,
                     current: Sequence[str] = CURRENT_MONTHS) -> DataFrame:
    """Each category's revenue change split into volume, price and product mix."""
    return effects.price_volume_mix(completed(spark, data_dir), read_table(spark, data_dir, "product_catalog"), base, current)


def customer_switching(spark: SparkSession, data_dir: str, base: Sequence[str] = BASE_MONTHS,
                       current: Sequence[str] = CURRENT_MONTHS) -> DataFrame:
    """Whether each category's earlier customers bought it again, bought only others, or left."""
    return customers.customer_switching(known(spark, data_dir), base, current)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first month still bought in the months after it."""
    return customers.cohort_retention(known(spark, data_dir))


def revenue_change_intervals(spark: SparkSession, data_dir: str, base: Sequence[str] = BASE_MONTHS,
                             current: Sequence[str] = CURRENT_MONTHS) -> DataFrame:
    """Each category's revenue change with a 95 % interval, to tell a decline from chance."""
    return intervals.revenue_change_intervals(completed(spark, data_dir), base, current)
