"""DuckDB statements of what the order reports return, used to test the Spark jobs.

Each constant is the tail of a statement: it is appended to the cleaning steps in
``operators/cleaning_steps.sql`` (which end in a list of CTEs), either as the final
SELECT or as further CTEs after a comma.  Tables are read by their names
(order_export, product_catalog, slicer_states).  Money is summed as
DECIMAL(20,6) and rounded half away from zero, as the Spark jobs do.
"""

from __future__ import annotations

from importlib import resources

CLEANING_STEPS = resources.files("ordersift.operators").joinpath("cleaning_steps.sql").read_text()


def with_cleaning_steps(tail: str) -> str:
    """A complete DuckDB statement: the cleaning-step CTEs followed by ``tail``."""
    return CLEANING_STEPS + tail


# Completed revenue per month, unrounded, 0 when all revenue is null.
MONTHLY_REVENUE = """
SELECT month, CAST(coalesce(sum(CAST(revenue AS DECIMAL(20, 6))), 0) AS DOUBLE) AS revenue
FROM completed GROUP BY month ORDER BY month
"""

# Base (April-June 2024) and current (July-September 2024) revenue and their ratio change.
TOTAL_PERIOD_CHANGE = """
, sums AS (
    SELECT coalesce(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE month IN ('2024-04', '2024-05', '2024-06')), 0) AS b,
           coalesce(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE month IN ('2024-07', '2024-08', '2024-09')), 0) AS c
    FROM completed
)
SELECT CAST(b AS DOUBLE) AS base_revenue, CAST(c AS DOUBLE) AS current_revenue,
       CASE WHEN b <> 0 THEN CAST(c - b AS DOUBLE) / CAST(b AS DOUBLE) END AS change
FROM sums
"""

# Revenue per category and quarter number (2 and 3), long form.
CATEGORY_QUARTER_REVENUE = """
SELECT category, quarter, CAST(sum(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS revenue
FROM completed WHERE quarter IN (2, 3) GROUP BY category, quarter ORDER BY category, quarter
"""

# Quarter 2 versus quarter 3 revenue per category, a missing quarter counting as 0.
CATEGORY_CHANGE = """
, sums AS (
    SELECT category,
           coalesce(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE quarter = 2), 0) AS b,
           coalesce(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE quarter = 3), 0) AS c
    FROM completed WHERE quarter IN (2, 3) GROUP BY category
)
SELECT category, CAST(round(b, 2) AS DOUBLE) AS q2_revenue, CAST(round(c, 2) AS DOUBLE) AS q3_revenue,
       round(CASE WHEN b <> 0 THEN 100.0 * (CAST(c AS DOUBLE) - CAST(b AS DOUBLE)) / CAST(b AS DOUBLE) END, 1) AS pct_change
FROM sums ORDER BY pct_change ASC NULLS FIRST, category NULLS FIRST
"""

# The same comparison per product within each category.
PRODUCT_CHANGE = """
, sums AS (
    SELECT category, product_name,
           coalesce(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE quarter = 2), 0) AS b,
           coalesce(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE quarter = 3), 0) AS c
    FROM completed WHERE quarter IN (2, 3) GROUP BY category, product_name
)
SELECT category, product_name, CAST(round(b, 2) AS DOUBLE) AS q2_revenue, CAST(round(c, 2) AS DOUBLE) AS q3_revenue,
       round(CASE WHEN b <> 0 THEN 100.0 * (CAST(c AS DOUBLE) - CAST(b AS DOUBLE)) / CAST(b AS DOUBLE) END, 1) AS pct_change
FROM sums ORDER BY pct_change ASC NULLS FIRST, category NULLS FIRST, product_name NULLS FIRST
"""

# Completed and returned rows and revenue per category and month, with the return shares.
RETURN_RATE_BY_CATEGORY = """
, sums AS (
    SELECT category, month, count(*) AS n, count(*) FILTER (WHERE order_status = 'Returned') AS r,
           coalesce(sum(CAST(revenue AS DECIMAL(20, 6))), 0) AS rev,
           coalesce(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE order_status = 'Returned'), 0) AS ret
    FROM completed GROUP BY category, month
)
SELECT category, month, CAST(n AS BIGINT) AS completed_orders, CAST(r AS BIGINT) AS returned_orders,
       CAST(r AS DOUBLE) / CAST(n AS DOUBLE) AS return_rate,
       CAST(rev AS DOUBLE) AS revenue, CAST(ret AS DOUBLE) AS returned_revenue,
       CASE WHEN rev <> 0 THEN CAST(ret AS DOUBLE) / CAST(rev AS DOUBLE) END AS returned_revenue_share
FROM sums ORDER BY category NULLS FIRST, month NULLS FIRST
"""

# Quarterly revenue of identified customers, split by whether the quarter holds their first order.
NEW_VS_RETURNING_REVENUE = """
, per_quarter AS (
    SELECT customer_id, year, quarter, count(*) AS n, sum(CAST(revenue AS DECIMAL(20, 6))) AS rev,
           min(year * 10 + quarter) OVER (PARTITION BY customer_id) AS first_period
    FROM known GROUP BY customer_id, year, quarter
)
SELECT CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter,
       CASE WHEN year * 10 + quarter = first_period THEN 'New' ELSE 'Returning' END AS customer_type,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(n) AS BIGINT) AS orders,
       CAST(coalesce(sum(rev), 0) AS DOUBLE) AS revenue
FROM per_quarter GROUP BY ALL ORDER BY year, quarter, customer_type
"""

_ALIGNED_SUMS = """
, sums AS (
    SELECT category,
           count(*) FILTER (WHERE month IN ('2024-04', '2024-05', '2024-06')) AS bn,
           sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE month IN ('2024-04', '2024-05', '2024-06')) AS bs,
           count(*) FILTER (WHERE month IN ('2024-07', '2024-08', '2024-09')) AS cn,
           sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE month IN ('2024-07', '2024-08', '2024-09')) AS cs
    FROM completed WHERE category IS NOT NULL GROUP BY category
),
aligned AS (
    SELECT category,
           CAST(CASE WHEN bn > 0 THEN coalesce(bs, 0) END AS DOUBLE) AS base_revenue,
           CAST(CASE WHEN cn > 0 THEN coalesce(cs, 0) END AS DOUBLE) AS current_revenue
    FROM sums WHERE bn > 0 OR cn > 0
)
"""

# Month-list revenue per category side by side, a missing period left null.
ALIGN_PERIODS = _ALIGNED_SUMS + """
SELECT category, base_revenue, current_revenue FROM aligned ORDER BY category
"""

# The aligned comparison with an unrounded percent change, nulls last.
CATEGORY_CHANGE_ALIGNED = _ALIGNED_SUMS + """
SELECT category, base_revenue, current_revenue,
       CASE WHEN base_revenue <> 0 THEN 100.0 * (current_revenue - base_revenue) / base_revenue END AS change_pct
FROM aligned ORDER BY change_pct ASC NULLS LAST, category
"""

# Months by Fashion and Beauty: completed row counts, empty cells 0.
ORDER_COUNT_MATRIX = """
SELECT month, count(*) FILTER (WHERE category = 'Fashion') AS "Fashion", count(*) FILTER (WHERE category = 'Beauty') AS "Beauty"
FROM completed GROUP BY month ORDER BY month
"""

# Months by Fashion and Beauty: mean revenue, 0 for an empty cell.
AOV_MATRIX = """
SELECT month,
       CASE WHEN count(*) FILTER (WHERE category = 'Fashion') = 0 THEN 0.0
            ELSE CAST(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE category = 'Fashion') AS DOUBLE)
                 / count(revenue) FILTER (WHERE category = 'Fashion') END AS "Fashion",
       CASE WHEN count(*) FILTER (WHERE category = 'Beauty') = 0 THEN 0.0
            ELSE CAST(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE category = 'Beauty') AS DOUBLE)
                 / count(revenue) FILTER (WHERE category = 'Beauty') END AS "Beauty"
FROM completed GROUP BY month ORDER BY month
"""

_SPEND = """
, spend AS (
    SELECT customer_id, CAST(coalesce(sum(CAST(revenue AS DECIMAL(20, 6))), 0) AS DOUBLE) AS total_spend
    FROM known GROUP BY customer_id
),
ntile_seg AS (
    SELECT customer_id, total_spend,
           CASE ntile(3) OVER (ORDER BY total_spend, customer_id)
                WHEN 1 THEN 'Low Value' WHEN 2 THEN 'Mid Value' ELSE 'High Value' END AS segment
    FROM spend
),
ranked AS (
    SELECT total_spend, row_number() OVER (ORDER BY total_spend) - 1 AS i, count(*) OVER () AS n FROM spend
),
edges AS (
    SELECT CASE WHEN (n - 1) % 3 = 0 THEN max(total_spend) FILTER (WHERE i = (n - 1) // 3)
                ELSE max(total_spend) FILTER (WHERE i = (n - 1) // 3)
                     + (max(total_spend) FILTER (WHERE i = (n - 1) // 3 + 1) - max(total_spend) FILTER (WHERE i = (n - 1) // 3))
                       * ((n - 1) % 3) / 3 END AS e1,
           CASE WHEN (2 * (n - 1)) % 3 = 0 THEN max(total_spend) FILTER (WHERE i = 2 * (n - 1) // 3)
                ELSE max(total_spend) FILTER (WHERE i = 2 * (n - 1) // 3)
                     + (max(total_spend) FILTER (WHERE i = 2 * (n - 1) // 3 + 1) - max(total_spend) FILTER (WHERE i = 2 * (n - 1) // 3))
                       * ((2 * (n - 1)) % 3) / 3 END AS e2
    FROM ranked GROUP BY n
),
quantile_seg AS (
    SELECT customer_id, total_spend,
           CASE WHEN total_spend <= e1 THEN 'Low Value' WHEN total_spend <= e2 THEN 'Mid Value' ELSE 'High Value' END AS segment
    FROM spend, edges
)
"""

# Spend per identified customer over all dates, highest first.
CUSTOMER_LIFETIME_VALUE = _SPEND + """
SELECT customer_id, total_spend FROM spend ORDER BY total_spend DESC, customer_id
"""

# Equal-count spend terciles (ties by customer id).
NTILE_SEGMENTS = _SPEND + """
SELECT customer_id, total_spend, segment FROM ntile_seg ORDER BY customer_id
"""

# Value terciles cut at the interpolated 1/3 and 2/3 spend quantiles.
QUANTILE_SEGMENTS = _SPEND + """
SELECT customer_id, total_spend, segment FROM quantile_seg ORDER BY customer_id
"""

# Known-customer orders with their equal-count segment.
JOIN_SEGMENTS = _SPEND + """
SELECT k.*, s.segment FROM known k JOIN ntile_seg s ON k.customer_id = s.customer_id
"""

# Known-customer orders with their value-quantile segment.
LOOKUP_SEGMENTS = _SPEND + """
SELECT k.*, s.segment FROM known k LEFT JOIN quantile_seg s ON k.customer_id = s.customer_id
"""

# Revenue (cents) of equal-count segments in quarters 2 and 3.
SEGMENT_QUARTER_REVENUE = _SPEND + """
SELECT s.segment, k.quarter, CAST(round(sum(CAST(k.revenue AS DECIMAL(20, 6))), 2) AS DOUBLE) AS revenue
FROM known k JOIN ntile_seg s ON k.customer_id = s.customer_id
WHERE k.quarter IN (2, 3) GROUP BY s.segment, k.quarter ORDER BY s.segment, k.quarter
"""

# Month-list comparison per value-quantile segment.
SEGMENT_CHANGE = _SPEND + """
, seg_sums AS (
    SELECT s.segment,
           count(*) FILTER (WHERE k.month IN ('2024-04', '2024-05', '2024-06')) AS bn,
           sum(CAST(k.revenue AS DECIMAL(20, 6))) FILTER (WHERE k.month IN ('2024-04', '2024-05', '2024-06')) AS bs,
           count(*) FILTER (WHERE k.month IN ('2024-07', '2024-08', '2024-09')) AS cn,
           sum(CAST(k.revenue AS DECIMAL(20, 6))) FILTER (WHERE k.month IN ('2024-07', '2024-08', '2024-09')) AS cs
    FROM known k LEFT JOIN quantile_seg s ON k.customer_id = s.customer_id GROUP BY s.segment
),
seg_aligned AS (
    SELECT segment, CAST(CASE WHEN bn > 0 THEN coalesce(bs, 0) END AS DOUBLE) AS base_revenue,
           CAST(CASE WHEN cn > 0 THEN coalesce(cs, 0) END AS DOUBLE) AS current_revenue
    FROM seg_sums WHERE bn > 0 OR cn > 0
)
SELECT segment, base_revenue, current_revenue,
       CASE WHEN base_revenue <> 0 THEN 100.0 * (current_revenue - base_revenue) / base_revenue END AS change_pct
FROM seg_aligned ORDER BY change_pct ASC NULLS LAST, segment
"""

# The ten identified customers with the highest lifetime revenue (cents).
TOP_CUSTOMERS = """
SELECT customer_id, count(*) AS order_count, CAST(round(sum(CAST(revenue AS DECIMAL(20, 6))), 2) AS DOUBLE) AS lifetime_revenue
FROM known GROUP BY customer_id ORDER BY lifetime_revenue DESC NULLS LAST, customer_id LIMIT 10
"""

_MEASURES = """
, m AS (
    SELECT category,
           sum(CAST(revenue AS DECIMAL(20, 6))) AS total,
           count(*) AS n,
           sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE quarter = 2) AS q2,
           sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE quarter = 3) AS q3
    FROM completed GROUP BY category
)
"""

_GROWTH = """CASE WHEN q2 IS NULL OR q2 = 0 THEN 0.0
            ELSE (coalesce(CAST(q3 AS DOUBLE), 0.0) - CAST(q2 AS DOUBLE)) / CAST(q2 AS DOUBLE) END"""

# Total revenue per category.
TOTAL_REVENUE_MEASURE = _MEASURES + "SELECT category, CAST(total AS DOUBLE) AS total_revenue FROM m ORDER BY category\n"

# Quarter 2 and 3 revenue per category, null when a quarter has none.
PERIOD_REVENUE = _MEASURES + """
SELECT category, CAST(q2 AS DOUBLE) AS q2_revenue, CAST(q3 AS DOUBLE) AS q3_revenue FROM m ORDER BY category
"""

# Quarter 2 to 3 growth ratio per category, 0 when undefined.
PERIOD_GROWTH = _MEASURES + f"SELECT category, {_GROWTH} AS growth FROM m ORDER BY category\n"

# Completed rows per category.
TOTAL_ORDERS_MEASURE = _MEASURES + "SELECT category, n AS total_orders FROM m ORDER BY category\n"

# Revenue over rows per category, 0 when the revenue is null.
AVERAGE_ORDER_VALUE_MEASURE = _MEASURES + """
SELECT category, CASE WHEN total IS NULL THEN 0.0 ELSE CAST(total AS DOUBLE) / n END AS average_order_value
FROM m ORDER BY category
"""

# Growth per category with a flag for decline.
GROWTH_ALERTS = _MEASURES + f"SELECT category, {_GROWTH} AS growth, ({_GROWTH}) < 0 AS alert FROM m ORDER BY category\n"

# KPI cards over all completed rows.
KPI_SUMMARY = """
, k AS (
    SELECT sum(CAST(revenue AS DECIMAL(20, 6))) AS total, count(*) AS n,
           sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE quarter = 2) AS q2,
           sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE quarter = 3) AS q3
    FROM completed
)
SELECT CAST(total AS DOUBLE) AS total_revenue, n AS total_orders,
       CASE WHEN total IS NULL THEN 0.0 ELSE CAST(total AS DOUBLE) / n END AS average_order_value,
""" + f"       {_GROWTH} AS growth FROM k\n"

# Orders and average order value by month for Fashion and Beauty.
MEASURE_TREND = """
SELECT month, category, count(*) AS total_orders,
       CASE WHEN sum(CAST(revenue AS DECIMAL(20, 6))) IS NULL THEN 0.0
            ELSE CAST(sum(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) / count(*) END AS average_order_value
FROM completed WHERE category IN ('Fashion', 'Beauty') GROUP BY month, category ORDER BY month, category
"""

# KPI cards for every saved slicer state.
DASHBOARD_REFRESH = """
, per_state AS (
    SELECT s.state_id,
           sum(CAST(c.revenue AS DECIMAL(20, 6))) AS total, count(c.order_id) AS n,
           sum(CAST(c.revenue AS DECIMAL(20, 6))) FILTER (WHERE c.quarter = 2) AS q2,
           sum(CAST(c.revenue AS DECIMAL(20, 6))) FILTER (WHERE c.quarter = 3) AS q3
    FROM slicer_states s LEFT JOIN completed c
      ON (coalesce(len(s.categories), 0) = 0 OR coalesce(list_contains(s.categories, c.category), false))
     AND (coalesce(len(s.countries), 0) = 0 OR coalesce(list_contains(s.countries, c.country), false))
     AND (coalesce(len(s.payment_methods), 0) = 0 OR coalesce(list_contains(s.payment_methods, c.payment_method), false))
     AND (coalesce(len(s.channels), 0) = 0 OR coalesce(list_contains(s.channels, c.channel), false))
    GROUP BY s.state_id
)
SELECT state_id, CAST(total AS DOUBLE) AS total_revenue, n AS total_orders,
       CASE WHEN total IS NULL THEN 0.0 ELSE CAST(total AS DOUBLE) / n END AS average_order_value,
       CAST(q2 AS DOUBLE) AS q2_revenue, CAST(q3 AS DOUBLE) AS q3_revenue,
""" + f"       {_GROWTH} AS growth FROM per_state ORDER BY state_id\n"

# Completed orders in July to September 2024.
FILTER_PERIOD = "SELECT * FROM completed WHERE month IN ('2024-07', '2024-08', '2024-09')\n"

# Completed orders from India or the United States on the mobile app.
SLICE_ORDERS = "SELECT * FROM completed WHERE country IN ('India', 'United States') AND channel IN ('Mobile App')\n"

# Pipeline stages, one per query.
DROP_EXACT_DUPLICATES = "SELECT * FROM dedup\n"
NORMALIZE_LABELS = "SELECT * FROM raw_titled\n"
NULLIFY_SENTINELS = "SELECT * FROM raw_nullified\n"
REPLACE_COUNTRY_ALIASES = "SELECT * FROM raw_aliased\n"
PARSE_MIXED_DATES = "SELECT * FROM raw_dated\n"
FILL_CONSTANTS = "SELECT * FROM raw_filled\n"
IMPUTE_CATEGORY_MEDIAN = "SELECT * FROM dd_imputed\n"
REPLACE_PRICE_OUTLIERS = "SELECT * FROM dd_repaired\n"
DROP_UNDATED_ROWS = "SELECT * FROM raw_dated_only\n"
ADD_REVENUE_CALENDAR = "SELECT * FROM raw_with_revenue\n"
CLEANED_ORDERS = "SELECT * FROM cleaned\n"
COMPLETED_ORDERS = "SELECT * FROM completed\n"
KNOWN_CUSTOMERS = "SELECT * FROM known\n"
RAW_ORDER_COLUMNS = """
SELECT order_id, customer_id, order_date, category, product_name, unit_price, quantity,
       country, payment_method, channel, order_status FROM order_export
"""

# Rows and columns of the raw export.
PROFILE_SHAPE = "SELECT count(*) AS rows, 12 AS columns FROM order_export\n"

# Position, Spark type name and non-null count of each raw column.
PROFILE_SCHEMA = """
SELECT * FROM (
    SELECT 'order_id' AS column_name, 1 AS position, 'string' AS data_type, count(order_id) AS non_null FROM order_export
    UNION ALL SELECT 'customer_id', 2, 'string', count(customer_id) FROM order_export
    UNION ALL SELECT 'order_date', 3, 'string', count(order_date) FROM order_export
    UNION ALL SELECT 'category', 4, 'string', count(category) FROM order_export
    UNION ALL SELECT 'product_name', 5, 'string', count(product_name) FROM order_export
    UNION ALL SELECT 'unit_price', 6, 'double', count(unit_price) FROM order_export
    UNION ALL SELECT 'quantity', 7, 'double', count(quantity) FROM order_export
    UNION ALL SELECT 'country', 8, 'string', count(country) FROM order_export
    UNION ALL SELECT 'payment_method', 9, 'string', count(payment_method) FROM order_export
    UNION ALL SELECT 'channel', 10, 'string', count(channel) FROM order_export
    UNION ALL SELECT 'order_status', 11, 'string', count(order_status) FROM order_export
    UNION ALL SELECT 'exported_at', 12, 'timestamp', count(exported_at) FROM order_export
) ORDER BY position
"""

# Nulls per raw column, most first, ties by position.
PROFILE_NULLS = """
SELECT column_name, null_count FROM (
    SELECT 'order_id' AS column_name, 1 AS position, count(*) - count(order_id) AS null_count FROM order_export
    UNION ALL SELECT 'customer_id', 2, count(*) - count(customer_id) FROM order_export
    UNION ALL SELECT 'order_date', 3, count(*) - count(order_date) FROM order_export
    UNION ALL SELECT 'category', 4, count(*) - count(category) FROM order_export
    UNION ALL SELECT 'product_name', 5, count(*) - count(product_name) FROM order_export
    UNION ALL SELECT 'unit_price', 6, count(*) - count(unit_price) FROM order_export
    UNION ALL SELECT 'quantity', 7, count(*) - count(quantity) FROM order_export
    UNION ALL SELECT 'country', 8, count(*) - count(country) FROM order_export
    UNION ALL SELECT 'payment_method', 9, count(*) - count(payment_method) FROM order_export
    UNION ALL SELECT 'channel', 10, count(*) - count(channel) FROM order_export
    UNION ALL SELECT 'order_status', 11, count(*) - count(order_status) FROM order_export
    UNION ALL SELECT 'exported_at', 12, count(*) - count(exported_at) FROM order_export
) ORDER BY null_count DESC, position
"""

# Nulls per cleaned column, in column order.
PROFILE_NULLS_CLEANED = """
SELECT column_name, null_count FROM (
    SELECT 'order_id' AS column_name, 1 AS position, count(*) - count(order_id) AS null_count FROM cleaned
    UNION ALL SELECT 'customer_id', 2, count(*) - count(customer_id) FROM cleaned
    UNION ALL SELECT 'order_date', 3, count(*) - count(order_date) FROM cleaned
    UNION ALL SELECT 'category', 4, count(*) - count(category) FROM cleaned
    UNION ALL SELECT 'product_name', 5, count(*) - count(product_name) FROM cleaned
    UNION ALL SELECT 'unit_price', 6, count(*) - count(unit_price) FROM cleaned
    UNION ALL SELECT 'quantity', 7, count(*) - count(quantity) FROM cleaned
    UNION ALL SELECT 'country', 8, count(*) - count(country) FROM cleaned
    UNION ALL SELECT 'payment_method', 9, count(*) - count(payment_method) FROM cleaned
    UNION ALL SELECT 'channel', 10, count(*) - count(channel) FROM cleaned
    UNION ALL SELECT 'order_status', 11, count(*) - count(order_status) FROM cleaned
    UNION ALL SELECT 'revenue', 12, count(*) - count(revenue) FROM cleaned
    UNION ALL SELECT 'month', 13, count(*) - count(month) FROM cleaned
    UNION ALL SELECT 'quarter', 14, count(*) - count(quarter) FROM cleaned
    UNION ALL SELECT 'year', 15, count(*) - count(year) FROM cleaned
) ORDER BY position
"""

# Raw rows that repeat an earlier row in the 11 order columns.
COUNT_DUPLICATE_ROWS = """
SELECT (SELECT count(*) FROM order_export) - (SELECT count(*) FROM dedup) AS duplicate_rows
"""

# Raw rows whose order id already occurred.
COUNT_DUPLICATE_KEYS = "SELECT count(*) - count(DISTINCT order_id) AS duplicate_order_ids FROM order_export\n"

# Summary statistics of the raw price and quantity.
DESCRIBE_NUMERIC = """
SELECT 'unit_price' AS column_name, count(unit_price) AS count, avg(unit_price) AS mean, stddev_samp(unit_price) AS std,
       min(unit_price) AS min, quantile_cont(unit_price, 0.25) AS p25, quantile_cont(unit_price, 0.5) AS p50,
       quantile_cont(unit_price, 0.75) AS p75, max(unit_price) AS max FROM order_export
UNION ALL
SELECT 'quantity', count(quantity), avg(quantity), stddev_samp(quantity), min(quantity), quantile_cont(quantity, 0.25),
       quantile_cont(quantity, 0.5), quantile_cont(quantity, 0.75), max(quantity) FROM order_export
"""

# Rows read, dropped as duplicates, dropped as undated, kept and completed.
CLEANING_AUDIT = """
SELECT (SELECT count(*) FROM order_export) AS rows_in,
       (SELECT count(*) FROM order_export) - (SELECT count(*) FROM dedup) AS duplicates_dropped,
       (SELECT count(*) FROM std WHERE order_date IS NULL) AS undated_dropped,
       (SELECT count(*) FROM cleaned) AS rows_out,
       (SELECT count(*) FROM completed) AS completed_rows
"""

# The first five raw rows by order id, export time and the other columns, nulls first.
PREVIEW_ROWS = """
SELECT * FROM order_export
ORDER BY order_id NULLS FIRST, exported_at NULLS FIRST, customer_id NULLS FIRST, order_date NULLS FIRST,
         category NULLS FIRST, product_name NULLS FIRST, unit_price NULLS FIRST, quantity NULLS FIRST,
         country NULLS FIRST, payment_method NULLS FIRST, channel NULLS FIRST, order_status NULLS FIRST
LIMIT 5
"""

# Cleaned rows by revenue (highest first, nulls last), ties by all columns, with positions.
SORT_ROWS = """
SELECT *, row_number() OVER (
    ORDER BY revenue DESC NULLS LAST, order_id NULLS FIRST, customer_id NULLS FIRST, order_date NULLS FIRST,
             category NULLS FIRST, product_name NULLS FIRST, unit_price NULLS FIRST, quantity NULLS FIRST,
             country NULLS FIRST, payment_method NULLS FIRST, channel NULLS FIRST, order_status NULLS FIRST,
             month NULLS FIRST, quarter NULLS FIRST, year NULLS FIRST) AS position
FROM cleaned ORDER BY position
"""

# Order ids exported with two or more different versions.
CONFLICTING_ORDER_IDS = """
, versions AS (
    SELECT order_id, order_status, count(*) AS n FROM order_export
    GROUP BY order_id, customer_id, order_date, category, product_name, unit_price, quantity,
             country, payment_method, channel, order_status
)
SELECT order_id, sum(n) AS rows, count(*) AS versions, list_sort(list_distinct(list(order_status))) AS statuses
FROM versions GROUP BY order_id HAVING count(*) >= 2 ORDER BY order_id
"""

# Export lateness per order month.
LATE_ROWS_REPORT = """
, lateness AS (
    SELECT strftime(order_date, '%Y-%m') AS month,
           date_diff('day', order_date, CAST(timezone('UTC', exported_at) AS DATE)) AS late
    FROM raw_dated_only
)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE late > 7) AS late_rows, CAST(max(late) AS INTEGER) AS max_lateness_days
FROM lateness GROUP BY month ORDER BY month
"""

# Nulls and distinct values per order column before and after cleaning.
CLEANING_QUALITY_REPORT = """
SELECT column_name, raw_nulls, raw_distinct, clean_nulls, clean_distinct FROM (
    SELECT 1 AS position, 'order_id' AS column_name,
           (SELECT count(*) - count(order_id) FROM order_export) AS raw_nulls, (SELECT count(DISTINCT order_id) FROM order_export) AS raw_distinct,
           (SELECT count(*) - count(order_id) FROM cleaned) AS clean_nulls, (SELECT count(DISTINCT order_id) FROM cleaned) AS clean_distinct
    UNION ALL SELECT 2, 'customer_id', (SELECT count(*) - count(customer_id) FROM order_export), (SELECT count(DISTINCT customer_id) FROM order_export),
           (SELECT count(*) - count(customer_id) FROM cleaned), (SELECT count(DISTINCT customer_id) FROM cleaned)
    UNION ALL SELECT 3, 'order_date', (SELECT count(*) - count(order_date) FROM order_export), (SELECT count(DISTINCT order_date) FROM order_export),
           (SELECT count(*) - count(order_date) FROM cleaned), (SELECT count(DISTINCT order_date) FROM cleaned)
    UNION ALL SELECT 4, 'category', (SELECT count(*) - count(category) FROM order_export), (SELECT count(DISTINCT category) FROM order_export),
           (SELECT count(*) - count(category) FROM cleaned), (SELECT count(DISTINCT category) FROM cleaned)
    UNION ALL SELECT 5, 'product_name', (SELECT count(*) - count(product_name) FROM order_export), (SELECT count(DISTINCT product_name) FROM order_export),
           (SELECT count(*) - count(product_name) FROM cleaned), (SELECT count(DISTINCT product_name) FROM cleaned)
    UNION ALL SELECT 6, 'unit_price', (SELECT count(*) - count(unit_price) FROM order_export), (SELECT count(DISTINCT unit_price) FROM order_export),
           (SELECT count(*) - count(unit_price) FROM cleaned), (SELECT count(DISTINCT unit_price) FROM cleaned)
    UNION ALL SELECT 7, 'quantity', (SELECT count(*) - count(quantity) FROM order_export), (SELECT count(DISTINCT quantity) FROM order_export),
           (SELECT count(*) - count(quantity) FROM cleaned), (SELECT count(DISTINCT quantity) FROM cleaned)
    UNION ALL SELECT 8, 'country', (SELECT count(*) - count(country) FROM order_export), (SELECT count(DISTINCT country) FROM order_export),
           (SELECT count(*) - count(country) FROM cleaned), (SELECT count(DISTINCT country) FROM cleaned)
    UNION ALL SELECT 9, 'payment_method', (SELECT count(*) - count(payment_method) FROM order_export), (SELECT count(DISTINCT payment_method) FROM order_export),
           (SELECT count(*) - count(payment_method) FROM cleaned), (SELECT count(DISTINCT payment_method) FROM cleaned)
    UNION ALL SELECT 10, 'channel', (SELECT count(*) - count(channel) FROM order_export), (SELECT count(DISTINCT channel) FROM order_export),
           (SELECT count(*) - count(channel) FROM cleaned), (SELECT count(DISTINCT channel) FROM cleaned)
    UNION ALL SELECT 11, 'order_status', (SELECT count(*) - count(order_status) FROM order_export), (SELECT count(DISTINCT order_status) FROM order_export),
           (SELECT count(*) - count(order_status) FROM cleaned), (SELECT count(DISTINCT order_status) FROM cleaned)
) ORDER BY position
"""

# Cleaned orders that disagree with the product catalog, with the first problem found.
VALIDATE_ORDERS_AGAINST_CATALOG = """
, names AS (SELECT DISTINCT product_name FROM cleaned),
matches AS (
    SELECT n.product_name, p.category AS cat, p.list_low, p.list_high,
           row_number() OVER (PARTITION BY n.product_name
                              ORDER BY (n.product_name = p.product_name) DESC, length(p.product_name) DESC) AS pick
    FROM names n JOIN product_catalog p
      ON n.product_name = p.product_name OR starts_with(n.product_name, p.product_name || ' - ')
),
checked AS (
    SELECT o.order_id, o.product_name,
           CASE WHEN m.cat IS NULL THEN 'unknown_product'
                WHEN o.category IS DISTINCT FROM m.cat THEN 'category_mismatch'
                WHEN o.unit_price IS NULL OR o.unit_price < m.list_low OR o.unit_price > m.list_high THEN 'price_out_of_range'
           END AS problem
    FROM cleaned o LEFT JOIN (SELECT * FROM matches WHERE pick = 1) m ON o.product_name = m.product_name
)
SELECT order_id, product_name, problem FROM checked WHERE problem IS NOT NULL
"""

# One row per order id: the latest export, ties broken by status, quantity and the other columns.
UPSERT_LATEST_ORDERS = """
SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, order_status DESC NULLS LAST,
        quantity DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, category DESC NULLS LAST,
        product_name DESC NULLS LAST, unit_price DESC NULLS LAST, country DESC NULLS LAST,
        payment_method DESC NULLS LAST, channel DESC NULLS LAST) AS pick
    FROM order_export
) WHERE pick = 1
"""

# Which values of each dimension (and spend segment) drive the quarter 2 to 3 change.
REVENUE_DECLINE_DIAGNOSIS = _SPEND + """
, long_rows AS (
    SELECT 'category' AS dimension, category AS value, quarter, revenue FROM completed WHERE quarter IN (2, 3)
    UNION ALL SELECT 'country', country, quarter, revenue FROM completed WHERE quarter IN (2, 3)
    UNION ALL SELECT 'payment_method', payment_method, quarter, revenue FROM completed WHERE quarter IN (2, 3)
    UNION ALL SELECT 'channel', channel, quarter, revenue FROM completed WHERE quarter IN (2, 3)
    UNION ALL SELECT 'segment', s.segment, k.quarter, k.revenue FROM known k JOIN ntile_seg s ON k.customer_id = s.customer_id
              WHERE k.quarter IN (2, 3)
),
per_value AS (
    SELECT dimension, value,
           CAST(coalesce(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE quarter = 2), 0) AS DOUBLE) AS q2_revenue,
           CAST(coalesce(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE quarter = 3), 0) AS DOUBLE) AS q3_revenue
    FROM long_rows GROUP BY dimension, value
),
total AS (SELECT CAST(sum(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) AS t FROM completed WHERE quarter = 2)
SELECT dimension, value, q2_revenue, q3_revenue,
       CASE WHEN q2_revenue <> 0 THEN 100.0 * (q3_revenue - q2_revenue) / q2_revenue END AS change_pct,
       CASE WHEN t <> 0 THEN 100.0 * (q3_revenue - q2_revenue) / t END AS contribution_pts
FROM per_value, total
"""

# One row per distinct 11-column raw row with its earliest export time.
EARLIEST_EXPORTS = """
SELECT order_id, customer_id, order_date, category, product_name, unit_price, quantity,
       country, payment_method, channel, order_status, min(exported_at) AS exported_at
FROM order_export
GROUP BY order_id, customer_id, order_date, category, product_name, unit_price, quantity,
         country, payment_method, channel, order_status
"""

# Every slice of one to four labels, kept if it declines and none of the slices around it does.
HIDDEN_DECLINES = """
, slices AS (
    SELECT GROUPING(category, country, payment_method, channel) AS free, category, country, payment_method, channel,
           coalesce(CAST(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE month IN ('2024-04', '2024-05', '2024-06')) AS DOUBLE), 0) AS b,
           coalesce(CAST(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE month IN ('2024-07', '2024-08', '2024-09')) AS DOUBLE), 0) AS c
    FROM completed GROUP BY CUBE (category, country, payment_method, channel)
),
declining AS (
    SELECT *, 100.0 * (c - b) / b AS change_pct FROM slices
    WHERE free < 15 AND b > 0 AND b >= 0.01 * (SELECT b FROM slices WHERE free = 15) AND 100.0 * (c - b) / b <= -20
)
SELECT CASE WHEN free & 8 > 0 THEN '(all)' ELSE coalesce(category, '(missing)') END AS category,
       CASE WHEN free & 4 > 0 THEN '(all)' ELSE coalesce(country, '(missing)') END AS country,
       CASE WHEN free & 2 > 0 THEN '(all)' ELSE coalesce(payment_method, '(missing)') END AS payment_method,
       CASE WHEN free & 1 > 0 THEN '(all)' ELSE coalesce(channel, '(missing)') END AS channel,
       b AS base_revenue, c AS current_revenue, change_pct
FROM declining d WHERE NOT EXISTS (
    SELECT 1 FROM declining w WHERE w.free <> d.free AND w.free & d.free = d.free
        AND (w.free & 8 > 0 OR w.category IS NOT DISTINCT FROM d.category) AND (w.free & 4 > 0 OR w.country IS NOT DISTINCT FROM d.country)
        AND (w.free & 2 > 0 OR w.payment_method IS NOT DISTINCT FROM d.payment_method) AND (w.free & 1 > 0 OR w.channel IS NOT DISTINCT FROM d.channel)
)
"""

_PRODUCTS = """
, products AS (
    SELECT c.*, (SELECT arg_max(p.product_name, length(p.product_name)) FROM product_catalog p
                 WHERE p.product_name = c.product_name OR starts_with(c.product_name, p.product_name || ' - ')) AS entry
    FROM completed c
)
"""

# Runs of weeks from July 2024 with fewer than half the orders of a normal week of April to June.
STOCKOUT_EPISODES = _PRODUCTS + """
, normal AS (
    SELECT entry, count(*) AS n, CAST(sum(CAST(revenue AS DECIMAL(20, 6))) AS DOUBLE) / count(revenue) AS value
    FROM products WHERE entry IS NOT NULL AND order_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30' GROUP BY entry
),
weeks AS (
    SELECT entry, w, any_value(n.n) AS normal, any_value(n.value) AS value, count(p.order_id) AS n,
           sum(CAST(revenue AS DECIMAL(20, 6))) AS revenue, count(revenue) AS valued
    FROM normal n CROSS JOIN range(13) r(w)
    LEFT JOIN products p USING (entry)
    WHERE p.order_date >= DATE '2024-07-01' + CAST(w * 7 AS INTEGER) AND p.order_date < DATE '2024-07-08' + CAST(w * 7 AS INTEGER)
    GROUP BY entry, w
    UNION ALL
    SELECT entry, w, n.n, n.value, 0, NULL, 0 FROM normal n CROSS JOIN range(13) r(w)
    WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.entry = n.entry
        AND p.order_date >= DATE '2024-07-01' + CAST(w * 7 AS INTEGER) AND p.order_date < DATE '2024-07-08' + CAST(w * 7 AS INTEGER))
),
low AS (
    SELECT *, w - row_number() OVER (PARTITION BY entry ORDER BY w) AS run FROM weeks WHERE n < normal / 13.0 / 2
)
SELECT entry AS product_name, DATE '2024-07-01' + CAST(min(w) * 7 AS INTEGER) AS first_week, CAST(count(*) AS INTEGER) AS weeks,
       CAST(sum(n) AS BIGINT) AS orders, count(*) * any_value(normal) / 13.0 AS expected_orders,
       (count(*) * any_value(normal) / 13.0 - sum(n)) * any_value(value) AS lost_revenue,
       CAST(sum(revenue) AS DOUBLE) / nullif(sum(valued), 0) / nullif(any_value(value), 0) AS value_ratio
FROM low GROUP BY entry, run
"""

# Revenue per order month by the time it had reached the export; repeats arrive with their first row.
REVENUE_COMPLETENESS = """
, arrivals AS (
    SELECT order_id, customer_id, order_date, category, product_name, unit_price, quantity, country, payment_method, channel,
           order_status, min(exported_at) AS arrived FROM order_export GROUP BY ALL
),
-- One label per row stands for the raw values, so that each cleaned row finds its own arrival.
numbered AS (
    SELECT *, md5(CAST(row(order_id, customer_id, order_date, category, product_name, unit_price, quantity, country,
                           payment_method, channel, order_status) AS VARCHAR)) AS label FROM arrivals
),
prices AS (SELECT category, median_price FROM price_median),
labelled AS (
    SELECT n.arrived, r.category, r.order_status, coalesce(r.quantity, 1.0) AS quantity,
           coalesce(r.unit_price, m.median_price) AS price, m.median_price, d.order_date AS day
    FROM numbered n
    JOIN (SELECT DISTINCT ON (label) label, category, order_status, quantity, unit_price FROM (
        SELECT md5(CAST(row(o.order_id, o.customer_id, o.order_date, o.category, o.product_name, o.unit_price, o.quantity, o.country,
                            o.payment_method, o.channel, o.order_status) AS VARCHAR)) AS label,
               t.category, t.order_status, t.quantity, t.unit_price
        FROM (SELECT *, row_number() OVER () AS i FROM order_export) o
        JOIN (SELECT *, row_number() OVER () AS i FROM raw_nullified) t USING (i))) r USING (label)
    JOIN (SELECT DISTINCT o.order_date AS text, d.order_date FROM (SELECT *, row_number() OVER () AS i FROM order_export) o
          JOIN (SELECT *, row_number() OVER () AS i FROM raw_dated) d USING (i)) d ON d.text = n.order_date
    LEFT JOIN prices m ON m.category = r.category
),
valued AS (
    SELECT strftime(day, '%Y-%m') AS month, arrived, date_trunc('month', day) + INTERVAL 1 MONTH AS closes,
           CAST(CASE WHEN price > 5 * u.upper_price THEN median_price ELSE price END * quantity AS DECIMAL(20, 6)) AS revenue
    FROM labelled l LEFT JOIN price_upper u ON u.category = l.category
    WHERE day IS NOT NULL AND order_status IN ('Delivered', 'Returned')
),
sums AS (
    SELECT month, coalesce(sum(revenue), 0) AS f, coalesce(sum(revenue) FILTER (WHERE arrived < closes), 0) AS c,
           coalesce(sum(revenue) FILTER (WHERE arrived < closes + INTERVAL 30 DAY), 0) AS c30,
           coalesce(sum(revenue) FILTER (WHERE arrived < closes + INTERVAL 90 DAY), 0) AS c90
    FROM valued GROUP BY month
)
SELECT month, CAST(f AS DOUBLE) AS final_revenue, CAST(c AS DOUBLE) AS revenue_at_close, CAST(c30 AS DOUBLE) AS revenue_after_30_days,
       CAST(c90 AS DOUBLE) AS revenue_after_90_days, CASE WHEN f <> 0 THEN CAST(c AS DOUBLE) / CAST(f AS DOUBLE) END AS share_at_close
FROM sums
"""

# Revenue change per category in volume, price and mix.
PRICE_VOLUME_MIX = _PRODUCTS + """
, per_product AS (
    SELECT category, coalesce(entry, product_name) AS product,
           coalesce(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE month < '2024-07'), 0) AS b,
           coalesce(sum(CAST(revenue AS DECIMAL(20, 6))) FILTER (WHERE month >= '2024-07'), 0) AS c,
           coalesce(sum(quantity) FILTER (WHERE month < '2024-07'), 0) AS ub, coalesce(sum(quantity) FILTER (WHERE month >= '2024-07'), 0) AS uc
    FROM products WHERE month BETWEEN '2024-04' AND '2024-09' AND revenue IS NOT NULL GROUP BY ALL
),
effects AS (
    SELECT category, sum(b) AS b, sum(c) AS c, (sum(uc) - sum(ub)) * (CAST(sum(b) AS DOUBLE) / nullif(sum(ub), 0)) AS volume,
           coalesce(sum(uc * (CAST(c AS DOUBLE) / uc - CAST(b AS DOUBLE) / ub)) FILTER (WHERE ub > 0 AND uc > 0), 0) AS price
    FROM per_product GROUP BY category
)
SELECT category, CAST(round(b, 2) AS DOUBLE) AS base_revenue, CAST(round(c, 2) AS DOUBLE) AS current_revenue, round(volume, 2) AS volume_effect,
       CASE WHEN volume IS NOT NULL THEN round(price, 2) END AS price_effect, round(CAST(c - b AS DOUBLE) - volume - price, 2) AS mix_effect
FROM effects
"""

# What each category's customers of April to June bought from July to September.
CUSTOMER_SWITCHING = """
, before AS (SELECT DISTINCT category, customer_id FROM known WHERE month IN ('2024-04', '2024-05', '2024-06')),
later AS (SELECT * FROM known WHERE month IN ('2024-07', '2024-08', '2024-09')),
each AS (
    SELECT b.category, b.customer_id,
           EXISTS (SELECT 1 FROM later l WHERE l.customer_id = b.customer_id AND l.category IS NOT DISTINCT FROM b.category) AS same,
           EXISTS (SELECT 1 FROM later l WHERE l.customer_id = b.customer_id) AS anything
    FROM before b
),
spent AS (SELECT customer_id, sum(CAST(revenue AS DECIMAL(20, 6))) AS spent FROM later GROUP BY customer_id)
SELECT category, count(*) AS base_customers, count(*) FILTER (WHERE same) AS stayed, count(*) FILTER (WHERE anything AND NOT same) AS switched,
       count(*) FILTER (WHERE NOT anything) AS left, CAST(coalesce(sum(spent) FILTER (WHERE anything AND NOT same), 0) AS DOUBLE) AS switched_revenue
FROM each LEFT JOIN spent USING (customer_id) GROUP BY category
"""

# Customers by the month of their first order, and how many of them bought in each later month.
COHORT_RETENTION = """
, cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM known GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', CAST(cohort_month || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS INTEGER) AS months_since,
       any_value(n) AS cohort_customers, count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(n) AS retention,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(20, 6))), 0) AS DOUBLE) AS revenue
FROM known JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
"""
