-- The order cleaning steps as DuckDB CTEs over a table or view named order_export.
-- An independent statement of the cleaning rules, used by the tests: each report's
-- reference SQL appends its own SELECT (or further CTEs after a comma) to this text.
--
-- raw_*  : the 12 raw columns, one step at a time (no deduplication);
-- dd_*   : distinct 11-column rows, labels normalised, then price imputation and
--          outlier replacement;
-- cleaned, completed, known : the full pipeline's output and its filters.
WITH
raw_trimmed AS (
    SELECT * REPLACE (
        regexp_replace(category, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS category,
        regexp_replace(country, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country,
        regexp_replace(payment_method, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS payment_method,
        regexp_replace(channel, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS channel,
        regexp_replace(order_status, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS order_status
    ) FROM order_export
),
raw_titled AS (
    SELECT * REPLACE (
        array_to_string(list_transform(regexp_extract_all(category, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS category,
        array_to_string(list_transform(regexp_extract_all(country, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS country,
        array_to_string(list_transform(regexp_extract_all(payment_method, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS payment_method,
        array_to_string(list_transform(regexp_extract_all(channel, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS channel,
        array_to_string(list_transform(regexp_extract_all(order_status, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS order_status
    ) FROM raw_trimmed
),
raw_nullified AS (
    SELECT * REPLACE (
        CASE WHEN category IN ('Nan', 'None') THEN NULL ELSE category END AS category,
        CASE WHEN country IN ('Nan', 'None') THEN NULL ELSE country END AS country,
        CASE WHEN payment_method IN ('Nan', 'None') THEN NULL ELSE payment_method END AS payment_method,
        CASE WHEN channel IN ('Nan', 'None') THEN NULL ELSE channel END AS channel,
        CASE WHEN order_status IN ('Nan', 'None') THEN NULL ELSE order_status END AS order_status
    ) FROM raw_titled
),
raw_aliased AS (
    SELECT * REPLACE (
        CASE WHEN country = 'Usa' THEN 'United States' WHEN country = 'Uk' THEN 'United Kingdom' ELSE country END AS country
    ) FROM raw_nullified
),
raw_filled AS (
    SELECT * REPLACE (
        coalesce(customer_id, 'UNKNOWN') AS customer_id,
        coalesce(quantity, 1.0) AS quantity,
        coalesce(payment_method, 'Unknown') AS payment_method
    ) FROM raw_nullified
),
raw_dated AS (
    SELECT * REPLACE (coalesce(
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(printf('%s-%02d-%02d',
            split_part(order_date, '-', 1), split_part(order_date, '-', 2)::INT, split_part(order_date, '-', 3)::INT) AS DATE) END,
        CASE WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d',
            split_part(order_date, '/', 3), split_part(order_date, '/', 2)::INT, split_part(order_date, '/', 1)::INT) AS DATE) END,
        CASE WHEN regexp_full_match(order_date, '\d{1,2}-\d{1,2}-\d{4}') THEN try_cast(printf('%s-%02d-%02d',
            split_part(order_date, '-', 3), split_part(order_date, '-', 1)::INT, split_part(order_date, '-', 2)::INT) AS DATE) END
    ) AS order_date) FROM order_export
),
raw_dated_only AS (
    SELECT * FROM raw_dated WHERE order_date IS NOT NULL
),
raw_with_revenue AS (
    SELECT *, unit_price * quantity AS revenue, strftime(order_date, '%Y-%m') AS month,
           CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(year(order_date) AS INTEGER) AS year
    FROM raw_dated_only
),
dedup AS (
    SELECT DISTINCT order_id, customer_id, order_date, category, product_name, unit_price, quantity, country, payment_method, channel, order_status FROM order_export
),
dd_trimmed AS (
    SELECT * REPLACE (
        regexp_replace(category, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS category,
        regexp_replace(country, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country,
        regexp_replace(payment_method, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS payment_method,
        regexp_replace(channel, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS channel,
        regexp_replace(order_status, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS order_status
    ) FROM dedup
),
dd_titled AS (
    SELECT * REPLACE (
        array_to_string(list_transform(regexp_extract_all(category, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS category,
        array_to_string(list_transform(regexp_extract_all(country, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS country,
        array_to_string(list_transform(regexp_extract_all(payment_method, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS payment_method,
        array_to_string(list_transform(regexp_extract_all(channel, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS channel,
        array_to_string(list_transform(regexp_extract_all(order_status, '\p{L}+|\P{L}+'), lambda x: upper(x[1]) || lower(x[2:])), '') AS order_status
    ) FROM dd_trimmed
),
dd_nullified AS (
    SELECT * REPLACE (
        CASE WHEN category IN ('Nan', 'None') THEN NULL ELSE category END AS category,
        CASE WHEN country IN ('Nan', 'None') THEN NULL ELSE country END AS country,
        CASE WHEN payment_method IN ('Nan', 'None') THEN NULL ELSE payment_method END AS payment_method,
        CASE WHEN channel IN ('Nan', 'None') THEN NULL ELSE channel END AS channel,
        CASE WHEN order_status IN ('Nan', 'None') THEN NULL ELSE order_status END AS order_status
    ) FROM dd_titled
),
dd_median AS (
    SELECT category, quantile_cont(unit_price, 0.5) AS median_price
    FROM dd_nullified WHERE category IS NOT NULL AND unit_price IS NOT NULL GROUP BY category
),
dd_imputed AS (
    SELECT d.* REPLACE (coalesce(d.unit_price, m.median_price) AS unit_price)
    FROM dd_nullified d LEFT JOIN dd_median m ON d.category = m.category
),
dd_stats AS (
    SELECT category, quantile_cont(unit_price, 0.5) AS median_price, quantile_cont(unit_price, 0.99) AS upper_price
    FROM dd_imputed WHERE category IS NOT NULL AND unit_price IS NOT NULL GROUP BY category
),
dd_repaired AS (
    SELECT d.* REPLACE (CASE WHEN d.unit_price > 5 * s.upper_price THEN s.median_price ELSE d.unit_price END AS unit_price)
    FROM dd_imputed d LEFT JOIN dd_stats s ON d.category = s.category
),
std AS (
    SELECT order_id,
           coalesce(customer_id, 'UNKNOWN') AS customer_id,
           coalesce(
               CASE WHEN regexp_full_match(order_date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(printf('%s-%02d-%02d',
                   split_part(order_date, '-', 1), split_part(order_date, '-', 2)::INT, split_part(order_date, '-', 3)::INT) AS DATE) END,
               CASE WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%s-%02d-%02d',
                   split_part(order_date, '/', 3), split_part(order_date, '/', 2)::INT, split_part(order_date, '/', 1)::INT) AS DATE) END,
               CASE WHEN regexp_full_match(order_date, '\d{1,2}-\d{1,2}-\d{4}') THEN try_cast(printf('%s-%02d-%02d',
                   split_part(order_date, '-', 3), split_part(order_date, '-', 1)::INT, split_part(order_date, '-', 2)::INT) AS DATE) END
           ) AS order_date,
           category, product_name, unit_price,
           coalesce(quantity, 1.0) AS quantity,
           CASE WHEN country = 'Usa' THEN 'United States' WHEN country = 'Uk' THEN 'United Kingdom' ELSE country END AS country,
           coalesce(payment_method, 'Unknown') AS payment_method,
           channel, order_status
    FROM dd_nullified
),
price_median AS (
    SELECT category, quantile_cont(unit_price, 0.5) AS median_price
    FROM std WHERE category IS NOT NULL AND unit_price IS NOT NULL GROUP BY category
),
imputed AS (
    SELECT s.* REPLACE (coalesce(s.unit_price, m.median_price) AS unit_price), m.median_price
    FROM std s LEFT JOIN price_median m ON s.category = m.category
),
price_upper AS (
    SELECT category, quantile_cont(unit_price, 0.99) AS upper_price
    FROM imputed WHERE category IS NOT NULL AND unit_price IS NOT NULL GROUP BY category
),
repaired AS (
    SELECT i.* EXCLUDE (median_price) REPLACE (
        CASE WHEN i.unit_price > 5 * u.upper_price THEN i.median_price ELSE i.unit_price END AS unit_price)
    FROM imputed i LEFT JOIN price_upper u ON i.category = u.category
),
cleaned AS (
    SELECT order_id, customer_id, order_date, category, product_name, unit_price, quantity, country, payment_method, channel, order_status,
           unit_price * quantity AS revenue,
           strftime(order_date, '%Y-%m') AS month,
           CAST(quarter(order_date) AS INTEGER) AS quarter,
           CAST(year(order_date) AS INTEGER) AS year
    FROM repaired
    WHERE order_date IS NOT NULL
),
completed AS (
    SELECT * FROM cleaned WHERE order_status IN ('Delivered', 'Returned')
),
known AS (
    SELECT * FROM completed WHERE customer_id != 'UNKNOWN'
)
