"""Jobs that write outputs: the cleaning job, published tables, CSV extracts, export-file
loading, catalog checks, keyed upserts and the report scripts.

Outputs go under ``out_dir`` when given, else under a new folder in the session's
shared checkpoint directory.  Every job replaces its earlier outputs when re-run.
Jobs that produce several outputs from the cleaned orders write the cleaned table
once and derive the other outputs from what was written, instead of cleaning again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.operators import catalog, cleaning, compare, disclosure, filters, profiling, segments, synth, upsert
from ordersift.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA, RAW_COLUMNS
from ordersift.plans.orders import clean, cleaned, materialized, standardized
from ordersift.session import work_dir
from ordersift.sources import csv_exports, csv_files, export_lines
from ordersift.sources.tables import publish_table, query_table as run_sql, read_order_export, read_table

PUBLISHED_TABLE = "cleaned_orders"
PARTITION_COLUMNS = ["year", "quarter"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else work_dir(spark, name)


def publish_cleaned(spark: SparkSession, orders: DataFrame, location: str, table: str = PUBLISHED_TABLE) -> DataFrame:
    """Publish cleaned orders as a SQL table partitioned by year and quarter; returns it read back."""
    published = publish_table(orders.select(*CLEAN_COLUMNS), table, location, PARTITION_COLUMNS)
    return published.select(*CLEAN_COLUMNS)


def clean_orders_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     table: str = PUBLISHED_TABLE) -> DataFrame:
    """Clean the raw export and write the cleaned table, a CSV copy, the BI extract and an audit.

    The cleaned orders are computed once and published as a table partitioned by year
    and quarter; the CSV copy and the extract of completed orders are written from
    the published table.  The audit row (rows in, duplicates and undated rows dropped,
    rows out, completed rows) is written as JSON.  Returns the published table.
    """
    out = _out(spark, out_dir, "clean_orders_job")
    published = publish_cleaned(spark, cleaned(spark, data_dir), f"{out}/table", table)
    csv_files.write_csv(published, f"{out}/cleaned_csv")
    csv_files.write_csv(filters.completed_orders(published), f"{out}/bi_extract")
    rows_in = read_order_export(spark, data_dir).count()
    cleaning.audit_cleaning(rows_in, standardized(spark, data_dir)).write.mode("overwrite").json(f"{out}/audit")
    return published


def publish_orders_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         table: str = PUBLISHED_TABLE) -> DataFrame:
    """Publish cleaned orders (all statuses) as a partitioned SQL table, replacing any earlier one."""
    out = _out(spark, out_dir, "published")
    return publish_cleaned(spark, cleaned(spark, data_dir), f"{out}/table", table)


def bi_extract_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write completed cleaned orders as a CSV extract with a header; returns it read back."""
    out = _out(spark, out_dir, "bi_extract")
    done = filters.completed_orders(cleaned(spark, data_dir))
    csv_files.write_csv(done, f"{out}/bi_extract")
    return csv_files.read_csv(spark, f"{out}/bi_extract", CLEAN_SCHEMA)


def publishable_revenue_extract(spark: SparkSession, data_dir: str, min_customers: int = 10,
                                out_dir: str | None = None) -> DataFrame:
    """Write completed revenue as CSV, in as much detail as ``min_customers`` customers a row allow; returns it read back."""
    out = _out(spark, out_dir, "publishable")
    extract = disclosure.publishable_revenue(filters.completed_orders(cleaned(spark, data_dir)), min_customers=min_customers)
    csv_files.write_csv(extract, f"{out}/publishable_revenue")
    return csv_files.read_csv(spark, f"{out}/publishable_revenue", extract.schema)


def write_raw_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw export's 11 order columns as CSV; returns it read back with their types."""
    out = _out(spark, out_dir, "raw_csv")
    csv_files.write_csv(read_order_export(spark, data_dir).select(*ORDER_COLUMNS), f"{out}/raw_csv")
    return csv_files.read_csv(spark, f"{out}/raw_csv", ORDER_SCHEMA)


def query_table(spark: SparkSession, data_dir: str, sql: str = "SELECT * FROM category_change",
                out_dir: str | None = None, table: str = PUBLISHED_TABLE) -> DataFrame:
    """Run SQL text over the published cleaned orders and the report views made from them.

    The views are named like the reports in ``REPORTS``.
    """
    out = _out(spark, out_dir, "query_table")
    published = publish_cleaned(spark, cleaned(spark, data_dir), f"{out}/table", table)
    return run_sql(spark, sql, **report_views(published))


REPORTS = ["quarter_summary", "category_change", "volume_vs_aov", "segment_quarter_revenue", "top_customers"]


def report_views(published: DataFrame) -> dict[str, DataFrame]:
    """The five reports over cleaned orders, by name."""
    done = filters.completed_orders(published)
    known = filters.known_customers(done)
    return {
        "quarter_summary": compare.quarter_summary(done),
        "category_change": compare.category_change(done),
        "volume_vs_aov": compare.volume_vs_aov(done),
        "segment_quarter_revenue": segments.segment_quarter_revenue(known),
        "top_customers": segments.top_customers(known),
    }


def _as_report(name: str, df: DataFrame) -> DataFrame:
    order = F.monotonically_increasing_id()
    return df.select(F.lit(name).alias("report"), order.alias("row"), F.to_json(F.struct(*df.columns)).alias("values"))


def sql_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   table: str = PUBLISHED_TABLE) -> DataFrame:
    """Publish the cleaned orders and run the five report queries against the table.

    Returns one row per report row: report name, row number within the report and the
    row's values as JSON.
    """
    out = _out(spark, out_dir, "sql_report_job")
    published = publish_cleaned(spark, cleaned(spark, data_dir), f"{out}/table", table)
    run_sql(spark, "SELECT 1", **report_views(published))
    results = {name: spark.sql(f"SELECT * FROM {name}") for name in REPORTS}
    parts = [_as_report(n, results[n].coalesce(1)) for n in REPORTS]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def analysis_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis script: profile the raw export, clean it, then trend, comparison,
    volume-value matrices and segment comparison.

    The cleaned orders are written once so that every section reads them instead
    of cleaning again.  Returns one row per report line: section, row number and the
    row's values as JSON; ``print_report`` prints it.
    """
    raw = read_order_export(spark, data_dir)
    tidy = materialized(cleaned(spark, data_dir))
    done = filters.completed_orders(tidy)
    known = filters.known_customers(done)
    sections = [
        ("shape", profiling.profile_shape(raw)),
        ("nulls", profiling.profile_nulls(raw)),
        ("duplicate_rows", profiling.count_duplicate_rows(raw)),
        ("duplicate_order_ids", profiling.count_duplicate_keys(raw)),
        ("nulls_after_cleaning", profiling.profile_nulls(tidy, sort=False)),
        ("monthly_revenue", compare.monthly_revenue(done)),
        ("total_period_change", compare.total_period_change(done)),
        ("category_change", compare.category_change_aligned(done)),
        ("order_count_matrix", compare.order_count_matrix(done)),
        ("aov_matrix", compare.aov_matrix(done)),
        ("segment_change", segments.segment_change(known)),
    ]
    parts = [_as_report(n, df.coalesce(1)) for n, df in sections]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def print_report(report: DataFrame) -> None:
    """Print a report made by the report jobs (small: one line per report row)."""
    current = None
    for r in report.orderBy("report", "row").toLocalIterator():
        if r["report"] != current:
            current = r["report"]
            print(f"\n== {current}")
        print("  ", json.loads(r["values"]))


# --- export files -------------------------------------------------------------------------


def load_export_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw CSV export lines; write accepted rows, quarantine and per-file counts.

    Returns the accepted rows read back: file_name, line_no and the 11 order columns.
    """
    out = _out(spark, out_dir, "export_files")
    judged = export_lines.judge_lines(read_table(spark, data_dir, "export_lines"))
    judged.write.mode("overwrite").parquet(f"{out}/judged")
    stored = spark.read.parquet(f"{out}/judged")
    export_lines.rejected_lines(stored).write.mode("overwrite").parquet(f"{out}/quarantine")
    export_lines.file_counts(stored).write.mode("overwrite").parquet(f"{out}/counts")
    return export_lines.accepted_rows(stored)


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, accepted and rejected data lines, byte-order mark and CRLF."""
    return export_lines.export_file_summary(read_table(spark, data_dir, "export_lines"))


def clean_export_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           table: str = "cleaned_export_orders") -> DataFrame:
    """Load the export files, quarantine bad lines and clean the accepted rows into a table."""
    out = _out(spark, out_dir, "clean_export_files")
    accepted = load_export_files(spark, data_dir, out_dir=f"{out}/load")
    rows = accepted.select(*ORDER_COLUMNS)
    return publish_cleaned(spark, clean(rows), f"{out}/table", table)


def clean_csv_folder(spark: SparkSession, csv_path: str, out_dir: str | None = None,
                     table: str = "cleaned_csv_orders") -> DataFrame:
    """Clean a folder of CSV export files into a table partitioned by year and quarter.

    Records that don't fit go to ``quarantine`` with file name, text and reason, and
    ``counts`` holds the accepted and rejected records of each file.  A rerun with the
    same ``out_dir`` replaces its earlier outputs.
    """
    out = _out(spark, out_dir, "clean_csv_folder")
    csv_exports.read_export_folder(spark, csv_path).write.mode("overwrite").parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    rejected = judged.where("reason is not null").select("file_name", "text", "reason")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    export_lines.file_counts(judged).write.mode("overwrite").parquet(f"{out}/counts")
    return publish_cleaned(spark, clean(judged.where("reason is null").select(*ORDER_COLUMNS)), f"{out}/table", table)


# --- catalog, upserts, generators -------------------------------------------------------


def validate_orders_against_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned orders whose product, category or price disagree with the catalog; written to a quarantine."""
    out = _out(spark, out_dir, "catalog_check")
    flagged = catalog.validate_orders_against_catalog(
        cleaned(spark, data_dir), read_table(spark, data_dir, "product_catalog"))
    flagged.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def upsert_latest_orders(spark: SparkSession, data_dir: str, batches: int = 4, out_dir: str | None = None) -> DataFrame:
    """Merge the raw export into a current-orders table in ``batches`` export-time batches.

    Batches are consecutive ranges of exported_at (cut at approximate quantiles); each
    is merged with ``operators.upsert.merge_latest``.  Returns the final table.
    """
    out = _out(spark, out_dir, "current_orders")
    raw = read_order_export(spark, data_dir)
    micros = F.unix_micros("exported_at")
    cuts = raw.select(micros.alias("t")).approxQuantile("t", [i / batches for i in range(1, batches)], 0.001)
    bounds = [None] + sorted(set(int(c) for c in cuts)) + [None]
    table = None
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (micros > F.lit(lo))
        if hi is not None:
            cond = cond & (micros <= F.lit(hi))
        table = upsert.merge_latest(spark, f"{out}/table", raw.where(cond))
    return table.select(*RAW_COLUMNS)


def inject_outliers(spark: SparkSession, data_dir: str, column: str = "unit_price", rate: float = 0.01,
                    factor: float = 100.0, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    """Cleaned orders with a random share of ``column`` multiplied by ``factor``."""
    return synth.inject_outliers(cleaned(spark, data_dir), column, rate, factor, seed)


def thin_rows(spark: SparkSession, data_dir: str, rate: float = 0.55, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    """Cleaned orders with a random share of Fashion and Beauty orders of August-September 2024 dropped."""
    return synth.thin_rows(cleaned(spark, data_dir), None, rate, seed)


def mix_date_formats(spark: SparkSession, data_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    """Cleaned orders with order_date written as text in three formats."""
    return synth.mix_date_formats(cleaned(spark, data_dir), seed=seed)


def inject_nulls(spark: SparkSession, data_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    """Cleaned orders with customer, price and quantity nulled at set rates."""
    return synth.inject_nulls(cleaned(spark, data_dir), seed=seed)


def inject_duplicates(spark: SparkSession, data_dir: str, fraction: float = 0.02,
                      seed: int = synth.DEFAULT_SEED) -> DataFrame:
    """Cleaned orders plus exact copies of a random share of them."""
    return synth.inject_duplicates(cleaned(spark, data_dir), fraction, seed)


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    """Cleaned orders in a seeded random order with their shuffle key."""
    return synth.shuffle_rows(cleaned(spark, data_dir), seed)


def synthesize_dirty_orders(spark: SparkSession, data_dir: str, seed: int = synth.DEFAULT_SEED) -> DataFrame:
    """A raw-shaped dirty export with planted defects and decline, built from the cleaned orders."""
    return synth.synthesize_dirty_orders(cleaned(spark, data_dir), seed)


def grow_order_export(spark: SparkSession, data_dir: str, copies: int = 3) -> DataFrame:
    """The raw export ``copies`` times over, with new orders and customers in every further copy."""
    return synth.grow_orders(read_order_export(spark, data_dir), copies)
