"""Keeping cleaned orders and monthly revenue current while the export streams in.

The stream drops exact repeats of the 11 order columns with a stateful
``dropDuplicates`` (re-exports included, however late), applies the row-local
cleaning steps, and after each micro-batch brings up to date:

* ``rows``: the dated, cleaned rows with their raw price, appended;
* ``price_counts``: (category, price, rows) over all distinct rows, undated and
  cancelled included, from which the category median and 99th percentile are read;
* ``month_cells`` (monthly revenue only): completed rows summed per (month,
  category, raw price, quantity).

The state remembers a 16-byte digest of each distinct row, kept in RocksDB.

Price repair depends on every row so far, so writing repaired rows would mean writing
all of them again after each batch.  Instead each batch writes its statistics, one row
per category, last; the cleaned table is a view of that name, which repairs the rows of
finished batches by the statistics of the last one.  So anyone who queries the table
during a batch sees it as it was after the batch before.  Monthly revenue is recomputed
from the small ``month_cells`` summary after each batch.  Late rows are never dropped:
nothing here uses a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersift.functions.money import as_money, to_double
from ordersift.operators.cleaning import apply_price_stats, price_counts, price_stats, standardize
from ordersift.schema import COMPLETED_STATUSES, ORDER_COLUMNS, OUTLIER_FACTOR
from ordersift.session import path_exists
from ordersift.streaming.batches import add_counts, row_digest, state_on_disk, write_batch

COUNTS_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("unit_price", T.DoubleType()),
    T.StructField("_rows", T.LongType()),
])
CELLS_SCHEMA = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()), T.StructField("quantity", T.DoubleType()),
    T.StructField("_rows", T.LongType()),
])


def _distinct_clean_rows(source: DataFrame) -> DataFrame:
    named = source.select(*ORDER_COLUMNS, row_digest(ORDER_COLUMNS).alias("_row"))
    return standardize(named.dropDuplicates(["_row"]).drop("_row"))


# The cleaned orders as of the last finished batch: a missing price is its category's median, and so
# is one above the limit for outliers.
CURRENT_ORDERS = """
WITH last AS (SELECT max(batch_id) AS batch_id FROM parquet.`{folder}/price_stats`),
stats AS (SELECT s.* FROM parquet.`{folder}/price_stats` s JOIN last USING (batch_id)),
filled AS (
    SELECT r.*, coalesce(r.unit_price, s._median) AS price, s._median, s._upper
    FROM parquet.`{folder}/rows` r LEFT JOIN stats s ON s.category = r.category
    WHERE r.batch_id <= (SELECT batch_id FROM last)
),
repaired AS (SELECT *, CASE WHEN price > {factor}D * _upper THEN _median ELSE price END AS repaired_price FROM filled)
SELECT order_id, customer_id, order_date, category, product_name, repaired_price AS unit_price, quantity, country,
       payment_method, channel, order_status, repaired_price * quantity AS revenue, date_format(order_date, 'yyyy-MM') AS month,
       CAST(quarter(order_date) AS INT) AS quarter, CAST(year(order_date) AS INT) AS year
FROM repaired
"""


def _current_orders(out_dir: str) -> str:
    return CURRENT_ORDERS.format(folder=out_dir, factor=OUTLIER_FACTOR)


def run_incremental_clean(source: DataFrame, out_dir: str, *, table: str | None = None, available_now: bool = True):
    """Start (or resume) the stream that keeps the cleaned-orders table current.

    ``table`` names the table for SQL.  It is there from the first finished batch on, and again as soon
    as a stopped stream is resumed.
    """
    spark = source.sparkSession

    def name_table() -> None:
        if table:
            spark.sql(f"CREATE OR REPLACE VIEW {table} AS {_current_orders(out_dir)}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counts = add_counts(price_counts(batch), f"{out_dir}/price_counts", batch_id, COUNTS_SCHEMA)
        write_batch(batch.where(F.col("order_date").isNotNull()), f"{out_dir}/rows", batch_id)
        batch.unpersist()
        # In one file, so that it appears at once.
        write_batch(price_stats(counts).coalesce(1), f"{out_dir}/price_stats", batch_id)
        name_table()

    if path_exists(spark, f"{out_dir}/price_stats"):
        name_table()
    return _start(_distinct_clean_rows(source), sink, out_dir, available_now)


def read_incremental_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned-orders table as of the last finished batch (15 cleaned columns)."""
    return spark.sql(_current_orders(out_dir))


def monthly_revenue_from_cells(cells: DataFrame, stats: DataFrame) -> DataFrame:
    """month, revenue from (month, category, price, quantity, rows) cells and price statistics."""
    repaired = apply_price_stats(cells, stats)
    value = as_money(F.col("unit_price") * F.col("quantity")) * F.col("_rows")
    return (repaired.groupBy("month").agg(to_double(F.coalesce(F.sum(value), F.lit(0))).alias("revenue"))
            .orderBy("month"))


def run_monthly_revenue(source: DataFrame, out_dir: str, *, available_now: bool = True):
    """Start (or resume) the stream that keeps completed revenue per order month current."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counts = add_counts(price_counts(batch), f"{out_dir}/price_counts", batch_id, COUNTS_SCHEMA)
        done = batch.where(F.col("order_date").isNotNull() & F.col("order_status").isin(COMPLETED_STATUSES))
        cells = (done.withColumn("month", F.date_format("order_date", "yyyy-MM"))
                 .groupBy("month", "category", "unit_price", "quantity").agg(F.count(F.lit(1)).alias("_rows")))
        all_cells = add_counts(cells, f"{out_dir}/month_cells", batch_id, CELLS_SCHEMA)
        batch.unpersist()
        monthly_revenue_from_cells(all_cells, price_stats(counts)).write.mode("overwrite").parquet(f"{out_dir}/result")

    return _start(_distinct_clean_rows(source), sink, out_dir, available_now)


def read_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Completed revenue per order month as of the last finished batch."""
    return spark.read.parquet(f"{out_dir}/result").select("month", "revenue").orderBy("month")


def _start(stream: DataFrame, sink, out_dir: str, available_now: bool):
    writer = (stream.writeStream.outputMode("append").foreachBatch(sink)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    with state_on_disk(stream.sparkSession):
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query
