"""Profiling a table: shape, schema, nulls, duplicates, summaries and data-quality reports.

Every profile is one aggregation (or one unpivot and aggregation) over the table, so
a wide table costs one pass and one job, not a job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.functions.dates import parse_mixed_date, utc_date
from ordersift.functions.money import exact_sum, ratio, to_double
from ordersift.operators.dealing import deal_out
from ordersift.schema import ORDER_COLUMNS
from ordersift.session import staged


def _unpivot_counts(df: DataFrame, columns: Sequence[str], prefix: str, expr) -> DataFrame:
    """One row per column: (column_name, position, <prefix>) from one aggregate pass."""
    aggs = [expr(c).alias(f"_{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"_{i}").cast("bigint").alias(prefix))
        for i, c in enumerate(columns)
    ])
    return one.select(F.inline(rows))


def profile_shape(df: DataFrame) -> DataFrame:
    """rows, columns: the table's row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def profile_schema(df: DataFrame) -> DataFrame:
    """column_name, position, data_type (Spark's simple type name), non_null count."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = _unpivot_counts(df, df.columns, "non_null", lambda c: F.count(F.col(c)))
    return counts.select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        F.element_at(F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))]), F.col("column_name")).alias("data_type"),
        "non_null",
    ).orderBy("position")


def profile_nulls(df: DataFrame, sort: bool = True) -> DataFrame:
    """column_name, null_count (true nulls only); most missing first, ties by position."""
    counts = _unpivot_counts(df, df.columns, "null_count", lambda c: F.count_if(F.col(c).isNull()))
    order = [F.col("null_count").desc(), F.col("position")] if sort else [F.col("position")]
    return counts.orderBy(*order).select("column_name", "null_count")


def count_duplicate_rows(df: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Rows beyond the first of each identical set of ``columns`` (null equals null)."""
    copies = deal_out(df.select(*columns), *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def count_duplicate_keys(df: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Rows whose key already occurred: rows minus distinct keys."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("duplicate_order_ids"))


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, p25, p50, p75: exact interpolated quartiles of the non-null values.

    Values are counted first and the counts dealt out by column and value range, so no
    task holds all values of a column.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    counts = (
        df.select(F.inline(F.array(*cells)))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, "column_name", "value").withColumn("part", F.spark_partition_id())
    placed = staged(ranged, "value-counts")
    column = Window.partitionBy("column_name")
    earlier = placed.groupBy("column_name", "part").agg(F.sum("n").alias("own")).select(
        "column_name", "part",
        (F.sum("own").over(column.orderBy("part")) - F.col("own")).alias("before"),
        F.sum("own").over(column).alias("total"),
    )
    running = F.sum("n").over(Window.partitionBy("column_name", "part").orderBy("value"))
    # One row per column and partition, so the broadcast side stays small.
    ends = placed.join(F.broadcast(earlier), ["column_name", "part"]).withColumn("end", F.col("before") + running)
    quartiles = []
    for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        at = (F.col("total") - 1) * share
        low = F.min(F.when(F.col("end") > F.floor(at), F.col("value")))
        high = F.min(F.when(F.col("end") > F.ceil(at), F.col("value")))
        quartiles.append((low + (high - low) * F.max(at - F.floor(at))).alias(name))
    return ends.groupBy("column_name").agg(*quartiles)


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float", "integer", "long", "decimal")]
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count(x).alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        ).alias(f"_{i}"))
    one = df.agg(*aggs)
    long = one.select(F.inline(F.array(*[F.col(f"_{i}") for i in range(len(columns))])))
    quartiles = F.broadcast(exact_quartiles(df, columns))  # one row per column
    return long.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, unique, top (ties: the greatest value) and freq per text column; nulls ignored.

    The table is unpivoted to (column, value), counted per value with map-side partial
    aggregation (so a value held by a third of all rows costs one row per task), and
    summarised per column.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for i, c in enumerate(columns)
    ]))).where(F.col("value").isNotNull())
    per_value = long.groupBy("position", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    top = F.max(F.struct(F.col("n"), F.col("value")))
    summary = per_value.groupBy("position", "column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"), top.alias("_top")
    )
    names = F.array(*[F.lit(c) for c in columns])
    base = df.sparkSession.range(1).select(F.posexplode(names).alias("position", "column_name"))
    return base.join(summary, ["position", "column_name"], "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
        F.col("_top.value").alias("top"),
        F.col("_top.n").cast("bigint").alias("freq"),
    ).orderBy("position")


def cleaning_quality_report(raw: DataFrame, cleaned: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Per column: nulls and distinct non-null values before and after cleaning.

    Both tables are unpivoted into one (side, column, value) table and counted in one
    aggregation, so the report costs one shuffle for both sides.
    """
    def long(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(side).alias("side"), F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                     F.col(c).cast("string").alias("value"))
            for i, c in enumerate(columns)
        ])))

    both = long(raw, "raw").unionByName(long(cleaned, "clean"))
    per_value = both.groupBy("side", "position", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_raw, is_clean, null = F.col("side") == "raw", F.col("side") == "clean", F.col("value").isNull()
    return per_value.groupBy("position", "column_name").agg(
        F.coalesce(F.sum(F.when(is_raw & null, F.col("n"))), F.lit(0)).alias("raw_nulls"),
        F.count_if(is_raw & ~null).alias("raw_distinct"),
        F.coalesce(F.sum(F.when(is_clean & null, F.col("n"))), F.lit(0)).alias("clean_nulls"),
        F.count_if(is_clean & ~null).alias("clean_distinct"),
    ).orderBy("position").select(
        "column_name", *[F.col(c).cast("bigint").alias(c) for c in ["raw_nulls", "raw_distinct", "clean_nulls", "clean_distinct"]]
    )


def conflicting_order_ids(df: DataFrame, key: str = "order_id", columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Keys exported with two or more different versions of ``columns``.

    rows: the key's rows; versions: distinct versions; statuses: sorted distinct raw
    order_status values.  Versions are counted after collapsing exact copies, so a key
    repeated many times costs one row per version.
    """
    versions = deal_out(df.select(*columns), *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(key)
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.sort_array(F.collect_set("order_status")).alias("statuses"),
        )
        .where(F.col("versions") >= 2)
        .select(key, F.col("rows").cast("bigint"), F.col("versions").cast("bigint"), "statuses")
        .orderBy(key)
    )


def late_rows_report(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per order month: rows, rows exported more than ``late_after_days`` late, and the maximum lateness."""
    d = parse_mixed_date("order_date")
    dated = raw.select(d.alias("_d"), F.col("exported_at")).where(F.col("_d").isNotNull())
    lateness = F.datediff(utc_date("exported_at"), F.col("_d"))
    return (
        dated.select(F.date_format("_d", "yyyy-MM").alias("month"), lateness.alias("_late"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_late") > late_after_days).alias("late_rows"),
            F.max("_late").cast("int").alias("max_lateness_days"),
        )
        .orderBy("month")
    )


def revenue_completeness(completed: DataFrame, after_days: Sequence[int] = (30, 90)) -> DataFrame:
    """How much of each month's revenue had reached the export when the month closed, and later.

    ``completed`` are completed orders with ``exported_at``, when they first reached the export.  A month
    closes at midnight UTC.  Prices are the repaired ones throughout, so only the arrival of rows
    makes a difference.  A month that looks weak but has a low ``share_at_close`` is late, not bad.
    """
    closes = F.unix_date(F.add_months(F.trunc("order_date", "month"), 1))
    # Microseconds since 1970 don't depend on the session's time zone.
    arrived = F.unix_micros("exported_at")

    def by(days: int) -> Column:
        in_time = arrived < (closes + days).cast("bigint") * 86_400_000_000
        return F.coalesce(exact_sum(F.when(in_time, F.col("revenue"))), F.lit(0))

    sums = completed.groupBy("month").agg(
        F.coalesce(exact_sum("revenue"), F.lit(0)).alias("final_revenue"),
        by(0).alias("revenue_at_close"),
        *[by(days).alias(f"revenue_after_{days}_days") for days in after_days],
    )
    share = ratio(F.col("revenue_at_close"), F.col("final_revenue"))
    amounts = [to_double(F.col(c)).alias(c) for c in sums.columns[1:]]
    return sums.select("month", *amounts, share.alias("share_at_close")).orderBy("month")


def approx_group_quantiles(df: DataFrame, column: str = "unit_price", by: str = "category",
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile per group with an exact count.

    ``percentile_approx`` keeps a bounded sketch per group, so a huge group costs no
    more memory than a small one; rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx(column, [0.5, 0.99], accuracy)
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(by, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
        .orderBy(by)
    )


def approx_distinct_per_group(df: DataFrame, value: str = "customer_id", by: str = "month",
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``value`` count per group (HyperLogLog++) with exact row counts."""
    return (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(value, rsd).alias("customers"))
        .select(by, "rows", "customers")
        .orderBy(by)
    )
