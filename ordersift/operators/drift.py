"""Comparing each month's export with the months before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersift.functions.dates import utc_date
from ordersift.functions.money import ratio
from ordersift.schema import LABEL_COLUMNS
from ordersift.session import staged


def export_drift(
    rows: DataFrame, labels: Sequence[str] = LABEL_COLUMNS, numbers: Sequence[str] = ("unit_price", "quantity")
) -> DataFrame:
    """How far each column's values in a month of ``exported_at`` (UTC) are from those of all earlier months.

    ``distance`` is 0 for the same mix and 1 for no value in common: for labels half the summed difference
    of the values' shares, for numbers the largest difference between the shares of values up to any x.
    ``new_value_share`` says how many of the month's labels no earlier month had.  Both are null where the
    month or the earlier ones have no value.

    Rows are counted per month and value first.  What follows grows with the distinct values times the months.
    """
    month = F.date_format(utc_date("exported_at"), "yyyy-MM").alias("month")

    def cell(column: str):
        label, number = (F.col(column), F.lit(None)) if column in labels else (F.lit(None), F.col(column))
        return F.struct(F.lit(column).alias("column_name"), label.cast("string").alias("label"), number.cast("double").alias("number"))

    counts = staged(
        rows.select(month, F.explode(F.array(*[cell(c) for c in [*labels, *numbers]])).alias("cell"))
        .groupBy("month", "cell.column_name", "cell.label", "cell.number")
        .agg(F.count(F.lit(1)).alias("n")),
        "monthly-values",
    )
    missing = F.col("label").isNull() & F.col("number").isNull()
    totals = counts.groupBy("month", "column_name").agg(
        F.sum("n").alias("rows"), ratio(F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)), F.sum("n")).alias("null_share")
    )

    # Every value gets a row in every month, so that values missing from a month count, too.
    months = sorted(r["month"] for r in counts.select("month").distinct().collect() if r["month"])
    value = ["column_name", "label", "number"]
    in_month = F.map_from_entries(F.collect_list(F.struct("month", "n")))
    each = (
        counts.where(~missing & F.col("month").isNotNull())
        .groupBy(*value)
        .agg(in_month.alias("known"))
        .select(*value, "known", F.explode(F.array(*map(F.lit, months)).cast("array<string>")).alias("month"))
        .select(*value, "month", F.coalesce(F.try_element_at("known", F.col("month")), F.lit(0)).alias("n"))
    )
    before = Window.partitionBy(*value).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("month", "column_name")
    upto = whole.orderBy("number", "label").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = each.withColumn("old", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumns(
        {
            "apart": F.abs(ratio(F.col("n"), F.sum("n").over(whole)) - ratio(F.col("old"), F.sum("old").over(whole))),
            "apart_upto": F.abs(
                ratio(F.sum("n").over(upto), F.sum("n").over(whole)) - ratio(F.sum("old").over(upto), F.sum("old").over(whole))
            ),
        }
    )
    is_label = F.col("column_name").isin(list(labels))
    unseen = ratio(F.sum(F.when(F.col("old") == 0, F.col("n")).otherwise(0)), F.sum("n"))
    distances = shares.groupBy("month", "column_name").agg(
        F.when(is_label, F.sum("apart") / 2).otherwise(F.max("apart_upto")).alias("distance"),
        F.when(is_label & (F.sum("old") > 0), unseen).alias("new_value_share"),
    )
    return totals.join(distances, ["month", "column_name"], "left").orderBy("month", "column_name")
