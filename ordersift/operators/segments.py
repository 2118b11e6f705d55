"""Customer spend, spend segments and customer rankings.

Two tercile rules are kept apart:

* ``ntile_segments`` balances counts: customers sorted by spend (ties by id) are cut
  into three consecutive groups whose sizes differ by at most one, extra customers
  going to the first groups;
* ``quantile_segments`` cuts by value at the interpolated 1/3 and 2/3 quantiles of
  spend, so ties stay together and a value on an edge falls in the lower group.

Both read exact global ranks from ``ordering.with_positions`` instead of a window over
one partition, so no task ever holds all customers.  Segment revenue reports first
sum orders per customer, so the join to segments is one-to-one and a customer with a
third of all orders costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.functions.money import as_money, exact_sum, percent_change, rounded, to_double
from ordersift.operators.joins import join_lookup
from ordersift.operators.ordering import with_positions
from ordersift.schema import BASE_MONTHS, BASE_QUARTER, CLEAN_COLUMNS, CURRENT_MONTHS, CURRENT_QUARTER, SEGMENT_LABELS


def customer_spend(known: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """customer_id, total_spend (0 when all revenue is null), order_count, plus ``extra`` aggregates.

    Extra per-customer aggregates (period sums, row counts) ride along so that segment
    reports need no join back to the order rows.
    """
    aggs = [
        to_double(F.coalesce(exact_sum("revenue"), F.lit(0))).alias("total_spend"),
        F.count(F.lit(1)).alias("order_count"),
    ] + [c.alias(n) for n, c in (extra or {}).items()]
    return known.groupBy("customer_id").agg(*aggs)


def customer_lifetime_value(known: DataFrame) -> DataFrame:
    """Total spend per identified customer, highest first, ties by customer_id."""
    return customer_spend(known).select("customer_id", "total_spend").orderBy(
        F.col("total_spend").desc(), F.col("customer_id")
    )


def _ranked_spend(spend: DataFrame) -> DataFrame:
    order = [F.col("total_spend").asc_nulls_first(), F.col("customer_id").asc_nulls_first()]
    return with_positions(spend, order, name="_rank")


def ntile_bucket(rank: Column, n: Column, k: int) -> Column:
    """The NTILE(k) bucket (1..k) of 1-based rank ``rank`` among ``n`` rows."""
    size = F.floor(n / k)
    extra = n - size * k
    big = (size + 1) * extra
    return F.when(rank <= big, F.floor((rank - 1) / (size + 1)) + 1).otherwise(
        F.floor((rank - 1 - extra) / size) + 1
    ).cast("int")


def ntile_segments(spend: DataFrame, labels: Sequence[str] = SEGMENT_LABELS) -> DataFrame:
    """Equal-count spend groups: customer_id, total_spend, segment."""
    ranked = _ranked_spend(spend)
    n = ranked.agg(F.count(F.lit(1))).scalar()
    bucket = ntile_bucket(F.col("_rank"), n, len(labels))
    keep = [c for c in spend.columns]
    return ranked.select(*keep, F.element_at(F.array(*[F.lit(x) for x in labels]), bucket).alias("segment"))


def exact_quantiles(ranked: DataFrame, rank: str, value: str, fractions: Sequence[tuple[int, int]]) -> list[float | None]:
    """Quantiles at exact fractions a/b of ``value``, interpolating at position q x (n - 1).

    ``ranked`` carries a 1-based ``rank`` over ``value``; only the at most two rows
    around each position are read back.
    """
    n = ranked.count()
    if n == 0:
        return [None for _ in fractions]
    spots = []
    for a, b in fractions:
        num = (n - 1) * a
        lo = num // b
        spots.append((lo, num % b, b))
    wanted = sorted({lo + 1 for lo, _, _ in spots} | {min(lo + 2, n) for lo, _, _ in spots})
    values = {r[rank]: r[value] for r in ranked.where(F.col(rank).isin(wanted)).select(rank, value).collect()}
    out = []
    for lo, rem, b in spots:
        low = values[lo + 1]
        if rem == 0:
            out.append(low)
        else:
            high = values[min(lo + 2, n)]
            out.append(low + (high - low) * rem / b)
    return out


def quantile_segments(spend: DataFrame, labels: Sequence[str] = SEGMENT_LABELS) -> DataFrame:
    """Value terciles: Low if spend <= e1, Mid if <= e2, else High; lowest label wins on ties."""
    ranked = _ranked_spend(spend)
    k = len(labels)
    edges = exact_quantiles(ranked, "_rank", "total_spend", [(i, k) for i in range(1, k)])
    s = F.col("total_spend")
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        cond = s <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    segment = F.lit(labels[-1]) if expr is None else expr.otherwise(F.lit(labels[-1]))
    return ranked.select(*spend.columns, segment.alias("segment"))


def join_segments(known: DataFrame, segments: DataFrame) -> DataFrame:
    """Orders with their customer's segment; orders without a segment are dropped."""
    seg = segments.select("customer_id", "segment")
    return join_lookup(known, seg, "customer_id", "inner").select(*CLEAN_COLUMNS, "segment")


def lookup_segments(known: DataFrame, segments: DataFrame) -> DataFrame:
    """Orders labelled with their customer's segment; null when the customer has none."""
    seg = segments.select("customer_id", "segment")
    return join_lookup(known, seg, "customer_id", "left").select(*CLEAN_COLUMNS, "segment")


def segment_quarter_revenue(
    known: DataFrame, quarters: Sequence[int] = (BASE_QUARTER, CURRENT_QUARTER)
) -> DataFrame:
    """Revenue (2 dp) per equal-count segment and quarter, all years pooled.

    One pass sums each customer's spend over all dates and revenue per quarter; the
    customer table is ranked into segments and summed per segment.  A (segment,
    quarter) pair appears when the segment has rows in that quarter.
    """
    q = F.col("quarter")
    extra = {}
    for x in quarters:
        extra[f"_n{x}"] = F.count_if(q == x)
        extra[f"_s{x}"] = F.sum(F.when(q == x, as_money("revenue")))
    seg = ntile_segments(customer_spend(known, extra))
    per_segment = seg.groupBy("segment").agg(
        *[F.sum(f"_n{x}").alias(f"_n{x}") for x in quarters], *[F.sum(f"_s{x}").alias(f"_s{x}") for x in quarters]
    )
    rows = F.array(*[
        F.struct(F.lit(int(x)).alias("quarter"), F.col(f"_n{x}").alias("_n"), F.col(f"_s{x}").alias("_s"))
        for x in quarters
    ])
    return (
        per_segment.select("segment", F.inline(rows))
        .where(F.col("_n") > 0)
        .select("segment", F.col("quarter").cast("int"), rounded(F.col("_s")).alias("revenue"))
        .orderBy("segment", "quarter")
    )


def segment_change(
    known: DataFrame,
    base: Sequence[str] = BASE_MONTHS,
    current: Sequence[str] = CURRENT_MONTHS,
) -> DataFrame:
    """Base versus current month-list revenue per value-quantile segment, change_pct unrounded.

    A segment without rows in a period has null there; the change is null when a side
    is null or the base is 0.  Nulls sort last.  Per-customer period sums are taken in
    the same pass as spend, so no order row is joined to its segment.
    """
    m = F.col("month")
    in_b, in_c = m.isin(list(base)), m.isin(list(current))
    extra = {
        "_bn": F.count_if(in_b), "_bs": F.sum(F.when(in_b, as_money("revenue"))),
        "_cn": F.count_if(in_c), "_cs": F.sum(F.when(in_c, as_money("revenue"))),
    }
    seg = quantile_segments(customer_spend(known, extra))
    sums = (
        seg.groupBy("segment")
        .agg(
            F.sum("_bn").alias("_bn"), F.sum("_bs").alias("_bs"), F.sum("_cn").alias("_cn"), F.sum("_cs").alias("_cs")
        )
        .where((F.col("_bn") > 0) | (F.col("_cn") > 0))
        .select(
            "segment",
            F.when(F.col("_bn") > 0, F.coalesce(F.col("_bs"), F.lit(0))).alias("_b"),
            F.when(F.col("_cn") > 0, F.coalesce(F.col("_cs"), F.lit(0))).alias("_c"),
        )
    )
    return sums.select(
        "segment",
        to_double(F.col("_b")).alias("base_revenue"),
        to_double(F.col("_c")).alias("current_revenue"),
        percent_change(F.col("_b"), F.col("_c")).alias("change_pct"),
    ).orderBy(F.col("change_pct").asc_nulls_last(), F.col("segment"))


def top_customers(known: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest rounded lifetime revenue, ties by customer_id."""
    return (
        known.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), rounded(exact_sum("revenue")).alias("lifetime_revenue"))
        .orderBy(F.col("lifetime_revenue").desc_nulls_last(), F.col("customer_id"))
        .limit(k)
    )


def new_vs_returning_revenue(known: DataFrame) -> DataFrame:
    """Per year and quarter: customers, orders and revenue of new versus returning customers.

    A customer is "New" in the quarter of their first completed order and "Returning"
    in every later one, which tells revenue lost to fewer first orders from revenue
    lost to churn.  Rows are first summed per (customer, year, quarter), combined
    map-side, so the per-customer window that finds the first quarter sees at most one
    row per quarter, however many orders a single customer places.
    """
    per_quarter = known.groupBy("customer_id", "year", "quarter").agg(
        exact_sum("revenue").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    period = F.col("year") * 10 + F.col("quarter")
    first = F.min(period).over(Window.partitionBy("customer_id"))
    typed = per_quarter.withColumn(
        "customer_type", F.when(period == first, F.lit("New")).otherwise(F.lit("Returning")))
    return typed.groupBy("year", "quarter", "customer_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_n").alias("orders"),
        to_double(F.coalesce(F.sum("_rev"), F.lit(0))).alias("revenue"),
    ).orderBy("year", "quarter", "customer_type")
