"""Planting defects in a clean order table, to test cleaning and analysis at any scale.

Each operator draws per row from ``functions.draws.uniform``: a hash of a seed, a
per-purpose salt and the row's key, which rests on the row's values and its number
among equal rows.  Draws are therefore independent, repeatable and do not depend on how
rows are partitioned.  Operators that follow one another share the keys if
``repeats.with_row_key`` adds them first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.draws import uniform
from ordersift.operators.dealing import sort_out
from ordersift.operators.repeats import ROW_KEY, with_row_key
from ordersift.schema import LABEL_COLUMNS, ORDER_COLUMNS

DEFAULT_SEED = 42


def _planted(plant: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give a generator rows with keys, and take away those that its input did not have."""

    @wraps(plant)
    def run(df: DataFrame, *args, **options) -> DataFrame:
        if ROW_KEY in df.columns:
            return plant(df, *args, **options)
        return plant(with_row_key(df), *args, **options).drop(ROW_KEY)

    return run


def _u(seed: int, salt: str) -> Column:
    """The row's draw for ``salt``."""
    return uniform(seed, salt, [ROW_KEY])


@_planted
def inject_outliers(df: DataFrame, column: str = "unit_price", rate: float = 0.01, factor: float = 100.0,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Multiply each non-null value of ``column`` by ``factor`` with probability ``rate``."""
    c = F.col(column)
    hit = c.isNotNull() & (_u(seed, f"outlier:{column}") < rate)
    return df.withColumn(column, F.when(hit, c * F.lit(factor)).otherwise(c))


def default_thin_condition() -> Column:
    """Fashion or Beauty orders in August or September 2024: the planted decline."""
    return F.col("category").isin("Fashion", "Beauty") & F.col("month").isin("2024-08", "2024-09")


@_planted
def thin_rows(df: DataFrame, condition: Column | None = None, rate: float = 0.55,
              seed: int = DEFAULT_SEED) -> DataFrame:
    """Drop each row matching ``condition`` with probability ``rate``; a null condition keeps the row."""
    cond = F.coalesce(condition if condition is not None else default_thin_condition(), F.lit(False))
    return df.where(~(cond & (_u(seed, "thin") < rate)))


# Date text formats planted by mix_date_formats: (name, Spark pattern, default share).
DATE_TEXT_FORMATS = [
    ("iso", "yyyy-MM-dd", 0.595),
    ("month_first", "MM-dd-yyyy", 0.255),
    ("day_first", "dd/MM/yyyy", 0.15),
]


@_planted
def mix_date_formats(df: DataFrame, column: str = "order_date", weights: Sequence[float] | None = None,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Render a date column as text, each row in one format drawn with the given shares."""
    shares = list(weights) if weights is not None else [w for _, _, w in DATE_TEXT_FORMATS]
    u = _u(seed, f"dates:{column}")
    expr, cum = None, 0.0
    for (_, pattern, _), share in zip(DATE_TEXT_FORMATS, shares):
        cum += share
        text = F.date_format(F.col(column), pattern)
        expr = F.when(u < cum, text) if expr is None else expr.when(u < cum, text)
    last = F.date_format(F.col(column), DATE_TEXT_FORMATS[-1][1])
    return df.withColumn(column, expr.otherwise(last))


DEFAULT_NULL_RATES = {"customer_id": 0.04, "unit_price": 0.03, "quantity": 0.02}


@_planted
def inject_nulls(df: DataFrame, rates: Mapping[str, float] | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Null each listed column independently with its rate (one salt per column)."""
    rates = dict(rates if rates is not None else DEFAULT_NULL_RATES)
    draws = {c: _u(seed, f"null:{c}") for c in rates}
    return df.withColumns({c: F.when(draws[c] >= rate, F.col(c)) for c, rate in rates.items()})


@_planted
def inject_duplicates(df: DataFrame, fraction: float = 0.02, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every row once, plus an exact copy of each row chosen with probability ``fraction``."""
    # A copy gets a key of its own, so that a later shuffle doesn't put it next to its original.
    copies = df.where(_u(seed, "duplicate") < fraction).withColumn(ROW_KEY, F.xxhash64(ROW_KEY, F.lit("copy")))
    return df.unionByName(copies)


@_planted
def shuffle_rows(df: DataFrame, seed: int = DEFAULT_SEED, key: str = "shuffle_key") -> DataFrame:
    """Rows in a seeded pseudo-random order, with the per-row sort key in [0, 1) returned."""
    return sort_out(df.withColumn(key, _u(seed, "shuffle")), key)


@_planted
def dirty_labels(df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, rate: float = 0.1,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Re-spell a share of the labels: lower or upper case, or padded with a space or tab."""
    out = {}
    for c in columns:
        u = _u(seed, f"label:{c}")
        x = F.col(c)
        out[c] = (F.when(u < rate * 0.4, F.lower(x))
                  .when(u < rate * 0.7, F.upper(x))
                  .when(u < rate * 0.85, F.concat(x, F.lit(" ")))
                  .when(u < rate, F.concat(F.lit("\t"), x))
                  .otherwise(x))
    return df.withColumns(out)


@_planted
def abbreviate_countries(df: DataFrame, rate: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write a share of full country names as their abbreviations (USA, UK)."""
    u = _u(seed, "country-alias")
    c = F.col("country")
    return df.withColumn(
        "country",
        F.when((c == "United States") & (u < rate), F.lit("USA"))
        .when((c == "United Kingdom") & (u < rate), F.lit("UK"))
        .otherwise(c),
    )


def synthesize_dirty_orders(clean: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A raw-shaped export with planted defects and a planted decline, from cleaned orders.

    Starting from real cleaned rows keeps the joint distribution of categories,
    products, prices and dates; the defects are then planted in order: the Fashion and
    Beauty decline, price outliers, mixed date formats, missing values, dirty label
    spellings and country abbreviations, exact duplicates and a seeded shuffle.
    The output has the 11 raw order columns, all as the cleaning job receives them.
    """
    df = with_row_key(clean.select(*ORDER_COLUMNS, "month"))
    df = thin_rows(df, seed=seed)
    df = inject_outliers(df, seed=seed)
    df = df.drop("month")
    df = mix_date_formats(df, seed=seed)
    df = inject_nulls(df, seed=seed)
    df = abbreviate_countries(df, seed=seed)
    df = dirty_labels(df, seed=seed)
    df = inject_duplicates(df, seed=seed)
    return shuffle_rows(df, seed=seed).drop("shuffle_key", ROW_KEY)


def grow_orders(raw: DataFrame, copies: int = 3, hot_share: float = 0.01) -> DataFrame:
    """``raw`` repeated ``copies`` times; further copies get order and customer ids of their own.

    Equal ids get equal new ids within a copy, so repeated rows and conflicting exports stay as
    frequent.  Customers with at least ``hot_share`` of the rows, of whom there are few, keep
    their id in every copy.  New ids are longer than any given one, so they can't clash.
    """
    seen = raw.agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.length("order_id")).alias("order"), F.max(F.length("customer_id")).alias("customer")
    ).first()
    counts = raw.where("customer_id is not null").groupBy("customer_id").count()
    hot = [r[0] for r in counts.where(F.col("count") >= hot_share * max(seen["rows"], 1)).collect()]
    copy = F.col("_copy")

    def renamed(column: str, longest: int | None) -> Column:
        return F.concat(F.lpad(copy.cast("string"), max(longest or 0, 9), "0"), F.lit("-"), F.col(column))

    many = raw.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    order = F.when(copy == 0, F.col("order_id")).otherwise(renamed("order_id", seen["order"]))
    same = (copy == 0) | F.col("customer_id").isin(hot)
    customer = F.when(same, F.col("customer_id")).otherwise(renamed("customer_id", seen["customer"]))
    return many.withColumns({"order_id": order, "customer_id": customer}).select(*raw.columns)
