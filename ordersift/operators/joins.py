"""Joining a large table to a lookup whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.session import staged

# A lookup is broadcast to every task only when it has at most this many rows.
MAX_BROADCAST_ROWS = 100_000

# A key is hot when it has over one in this many of the rows, so there are fewer hot keys than this.
HOT_KEYS = 1_000


def distinct_at_most(df: DataFrame, columns: list[str], limit: int) -> int | None:
    """Number of distinct values of ``columns`` if it is at most ``limit``, else None.

    Reads only the named columns, so on a columnar table it is a cheap pass that bounds
    the size of any table keyed by those columns.
    """
    n = df.select(*columns).distinct().limit(limit + 1).count()
    return n if n <= limit else None


def join_lookup(
    big: DataFrame,
    lookup: DataFrame,
    on: list[str] | str,
    how: str = "left",
    *,
    rows_bound: int | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``lookup``, broadcasting the lookup only when it is proven small.

    ``rows_bound`` is a known upper bound on the lookup's rows (for example from
    ``distinct_at_most`` on its key); without one the lookup is counted.  A lookup
    above ``max_rows`` is joined with a shuffle instead, except for the rows of hot keys:
    these stay where they are and get a copy of their few lookup rows.  ``lookup`` has one
    row per key, and ``how`` is ``inner`` or ``left``.
    """
    rows = rows_bound if rows_bound is not None else lookup.count()
    if rows <= max_rows:
        return big.join(F.broadcast(lookup), on, how)
    keys = [on] if isinstance(on, str) else list(on)
    share = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") * HOT_KEYS > big.count())
    hot = F.broadcast(staged(share.select(*keys), "hot-keys"))
    few = F.broadcast(lookup.join(hot, keys, "left_semi"))
    apart = big.join(hot, keys, "left_semi").join(few, keys, how)
    return apart.unionByName(big.join(hot, keys, "left_anti").join(lookup, keys, how))
