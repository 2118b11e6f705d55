"""Working beside columns whose names aren't known beforehand."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_only(df: DataFrame, columns: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on ``columns`` of ``df``; the other ones pass by in a struct, whatever they are called.

    The result has the columns of ``df`` in their order and then those that ``work`` adds, renamed if
    their names are taken.
    """
    others = [c for c in df.columns if c not in columns]
    if not others:
        return work(df)
    apart = "_others"
    done = work(df.select(*columns, F.struct(*[F.col(f"`{c}`") for c in others]).alias(apart)))
    new = [c for c in done.columns if c not in columns and c != apart]
    given = [F.col(c) if c in columns else F.col(apart)[c].alias(c) for c in df.columns]
    return done.select(*given, *[F.col(c).alias(free_name(df, c)) for c in new])
