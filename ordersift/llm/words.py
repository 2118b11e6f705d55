"""Words of a text as native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space between words: tab, line feed, vertical tab, form feed, carriage return, space.
SPACE_RUN = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
# Everything ASCII that is neither a digit nor a lower-case letter.
NOT_ALPHANUMERIC_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spaced_words(text: Column) -> Column:
    """Maximal runs without ASCII white space, in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only.  Pure ASCII texts take the fast built-in path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def alphanumeric_words(text: Column) -> Column:
    """Lower-cased runs of digits, letters and non-ASCII characters; a null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_ALPHANUMERIC_RUN), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it.

    An expression captured inside a lambda would otherwise be computed again for every element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def gram_hashes(words: Column, size: int) -> Column:
    """Hash of each run of ``size`` consecutive words; empty for shorter lists.

    ``words`` must be a plain column or bound, so that looking up a word costs no recomputation.
    """
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(
        starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + step) for step in range(1, size)])
    )


def covered(spans: Column) -> Column:
    """Number of positions covered by (start, length) structs sorted by start, overlaps counted once."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("total"))

    def add(seen: Column, span: Column) -> Column:
        end = F.greatest(seen["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (seen["total"] + end - F.greatest(seen["end"], span["start"])).alias("total"))

    return F.aggregate(spans, start, add, lambda seen: seen["total"])
