"""Repeatable pseudo-random draws derived from row content.

``F.rand(seed)`` depends on how rows are spread over partitions, so a job that is
re-run on another cluster layout would draw differently.  Here a draw is a 64-bit
hash of a seed, a per-purpose salt and the row's values, so the same row gets the
same draw wherever it is processed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, salt: str, columns: list[str]) -> Column:
    """A double in [0, 1) that depends only on seed, salt and the row's values."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in columns])
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))
