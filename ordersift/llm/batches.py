"""Walking through the texts of an Arrow batch in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that arrays are made from at once.
MAX_PART = 1 << 21


def text_pieces(texts: pa.Array, max_bytes: int = MAX_PART) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row + 1, bytes, offsets) of consecutive rows.

    The rows' UTF-8 bytes lie one after another; row ``first + i`` has
    ``bytes[offsets[i]:offsets[i + 1]]``.  Nulls count as empty.  A piece holds at most
    ``max_bytes`` bytes, or one longer text, so that arrays made from it stay small.
    """
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(values):
        return
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(values):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last
