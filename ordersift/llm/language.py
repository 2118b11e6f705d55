"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training counts, for every language, how often each hash bucket occurs in all of its texts: each
task sums whole partitions, and Spark adds the sums.  The model is one matrix of log
probabilities, languages by buckets, whose size depends on the number of languages only.  It is
broadcast, and texts are scored in numpy batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.llm.batches import MAX_PART, text_pieces

BUCKET_BITS = 15
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Code point to lower-case letter, or to a space for anything that is not a letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code, char in enumerate(map(chr, range(0x110000))):
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def trigram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of the trigram around every letter; text edges and other characters are spaces."""
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    text = _letters()[codes]
    before, after = np.full_like(text, 32), np.full_like(text, 32)
    before[1:], after[:-1] = text[:-1], text[1:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(text))]
    before[edges], after[edges - 1] = 32, 32
    at = np.flatnonzero(text != 32)
    mixed = before[at] * np.uint32(0x9E3779B1) + text[at] * np.uint32(0x85EBCA77) + after[at] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x27D4EB2F)
    rows = np.searchsorted(starts, at, "right") - 1
    return rows, (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def trigram_parts(data: np.ndarray, offsets: np.ndarray, most: int = MAX_PART) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``trigram_buckets`` of some texts; one text of over ``most`` bytes comes in parts."""
    if len(data) <= most or len(offsets) != 2:
        yield trigram_buckets(data, offsets)
        return
    opens = (data & 0xC0) != 0x80
    cuts = [0, *(at + int(opens[at : at + 4].argmax()) for at in range(most, len(data), most)), len(data)]
    for start, end in pairwise(cuts):
        # A character more on both sides shows the letters at the edges their neighbours; it isn't counted itself.
        left = start - 1 - int(opens[max(start - 4, 0) : start][::-1].argmax()) if start else 0
        right = end + 1 + int(np.append(opens[end + 1 : end + 4], True).argmax()) if end < len(data) else end
        skipped, last = (data[a:b].tobytes().decode("utf-8", "replace").isalpha() for a, b in [(left, start), (end, right)])
        rows, buckets = trigram_buckets(data[left:right], np.array([0, right - left]))
        yield rows[skipped : len(rows) - last], buckets[skipped : len(rows) - last]


def count_trigrams(texts: DataFrame) -> DataFrame:
    """(lang, bucket, n) summed over all rows of (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for first, last, data, offsets in text_pieces(batch.column("text")):
                labels, codes = np.unique(names[first:last].astype(str), return_inverse=True)
                for rows, buckets in trigram_parts(data, offsets):
                    for k, lang in enumerate(labels):
                        seen = np.bincount(buckets[codes[rows] == k], minlength=1 << BUCKET_BITS)
                        totals[str(lang)] = totals.get(str(lang), 0) + seen
        for lang, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(seen[used])],
                ["lang", "bucket", "n"],
            )

    parts = texts.select("lang", "text").mapInArrow(count, "lang string, bucket int, n bigint")
    return parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order and their log probabilities per bucket, from all rows of (lang, text).

    Rows without a language or text are left out.  The counts of one language are at most
    ``2 ** BUCKET_BITS`` numbers, and only these reach the driver.
    """
    rows = count_trigrams(texts.where(F.col("lang").isNotNull() & F.col("text").isNotNull())).toArrow()
    names, codes = np.unique(np.array(rows["lang"].to_pylist(), str), return_inverse=True)
    counts = np.full((len(names), 1 << BUCKET_BITS), 0.5)
    np.add.at(counts, (codes, rows["bucket"].to_numpy()), rows["n"].to_numpy())
    return [str(n) for n in names], np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``lang_pred`` and ``score`` for every row.

    ``score`` is the posterior probability of the predicted language under equal priors.  Texts
    without a letter, nulls, and all texts when no language was learned, give ``und`` and 0.
    Equal languages go to the first by name.
    """
    names, matrix = model
    shared = docs.sparkSession.sparkContext.broadcast(matrix)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = shared.value
        for batch in batches:
            found = np.full(batch.num_rows, UNKNOWN, object)
            sure = np.zeros(batch.num_rows)
            for first, last, data, offsets in text_pieces(batch.column("_text")):
                n = last - first
                total, letters = np.zeros((len(names), n)), np.zeros(n, np.int64)
                for rows, buckets in trigram_parts(data, offsets):
                    letters += np.bincount(rows, minlength=n)
                    for own, sums in zip(logs, total, strict=True):
                        sums += np.bincount(rows, weights=own[buckets], minlength=n)
                if not letters.any() or not names:
                    continue
                best = total.argmax(axis=0)
                known = np.flatnonzero(letters)
                odds = np.exp(total - total.max(axis=0)).sum(axis=0)
                found[first + known] = np.array(names, object)[best[known]]
                sure[first + known] = 1 / odds[known]
            kept = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(found, pa.string()), pa.array(sure)], [*keep, "lang_pred", "score"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(score, f"{fields}, lang_pred string, score double")
