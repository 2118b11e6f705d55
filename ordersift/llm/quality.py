"""Document quality from text statistics, scored by gradient-boosted trees.

One pass over the texts computes a row of statistics per document in numpy batches.  The trees
are fitted on a bounded sample of labelled rows; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.llm import boosting
from ordersift.llm.batches import MAX_PART, text_pieces
from ordersift.session import staged

# The score from which a document counts as good.
GOOD = 0.7

# Kinds of bytes: what each document's characters are counted by.
KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t\x0b\x0c\r",
    "newline": b"\n",
    "stop": b".,;:'\"()-",
    "shout": b"!?",
    "markup": b"#$%&*|<>{}[]=+_~^\\/@`",
}
STATISTICS = [
    "log_bytes", "log_words", "word_bytes", *[f"share_{k}" for k in KINDS], "share_high",
    "upper_of_letters", "words_per_line", "same_as_last", "distinct_words", "one_byte_words",
]

_KIND = np.full(256, len(KINDS) + 1, np.int64)
_KIND[128:] = len(KINDS)
for _i, _chars in enumerate(KINDS.values()):
    _KIND[list(_chars)] = _i
_MIX = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)


def _counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What can be added up, a row for each text, and each word's text and hash.

    A row holds the bytes of each kind, and then the number of words, of words equal to the one
    before, of one-byte words, and of bytes in words.
    """
    n, kinds = len(offsets) - 1, len(KINDS) + 2
    row = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(row * kinds + _KIND[data], minlength=n * kinds).reshape(n, kinds)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    opens = ~space
    opens[1:] &= space[:-1] | (row[1:] != row[:-1])
    starts = np.flatnonzero(opens)
    own = row[starts]
    hashes = lengths = np.zeros(0, np.uint64)
    if len(starts):
        inside = np.arange(len(data)) - starts[np.maximum(np.cumsum(opens) - 1, 0)]
        mixed = np.where(space, np.uint64(0), _MIX[data] * (2 * np.abs(inside) + 1).astype(np.uint64))
        hashes = np.add.reduceat(mixed, starts)
        lengths = np.add.reduceat((~space).astype(np.int64), starts)
    same = own[1:][(hashes[1:] == hashes[:-1]) & (own[1:] == own[:-1])]
    each = [np.bincount(rows, minlength=n) for rows in (own, same, own[lengths == 1])]
    letters = np.bincount(own, weights=lengths, minlength=n).astype(np.int64)
    return np.column_stack([counts, *each, letters]), own, hashes


def _long_counts(data: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The row of ``_counts`` and the number of distinct words of one text, taken in parts that end after a space."""
    total, seen, last, start = 0, np.zeros(0, np.uint64), None, 0
    while start < len(data):
        part = data[start : start + most]
        if start + most < len(data):
            spaces = np.flatnonzero((part == 32) | ((part >= 9) & (part <= 13)))
            part = part[: spaces[-1] + 1] if len(spaces) else part
        counts, _, hashes = _counts(part, np.array([0, len(part)]))
        if len(hashes):
            counts[0, len(KINDS) + 3] += last == hashes[0]
            seen, last = np.union1d(seen, hashes), hashes[-1]
        total, start = total + counts, start + len(part)
    return total, np.array([len(seen)])


def statistics(data: np.ndarray, offsets: np.ndarray, most: int = MAX_PART) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; empty texts give zeros.

    One text of over ``most`` bytes is counted in parts.  A single word of more than that counts as several.
    """
    n, size = len(offsets) - 1, np.diff(offsets)
    if n == 1 and len(data) > most:
        counts, distinct = _long_counts(data, most)
    else:
        counts, own, hashes = _counts(data, offsets)
        order = np.lexsort((hashes, own))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (own[order][1:] != own[order][:-1])
        distinct = np.bincount(own[order][new], minlength=n)
    words, same, single, letters = counts[:, -4:].T
    per_word, per_byte = np.maximum(words, 1), np.maximum(size, 1)
    cased = np.maximum(counts[:, 0] + counts[:, 1], 1)
    return np.column_stack(
        [np.log1p(size), np.log1p(words), letters / per_word]
        + [counts[:, k] / per_byte for k in range(len(KINDS) + 1)]
        + [counts[:, 1] / cased, words / (counts[:, 4] + 1), same / per_word, distinct / per_word, single / per_word]
    ).astype(np.float32)


def with_statistics(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and ``statistics`` (array of float) for every row; nulls count as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [statistics(data, offsets) for _, _, data, offsets in text_pieces(batch.column("_text"))]
            flat = np.concatenate(parts).ravel() if parts else np.zeros(0, np.float32)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(STATISTICS)
            found = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], found], [*keep, "statistics"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(measure, f"{fields}statistics array<float>")


def train(measured: DataFrame, labels: DataFrame, doc_id: str, label: str, max_rows: int = 20_000) -> boosting.Trees | None:
    """Fit trees to at most ``max_rows`` labelled rows, the first by a hash of the id.

    Contradicting labels of one id count by majority; ids without a majority, and null labels,
    are left out.  Returns None when no labelled row is left.
    """
    agreed = labels.groupBy(doc_id).agg(F.avg(label).alias("_share")).where(F.col("_share") != 0.5)
    rows = (
        measured.join(agreed, doc_id)
        .select("statistics", (F.col("_share") > 0.5).cast("int").alias("label"), F.xxhash64(doc_id).alias("_at"))
        .orderBy("_at", "statistics")
        .limit(max_rows)
        .toArrow()
    )
    if not rows.num_rows:
        return None
    columns = np.array(rows["statistics"].combine_chunks().flatten(), np.float32).reshape(rows.num_rows, -1)
    return boosting.fit(columns.astype(float), rows["label"].to_numpy().astype(float))


def score(measured: DataFrame, trees: boosting.Trees | None, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and ``score``, the probability of label 1; 1.0 when nothing was learned."""
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in measured.select(*keep).schema)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("statistics").flatten(), np.float32).reshape(batch.num_rows, -1)
            found = trees.scores(rows.astype(float)) if trees else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(found)], [*keep, "score"])

    return measured.select(*keep, "statistics").mapInArrow(judge, f"{fields}score double")


def keep_good(docs: DataFrame, trees: boosting.Trees | None, text: str = "text", minimum: float = GOOD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``minimum``; all of them when nothing was learned."""
    if not trees:
        return docs

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_pieces(batch.column(text)):
                good = trees.scores(statistics(data, offsets).astype(float)) >= minimum
                yield batch.slice(first, last - first).filter(pa.array(good))

    return docs.mapInArrow(judge, docs.schema)


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> boosting.Trees | None:
    """Trees fitted to the labelled rows of ``docs`` that aren't held out."""
    return train(_measured(docs, doc_id, text).where(~F.col("held_out")), labels, doc_id, label)


def _measured(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return staged(with_statistics(docs, text, [doc_id]), "text-statistics").withColumn(
        "held_out", F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
    )


def score_documents(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    max_rows: int = 20_000,
) -> DataFrame:
    """(doc_id, held_out, score) of every row of ``docs``.

    Rows whose ``crc32(doc_id)`` leaves 2 when divided by 4 are ``held_out``: their labels are
    never learned.  Only the text is an input of the score.
    """
    measured = _measured(docs, doc_id, text)
    trees = train(measured.where(~F.col("held_out")), labels, doc_id, label, max_rows)
    return score(measured, trees, [doc_id, "held_out"])
