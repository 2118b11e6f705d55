"""Removing passages that occur more than once in a corpus, by suffix arrays over shards.

Every string of ``length`` bytes is owned by the short gram inside it that has the smallest hash,
so equal strings always have equal owners.  Neighbouring strings with one owner form a run.  Runs
whose owner occurs nowhere else hold no repeat and are dropped at once; runs with equal bytes
repeat as a whole.  Only the differing runs of a shared owner, mostly the edges of repeated
passages, are brought together in shards.  Each shard sorts its suffixes by induction and reads
the repeats off the common prefixes.

An owner shared by more differing runs than fit a shard is spread out: each of its strings is
compared by hash instead.  Owners of a large share of all runs, as boilerplate in every document
has them, are counted before they are shuffled, so that no task gets all of their runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersift.llm.batches import text_pieces
from ordersift.llm.suffixes import repeated_starts
from ordersift.session import staged

GRAM = 64
SHARD_BYTES = 1_500_000
SEGMENT = 1 << 21
# Parts over which the runs of an owner of very many are dealt out.
BUSY_PARTS = 250
# A byte that no UTF-8 text contains separates the runs of a shard.
BREAK = 0xFF

_MIX = np.random.default_rng(2).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


def digests(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each stretch of bytes that depends on its content alone."""
    room = 1 << int(len(data) + 1).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_MIX[data] * _powers(_BASE, room)[: len(data)], dtype=np.uint64)])
    return (sums[starts + sizes] - sums[starts]) * _powers(_INVERSE, room)[starts]


def _owners(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start, the hash and place of the smallest gram within the next ``length`` bytes, the first of equals."""
    hashes, size = _MIX[data], 1
    while size < gram:
        hashes = hashes[:-size] * np.uint64(_BASE + 2 * size) + hashes[size:]
        hashes ^= hashes >> np.uint64(29)
        size *= 2
    low = np.uint64((1 << int(len(hashes)).bit_length()) - 1)
    values = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    span, wanted = 1, length - gram + 1
    while 2 * span <= wanted:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    places = np.minimum(values[: len(values) - (wanted - span)], values[wanted - span :]) & low
    return hashes[places], places


def runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int = GRAM) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, owner, digest, start, size in bytes) of each run; starts count within the text."""
    for at in range(0, max(len(data) - length + 1, 0), SEGMENT):
        part = data[at : at + SEGMENT + length - 1]
        owner, place = _owners(part, length, gram)
        begin = np.arange(at, at + len(owner))
        text = np.searchsorted(offsets, begin, "right") - 1
        whole = begin + length <= offsets[text + 1]
        fresh = np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1]))
        first = np.flatnonzero(fresh)
        size = np.diff(np.append(first, len(owner))) + length - 1
        first, size = first[whole[first]], size[whole[first]]
        yield text[first], owner[first], digests(part, first, size), first + at - offsets[text[first]], size


def _find_runs(docs: DataFrame, length: int) -> DataFrame:
    """(owner, digest, row, start, size) of all runs of (row, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for first, _, data, offsets in text_pieces(batch.column("text")):
                for text, owner, digest, start, size in runs(data, offsets, length):
                    columns = [owner.view(np.int64), digest.view(np.int64), rows[first + text], start, size]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c.astype(t)) for c, t in zip(columns, ["i8", "i8", "i8", "i4", "i4"], strict=True)],
                        ["owner", "digest", "row", "start", "size"],
                    )

    return docs.mapInArrow(find, "owner bigint, digest bigint, row bigint, start int, size int")


def _repeats_in_shard(length: int):
    def search(shard: pa.Table) -> pa.Table:
        """(row, start, size) of stretches of the shard's runs that occur twice in it."""
        keys = np.stack([shard["owner"].to_numpy(), shard["digest"].to_numpy()])
        shard = shard.take(np.unique(keys, axis=1, return_index=True)[1])
        texts = [t for t in shard["text"].to_pylist()]
        sizes = np.array([len(t) for t in texts])
        joined = np.frombuffer(bytes([BREAK]).join(texts), np.uint8)
        begin = np.cumsum(sizes + 1) - sizes - 1
        own = np.repeat(np.arange(len(texts)), sizes + 1)[: len(joined)]
        at = np.arange(len(joined))
        found = np.flatnonzero(repeated_starts(joined, length) & (at + length <= (begin + sizes)[own]))
        fresh = np.append(True, (np.diff(found) > 1) | (own[found[1:]] != own[found[:-1]]))[: len(found)]
        first = np.flatnonzero(fresh)
        size = np.diff(np.append(first, len(found))) + length - 1
        run = own[found[first]]
        start = shard["start"].to_numpy()[run] + found[first] - begin[run]
        return pa.table({"row": shard["row"].to_numpy()[run], "start": start.astype(np.int32), "size": size.astype(np.int32)})

    return search


def _spread_repeats(crowded: DataFrame, length: int) -> DataFrame:
    """The same for runs of crowded owners: each string of ``length`` bytes is found by its digest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts = batch.column("row").to_numpy(), batch.column("start").to_numpy()
            for first, last, data, offsets in text_pieces(batch.column("text"), 1 << 18):
                count = np.diff(offsets) - length + 1
                run = np.repeat(np.arange(last - first), count)
                step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                digest = digests(data, offsets[run] + step, np.full(len(run), length))
                columns = [digest.view(np.int64), rows[first + run], (starts[first + run] + step).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["string", "row", "start"])

    strings = staged(
        crowded.dropDuplicates(["owner", "digest"]).select("row", "start", "text").mapInArrow(cut, "string bigint, row bigint, start int"),
        "strings",
    )
    twice = staged(strings.groupBy("string").count().where("count > 1").select("string"), "repeated-strings")
    return strings.join(twice, "string").select("row", "start", F.lit(length).alias("size"))


def _busy_owners(docs: DataFrame, length: int, sampled: float, share: float) -> list[int]:
    """Owners of at least ``share`` of the runs in a sample of the texts: no more than 1 / ``share`` of them."""
    counts = staged(_find_runs(docs.sample(sampled, seed=1), length).groupBy("owner").count(), "sampled-owners")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r["owner"] for r in counts.where(F.col("count") >= share * total).collect()]


def repeated_spans(
    docs: DataFrame, length: int, most_together: int = 20_000, sampled: float = 0.02, busy_share: float = 0.002
) -> DataFrame:
    """(row, start, size) of stretches that cover every repeated string of ``length`` bytes; they may overlap.

    ``docs`` has (row, text); rows with equal ids must have equal texts, and count as copies.
    ``sampled`` and ``busy_share`` say how owners of very many runs are found.  They decide how the work
    is dealt out, not what is found.
    """
    busy = _busy_owners(docs, length, sampled, busy_share)
    # Runs of busy owners are dealt out at random here, and those that don't meet their like are compared below;
    # all others have part -1.
    part = F.when(F.col("owner").isin(busy), F.pmod(F.xxhash64("row", "start"), F.lit(BUSY_PARTS))).otherwise(-1)
    whole = Window.partitionBy("owner", "part")
    alike = whole.orderBy("digest")
    shared = staged(
        _find_runs(docs, length)
        .withColumn("part", part.cast("int"))
        .withColumns(
            {
                "opens": F.coalesce(F.lag("digest").over(alike) != F.col("digest"), F.lit(True)),
                "closes": F.coalesce(F.lead("digest").over(alike) != F.col("digest"), F.lit(True)),
                "differing": F.min("digest").over(whole) != F.max("digest").over(whole),
            }
        )
        .where("part >= 0 or differing or not opens or not closes"),
        "shared-runs",
    )
    copies = shared.where("not (opens and closes)").select("row", "start", "size")
    edges = shared.where("part < 0 and differing and opens").select("owner", "digest", "row", "start", "size")
    if busy:
        # One run stands for its like in each part, so however many are alike, few are left to compare.
        crowd = shared.where("part >= 0 and opens").select("owner", "digest", "row", "start", "size", "closes")
        one = F.min(F.struct("row", "start", "size")).alias("one")
        kinds = staged(crowd.groupBy("owner", "digest").agg(F.count(F.lit(1)).alias("n"), one), "busy-runs")
        differing = kinds.groupBy("owner").count().where("count > 1")
        alone = crowd.where("closes").join(kinds.where("n > 1"), ["owner", "digest"], "left_semi")
        copies = copies.union(alone.select("row", "start", "size"))
        edges = edges.union(kinds.join(differing, "owner", "left_semi").select("owner", "digest", "one.*"))
    sizes = edges.agg(F.sum(F.col("size").cast("bigint"))).first()[0] or 0
    crowds = staged(edges.groupBy("owner").count().where(F.col("count") > most_together).select("owner"), "crowded-owners")
    wanted = edges.groupBy("row").agg(F.collect_list(F.struct("owner", "digest", "start", "size")).alias("runs"))
    cut = (
        docs.join(wanted, "row")
        .select("row", F.encode("text", "UTF-8").alias("bytes"), F.explode("runs").alias("run"))
        .select("run.owner", "run.digest", "row", "run.start", F.expr("substring(bytes, run.start + 1, run.size)").alias("text"))
    )
    spread = None
    if not crowds.isEmpty():
        cut = staged(cut, "edge-texts")
        spread = _spread_repeats(cut.join(crowds, "owner", "left_semi"), length)
        cut = cut.join(crowds, "owner", "left_anti")
    sharded = cut.withColumn("shard", F.pmod(F.xxhash64("owner"), F.lit(sizes // SHARD_BYTES + 1)))
    edge_repeats = sharded.groupBy("shard").applyInArrow(_repeats_in_shard(length), "row bigint, start int, size int")
    spans = copies.union(edge_repeats)
    return spans.union(spread) if spread else spans


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200
) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row.

    Texts count as UTF-8 bytes.  Every byte goes that is covered by a string of ``length`` bytes
    which also starts anywhere else, in the same document or another; matches never cross
    documents.  ``n_spans`` counts the removed stretches, and ``kept`` holds the remaining bytes,
    which need not be valid UTF-8.  Nulls count as empty.  Repeated rows are copies of each other.
    """
    named = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(F.col(doc_id), F.col(text)).alias("row"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    spans = staged(repeated_spans(named.select("row", "text"), length), "repeated-spans")
    listed = spans.groupBy("row").agg(F.collect_set(F.struct("start", "size")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for content, found in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans"), strict=True):
                left, end, removed, stretches = [], 0, 0, 0
                content = content.as_py()
                for start, size in sorted((s["start"], s["size"]) for s in found.as_py() or ()):
                    if start > end or not stretches:
                        left.append(content[end:start])
                        stretches += 1
                        end = start
                    removed += max(0, start + size - end)
                    end = max(end, start + size)
                kept.append(b"".join([*left, content[end:]]))
                counts.append((len(content), removed, stretches))
            numbers = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)] if counts else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *numbers, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    return (
        named.join(listed, "row", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )
