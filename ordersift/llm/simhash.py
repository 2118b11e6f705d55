"""Near-duplicate documents by SimHash and vantage-point trees.

Each document gets a 64-bit fingerprint of its word shingles.  Equal fingerprints are merged
first, so a group of copies of any size is a single value.  Trees grown on a bounded sample, one
for each segment of the bits, deal the distinct fingerprints into shards by Hamming distance;
where a segment can't tell them apart, those near a boundary visit the shards on both sides.
Every shard links its close pairs exactly with a tree of its own, and the links are joined into
components across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordersift.llm import vantage
from ordersift.llm.components import connected_components
from ordersift.session import staged

SEED = 42


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text: bit b is 1 if it is set in over half of the shingles' hashes.

    Words are runs without ASCII white space, A to Z lower-cased.  A text with fewer words than a
    shingle is one shingle; without words the fingerprint is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    ones, total = np.zeros(64, np.int64), 0
    while len(hashes := np.fromiter((xxh64_intdigest(b" ".join(r), SEED) for r in islice(runs, 1 << 16)), np.uint64)):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str, keep: list[str], shingle: int) -> DataFrame:
    """Columns ``keep`` and ``fingerprint`` (its 64 bits as a bigint) for every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text").cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in keep], pa.array(found.view(np.int64))], [*keep, "fingerprint"]
            )

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(measure, f"{fields}fingerprint bigint")


def link_fingerprints(values: DataFrame, reach: int, shard_size: int = 20_000, sample_size: int = 50_000) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints at most ``reach`` bits apart.

    ``sample_size`` bounds what the driver sees: the first values by a hash.  The trees that deal
    out the shards are grown on it; which pairs are found doesn't depend on it.
    """
    count = values.count()
    sample = values.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample_size).toArrow()
    seen = sample["fingerprint"].to_numpy().view(np.uint64)
    masks = vantage.segments(reach)
    leaf_size = max(50, shard_size * len(seen) // max(count, 1))
    trees = [vantage.grow(seen, leaf_size, reach, mask) for mask in masks]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            for part, tree in enumerate(trees):
                leaves, positions = tree.route(own)
                shards = leaves.astype(np.int64) * len(trees) + part
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards), pa.array(own[positions].view(np.int64))], ["shard", "fingerprint"]
                )

    def link(shard: pa.Table) -> pa.Table:
        mask = masks[shard["shard"][0].as_py() % len(masks)]
        a, b = vantage.links(shard["fingerprint"].to_numpy().view(np.uint64), reach, mask)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = values.select("fingerprint").mapInArrow(deal, "shard bigint, fingerprint bigint")
    return dealt.groupBy("shard").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    reach: int = 3,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """(doc_id, fingerprint, component_id, group, columns ``keep``) for every row.

    Documents whose fingerprints differ in at most ``reach`` bits are linked; ``component_id`` is
    the smallest id among all that are linked directly or through others, itself included.
    ``fingerprint`` has 16 lower-case hex digits, and ``group`` names the component even where no
    member has an id.  Texts without a word, and nulls, have fingerprint 0 and are linked like any
    other.  Rows with a null id get the group's smallest id.
    """
    columns = [F.col(doc_id).alias("doc_id"), F.col(text).alias("_content"), *keep]
    marked = staged(with_fingerprints(docs.select(*columns), "_content", ["doc_id", *keep], shingle), "fingerprints")
    values = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = connected_components(staged(link_fingerprints(values, reach), "links")).toDF("fingerprint", "linked")
    grouped = staged(
        values.join(links, "fingerprint", "left").withColumn("group", F.coalesce("linked", "fingerprint")), "grouped"
    )
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    known = staged(grouped.join(smallest, "group").select("fingerprint", "group", "component_id"), "component-ids")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return marked.join(known, "fingerprint").select("doc_id", digits, "component_id", "group", *keep)
