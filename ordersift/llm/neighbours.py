"""Nearest neighbours by a permutation index.

Vectors that lie close together see the same landmarks in the same order.  Each vector is
represented by its nearest pivots, nearest first, and posted with their places in the pivots'
inverted files.  A query walks through the files of its own pivots and adds up how far apart the
places are (Spearman's footrule).  The rows that come closest are ranked again by the exact
measure.

The rows are dealt into blocks of bounded size with inverted files of their own.  Every query
visits every block, batch by batch, and its best rows of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.session import staged

# Rows in one block: their vectors and inverted files fill about 70 MB.
BLOCK_ROWS = 1 << 16
# Queries that a block answers at a time.
QUERY_BATCH = 256


@dataclass(frozen=True)
class Reach:
    """How widely the index searches."""

    # Landmarks, drawn from the rows.
    pivots: int = 256
    # Nearest pivots that represent a vector.
    prefix: int = 64
    # Share of every block that is ranked by the exact measure, and the fewest rows for it.
    share: float = 0.1
    least: int = 600


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = pa.chunked_array(vectors) if isinstance(vectors, pa.Array) else vectors
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in flat.chunks])
    return values.astype(np.float64).reshape(len(vectors), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with one more component, whose distance to a query falls as the inner product grows."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
    return np.column_stack([scaled, rest])


def _places(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Each vector's ``prefix`` nearest pivots, nearest first."""
    closeness = vectors @ pivots.T
    nearest = np.argpartition(-closeness, prefix - 1, axis=1)[:, :prefix]
    order = np.argsort(-np.take_along_axis(closeness, nearest, axis=1), axis=1, kind="stable")
    return np.take_along_axis(nearest, order, axis=1)


class Block:
    """The inverted files of one block of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, longest: float, reach: Reach):
        self.ids, self.vectors, self.pivots, self.reach = ids, vectors, pivots, reach
        self.prefix = min(reach.prefix, len(pivots))
        places = np.concatenate(
            [_places(_lifted(vectors[i : i + 4096], longest), pivots, self.prefix) for i in range(0, len(ids), 4096)]
        )
        order = np.argsort(places.ravel(), kind="stable")
        self.rows, self.at = (order // self.prefix).astype(np.int32), (order % self.prefix).astype(np.int32)
        self.ends = np.searchsorted(places.ravel()[order], np.arange(len(pivots) + 1))

    def closest(self, seen: np.ndarray) -> np.ndarray:
        """Rows with the smallest footrule distance to a query that sees the pivots ``seen`` in this order."""
        wanted = max(int(self.reach.share * len(self.ids)), self.reach.least)
        if wanted >= len(self.ids):
            return np.arange(len(self.ids))
        # A pivot that only one of the two sees counts as one place behind the other's last.  All rows
        # start equally far away, and a pivot that both see brings a row closer by twice this much.
        closer = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(seen.tolist()):
            file = slice(self.ends[pivot], self.ends[pivot + 1])
            closer[self.rows[file]] += self.prefix - np.maximum(self.at[file], place)
        return np.argpartition(-closer, wanted - 1)[:wanted]

    def answer(self, queries: np.ndarray, vectors: np.ndarray, k: int) -> list[pa.RecordBatch]:
        """The up to ``k`` best rows of this block for every query."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        seen = _places(np.column_stack([vectors / length, np.zeros(len(vectors))]), self.pivots, self.prefix)
        found = []
        for query, vector, pivots in zip(queries, vectors, seen, strict=True):
            rows = self.closest(pivots)
            rows = rows[self.ids[rows] != query]
            scores = np.einsum("ij,j->i", self.vectors[rows], vector)
            best = np.lexsort((self.ids[rows], -scores))[:k]
            found.append((np.full(len(best), query), self.ids[rows[best]], scores[best]))
        return [pa.RecordBatch.from_arrays([np.concatenate(c) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])]


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    table: DataFrame,
    is_query: Column,
    k: int = 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    reach: Reach = Reach(),
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows found with the largest inner product, best first.

    Queries are the rows where ``is_query`` holds for the id; all rows but the query's own are
    searched.  Equal scores follow the id.  A table with up to ``k`` other rows gives all of them.

    Rows without an id take no part, nor do vectors that are null or empty, hold a null, infinite or
    undefined component, or only zeros, or that have another length than the pivots.  Of rows with
    the same id the one with the smallest vector counts.  Of equal vectors only the first ``k`` + 1
    ids can be among the best, so no more are searched, however many there are.
    """
    own = table.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).alias("vector"))
    own = own.where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = staged(own, "vectors")
    # The only rows that the driver sees: at most ``reach.pivots``.
    seen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(reach.pivots).select("vector").toArrow()["vector"]
    if not len(seen):
        return rows.selectExpr("vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score")
    lengths = [len(v) for v in seen.to_pylist()]
    size = max(set(lengths), key=lambda n: (lengths.count(n), n))
    rows = rows.where(F.size("vector") == size)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    count, longest = rows.agg(F.count(F.lit(1)), F.max(norm)).first()
    pivots = _lifted(_matrix(seen.filter(pa.array(n == size for n in lengths))), longest)

    first = Window.partitionBy("vector").orderBy("vec_id")
    candidates = rows.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k + 1)
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // BLOCK_ROWS))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    dealt = candidates.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("asks", F.lit(False))
    asked = rows.where(is_query).withColumn("block", every).withColumn("asks", F.lit(True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come block by block, those to search before those that ask."""
        held: list[pa.RecordBatch] = []
        number, block = None, None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
            for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                part, (at, asks) = batch.slice(start, end - start), divmod(int(keys[start]), 2)
                if at != number:
                    number, block, held = at, None, []
                if not asks:
                    held.append(part)
                    continue
                if block is None and held:
                    own = pa.Table.from_batches(held)
                    block, held = Block(own["vec_id"].to_numpy(), _matrix(own["vector"]), pivots, longest, reach), []
                for i in range(0, part.num_rows if block else 0, QUERY_BATCH):
                    some = part.slice(i, QUERY_BATCH)
                    yield from block.answer(some.column("vec_id").to_numpy(), _matrix(some.column("vector")), k)

    columns = ["block", "asks", "vec_id", "vector"]
    together = dealt.select(columns).union(asked.select(columns)).repartitionById(blocks, F.col("block").cast("int")).sortWithinPartitions("block", "asks")
    found = together.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
