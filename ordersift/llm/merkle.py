"""A Merkle manifest: one digest that vouches for a whole table, and a proof for every row.

The rows of a group, such as a language, are the leaves of a tree, in the order of their ids.  Two
neighbouring nodes at a time are hashed into one, up to the group's top; the tops of all groups form
a last tree, whose top is the root.

No row is sorted to find its place.  Ids are set as bits in bitmaps of 32,768 ids, which are merged
per group; a directory says how many rows lie before each bitmap, and counting the set bits below
an id gives its leaf number.  Leaves then go to arrays of 4,096 slots by that number.  Each array
is reduced by itself, and the arrays' tops are dealt to arrays again until one node is left.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.session import staged

# Ids in one bitmap: as many bits as Spark's bitmap functions hold.
BITMAP_BITS = 15
# Nodes in one slot array, as a power of two.
SLOT_BITS = 12

NODES = "tree string, number bigint, height int, node string, row_id bigint, carried string"
PATHS = f"{NODES}, path array<string>, subroot string, root string"


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256, as lower-case hex, of the columns' values.

    Each value is its length in UTF-8 bytes, a colon and its text; a null is a dash.  So no two
    different rows are hashed as the same bytes.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of a proof's sibling digests, one after another from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof; the true root only if the row is unchanged."""

    def climb(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(
            F.when(F.startswith(step, F.lit("<")), F.concat(sibling, node))
            .when(F.startswith(step, F.lit(">")), F.concat(node, sibling))
            .otherwise(node),
            256,
        )

    return F.aggregate(proof, leaf, climb)


def _rows_before(sizes: DataFrame, levels: int = 4) -> DataFrame:
    """(tree, at, before) for (tree, at, n): the rows of the same tree with a smaller ``at``.

    Sums run over 32,768 neighbours at most, then over groups of them, so even ids scattered over
    all 64 bits put no whole tree into one task.
    """
    if levels == 1:
        window = Window.partitionBy("tree").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        return sizes.select("tree", "at", F.coalesce(F.sum("n").over(window), F.lit(0)).alias("before"))
    part = F.shiftright("at", BITMAP_BITS)
    above = sizes.groupBy("tree", part.alias("part")).agg(F.sum("n").alias("n")).withColumnRenamed("part", "at")
    above = _rows_before(above, levels - 1).select("tree", F.col("at").alias("part"), F.col("before").alias("earlier"))
    window = Window.partitionBy("tree", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("n").over(window), F.lit(0))
    return (
        sizes.withColumn("part", part).withColumn("within", within).join(above, ["tree", "part"])
        .select("tree", "at", (F.col("earlier") + F.col("within")).alias("before"))
    )


def _height(n: Column) -> Column:
    """Levels above ``n`` leaves: 0 for a single one."""
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


def _set_bits_below(bits: Column, bit: Column) -> Column:
    """Set bits of a bitmap before position ``bit``."""
    byte = F.shiftright(bit, 3).cast("int")
    value = F.conv(F.hex(F.substring(bits, byte + 1, F.lit(1))), 16, 10).cast("int")
    below = F.pmod(value, F.pow(F.lit(2), bit.bitwiseAND(F.lit(7))).cast("int"))
    return F.bitmap_count(F.substring(bits, F.lit(1), byte)) + F.bit_count(below)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves as nodes, each with its number in its tree."""
    at, bit = F.shiftright("row_id", BITMAP_BITS), F.col("row_id").bitwiseAND((1 << BITMAP_BITS) - 1)
    # Rows without an id come first.
    leaves = leaves.withColumn("at", F.coalesce(at, F.lit(-1 << 48).cast("bigint")))
    bitmaps = staged(
        leaves.groupBy("tree", "at").agg(F.bitmap_construct_agg(bit).alias("bits"), F.count(F.lit(1)).alias("n")), "bitmaps"
    )
    heights = bitmaps.groupBy("tree").agg(_height(F.sum("n")).cast("int").alias("height"))
    directory = _rows_before(bitmaps.select("tree", "at", "n")).join(heights, "tree")
    # Where ids are missing or repeated there are more rows than set bits: those few places are sorted.
    single = F.col("n") == F.bitmap_count("bits")
    placed = leaves.join(staged(bitmaps.withColumn("single", single).join(directory, ["tree", "at"]), "directory"), ["tree", "at"])
    order = Window.partitionBy("tree", "at").orderBy(F.col("row_id").asc_nulls_first(), "node", "carried")

    def nodes(rows: DataFrame, number: Column) -> DataFrame:
        return rows.select("tree", (F.col("before") + number).alias("number"), "height", "node", "row_id", "carried")

    return nodes(placed.where("single"), _set_bits_below(F.col("bits"), bit)).unionByName(
        nodes(placed.where("not single"), F.row_number().over(order) - 1)
    )


def _levels(nodes: list[str], height: int) -> list[list[str]]:
    """``nodes`` and the ``height`` levels above them."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _slots(nodes: pa.Table, bits: int) -> tuple[np.ndarray, list[list[str]]]:
    """The slot of each row, and the levels over the slots."""
    slots = nodes["number"].to_numpy() & ((1 << bits) - 1)
    array = np.empty(len(slots), object)
    array[slots] = nodes["node"].to_numpy()
    return slots, _levels(array.tolist(), min(nodes["height"][0].as_py(), bits))


def _top(bits: int, nodes: pa.Table) -> pa.Table:
    """The node over one slot array, as a node of the next arrays."""
    _, levels = _slots(nodes, bits)
    first = nodes.slice(0, 1)
    row = {
        "tree": first["tree"][0].as_py(),
        "number": first["number"][0].as_py() >> bits,
        "height": first["height"][0].as_py() - len(levels) + 1,
        "node": levels[-1][0],
        "row_id": None,
        "carried": None,
    }
    return pa.Table.from_pylist([row], schema=nodes.schema)


def _paths(bits: int, nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Every node of one slot array with its siblings up to the root: those within the array, then those above it."""
    slots, levels = _slots(nodes, bits)
    upper = above["path"][0].as_py()
    paths = []
    for slot in slots.tolist():
        steps = []
        for level in levels[:-1]:
            beside = slot ^ 1
            steps.append("=" if beside >= len(level) else ("<" if beside < slot else ">") + level[beside])
            slot >>= 1
        paths.append(steps + upper)
    found = nodes.append_column("path", pa.array(paths, pa.list_(pa.string())))
    for name in ("subroot", "root"):
        found = found.append_column(name, pa.repeat(above[name][0], len(slots)))
    return found


def _climb(nodes: DataFrame, bits: int) -> list[DataFrame]:
    """``nodes`` and the tops of their slot arrays, again and again until every tree has one node."""
    steps = [nodes]
    while not steps[1:] or not steps[-1].where("height > 0").isEmpty():
        arrays = steps[-1].groupBy("tree", F.shiftright("number", bits).alias("array"))
        steps.append(staged(arrays.applyInArrow(lambda own: _top(bits, own), NODES), "tops"))
    return steps


def _descend(steps: list[DataFrame], above: DataFrame, bits: int) -> DataFrame:
    """The first of ``steps`` with each node's path, given those of the last."""
    for nodes in reversed(steps[:-1]):
        arrays = nodes.groupBy("tree", F.shiftright("number", bits).alias("array"))
        paths = arrays.cogroup(above.groupBy("tree", "number")).applyInArrow(lambda own, up: _paths(bits, own, up), PATHS)
        above = paths.select("tree", "number", "path", "subroot", "root")
    return paths


def prove_rows(
    table: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    row_id: str = "doc_id",
    group: str = "lang",
    carry: Column | None = None,
    slot_bits: int = SLOT_BITS,
) -> DataFrame:
    """(row_id, leaf, subroot, root, proof, carried) for every row.

    ``leaf`` is the digest of ``columns``, ``subroot`` that of the row's group and ``root`` that of the
    table.  ``proof`` has one step a level: ``<`` or ``>`` and the digest of the node to the left or
    right, or ``=`` where a node has no neighbour.  ``folded`` computes the root from a leaf and its
    proof.  ``carry`` is any text computed from the row that the result should hold, too.

    Within a group leaves follow ``row_id``, which is an integer; nulls come first.  Rows with the
    same id follow the order of their digests.  Groups follow the bytes of their names, null first;
    there should be few of them, as they are numbered in one task.  An empty table gives no rows.
    A slot array has room for 2 ** ``slot_bits`` nodes.
    """
    name = F.col(group).cast("string")
    leaves = staged(
        table.select(
            F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"),
            F.col(row_id).cast("bigint").alias("row_id"),
            leaf_digest(*columns).alias("node"),
            (F.lit(None) if carry is None else carry).cast("string").alias("carried"),
        ),
        "leaves",
    )
    steps = _climb(staged(_numbered(leaves), "numbered-leaves"), slot_bits)
    tops = steps[-1].select(F.col("tree").alias("carried"), "node")
    groups = tops.select(
        F.lit("").alias("tree"),
        (F.row_number().over(Window.orderBy("carried")) - 1).cast("bigint").alias("number"),
        _height(F.count(F.lit(1)).over(Window.partitionBy())).cast("int").alias("height"),
        "node",
        F.lit(None).cast("bigint").alias("row_id"),
        "carried",
    )
    upper = _climb(staged(groups, "group-tops"), slot_bits)
    none, first = F.array().cast("array<string>"), F.lit(0).cast("bigint")
    root = upper[-1].select("tree", "number", none.alias("path"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    above = _descend(upper, root, slot_bits).select(
        F.col("carried").alias("tree"), first.alias("number"), "path", F.col("node").alias("subroot"), "root"
    )
    proven = _descend(steps, staged(above, "group-paths"), slot_bits)
    return proven.select("row_id", F.col("node").alias("leaf"), "subroot", "root", F.col("path").alias("proof"), "carried")
