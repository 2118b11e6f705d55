"""A prefix trie over conversations: which openings they share, and what caching them would save.

Every distinct run of first turns is a node, known by a 128-bit digest; conversations that start
with it are its members.  Totals over whole subtrees come from time-forward processing: nodes are
sorted by depth, deepest first, and each sends its totals forward to its parent through a priority
queue, where they wait until the parent's turn.  The queue moves to temporary files what doesn't
fit in memory.

The trie is cut into shards first.  A shard is a whole subtree with a bounded number of members,
so one opening that a third of all conversations share is spread over many of them.  The shards'
roots then send their totals to the nodes above, which are few and form wider shards in turn.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush, heapreplace
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.session import staged

# Members of a shard's root, at most; each further step takes subtrees as many times larger.
SHARD_MEMBERS = 4096
# So few nodes are a single shard.
LAST_SHARD = 50_000
# Messages that a queue holds in memory.
QUEUE_LIMIT = 1 << 18

EMPTY_DIGEST = sha256(b"").hexdigest()


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory.

    The rest waits in sorted temporary files, which have no name and vanish with the task; a task
    that runs again fills new ones.
    """

    def __init__(self, limit: int = QUEUE_LIMIT):
        self.limit = limit
        self.held: list[tuple] = []
        # The next item of each file, with the items behind it.
        self.files: list[tuple[tuple, int, Iterator[tuple]]] = []
        self.spilled = 0

    def push(self, item: tuple) -> None:
        heappush(self.held, item)
        if len(self.held) > self.limit:
            self._spill()

    def _spill(self) -> None:
        file = TemporaryFile()
        self.held.sort()
        for start in range(0, len(self.held), 4096):
            pickle.dump(self.held[start : start + 4096], file)
        file.seek(0)
        self.held = []

        def items() -> Iterator[tuple]:
            with file:
                while file.peek(1):
                    yield from pickle.load(file)

        behind = items()
        heappush(self.files, (next(behind), self.spilled, behind))
        self.spilled += 1

    def first(self) -> tuple | None:
        """The smallest item, which stays in the queue."""
        heads = [*self.held[:1], *[file[0] for file in self.files[:1]]]
        return min(heads, default=None)

    def pop(self) -> tuple:
        """Remove and return the smallest item."""
        if not self.files or self.held and self.held[0] <= self.files[0][0]:
            return heappop(self.held)
        item, number, behind = self.files[0]
        following = next(behind, None)
        if following is None:
            heappop(self.files)
        else:
            heapreplace(self.files, (following, number, behind))
        return item


def _digest(*parts: Column) -> Column:
    """128 bits as 16 bytes."""
    return F.unhex(F.concat(*[F.lpad(F.hex(p), 16, "0") for p in parts]))


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and prefix of its turns, the empty one included."""
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.lit(1).alias("said"),
        F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"),
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.length(text).cast("bigint").alias("chars"),
    )
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).dropna().union(said.select("conv_id")).distinct()
    none = [F.lit(0), F.lit(None).cast("bigint"), F.lit(""), *[F.lit(0).cast("bigint")] * 3]
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "role", "a", "b")
    numbered = said.union(ids.select("conv_id", *none)).withColumn("depth", F.row_number().over(order) - 1)
    # Digests of single turns depend on their place; a prefix has the exclusive or of its turns' digests.
    placed = numbered.withColumns({c: F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(F.lit(0)) for c in "ab"})
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = {f"all_{c}": F.bit_xor(c).over(so_far) for c in "ab"}
    return placed.withColumns(whole | {"ends": F.lead("said").over(order).isNull()}).select(
        "conv_id",
        "depth",
        "chars",
        "ends",
        _digest(F.col("all_a"), F.col("all_b")).alias("node"),
        F.when(F.col("depth") > 0, _digest(*[F.col(f"all_{c}").bitwiseXOR(F.col(c)) for c in "ab"])).alias("parent"),
    )


def _ends(steps: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the conversations that end at a node: their ids in order, with commas between.

    Ids are joined in stretches of 4,096 before they meet, so a node where many conversations end
    is a few rows, read one after another.
    """
    stretch = F.shiftright("conv_id", 12).alias("stretch")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    joined = steps.where("ends").groupBy("node", stretch).agg(ids)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for own, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if own == node:
                    digest.update(b",")
                else:
                    done += [(node, digest.hexdigest())] if digest else []
                    node, digest = own, sha256()
                digest.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)] or [[], []], schema=ENDS)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], schema=ENDS)

    sorted_ids = joined.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids")
    return sorted_ids.mapInArrow(hashed, "node binary, ends_sha256 string")


ENDS = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
TOTALS = pa.schema([("node", pa.binary()), *[(c, pa.int64()) for c in ("n_children", "n_leaves", "saved_tokens")]])


def _send_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of every node's subtree; nodes come deepest first, whole subtrees together."""
    queue = SpillingQueue()
    for batch in batches:
        found = []
        for level, node, parent, children, leaves, saved in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            while (waiting := queue.first()) and waiting[:2] == (level, node):
                _, _, more_leaves, more_saved = queue.pop()
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            found.append((node, children, leaves, saved))
            if parent is not None:
                queue.push((level + 1, parent, leaves, saved))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found, strict=True), TOTALS.types, strict=True)] if found else [[]] * 4, schema=TOTALS
        )


def _totals(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """(node, n_children, n_leaves, saved_tokens) for every node."""
    done: list[DataFrame] = []
    left, most = nodes, SHARD_MEMBERS
    received = None
    while True:
        last = left.limit(LAST_SHARD + 1).count() <= LAST_SHARD
        own = left if last else left.where(F.col("n_convs") <= most)
        is_root = F.col("parent").isNull() | (F.lit(False) if last else F.col("parent_convs") > most)
        if last:
            own = own.withColumn("shard", F.lit(b""))
        else:
            # A conversation passes through one shard; a node lies in that of any of its members.
            roots = own.where(is_root).select("node")
            shards = steps.join(roots, "node").select("conv_id", F.col("node").alias("shard"))
            own = own.join(shards, "conv_id")
        if received is None:
            sums = [F.lit(0).cast("bigint")] * 3
        else:
            own = own.join(received, "node", "left")
            sums = [F.coalesce(F.col(c), F.lit(0)) for c in ("children", "leaves", "saved")]
        dealt = (own.repartition(1) if last else own.repartition("shard")).select(
            (-F.col("depth")).cast("bigint").alias("level"),
            "node",
            F.when(~is_root, F.col("parent")).alias("parent"),
            sums[0].alias("children"),
            sums[1].alias("leaves"),
            (sums[2] + (F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        )
        sent = dealt.sortWithinPartitions("level", "node").mapInArrow(
            _send_forward, "node binary, n_children bigint, n_leaves bigint, saved_tokens bigint"
        )
        done.append(staged(sent, "subtree-totals"))
        if last:
            break
        up = done[-1].join(own.where(is_root).select("node", "parent"), "node").where(F.col("parent").isNotNull())
        up = up.groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
        )
        if received is not None:
            up = up.union(received.join(own.select("node"), "node", "left_anti")).groupBy("node").agg(
                *[F.sum(c).alias(c) for c in ("children", "leaves", "saved")]
            )
        received = staged(up, "sent-up")
        left, most = left.where(F.col("n_convs") > most), most * SHARD_MEMBERS
    totals = done.pop()
    for more in done:
        totals = totals.union(more)
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may add the ``conv_id`` of
    conversations without any turn.  Turns follow ``turn``, null first, then the role and a digest
    of the text; a null role or text is empty, and rows without a ``conv_id`` are left out.  Without
    conversations there is no row.

    - ``conv_id``: the smallest member; ``depth``: turns in the sequence; ``parent_conv_id``: the
      smallest member of the sequence without its last turn, null for the empty one
    - ``n_convs``: members; ``n_children``: longer sequences by one turn; ``n_leaves``: sequences in the
      subtree that nothing continues
    - ``saved_tokens``: code points of last turns that need no second reading if each sequence in
      the subtree is read once, not once for every member
    - ``ends_sha256``: digest of the ids of members that end here, ascending, with commas between
    """
    steps = staged(_steps(turns, turns.select("conv_id") if conversations is None else conversations), "steps")
    counted = staged(
        steps.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            *[F.max(c).alias(c) for c in ("depth", "chars", "parent")],
        ),
        "nodes",
    )
    parents = counted.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_convs")
    )
    nodes = staged(counted.join(parents, "parent", "left"), "linked-nodes")
    found = nodes.join(_totals(nodes, steps), "node").join(staged(_ends(steps), "ends"), "node", "left")
    return found.select(
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)).alias("ends_sha256"),
    )
