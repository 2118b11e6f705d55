"""Removing repeated and near-repeated lines across documents by a segment-partition edit join.

Lines at most a few edits apart share an unchanged segment.  Every line is looked up by its
segments and by the substrings that can match a segment of a slightly shorter line; lines that
meet are verified by their edit distance.  Linked lines form a class, of which only the first
occurrence stays.

A segment that very many lines share isn't expanded into pairs.  Its lines are cut at that
segment, and what is left of them, which must itself be within the same edits, is partitioned
again, until few lines meet or so little is left that all of them match.  With one edit a line
follows one such path, so the work stays in proportion to the lines; every further edit allowed
multiplies the paths.

Longer lines may differ by more edits, in proportion to their length, and have as many more
segments.  To be found without hundreds of substrings, theirs are cut at spaces and the like.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.llm import line_edits
from ordersift.llm.columns import free_name
from ordersift.llm.components import connected_components
from ordersift.session import staged

# Lines that may meet at one key before the key is refined.
MOST_TOGETHER = 12

# Sizes of longer lines count as this; it fills 14 bits.
LONGEST_KNOWN = (1 << 14) - 1
# Longer lines of a crowded segment, and their bytes, that are compared with each other in one task.
MOST_COMPARED = 1_000
MOST_BYTES = 16_000_000

# Documents in which a short line must occur before its repeats count as menus or buttons, not prose.
MANY_DOCUMENTS = 20


# A join side is copied to every executor only if its rows take at most this many bytes.
MOST_COPIED = 32_000_000


def copied_if_small(side: DataFrame, row_bytes: Column | int) -> DataFrame:
    """``side`` marked for a broadcast join if its measured size allows it, so that texts needn't be shuffled."""
    each = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    size = side.agg(F.sum(each.cast("bigint"))).first()[0] or 0
    return F.broadcast(side) if size <= MOST_COPIED else side


def _keyed(lines: DataFrame, edits: int, min_bytes: int = 0, below: int = 1 << 62) -> DataFrame:
    """(key, line, own) of the lines of (parent, line, text) with ``min_bytes`` to ``below`` bytes.

    Where ``line`` is null, ``text`` is a whole text, and its lines are named by their hashes.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents = batch.column("parent").to_pylist()
            ids = batch.column("line").to_pylist()
            seen: set[int] = set()
            found, owner, own = [], [], []
            for text, parent, line in zip(batch.column("text").cast(pa.large_binary()), parents, ids, strict=True):
                whole = text.as_py() or b""
                for part in [whole] if line is not None else whole.split(b"\n"):
                    if line is None and not min_bytes <= len(part) < below:
                        continue
                    name = line_edits.xxh64_intdigest(part, 42) if line is None else line & line_edits.WRAP
                    if line is None:
                        if name in seen:
                            continue
                        seen.add(name)
                    for key, mine, _, _ in line_edits.keys(part, edits, parent & line_edits.WRAP):
                        found.append(key)
                        owner.append(name)
                        own.append(mine)
                if len(found) > 200_000:
                    yield rows(found, owner, own)
                    found, owner, own = [], [], []
            yield rows(found, owner, own)

    def rows(found: list[int], owner: list[int], own: list[bool]) -> pa.RecordBatch:
        numbers = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (found, owner)]
        return pa.RecordBatch.from_arrays([*numbers, pa.array(own, pa.bool_())], ["key", "line", "own"])

    return lines.select("parent", "line", "text").mapInArrow(look_up, "key bigint, line bigint, own boolean")


def _meetings(keyed: DataFrame) -> DataFrame:
    """(key, a, b): lines that meet at a key, or (key, a, null) for each line of a crowded key.

    Rows come sorted by key, so a task only remembers the key it is at.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: np.ndarray = np.zeros((3, 0), np.int64)
        crowded: int | None = None
        for batch in batches:
            own = batch.column("own").cast(pa.int8()).to_numpy().astype(np.int64)
            new = np.stack([batch.column("key").to_numpy(), batch.column("line").to_numpy(), own])
            table = np.concatenate([rest, new], axis=1)
            last = int(np.searchsorted(table[0], table[0, -1])) if table.shape[1] else 0
            yield from found(table[:, :last], crowded)
            rest = table[:, last:]
            if last:
                crowded = None
            if rest.shape[1] > 100_000:  # a crowded key: pass its lines on and keep one of them
                yield from found(rest, int(rest[0, 0]))
                crowded, rest = int(rest[0, 0]), rest[:, -1:]
        yield from found(rest, crowded)

    def found(table: np.ndarray, crowded: int | None) -> Iterator[pa.RecordBatch]:
        if not table.shape[1]:
            return
        fresh = np.ones(table.shape[1], bool)
        fresh[1:] = (table[:2, 1:] != table[:2, :-1]).any(axis=0)
        own = np.maximum.reduceat(table[2], np.flatnonzero(fresh))
        key, line = table[:2, fresh]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.repeat(np.diff(np.append(starts, len(key))), np.diff(np.append(starts, len(key))))
        many = (size > MOST_TOGETHER) | (key == crowded if crowded is not None else False)
        out = [(key[many], line[many], None)]
        for step in range(1, MOST_TOGETHER):
            met = np.flatnonzero((key[step:] == key[:-step]) & ~many[step:] & ((own[step:] | own[:-step]) > 0))
            out.append((key[met], line[met], line[met + step]))
        for k, a, b in out:
            if len(k):
                other = pa.nulls(len(k), pa.int64()) if b is None else pa.array(b)
                yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(a), other], ["key", "a", "b"])

    sorted_keys = keyed.repartition("key").sortWithinPartitions("key", "line")
    return sorted_keys.mapInArrow(meet, "key bigint, a bigint, b bigint")


def _cut_out(crowded: DataFrame, edits: int) -> DataFrame:
    """(parent, line, origin, text): what is left of the lines of crowded keys without the segment that they share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, rests = [], []
            for row, (key, parent, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "parent", "text")), strict=True)):
                spans = line_edits.keys(text, edits, parent & line_edits.WRAP)
                left = {text[:s] + text[s + n :] for k, _, s, n in spans if k == key & line_edits.WRAP}
                rows += [row] * len(left)
                rests += left
            of = batch.select(["key", "origin"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*of.columns, pa.array(rests, pa.binary())], ["parent", "origin", "text"])

    rests = crowded.mapInArrow(cut, "parent bigint, origin bigint, text binary")
    return rests.withColumn("line", F.xxhash64("parent", "origin", "text"))


def _long_keyed(texts: DataFrame, least: int) -> DataFrame:
    """(key, line) of the segments of all distinct lines of at least ``least`` bytes.

    The upper 40 bits of ``key`` are the segment's, of which the last says whether it was cut at borders.
    Then come a bit for a line's own segment and, last, 14 bits of the line's size, up to ``LONGEST_KNOWN``.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found: dict[str, list[int]] = {"key": [], "line": []}
            for text in batch.column("text").cast(pa.large_binary()):
                for line in (text.as_py() or b"").split(b"\n"):
                    if len(line) < least or (name := line_edits.xxh64_intdigest(line, 42)) in seen:
                        continue
                    if len(seen) < 1_000_000:  # spares repeated work; repeats do no harm
                        seen.add(name)
                    size = min(len(line), LONGEST_KNOWN)
                    for key, _, own, at_borders in line_edits.long_keys(line):
                        found["key"].append(key >> 25 << 25 | at_borders << 24 | own << 23 | size)
                        found["line"].append(name)
                if len(found["key"]) > 200_000:
                    yield rows(found)
                    found = {"key": [], "line": []}
            yield rows(found)

    def rows(found: dict[str, list[int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({c: pa.array(np.array(x, np.uint64).view(np.int64)) for c, x in found.items()})

    return texts.select("text").mapInArrow(look_up, "key bigint, line bigint")


def _long_meetings(keyed: DataFrame) -> DataFrame:
    """(key, a, b): lines of about the same size that share a segment, or (key, a, null) for each line of a crowded one."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, crowded = np.zeros((2, 0), np.int64), False
        for batch in batches:
            table = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            segment = table[0] >> 24
            last = int(np.searchsorted(segment, segment[-1])) if len(segment) else 0
            yield from found(table[:, :last], crowded)
            rest, crowded = table[:, last:], crowded and not last
            if rest.shape[1] > 100_000:  # a crowded segment: pass its lines on and keep one of them
                yield from found(rest, True)
                rest, crowded = rest[:, -1:], True
        yield from found(rest, crowded)

    def found(table: np.ndarray, crowded: bool) -> Iterator[pa.RecordBatch]:
        """Meetings within each segment; ``crowded`` says that lines of the first one were passed on before."""
        key, line = table[:, np.append(True, (table[:, 1:] != table[:, :-1]).any(axis=0))[: table.shape[1]]]
        segment = key >> 24
        starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1])[: len(segment)])
        sizes = np.diff(np.append(starts, len(segment)))
        many = sizes > MOST_TOGETHER
        many[:1] |= crowded
        many = np.repeat(many, sizes)
        own, size = key >> 23 & 1 == 1, key & LONGEST_KNOWN
        searched = np.logical_or.reduceat(own, starts) if len(starts) else own
        searched[:1] |= crowded
        compared = many & np.repeat(searched, sizes)
        out = [(key[compared], line[compared], None)]
        for step in range(1, MOST_TOGETHER):
            apart, least = np.abs(size[step:] - size[:-step]), np.minimum(size[step:], size[:-step])
            alike = (apart * line_edits.BYTES_AN_EDIT <= least) | (np.maximum(size[step:], size[:-step]) == LONGEST_KNOWN)
            alike &= own[step:] | own[:-step]
            met = np.flatnonzero((segment[step:] == segment[:-step]) & ~many[step:] & alike & (line[step:] != line[:-step]))
            out.append((key[met], np.minimum(line[met], line[met + step]), np.maximum(line[met], line[met + step])))
        for k, a, b in out:
            other = pa.nulls(len(k), pa.int64()) if b is None else pa.array(b)
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(a), other], ["key", "a", "b"])

    together = keyed.repartition(F.shiftright("key", 24)).sortWithinPartitions("key", "line")
    return together.mapInArrow(meet, "key bigint, a bigint, b bigint")


def _linked(group: pa.Table, edits: int) -> Generator[tuple[list, list, list], np.ndarray, list[list[int]]]:
    """Edges that connect the near lines of a group; yields the pairs to compare and is sent which of them are near.

    Every line meets its likeliest partner first, and then twice as many in each turn.  Lines that are
    linked by then, through others or by an earlier ``component``, are spared.
    """
    lines, texts = group["line"].to_pylist(), group["text"].to_pylist()
    sizes = np.array([len(t) for t in texts])
    # One edit changes these counts of bytes by two at most.
    counts = np.stack([np.bincount(np.frombuffer(t, np.uint8) & 31, minlength=32) for t in texts]).astype(np.int32)
    most = np.array([line_edits.allowed(n, edits) for n in sizes.tolist()])
    own, block = group["own"].to_numpy(), group["block"].to_numpy()
    across = group["low"][0] != group["high"][0]
    here = group["segment"][0].as_py()
    before, owned = ([{s for s in found if s < here} for found in group[c].to_pylist()] for c in ("segments", "owned"))
    linked = np.unique(group["component"].to_numpy(), return_inverse=True)[1]
    pairs = []
    for i in range(1, len(lines)):
        limit = np.minimum(most[:i], most[i])
        near = (np.abs(sizes[:i] - sizes[i]) <= limit) & (own[:i] | own[i]) & (linked[:i] != linked[i])
        if across:
            near &= block[:i] != block[i]
        j = np.flatnonzero(near)
        apart = np.abs(counts[j] - counts[i]).sum(axis=1)
        likely = np.argsort(apart, kind="stable")[: np.count_nonzero(apart <= 2 * limit[j])]
        pairs.append(np.stack([np.full(len(likely), i), j[likely]]).astype(np.int32))
    left, edges, turn = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int32), [], 1
    while (left := left[:, linked[left[0]] != linked[left[1]]]).shape[1]:
        now = np.arange(left.shape[1]) - np.searchsorted(left[0], left[0]) < turn
        # Lines that share several segments are compared at the first of them only.
        new = [(i, j) for i, j in left[:, now].T.tolist() if owned[i].isdisjoint(before[j]) and before[i].isdisjoint(owned[j])]
        left, turn = left[:, ~now], 2 * turn
        if new:
            close = yield [texts[i] for i, _ in new], [texts[j] for _, j in new], [int(min(most[i], most[j])) for i, j in new]
            for i, j in (new[n] for n in np.flatnonzero(close)):
                if linked[i] != linked[j]:
                    edges.append(sorted((lines[i], lines[j])))
                    linked[linked == linked[j]] = linked[i]
    return edges


def _link_groups(dealt: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """(a, b): edges that connect the near lines of each (segment, low, high) of ``dealt``.

    ``texts`` has one row per line, with its text; it meets all places of a line at once.  A task takes several groups at a time, because many pairs take little longer to compare than one.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= 2 * MOST_COMPARED or sum(b.nbytes for b in waiting) >= MOST_BYTES:
                groups = cut(pa.Table.from_batches(waiting))
                yield from compare(groups[:-1])
                waiting = groups[-1].to_batches()
        if waiting:
            yield from compare(cut(pa.Table.from_batches(waiting)))

    def cut(table: pa.Table) -> list[pa.Table]:
        names = np.stack([table[c].to_numpy() for c in ("segment", "low", "high")])
        starts = [0, *(np.flatnonzero((names[:, 1:] != names[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
        return [table.slice(a, b - a) for a, b in zip(starts, starts[1:], strict=False)]

    def compare(groups: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        found: list[list[int]] = []
        asking = [(_linked(group, edits), None) for group in groups if group.num_rows > 1]
        while asking:
            asked = []
            for group, answer in asking:
                try:
                    asked.append((group, group.send(answer)))
                except StopIteration as done:
                    found += done.value
            first, second, most = ([x for _, pairs in asked for x in pairs[k]] for k in range(3))
            ends = np.cumsum([len(pairs[0]) for _, pairs in asked])[:-1]
            answers = np.split(line_edits.near_pairs(first, second, most), ends) if asked else []
            asking = [(group, answer) for (group, _), answer in zip(asked, answers, strict=True)]
        a, b = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    # Few bytes can take long to compare, so their size mustn't decide the number of tasks.
    tasks = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ["segment", "low", "high"]
    places = dealt.groupBy("line").agg(F.collect_list(F.struct("own", "block", "component", *place)).alias("places"))
    together = texts.join(places, "line").select(*texts.columns, F.inline("places"))
    together = together.repartition(tasks, *place).sortWithinPartitions(*place)
    return together.mapInArrow(link, "a bigint, b bigint")


def _link_crowded(members: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """(a, b): edges that connect all near lines among those that share a crowded segment.

    ``members`` has (key, line), ``known`` the lines' texts.  The lines of a segment are dealt into blocks.
    Each block is compared by itself first, together with one line that all blocks of the segment get, so
    that copies of one line are linked without a comparison of every two blocks.  That follows only for
    segments whose lines aren't all linked by then.
    """
    own = F.col("key").bitwiseAND(F.lit(1 << 23)) != 0
    met = members.groupBy(F.shiftright("key", 24).alias("segment"), "line").agg(F.max(own).alias("own"))
    shared = met.groupBy("line").agg(F.collect_list(F.struct("segment", "own")).alias("met"))
    found = staged(known.select("line", "text", F.octet_length("text").alias("bytes")).join(shared, "line"), "crowded-segments")
    owned = F.filter("met", lambda x: x["own"])["segment"]
    texts = found.select("line", "text", F.col("met.segment").alias("segments"), owned.alias("owned"))
    met = found.select("line", "bytes", F.inline("met"))

    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / MOST_COMPARED, F.sum("bytes") / MOST_BYTES)).cast("int")
    sizes = met.groupBy("segment").agg(blocks.alias("blocks"), F.max(F.struct("own", "line"))["line"].alias("hub"))
    every, block = F.sequence(F.lit(0), F.col("blocks") - 1), F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int")
    dealt = met.join(sizes, "segment").withColumn("block", block)
    alone = dealt.withColumn("low", F.explode(F.when(F.col("line") == F.col("hub"), every).otherwise(F.array("block"))))
    columns = ["segment", "line", "own", "block", "low", "high", "component"]
    edges = staged(_link_groups(alone.withColumns({"high": F.col("low"), "component": F.col("line")}).select(*columns), texts, edits), "crowded-edges")
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return edges

    classes = connected_components(edges).withColumnRenamed("node", "line")
    large = staged(large.join(classes, "line", "left").withColumn("component", F.coalesce("component", "line")), "large-segments")
    apart = large.groupBy("segment").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    across = (
        large.join(apart.select("segment"), "segment")
        .withColumn("other", F.explode(every))
        .where("other != block")
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    return edges.union(_link_groups(across.select(*columns), texts, edits))


def near_lines(texts: DataFrame, lines: DataFrame, edits: int, min_bytes: int) -> DataFrame:
    """Edges (a, b) between hashes of distinct lines that connect all lines within the edits allowed for their length.

    ``texts`` has whole texts in ``text``; ``lines`` has (line, text) for every line of them.
    """
    whole = texts.select(F.lit(0).cast("bigint").alias("parent"), F.lit(None).cast("bigint").alias("line"), "text")
    # From this size on, lines may differ by more than ``edits``; a shorter one is near at most as many bytes more.
    least = line_edits.BYTES_AN_EDIT * (edits + 1)
    met = staged(_meetings(_keyed(whole, edits, min_bytes, least + edits)), "line-meetings")
    longer = staged(_long_meetings(_long_keyed(texts, max(least, min_bytes))), "longer-line-meetings")
    both = met.union(longer)

    def texts_of(wanted: DataFrame, name: str) -> DataFrame:
        own = copied_if_small(staged(wanted.distinct(), name), 16)
        return lines.join(own, "line", "left_semi").groupBy("line").agg(F.first("text").cast("binary").alias("text"))

    known = staged(texts_of(both.where("b is null").select(F.col("a").alias("line")), "crowded-lines"), "crowded-texts")
    pairs = both.where("b is not null").select("a", "b")
    # ``line`` names what is left of a line at a level, ``origin`` the line itself.
    level = known.withColumns({"parent": F.lit(0).cast("bigint"), "origin": F.col("line")})
    while not (crowded := met.where("b is null").select("key", F.col("a").alias("line"))).isEmpty():
        rests = staged(_cut_out(crowded.distinct().join(level, "line"), edits), "line-rests")
        # So little is left that any two match: linking each to the first of them is enough.
        alike = rests.where(F.octet_length("text") <= edits)
        hubs = alike.groupBy("parent").agg(F.min("origin").alias("a"))
        pairs = pairs.union(alike.join(hubs, "parent").select("a", F.col("origin").alias("b")))
        level = rests.where(F.octet_length("text") > edits)
        met = staged(_meetings(_keyed(level, edits)), "line-meetings")
        names = level.select("line", "origin")
        found = met.where("b is not null").select("a", "b").join(names.toDF("a", "from"), "a").join(names.toDF("b", "to"), "b")
        pairs = pairs.union(found.select("from", "to"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(c).to_pylist() for c in ("text_a", "text_b"))
            most = [line_edits.allowed(min(len(a), len(b)), edits) for a, b in zip(first, second, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(line_edits.near_pairs(first, second, most)))

    ordered = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    ordered = staged(ordered, "line-pairs")
    # Not written, so that both joins share one shuffle of the texts.
    met_texts = texts_of(ordered.select(F.explode(F.array("a", "b")).alias("line")), "paired-lines")
    verified = (
        ordered.join(met_texts.toDF("a", "text_a"), "a")
        .join(met_texts.toDF("b", "text_b"), "b")
        .mapInArrow(verify, "a bigint, b bigint")
    )
    members = longer.where("b is null").select("key", F.col("a").alias("line"))
    return verified.union(_link_crowded(members, known, edits))


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = 1, min_bytes: int = 20
) -> DataFrame:
    """Every row of ``docs`` with repeated lines taken out of ``text``; adds ``n_lines`` and ``n_removed``.

    Lines of at least ``min_bytes`` UTF-8 bytes that are at most ``edits`` bytes apart, or one byte
    for every 25 of the shorter line, directly or through others, are one class.  Its first
    occurrence, by document id and place, stays.  Rows with the same id and text count as one document and stay alike.  Null texts stay null and have
    no lines; a document that loses every line keeps an empty text.  Null ids come last.
    Of shorter lines, blank ones aside, only exact repeats are taken out, and only of those that occur
    in at least ``MANY_DOCUMENTS`` documents.

    Longer lines are found by the segments they share, which catches nearly all of them, not all: an
    edit may move a segment's ends.
    """
    row = F.xxhash64(F.col(doc_id), F.col(text))
    split = docs.select(F.col(doc_id).alias("doc_id"), row.alias("row"), F.posexplode(F.split(text, "\n")).alias("no", "text"))
    lines = split.where(F.octet_length("text") >= min_bytes).withColumn("line", F.xxhash64("text"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "no").alias("place")
    places = staged(lines.select("line", place), "line-places")
    short = split.where((F.octet_length("text") < min_bytes) & F.col("text").rlike(r"\S"))
    short_places = staged(short.select(F.xxhash64("text").alias("line"), place), "short-line-places")
    within = short_places.groupBy("line", "place.row").agg(F.min("place").alias("first"))
    common = within.groupBy("line").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= MANY_DOCUMENTS)
    edges = near_lines(docs.select(F.col(text).alias("text")), lines.select("line", "text"), edits, min_bytes)
    classes = connected_components(staged(edges, "near-lines")).withColumnRenamed("node", "line")
    firsts = staged(
        places.groupBy("line").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).join(classes, "line", "left"),
        "line-classes",
    )
    shared = firsts.where("component is not null").groupBy("component").agg(F.min("first").alias("first"))
    kept = staged(
        firsts.where("component is not null").select("line", "component").join(shared, "component").select("line", "first")
        .union(firsts.where("component is null and n > 1").select("line", "first"))
        .union(common.select("line", "first")),
        "repeated-lines",
    )
    removed = (
        places.union(short_places).join(kept, "line").where("place != first").groupBy("place.row").agg(F.collect_set("place.no").alias("_gone"))
    )
    own_row, own_lines, gone_at = (free_name(docs, name) for name in ("_row", "_lines", "_gone"))
    gone_from = staged(removed.select(F.col("row").alias(own_row), F.col("_gone").alias(gone_at)), "removed-lines")
    gone = F.coalesce(gone_at, F.array().cast("array<int>"))
    left = F.array_except(F.sequence(F.lit(0), F.size(own_lines) - 1), gone)
    kept_text = F.array_join(F.transform(left, lambda i: F.get(own_lines, i)), "\n")
    return (
        docs.withColumn(own_row, row)
        .join(copied_if_small(gone_from, F.size(gone_at) * 4 + 40), own_row, "left")
        .withColumn(own_lines, F.split(text, "\n"))
        .withColumn(text, F.when(F.col(gone_at).isNull(), F.col(text)).otherwise(kept_text))
        .withColumn("n_lines", F.coalesce(F.size(own_lines), F.lit(0)).cast("bigint"))
        .withColumn("n_removed", F.size(gone).cast("bigint"))
        .drop(own_row, own_lines, gone_at)
    )
