"""Mixing sources to target weights by Sainte-Lague apportionment.

Sources share a budget of words by weight; none is repeated more often than allowed.  The budget
is cut into equal blocks of words.  Blocks go to the highest quotients ``votes / (2 k + 1)``:
first to the sources, by their targets, then to each source's shards, by their sizes.  A shard
lays its documents in a seeded order and takes whole passes plus the leading blocks of one more.

Everything but a few sums stays in Spark.  A large source has many shards, so no task sorts it
whole.  Only sizes and draws are sorted: each shard then says at which draw it stops, and the
documents, read once more, are compared with that, so texts are neither shuffled nor copied.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.llm.lines import copied_if_small
from ordersift.llm.words import spaced_words
from ordersift.operators.ordering import with_positions
from ordersift.session import staged


def share_by_weight(sources: DataFrame, budget: Fraction, most: int) -> DataFrame:
    """Add ``target``: (source, source_size, weight) share ``budget``, none above ``most`` times its size.

    What a full source can't take is shared again among the others by weight.  Each turn fills at
    least one source; only sums reach the driver.
    """
    level = Fraction(0)
    cap = F.col("source_size") * most
    while True:
        full = cap <= F.col("weight") * float(level) if level else F.lit(False)
        sums = sources.agg(
            F.sum(F.when(full, cap)).alias("filled"), F.sum(F.when(~full, F.col("weight"))).alias("weights")
        ).first()
        if not sums["weights"]:
            break
        higher = (budget - (sums["filled"] or 0)) / sums["weights"]
        if higher <= level:
            break
        level = higher
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * float(level)))


def _candidates(units: DataFrame, rivals: Column, quota: Column, votes: Column) -> DataFrame:
    """Each unit's safe seats and the quotients of the seats it may still win.

    Rounding moves a unit from its exact quota by at most half its share of the rivals, so only
    that many quotients around the quota are compared.
    """
    margin = F.ceil(rivals) + 2
    exact = F.floor(quota)
    return (
        units.withColumn("safe", F.greatest(exact - margin, F.lit(0)))
        .withColumn("seat", F.explode(F.sequence("safe", exact + margin)))
        .withColumn("quotient", votes / (F.col("seat") * 2 + 1))
    )


def apportion_sources(sources: DataFrame, blocks: int) -> DataFrame:
    """Add ``blocks``: (source, target, ...) share exactly ``blocks`` seats by the highest quotients."""
    sums = sources.agg(F.sum(F.col("target").cast("decimal(38,6)")).alias("votes"), F.count(F.lit(1)).alias("n")).first()
    if not sums["votes"]:
        return sources.withColumn("blocks", F.lit(0).cast("bigint"))
    share = F.col("target") / float(sums["votes"])
    rivals = staged(_candidates(sources, share * sums["n"] / 2, share * blocks, F.col("target")), "source-quotients")
    safe = rivals.groupBy("source").agg(F.first("safe").alias("safe")).agg(F.sum("safe")).first()[0]
    ranked = with_positions(rivals, [F.col("quotient").desc(), F.col("source").asc_nulls_last(), F.col("seat").asc()])
    won = F.col("safe") + F.count(F.when(F.col("position") <= blocks - safe, 1))
    names = [c for c in sources.columns if c != "source"]
    return ranked.groupBy("source", "safe", *names).agg(won.alias("blocks")).drop("safe")


def apportion_shards(shards: DataFrame) -> DataFrame:
    """Add ``shard_blocks``: the shards of a source share its ``blocks`` by their ``shard_size``."""
    own = Window.partitionBy("source")
    share = F.col("shard_size") / F.greatest(F.col("source_size"), F.lit(1))
    rivals = _candidates(
        shards.withColumn("rivals", F.count(F.lit(1)).over(own)),
        share * F.col("rivals") / 2, share * F.col("blocks"), F.col("shard_size").cast("double"),
    )
    place = F.row_number().over(own.orderBy(F.col("quotient").desc(), "shard", "seat"))
    safe = F.sum(F.when(F.col("seat") == F.col("safe"), F.col("safe"))).over(own)
    won = F.col("safe") + F.count(F.when(F.col("place") <= F.col("blocks") - F.col("all_safe"), 1))
    return (
        rivals.withColumn("place", place)
        .withColumn("all_safe", safe)
        .groupBy("source", "shard", "source_size", "target", "shard_size", "safe")
        .agg(won.alias("shard_blocks"))
        .drop("safe")
    )


def mix_sources(
    docs: DataFrame,
    keep: list[str],
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    budget: Fraction = Fraction(3, 2),
    most: int = 2,
    block_words: int = 32,
    shard_docs: int = 50_000,
    seed: int = 7,
) -> DataFrame:
    """Columns ``keep`` with ``size``, ``source_size``, ``target`` and ``taken`` for every row.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``budget`` times
    all words; none gets more than ``most`` times its own.  ``taken`` counts the words that the
    mix takes from a document, repeats included, at most ``most`` times its size.  The draw
    depends on ids and texts alone, so reruns agree, and rows with the same id and text get the
    same share.  Texts without words take nothing.
    """
    measured = {
        "_source": F.col(source),
        "_size": F.size(spaced_words(F.col(text))).cast("bigint"),
        "_draw": F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed)),
    }
    sized = staged(docs.select(*[c.alias(name) for name, c in measured.items()]), "document-sizes")
    totals = staged(
        sized.groupBy(F.col("_source").alias("source")).agg(
            F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("source_docs")
        ),
        "source-sizes",
    )
    turn = (F.col("position") - 1) % len(weights)
    weighed = with_positions(totals, [F.col("source").asc_nulls_last()]).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    )
    all_words = totals.agg(F.sum("source_size")).first()[0] or 0
    targets = share_by_weight(weighed.drop("position"), budget * all_words, most)
    seats = staged(apportion_sources(targets, round(budget * all_words / block_words)), "source-blocks")

    shards_of = F.ceil(F.col("source_docs") / shard_docs)
    lists = copied_if_small(
        seats.select(F.col("source").alias("_from"), shards_of.alias("_shards")), F.coalesce(F.octet_length("_from"), F.lit(0)) + 16
    )

    def placed(rows: DataFrame) -> DataFrame:
        found = rows.join(lists, F.col("_source").eqNullSafe(F.col("_from"))).drop("_from")
        return found.withColumn("_shard", F.pmod(F.xxhash64("_draw"), F.col("_shards")))

    shards = placed(sized).groupBy(F.col("_source").alias("source"), F.col("_shard").alias("shard")).agg(
        F.sum("_size").alias("shard_size")
    )
    words = F.least(F.col("shard_blocks") * block_words, F.col("shard_size") * most)
    quotas = staged(
        apportion_shards(
            shards.alias("s").join(seats.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "source_size", "target", "blocks")
        ).select(
            F.col("source").alias("_of_source"), F.col("shard").alias("_of_shard"), "source_size", "target",
            F.call_function("div", words, F.greatest("shard_size", F.lit(1))).alias("_passes"),
            (words % F.greatest("shard_size", F.lit(1))).alias("_rest"),
        ),
        "shard-quotas",
    )

    own_shard = F.col("_source").eqNullSafe(F.col("_of_source")) & (F.col("_shard") == F.col("_of_shard"))
    through = F.sum("_size").over(Window.partitionBy("_source", "_shard").orderBy("_draw"))  # equal draws included
    beyond = F.col("_through") > F.col("_rest")
    stops = staged(
        placed(sized).withColumn("_through", through)
        .join(quotas, own_shard)
        .groupBy(*quotas.columns)
        .agg(
            F.min(F.when(beyond, F.struct("_draw", "_through"))).alias("_stop"),
            F.coalesce(F.max(F.when(~beyond, F.col("_through"))), F.lit(0)).alias("_before"),
        ),
        "shard-stops",
    )
    left = (F.col("_rest") - F.col("_before")) * F.col("_size")
    partly = (
        F.when(F.col("_stop").isNull() | (F.col("_draw") < F.col("_stop._draw")), F.col("_size"))
        .when(F.col("_draw") == F.col("_stop._draw"), F.call_function("div", left, F.col("_stop._through") - F.col("_before")))
        .otherwise(0)
    )
    rows = docs.select(F.struct(*keep).alias("_row"), *[c.alias(name) for name, c in measured.items()])
    ends = copied_if_small(stops, F.coalesce(F.octet_length("_of_source"), F.lit(0)) + 80)
    return placed(rows).join(ends, own_shard).select(
        "_row.*", F.col("_size").alias("size"), "source_size", "target", (F.col("_passes") * F.col("_size") + partly).alias("taken")
    )
