"""Quality rules judged per document and per host.

Each document gets counts that simple rules test.  The failures are then summed per host, and
each host's failure rate is shrunk towards the rate of all hosts with a beta prior whose
strength is estimated from the spread of the rates.  A host whose shrunken rate is above the
limit takes its remaining documents down with it: a site that mostly publishes junk is not
trusted for the few pages that slip through.  A host with few documents stays near the prior
and is not condemned by them.

All of it is native column expressions.  Documents are read once; only the counts are staged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.llm.words import NOT_SPACE, bound, covered, gram_hashes, spaced_words
from ordersift.session import staged

# Documents that the prior counts as if hosts don't differ.
EQUAL_HOSTS = 1e6
SYMBOLS = r"[#*$%&|<>]"


def repeated_gram_words(grams: Column, size: int) -> Column:
    """Words inside ``size``-word windows that occur at least twice, given the windows' hashes.

    Most texts repeat no window; they are told apart by a hash set and never sorted.
    """

    def repeats(ordered: Column) -> Column:
        twin = F.filter(
            ordered,
            lambda x, i: F.coalesce(x["gram"] == F.get(ordered, i - 1)["gram"], F.lit(False))
            | F.coalesce(x["gram"] == F.get(ordered, i + 1)["gram"], F.lit(False)),
        )
        spans = F.transform(twin, lambda x: F.struct(x["start"].alias("start"), F.lit(size).alias("length")))
        return covered(F.sort_array(spans))

    placed = F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.cast("bigint").alias("start")))
    return F.when(F.size(grams) == F.size(F.array_distinct(grams)), F.lit(0).cast("bigint")).otherwise(
        bound(F.sort_array(placed), repeats)
    )


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules test; a null text counts as empty.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: markup-like characters;
    ``n_dup_lines``: lines with a word that equal an earlier line; ``n_repeat_words``: words in
    three-word windows that occur at least twice.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    with_words = docs.withColumn("_words", spaced_words(F.col(text))).withColumn(
        "_lines", F.filter(F.split(value, "\n"), lambda line: line.rlike(NOT_SPACE))
    )
    return (
        with_words.withColumn("_grams", gram_hashes(F.col("_words"), 3))
        .withColumns(
            {
                "n_words": F.size("_words").cast("bigint"),
                "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
                "n_symbols": F.regexp_count(value, F.lit(SYMBOLS)).cast("bigint"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
                "n_repeat_words": repeated_gram_words(F.col("_grams"), 3),
            }
        )
        .drop("_words", "_lines", "_grams")
    )


def prior_weight(n: int, failures: int, spread: float, chance: float) -> float:
    """How many documents the prior counts as: the fewer, the more the hosts really differ.

    ``spread`` is the variance of the hosts' failure rates, ``chance`` the mean of one over their sizes.
    With equal hosts the variance would be rate x (1 - rate) x ``chance``.
    """
    single = failures * (n - failures) / n**2 if n else 0.0
    beyond = (spread / single - chance) / (1 - chance) if single and chance < 1 else 0.0
    return min(max(1.0, 1 / beyond - 1), EQUAL_HOSTS) if beyond > 0 else EQUAL_HOSTS


def failing_hosts(judged: DataFrame, host: str, failed: str, max_failure_rate: float) -> DataFrame:
    """Hosts whose shrunken failure rate is above the limit, with ``n``, ``failures`` and ``rate``.

    The prior is a beta distribution with the pooled failure rate as its mean.  Its weight, at least
    one document's worth, comes from how much the hosts' rates vary beyond what chance alone gives
    hosts of their sizes; if they don't, all hosts count as equal.  One row of sums reaches the driver.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(failed).cast("bigint")).alias("failures")
    )
    rate = F.col("failures") / F.col("n")
    seen = hosts.agg(
        F.sum("n").alias("n"),
        F.sum("failures").alias("failures"),
        F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("n")).alias("chance"),
    ).first()
    weight = prior_weight(seen["n"] or 0, seen["failures"] or 0, seen["spread"] or 0.0, seen["chance"] or 1.0)
    mean = (seen["failures"] or 0) / (seen["n"] or 1)
    shrunken = (F.col("failures") + F.lit(mean * weight)) / (F.col("n") + F.lit(weight))
    return hosts.withColumn("rate", shrunken).where(F.col("rate") > max_failure_rate)


def apply_host_rules(
    docs: DataFrame,
    keep: list[str],
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_failure_rate: float = 0.75,
) -> DataFrame:
    """One row per document: columns ``keep``, its counts, ``base_failed`` and ``kept``.

    A document fails by itself with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent of its words in repeated windows.  Others are kept unless
    their host fails.  Documents without a host are judged by themselves alone.  Repeated rows
    stay repeated; an empty table gives an empty result.
    """
    counts = text_counts(docs.select(*keep, F.col(host).alias("_host"), F.col(text).alias("_text")), "_text")
    judged = staged(
        counts.drop("_text").withColumn(
            "base_failed",
            (F.col("n_words") < min_words)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent),
        ),
        "host-rules",
    )
    bad = staged(failing_hosts(judged, "_host", "base_failed", max_failure_rate).select("_host"), "failing-hosts")
    return (
        judged.join(bad.withColumn("_bad", F.lit(True)), "_host", "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("_bad").isNull())
        .drop("_host", "_bad")
    )
