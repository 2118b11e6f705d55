"""Finding benchmark passages in training documents by winnowing.

Every document and benchmark item is cut into words.  Of each window of ``window`` words only
the smallest hash of its k-word grams is kept as a fingerprint, so any shared run of ``window``
words shares a fingerprint, while only about two in seven grams are compared.  Documents that
share a fingerprint are then extended: all their windows are matched against the benchmark's.

Texts are told apart by their digest, so copies of a text are extended once.  Everything is
native; the benchmark side is a stored table whose size decides how Spark joins it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.llm.words import alphanumeric_words, bound, covered, gram_hashes
from ordersift.session import staged


def fingerprints(words: Column, window: int) -> Column:
    """The smallest gram hash of each window, each value once.

    ``words`` must be a plain column or bound.  Grams have half a window's words.
    """
    gram = (window + 1) // 2
    per_window = window - gram + 1
    hashes = gram_hashes(words, gram)

    def smallest(h: Column) -> Column:
        return F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - (per_window - 1), F.lit(0))),
            lambda first, i: F.least(first, *[F.get(h, i + step) for step in range(1, per_window)]),
        )

    return F.array_distinct(bound(hashes, smallest))


def _item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """(length, words, item): every item's words with the length of its windows."""
    return (
        items.select(F.col(item_id).alias("item"), alphanumeric_words(F.col(text)).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("length", F.least(F.size("words"), F.lit(window)))
    )


def _per_length(all_words: Column, lengths: list[int]) -> Column:
    """(length, gram, start) of every run of each given length."""

    def runs(words: Column, n: int) -> Column:
        return F.transform(
            gram_hashes(words, n),
            lambda gram, i: F.struct(F.lit(n).alias("length"), gram.alias("gram"), i.cast("bigint").alias("start")),
        )

    return bound(all_words, lambda words: F.concat(*[runs(words, n) for n in lengths]))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
) -> DataFrame:
    """One row per document: how much of it also occurs in the benchmark.

    Returns ``doc_id``, ``text_key`` (digest of the text), ``n_words``, ``n_hit`` (words inside an
    occurrence of a benchmark window), ``items`` (sorted ids, as strings, of the items with such
    windows).  An item shorter than a window is one window of its own length.  Null texts have no
    words; items without an id still mark words.  Repeated documents stay repeated, and repeated
    items count once.
    """
    items = staged(_item_windows(benchmark, item_id, item_text, window), "benchmark-words")
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())
    short = [n for n in lengths if n < window]

    def keys(words: Column) -> Column:
        """What candidates are found by: fingerprints, and whole grams for short items."""
        return bound(
            words, lambda w: F.array_distinct(F.concat(fingerprints(w, window), *[gram_hashes(w, n) for n in short]))
        )

    known = staged(
        items.select(F.explode(keys(F.col("words"))).alias("key")).distinct().withColumn("shared", F.lit(True)),
        "benchmark-fingerprints",
    )
    digest = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    # Each document has one row without a fingerprint, which always stays, and one for each that is shared.
    cut = docs.select(
        F.col(doc_id).alias("doc_id"), digest.alias("text_key"), alphanumeric_words(F.col(text)).alias("words")
    )
    read = staged(
        cut.select(
            "doc_id",
            "text_key",
            F.size("words").cast("bigint").alias("n_words"),
            F.explode(F.concat(F.array(F.lit(None).cast("bigint")), keys(F.col("words")))).alias("key"),
        )
        .join(known, "key", "left")
        .where(F.col("key").isNull() | F.col("shared"))
        .select("doc_id", "text_key", "n_words", F.col("shared").isNotNull().alias("shared")),
        "document-fingerprints",
    )
    candidates = staged(read.where("shared").select("text_key").distinct(), "candidate-texts")

    windows = staged(
        items.select("item", F.explode(_per_length(F.col("words"), lengths)).alias("w"), "length")
        .where(F.col("w.length") == F.col("length"))
        .groupBy("w.length", "w.gram")
        .agg(F.collect_set(F.col("item").cast("string")).alias("items"))
        if lengths
        else items.select("length", F.lit(0).cast("bigint").alias("gram"), F.array("item").cast("array<string>").alias("items")),
        "benchmark-windows",
    )
    texts = (
        docs.select(digest.alias("text_key"), F.col(text).alias("text"))
        .join(candidates, "text_key", "left_semi")
        .groupBy("text_key")
        .agg(F.first("text").alias("text"))
        .select("text_key", alphanumeric_words(F.col("text")).alias("words"))
    )
    hits = (
        texts.select("text_key", F.explode(_per_length(F.col("words"), lengths or [window])).alias("w"))
        .select("text_key", "w.length", "w.gram", "w.start")
        .join(windows, ["length", "gram"])
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
        .select("text_key", covered(F.col("spans")).alias("n_hit"), F.sort_array("items").alias("items"))
    )
    return (
        read.where(~F.col("shared"))
        .join(staged(hits, "benchmark-hits"), "text_key", "left")
        .select(
            "doc_id",
            "text_key",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
