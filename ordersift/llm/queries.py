"""The operators of this subpackage applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.llm import (
    host_rules,
    html_text,
    language,
    lines,
    mixing,
    neighbours,
    passages,
    quality,
    simhash,
    urls,
    winnowing,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document, and whether it and its source pass."""
    return host_rules.apply_host_rules(table(spark, data_dir, "documents"), ["doc_id"])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = winnowing.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document lie in strings of 200 bytes that occur elsewhere, and what is left."""
    found = passages.remove_repeated_passages(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    return mixing.mix_sources(table(spark, data_dir, "documents"), ["doc_id"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from the labelled ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = quality.score_documents(docs, labels)
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, data_dir, "pages"), ["page_id", "url"])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one already has."""
    cleaned = lines.drop_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page may be used, by its url's rule or that of an equivalent page."""
    return urls.judge_urls(table(spark, data_dir, "pages"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.train(docs.where(~F.col("held_out")).select("lang", "text"))
    return language.identify(docs, model, "text", ["doc_id", "held_out"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
