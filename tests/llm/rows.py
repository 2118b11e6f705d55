"""Small document tables for the tests, with the odd rows every operator must take."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, lang, source) as a documents table."""
    full = [(r[0], r[1], *(r[2:4] if len(r) > 2 else ("en", "site")), len(r[1]) if r[1] else None) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Invented words in sentences of up to 15 words, one sentence a line."""
    rng = random.Random(seed)
    names = ["".join(chr(97 + (i * 7 + j * 11 + i // 26 * j) % 26) for j in range(2 + i % 7)) for i in range(vocabulary)]
    out = []
    while words > 0:
        n = min(words, rng.randint(5, 15))
        out.append(" ".join(rng.choice(names) for _ in range(n)).capitalize() + ".")
        words -= n
    return "\n".join(out)


# Made up for the tests: null, empty and blank texts, other scripts, controls and a very long line.
ODD_TEXTS = [None, "", " \t\n\v\f\r ", "x", "Ünïcode ÉTÉ été 中文 字 😀     end", "a\x00b\x01 c", "word " * 5000, "=" * 3000]
