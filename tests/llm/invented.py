"""Builders for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardcast.runtime import create_small_df

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row_id",
    "text_key",
    "digest",
    "count",
    "first",
    "score",
    "toxic",
    "line",
    "line_no",
    "tokens",
    "leaf",
    "fingerprint",
    "component_id",
    "start",
    "length",
    "offset",
    "ids",
    "spans",
    "item",
    "item_id",
    "seed",
    "n_tokens",
    "kept",
    "row",
    "host",
    "path",
    "site",
    "rule",
    "verdict",
    "bad",
    "_salt",
    "odd.name",
)


def generate_text(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with ``n_partitions`` partitions."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


LONG_TEXT = "\n".join(generate_text(10_000 + line_no, 100) for line_no in range(3_000))

# Covers nulls, blanks, ties, duplicate rows, an id with two texts, multi-byte characters and a 2 MB text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, generate_text(4)),
    (4, generate_text(4)),
    (5, generate_text(5)),
    (5, generate_text(55)),
    (6, generate_text(5)),
    (None, generate_text(7)),
    (None, generate_text(4)),
    (None, None),
    (-(2**63), "Él ÑU\u0301 \U0001f3e5 漢字\x00 <|endoftext|> it's\u00a0so\x1c"),
    (2**63 - 1, "one"),
    (9, LONG_TEXT),
]
