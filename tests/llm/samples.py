"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wickwork.sources.literal import create_literal_df

# Synthetic cases: null and empty text, whitespace variants, multibyte characters, a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two joined words\x00and\x85more \n\n",
    "ÄÖÜ İ ẞ 東京 🙂🙂 é \U0001f9ea",
    "x" * 5000,
]


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and lines of random words; different seeds share no long passage."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pé ri so tu vo we ßa zi the of and".split()
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    parts = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(parts).strip()


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    default_columns = [
        "key",
        "row",
        "salt",
        "size",
        "shard",
        "score",
        "label",
        "odd.name",
    ]
    return df.withColumns(
        {name: lit("decoy") for name in [*default_columns, *extra_columns]}
    )


def to_sorted_tuples(rows: DataFrame | Sequence[tuple]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)
