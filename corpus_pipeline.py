"""Pipeline that turns raw documents into a shuffled, tokenised training mix.

Each stage takes the SparkSession, the previous stage's output, and the source directory. Every
stage except the last preserves the input columns. The first stage drops null texts, the second
removes duplicate rows, and empty input produces empty output; see the operator docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from wickwork.llm import mixing, pieces, quality, repeats, simhash
from wickwork.llm.frames import stored
from wickwork.llm.jobs import RECIPE, read_table
from wickwork.sources.folders import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using heuristic rules and a classifier trained on the labels table."""
    return quality.filter_by_quality(
        docs, quality.train(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one document per near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of at least 200 bytes and drop documents left empty."""
    return repeats.remove_repeats(docs, min_bytes=200).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document at most twice to match the source weights, then shuffle the rows."""
    return mixing.mix(docs, RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs, preserving row order."""
    encoded_df = pieces.encode(docs, pieces.read_model(), keep=["doc_id", "source"])
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            docs = stored(stage(spark, docs, sf_dir), lasting=True)
    return docs
