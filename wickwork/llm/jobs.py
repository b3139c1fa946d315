"""Jobs that run each operator with production settings on the full tables in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    lit,
    octet_length,
    sha2,
    size,
)

from wickwork.llm import (
    chat,
    language_model,
    mixing,
    neighbours,
    pieces,
    quality,
    repeats,
    simhash,
    toxicity,
    warc,
)
from wickwork.llm.fitting import is_held_out
from wickwork.llm.frames import sanitize_text
from wickwork.sources.folders import Folder, create_scratch_folder

# Sources, sorted by name, get weights 5, 2, 1, 5, ... in a mix 1.5 times the size of the corpus.
RECIPE = mixing.Recipe(
    weights=lambda rank: (5, 2, 1)[rank % 3], volume=1.5, most_repeats=2
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet((Folder(spark, str(folder)) / f"{name}.parquet").path)


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_table(spark, source, "embeddings")
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=20)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    return mixing.count_sampled_words(
        mixing.plan_mix(read_table(spark, source, "documents"), RECIPE)
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules and a trained classifier."""
    documents = read_table(spark, source, "documents")
    model = quality.train(documents, read_table(spark, source, "labels"))
    return quality.score_quality(documents, model, keep=["doc_id"])


def language_scores(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute each document's log probability under models trained on 90% of the documents."""
    documents = read_table(spark, source, "documents")
    return language_model.score_documents(
        documents, is_held_out(10), pieces.read_model(model)
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, source, "documents"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels for evaluation."""
    documents = read_table(spark, source, "documents")
    held_out = is_held_out(5)
    model = toxicity.train(
        documents, read_table(spark, source, "labels").filter(~held_out)
    )
    scored = toxicity.classify(documents, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def warc_round_trip(
    spark: SparkSession, source: str, packages: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the ``packages`` folder or scratch space, and read them back."""
    folder = packages or create_scratch_folder(spark, "packages").path
    written = warc.write_packages(read_table(spark, source, "pages"), folder)
    return warc.read_records(warc.read_index(written)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def repeated_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's repeated-span statistics and a digest of the deduplicated text."""
    with_spans = repeats.find_repeats(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    removed = aggregate(
        "spans", lit(0), lambda total, span: total + (span.stop - span.start)
    )
    return with_spans.select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        removed.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(repeats.bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def piece_round_trip(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, source, "documents")
    return pieces.round_trip(
        documents, pieces.read_model(model), keep=["doc_id"]
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Format conversations as training text, with loss spans over the assistant's turns."""
    return chat.format_conversations(read_table(spark, source, "conversations"))
