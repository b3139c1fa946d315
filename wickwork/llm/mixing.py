"""Mix sources to target weights and assign the result to shuffled shards with a splitting tree.

1. Each source's documents are concatenated in a seeded random order, repeating as often as its
   target requires. That stream is split into equal-length *blocks*; the block count is its quota.
2. A binary tree over the output shards splits the quotas. Every node assigns its left child a
   multivariate hypergeometric sample, so shards are composed as if all blocks had been shuffled
   globally, and the quotas are met exactly. A node's sample depends only on the seed and its
   position, so each task traverses only the paths to its own shards.
3. A shard's share of a source is a range of slots, which a keyed permutation maps to blocks that
   no other shard gets. Each shard then shuffles its own documents.

Planning uses only document sizes. Text is shuffled only to join with the plan and to repartition
by shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from wickwork.llm.arrays import concat_ranges, splitmix64
from wickwork.llm.frames import (
    WORD_PATTERN,
    Batches,
    Columns,
    document_key,
    pack_rows,
    map_batches,
    stored,
    unpack_rows,
    sanitize_text,
)
from wickwork.sources.literal import create_literal_df

# Weights by source, or a function of a source's zero-based rank in code point order, nulls last.
Weights = Mapping[str | None, float] | Callable[[int], float]

# Every tree node holds one count per source. Exceeding this limit raises an error.
MAX_SOURCES = 1_000_000

# Hash buckets per source, so that word offsets can be computed in parallel.
_NUM_BUCKETS = 4096
# NumPy's sampler needs a population under 10**9, so the block size grows to stay below this limit.
_MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class Recipe:
    """Source weights and sharding configuration for a mix. Sizes are in words."""

    weights: Weights
    volume: float = 1.0  # output size, as a multiple of the total size of all sources
    most_repeats: float = (
        2.0  # cap on a source's contribution, as a multiple of its own size
    )
    block_words: int = 2048
    shard_words: int = 4_000_000
    seed: int = 0

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, float]:
        """Allocate target word counts by weight, redistributing any excess over a source's cap."""
        names = sorted(sizes, key=lambda name: (name is None, name))
        if callable(self.weights):
            weights = {
                name: Fraction(self.weights(rank)) for rank, name in enumerate(names)
            }
        else:
            weights = {name: Fraction(self.weights.get(name, 0)) for name in names}
        if min(weights.values(), default=0) < 0:
            raise ValueError("weights must not be negative")

        targets = dict.fromkeys(names, 0.0)
        remaining_words = Fraction(self.volume) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        # Sources reach their cap in this order, so a single pass redistributes all the excess.
        for name in sorted(
            filter(weights.get, names), key=lambda n: sizes[n] / weights[n]
        ):
            share = min(
                remaining_words * weights[name] / remaining_weight,
                Fraction(self.most_repeats) * sizes[name],
            )
            targets[name] = float(share)
            remaining_words = remaining_words - share
            remaining_weight = remaining_weight - weights[name]
        return targets


@dataclass(frozen=True)
class SplittingTree:
    """Assigns ``quotas[s]`` blocks of each source ``s`` to shards, balanced to within one block."""

    quotas: Sequence[int]
    shards: int
    seed: int

    def deal(
        self, start: int, stop: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (shard id, source ids, block ids) for each shard in ``[start, stop)``."""
        quotas = np.array(self.quotas, np.int64)
        total_blocks = int(quotas.sum())
        keys = np.random.default_rng(self.seed).integers(
            2**63, size=len(quotas), dtype=np.uint64
        )
        stack = [(0, self.shards, np.zeros_like(quotas), quotas)]
        while stack:
            low, high, slot_offsets, counts = stack.pop()
            if high <= start or low >= stop:
                continue
            if high - low == 1:
                source_ids = np.repeat(np.arange(len(counts)), counts)
                slots = concat_ranges(slot_offsets, counts)
                yield low, source_ids, _permute(
                    slots, quotas[source_ids], keys[source_ids]
                )
                continue
            mid = (low + high) // 2
            left_capacity = (
                total_blocks * mid // self.shards - total_blocks * low // self.shards
            )
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = rng.multivariate_hypergeometric(counts, left_capacity)
            stack.append((mid, high, slot_offsets + left_counts, counts - left_counts))
            stack.append((low, mid, slot_offsets, left_counts))


def plan_mix(documents: DataFrame, recipe: Recipe) -> DataFrame:
    """Assign documents to shards: a row per sampled ``copy``, or a null ``shard`` if unsampled.

    ``source_id``, ``stretch`` and ``place`` together identify an input row. Documents are never
    split. A copy belongs to the block that contains its midpoint, so each source is within half a
    document of its target, and no document is sampled more than ``ceil(most_repeats)`` times. The
    plan depends on the seed and the rows, not on their order or partitioning.

    Null is treated as a regular source, and a source without a weight is not sampled. Each row is a
    document, even if its id is null or duplicated. A document without words has size 0 and belongs
    to the block at its offset. Empty input returns an empty result.
    """
    spark = documents.sparkSession
    word_count = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = stored(
        documents.select(_mixing_key().alias("key"), word_count.alias("size"))
    )

    source_sizes = _collect_source_sizes(doc_sizes)
    targets = recipe.targets(source_sizes)
    total_words = sum(targets.values())
    block_words = max(recipe.block_words, math.ceil(total_words / _MAX_BLOCKS))
    quotas = [math.ceil(target / block_words) for target in targets.values()]
    tree = SplittingTree(
        quotas, math.ceil(total_words / recipe.shard_words), recipe.seed
    )

    sources = create_literal_df(
        spark,
        [
            (source_id, name, source_sizes[name], targets[name])
            for source_id, name in enumerate(targets)
        ],
        "source_id int, source string, source_size long, target double",
    )
    join_condition = col("key.source").eqNullSafe(sources.source)
    doc_offsets = _with_word_offsets(
        doc_sizes.join(broadcast(sources), join_condition), recipe
    )

    midpoint = col("words_before") + col("size") / 2
    num_copies = ceil(try_divide(col("target") - midpoint, col("source_size")))
    last_copy = greatest(num_copies - 1, lit(0))
    block_id = floor((midpoint + col("copy") * col("source_size")) / block_words)
    return (
        doc_offsets.withColumn("copy", explode(sequence(lit(0), last_copy)))
        # Unsampled documents get negative block ids that never match. Nulls would skew the join.
        .withColumn(
            "block", when(num_copies > 0, block_id).otherwise(-1 - col("stretch"))
        )
        .join(_assign_blocks_to_shards(spark, tree), ["source_id", "block"], "left")
        .drop("words_before")
    )


def mix(documents: DataFrame, recipe: Recipe, numbered: bool = False) -> DataFrame:
    """Return the documents sampled by ``plan_mix``, partitioned by shard and shuffled within each.

    ``numbered`` adds or replaces the columns ``shard`` and ``copy``. Rows with the same id, text
    and source are deduplicated, and the remaining row is used for all of their copies.
    """
    sampled = plan_mix(documents, recipe).filter(col("shard").isNotNull())
    sort_key = xxhash64(lit(recipe.seed), "source_id", "stretch", "place", "copy")
    sampled = sampled.select("key", "shard", "copy", sort_key.alias("order"))
    joined = (
        pack_rows(documents, _mixing_key()).dropDuplicates(["key"]).join(sampled, "key")
    )
    shuffled = joined.repartition("shard").sortWithinPartitions("shard", "order")
    return unpack_rows(shuffled, "shard", "copy") if numbered else unpack_rows(shuffled)


def count_sampled_words(plan: DataFrame) -> DataFrame:
    """Return each input row's size, its source's size and target, and its sampled word count."""
    size_cols = ["size", "source_size", "target"]
    return (
        plan.groupBy(
            "source_id", "stretch", "place", "key.doc_id", "source", *size_cols
        )
        .agg(count("shard").alias("copies"))
        .select(
            "doc_id", *size_cols, (col("copies") * col("size")).alias("taken"), "source"
        )
    )


def _mixing_key() -> Column:
    return document_key().withField("source", col("source").cast("string"))


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[str | None, int]:
    totals = (
        doc_sizes.groupBy("key.source")
        .agg(F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    return dict(totals)


def _with_word_offsets(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Add each document's rank in its bucket (``place``) and source offset (``words_before``)."""
    sort_key = xxhash64(lit(recipe.seed), "key")
    bucketed = doc_sizes.withColumn("stretch", pmod(sort_key, lit(_NUM_BUCKETS)))
    bucket_cols = ["source_id", "stretch"]
    source_cumsum = F.sum("words").over(
        Window.partitionBy("source_id").orderBy("stretch")
    )
    buckets = bucketed.groupBy(bucket_cols).agg(F.sum("size").alias("words"))
    buckets = buckets.select(
        *bucket_cols, (source_cumsum - col("words")).alias("words_before")
    )

    bucket_window = Window.partitionBy(bucket_cols).orderBy(sort_key, "key")
    bucket_cumsum = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(buckets, bucket_cols).withColumns(
        {
            "place": row_number().over(bucket_window),
            "words_before": col("words_before") + bucket_cumsum - col("size"),
        }
    )


def _assign_blocks_to_shards(spark: SparkSession, tree: SplittingTree) -> DataFrame:
    def assign_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shard_ids = batch.column("id").to_numpy()
            for shard_id, source_ids, block_ids in tree.deal(
                shard_ids[0], shard_ids[-1] + 1
            ):
                yield source_ids, block_ids, np.full(len(block_ids), shard_id)

    assignments = map_batches(
        spark.range(tree.shards), assign_blocks, "source_id int, block long, shard long"
    )
    # Force a sort-merge join. Spark would estimate the size from the shard list and broadcast this.
    return assignments.hint("merge")


def _permute(slots: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each slot through a keyed permutation of ``range(size)``.

    A Feistel network permutes the range up to the next power of four. Reapplying it until the value
    is back in range (cycle walking) gives a permutation of ``range(size)``.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = slots.astype(np.uint64)
    pending = np.arange(len(slots))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(4):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
