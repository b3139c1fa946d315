from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
    split_into_words,
)
from wickwork.llm import jobs, mixing
from wickwork.sources.literal import create_literal_df

SCHEMA = "doc_id long, text string, source string"
RECIPE = mixing.Recipe(jobs.RECIPE.weights, 1.5, block_words=50, shard_words=1500)
ROWS = [
    *(
        (n, generate_text(n, 5 + n % 40), ["B", "a", "a", "é", None, "a"][n % 6])
        for n in range(400)
    ),
    *((500 + n, text, "B") for n, text in enumerate(EDGE_CASE_TEXTS)),
    (None, "no id", "é"),
    (3, "the id of another", "é"),
    *[(600, "the same row twice", "B")] * 2,
    (700, None, "wordless"),
]


def test_targets_redistribute_excess_from_capped_sources():
    # Split 450 words 5:2:1. "a" is capped at 20; "b" would then get 286.7 and is capped at 180.
    assert jobs.RECIPE.targets({"b": 90, None: 200, "a": 10}) == {
        "a": 20,
        "b": 180,
        None: 250,
    }
    assert mixing.Recipe({"a": 1}, volume=9).targets({"a": 10, "b": 5}) == {
        "a": 20,
        "b": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        mixing.Recipe({"a": -1}).targets({"a": 1})


def test_tree_assigns_each_block_once_regardless_of_start_shard():
    tree = mixing.SplittingTree([700, 0, 1, 302], shards=13, seed=5)
    assignments = [(shard, list(zip(*blocks))) for shard, *blocks in tree.deal(0, 13)]
    per_shard_assignments = [
        (s, list(zip(*blocks))) for n in range(13) for s, *blocks in tree.deal(n, n + 1)
    ]
    assert assignments == per_shard_assignments
    assert {len(blocks) for _, blocks in assignments} == {77, 78}
    assert sorted(block for _, blocks in assignments for block in blocks) == [
        (source, block)
        for source, quota in enumerate(tree.quotas)
        for block in range(quota)
    ]


def test_source_counts_per_shard_match_hypergeometric_mean_and_variance():
    tree = mixing.SplittingTree([30_000, 70_000], shards=1000, seed=1)
    counts = [np.count_nonzero(sources == 0) for _, sources, _ in tree.deal(0, 1000)]
    assert np.mean(counts) == 30
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7, rel=0.15)


def test_sampled_words_per_source_are_within_half_a_document_of_target(spark):
    docs_df = with_conflicting_columns(
        create_literal_df(spark, ROWS, SCHEMA), "target", "block"
    )
    word_counts = mixing.count_sampled_words(mixing.plan_mix(docs_df, RECIPE)).collect()
    assert to_sorted_tuples(
        [(row.doc_id, row.size) for row in word_counts]
    ) == to_sorted_tuples(
        [(doc_id, len(split_into_words(text))) for doc_id, text, _ in ROWS]
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in word_counts)
    for source in {row[2] for row in ROWS}:
        source_rows = [row for row in word_counts if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2
        )

    reversed_counts_df = mixing.count_sampled_words(
        mixing.plan_mix(create_literal_df(spark, ROWS[::-1], SCHEMA), RECIPE)
    )
    assert to_sorted_tuples(reversed_counts_df) == to_sorted_tuples(word_counts)


def test_mix_contains_planned_copies_in_shuffled_shards(spark):
    docs_df = with_conflicting_columns(create_literal_df(spark, ROWS, SCHEMA))
    mixed_rows = mixing.mix(docs_df, RECIPE, numbered=True).collect()
    planned_rows = (
        mixing.plan_mix(docs_df, RECIPE).filter("shard IS NOT NULL").collect()
    )
    assert Counter((row.doc_id, row.shard) for row in mixed_rows) == Counter(
        (row.key.doc_id, row.shard) for row in planned_rows
    )
    assert (
        {row["odd.name"] for row in mixed_rows}
        == {row.key for row in mixed_rows}
        == {"decoy"}
    )
    sources = [row.source for row in mixed_rows if row.shard == 0]
    assert sum(a != b for a, b in zip(sources, sources[1:])) > len(sources) / 2


def test_empty_input_returns_no_rows(spark):
    assert mixing.mix(create_literal_df(spark, [], SCHEMA), RECIPE).isEmpty()


def test_mix_upsamples_sample_corpus_by_50_percent(spark, data_dir):
    rows = jobs.source_mix(spark, data_dir / "sf0.01").collect()
    assert len(rows) == 1000
    assert sum(r.taken for r in rows) == pytest.approx(
        1.5 * sum(r.size for r in rows), rel=0.01
    )
