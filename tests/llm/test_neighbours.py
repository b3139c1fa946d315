from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.samples import to_sorted_tuples, with_conflicting_columns
from wickwork.llm import jobs, neighbours
from wickwork.sources.literal import create_literal_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (float(np.cumsum(np.multiply(query, vector))[-1]), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def test_relaxation_one_is_exact_with_ties_unequal_norms_and_invalid_rows(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(1500, 4)) * rng.uniform(0.2, 3, (1500, 1))).tolist()
    vectors[::3] = [vectors[0]] * 500
    valid_rows = [*enumerate(vectors), (2000, [1.0, 2.0]), (2001, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [-math.inf] * 4,
    ]
    invalid_rows = [(3000 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)]
    vectors_df = create_literal_df(
        spark, [*valid_rows, *invalid_rows, (None, [9.0] * 4), valid_rows[20]], SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df, "rank", "slot", "length")

    index = neighbours.build_index(vectors_df, shard_rows=600)
    actual_df = neighbours.search(
        index, vectors_df.filter("vec_id % 20 = 0"), 7, 1, block_rows=30
    )
    queries = [row for row in valid_rows if row[0] % 20 == 0]
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        brute_force_neighbours(valid_rows, queries, 7)
    )


def test_tree_prunes_candidates_and_higher_relaxation_prunes_more():
    points = np.random.default_rng(1).normal(size=(20_000, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    order, radii = neighbours.build_tree_layout(points)
    comparison_counts = []
    for relaxation in (1, 4):
        tree = neighbours.VantagePointTree(order, points[order], radii)
        tree.search(np.arange(100), points[:100], 10, relaxation)
        comparison_counts.append(tree.compared)
    assert comparison_counts[1] < comparison_counts[0] < 0.05 * 100 * len(points)


@pytest.mark.parametrize(("length", "spread"), [(4, 0), (16, 0), (64, 0), (64, 1)])
def test_tuning_maintains_recall_across_dimensions_and_norms(spark, length, spread):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, length)) * rng.lognormal(0, spread, (6000, 1))
    vectors_df = create_literal_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    actual_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id < 400"), k=10
    )

    scores = vectors[:400] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id, top_k in enumerate(np.argsort(-scores)[:, :10])
        for vec_id in top_k
    }
    assert (
        len(
            ground_truth
            & set(map(tuple, actual_df.select("query_id", "vec_id").collect()))
        )
        >= 0.94 * 4000
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    vectors_df = jobs.read_table(spark, data_dir / "sf0.1", "embeddings")
    rows = [(row.vec_id, np.array(row.embedding)) for row in vectors_df.collect()]
    ground_truth = brute_force_neighbours(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    ground_truth = create_literal_df(
        spark, ground_truth, "query_id long, rank int, vec_id long, score double"
    )
    assert (
        neighbours.recall(
            jobs.nearest_neighbours(spark, data_dir / "sf0.1"), ground_truth
        )
        >= 0.95
    )


def test_empty_input_returns_no_rows_and_invalid_relaxation_raises(spark):
    empty_df = create_literal_df(spark, [], SCHEMA)
    assert neighbours.search(neighbours.build_index(empty_df), empty_df).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        neighbours.search(empty_df, empty_df, relaxation=0.5)
