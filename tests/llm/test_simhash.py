from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
    split_into_words,
)
from wickwork.llm import simhash
from wickwork.llm.components import EDGE_SCHEMA, connected_components
from wickwork.llm.gray_index import GrayIndex, gray_rank
from wickwork.sources.literal import create_literal_df


def plain_fingerprint(text):
    words = [word.encode().lower() for word in split_into_words(text)]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(values, max_distance):
    """Return the smallest index in each value's connected component, linking by Hamming distance."""
    values = np.array(values, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    roots = np.arange(len(values))
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = new_roots
    return roots


def clustered_points(count):
    """Generate random walks that flip a few bits per step, so only some steps stay connected."""
    rng, points = np.random.default_rng(0), []
    for i in range(count):
        point = points[-1] if i % 40 else int(rng.integers(2**64, dtype=np.uint64))
        flipped_bits = rng.choice(64, rng.integers(1, 7), replace=False)
        points.append(point ^ sum(1 << bit for bit in flipped_bits.tolist()))
    return np.unique(np.array(points, np.uint64))


def test_fingerprints_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c",
        "A b c d",
        "a b c d e",
        generate_text(0, 3000),
    ]
    actual = simhash.fingerprints(pa.array(texts)).view(np.uint64)
    assert actual.tolist() == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("block", [1, 7])
def test_fingerprints_handle_texts_spanning_multiple_shingle_blocks(monkeypatch, block):
    monkeypatch.setattr(simhash, "_BLOCK_SHINGLES", block)
    texts = ["", generate_text(1, 10), "", "a", generate_text(2, 200), "go " * 30, ""]
    actual = simhash.fingerprints(pa.array(texts)).view(np.uint64)
    assert actual.tolist() == list(map(plain_fingerprint, texts))


def test_gray_rank_inverts_the_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_gray_index_finds_all_components_and_prunes_most_pairs(distance):
    points = clustered_points(2500)
    index = GrayIndex(np.zeros(len(points)), points)
    assert np.array_equal(
        index.components(distance), reference_components(index.fingerprints, distance)
    )
    assert index.visited < 0.4 * len(points) ** 2 / 2


def test_oversized_buckets_are_split_without_losing_edges(spark):
    points = np.sort(clustered_points(400).view(np.int64))
    fingerprints_df = create_literal_df(
        spark, [(point,) for point in points.tolist()], "fingerprint long"
    )
    components_df = connected_components(
        simhash.build_similarity_edges(fingerprints_df, 4, cell_points=2)
    )
    expected = zip(
        points.tolist(),
        points[reference_components(points.view(np.uint64), 4)].tolist(),
    )
    assert to_sorted_tuples(components_df) == to_sorted_tuples(
        [(node, root) for node, root in expected if node != root]
    )


def test_components_exceeding_task_limit_merge_over_multiple_iterations(spark):
    path = np.random.default_rng(0).permutation(24).tolist()
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(path)]
    edges += [(500, leaf) for leaf in range(100, 200)]
    components_df = connected_components(
        create_literal_df(spark, edges, EDGE_SCHEMA), task_links=7
    )
    assert dict(components_df.collect()) == {
        **dict.fromkeys(range(1, 24), 0),
        **dict.fromkeys([*range(101, 200), 500], 100),
    }


def test_edge_case_clusters_match_brute_force_and_deduplicate_to_one_row(spark):
    texts = [
        generate_text(n % 8, 600) + " and so on" * (n // 8) for n in range(40)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts, -5), *[(90, "the same row twice")] * 2, (None, texts[0])]
    rows += [(None, "only without an id"), (0, "the id of another text")]
    fingerprints = [plain_fingerprint(text) for _, text in rows]
    clusters = reference_components(fingerprints, 4)
    min_doc_ids = {
        cluster: min(
            {row[0] for row, c in zip(rows, clusters) if c == cluster} - {None},
            default=None,
        )
        for cluster in clusters
    }
    assert len(min_doc_ids) < len(set(fingerprints))

    docs_df = with_conflicting_columns(documents(spark, rows), "fingerprint", "root")
    assert to_sorted_tuples(simhash.near_duplicates(docs_df)) == to_sorted_tuples(
        [
            (row[0], f"{value:016x}", min_doc_ids[c])
            for row, value, c in zip(rows, fingerprints, clusters)
        ]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        [(doc_id,) for doc_id in min_doc_ids.values()]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()
