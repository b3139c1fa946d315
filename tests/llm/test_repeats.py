from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from wickwork.llm import jobs, repeats, suffixes


def reference_spans(texts, window):
    texts = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if ngram_counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"x" * window
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


def generate_overlapping_texts(window):
    """Generate texts by concatenating overlapping substrings with lengths near the window size."""
    rng = random.Random(window)
    base_texts = [
        generate_text(1, window),
        generate_text(2, window),
        "ab" * 3 * window,
        "\0" * 3 * window,
    ]
    base_texts.append("".join(rng.choices("ab", k=6 * window)))

    def sample_fragment():
        start = rng.randrange(2 * window)
        length = rng.choice([window - 1, window, window + 1, rng.randrange(2 * window)])
        return rng.choice(base_texts)[start : start + length] + generate_text(
            rng.random(), rng.randrange(3)
        )

    return [
        "".join(sample_fragment() for _ in range(rng.choice([1, 1, 2, 12])))
        for _ in range(40)
    ]


@settings(deadline=None)
@given(
    st.binary(min_size=1)
    | st.lists(st.integers(0, 1), min_size=1, max_size=300).map(bytes)
)
def test_suffix_ranks_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = sorted(range(len(text)), key=lambda i: text[i:])
    ranks = suffixes.suffix_ranks(data)
    assert np.argsort(ranks).tolist() == suffix_array
    predecessors, lcp_lengths = suffixes.longest_common_prefixes(data, ranks)
    assert predecessors[suffix_array].tolist() == [len(text), *suffix_array[:-1]]
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix([text[i:], text[j:]]))
        for i, j in enumerate(predecessors)
    ]


def test_merge_runs_sorts_within_groups():
    rng = np.random.default_rng(0)
    groups = np.sort(rng.integers(9, size=300))
    rows = rng.choice([0, 1, 200], (300, 4))
    order = suffixes.merge_runs(groups, rows.astype(np.uint8))
    assert list(zip(groups, rows[order].tolist())) == sorted(zip(groups, rows.tolist()))


@pytest.mark.parametrize(
    ("window", "shard_bytes", "part_bundles"),
    [(200, 300, 1024), (200, 2000, 2), (24, 24, 3)],
)
def test_spans_match_brute_force_regardless_of_sharding(
    spark, window, shard_bytes, part_bundles
):
    rows = [
        *enumerate(generate_overlapping_texts(window) + EDGE_CASE_TEXTS),
        *[(99, generate_text(3, 80))] * 2,
    ]
    rows += [
        (None, generate_text(4, 80)),
        (None, generate_text(4, 70) + "!"),
        (0, generate_text(5, 3000)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "spans", "piece", "bytes"
    )
    actual = repeats.find_repeats(docs_df, window, shard_bytes, part_bundles).collect()
    expected = zip(rows, reference_spans([text for _, text in rows], window))
    assert to_sorted_tuples(
        [(row.doc_id, row.text, list(map(tuple, row.spans))) for row in actual]
    ) == to_sorted_tuples([(*row, spans) for row, spans in expected])


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(0, 60)
    # In UTF-8, "é" and "ɩ" share their last byte; "é" and "è" share their first.
    rows = [
        (1, f"one é{passage}é end"),
        (2, f"two ɩ{passage}è fin"),
        (3, passage),
        (4, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "spans")
    deduplicated_df = repeats.remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (1, "one  end"),
        (2, "two  fin"),
        (4, None),
    ]


def test_repeated_spans_job_matches_reference_on_sample_data(spark, data_dir):
    rows = jobs.read_table(spark, data_dir / "sf0.001", "documents").collect()
    expected = []
    for row, spans in zip(rows, reference_spans([row.text for row in rows], 200)):
        total_bytes = len(row.text.encode())
        remaining = bytearray(row.text.encode())
        for start, stop in reversed(spans):
            del remaining[start:stop]
        expected.append(
            (
                row.doc_id,
                total_bytes,
                total_bytes - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert to_sorted_tuples(
        jobs.repeated_spans(spark, data_dir / "sf0.001")
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert repeats.find_repeats(documents(spark, [])).isEmpty()
