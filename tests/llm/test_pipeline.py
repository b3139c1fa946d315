from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from wickwork.llm import pieces
from wickwork.llm.frames import stored
from wickwork.sources.literal import create_literal_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, source_dir, texts, labels):
    rows = [
        (doc_id, text, None, ["a", None][len(text or "") % 2], 0)
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA), "spans", "kept", "copy", "ids"
    )
    docs_df.write.parquet(f"{source_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    return docs_df


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    # Synthetic data: prose, keyword spam, duplicates, two texts sharing a passage, and edge cases.
    clean = [(n, generate_text(n, 150)) for n in range(40)] + [
        (None, generate_text(40, 150)),
        (41, generate_text(41, 60_000)),
    ]
    spam = [
        (100 + n, generate_text(100 + n, 80).upper().replace(" ", " | "))
        for n in range(30)
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1]),
        (201, clean[41][1] + " and one more thing"),
    ]
    overlapping = [
        (300, f"{generate_text(300, 200)}:{generate_text(9999, 70)}"),
        (301, f"{generate_text(9999, 70)}{generate_text(301, 200)}"),
    ]
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, 400))
    labels = [(n, 1) for n in range(20)] + [(100 + n, 0) for n in range(20)]
    docs_df = write_tables(
        spark, tmp_path, clean + spam + duplicates + overlapping + edge_cases, labels
    )

    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_dtypes
        stage_outputs[name] = to_sorted_tuples(docs_df.select("doc_id", "text"))
    assert stage_outputs["quality"] == to_sorted_tuples(
        clean + duplicates + overlapping
    )
    assert stage_outputs["near_duplicates"] == to_sorted_tuples(clean + overlapping)
    trimmed = [(300, f"{generate_text(300, 200)}:"), (301, generate_text(301, 200))]
    assert stage_outputs["repeated_passages"] == to_sorted_tuples(clean + trimmed)
    assert (
        set(stage_outputs["mix"]) <= set(clean + trimmed)
        and max(Counter(stage_outputs["mix"]).values()) == 2
    )
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    tokens_df = corpus_pipeline.tokenize(spark, docs_df, str(tmp_path))
    assert (
        to_sorted_tuples(pieces.decode(tokens_df, pieces.read_model(), keep=["doc_id"]))
        == stage_outputs["mix"]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
