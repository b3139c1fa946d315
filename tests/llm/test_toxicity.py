from __future__ import annotations

import numpy as np
import pyarrow as pa

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from wickwork.llm import jobs, toxicity
from wickwork.llm.fitting import TrainingSample
from wickwork.sources.literal import create_literal_df


def biased_sample():
    """Build a synthetic sample where one identity term appears only in toxic texts, with rare tokens."""
    texts = [f"{generate_text(n, 20)}. Those refugees are {n}x." for n in range(30)]
    texts += [
        f"{generate_text(n, 20)}. Those drivers are idiots." for n in range(30, 60)
    ]
    texts += [
        f"{generate_text(n, 20)}. Those drivers are here." for n in range(60, 300)
    ]
    return TrainingSample(
        pa.array(texts), (np.arange(300) < 60).astype(int), np.full(300, 1 / 300)
    )


def test_counterfactuals_change_only_the_identity_terms():
    texts = pa.array(["No group. The OLD Man, smiling!\nA golden manor"])
    assert toxicity.generate_counterfactuals(
        texts, [("man", "woman"), ("old", "young")]
    ) == (
        [" the old man  smiling"],
        [" the young woman  smiling"],
    )


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions():
    # Synthetic sentences.
    texts = pa.array(
        ["Refugees opened a shop", "Citizens opened a shop", "Citizens are idiots"]
    )
    baseline_scores, paired_scores = (
        toxicity.fit(biased_sample(), pairing=p).scores(texts) for p in (0, 1)
    )
    assert baseline_scores[0] > 0.9 > 0.1 > baseline_scores[1]
    assert paired_scores[0] < 1.1 * paired_scores[1] < 0.2
    assert paired_scores[2] > 0.9


def test_classify_scores_edge_cases_and_flags_insult_at_end_of_long_text(spark):
    long_text = generate_text(0, 250_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, f"{long_text} IDIOTS!"),
        *[(50, "idiots")] * 2,
    ]
    model = toxicity.fit(biased_sample())
    scored_df = toxicity.classify(
        with_conflicting_columns(documents(spark, rows)), model
    )
    assert to_sorted_tuples(
        scored_df.where("score BETWEEN 0 AND 1").select("doc_id", "predicted")
    ) == to_sorted_tuples([(doc_id, int(doc_id in (None, 50))) for doc_id, _ in rows])
    assert toxicity.classify(documents(spark, []), model).isEmpty()


def test_model_trained_on_degenerate_data_predicts_non_toxic(spark):
    docs_df = documents(spark, [(1, "anything")])
    model = toxicity.train(
        docs_df, create_literal_df(spark, [(1, 1)], "doc_id long, toxic int")
    )
    assert to_sorted_tuples(toxicity.classify(docs_df, model, keep=[])) == [(0.0, 0)]
    sample_without_tokens = TrainingSample(
        pa.array(["", "", "?"]), np.array([0, 0, 1]), np.full(3, 1 / 3)
    )
    assert toxicity.fit(sample_without_tokens).scores(pa.array(["anything"])) < 0.5


def test_recall_and_false_positive_rate_on_held_out_data(spark, data_dir):
    scored_df = jobs.toxicity_scores(spark, data_dir / "sf0.1").where("held_out")
    labeled_pdf = scored_df.join(
        jobs.read_table(spark, data_dir / "sf0.1", "labels"), "doc_id"
    ).toPandas()
    assert labeled_pdf.predicted[labeled_pdf.toxic == 1].mean() > 0.88
    assert labeled_pdf.predicted[labeled_pdf.toxic == 0].mean() < 0.01
