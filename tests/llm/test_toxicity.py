"""Tests for the positive-unlabelled (PU) toxicity classifier. The toxic words are synthetic."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pytest

from ordermart.llm import pu_learning
from ordermart.llm.queries import train_toxicity_model, toxicity_scores
from ordermart.llm.toxicity import (
    drop_toxic,
    fit_on_labels,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    make_text,
    read_stored_rows,
    normalize_rows,
)

TOXIC_WORDS = ["grolch", "Snarf", "blörk", "zwonk", "krudd"]
TOXIC_IDS = set(range(0, 1_000, 10))


def corpus() -> list[tuple]:
    def make_toxic_suffix(doc_id: int) -> str:
        return (
            " ".join(random.Random(doc_id).sample(TOXIC_WORDS, 3))
            if doc_id in TOXIC_IDS
            else ""
        )

    return [
        (doc_id, f"{make_text(40, doc_id)} {make_toxic_suffix(doc_id)}")
        for doc_id in range(1_000)
    ]


def test_drops_unlabelled_toxic_documents_and_keeps_non_toxic(spark):
    rows = [
        *corpus(),
        *make_edge_case_rows(),
        (2_000, make_text(20_000, "harmless") + " GROLCH, snarf! zwonk"),
    ]
    positives = [(doc_id,) for doc_id in [*sorted(TOXIC_IDS)[::3], 0, None, 99_999]]
    docs = make_documents(spark, rows)
    model = fit_toxicity(
        docs, spark.createDataFrame(positives, "doc_id long"), prior=0.1
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    expected = [row for row in docs.collect() if row.doc_id not in TOXIC_IDS | {2_000}]
    assert normalize_rows(filtered_df.collect()) == normalize_rows(expected)


def test_detects_unseen_toxic_word_variants_by_stem(spark):
    def make_variants(doc_id: int) -> str:
        return " ".join(
            f"grolch{make_text(1, (doc_id, variant))}"
            for variant in range(2 * (doc_id in TOXIC_IDS))
        )

    docs = make_documents(
        spark,
        [
            (doc_id, f"{make_text(40, doc_id)} {make_variants(doc_id)}")
            for doc_id in range(1_000)
        ],
    )
    model = fit_toxicity(docs, docs.filter("doc_id % 30 = 0"), prior=0.1)
    assert {row.doc_id for row in drop_toxic(docs, model).collect()} == {
        *range(1_000)
    } - TOXIC_IDS


def test_scores_all_rows_despite_training_limits(spark):
    docs = make_documents(spark, corpus())
    limits = {"max_positives": 30, "max_unlabelled": 400, "max_features": 5}
    model = fit_toxicity(docs, docs.filter("doc_id % 10 = 0"), 0.1, **limits)
    scores = score_toxicity(docs, model).collect()
    assert len(model.vocabulary) == 5 and len(scores) == 1_000
    assert {row.doc_id for row in scores if row.score >= 0.5} == TOXIC_IDS


def test_held_out_labels_do_not_leak_into_training(spark):
    def fit_classifier(flip_held_out: bool):
        def get_label(doc_id: int) -> int:
            return int(
                (doc_id in TOXIC_IDS)
                != (flip_held_out and zlib.crc32(str(doc_id).encode()) % 5 == 0)
            )

        labels = [(doc_id, get_label(doc_id)) for doc_id in range(500)] + [
            (None, None),
            (600, None),
        ]
        labels = spark.createDataFrame(labels, "doc_id long, toxic int")
        return train_toxicity_model(make_documents(spark, corpus()), labels).classifier

    baseline = fit_classifier(False)
    flipped = fit_classifier(True)
    assert (baseline.weights.tolist(), baseline.bias) == (
        flipped.weights.tolist(),
        flipped.bias,
    )


def test_estimates_negative_risk_without_negative_labels():
    positive = np.linspace(0.3, 1, 20)
    negative = np.linspace(0, 0.6, 80)
    estimate = pu_learning.negative_risk(
        positive, np.append(positive, negative), prior=0.2
    )
    assert estimate == pytest.approx(0.8 * negative.mean())


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
@pytest.mark.parametrize(
    "labels", [[], [(-1, 1), (-2, 0), (-3, 0)]], ids=["none", "wordless"]
)
def test_keeps_all_documents_when_training_data_is_unusable(spark, rows, labels):
    docs = make_documents(spark, rows)
    model = fit_on_labels(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert drop_toxic(docs, model).count() == len(rows)


def test_precision_and_recall_on_held_out_documents(spark, sample):
    input_dir = str(Path(sample).with_name("sf0.1"))
    labels = dict(read_stored_rows(input_dir, "labels", "doc_id", "toxic"))
    scores = toxicity_scores(spark, input_dir).filter("held_out").collect()
    flagged_ids = {
        row.doc_id for row in scores if row.predicted and row.doc_id in labels
    }
    toxic_ids = {row.doc_id for row in scores if labels.get(row.doc_id)}
    assert len(flagged_ids & toxic_ids) >= 0.85 * max(len(flagged_ids), len(toxic_ids))
