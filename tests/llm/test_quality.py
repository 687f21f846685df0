from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quoteloom.llm import quality
from quoteloom.llm.page_views import View, describe
from quoteloom.llm.quality import CoTrainingConfig, classify, score_documents
from quoteloom.llm.queries import quality_scores, read_table
from quoteloom.llm.view_models import FOLDS, RIDGE, ViewModel
from tests.builders import make_df, row_multiset, values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    page,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)


def compute_text_views(texts, wanted=None):
    pages = [{"text": text, "n_chars": 1.0, "origin": ["web", "en"]} for text in texts]
    return describe(pa.array(pages), wanted).to_pylist()


def test_page_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS[1:], *map(page, range(6))]
    assert compute_text_views(texts) == [
        compute_text_views([text])[0] for text in texts
    ]


def test_tags_ignore_case_and_punctuation_and_can_be_filtered():
    base_tags, variant_tags = (
        view["content_tags"] for view in compute_text_views(["élan", '"Élan!"'])
    )
    assert base_tags == variant_tags
    filtered_views = compute_text_views(
        [generate_prose(0, 5000) + " élan", "other", ""], np.array(base_tags)
    )
    assert [view["content_tags"] for view in filtered_views] == [base_tags, [], []]


def test_detects_unseen_variants_of_toxic_terms():
    toxic_variants = [
        f" nincom{''.join(generate_words(doc_id, 3))}" * (doc_id % 4 == 1)
        for doc_id in range(300)
    ]
    docs_df = make_documents(
        [
            generate_prose(doc_id, 400) + variant
            for doc_id, variant in enumerate(toxic_variants)
        ]
    )
    labels_df = make_df(
        LABELS_SCHEMA, [(doc_id, 1, int(doc_id % 4 == 1)) for doc_id in range(160)]
    )
    rejected_df = classify(docs_df, labels_df).filter("NOT kept")
    assert sorted(values(rejected_df, "doc_id")) == list(range(1, 300, 4))


def test_detects_minority_language_toxic_terms_despite_imbalance():
    # Both languages and their toxic terms are synthetic.
    majority_terms = " ".join("".join(generate_words(-n, 5)) for n in range(1, 61))

    def make_text(doc_id: int) -> str:
        if doc_id % 4 == 1:
            return f"{generate_prose(doc_id, 400)} {majority_terms}"
        return generate_prose(doc_id, 400) + " quexy" * (doc_id % 16 == 2)

    is_toxic = [doc_id % 4 == 1 or doc_id % 16 == 2 for doc_id in range(480)]
    labels_df = make_df(
        LABELS_SCHEMA, [(doc_id, 1, int(is_toxic[doc_id])) for doc_id in range(320)]
    )
    rejected_df = classify(
        make_documents(list(map(make_text, range(480)))), labels_df
    ).filter("NOT kept")
    assert sorted(values(rejected_df, "doc_id")) == np.flatnonzero(is_toxic).tolist()


def reference_logistic_regression(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression on a dense matrix using Newton's method."""
    penalty = np.diag([0.01] + [ridge] * (features.shape[1] - 1))
    weights = np.zeros(features.shape[1])
    for _ in range(15):
        probs = 1 / (1 + np.exp(-features @ weights))
        eigenvalues, eigenvectors = np.linalg.eigh(
            features.T * probs * (1 - probs) @ features + penalty
        )
        weights -= eigenvectors @ (
            ((probs - labels) @ features + penalty @ weights)
            @ eigenvectors
            / eigenvalues
        )
    return weights


@pytest.mark.parametrize("distinct", [0, 20, 100])
def test_sparse_fit_matches_dense_reference(distinct):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=120)
    has_tag = rng.random((120, distinct)) < 0.2 + 0.1 * labels[:, None]
    has_tag = np.repeat(has_tag, rng.integers(1, 4, distinct), axis=1)
    numeric_features = rng.normal(size=(120, 3)) + labels[:, None]
    train_view, full_view = (
        View(numeric_features[:n], *np.nonzero(has_tag[:n])[::-1]) for n in (80, 120)
    )
    model = ViewModel.fit(train_view, labels[:80], 80)

    features = np.hstack([model.inputs.of(full_view).dense, has_tag])
    x_train = features[:80]
    y_train = labels[:80]
    fold = np.arange(80) % FOLDS
    fold_weights = [
        reference_logistic_regression(x_train[fold != n], y_train[fold != n], RIDGE)
        for n in range(FOLDS)
    ]
    margins = (x_train * np.array(fold_weights)[fold]).sum(axis=1)
    intercept, slope = reference_logistic_regression(
        np.column_stack([np.ones(80), margins]), y_train, 1.0
    )

    assert model.held_out == pytest.approx(intercept + slope * margins, abs=0.01)
    expected = intercept + slope * features @ reference_logistic_regression(
        x_train, y_train, RIDGE
    )
    assert model.log_odds(full_view) == pytest.approx(expected, abs=0.01)


def test_fits_twenty_thousand_tags_within_memory_limit():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=6400)
    page_indexes = np.arange(6400).repeat(50)
    is_noisy = rng.random(len(page_indexes)) < 0.2
    tags = 2 * rng.integers(10_000, size=len(page_indexes)) + (
        labels[page_indexes] ^ is_noisy
    )
    tracemalloc.start()
    model = ViewModel.fit(
        View(rng.normal(size=(6400, 50)), tags, page_indexes), labels, 6000
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert len(model.inputs.tags) == 20_000 and peak_bytes < 30 << 20
    assert ((model.held_out > 0) == labels[:6000]).mean() > 0.99


def test_co_training_exchanges_pseudo_labels_within_configured_limits(monkeypatch):
    teachers_per_fit = []

    def fit_spy(view, examples, trusted):
        teachers_per_fit.append(examples["teacher"].to_pylist())
        return original_fit(view, examples, trusted)

    original_fit = quality._fit
    monkeypatch.setattr(quality, "_fit", fit_spy)
    docs_df = make_documents(list(map(page, range(400))))
    labels_df = make_df(LABELS_SCHEMA, make_labels(range(200)))
    config = CoTrainingConfig(max_labelled=100, exchanges=2, max_pseudo_labels=7)
    scored_df = score_documents(docs_df, labels_df, ["quality"], config)

    assert sorted(values(scored_df.filter("quality_score < 0.5"), "doc_id")) == list(
        range(0, 400, 4)
    )
    assert [
        teachers_per_fit[-1].count(teacher) for teacher in ("", "content", "metadata")
    ] == [100, 28, 28]


def test_handles_edge_case_rows_and_invalid_labels():
    edge_case_rows = [
        (1000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    long_text_rows = [
        (2000, generate_prose(1, 300_000), "en", "web", -5),
        (2001, page(0) * 5000, "en", "web", 0),
    ]
    duplicate_rows = [(None, page(2), "en", "web", 1), (None, page(2), "en", "web", 1)]
    docs_df = make_documents(list(map(page, range(200)))).union(
        make_df(DOCUMENTS_SCHEMA, edge_case_rows + long_text_rows + duplicate_rows)
    )
    invalid_labels = [
        (None, 1, 1),
        (150, None, None),
        (151, 7, -1),
        (152, 0, 0),
        (152, 1, 1),
        (9999, 0, 1),
    ]
    labels_df = make_df(LABELS_SCHEMA, make_labels(range(120)) * 2 + invalid_labels)
    classified_rows = classify(
        with_conflicting_columns(docs_df, "kept", "key", "scores"), labels_df
    ).collect()

    assert len(classified_rows) == docs_df.count() and {
        row.key for row in classified_rows
    } == {"mine"}
    assert all(
        0 <= row.quality_score <= 1 and 0 <= row.toxic_score <= 1
        for row in classified_rows
    )
    kept_by_id = {row.doc_id: row.kept for row in classified_rows}
    assert [kept_by_id[doc_id] for doc_id in range(200)] == [
        doc_id % 4 > 1 for doc_id in range(200)
    ]
    assert (kept_by_id[2000], kept_by_id[2001], kept_by_id[None]) == (True, False, True)
    blank_text_results = [
        (row.quality_score, row.kept)
        for row in classified_rows
        if row.doc_id in range(1000, 1004)
    ]
    assert blank_text_results == [(0, False)] * 4


def test_keeps_all_documents_without_labels():
    classified_df = classify(
        make_documents(["some text", None]), make_df(LABELS_SCHEMA, [])
    )
    assert (
        values(classified_df, "quality_score", "toxic_score", "kept")
        == [(None, None, True)] * 2
    )


def test_keeps_all_documents_with_single_high_quality_label():
    classified_df = classify(
        make_documents(["some text", "other text"]), make_df(LABELS_SCHEMA, [(0, 1, 0)])
    )
    assert values(classified_df, "kept") == [True, True]


def test_empty_input_returns_no_rows():
    assert (
        classify(
            make_documents([]), make_df(LABELS_SCHEMA, make_labels(range(4)))
        ).collect()
        == []
    )


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    docs_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    is_held_out = F.xxhash64("text") % 3 == 0
    classified_df = classify(
        docs_df, labels_df.join(docs_df.filter(~is_held_out), "doc_id", "left_semi")
    )
    held_out_pdf = (
        classified_df.filter(is_held_out)
        .join(labels_df, "doc_id")
        .drop("text")
        .toPandas()
    )

    assert ((held_out_pdf.quality_score >= 0.5) == held_out_pdf.quality).mean() >= 0.98
    assert ((held_out_pdf.toxic_score > 0.5) == held_out_pdf.toxic).mean() >= 0.96
    assert np.square(held_out_pdf.quality_score - held_out_pdf.quality).mean() < 0.015
    assert (
        held_out_pdf.kept[
            (held_out_pdf.quality == 1) & (held_out_pdf.toxic == 0)
        ].mean()
        >= 0.98
    )
    assert held_out_pdf.kept[held_out_pdf.toxic == 1].mean() <= 0.05


def test_quality_scores_are_deterministic(spark, tiny):
    assert row_multiset(quality_scores(spark, tiny)) == row_multiset(
        quality_scores(spark, tiny)
    )
