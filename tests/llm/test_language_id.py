"""Language identification tests. The languages defined here are synthetic."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from quoteloom.llm.kneser_ney import (
    CharacterModels,
    count_grams,
    estimate_models,
    with_cross_entropies,
)
from quoteloom.llm.language_id import Calibration, identify_languages, train_identifier
from quoteloom.llm.queries import document_languages
from tests.builders import make_arrow_table, make_df, values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

SYLLABLES = {
    "north": "sk or ul en dag fj ø st ar ik".split(),
    "south": "ma lo ri en ta ci ño ve ar que".split(),
    "east": "ка ло ми ну ст ра де жи во ть".split(),
    "unlearned": "xa wy zz ph ub oo th gh ee iq".split(),
}
TRAINED_LANGUAGES = ["east", "north", "south"]


def generate_text(language: str, seed: int, num_words: int = 40) -> str:
    rng = random.Random(f"{language} {seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(words)


def make_labelled_rows(count: int) -> list[tuple]:
    return [
        (
            n,
            generate_text(TRAINED_LANGUAGES[n % 3], n),
            TRAINED_LANGUAGES[n % 3],
            None,
            None,
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def identifier():
    edge_case_rows = [
        (None, "unlabelled", None),
        (None, None, "mute"),
        (None, "12 !", "mute"),
    ]
    return train_identifier(
        with_conflicting_columns(
            make_df(DOCUMENTS_SCHEMA, make_labelled_rows(2400) + edge_case_rows),
            "label",
            "key",
        )
    )


class ReferenceKneserNey:
    """Reference implementation of interpolated Kneser-Ney smoothing using the textbook recursion."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for size in range(order - 1, 0, -1):
            self.counts[size] = Counter(ngram[1:] for ngram in self.counts[size + 1])

    def grams(self, text: str | None) -> list[str]:
        words = regex.findall(r"[\pL\pM]+", (text or "").lower())
        padded = "^" * (self.order - 1) + "".join(f"{word} " for word in words)
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def chance(self, ngram: str) -> float:
        if not ngram:
            return 1 / 0x110000
        counts = self.counts[len(ngram)]
        lower_order_prob = self.chance(ngram[1:])
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        discounted_count = max(counts[ngram] - discount, 0)
        return (
            (discounted_count + discount * len(context_counts) * lower_order_prob)
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    def bits(self, text: str) -> float:
        return np.mean([-math.log2(self.chance(ngram)) for ngram in self.grams(text)])


@pytest.mark.parametrize(
    "order, bounds", [(1, [10**6]), (3, [10**6, 200, 0]), (5, [10**6])]
)
def test_cross_entropies_match_reference_for_any_broadcast_limit(order, bounds):
    corpora = [
        [generate_prose(1, 50), generate_prose(1, 50), *EDGE_CASE_TEXTS],
        [generate_text("east", 1), "Ça va? 𝒜 é"],
    ]
    rows = [(model, text) for model, texts in enumerate(corpora) for text in texts]
    weights = estimate_models(
        count_grams(make_df("model int, text string", rows), order), order, 2
    )
    reference_models = [ReferenceKneserNey(texts, order) for texts in corpora]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(2, 12),
        generate_prose(2, 12),
        generate_text("east", 2, 9),
        "^^*a* ^",
        "ça",
    ]

    for broadcast_limit in bounds:
        models = CharacterModels.load(weights, order, 2, broadcast_limit)
        assert sum(len(hashes) for hashes, _ in models.common.value) <= broadcast_limit
        scored_df = with_cross_entropies(
            with_conflicting_columns(make_documents(texts), "key", "rest"), models
        )
        actual = values(scored_df.orderBy("doc_id"), "characters", "cross_entropies")
        for text, (num_chars, entropies) in zip(texts, actual, strict=True):
            assert num_chars == len(reference_models[0].grams(text))
            expected = (
                [model.bits(text) for model in reference_models] if num_chars else None
            )
            assert entropies == pytest.approx(expected, abs=1e-9)


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey([generate_prose(1, 50)], 3)
    for context in ("^^", "ba", "?a", "??"):
        seen_mass = sum(
            model.chance(context + character) for character in model.counts[1]
        )
        unseen_mass = (0x110000 - len(model.counts[1])) * model.chance(f"{context}#")
        assert seen_mass + unseen_mass == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown_languages(identifier):
    languages = [*TRAINED_LANGUAGES, "unlearned"] * 200
    texts = [
        generate_text(language, 9000 + n, 5 + n % 90)
        for n, language in enumerate(languages)
    ]
    result_pdf = (
        identify_languages(make_documents(texts), identifier)
        .toPandas()
        .sort_values("doc_id")
    )
    result_pdf["truth"] = languages
    known_pdf = result_pdf[result_pdf.truth != "unlearned"]
    unknown_pdf = result_pdf[result_pdf.truth == "unlearned"]

    assert identifier.languages == TRAINED_LANGUAGES
    assert (known_pdf.closest_language == known_pdf.truth).all()
    assert (known_pdf.language == known_pdf.truth).mean() >= 0.95
    assert (unknown_pdf.language == "und").all() and unknown_pdf.closest_language.isin(
        TRAINED_LANGUAGES
    ).all()


def test_language_scores_are_calibrated():
    rng = np.random.default_rng(0)
    entropies = 3 + rng.normal(0, 0.5, (8000, 3))
    sizes = rng.integers(1, 400, 8000)
    likelihoods = np.exp2(-entropies * 0.5 * np.sqrt(sizes)[:, None])
    labels = np.array([rng.choice(3, p=row / row.sum()) for row in likelihoods])
    calibration = Calibration.fit(entropies[:2000], sizes[:2000], labels[:2000], 0.01)

    is_correct = (entropies.argmin(axis=1) == labels).tolist()
    held_out_rows = list(zip(entropies.tolist(), sizes.tolist(), is_correct))[2000:]
    df = make_df("bits array<double>, size long, is_right boolean", held_out_rows)
    result_pdf = df.withColumn(
        "score", calibration.probability(df.bits, df["size"])
    ).toPandas()
    bins = result_pdf.groupby(np.digitize(result_pdf.score, [0.6, 0.8, 0.95]))
    assert bins.score.mean().tolist() == pytest.approx(
        bins.is_right.mean().tolist(), abs=0.04
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_texts(identifier):
    mostly_south = (
        f"{generate_text('north', 1, 100_000)} {generate_text('south', 1, 300_000)}"
    )
    texts = [
        *EDGE_CASE_TEXTS[:4],
        "12 + 3 🙂 ́",
        mostly_south,
        *[generate_text("east", 1).upper()] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_documents(texts), "language", "entropies", "characters", "scored"
    )
    result_rows = (
        identify_languages(docs_df, identifier).drop("text").orderBy("doc_id").collect()
    )

    predictions = [
        (r.closest_language, r.language, r.language_score, r.cross_entropy)
        for r in result_rows
    ]
    assert predictions[:5] == [("und", "und", 0.0, None)] * 5
    assert result_rows[5].closest_language == "south"
    assert predictions[6] == predictions[7] and result_rows[6].language == "east"
    assert {(r.row, r.entropies, r.characters, r.scored) for r in result_rows} == {
        ("mine",) * 4
    }
    assert identify_languages(make_documents([]), identifier).collect() == []


def test_tie_resolves_to_first_language_and_is_marked_undetermined():
    duplicates_df = make_df(
        DOCUMENTS_SCHEMA, [(1, "same words", "b"), (2, "same words", "a")]
    )
    result_df = identify_languages(
        duplicates_df, train_identifier(duplicates_df, order=2)
    )
    predictions = values(result_df, "closest_language", "language_score", "language")
    assert predictions == [("a", 0.5, "und")] * 2


def test_language_is_undetermined_without_training_data():
    result_df = identify_languages(
        make_documents(["words", None]), train_identifier(make_documents([]), order=2)
    )
    assert values(result_df, "closest_language", "language") == [("und", "und")] * 2


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(90)]
    rows = [
        (n, text, "leak" if is_held_out[n] else lang)
        for n, text, lang, *_ in make_labelled_rows(90)
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    result_df = document_languages(spark, str(tmp_path)).orderBy("doc_id")
    assert values(result_df, "held_out", "lang_pred") == list(
        zip(is_held_out, TRAINED_LANGUAGES * 30)
    )


def test_held_out_accuracy_on_sample_corpus(spark, small):
    true_languages = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(small, "documents")
    }
    result_pdf = document_languages(spark, small).toPandas()
    held_out_pdf = result_pdf[result_pdf.held_out]
    accuracy = (
        held_out_pdf.lang_pred == held_out_pdf.doc_id.map(true_languages)
    ).mean()

    assert (
        sorted(result_pdf.doc_id) == sorted(true_languages)
        and result_pdf.score.between(0, 1).all()
    )
    assert accuracy >= 0.97
    assert held_out_pdf.score.mean() == pytest.approx(accuracy, abs=0.03)
