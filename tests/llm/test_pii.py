"""PII detection tests. All names, numbers and addresses here are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from quoteloom.llm import pii
from quoteloom.llm.pii import PII_KINDS, find_pii, model_spans, train, train_on_corpus
from quoteloom.llm.pii_examples import training_examples
from quoteloom.llm.pii_patterns import base_spans
from quoteloom.llm.pii_segments import iter_token_chunks
from quoteloom.llm.queries import personal_data
from quoteloom.llm.semi_crf import best_segmentation, marginals
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.marked_sentences import parse_annotated_sentences

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model():
    return train_on_corpus(
        make_documents(
            [*EDGE_CASE_TEXTS, *(generate_prose(seed, 50) for seed in range(100))]
        )
    )


def brute_force(text: str) -> list[tuple[str, int, int]]:
    def is_valid_match(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            luhn_digits = "".join(
                str(digit << n % 2) for n, digit in enumerate(reversed(digits))
            )
            return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes():
    fragments = [
        "a@b.c",
        "a",
        "@",
        ".",
        ".",
        "_",
        "-",
        " ",
        "+",
        "1",
        "25",
        "0255",
        "256",
        "(",
        "é",
    ]
    fragments += ["1.2.3", "4111 1111 1111 1111", "+1 555 0100"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(20_000)]
    assert list(map(base_spans, texts)) == list(map(brute_force, texts))


@pytest.mark.parametrize("seed", range(3))
def test_best_segmentation_and_marginals_match_exhaustive_enumeration(seed):
    start, stop = np.array(
        [(a, b) for a in range(5) for b in range(a + 1, min(a + 4, 6))]
    ).T
    scores = np.random.default_rng(seed).normal(size=(len(start), 1))
    segmentations = [
        list(segments)
        for size in range(6)
        for segments in itertools.combinations(range(len(start)), size)
        if all(
            stop[left] <= start[right] for left, right in itertools.pairwise(segments)
        )
    ]
    weights = np.array([np.exp(scores[segments].sum()) for segments in segmentations])
    membership = np.array(
        [[n in segments for segments in segmentations] for n in range(len(start))]
    )

    assert (
        best_segmentation(start, stop, scores[:, 0]) == segmentations[weights.argmax()]
    )
    actual = marginals(np.zeros_like(start), start, stop, scores)
    assert actual[:, 0] == pytest.approx(membership @ weights / weights.sum())


def test_held_out_precision_and_recall(model):
    texts, annotations = zip(
        *training_examples([generate_prose(999, 2000)], 2000, seed=1)
    )
    expected = {(n, span) for n, spans in enumerate(annotations) for span in spans}
    predicted = {
        (n, span)
        for n, spans in enumerate(model_spans(model, list(texts)))
        for span in spans
    }
    assert len(expected & predicted) >= 0.97 * max(len(expected), len(predicted))


def test_precision_and_recall_on_hand_annotated_sentences_in_four_languages(model):
    texts, annotations = zip(*parse_annotated_sentences())
    expected = {(n, span) for n, spans in enumerate(annotations) for span in spans}
    predicted = {
        (n, span)
        for n, spans in enumerate(model_spans(model, list(texts)))
        for span in spans
    }
    assert len(expected & predicted) >= max(0.75 * len(expected), 0.85 * len(predicted))


def test_pruning_and_chunking_match_exhaustive_segment_scoring(model):
    sentences = [
        *parse_annotated_sentences(),
        *training_examples([generate_prose(7, 500)], 2500, seed=2),
    ]
    text = " ".join(sentence for sentence, _ in sentences)
    [tokens] = iter_token_chunks([text], size=None)
    start, stop = tokens.segments(tokens.starts)
    start_scores, end_scores = model.edge_scores(tokens.token_features())
    scores = (
        start_scores[start]
        + end_scores[stop - 1]
        + model.scores(tokens.whole_features(start, stop))
    )
    best_segments = best_segmentation(start, stop, scores.max(axis=1))
    kinds = [PII_KINDS[kind] for kind in scores[best_segments].argmax(axis=1)]

    assert len(list(iter_token_chunks([text]))) > 1
    assert model_spans(model, [text]) == [
        list(zip(kinds, *tokens.places(start, stop)[1:, best_segments]))
    ]


def test_training_samples_passages_from_entire_text(monkeypatch):
    sampled_passages = []
    monkeypatch.setattr(
        pii, "training_examples", lambda passages, *_: sampled_passages.extend(passages)
    )
    monkeypatch.setattr(pii, "train", lambda _: None)
    text = f"1 {generate_prose(1, 3000)} last@example.org"
    train_on_corpus(make_documents([text, None]))
    assert sorted(sampled_passages) == sorted(
        text[offset : offset + 400] for offset in range(0, len(text), 400)
    )


def test_model_detects_pii_missed_by_regexes_without_false_positives(model):
    text = (
        "🙂 My name is Zora Quillfeather, of 12 Tumbleweed Road. Ring (555) 010-0199 or write to "
        "zq [at] example [dot] org or zq@example.org about 000-12-3456 soon."
    )
    clean_text = "Big Blue Widgets 2.0 sold 1234567 units on 2024-01-05 for $1,234.50 at 300.1.1.400."
    [spans, false_positives] = values(
        find_pii(make_documents([text, clean_text]), model).orderBy("doc_id"), "pii"
    )
    assert [
        (kind, text[start:end], is_base) for kind, start, end, is_base in spans
    ] == [
        ("person", "Zora Quillfeather", False),
        ("address", "12 Tumbleweed Road", False),
        ("phone", "(555) 010-0199", False),
        ("email", "zq [at] example [dot] org", False),
        ("email", "zq@example.org", True),
        ("national_id", "000-12-3456", False),
    ]
    assert false_positives == []


@pytest.mark.parametrize(
    "name",
    [
        *(
            "J. Quill",
            "J.-P. O’Quill",
            "ZORA QUILL",
            "Ji-ho d'Quill",
            "Zora",
            "Zo Ra Ann Bo Quill",
        ),
        *("van Dijk", "zora quill", "山田 花子", "زورا"),
    ],
)
def test_learns_any_name_format_from_annotated_spans(name):
    positive_example = (f"we call them {name} here", [("person", 13, 13 + len(name))])
    negative_example = (f"the brand {name} sells", [])
    trained_model = train([positive_example, negative_example] * 30)
    assert model_spans(trained_model, [positive_example[0], negative_example[0]]) == [
        positive_example[1],
        [],
    ]


@pytest.mark.parametrize(
    "lead, name",
    [
        ("Dr.", "J. Quill"),
        ("Mr.", "O'Quill"),
        ("Name:", "ZORA QUILL"),
        ("Mrs.", "Zora Quill-Feather"),
        ("signed by", "Zora Ann Tumble Quill"),
    ],
)
def test_detects_full_name_after_context_cue(model, lead, name):
    text = f"the report, {lead} {name} today"
    text_without_cue = f"the report on {name} today"
    start = text.index(name)
    assert model_spans(model, [text, text_without_cue]) == [
        [("person", start, start + len(name))],
        [],
    ]


def test_handles_edge_case_texts_and_does_not_truncate_long_texts(model):
    pii_suffix = " and a@example.org or (555) 010-0199"
    prefixes = (generate_prose(1, 200_000), "a" * 10**6, "7" * 10**5, "1, " * 20_000)
    long_texts = [prefix + pii_suffix for prefix in prefixes]
    docs_df = with_conflicting_columns(
        make_documents([*EDGE_CASE_TEXTS, *long_texts, long_texts[0]]), "pii"
    )
    actual = values(find_pii(docs_df, model).orderBy("doc_id"), "pii", "n_chars")

    assert [spans for spans, _ in actual[: len(EDGE_CASE_TEXTS)]] == [[]] * len(
        EDGE_CASE_TEXTS
    )
    for spans, num_chars in actual[len(EDGE_CASE_TEXTS) :]:
        assert spans == [
            ("email", num_chars - 31, num_chars - 18, True),
            ("phone", num_chars - 14, num_chars, False),
        ]


def test_empty_input_still_trains_model_and_returns_no_pii():
    baseline_model = train_on_corpus(make_documents([]))
    assert find_pii(make_documents([]), baseline_model).collect() == []
    assert model_spans(baseline_model, ["nothing", "000-12-3456"]) == [
        [],
        [("national_id", 0, 11)],
    ]
    assert model_spans(baseline_model, [""]) == [[]]


def test_sample_corpus_matches_brute_force_and_clean_documents_are_not_flagged(
    spark, small
):
    rows_by_id = {row.doc_id: row for row in personal_data(spark, small).collect()}
    for doc in read_sample_rows(small, "documents"):
        spans, row = brute_force(doc["text"]), rows_by_id.pop(doc["doc_id"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
        assert row.spans == "" or re.search(r"@|[0-9]{4}|(\.[0-9]+){3}", doc["text"])
    assert not rows_by_id
