from __future__ import annotations

import random

import numpy as np
import pytest

from quoteloom.llm import linking
from quoteloom.llm.minhash import (
    NUM_HASHES,
    choose_lsh_bands,
    drop_near_duplicates,
    min_matches_per_batch,
    near_duplicate_groups,
    survive_pruning,
)
from quoteloom.llm.queries import text_near_duplicates
from tests.builders import values
from tests.llm.corpus import (
    make_documents,
    reference_duplicate_groups,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    generate_words,
)


def apply_random_edits(words: list[str], num_edits: int, rng: random.Random) -> str:
    edited = list(words)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = rng.choice(("new", "other"))
    return " ".join(edited)


def test_chooses_most_selective_lsh_bands_within_false_negative_limit():
    assert choose_lsh_bands(0.85, 5e-5) == (32, 8)
    assert choose_lsh_bands(0.8, 5e-5) == (33, 6)
    with pytest.raises(ValueError):
        choose_lsh_bands(0.01, 1e-9)


def test_pruning_keeps_similar_pairs_and_removes_dissimilar_pairs():
    rng, num_pairs = np.random.default_rng(0), 20_000
    min_matches = min_matches_per_batch(0.8, 0.01)

    def measure_retention_rate(similarity: float) -> float:
        base, noise = rng.integers(0, 256, (2, num_pairs, NUM_HASHES), np.uint8)
        signatures = np.vstack(
            [base, np.where(rng.random(base.shape) < similarity, base, noise)]
        )
        left = np.arange(num_pairs)
        return survive_pruning(min_matches, signatures, left, left + num_pairs).mean()

    assert measure_retention_rate(0.8) >= 0.99
    assert measure_retention_rate(0.55) < 0.001


def test_loose_clusters_and_transitive_chains_match_brute_force(
    monkeypatch, either_size
):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    rng = random.Random(0)
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    texts = [
        *(apply_random_edits(base_words, rng.randint(0, 5), rng) for _ in range(250)),
        *(" ".join(chain_words[offset : offset + 104]) for offset in range(0, 200, 6)),
        *[generate_prose(3, 40)] * 100,
        *(
            generate_prose(seed, 30) + " " + generate_prose(4, 60)
            for seed in range(10, 50)
        ),
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(make_documents(texts), threshold=0.85)
    assert sorted(values(groups_df)) == reference_duplicate_groups(
        dict(enumerate(texts)), 85
    )


def test_edge_case_texts_and_threshold_boundary_match_brute_force():
    at_threshold = generate_words(5, 104)
    below_threshold = generate_words(6, 104)
    long_doc = generate_words(7, 300_000)
    texts = [
        *[None, "", " \t"] * 2,
        *("Two Words", " two\nwords ", "two", "É", "é", "a b", "a b"),
        *("la " * 5, "la " * 50),
        *map(
            " ".join,
            (
                at_threshold,
                at_threshold[:89],
                below_threshold,
                below_threshold[:88],
                long_doc,
                long_doc[1000:],
                long_doc[:150_000],
            ),
        ),
    ]
    docs_df = with_conflicting_columns(
        make_documents(texts), "id", "sketch", "node", "kept"
    )
    actual = sorted(values(near_duplicate_groups(docs_df, threshold=0.85)))
    assert actual == reference_duplicate_groups(dict(enumerate(texts)), 85)
    assert [row[3] for row in actual[-7:]] == [
        True,
        False,
        True,
        True,
        True,
        False,
        True,
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids():
    first, second, third = (generate_prose(seed, 100) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (5, second),
        (9, first + " more"),
        (None, first),
        (None, third),
    ]
    ids, texts = zip(*rows, (None, third + " more"), (1, None), (2, None))
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(make_documents(texts, ids), "leader")
    ).collect()

    assert len(deduplicated_rows) == 5 and {
        row.leader for row in deduplicated_rows
    } == {"mine"}
    assert {
        (row.doc_id, row.text and row.text.removesuffix(" more"))
        for row in deduplicated_rows
    } == {
        (5, first),
        (5, second),
        (None, third),
        (1, None),
        (2, None),
    }


def test_empty_input_returns_no_groups():
    assert near_duplicate_groups(make_documents([])).collect() == []


def test_sample_corpus_matches_brute_force(spark, small):
    texts = {doc["doc_id"]: doc["text"] for doc in read_sample_rows(small, "documents")}
    assert sorted(
        values(text_near_duplicates(spark, small))
    ) == reference_duplicate_groups(texts, 85)
