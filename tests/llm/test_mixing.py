from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quoteloom.llm.mixing import plan_mix, prose_weight, repeat_copies, word_count
from quoteloom.llm.queries import source_mix
from tests.builders import NAN, make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long, quality double"


def make_mix_plan(data, weights, **options):
    data = make_df(SIZED_DOCUMENTS_SCHEMA, data) if isinstance(data, list) else data
    columns = {
        "size": F.col("size"),
        "quality": F.col("quality"),
        "identity": F.col("doc_id"),
    }
    return plan_mix(data, weights, **columns, **options)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(either_size):
    sizes = {"B": 10, "a": 1000, "é": 300, None: 690}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [(n, source, 10, 1.0) for n, source in enumerate(sources)]
    plan_df = make_mix_plan(rows, (3, 1, 2), budget_share=1.5)

    targets = {"B": 20, "a": 1000, "é": 600, None: 1380}
    assert dict(values(plan_df, "source", "target")) == pytest.approx(targets)
    assert dict(values(plan_df, "source", "source_size")) == sizes
    assert (
        dict(values(plan_df.groupBy("source").agg(F.expr("sum(size * copies)"))))
        == targets
    )


def test_completes_full_epochs_before_sampling_partial_epoch():
    rows = [(n, "web", 1 + n % 7, 1.0) for n in range(300)]
    plan_df = make_mix_plan(rows, {"web": 1}, budget_share=2.4, max_epochs=5)
    assert set(values(plan_df, "copies")) == {2, 3}
    mixed_df = repeat_copies(plan_df)
    assert sum(values(mixed_df, "size")) == pytest.approx(
        2.4 * sum(row[2] for row in rows), abs=3.5
    )
    assert [count for _, count in sorted(Counter(values(mixed_df, "epoch")).items())][
        :2
    ] == [300, 300]


def test_samples_documents_in_proportion_to_quality():
    qualities = [1.0, 4.0, 0.0, None, NAN, -1.0]
    rows = [(n, "web", 1, qualities[n % 6]) for n in range(60_000)]
    sample_counts = Counter(
        values(
            make_mix_plan(rows, [1], budget_share=0.02).filter("copies = 1"), "quality"
        )
    )
    assert sample_counts.keys() == {1.0, 4.0} and sample_counts.total() == 1200
    assert sample_counts[4.0] / sample_counts[1.0] == pytest.approx(4, rel=0.2)


def test_sampling_depends_on_seed_and_not_on_partitioning():
    docs_df = make_df(
        SIZED_DOCUMENTS_SCHEMA, [(n, f"s{n % 3}", 5, 1.0) for n in range(200)]
    )

    def sample_documents(df, seed):
        return sorted(
            values(
                make_mix_plan(df, [1], budget_share=0.5, seed=seed), "doc_id", "copies"
            )
        )

    assert (
        sample_documents(docs_df, 1)
        == sample_documents(docs_df.repartition(5), 1)
        != sample_documents(docs_df, 2)
    )


def test_handles_edge_case_rows():
    rows = [
        *[(1, "web", 5, 1.0)] * 2,
        *[(2, "web", 5, 1.0)] * 2,
        (None, "sizeless", None, None),
        (3, "sizeless", -4, 1.0),
        (4, "unweighted", 20, 1.0),
    ]
    docs_df = with_conflicting_columns(
        make_df(SIZED_DOCUMENTS_SCHEMA, rows), "turn", "target", "weight", "before"
    )
    plan_df = make_mix_plan(
        docs_df, {"web": 1, "sizeless": 1, None: 1}, budget_share=0.25
    )

    assert dict(values(plan_df, "source", "target")) == {
        "web": 10,
        "sizeless": 0,
        "unweighted": 0,
    }
    assert values(repeat_copies(plan_df), "doc_id") in ([1, 1], [2, 2])
    assert values(plan_df, "turn", "weight") == [("mine", "mine")] * len(rows)


def test_empty_input_returns_empty_mix():
    assert repeat_copies(make_mix_plan([], (3, 1, 2))).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        make_mix_plan([], {"web": -1})


def test_word_count_splits_on_whitespace_and_prose_weight_penalises_symbols():
    docs_df = make_documents([*EDGE_CASE_TEXTS, "word " * 500_000, "a### b$$$"])
    sizes, weights = zip(
        *values(docs_df.select(word_count(docs_df.text), prose_weight(docs_df.text)))
    )
    assert sizes == (0, 0, 0, 0, 1, 8, 7, 6, 500_000, 2)
    assert weights[:2] == (None, None) and weights[-2] == 1 and weights[-1] < 0.1


def test_sample_corpus_meets_source_targets_within_tolerance(spark, small):
    docs = read_sample_rows(small, "documents")
    sizes = {doc["doc_id"]: len(re.findall(r"[^ \t-\r]+", doc["text"])) for doc in docs}
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, small).collect():
        assert row.size == sizes.pop(row.doc_id) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[row.source].append(row)
    assert not sizes

    totals = {
        source: sum(row.size for row in rows)
        for source, rows in sorted(rows_by_source.items())
    }
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(totals)}
    low, high = 0.0, 2.0 * sum(totals.values())
    for _ in range(100):
        mid = (low + high) / 2
        targets = {
            source: min(mid * weights[source], 2 * totals[source]) for source in totals
        }
        is_under_budget = sum(targets.values()) < 1.5 * sum(totals.values())
        low, high = (mid, high) if is_under_budget else (low, mid)
    for source, rows in rows_by_source.items():
        assert rows[0].target == pytest.approx(targets[source])
        deviation = abs(sum(row.taken for row in rows) - targets[source])
        assert deviation <= max(row.size for row in rows) / 2
