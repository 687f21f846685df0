from __future__ import annotations

import hashlib
from collections import Counter

import pytest
import xxhash

from quoteloom.llm.__main__ import main
from quoteloom.llm.queries import SHARDS, shard_placement
from quoteloom.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.builders import row_multiset, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_lookup_table(shards: list[int], size: int) -> list[int]:
    """Build the table from each shard's full permutation, removing assigned slots from all of them."""
    digests = [
        int(hashlib.sha256(str(shard).encode()).hexdigest(), 16) for shard in shards
    ]
    permutations = [
        [(d + n * (d // size % (size - 1) + 1)) % size for n in range(size)]
        for d in digests
    ]
    table = [None] * size
    for step in range(size):
        slot = permutations[step % len(shards)][0]
        table[slot] = shards[step % len(shards)]
        for permutation in permutations:
            permutation.remove(slot)
    return table


@pytest.mark.parametrize(
    "shards, size", [([4], 2), ([0, 1, 2], 7), ([3, 8, 20, 21, 99], 257)]
)
def test_shard_assignment_matches_reference_implementation(spark, shards, size):
    table = reference_lookup_table(shards, size)
    expected = []
    for key in range(-50, 950):
        digest = xxhash.xxh64_digest(key.to_bytes(8, "little", signed=True), seed=42)
        slot = int.from_bytes(digest, "big", signed=True) % size
        expected.append((key, slot, table[slot]))
    sharded_df = assign_shards(
        spark.range(-50, 950).toDF("doc_id"), shards, table_size=size
    )
    assert sorted(values(sharded_df)) == expected


def test_slots_are_balanced_across_shards():
    slot_counts = Counter(build_lookup_table(range(100)))
    assert sorted(slot_counts) == list(range(100))
    assert set(slot_counts.values()) == {655, 656}


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    assert 17 not in after
    assert sum(
        old != new and old != 17 for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size", [([], 7), (range(3), 9), (range(8), 7), ([1], 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_shard_assignment_uses_lookup_table_without_shuffle_or_python_udf(spark):
    sharded_df = assign_shards(
        spark.range(500).toDF("doc_id"), range(5), table_size=101
    )
    table = build_lookup_table(range(5), 101)
    assert all(
        table[slot] == shard for slot, shard in values(sharded_df, "slot", "shard")
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("hashpartitioning", "Python", "ExistingRDD")
    )


def test_write_shards_preserves_edge_case_rows_and_colocates_equal_keys(tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 400_000,
        "twice",
        "twice",
        "no id",
        "no id either",
    ]
    docs_df = make_documents(texts, [*range(len(texts) - 4), 99, 99, None, None])
    sharded_df = assign_shards(
        with_conflicting_columns(docs_df, "Shard", "slot"), range(4)
    )
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))

    assert row_multiset(stored_df.select(docs_df.columns)) == row_multiset(docs_df)
    assert stored_df.select("doc_id", "shard").distinct().count() == len(texts) - 2
    assert set(values(stored_df, "row", "`a.b`")) == {("mine", "mine")}


def test_empty_input_produces_empty_shards(tmp_path):
    assert write_shards(
        assign_shards(make_documents([]), range(4)), str(tmp_path / "shards")
    ).isEmpty()


def test_sample_corpus_is_distributed_across_all_shards(spark, small):
    assignments = shard_placement(spark, small).collect()
    sizes = {
        row["doc_id"]: len(row["text"].encode())
        for row in read_sample_rows(small, "documents")
    }
    assert sorted((row.doc_id, row.n_bytes) for row in assignments) == sorted(
        sizes.items()
    )
    docs_per_shard = Counter(row.shard for row in assignments)
    assert (
        len(docs_per_shard) == SHARDS
        and max(docs_per_shard.values()) < 2.5 * len(assignments) / SHARDS
    )


def test_query_runs_from_cli(spark, tiny, tmp_path):
    main(["shard_placement", "--data", tiny, "--output", str(tmp_path / "placed")])
    assert spark.read.parquet(str(tmp_path / "placed")).count() == 200
