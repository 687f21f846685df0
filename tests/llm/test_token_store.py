from __future__ import annotations

import heapq
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quoteloom.errors import MissingInputError
from quoteloom.llm.byte_bpe import with_token_ids
from quoteloom.llm.huffman import HuffmanCode, code_lengths
from quoteloom.llm.queries import BYTE_BPE, token_files
from quoteloom.llm.token_store import read_token_store, write_token_store
from quoteloom.llm.vocabularies import read_vocabulary
from tests.builders import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def tokens(rows):
    packed_rows = [
        (doc_id, None if ids is None else pack_token_ids(ids)) for doc_id, ids in rows
    ]
    return make_df("doc_id long, token_ids binary", packed_rows)


def reference_token_ids(vocab_file: str, texts) -> list[bytes]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary(vocab_file))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [pack_token_ids([*encoding.ids, 2]) for encoding in encodings]


@pytest.mark.parametrize("seed", range(5))
def test_length_limited_code_matches_brute_force_optimum(seed):
    counts = 2 ** np.random.default_rng(seed).integers(0, 12, 7)
    feasible_lengths = (
        lengths
        for lengths in itertools.product(range(1, 5), repeat=7)
        if sum(0.5**length for length in lengths) <= 1
    )
    actual_lengths = code_lengths(counts, 4)
    assert actual_lengths.max() <= 4 and (0.5**actual_lengths).sum() == 1
    assert counts @ actual_lengths == min(
        counts @ lengths for lengths in feasible_lengths
    )


def test_non_binding_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 500, 300)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert counts @ code_lengths(counts, 24) == cost


def test_code_lengths_for_small_alphabets():
    assert code_lengths(np.array([0, 0]), 8).tolist() == [0, 0]
    assert code_lengths(np.array([0, 7]), 8).tolist() == [0, 1]
    assert code_lengths(np.array([1, 1, 1]), 8).tolist() == [2, 2, 1]
    with pytest.raises(ValueError):
        code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical_and_sequences_are_byte_aligned():
    data, positions = HuffmanCode([2, 1, 3, 3]).encode(
        np.array([0, 1, 2, 3, 3]), np.array([0, 4, 5])
    )
    assert data.tolist() == [0b10_0_110_11, 0b1_0000000, 0b111_00000]
    assert positions.tolist() == [0, 2, 3, 6, 16, 24]


@pytest.mark.parametrize("file", [BYTE_BPE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(file):
    parts = [
        " ",
        " ",
        "\n",
        "\u00a0",
        "\u2003",
        "a",
        "é",
        "'s",
        "12",
        ".",
        "<|endoftext|>",
        "漢",
    ]
    parts += ["\n", ",", "the"]
    rng = random.Random(0)
    fuzzed = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(2000)]
    texts = [*EDGE_CASE_TEXTS, *fuzzed, generate_prose(1, 50_000), "x" * 5000]
    tokenized_df = with_token_ids(
        with_conflicting_columns(make_documents(texts), "token_ids"), file, 2
    )
    assert values(tokenized_df.orderBy("doc_id"), "token_ids") == reference_token_ids(
        file, texts
    )


def test_rejects_token_ids_exceeding_byte_width():
    with pytest.raises(ValueError):
        with_token_ids(make_documents([]), BYTE_BPE, 70_000, id_bytes=2)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, store, either_size):
    long_sequence = np.random.default_rng(0).zipf(1.3, 700_000) % 70_000
    rows = [
        (9, [5]),
        (3, long_sequence),
        (None, [7, 8]),
        (4, []),
        (5, None),
        (7, [1] * 256),
        (7, [1] * 256),
    ]
    write_token_store(
        with_conflicting_columns(tokens(rows), "bits", "offset", "part"), store
    )

    actual = values(read_token_store(spark, store).orderBy("start", "doc_id"))
    assert [row[:3] for row in actual] == [
        (None, 0, 2),
        (3, 2, 700_000),
        (4, 700_002, 0),
        (5, 700_002, 0),
        (7, 700_002, 256),
        (7, 700_258, 256),
        (9, 700_514, 1),
    ]
    assert b"".join(row[3] for row in actual) == pack_token_ids(
        [7, 8, *long_sequence, *[1] * 512, 5]
    )


def test_range_read_decodes_requested_tokens(spark, store):
    rows = [(n, range(50 * n, 50 * n + 50)) for n in range(20)]
    write_token_store(tokens(rows), store, block_tokens=8)
    for span in (range(0, 1), range(131, 470), range(990, 2000), range(5000, 5001)):
        actual = values(
            read_token_store(spark, store, span).orderBy("start"), "token_ids"
        )
        assert b"".join(actual) == pack_token_ids(range(1000)[span.start : span.stop])


def test_read_detects_corruption_and_missing_manifest(spark, store, tmp_path):
    write_token_store(tokens([(1, range(100))]), store)
    [part_file] = (tmp_path / "store" / "parts").glob("*.parquet")
    records = pq.read_table(part_file)
    # Create a copy of the store with deliberately corrupted bits.
    corrupted_bits = pa.array([records["bits"][0].as_py()[::-1]])
    store_copy = tmp_path / "copy"
    (store_copy / "parts").mkdir(parents=True)
    pq.write_table(
        records.drop("bits").append_column("bits", corrupted_bits),
        store_copy / "parts" / part_file.name,
    )

    with pytest.raises(MissingInputError):
        read_token_store(spark, str(store_copy))
    (store_copy / "manifest.json").write_bytes(
        (tmp_path / "store" / "manifest.json").read_bytes()
    )
    with pytest.raises(Exception, match="document 1 are damaged"):
        read_token_store(spark, str(store_copy)).collect()


def test_empty_input_produces_empty_store(spark, store):
    write_token_store(with_token_ids(make_documents([]), BYTE_BPE, 2), store)
    assert read_token_store(spark, store).isEmpty()


def test_sample_corpus_round_trips(spark, small):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_sample_rows(small, "documents")
    )
    expected, start = [], 0
    for (doc_id, _), ids in zip(
        docs, reference_token_ids(BYTE_BPE, [text for _, text in docs])
    ):
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(values(token_files(spark, small))) == expected
