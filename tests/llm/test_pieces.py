from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from quoteloom.errors import MissingInputError
from quoteloom.llm.batches import binary_column, flat_bytes
from quoteloom.llm.normaliser import compile_normaliser
from quoteloom.llm.pieces import decode_pieces, encode_pieces
from quoteloom.llm.queries import PIECE_MODEL, sentencepiece_ids
from quoteloom.llm.vocabularies import read_vocabulary
from tests.builders import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)


def load_reference_tokenizer(model_file: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_vocabulary(model_file))


def generate_fuzz_texts(fragments: list[str], count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(count)]


def assert_matches_sentencepiece(model_file: str, texts: list[str | None]) -> None:
    input_texts = [text or "" for text in texts]
    processor = load_reference_tokenizer(model_file)
    expected_ids = processor.encode(input_texts)
    expected_texts = [processor.decode(sequence) for sequence in expected_ids]
    encoded_df = encode_pieces(
        with_conflicting_columns(make_documents(texts), "piece_ids", "coded"),
        model_file,
    )
    actual = (
        decode_pieces(encoded_df, model_file).toArrow().sort_by("doc_id").to_pydict()
    )

    assert actual["piece_ids"] == expected_ids
    assert actual["text"] == expected_texts
    assert actual["is_lossless"] == [
        original == decoded for original, decoded in zip(input_texts, expected_texts)
    ]
    assert set(actual["coded"]) == {"mine"}


def make_small_unigram_model() -> ModelProto:
    """Build a synthetic model without byte fallback. Scores sum without rounding error, and some paths tie."""
    model = ModelProto()
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3,
        "f": -5,
        "i": -5,
        "aa": -4,
        "ab": -6.5,
        "▁ab": -4,
    }
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model


def test_edge_case_and_long_texts_match_sentencepiece():
    long_texts = [generate_prose(1, 200_000), "a" * 20_000, "x" + " " * 500 + "y"]
    assert_matches_sentencepiece(
        PIECE_MODEL, [*EDGE_CASE_TEXTS, "▁ ▁a▁", "<s>", "one", *long_texts]
    )


def test_random_piece_sequences_match_sentencepiece():
    processor = load_reference_tokenizer(PIECE_MODEL)
    pieces = [
        processor.id_to_piece(n).replace("▁", " ") for n in range(259, len(processor))
    ]
    repetitive_texts = generate_fuzz_texts(
        [" ", "  ", "a", "aa", "=", "-", ".", "\r", "\n", "\U0010fffd"], 3000
    )
    assert_matches_sentencepiece(
        PIECE_MODEL, [*pieces, *generate_fuzz_texts(pieces, 10_000), *repetitive_texts]
    )


@pytest.mark.parametrize("with_character_map", [False, True])
def test_unigram_model_selects_most_likely_segmentation(tmp_path, with_character_map):
    model = make_small_unigram_model()
    if with_character_map:
        normaliser_proto = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
        charsmap = ModelProto.FromString(
            normaliser_proto
        ).normalizer_spec.precompiled_charsmap
        model.normalizer_spec.precompiled_charsmap = charsmap
    (tmp_path / "model").write_bytes(model.SerializeToString())
    texts = generate_fuzz_texts(["a", "a", "b", " ", "\t", "é", "ﬁ", "ａ"], 1000)
    assert_matches_sentencepiece(str(tmp_path / "model"), [*EDGE_CASE_TEXTS, *texts])


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf", "identity"])
@pytest.mark.parametrize(
    "tidies, has_prefix", [(True, True), (True, False), (False, False)]
)
def test_compiled_normaliser_matches_sentencepiece(rules, tidies, has_prefix):
    settings = {"add_dummy_prefix": has_prefix, "remove_extra_whitespaces": tidies}
    reference = SentencePieceNormalizer(
        rule_name=rules, escape_whitespaces=True, **settings
    )
    fragments = ["  ", *" eA▁\t\0\x01¨ﬁｶﾞ가\u0301\u0323\u1100\u1161\u11a8\u3000"]
    unicode_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x30000)]))
    texts = [
        "",
        unicode_chars,
        " " * 70_000 + "x" + " " * 70_000,
        *generate_fuzz_texts(fragments, 5000),
        "",
    ]

    data, offsets = flat_bytes(pa.array(texts))
    spec = ModelProto.FromString(reference.serialized_model_proto()).normalizer_spec
    for transducer in compile_normaliser(spec):
        data, offsets = transducer.transduce(data, offsets)
    actual = binary_column(data, offsets).cast(pa.string()).to_pylist()
    assert actual == [reference.normalize(text).replace("▁", " ") for text in texts]


def test_decodes_null_special_and_invalid_ids():
    hello_id, invalid_byte_id = load_reference_tokenizer(PIECE_MODEL).piece_to_id(
        ["▁Hello", "<0xFF>"]
    )
    cases = [
        (None, ""),
        ([], ""),
        ([1, hello_id, hello_id, 2], "Hello Hello"),
        ([hello_id, None, -1, 10**6], "Hello ⁇  ⁇  ⁇ "),
        ([invalid_byte_id, hello_id], "� Hello"),
    ]
    decoded_df = decode_pieces(
        make_df("piece_ids array<int>, expected string", cases), PIECE_MODEL
    )
    assert values(decoded_df, "text") == values(decoded_df, "expected")


def test_empty_input_returns_no_rows():
    assert (
        decode_pieces(
            encode_pieces(make_documents([]), PIECE_MODEL), PIECE_MODEL
        ).collect()
        == []
    )


def test_rejects_missing_and_unsupported_models(tmp_path):
    with pytest.raises(MissingInputError):
        encode_pieces(make_documents([]), str(tmp_path / "model"))
    model = make_small_unigram_model()
    model.pieces.add(piece="<tag>", type=ModelProto.SentencePiece.USER_DEFINED)
    (tmp_path / "model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError):
        encode_pieces(make_documents([]), str(tmp_path / "model"))


def test_sample_corpus_matches_sentencepiece(spark, small):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_sample_rows(small, "documents")
    )
    actual = sentencepiece_ids(spark, small).toArrow().sort_by("doc_id").to_pydict()
    assert actual["piece_ids"] == load_reference_tokenizer(PIECE_MODEL).encode(
        [text for _, text in docs]
    )
    assert all(actual["is_lossless"])
