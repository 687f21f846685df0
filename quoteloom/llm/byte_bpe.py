"""Tokenize with a ``tokenizers`` JSON file, packing the ids as little-endian unsigned integers."""

from __future__ import annotations

import json
import re
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quoteloom.llm.batches import (
    batch_udf,
    binary_column,
    sizes_to_bounds,
    flat_bytes,
    list_column,
    row_sizes,
)
from quoteloom.llm.chunk_cache import ChunkCache
from quoteloom.llm.vocabularies import read_vocabulary

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 64


def with_token_ids(
    docs: DataFrame, tokenizer_file: str, eos_id: int, id_bytes: int = 4
) -> DataFrame:
    """Add ``token_ids``: the full text's ids followed by ``eos_id``, packed in 2 or 4 bytes each.

    Null text is treated as empty and yields only the EOS id. Rows are encoded independently, and
    an existing ``token_ids`` column is overwritten.
    """
    tokenizer_json = read_vocabulary(tokenizer_file).decode()
    max_id = max(eos_id, Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1)
    if id_bytes not in (2, 4) or max_id >> 8 * id_bytes:
        raise ValueError(
            f"the ids of {tokenizer_file} cannot be packed in {id_bytes} bytes"
        )
    encoder = _Encoder(tokenizer_json, eos_id, id_bytes)
    return docs.withColumn("token_ids", batch_udf(encoder.packed_ids, "binary")("text"))


class _Encoder:
    """Encoder that matches the tokenizer's full-text output but only tokenizes uncached words."""

    def __init__(self, tokenizer_json: str, eos_id: int, id_bytes: int):
        self._definition = tokenizer_json
        self._id_type = f"<u{id_bytes}"
        self._end_id = eos_id
        self._word_openers = _word_openers(json.loads(tokenizer_json))

    def packed_ids(self, texts: pa.Array) -> pa.Array:
        if self._word_openers is None:
            ids = pa.array(
                map(self._ids, texts.fill_null("").to_pylist()), pa.list_(pa.int32())
            )
        else:
            data, bounds = flat_bytes(texts)
            split_mask = self._starts_word(data, bounds) | _trailing_punctuation_mask(
                data
            )
            ids = self._cache.encode(data, bounds, split_mask)
        sizes = row_sizes(ids)
        packed = ids.flatten().to_numpy().astype(self._id_type)
        return binary_column(
            np.insert(packed, sizes.cumsum(), self._end_id), sizes_to_bounds(sizes + 1)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. Each character of a token represents one input byte."""
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.fromiter(map(len, tokens), np.int64)

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _starts_word(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of spaces and line feeds followed by a word-start byte in the same text."""
        mask = (data == ord(" ")) | (data == ord("\n"))
        mask[bounds[bounds > 0] - 1] = False
        space_indices = np.flatnonzero(mask)
        mask[space_indices] = self._word_openers[data[space_indices + 1]]
        return mask

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode multiple chunks per tokenizer call, then split the ids by byte offset."""
        data, bounds = flat_bytes(chunks)
        is_batch_start = ~self._starts_word(data, bounds)[bounds[:-1]]
        is_batch_start[::_WORDS_PER_CALL] = True
        batches = binary_column(data, bounds[np.append(is_batch_start, True)]).cast(
            pa.string()
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, batches.to_pylist())), np.int32
        )
        return list_column(
            ids, np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        )


def _trailing_punctuation_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of commas and periods after a letter. They never merge into its token."""
    mask = (data == ord(",")) | (data == ord("."))
    indices = np.flatnonzero(mask)
    mask[indices] = _IS_LETTER[data[indices - 1]]
    return mask


def _word_openers(config: dict) -> np.ndarray | None:
    """Build a lookup table of the bytes for which a preceding space always starts a token.

    Return None if the tokenizer config does not guarantee such boundaries.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_byte_bpe = (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(
            re.search("[^!-~]|[,.]", token["content"]) for token in added_tokens
        )
    )
    if not is_plain_byte_bpe:
        return None
    is_word_start = np.arange(256) > ord(" ")
    is_word_start[
        [*_WIDE_SPACE_LEADS, *(ord(token["content"][0]) for token in added_tokens)]
    ] = False
    return is_word_start
