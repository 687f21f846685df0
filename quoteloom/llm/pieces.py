"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model file is compiled once into transducers for the normaliser, the piece lexicon with byte
fallback, and the decoder. Each text is composed with the first two, and the shortest path gives
the same ids as the SentencePiece library, for both BPE and unigram models. Neither encoding nor
decoding requires a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from quoteloom.llm.batches import (
    SMALL_SLICE_SIZE,
    batch_udf,
    binary_column,
    sizes_to_bounds,
    flat_bytes,
    list_column,
    row_sizes,
)
from quoteloom.llm.chunk_cache import ChunkCache
from quoteloom.llm.frames import unwrap_row, wrap_row
from quoteloom.llm.normaliser import (
    SPACE_MARK,
    Rewriter,
    Sequential,
    compile_normaliser,
)
from quoteloom.llm.transducer import FIRST_PIECE, MergeFilter, Transducer
from quoteloom.llm.vocabularies import read_vocabulary

# Unigram log-probability penalty for an unknown character, relative to the model's rarest piece.
_UNKNOWN_PENALTY = 10.0


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode ``text`` as ``piece_ids``, and add ``is_lossless``: whether it round-trips exactly.

    Encoding is lossy if normalisation changes the text, or if it contains U+2581, the space mark.
    Null text is treated as empty and produces no ids. Texts are never truncated and rows are
    encoded independently, so duplicate rows and empty input need no special handling. Unigram ties
    are broken in favour of the longer last piece. Existing output columns are overwritten.
    """
    model = _compile(read_vocabulary(model_file))
    encode_udf = batch_udf(
        model.encode, "ids array<int>, is_lossless boolean", SMALL_SLICE_SIZE
    )
    encoded_df = wrap_row(docs, coded=encode_udf("text"))
    return unwrap_row(
        encoded_df, piece_ids=F.col("coded.ids"), is_lossless=F.col("coded.is_lossless")
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column.

    Null or empty arrays decode to an empty string. Control ids produce no output, null or
    out-of-range ids map to the unknown piece, and invalid UTF-8 fallback bytes become U+FFFD.
    """
    decode_udf = batch_udf(
        _compile(read_vocabulary(model_file)).decoder.texts, "string"
    )
    return df.withColumn("text", decode_udf("piece_ids"))


@dataclass(frozen=True)
class _Decoder:
    """Decodes piece ids. ``spellings`` holds all pieces' bytes, then their start-of-text forms."""

    spellings: pa.Array
    unknown_id: int

    def texts(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self.spellings) // 2
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = sizes_to_bounds(row_sizes(id_lists))
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown_id)
        non_empty_idx = np.append(
            np.flatnonzero(row_sizes(self.spellings)[ids]), len(ids)
        )
        first_idx = non_empty_idx[np.searchsorted(non_empty_idx, bounds[:-1])]
        ids[first_idx[first_idx < bounds[1:]]] += vocab_size
        data, piece_bounds = flat_bytes(self.spellings.take(ids))
        texts = binary_column(data, piece_bounds[bounds])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


@dataclass(frozen=True)
class _Model:
    normaliser: list[Rewriter | Sequential]
    transducer: Transducer
    label_ids: np.ndarray
    decoder: _Decoder

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        data, bounds = flat_bytes(texts)
        for stage in self.normaliser:
            data, bounds = stage.transduce(data, bounds)
        paths = self._cache.encode(data, bounds, self.transducer.forced_cuts(data))
        ids = self.label_ids.take(paths.flatten().to_numpy())
        bounds = paths.offsets.to_numpy()

        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        unknown_idx = np.flatnonzero(ids == self.decoder.unknown_id)
        repeats = np.setdiff1d(unknown_idx[1:][np.diff(unknown_idx) == 1], bounds)
        id_lists = list_column(
            np.delete(ids, repeats), bounds - np.searchsorted(repeats, bounds)
        )
        is_lossless = pc.equal(self.decoder.texts(id_lists), texts)
        return pa.StructArray.from_arrays(
            [id_lists, is_lossless], ["ids", "is_lossless"]
        )

    @cached_property
    def _cache(self) -> ChunkCache:
        return ChunkCache(self.transducer.shortest_paths)


@lru_cache(maxsize=2)
def _compile(serialized: bytes) -> _Model:
    model = ModelProto.FromString(serialized)
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    pieces = model.pieces
    if (
        trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
        or trainer.treat_whitespace_as_suffix
        or not normaliser.escape_whitespaces
        or any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in pieces)
    ):
        raise ValueError(
            "need a BPE or unigram model with leading spaces and no custom symbols"
        )

    piece_to_id = {piece.piece: piece_id for piece_id, piece in enumerate(pieces)}
    unknown_id = next(
        piece_to_id[piece.piece] for piece in pieces if piece.type == piece.UNKNOWN
    )
    fallback_ids = [
        piece_to_id.get(f"<0x{byte:02X}>", unknown_id) for byte in range(FIRST_PIECE)
    ]
    return _Model(
        normaliser=compile_normaliser(normaliser),
        transducer=_lexicon(model),
        label_ids=np.array([*fallback_ids, *range(len(pieces))], np.int32),
        decoder=_Decoder(_spellings(model), unknown_id),
    )


def _lexicon(model: ModelProto) -> Transducer:
    labels = {
        piece.piece.replace(SPACE_MARK, " "): label
        for label, piece in enumerate(model.pieces, FIRST_PIECE)
        if piece.type == piece.NORMAL
    }
    scores = np.array([0.0] * FIRST_PIECE + [piece.score for piece in model.pieces])
    if model.trainer_spec.model_type == model.trainer_spec.BPE:
        merge_filter = MergeFilter(labels, scores)
        return Transducer(merge_filter.formed, np.ones(len(scores)), merge_filter)
    is_lead_byte = np.arange(FIRST_PIECE) & 0xC0 != 0x80
    scores[:FIRST_PIECE] = is_lead_byte * (scores.min() - _UNKNOWN_PENALTY)
    return Transducer(labels, -scores, None)


def _spellings(model: ModelProto) -> pa.Array:
    def piece_to_bytes(piece: ModelProto.SentencePiece, prefix: str) -> bytes:
        if piece.type == piece.BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        if piece.type == piece.NORMAL:
            return piece.piece.removeprefix(prefix).replace(SPACE_MARK, " ").encode()
        return (
            model.trainer_spec.unk_surface.encode()
            if piece.type == piece.UNKNOWN
            else b""
        )

    normaliser = model.normalizer_spec
    has_prefix = normaliser.add_dummy_prefix or normaliser.remove_extra_whitespaces
    prefixes = ("", SPACE_MARK if has_prefix else "")
    return pa.array(
        [piece_to_bytes(piece, prefix) for prefix in prefixes for piece in model.pieces]
    )
