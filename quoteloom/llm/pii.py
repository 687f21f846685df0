"""PII detection with base regex patterns and a semi-Markov conditional random field.

The model scores whole candidate segments by their shape, checksums and context, and predicts their
boundaries and types jointly. It covers what the patterns miss: local phone numbers, obfuscated
addresses, national IDs, street addresses, and names identifiable from context.

Every segment is a candidate entity. A segment is pruned only if it could not score above zero even
with the best possible weights for its remaining features, so decoding is exact.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import batch_udf
from quoteloom.llm.pii_examples import Example, training_examples
from quoteloom.llm.pii_patterns import BASE_PATTERNS, base_spans
from quoteloom.llm.pii_segments import (
    MAX_ENTITY_TOKENS,
    WHOLE_TEMPLATES,
    Tokens,
    iter_token_chunks,
)
from quoteloom.llm.semi_crf import TrainingBatch, SemiCrf, best_segmentation
from quoteloom.operators.ordering import top_n_per_group

PII_KINDS = (*BASE_PATTERNS, "national_id", "address", "person")
_MINIBATCHES = 48


def find_pii(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Add a ``pii`` column of spans with ``kind``, ``start``, ``end`` and ``is_base`` fields.

    The column holds all base pattern spans, plus model spans that do not overlap them, sorted by
    start and then in ``PII_KINDS`` order. Null or empty text has no spans. Texts are never
    truncated, and rows are processed independently without a shuffle, so duplicate rows get
    identical spans. Empty input gives an empty result. An existing ``pii`` column is overwritten.
    """
    schema = "array<struct<kind: string, start: int, end: int, is_base: boolean>>"
    return docs.withColumn(
        "pii", batch_udf(partial(_detect_spans, model), schema)("text")
    )


def train_on_corpus(
    docs: DataFrame,
    *,
    max_passages: int = 2000,
    passage_characters: int = 400,
    examples: int = 12_000,
    seed: int = 0,
) -> SemiCrf:
    """Train on ``examples`` sentences generated from at most ``max_passages`` corpus passages.

    Roughly ``max_passages`` texts are sampled and split into passages of ``passage_characters``.
    The passage sample is stratified: half from those with a digit or an at sign, half from the
    rest. If the corpus has no text, the model is trained on synthetic sentences only.
    """
    is_sampled = F.xxhash64("text") / 2.0**64 + 0.5 < max_passages / max(
        docs.count(), 1
    )
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{passage_characters}}}"), 0)
    passages_df = (
        docs.filter(is_sampled).select(F.explode(chunks).alias("passage")).distinct()
    )
    passages_df = passages_df.withColumn("is_coded", F.col("passage").rlike("[0-9@]"))
    sample_df = top_n_per_group(
        passages_df, "place", ["is_coded"], [F.xxhash64("passage")], max_passages // 2
    )
    return train(
        training_examples(
            sorted(sample_df.toArrow()["passage"].to_pylist()), examples, seed
        )
    )


def train(examples: Iterable[Example]) -> SemiCrf:
    """Train on short texts labelled with ``(kind, start, end)`` spans."""
    examples, batches = list(examples), []
    for batch_idx in range(min(_MINIBATCHES, len(examples))):
        texts, gold_spans = zip(*examples[batch_idx::_MINIBATCHES])
        batches += [
            build_training_batch(tokens, gold_spans)
            for tokens in iter_token_chunks(list(texts), size=None)
        ]
    return SemiCrf.fit(batches, len(PII_KINDS), modest=WHOLE_TEMPLATES[0])


def build_training_batch(
    tokens: Tokens, gold_spans: Iterable[list[tuple[str, int, int]]]
) -> TrainingBatch:
    """Build a batch of all segments, labelled with the matching gold span's kind, or -1."""
    gold_labels = {
        (text_idx, start, end): PII_KINDS.index(kind)
        for text_idx, spans in enumerate(gold_spans)
        for kind, start, end in spans
    }
    start, stop = tokens.segments(tokens.starts)
    positions = tokens.places(start, stop)
    segment_features = tokens.whole_features(start, stop)
    labels = np.array(
        [gold_labels.get(key, -1) for key in zip(*positions.tolist())], np.int8
    )
    segments = (values.astype(np.int32) for values in (positions[0], start, stop))
    return TrainingBatch(tokens.token_features(), *segments, segment_features, labels)


def model_spans(model: SemiCrf, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Return the best labelling of each text. Only segments with a positive score are eligible."""
    upper_bounds = np.stack([model.ceiling(templates) for templates in WHOLE_TEMPLATES])
    candidates = [
        _positive_segments(model, upper_bounds, tokens)
        for tokens in iter_token_chunks(texts)
    ]
    spans = [[] for _ in texts]
    if candidates:
        text_idx, start, end, kind, score = map(np.concatenate, zip(*candidates))
        for i in best_segmentation(text_idx << 32 | start, text_idx << 32 | end, score):
            spans[text_idx[i]].append((PII_KINDS[kind[i]], int(start[i]), int(end[i])))
    return spans


def _positive_segments(
    model: SemiCrf, upper_bounds: np.ndarray, tokens: Tokens
) -> list[np.ndarray]:
    """Return positive-scoring segments, pruning by upper bound per start and then per segment."""
    start_scores, end_scores = model.edge_scores(tokens.token_features())
    best_end, window = end_scores.copy(), 1
    while window < MAX_ENTITY_TOKENS:
        best_end[:-window], window = (
            np.maximum(best_end[:-window], best_end[window:]),
            2 * window,
        )
    starts = tokens.starts
    has_digit_or_at = tokens.is_coded(starts, starts + MAX_ENTITY_TOKENS)
    max_segment_scores = np.maximum.accumulate(upper_bounds).take(
        has_digit_or_at, axis=0
    )
    start, stop = tokens.segments(
        starts[((start_scores + best_end)[starts] + max_segment_scores > 0).any(axis=1)]
    )

    scores = start_scores[start] + end_scores[stop - 1]
    is_candidate = (
        scores + upper_bounds.take(tokens.is_coded(start, stop), axis=0) > 0
    ).any(axis=1)
    start, stop = start[is_candidate], stop[is_candidate]
    scores = scores[is_candidate] + model.scores(tokens.whole_features(start, stop))
    kind = scores.argmax(axis=1)
    score = scores.max(axis=1)
    return [field[score > 0] for field in (*tokens.places(start, stop), kind, score)]


def _detect_spans(model: SemiCrf, column: pa.Array) -> pa.Array:
    column = column.fill_null("")
    texts = column.to_pylist()
    may_match = pc.match_substring_regex(column, "[0-9@]").to_pylist()
    spans = [
        _merge_spans(base_spans(text) if has_digit_or_at else [], predicted)
        for text, has_digit_or_at, predicted in zip(
            texts, may_match, model_spans(model, texts)
        )
    ]
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_base": pa.bool_(),
    }
    return pa.array(spans, pa.list_(pa.struct(fields)))


def _merge_spans(base: list[tuple], predicted: list[tuple]) -> list[tuple]:
    covered = {position for _, start, end in base for position in range(start, end)}
    non_overlapping = [
        (*span, False) for span in predicted if covered.isdisjoint(range(*span[1:]))
    ]
    return sorted(
        [*((*span, True) for span in base), *non_overlapping], key=lambda span: span[1]
    )
