"""Language identification by the character n-gram model with the lowest cross-entropy.

Each language has a Kneser-Ney model trained on all its labelled texts. Cross-entropies are
calibrated on a bounded holdout sample, scored by a second set of models trained without it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.frames import unwrap_row, wrap_row
from quoteloom.llm.kneser_ney import (
    UNSEEN_BITS,
    CharacterModels,
    count_grams,
    estimate_models,
    with_cross_entropies,
)
from quoteloom.llm.vectors import as_matrix
from quoteloom.session import run_concurrently
from quoteloom.sources.scratch import stage

UNDETERMINED = "und"
# More distinct labels than this means the wrong column was used as the label.
MAX_LANGUAGES = 10_000
_MAX_HOLDOUT_FRACTION = 1 / 8
# Above roughly this length, variance within a language comes more from topic than sampling noise.
_SHRINKAGE_CHARACTERS = 400


@dataclass(frozen=True)
class Calibration:
    """Converts cross-entropies to a probability and detects texts that fit no known language.

    Characters are not independent, so ``n`` of them have an effective sample size of
    ``scale * n**power``. A fraction ``noise`` of labels is assumed to be random. A text's *excess*
    is its cross-entropy minus the median for its language (``usual``), adjusted for text length.
    """

    scale: float
    power: float
    noise: float
    usual: Sequence[float]
    max_excess: float

    @classmethod
    def fit(
        cls,
        entropies: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        false_rejection_rate: float,
    ) -> Calibration:
        """Maximise the likelihood of the labels, and take a conformal quantile of the excess."""
        num_texts, num_languages = entropies.shape
        if not num_texts:
            return cls(1.0, 0.5, 0.0, [UNSEEN_BITS] * num_languages, math.inf)
        gaps = entropies - entropies.min(axis=1, keepdims=True)
        rows = np.arange(num_texts)
        noise_rates = np.geomspace(1 / (num_texts + 2), 0.9, 24)
        trials = []
        for scale, power in product(
            np.geomspace(1 / 256, 16, 25), (0.0, 0.25, 0.5, 0.75, 1.0)
        ):
            odds = np.exp2(-gaps * np.minimum(scale * lengths**power, lengths)[:, None])
            label_probs = np.outer(
                1 - noise_rates, odds[rows, labels] / odds.sum(axis=1)
            )
            log_likelihoods = np.log(
                label_probs + noise_rates[:, None] / num_languages
            ).sum(axis=1)
            trials.append(
                (
                    log_likelihoods.max(),
                    scale,
                    power,
                    noise_rates[log_likelihoods.argmax()],
                )
            )

        label_entropies = entropies[rows, labels]
        by_language = (
            label_entropies[labels == label] for label in range(num_languages)
        )
        medians = np.array(
            [np.median(group) if len(group) else UNSEEN_BITS for group in by_language]
        )
        excess = np.sort(
            _excess_entropy(label_entropies, medians[labels], lengths)[
                gaps[rows, labels] == 0
            ]
        )
        quantile_index = math.ceil((len(excess) + 1) * (1 - false_rejection_rate)) - 1
        max_excess = np.append(excess, math.inf)[quantile_index]
        return cls(*map(float, max(trials)[1:]), medians.tolist(), float(max_excess))

    def probability(self, entropies: Column, length: Column) -> Column:
        """Return the probability that the language with the lowest cross-entropy is correct."""
        effective_size = F.least(self.scale * length**self.power, length)
        min_entropy = F.array_min(entropies)
        odds = F.aggregate(
            entropies,
            F.lit(0.0),
            lambda acc, x: acc + 2.0 ** ((min_entropy - x) * effective_size),
        )
        return (1 - self.noise) / odds + self.noise / len(self.usual)

    def is_typical(self, label: Column, entropy: Column, length: Column) -> Column:
        """Return whether the text's excess entropy for the language is within ``max_excess``."""
        return (
            _excess_entropy(entropy, F.get(F.lit(list(self.usual)), label), length)
            <= self.max_excess
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Calibrated character models for ``languages``, which are sorted in code point order."""

    languages: Sequence[str]
    models: CharacterModels
    calibration: Calibration


def train_identifier(
    docs: DataFrame,
    *,
    order: int = 4,
    calibration_texts: int = 1000,
    false_rejection_rate: float = 0.01,
    max_common: int = 1_000_000,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row that has a ``lang`` and at least one letter.

    Calibration uses at most ``calibration_texts`` per language, and sets a threshold that rejects
    about ``false_rejection_rate`` of the texts in a known language. At most ``max_common`` 16-byte
    weights are broadcast, which affects the query plan but not the results.

    Duplicate rows all count, and fall on the same side of the holdout split. With no valid rows,
    the only language is ``und``. Texts are scanned three times and never shuffled.
    """
    labelled = (
        docs.select(F.col("lang").cast("string"), "text").dropna().filter(_has_letter())
    )
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)) or {
        UNDETERMINED: 1
    }
    if order < 1 or len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"need a positive order, and at most {MAX_LANGUAGES} languages"
        )
    languages = sorted(doc_counts)
    num_languages = len(doc_counts)
    holdout_fractions = [
        min(calibration_texts / doc_counts[lang], _MAX_HOLDOUT_FRACTION)
        for lang in languages
    ]
    label = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    labelled = labelled.select(
        "text", label.alias("label"), F.xxhash64("text").alias("key")
    )
    is_holdout = F.col("key") / 2.0**64 + 0.5 < F.lit(holdout_fractions)[F.col("label")]

    # Model n is trained on all texts of language n; model num_languages + n excludes the holdout.
    model_id = F.col("label") + F.when(is_holdout, 0).otherwise(num_languages)
    target_models = F.array_distinct(F.array("model", F.col("model") % num_languages))
    counts = count_grams(labelled.withColumn("model", model_id), order)
    counts = counts.withColumn("model", F.explode(target_models)).groupBy(
        "model", "gram"
    )
    weights = estimate_models(
        stage(counts.agg(F.sum("count").alias("count"))), order, 2 * num_languages
    )

    def load_models(offset: int) -> CharacterModels:
        model_weights = weights.withColumn("model", F.col("model") - offset)
        model_weights = model_weights.filter(
            F.col("model").between(0, num_languages - 1)
        )
        return CharacterModels.load(model_weights, order, num_languages, max_common)

    def calibrate() -> Calibration:
        scored = with_cross_entropies(
            labelled.filter(is_holdout), load_models(num_languages)
        ).drop("text")
        deduplicated = scored.dropDuplicates(["key", "label"]).orderBy("key", "label")
        sample = deduplicated.limit(calibration_texts * num_languages).toArrow()
        lengths_and_labels = (
            sample[name].to_numpy() for name in ("characters", "label")
        )
        entropies = as_matrix(sample["cross_entropies"], num_languages)
        return Calibration.fit(entropies, *lengths_and_labels, false_rejection_rate)

    return LanguageIdentifier(
        languages,
        *run_concurrently(docs.sparkSession, lambda: load_models(0), calibrate),
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, *, min_score: float = 0.6
) -> DataFrame:
    """Add ``closest_language``, ``cross_entropy``, ``language_score`` and ``language`` columns.

    The score is the probability that the closest language is correct. ``language`` is the closest
    language, or ``und`` if the text scores below ``min_score`` or fits no known language. Null
    texts and texts without letters get ``und`` in both columns and a score of 0.

    Results depend only on the full ``text``, so duplicates get the same result. Ties go to the
    first language. Empty input gives empty output, and existing output columns are overwritten.
    """
    rows = with_cross_entropies(wrap_row(docs, text=F.col("text")), identifier.models)
    entropies = F.when(_has_letter(), F.col("cross_entropies"))
    length = F.col("characters")
    rows = rows.select("row", entropies.alias("entropies"), length)
    entropies = F.col("entropies")
    calibration = identifier.calibration
    min_entropy = F.array_min(entropies)
    label = F.array_position(entropies, min_entropy) - 1
    closest = F.get(F.lit(list(identifier.languages)), label)
    score = calibration.probability(entropies, length)
    is_accepted = (score >= min_score) & calibration.is_typical(
        label, min_entropy, length
    )
    return unwrap_row(
        rows,
        closest_language=F.coalesce(closest, F.lit(UNDETERMINED)),
        cross_entropy=min_entropy,
        language_score=F.coalesce(score, F.lit(0.0)),
        language=F.when(is_accepted, closest).otherwise(UNDETERMINED),
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _excess_entropy(
    entropy: Column | np.ndarray,
    median: Column | np.ndarray,
    length: Column | np.ndarray,
) -> Column | np.ndarray:
    return (entropy - median) * (length / (length + _SHRINKAGE_CHARACTERS)) ** 0.5
