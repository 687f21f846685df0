"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), estimated with Spark.

An n-gram is a context followed by one character. Given the discount ``D`` for its length::

    p(gram) = (count - D) / total(context) + backoff(context) * p(gram[1:])

The log probability is a sum of *weights*: ``log(backoff)`` for each known context of the n-gram,
plus the gain over backing off for each known suffix. A text's log-likelihood is therefore a sum
over patterns, so a model can be split into two parts whose scores are added. The most frequent
patterns are broadcast as sorted hash arrays of bounded size. The rest stay in a DataFrame and are
joined to the texts that contain them. Nothing is pruned.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.batches import Batches, batch_udf, list_column, slice_batches
from quoteloom.llm.char_grams import ANY, CharNgrams, hash_patterns
from quoteloom.llm.frames import long_array, unwrap_row, wrap_row
from quoteloom.operators.joins import join_salted
from quoteloom.sources.scratch import stage

# Every model ultimately backs off to a uniform distribution over Unicode code points.
UNSEEN_BITS = math.log2(sys.maxunicode + 1)


def count_grams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` across all texts, grouped by integer ``model`` id."""

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for model in pc.unique(batch["model"]):
                for chunk in slice_batches(
                    [batch.filter(pc.equal(batch["model"], model))], "text"
                ):
                    grams = CharNgrams(chunk["text"], order)
                    frequencies = np.bincount(grams.found)
                    columns = [
                        pa.repeat(model, len(frequencies)),
                        grams.spellings(),
                        frequencies,
                    ]
                    yield pa.record_batch(columns, ["model", "gram", "count"])

    counts = texts.select("model", "text").mapInArrow(
        count_partition, "model int, gram string, count long"
    )
    return counts.groupBy("model", "gram").agg(F.sum("count").alias("count"))


def estimate_models(counts: DataFrame, order: int, model_count: int) -> DataFrame:
    """Return each model's patterns with ``hash``, ``weight`` in bits and training count ``uses``.

    The n-grams per context or suffix are bounded by the alphabet size, so there are no hot keys.
    """
    levels = [counts.withColumn("uses", F.col("count"))]
    for _ in range(order - 1):
        # Lower orders use continuation counts: the number of distinct preceding characters.
        suffixes = levels[-1].groupBy("model", F.expr("substring(gram, 2) AS gram"))
        levels.append(
            suffixes.agg(F.count("*").alias("count"), F.sum("uses").alias("uses"))
        )
    context_window = Window.partitionBy("model", "context")
    grams = stage(
        reduce(DataFrame.unionByName, levels)
        .selectExpr(
            "*", "length(gram) AS size", "left(gram, length(gram) - 1) AS context"
        )
        .withColumn("total", F.sum("count").over(context_window))
        .withColumn("followers", F.count("*").over(context_window))
    )
    grams = grams.withColumn(
        "discount", _discount(grams, order, model_count)
    ).selectExpr(
        "*",
        "(count - discount) / total AS own",
        "discount * followers / total AS backoff",
    )

    by_order = [grams.filter("size = 1").withColumn("lower", F.lit(2**-UNSEEN_BITS))]
    for size in range(2, order + 1):
        lower = by_order[-1].selectExpr(
            "model", "gram AS ending", "own + backoff * lower AS lower"
        )
        higher = grams.filter(F.col("size") == size).selectExpr(
            "*", "substring(gram, 2) AS ending"
        )
        by_order.append(
            higher.join(lower.hint("merge"), ["model", "ending"]).drop("ending")
        )
    gains = reduce(DataFrame.unionByName, by_order).selectExpr(
        "model",
        "gram AS pattern",
        "log2(1 + own / (backoff * lower)) AS weight",
        "uses",
    )
    backoffs = grams.groupBy("model", F.concat("context", F.lit(ANY))).agg(
        F.log2(F.max("backoff")), F.sum("uses")
    )
    pattern_hash = batch_udf(hash_patterns, "long")("pattern")
    return stage(gains.union(backoffs).withColumn("hash", pattern_hash))


@dataclass(frozen=True)
class CharacterModels:
    """Pattern weights: ``common`` broadcasts hash-sorted arrays per model, ``rare`` the rest."""

    order: int
    common: Broadcast
    rare: DataFrame | None

    @classmethod
    def load(
        cls, weights: DataFrame, order: int, model_count: int, max_common: int
    ) -> CharacterModels:
        """Load ``estimate_models`` output, broadcasting up to ``max_common`` most frequent rows."""
        common, rare = weights, None
        if weights.count() > max_common:
            frequency = F.sum("uses").over(Window.partitionBy("hash"))
            binned = stage(weights.withColumn("grade", F.floor(4 * F.log2(frequency))))
            bins, sizes = zip(
                *sorted(binned.groupBy("grade").count().collect(), reverse=True)
            )
            cutoff = next(
                bin_id for bin_id, n in zip(bins, accumulate(sizes)) if n > max_common
            )
            common = binned.filter(F.col("grade") > cutoff)
            rare = binned.filter(F.col("grade") <= cutoff).select(
                "hash", "model", "weight"
            )
        table = common.select("model", "hash", "weight").toArrow()
        table = table.sort_by([("model", "ascending"), ("hash", "ascending")])
        model_ids, *columns = (column.to_numpy() for column in table.columns)
        splits = model_ids.searchsorted(np.arange(1, model_count))
        arrays = list(zip(*(np.split(column, splits) for column in columns)))
        return cls(order, weights.sparkSession.sparkContext.broadcast(arrays), rare)


def with_cross_entropies(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """Add the count of scored ``characters`` and each model's cross-entropy in bits per character.

    A text with no words has zero ``characters`` and null ``cross_entropies``.
    """
    score = partial(_common_sums, models.common, models.order)
    rows = wrap_row(
        docs, scored=batch_udf(score, "characters long, sums array<double>")("text")
    )
    sums = F.col("scored.sums")
    characters = F.col("scored.characters")
    if models.rare is not None:
        join_key = F.unhex(F.sha2(F.coalesce("row.text", F.lit("")), 256))
        rows = rows.withColumn("key", join_key)
        rare_sums = _rare_sums(rows.select("key", "row.text"), models)
        rows = join_salted(rows, rare_sums, ["key"], "left")
        sums = F.transform(
            sums, lambda total, n: total + F.coalesce(F.col("rest")[n], F.lit(0.0))
        )
    entropies = F.transform(sums, lambda total: UNSEEN_BITS - total / characters)
    return unwrap_row(
        rows, characters=characters, cross_entropies=F.when(characters > 0, entropies)
    )


def _discount(grams: DataFrame, order: int, model_count: int) -> Column:
    """Estimate Ney's discount per model and n-gram size. Add-one smoothing keeps it in (0, 1)."""
    level = F.col("model") * order + F.col("size") - 1
    count_of_counts = np.ones((2, model_count * order), np.int64)
    for count, index, n in (
        grams.filter("count <= 2").groupBy("count", level).count().collect()
    ):
        count_of_counts[count - 1, index] += n
    singletons, doubletons = (
        long_array(row)[level] for row in count_of_counts.tolist()
    )
    return singletons / (singletons + 2 * doubletons)


def _lookup_hashes(
    hashes: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``wanted`` in sorted ``hashes`` and return the indices of the matches in each."""
    positions = hashes.searchsorted(wanted)
    in_bounds = np.flatnonzero(positions < len(hashes))
    matched = in_bounds[hashes[positions[in_bounds]] == wanted[in_bounds]]
    return matched, positions[matched]


def _common_sums(common: Broadcast, order: int, texts: pa.Array) -> pa.Array:
    grams, sums = CharNgrams(texts, order), []
    _, pattern_hashes = grams.patterns
    for hashes, weights in common.value:
        matched, positions = _lookup_hashes(hashes, pattern_hashes)
        sums.append(
            grams.totals(np.bincount(matched, weights[positions], len(pattern_hashes)))
        )
    scores = list_column(
        np.column_stack(sums).ravel(), np.arange(len(texts) + 1) * len(sums)
    )
    return pa.StructArray.from_arrays(
        [np.diff(grams.bounds), scores], ["characters", "sums"]
    )


def _rare_sums(texts: DataFrame, models: CharacterModels) -> DataFrame:
    """Return a map from model id to total rare-pattern weight for each distinct text."""
    extract = partial(_uncommon_patterns, models.common, models.order)
    patterns = stage(
        texts.mapInArrow(extract, "key binary, hash long, times long").distinct()
    )
    return (
        join_salted(patterns, models.rare, ["hash"])
        .groupBy("key", "model")
        .agg(F.expr("sum(times * weight) AS total"))
        .groupBy("key")
        .agg(F.expr("map_from_entries(collect_list(struct(model, total))) AS rest"))
    )


def _uncommon_patterns(common: Broadcast, order: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        grams = CharNgrams(batch["text"], order)
        pattern_indices, pattern_hashes = grams.patterns
        is_rare = np.ones(len(pattern_hashes), bool)
        for hashes, _ in common.value:
            is_rare[_lookup_hashes(hashes, pattern_hashes)[0]] = False
        positions = np.flatnonzero(is_rare[pattern_indices].any(axis=0)[grams.found])
        row_id = grams.bounds.searchsorted(positions, "right") - 1
        for indices in pattern_indices:
            pattern = indices[grams.found[positions]]
            pairs, counts = np.unique(
                (row_id << 32 | pattern)[is_rare[pattern]], return_counts=True
            )
            keys = batch["key"].take(pairs >> 32)
            hashes = pattern_hashes[pairs.astype(np.uint32)]
            yield pa.record_batch({"key": keys, "hash": hashes, "times": counts})
