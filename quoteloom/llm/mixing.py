"""Mixing sources to target weights by weighted sampling without replacement.

Each source first contributes as many full epochs as fit its target. To fill the remainder, each
document gets an exponential random key divided by its quality weight (Efraimidis and Spirakis,
2006), and the source's documents are selected in key order until the target size is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.frames import unwrap_row, with_running_total, wrap_row
from quoteloom.operators.joins import join_lookup
from quoteloom.sources.scratch import materialize, stage

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def prose_weight(text: Column) -> Column:
    """Return a quality weight for unscored text: 1 for plain prose, lower as symbol density rises."""
    symbol_count = F.regexp_count(text, F.lit(r"[!#-&*+/<-@\[-`{-~]"))
    return 1 / (1 + 20 * F.try_divide(symbol_count, F.octet_length(text)))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    size: Column,
    quality: Column,
    identity: Column,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``copies`` in the mix, with the ``source_size`` and ``target`` of its source.

    A budget of ``budget_share`` times the total ``size`` is split across the ``source`` values,
    including null, in proportion to ``weights``: either a mapping, where missing sources get weight
    0, or a sequence cycled over the sources in code point order, null last. Targets are capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources.

    Documents are never split, so a source misses its target by at most half a document. The random
    draw depends only on ``seed`` and ``identity``, so it is deterministic. Rows with equal identity
    and quality are sampled as one document. A null or negative size counts as 0. Rows without a
    positive quality are sampled last. Empty input gives empty output, and existing output columns
    are overwritten.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or not all(
        value >= 0 for value in (*weight_values, budget_share, max_epochs)
    ):
        raise ValueError(
            "need weights, and none of weights, budget and epochs may be negative"
        )
    row_hash = F.xxhash64(F.lit(seed), identity)
    rows = wrap_row(
        docs,
        # Encode the source as a non-null key that preserves sort order, with null last.
        source=F.coalesce(
            F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
        ),
        size=F.greatest(size.cast("long"), F.lit(0)),
        turn=F.struct(
            _exponential_key(row_hash, quality).alias("key"), row_hash.alias("draw")
        ),
    )
    entries = stage(rows.groupBy("source", "turn").agg(F.sum("size").alias("size")))
    running_totals = with_running_total(entries, ["source", "turn"], "size")
    sources = materialize(
        running_totals.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.min("before").alias("source_start")
        )
    )
    source_count = sources.count()
    targets = _with_targets(_with_weights(sources, weights), budget_share, max_epochs)

    midpoint = F.col("before") - F.col("source_start") + F.col("size") / 2
    is_sampled = midpoint < F.col("target") - F.col("epochs") * F.col("source_size")
    plans = materialize(
        join_lookup(running_totals, targets, ["source"], lookup_rows=source_count)
        .groupBy("source", "source_size", "target", "epochs")
        .agg(F.max(F.when(is_sampled, F.col("turn"))).alias("last_turn"))
    )
    # The plan is a threshold per source, so the documents themselves are never sorted.
    extra_copy = F.when(F.col("turn") <= F.col("last_turn"), 1).otherwise(0)
    return unwrap_row(
        join_lookup(rows, plans, ["source"], lookup_rows=source_count),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=(F.col("epochs") + extra_copy).cast("int"),
    )


def repeat_copies(planned: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a zero-based ``epoch``."""
    epochs = F.sequence(F.lit(0), F.col("copies") - 1)
    return planned.filter("copies > 0").withColumn("epoch", F.explode(epochs))


def _exponential_key(row_hash: Column, quality: Column) -> Column:
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    weight = F.nanvl(quality.cast("double"), F.lit(0.0))
    return F.when(weight > 0, -F.log(uniform) / weight).otherwise(float("inf"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.lit(["1" if name is None else f"0{name}" for name in weights])
        weight_map = F.map_from_arrays(
            source_keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], F.lit(0.0))
        )
    numbered = with_running_total(
        sources.withColumn("one", F.lit(1)), ["source"], "one"
    )
    weight = F.lit([float(weight) for weight in weights])[
        F.col("before") % len(weights)
    ]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the size per weight until no new source is capped."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.when(weight > 0, size * float(max_epochs)).otherwise(0.0)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= level * weight
        remaining_budget = F.sum(size) * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        num_capped, next_level = sources.agg(
            F.count_if(is_capped), remaining_budget / F.sum(F.when(~is_capped, weight))
        ).first()
        if num_capped == prev_num_capped or next_level is None:
            break
        level = max(level, next_level)
        prev_num_capped = num_capped
    target = F.least(cap, level * weight)
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources.withColumns({"target": target, "epochs": epochs})
