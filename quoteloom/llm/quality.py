"""A document quality classifier trained by co-training (Blum and Mitchell, 1998).

One model uses a page's content and the other its metadata. In each round, both score the whole
corpus, and each model's high-confidence predictions become pseudo-labels for the other. The final
classifier combines their calibrated predictions.

Tags are first selected on the labelled sample, so the feature views stored for the corpus have a
bounded size per page. No text outside that sample is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.batches import SMALL_SLICE_SIZE, Batches, batch_udf, slice_batches
from quoteloom.llm.frames import sample_by_hash, long_array, unwrap_row, wrap_row
from quoteloom.llm.page_views import VIEW_COLUMNS, VIEWS, View, describe
from quoteloom.llm.view_models import Classifier, ViewModel
from quoteloom.operators.joins import join_lookup
from quoteloom.session import run_concurrently
from quoteloom.sources.scratch import materialize, stage

_VOTE_SCHEMA = "key long, label long, teacher string"


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings, which together bound the size of each model's training set.

    At most ``max_labelled`` labelled pages are sampled. In each of the ``exchanges`` rounds, each
    view adds at most ``max_pseudo_labels`` per class, capped at a tenth of the labelled sample.
    A prediction qualifies only with a probability of at least ``confidence`` and at least twice
    the base-rate odds, so an uninformative view produces no pseudo-labels.
    """

    max_labelled: int = 6000
    exchanges: int = 2
    max_pseudo_labels: int = 200
    confidence: float = 0.9


@dataclass(frozen=True)
class SeedSet:
    """The initial labelled ``examples`` and the informative tags of each view (``telling``)."""

    examples: pa.Table
    telling: Mapping[str, list[int]]


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Add ``<target>_score``, the positive-class probability, for each 0/1 target in ``labels``.

    ``docs`` requires ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``. Every row is
    scored on its full text, so duplicates get the same score. Null text is treated as empty, a null
    ``n_chars`` defaults to the text length, and a null source or language is its own category.
    Null, non-binary, unmatched and conflicting labels are ignored; if none remain, that target's
    scores are null. Empty input gives empty output.
    """
    spark = docs.sparkSession
    pages = docs.select(
        "doc_id", F.xxhash64(_page_struct()).alias("key"), _page_struct().alias("page")
    )
    seeds = _build_seed_sets(pages, labels, targets, training.max_labelled)
    selected_tags = np.unique(
        [tag for seed in seeds if seed for tag in seed.telling["content"]]
    )
    views_df = stage(_with_views(pages, selected_tags))
    classifiers = run_concurrently(
        spark, *(partial(co_train, views_df, seed, training) for seed in seeds)
    )

    score_columns = [f"{target}_score" for target in targets]
    schema = ", ".join(f"`{name}` double" for name in score_columns)
    score_batch = partial(
        _score_pages, dict(zip(score_columns, classifiers)), selected_tags
    )
    scored_df = wrap_row(
        docs, scores=batch_udf(score_batch, schema, SMALL_SLICE_SIZE)(_page_struct())
    )
    return unwrap_row(
        scored_df, **{name: F.col("scores")[name] for name in score_columns}
    )


def classify(
    docs: DataFrame, labels: DataFrame, training: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Add ``quality_score``, ``toxic_score`` and ``kept``, training on quality and toxic labels.

    A document is rejected if its quality score is below 0.5 or its toxicity score is above 0.5.
    A null score never causes rejection. Null, empty or blank text gets a quality score of 0, unless
    there are no quality labels at all. Other edge cases are handled as in ``score_documents``.
    """
    has_content = F.coalesce(F.col("text").rlike(r"(?U)\S").cast("int"), F.lit(0))
    is_rejected = (F.col("quality_score") < 0.5) | (F.col("toxic_score") > 0.5)
    return (
        score_documents(docs, labels, ("quality", "toxic"), training)
        .withColumn("quality_score", F.col("quality_score") * has_content)
        .withColumn("kept", ~F.coalesce(is_rejected, F.lit(False)))
    )


def co_train(
    pages: DataFrame, seed: SeedSet | None, training: CoTrainingConfig
) -> Classifier | None:
    """Train a classifier on stored feature views, or return ``None`` if there is no seed set.

    Duplicate pages share a key and count once.
    """
    if seed is None:
        return None
    examples, tags_by_view = seed.examples, seed.telling
    size = len(examples)
    true_labels = examples["label"].to_numpy()
    base_rate = (true_labels.sum() + 1) / (size + 2)
    quota = min(training.max_pseudo_labels, size // 10)

    models = {view: _fit(view, examples, size) for view in VIEWS}
    for _ in range(training.exchanges if quota else 0):
        predict = partial(
            _predict_votes,
            models,
            examples["key"].to_numpy(),
            base_rate,
            training.confidence,
        )
        votes_df = materialize(pages.mapInArrow(predict, _VOTE_SCHEMA).distinct())
        samples = [
            sample_by_hash(
                votes_df.filter((votes_df.teacher == view) & (votes_df.label == label)),
                quota,
                n,
            )
            for view, label, n in votes_df.groupBy("teacher", "label")
            .count()
            .take(2 * len(VIEWS))
        ]
        if not samples:
            break
        pseudo_df = _select_page_views(
            pages, reduce(DataFrame.union, samples), quota * len(samples)
        )
        examples = pa.concat_tables(
            [examples, _collect_examples(pseudo_df, tags_by_view)],
            promote_options="default",
        )
        models = {view: _fit(view, examples, size) for view in VIEWS}
    return Classifier.combine(models, true_labels)


def _page_struct() -> Column:
    text = F.coalesce("text", F.lit(""))
    n_chars = F.greatest(
        F.coalesce(F.col("n_chars").cast("double"), F.length(text)), F.lit(0)
    )
    origin = F.array(
        *(F.concat_ws("=", F.lit(name), name) for name in ("source", "lang"))
    )
    return F.struct(
        text.alias("text"), n_chars.alias("n_chars"), origin.alias("origin")
    )


def _with_views(pages: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    schema = ", ".join(map(" ".join, VIEW_COLUMNS.items()))
    views_udf = batch_udf(partial(describe, wanted=wanted), schema, SMALL_SLICE_SIZE)
    return pages.select("key", views_udf("page").alias("views")).select(
        "key", "views.*"
    )


def _build_seed_sets(
    pages: DataFrame, labels: DataFrame, targets: Sequence[str], bound: int
) -> list[SeedSet | None]:
    """Sample up to ``bound`` labelled pages per target, fetching all their texts in one pass."""
    spark = pages.sparkSession
    keys = stage(pages.select("doc_id", "key"))
    label_dfs = run_concurrently(
        spark, *(partial(_sample_labels, keys, labels, name, bound) for name in targets)
    )
    sampled_keys_df = reduce(DataFrame.union, label_dfs).select("key")
    sampled_df = join_lookup(
        pages, sampled_keys_df, ["key"], "left_semi", lookup_rows=bound * len(label_dfs)
    )
    views_df = materialize(
        _with_views(sampled_df.drop("doc_id").dropDuplicates(["key"]))
    )
    samples = (
        join_lookup(views_df, label_df, ["key"], lookup_rows=bound)
        for label_df in label_dfs
    )
    return run_concurrently(
        spark, *(partial(_build_seed_set, sample) for sample in samples)
    )


def _sample_labels(
    keys: DataFrame, labels: DataFrame, target: str, bound: int
) -> DataFrame:
    valid_labels_df = (
        labels.select("doc_id", F.col(target).try_cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    consistent_labels_df = materialize(
        join_lookup(keys, valid_labels_df, ["doc_id"])
        .groupBy("key")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_df = sample_by_hash(
        consistent_labels_df, bound, consistent_labels_df.count()
    )
    return materialize(
        sampled_df.selectExpr("key", "bigint(label) AS label", "'' AS teacher")
    )


def _build_seed_set(sample: DataFrame) -> SeedSet | None:
    size, positives = sample.agg(F.count("*"), F.sum("label")).first()
    if not size:
        return None
    tags_by_view = {
        view: _select_informative_tags(sample, view, size, positives) for view in VIEWS
    }
    return SeedSet(_collect_examples(sample, tags_by_view), tags_by_view)


def _select_page_views(
    pages: DataFrame, pseudo_labels_df: DataFrame, bound: int
) -> DataFrame:
    matched_df = join_lookup(pages, pseudo_labels_df, ["key"], lookup_rows=bound)
    return matched_df.dropDuplicates(["key", "teacher"])


def _select_informative_tags(
    sample: DataFrame, view: str, size: int, positives: int
) -> list[int]:
    """Select all tags associated with the label by a G-test. The sample bounds their number."""

    def sum_xlogx(*counts: Column | int) -> Column:
        return sum(
            count * F.log(F.greatest(F.lit(count), F.lit(1))) for count in counts
        )

    support = F.count("*")
    tag_positives = F.sum("label")
    cells = (
        tag_positives,
        support - tag_positives,
        positives - tag_positives,
        size - positives - support + tag_positives,
    )
    margins = support, size - support, positives, size - positives
    g_statistic = 2 * (sum_xlogx(*cells, size) - sum_xlogx(*margins))
    # Correct for multiple comparisons: each page adds a few dozen new tags, and the highest
    # statistic among them reaches roughly this value by chance.
    threshold = 2 * math.log(50 * size)
    informative_df = (
        sample.select(F.explode(f"{view}_tags").alias("tag"), "label")
        .groupBy("tag")
        .agg(g_statistic.alias("evidence"))
        .filter(F.col("evidence") > threshold)
        .orderBy(F.desc("evidence"), "tag")
    )
    return informative_df.select("tag").toArrow()["tag"].to_pylist()


def _collect_examples(
    examples: DataFrame, tags_by_view: Mapping[str, list[int]]
) -> pa.Table:
    """Collect a bounded set of examples to the driver, in an order independent of partitioning."""
    filtered_tags = {
        f"{view}_tags": F.array_intersect(
            f"{view}_tags", long_array(tags).cast("array<int>")
        )
        for view, tags in tags_by_view.items()
    }
    table = examples.withColumns(filtered_tags).toArrow()
    return table.sort_by([("key", "ascending"), ("teacher", "ascending")])


def _fit(view: str, examples: pa.Table, trusted: int) -> ViewModel:
    """Fit a view's model on the true labels and the other view's pseudo-labels, never its own."""
    training_set = examples.filter(examples["teacher"].to_numpy() != view)
    batch = pa.concat_batches(training_set.to_batches())
    return ViewModel.fit(View.of(batch, view), batch["label"].to_numpy(), trusted)


def _predict_votes(
    models: Mapping[str, ViewModel],
    used_keys: np.ndarray,
    base_rate: float,
    confidence: float,
    batches: Batches,
) -> Batches:
    prior_log_odds, min_log_odds = (
        math.log(prob / (1 - prob)) for prob in (base_rate, confidence)
    )
    for batch in slice_batches(batches, "content_measures"):
        keys = batch["key"].to_numpy()
        is_unused = ~np.isin(keys, used_keys)
        for view, model in models.items():
            log_odds = model.log_odds(View.of(batch, view))
            is_informative = np.sign(log_odds) * (
                log_odds - prior_log_odds
            ) >= math.log(2)
            votes = {
                "key": keys,
                "label": 1 * (log_odds > 0),
                "teacher": [view] * len(keys),
            }
            yield pa.record_batch(votes).filter(
                is_unused & is_informative & (abs(log_odds) >= min_log_odds)
            )


def _score_pages(
    classifiers: Mapping[str, Classifier | None], wanted: np.ndarray, pages: pa.Array
) -> pa.Array:
    features = pa.RecordBatch.from_struct_array(describe(pages, wanted))
    columns = [
        pa.array(
            model.probabilities(features) if model else [None] * len(pages),
            pa.float64(),
        )
        for model in classifiers.values()
    ]
    return pa.StructArray.from_arrays(columns, list(classifiers))
