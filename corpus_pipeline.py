"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and tokenize.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve their input columns, regardless of name. Every stage processes texts of any length
without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.frames import unwrap_row, wrap_row
from quoteloom.llm.minhash import drop_near_duplicates
from quoteloom.llm.mixing import plan_mix, prose_weight, repeat_copies, word_count
from quoteloom.llm.pieces import encode_pieces
from quoteloom.llm.quality import classify
from quoteloom.llm.queries import BUDGET_SHARE, PIECE_MODEL, SOURCE_WEIGHTS, read_table
from quoteloom.llm.secret_scan import scan_secrets
from quoteloom.llm.spans import redact
from quoteloom.sources.scratch import create_workspace, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic. Long texts are scored without truncation.

    Null, empty or blank text is junk; nulls in other columns are treated as ordinary values. A
    score tied at the 0.5 threshold keeps its row. Duplicate rows are all kept or all dropped. If
    there are no usable labels, no rows are dropped.
    """
    classified_df = classify(
        _with_row_struct(docs), read_table(spark, sf_dir, "labels")
    )
    return unwrap_row(classified_df.filter("kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster. Long texts are compared without truncation.

    The lowest id is kept, with nulls ordered last. Among rows tied on id, including duplicate rows,
    exactly one is kept. Text that is null or has no words is never treated as a duplicate.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update ``n_chars``. Long texts are scanned without truncation.

    No rows are dropped, and duplicate rows are redacted identically. Tied or overlapping matches
    share one mask. Rows without secrets, including those with null or empty text, are unchanged.
    """
    scanned_df = scan_secrets(
        _with_row_struct(docs), f"{create_workspace(spark, 'secrets')}/ledger"
    )
    redacted_df = scanned_df.withColumn("text", redact(F.col("text"), F.col("secrets")))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return unwrap_row(redacted_df.select(row.alias("row")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each up to twice. Long texts are not truncated.

    A null source is its own group, and null or empty text has a word count of 0. Rows tied on id
    and text, such as duplicate rows, are sampled together and get the same number of copies.
    """
    text = F.col("text")
    mix_plan_df = plan_mix(
        _with_row_struct(docs),
        SOURCE_WEIGHTS,
        size=word_count(text),
        quality=prose_weight(text),
        identity=F.xxhash64("doc_id", text),
        budget_share=BUDGET_SHARE,
    )
    return unwrap_row(repeat_copies(mix_plan_df))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each full text as token ids, with a round-trip check. Null or empty text has no ids.

    Duplicate rows get identical token ids. Tied merges are applied leftmost first. Null ids,
    languages and sources are passed through, and extra columns are dropped.
    """
    return encode_pieces(docs, PIECE_MODEL).selectExpr(
        "doc_id",
        "lang",
        "source",
        "piece_ids",
        "size(piece_ids) AS n_pieces",
        "is_lossless",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result. Empty input stays empty."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select operator inputs plus the full row as a struct, so outputs cannot overwrite columns."""
    input_columns = ("doc_id", "text", "lang", "source", "n_chars")
    return wrap_row(docs, **{name: F.col(name) for name in input_columns})
