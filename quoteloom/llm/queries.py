"""Predefined corpus queries. Each applies one operator to a full table in a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.byte_bpe import with_token_ids
from quoteloom.llm.embedding_dedup import near_duplicate_vectors
from quoteloom.llm.language_id import identify_languages, train_identifier
from quoteloom.llm.minhash import near_duplicate_groups
from quoteloom.llm.mixing import plan_mix, prose_weight, word_count
from quoteloom.llm.neighbours import build_index, search
from quoteloom.llm.pieces import encode_pieces
from quoteloom.llm.pii import find_pii, train_on_corpus
from quoteloom.llm.pii_patterns import BASE_PATTERNS
from quoteloom.llm.product_codes import compress, train_codebooks, with_group_error
from quoteloom.llm.quality import classify
from quoteloom.llm.secret_scan import BASE_RULES, scan_secrets
from quoteloom.llm.sharding import assign_shards, write_shards
from quoteloom.llm.spans import format_spans
from quoteloom.llm.token_store import read_token_store, write_token_store
from quoteloom.llm.vector_sums import quantise_to_grid
from quoteloom.llm.whitening import (
    fit_whitening,
    identity_error,
    whiten,
    with_deviation,
)
from quoteloom.sources.scratch import create_workspace, stage

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
SHARDS = 64
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = encode_pieces(read_table(spark, folder, "documents"), PIECE_MODEL)
    return encoded_df.select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "is_lossless"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    text = F.col("text")
    stats_df = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        word_count(text).alias("size"),
        prose_weight(text).alias("quality"),
        F.xxhash64("doc_id", text).alias("identity"),
    )
    plan_df = plan_mix(
        stage(stats_df),
        SOURCE_WEIGHTS,
        size=F.col("size"),
        quality=F.col("quality"),
        identity=F.col("identity"),
        budget_share=BUDGET_SHARE,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def text_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share 85% of their five-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), threshold=0.85)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's group and link count at a cosine similarity threshold of 0.95."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether to keep it."""
    scored_df = classify(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    return scored_df.select("doc_id", "quality_score", "toxic_score", "kept")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize documents into a Huffman-coded store, then read back and summarise each one."""
    store_path = f"{create_workspace(spark, 'tokens')}/store"
    docs = read_table(spark, folder, "documents")
    write_token_store(
        with_token_ids(docs, BYTE_BPE, END_ID, id_bytes=2), store_path, id_bytes=2
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to shards and return each one's shard, slot and text size in bytes."""
    sharded_df = assign_shards(read_table(spark, folder, "documents"), range(SHARDS))
    stored_df = write_shards(
        sharded_df, f"{create_workspace(spark, 'shards')}/documents"
    )
    return stored_df.select(
        "doc_id", "shard", "slot", F.octet_length("text").alias("n_bytes")
    )


def secret_findings(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Find secrets in each document. Pass a persistent ``ledger`` path to scan incrementally."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    findings_df = scan_secrets(
        docs, ledger or f"{create_workspace(spark, 'secrets')}/ledger"
    )
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span.kind.isin(kinds))
    return findings_df.select(
        "doc_id", *_span_summary(kinds, base_spans, F.col("secrets"))
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find and summarise the PII spans in each document."""
    docs = read_table(spark, folder, "documents")
    base_spans = F.filter("pii", lambda span: span.is_base)
    summary = _span_summary(list(BASE_PATTERNS), base_spans, F.col("pii"))
    return find_pii(docs, train_on_corpus(docs)).select("doc_id", *summary)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's eight-byte code, quantisation error and label-level total error."""
    vectors = read_table(spark, folder, "embeddings")
    codebooks = train_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    encoded_df = stage(
        compress(vectors, codebooks).select("vec_id", "label", "code", "error")
    )
    return with_group_error(encoded_df, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantise embeddings to unsigned fixed point and return the first 8 whitened components."""
    fixed_point = quantise_to_grid(
        F.col("embedding"), scale=1024, offset=100_000
    ).alias("embedding")
    vectors = stage(
        read_table(spark, folder, "embeddings").select("vec_id", fixed_point)
    )
    whitening = fit_whitening(vectors, components=8)
    whitened_df = stage(whiten(with_deviation(vectors), whitening).drop("embedding"))
    explained_variance = F.lit(whitening.explained.tolist()).cast("array<double>")
    return whitened_df.select(
        "*", F.posexplode("whitened").alias("place", "coordinate")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.count).cast("long").alias("n"),
        "deviation",
        F.col("coordinate").alias("whitened"),
        explained_variance[F.col("place")].alias("explained"),
        F.lit(identity_error(whitened_df)).alias("identity_error"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on the 75% that are not ``held_out``."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, folder, "documents").withColumn("held_out", is_held_out)
    identifier = train_identifier(docs.filter("NOT held_out"))
    return identify_languages(
        docs.select("doc_id", "held_out", "text"), identifier
    ).selectExpr(
        "doc_id",
        "held_out",
        "closest_language AS lang_pred",
        "language_score AS score",
        "cross_entropy",
        "language AS accepted_lang",
    )


QUERIES = {
    query.__name__: query
    for query in (
        sentencepiece_ids,
        source_mix,
        text_near_duplicates,
        embedding_near_duplicates,
        quality_scores,
        token_files,
        shard_placement,
        secret_findings,
        nearest_neighbours,
        personal_data,
        compressed_vectors,
        whitened_embeddings,
        document_languages,
    )
}


def _span_summary(
    kinds: Sequence[str], base_spans: Column, all_spans: Column
) -> list[Column]:
    """Build columns for base span counts by kind, a base span digest, and all spans as text."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]
