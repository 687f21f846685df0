"""Incrementally scan every version of every file for credentials.

A *blob* is a text identified by its SHA-256 hash. The *ledger* is a Parquet table that records
which rule versions have been run on each blob, along with their findings. It stores offsets, never
the secrets themselves. A scan processes only the (blob, rule version) pairs missing from the
ledger, using built-in Spark functions throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.llm.frames import unwrap_row, wrap_row
from quoteloom.llm.spans import SPANS_SCHEMA
from quoteloom.operators.joins import join_lookup
from quoteloom.session import max_broadcast_rows
from quoteloom.sources import files
from quoteloom.sources.scratch import stage

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
# The number of Bloom filter words that fit in the size of a typical lookup table row.
_WORDS_PER_BROADCAST_ROW = 8


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    A match is dropped, and not retried, if its ``group`` has fewer than ``min_length`` characters.
    The span is always the full match. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule, so that editing it triggers a rescan of all blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY-----"
# The search for the END line stops at the next key, so many unterminated keys take linear time.
_TERMINATED_KEY_BODY = (
    rf"(?:[^-]++|-(?!----(?:BEGIN|END) {_KEY_LABEL}))*+-----END {_KEY_LABEL}"
)
# Without an END line, the match extends over header fields and base64 runs, which may be quoted,
# escaped or commented out. It stops at a short run that is a field name or is followed by words.
_UNTERMINATED_KEY_BODY = (
    r"""(?:(?:\\++[nrt]|[+/]++\h|[\s"',>#*\\-])*+"""
    r"(?:(?:Proc-Type|DEK-Info):\h*+[\w,-]++"
    r"|[A-Za-z0-9+/=]{16,}+"
    r"""|[A-Za-z0-9+/=]++(?!["']?:)(?=[^\p{L}\p{N}+/=\r\n"\\-]*+(?:[+\r\n"\\]|--|\z))))*+"""
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:{_TERMINATED_KEY_BODY}|{_UNTERMINATED_KEY_BODY})",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule(
        "service_token",
        r"(?<![A-Za-z0-9])(?:gh[pousr]_|xox[abprs]-|[sr]k_live_)[\w-]{20,}",
    ),
    Rule("bearer", r"Bearer\x20[\w.~+/-]{20,}=*"),
    Rule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]{3,}+(?=@)"),
)


def scan_secrets(
    versions_df: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``blob`` (the content hash of ``text``) and ``secrets`` (the detected spans).

    Each row is one version of one file; the columns that identify it are not used. The ledger at
    ``ledger_path`` is created or appended to. Spans are sorted by start, then by ``rules`` order.
    Null text is treated as empty and has no spans. All rows are returned, including duplicates,
    and texts are never truncated. Empty input gives empty output. Existing output columns are
    overwritten.
    """
    update_ledger(versions_df, ledger_path, rules)
    findings_df = stage(
        _current_findings(read_ledger(versions_df.sparkSession, ledger_path), rules)
    )
    span_count = findings_df.agg(F.sum(F.size("secrets"))).first()[0] or 0
    hashed_df = wrap_row(versions_df, blob=_content_hash())
    joined_df = join_lookup(
        hashed_df, findings_df, ["blob"], "left", lookup_rows=span_count
    )
    secrets = F.coalesce("secrets", F.array().cast(SPANS_SCHEMA))
    return unwrap_row(joined_df, blob=F.lower(F.hex("blob")), secrets=secrets)


def update_ledger(
    versions_df: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger and return the blob count.

    Each ledger row is self-contained and duplicates are harmless, so an interrupted update is
    completed by the next one.
    """
    spark = versions_df.sparkSession
    texts_df = versions_df.select(
        _content_hash().alias("blob"), F.coalesce("text", F.lit("")).alias("text")
    )
    requested_df = texts_df.select(
        "blob", F.array().cast("array<string>").alias("rules")
    )
    applied_rules = F.flatten(F.collect_set("rules"))
    pending_df = stage(
        requested_df.union(read_ledger(spark, ledger_path).select("blob", "rules"))
        .groupBy("blob")
        .agg(
            F.array_except(_rule_versions(rules), applied_rules).alias("due"),
            F.bool_or(F.size("rules") == 0).alias("is_wanted"),
        )
        .filter("is_wanted AND size(due) > 0")
        .selectExpr("blob", "due AS rules")
    )
    blob_count = pending_df.count()
    if blob_count * len(rules) <= max_broadcast_rows(spark):
        blobs_df = texts_df.join(F.broadcast(pending_df), "blob").dropDuplicates(
            ["blob"]
        )
    else:
        if files.exists(spark, ledger_path):
            texts_df = bloom_filter_by_blob(texts_df, pending_df, blob_count)
        blobs_df = texts_df.dropDuplicates(["blob"]).join(
            pending_df.hint("merge"), "blob"
        )
    if blob_count:
        _scan(blobs_df, rules).write.mode("append").parquet(ledger_path)
    return blob_count


def bloom_filter_by_blob(
    texts_df: DataFrame, blobs_df: DataFrame, blob_count: int
) -> DataFrame:
    """Keep rows whose ``blob`` is in ``blobs_df``, plus rare false positives.

    Uses a bounded-size Bloom filter to avoid shuffling ``texts_df``. Each blob sets four bits in
    one of the filter's 64-bit words.
    """
    max_words = _WORDS_PER_BROADCAST_ROW * max_broadcast_rows(texts_df.sparkSession)
    word_index = F.pmod(
        F.xxhash64("blob"), F.lit(max(min(blob_count, max_words), 1))
    ).alias("word")
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash(blob, {seed}) & 63)" for seed in range(4))
    )
    bloom_df = blobs_df.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits"))
    joined_df = texts_df.select("*", word_index).join(F.broadcast(bloom_df), "word")
    return joined_df.filter(F.col("bits").bitwiseAND(bitmask) == bitmask).select(
        texts_df.columns
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per blob scan, with the rule versions applied and their findings."""
    paths = [ledger_path] if files.exists(spark, ledger_path) else []
    return spark.read.schema(LEDGER_SCHEMA).parquet(*paths)


def _content_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<string>")


def _scan(blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build ledger rows for deduplicated blobs, preserving their partitioning by content hash."""
    matches = F.flatten(F.array_compact(F.array(*map(_matches, dict.fromkeys(rules)))))
    match_window = Window.partitionBy("blob", "match.rule").orderBy("number")
    end = F.sum("match.advance").over(
        match_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    finding = F.struct(
        "match.rule", (F.col("end") - F.col("match.length")).alias("start"), "end"
    )
    return (
        blobs_df.select(
            "blob", "rules", F.posexplode_outer(matches).alias("number", "match")
        )
        .withColumn("end", end.cast("int"))
        .groupBy("blob", "rules")
        .agg(F.collect_list(F.when(F.col("match.passes"), finding)).alias("findings"))
    )


def _matches(rule: Rule) -> Column:
    """Extract a pending rule's matches, with each end offset relative to the previous one."""
    pattern = F.lit(rule.pattern)
    full_matches = F.regexp_extract_all("text", pattern, 0)
    groups = F.regexp_extract_all("text", pattern, rule.group)
    gaps = F.split("text", pattern)
    parts = F.arrays_zip(
        gaps.alias("gap"), full_matches.alias("whole"), groups.alias("group")
    )

    def build_match(part: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            (F.length(part.gap) + F.length(part.whole)).alias("advance"),
            F.length(part.whole).alias("length"),
            (F.length(part.group) >= rule.min_length).alias("passes"),
        )

    has_matches = F.array_contains("rules", rule.version) & F.rlike("text", pattern)
    return F.when(has_matches, F.transform(parts, build_match))


def _current_findings(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ``secrets`` of each blob that has findings for the given rule versions."""
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

    def to_span(finding: Column) -> Column:
        return F.struct(F.element_at(kinds, finding.listed), finding.start, finding.end)

    sorted_findings = F.sort_array(F.collect_set(F.struct("start", "listed", "end")))
    return (
        ledger_df.select("blob", F.inline("findings"))
        .withColumn(
            "listed", F.array_position(_rule_versions(rules), F.col("rule")).cast("int")
        )
        .filter("listed > 0")
        .groupBy("blob")
        .agg(F.transform(sorted_findings, to_span).cast(SPANS_SCHEMA).alias("secrets"))
    )
