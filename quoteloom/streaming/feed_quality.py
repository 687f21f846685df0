"""Streaming row counts and data quality metrics (late and invalid bars) per provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.bars import WITHIN_RANGE, any_negative, any_null
from quoteloom.operators.ingestion import RESPONSE_KEY, normalise_bars
from quoteloom.operators.sessions import months_of
from quoteloom.sources.lake import Lake, replace_months
from quoteloom.sources.scratch import materialize
from quoteloom.streaming.landing import read_landing, start_stream
from quoteloom.tables import (
    BAR_VALUE_COLUMNS,
    BIGINT,
    DATE,
    PROVIDER_BARS,
    STRING,
    Table,
)

# A bar is late if it is dated more than this many days before the run that fetched it.
LATE_AFTER_DAYS = 5

_QUALITY_CHECKS = {
    "late_rows": f"datediff(run_date, date(date)) > {LATE_AFTER_DAYS}",
    "null_rows": any_null("date", *BAR_VALUE_COLUMNS),
    "negative_rows": any_negative(*BAR_VALUE_COLUMNS),
    "out_of_range_rows": f"NOT ({WITHIN_RANGE})",
}
_COUNT_COLUMNS = ("total_rows", *_QUALITY_CHECKS)

# Key of the lake note that stores the ID of the last micro-batch included in the counts.
_LAST_BATCH_KEY = "feed_quality_batch"

RESPONSE_QUALITY = Table(
    "response_quality",
    {"run_date": DATE, "ticker": STRING, **dict.fromkeys(_COUNT_COLUMNS, BIGINT)},
    key=RESPONSE_KEY,
    dated_by="run_date",
)
FEED_QUALITY = Table(
    "feed_quality",
    {
        "run_date": DATE,
        "source": STRING,
        **dict.fromkeys(["total_rows", "tickers", *_QUALITY_CHECKS], BIGINT),
    },
    key=("run_date", "source"),
    dated_by="run_date",
)


def compute_response_quality(provider_bars: DataFrame) -> DataFrame:
    """Count total rows and quality check failures per run and ticker."""
    failure_counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _QUALITY_CHECKS.items()
    )
    by_response = normalise_bars(provider_bars).groupBy(*RESPONSE_KEY)
    return by_response.agg(F.count("*").alias("total_rows"), *failure_counts)


def feed_quality(response_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate the counts per run and source. Tickers not in the catalog get a null source."""
    return (
        response_counts.join(catalog.select("ticker", "source"), "ticker", "left")
        .groupBy("run_date", "source")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.count("*").alias("tickers"),
            *(F.sum(name).alias(name) for name in _QUALITY_CHECKS),
        )
    )


def start_feed_quality_stream(
    lake: Lake, landing_dir: str, catalog: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates both quality tables as provider bars arrive, in any order.

    Lateness is unbounded, so a state store could never evict a response. Instead, each micro-batch
    is merged into the stored totals of the affected month partitions, which also keeps the ticker
    count exact. The batch ID is published with the totals, so replays are idempotent.
    """

    def process_batch(bars: DataFrame, batch_id: int) -> None:
        if batch_id == lake.note(_LAST_BATCH_KEY):
            return
        batch_counts = materialize(compute_response_quality(bars))
        months = months_of(batch_counts, "run_date")
        combined = lake.read_or_empty(RESPONSE_QUALITY, months).unionByName(
            batch_counts
        )
        response_counts = combined.groupBy(*RESPONSE_KEY).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        lake.publish(
            replace_months(RESPONSE_QUALITY, response_counts, months),
            replace_months(
                FEED_QUALITY, feed_quality(response_counts, catalog), months
            ),
            notes={_LAST_BATCH_KEY: batch_id},
        )

    bars = read_landing(lake.spark, landing_dir, PROVIDER_BARS)
    return start_stream(bars, lake, "feed_quality", process_batch, interval)
