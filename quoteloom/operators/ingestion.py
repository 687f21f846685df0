"""Validation and watermark logic for loading provider bars into Bronze incrementally.

A *response* is the data for one ticker in one part of a collection run, or one downloaded file. An
asset's *watermark* (``mark``) is its latest stored timestamp. Rows at or before the watermark are
ignored; the remaining rows of a response are appended if all are valid, and all rejected otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.bars import (
    OUT_OF_RANGE,
    any_negative,
    any_null,
    nan_prices_to_null,
)
from quoteloom.functions.choices import first_match
from quoteloom.functions.times import to_utc_ntz
from quoteloom.operators.joins import join_lookup, split_by_date_range
from quoteloom.tables import BAR_VALUE_COLUMNS, PRICE_COLUMNS

# Start date of the initial load for an asset with no stored bars.
HISTORY_START = dt.date(2015, 1, 1)

# Failure conditions of the row-level Bronze checks, in reporting order.
BAR_CHECKS = {
    "bad_date": "date IS NULL",
    "null_value": any_null(*BAR_VALUE_COLUMNS),
    "negative_price": any_negative(*PRICE_COLUMNS),
    "negative_volume": any_negative("volume"),
    "price_range": OUT_OF_RANGE,
}
# Delivery-level checks, in reporting order: the row-level checks plus timestamp uniqueness.
DELIVERY_CHECKS = (
    "bad_date",
    "null_value",
    "duplicate_date",
    "negative_price",
    "negative_volume",
    "price_range",
)

# Response keys for a run, a part and a file. A ticker's responses are applied in key order.
RESPONSE_KEY = ("run_date", "ticker")
PART_RESPONSE_KEY = ("turn", "ticker")
FILE_RESPONSE_KEY = ("fetched_at", "file_id", "ticker")


def normalise_bars(provider_bars: DataFrame) -> DataFrame:
    """Convert dates to naive UTC and NaN to null, and use ``close`` if no ``adj_close`` was sent."""
    adj_close = F.expr("if(has_adj_close, adj_close, close)")
    bars = provider_bars.withColumns(
        {"date": to_utc_ntz(F.col("date")), "adj_close": adj_close}
    )
    return nan_prices_to_null(bars).drop("has_adj_close")


def compute_watermarks(bronze: DataFrame) -> DataFrame:
    """Return the watermark (``mark``) of each asset code, using the codes exactly as stored."""
    return bronze.groupBy("asset").agg(F.max("date").alias("mark"))


def next_load_range(catalog: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the start date of the next load for each catalog asset."""
    return catalog.join(marks, "asset", "left").select(
        "asset",
        "ticker",
        F.col("mark").alias("last_stored_date"),
        F.coalesce(
            F.date_add(F.col("mark").cast("date"), 1), F.lit(HISTORY_START)
        ).alias("start_date"),
        F.col("mark").isNull().alias("is_initial_load"),
    )


def count_violations_by_timestamp(
    bars: DataFrame, delivery: Sequence[str]
) -> DataFrame:
    """Count the ``rows`` and the violations of each check, per delivery and timestamp."""
    return (
        bars.groupBy(*delivery, "date")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.expr(f"count_if({condition})").alias(check)
                for check, condition in BAR_CHECKS.items()
            ),
        )
        .withColumn("duplicate_date", F.expr("if(rows > 1, rows, 0)"))
    )


def validate_responses(
    bars: DataFrame,
    catalog: DataFrame,
    marks: DataFrame,
    response: Sequence[str] = RESPONSE_KEY,
) -> DataFrame:
    """Return ``mark_before``, ``outcome`` and ``failed_rule`` per response of a catalog ticker.

    Each result depends on the watermark left by earlier runs. To validate any number of runs in one
    pass, a response is reduced to its latest timestamp and the latest one failing each check. These
    determine its outcome for any watermark, so the watermarks are a fold over an asset's runs.
    """
    # A null date sorts before every watermark, so it only counts for an asset without one.
    event_time = "coalesce(date, TIMESTAMP_NTZ '0001-01-01 00:00:00')"
    summaries = (
        count_violations_by_timestamp(bars, response)
        .groupBy(*response)
        .agg(
            F.max("date").alias("newest"),
            *(
                F.expr(f"max({event_time}) FILTER (WHERE {check} > 0)").alias(check)
                for check in DELIVERY_CHECKS
            ),
        )
        .withColumn("newest_fault", F.greatest(*DELIVERY_CHECKS))
    )
    summary = F.struct(*response, "newest", "newest_fault", *DELIVERY_CHECKS)
    with_watermarks = (
        summaries.groupBy("ticker")
        .agg(F.sort_array(F.collect_list(summary)).alias("runs"))
        .join(catalog.select("asset", "ticker"), "ticker")
        .join(marks, "asset", "left")
        .withColumn(
            "marks", F.aggregate("runs", F.array("mark"), _append_next_watermark)
        )
        .select("asset", F.inline(F.arrays_zip("runs", "marks")))
        .filter("runs IS NOT NULL")
        .select("asset", "runs.*", F.col("marks").alias("mark_before"))
    )
    failed_rule = first_match(
        {
            check: f"coalesce({check} > mark_before, {check} IS NOT NULL)"
            for check in DELIVERY_CHECKS
        }
    )
    outcome = first_match(
        {
            "rejected": "failed_rule IS NOT NULL",
            "written": "mark_before IS NULL OR newest > mark_before",
        },
        "nothing_new",
    )
    return with_watermarks.withColumn("failed_rule", failed_rule).select(
        *response,
        "asset",
        "mark_before",
        "newest",
        "failed_rule",
        outcome.alias("outcome"),
    )


def with_load_outcomes(
    bars: DataFrame,
    validation_results: DataFrame,
    on: Sequence[str],
    result_count: int | None = None,
) -> DataFrame:
    """Add each bar's load outcome (``fate``): ignored, rejected, written, or null if not validated."""
    validation_results = validation_results.select(
        *on, "asset", "mark_before", "failed_rule", "outcome"
    )
    row_outcome = F.expr(
        "if(mark_before IS NULL OR date > mark_before, outcome, 'ignored')"
    )
    joined = join_lookup(bars, validation_results, on, "left", lookup_rows=result_count)
    return joined.withColumn("fate", row_outcome)


def with_failure_reasons(
    outcomes: DataFrame, ignored_keys: DataFrame, stored: DataFrame, max_keys: int
) -> DataFrame:
    """Set ``failed_rule`` on every row that is not stored anywhere after the load.

    Rows of unknown tickers are rejected. An ignored row gets ``behind_mark`` if ``stored`` lacks
    its asset and timestamp. ``ignored_keys`` holds the keys of all ignored rows, and ``max_keys``
    is an upper bound on its size.
    """
    join_key = ["asset", "date"]
    in_range, _ = split_by_date_range(
        stored.select(join_key), ignored_keys, join_key, max_keys
    )
    existing_keys = join_lookup(
        in_range, ignored_keys, join_key, "left_semi", lookup_rows=max_keys
    ).distinct()
    missing_keys = ignored_keys.join(existing_keys, join_key, "left_anti").withColumn(
        "is_unstored", F.lit(True)
    )
    reasons = {
        "unknown_ticker": "asset IS NULL",
        "behind_mark": "is_unstored AND fate = 'ignored'",
    }
    reason = F.coalesce(
        first_match(reasons), F.expr("if(fate = 'rejected', failed_rule, NULL)")
    )
    return (
        join_lookup(outcomes, missing_keys, join_key, "left")
        .withColumn("failed_rule", reason)
        .fillna({"outcome": "unknown_ticker", "fate": "rejected"})
        .drop("is_unstored")
    )


def response_audit(outcomes: DataFrame) -> DataFrame:
    """Aggregate row outcomes into one audit row per response, including unknown tickers."""
    latest_written = "max(date) FILTER (WHERE fate = 'written')"
    return outcomes.groupBy(
        *PART_RESPONSE_KEY, "run_date", "is_late", "asset", "outcome"
    ).agg(
        *(count.alias(name) for name, count in outcome_count_exprs().items()),
        F.expr(f"greatest(max(mark_before), {latest_written}) AS mark_after"),
        F.expr("count_if(failed_rule = 'behind_mark') AS unstored_rows"),
    )


def outcome_count_exprs() -> dict[str, Column]:
    """Return aggregate expressions that count the fetched rows, in total and per load outcome."""
    outcomes = ("ignored", "rejected", "written")
    outcome_counts = {
        f"{outcome}_rows": F.count_if(F.col("fate") == outcome) for outcome in outcomes
    }
    return {"fetched_rows": F.count("*"), **outcome_counts}


def advance_watermarks(marks: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the watermarks that apply once the accepted responses are written."""
    written = validation_results.filter("outcome = 'written'").select(
        "asset", F.col("newest").alias("mark")
    )
    return marks.unionByName(written).groupBy("asset").agg(F.max("mark").alias("mark"))


def load_audit(
    outcomes: DataFrame,
    catalog: DataFrame,
    marks: DataFrame,
    run_dates: Mapping[int, dt.date | None],
) -> DataFrame:
    """Build an audit row for every run and catalog asset, including those that received no data.

    ``run_dates`` maps each load sequence number (``turn``) to its run date. An entry without a run
    date only advances the watermarks.
    """
    counts = outcome_count_exprs()
    load_sequence = F.arrays_zip(
        F.lit(list(run_dates)).cast("array<int>").alias("turn"),
        F.lit(list(run_dates.values())).cast("array<date>").alias("run_date"),
    )
    responses = outcomes.groupBy("asset", "turn", "outcome").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.expr("max(date) FILTER (WHERE fate = 'written')").alias("newest"),
    )
    expected = (
        catalog.select("asset")
        .join(marks, "asset", "left")
        .select("*", F.inline(load_sequence))
    )
    running_window = Window.partitionBy("asset").orderBy("turn")
    audit = expected.join(responses, ["asset", "turn"], "left").select(
        "run_date",
        "asset",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
        F.coalesce("outcome", F.lit("no_data")).alias("outcome"),
        F.greatest("mark", F.max("newest").over(running_window)).alias("mark_after"),
    )
    return audit.dropna(subset="run_date")


def _append_next_watermark(marks: Column, response: Column) -> Column:
    watermark = F.element_at(marks, -1)
    latest_violation = response["newest_fault"]
    is_rejected = F.coalesce(latest_violation > watermark, latest_violation.isNotNull())
    next_watermark = F.when(is_rejected, watermark).otherwise(
        F.greatest(watermark, response["newest"])
    )
    return F.concat(marks, F.array(next_watermark))
