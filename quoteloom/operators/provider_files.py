"""Parse and validate downloaded CSV price files, whose layout varies from file to file.

The first line holds the column names. If its first field is ``Price``, the header spans three lines
and that column holds the dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.bars import any_of
from quoteloom.functions.choices import first_match
from quoteloom.functions.text import parse_double, parse_whole
from quoteloom.functions.times import parse_utc_time
from quoteloom.operators.ingestion import (
    DELIVERY_CHECKS,
    FILE_RESPONSE_KEY,
    outcome_count_exprs,
    count_violations_by_timestamp,
)
from quoteloom.operators.joins import join_lookup
from quoteloom.tables import FILE_BARS, PRICE_COLUMNS

# Maps each Bronze column to the provider's header name.
COLUMN_HEADERS = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}
TWO_LEVEL_HEADER = "Price"


def parse_files(
    files: DataFrame, catalog: DataFrame, catalog_rows: int | None = None
) -> DataFrame:
    """Return each file's asset, data ``lines``, column positions and ``refusal`` reason, if any."""
    assets = catalog.select("ticker", "asset")
    text_lines = F.array_remove(F.split(F.coalesce("content", F.lit("")), r"\r?\n"), "")
    is_two_level = F.get("header", 0) == TWO_LEVEL_HEADER
    positions = {
        column: F.nullif(F.array_position("header", header_name), F.lit(0)).cast("int")
        for column, header_name in COLUMN_HEADERS.items()
    }
    positions["date"] = F.when(is_two_level, 1).otherwise(positions["date"])
    positions["adj_close"] = F.coalesce(positions["adj_close"], positions["close"])
    first_data_line = F.when(is_two_level, 4).otherwise(2)
    refusal_reason = first_match(
        {
            "unknown_ticker": "asset IS NULL",
            "empty": "size(lines) = 0",
            "missing_columns": any_of("{}_at IS NULL", *COLUMN_HEADERS),
        }
    )
    return (
        join_lookup(files, assets, ["ticker"], "left", lookup_rows=catalog_rows)
        .withColumn("text_lines", text_lines)
        .withColumn("header", F.split(F.get("text_lines", 0), ","))
        .select(
            "file_id",
            "ticker",
            "fetched_at",
            "asset",
            F.slice("text_lines", first_data_line, F.size("text_lines")).alias("lines"),
            *(position.alias(f"{column}_at") for column, position in positions.items()),
        )
        .withColumn("refusal", refusal_reason)
    )


def get_refused_files(parsed: DataFrame) -> DataFrame:
    """Return the files refused during parsing, with the reason."""
    return parsed.dropna(subset="refusal").selectExpr(
        "file_id", "ticker", "refusal AS reason"
    )


def extract_bars(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one bar per data line of each usable file. Missing or malformed fields are null."""

    def get_field(column: str) -> Column:
        return F.try_element_at("fields", f"{column}_at")

    usable_lines = F.when(F.col("refusal").isNull(), F.col("lines"))
    return (
        parsed.select("*", F.posexplode(usable_lines).alias("index", "line"))
        .withColumn("fields", F.split("line", ","))
        .withColumns(
            {
                "row_no": F.col("index") + 1,
                "date": parse_utc_time(get_field("date")),
                **{column: parse_double(get_field(column)) for column in PRICE_COLUMNS},
                "volume": parse_whole(get_field("volume")),
            }
        )
        .select(*FILE_BARS.columns, *extra_columns)
    )


def summarise_file_outcomes(parsed: DataFrame, row_outcomes: DataFrame) -> DataFrame:
    """Return each file's outcome (refused, rejected, nothing_new or written), reason and counts."""
    counts = outcome_count_exprs()
    file_outcomes = row_outcomes.groupBy("file_id", "outcome", "failed_rule").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return parsed.join(file_outcomes, "file_id", "left").select(
        *FILE_RESPONSE_KEY,
        F.coalesce("outcome", F.lit("refused")).alias("outcome"),
        F.coalesce("refusal", "failed_rule").alias("reason"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
    )


def validate_files(parsed: DataFrame) -> DataFrame:
    """Return each file's first failed Bronze check, or ``ok``, and the count of rows failing it."""
    violations = (
        count_violations_by_timestamp(extract_bars(parsed), ["file_id"])
        .groupBy("file_id")
        .agg(*(F.sum(check).alias(check) for check in DELIVERY_CHECKS))
    )
    first_failed_check = first_match(
        {check: f"{check} > 0" for check in DELIVERY_CHECKS}, "ok"
    )
    bad_row_count = F.coalesce(
        *(F.nullif(check, F.lit(0)) for check in DELIVERY_CHECKS), F.lit(0)
    )
    return (
        parsed.selectExpr(
            "file_id", "ticker", "bigint(size(lines)) AS data_rows", "refusal"
        )
        .join(violations, "file_id", "left")
        .select(
            "file_id",
            "ticker",
            "data_rows",
            F.coalesce("refusal", first_failed_check).alias("verdict"),
            bad_row_count.alias("bad_rows"),
        )
    )
