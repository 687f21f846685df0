"""Data quality suites for the five main tables, and the strict Bronze-to-Silver quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom import tables
from quoteloom.functions.bars import (
    OUT_OF_RANGE,
    any_negative,
    any_not_finite,
    any_null,
    any_of,
    nan_prices_to_null,
)
from quoteloom.operators.cleaning import (
    DAY_KEY,
    find_conflicting_days,
    deduplicate_bars,
    cast_bars,
)
from quoteloom.operators.joins import join_lookup
from quoteloom.quality.rules import (
    Domain,
    GroupRule,
    NotEmpty,
    RowRule,
    Suite,
    unique_key,
)
from quoteloom.sources.scratch import materialize
from quoteloom.tables import BAR_VALUE_COLUMNS, DATE, DOUBLE, PRICE_COLUMNS, Table

# Number of consecutive ranks within a date that are compared in a single task.
RANKS_PER_BLOCK = 50_000


def _double_columns(table: Table) -> list[str]:
    return [name for name, dtype in table.types.items() if dtype == DOUBLE]


def _dates_with_invalid_ranks(ranking: DataFrame) -> DataFrame:
    """Find dates whose ranks are not exactly 1 to N, using counts and bounds to avoid a sort."""
    is_contiguous = """
        count(DISTINCT rank_position) = count(*)
        AND min(rank_position) = 1 AND max(rank_position) = count(*)
    """
    return (
        ranking.groupBy("reference_date")
        .agg(F.expr(is_contiguous).alias("is_whole"))
        .filter("is_whole IS NOT TRUE")
        .selectExpr("reference_date", "1L AS violations")
    )


def _dates_with_rising_scores(ranking: DataFrame) -> DataFrame:
    """Find dates with out-of-order scores, checking within rank blocks and then across blocks."""

    def merge_score_ranges(
        ranges: DataFrame, group_cols: list[str], order_col: str
    ) -> DataFrame:
        prev_min_score = F.lag("lowest").over(
            Window.partitionBy(*group_cols).orderBy(order_col)
        )
        return (
            ranges.withColumn(
                "rises", F.col("rises") | (F.col("highest") > prev_min_score)
            )
            .groupBy(*group_cols)
            .agg(
                F.min("lowest").alias("lowest"),
                F.max("highest").alias("highest"),
                F.bool_or("rises").alias("rises"),
            )
        )

    by_rank = (
        ranking.filter("eligibility_status = 'eligible' AND score IS NOT NULL")
        .groupBy("reference_date", "rank_position")
        .agg(F.min("score").alias("lowest"), F.max("score").alias("highest"))
        .selectExpr(
            "*", f"rank_position div {RANKS_PER_BLOCK} AS block", "false AS rises"
        )
    )
    by_block = merge_score_ranges(by_rank, ["reference_date", "block"], "rank_position")
    by_date = merge_score_ranges(by_block, ["reference_date"], "block")
    return by_date.filter("rises").selectExpr("reference_date", "1L AS violations")


BRONZE_PRICES = Suite(
    tables.BRONZE_PRICES,
    (
        NotEmpty("empty_table"),
        *(
            RowRule(f"null_{name}", any_null(name))
            for name in tables.BRONZE_PRICES.columns
        ),
        unique_key(tables.BRONZE_PRICES.key),
        RowRule("negative_price", any_negative(*PRICE_COLUMNS)),
        RowRule("negative_volume", any_negative("volume")),
        RowRule("price_range", OUT_OF_RANGE),
    ),
    prepare=nan_prices_to_null,
)

PRICES_CLEAN = Suite(
    tables.PRICES_CLEAN,
    (
        unique_key(tables.PRICES_CLEAN.key),
        RowRule("null_required", any_null(*tables.PRICES_CLEAN.columns)),
        RowRule("negative_value", any_negative(*BAR_VALUE_COLUMNS)),
        RowRule("price_range", OUT_OF_RANGE),
    ),
    prepare=nan_prices_to_null,
)

ASSET_DAILY_STATUS = Suite(
    tables.ASSET_DAILY_STATUS,
    (
        unique_key(tables.ASSET_DAILY_STATUS.key),
        RowRule("null_date", any_null("date")),
        RowRule("history_not_positive", "history_length_days <= 0"),
        Domain("status_domain", "eligibility_status", tables.ELIGIBILITY_STATUSES),
    ),
)

ASSET_FEATURES = Suite(
    tables.ASSET_FEATURES,
    (
        unique_key(tables.ASSET_FEATURES.key),
        RowRule(
            "null_required",
            any_null(
                "reference_date", "asset", "ticker", "asset_type", "close", "adj_close"
            ),
        ),
        RowRule("price_not_positive", any_of("{} <= 0", "close", "adj_close")),
        RowRule("negative_data_points", "data_points_252d < 0"),
        Domain("status_domain", "feature_status", tables.FEATURE_STATUSES),
        Domain("momentum_domain", "momentum_bucket", tables.MOMENTUM_BUCKETS),
        Domain("risk_domain", "risk_bucket", tables.RISK_BUCKETS),
        RowRule("negative_volatility", "volatility_30d < 0"),
        RowRule("drawdown_range", "drawdown_252d NOT BETWEEN -1 AND 0"),
        RowRule("not_finite", any_not_finite(*_double_columns(tables.ASSET_FEATURES))),
    ),
)

RANKING_SNAPSHOT = Suite(
    tables.RANKING_SNAPSHOT,
    (
        unique_key(tables.RANKING_SNAPSHOT.key),
        RowRule(
            "null_required",
            any_null(
                *(
                    name
                    for name in tables.RANKING_SNAPSHOT.columns
                    if "_delta_" not in name
                )
            ),
        ),
        RowRule("rank_not_positive", "rank_position <= 0"),
        Domain("status_domain", "eligibility_status", tables.ELIGIBILITY_STATUSES),
        Domain("bucket_domain", "ranking_bucket", tables.RANKING_BUCKETS),
        RowRule(
            "not_finite", any_not_finite(*_double_columns(tables.RANKING_SNAPSHOT))
        ),
        GroupRule("ranks_not_contiguous", _dates_with_invalid_ranks),
        GroupRule("score_order", _dates_with_rising_scores),
    ),
)

SUITES = {
    suite.table.name: suite
    for suite in (
        BRONZE_PRICES,
        PRICES_CLEAN,
        ASSET_DAILY_STATUS,
        ASSET_FEATURES,
        RANKING_SNAPSHOT,
    )
}


def prepare_gate_bars(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the ``STRICT_GATE`` input: deduplicated bars left-joined to their ``asset_type``.

    Placeholder and blank bars may be dropped. All others are flagged ``is_candidate`` for Silver.
    """
    is_blank = """
        coalesce(open, 0) = 0 AND coalesce(high, 0) = 0 AND coalesce(low, 0) = 0
        AND coalesce(close, 1) > 0 AND coalesce(volume, 0) = 0
    """
    bars = deduplicate_bars(cast_bars(bronze)).withColumn(
        "is_candidate", ~F.expr(is_blank)
    )
    asset_types = catalog.select("asset", "asset_type")
    return materialize(
        join_lookup(bars, asset_types, ["asset"], "left", lookup_rows=catalog.count())
    )


def _find_conflicts(bars: DataFrame) -> DataFrame:
    return find_conflicting_days(bars).selectExpr("*", "1L AS violations")


def _candidate_rule(name: str, violation_condition: str) -> RowRule:
    return RowRule(name, f"is_candidate AND {violation_condition}")


# Rules that Bronze must pass to be promoted to Silver without quarantining any rows.
STRICT_GATE = Suite(
    Table(
        tables.BRONZE_PRICES.name,
        {**tables.BRONZE_PRICES.types, "date": DATE},
        key=DAY_KEY,
    ),
    (
        GroupRule("conflicting_keys", _find_conflicts),
        unique_key(DAY_KEY, among="is_candidate"),
        _candidate_rule("missing_metadata", any_null("ticker", "asset_type")),
        _candidate_rule("null_date", any_null("date")),
        _candidate_rule("null_price", any_null(*PRICE_COLUMNS)),
        _candidate_rule("negative_value", any_negative(*BAR_VALUE_COLUMNS)),
        _candidate_rule("price_range", OUT_OF_RANGE),
    ),
)
