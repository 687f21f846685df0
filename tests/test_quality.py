"""Tests for the data quality rules, using valid and invalid tables."""

import pytest
from pyspark.sql import functions as F

from quoteloom import tables
from quoteloom.errors import QualityError, SchemaError
from quoteloom.operators.features import asset_features
from quoteloom.operators.ranking import rank_history
from quoteloom.quality import suites
from quoteloom.quality.audits import audit_bronze, session_coverage
from tests.builders import (
    make_timestamp,
    make_bar,
    bronze,
    catalog,
    make_clean_prices,
    make_df,
    session,
    values,
)


def violations(suite, rows):
    report_df = suite.report(make_df(suite.table, rows))
    return dict(values(report_df.filter("violations > 0"), "rule", "violations"))


@pytest.mark.parametrize("price", ["open", "high", "low", "close"])
def test_null_price_also_violates_price_range(price):
    actual = violations(suites.BRONZE_PRICES, [make_bar("A", 0, **{price: None})])
    assert actual == {f"null_{price}": 1, "price_range": 1}


def test_price_range_allows_deviations_within_tolerance():
    rows = [
        make_bar("A", 0, close=10.1004),
        make_bar("A", 1, open=10.1005),
        make_bar("A", 2, low=9.9004),
    ]
    assert violations(suites.BRONZE_PRICES, rows) == {}


def test_empty_bronze_table_raises_quality_error():
    with pytest.raises(QualityError, match="empty_table"):
        suites.BRONZE_PRICES.enforce(bronze([]))


def test_schema_is_validated_before_rules():
    with pytest.raises(SchemaError, match="lacks columns: ticker"):
        suites.BRONZE_PRICES.report(bronze([]).drop("ticker"))
    with pytest.raises(SchemaError, match="date is string"):
        suites.BRONZE_PRICES.enforce(bronze([]).withColumn("date", F.lit("soon")))


def test_enforce_reports_first_violated_rule_with_five_samples():
    rows = [make_bar("A", day, volume=None, low=99.0) for day in reversed(range(8))]
    with pytest.raises(QualityError) as exc_info:
        suites.BRONZE_PRICES.enforce(bronze(rows))
    assert (exc_info.value.rule, exc_info.value.violations) == ("null_volume", 8)
    sample_dates = [sample["date"] for sample in exc_info.value.samples]
    assert sample_dates == [make_timestamp(session(day)) for day in range(5)]


def test_bronze_audit_validates_each_asset():
    rows = [
        make_bar("FINE", 0, 0.0),
        make_bar("FINE", 1),
        make_bar("TWICE", 0),
        make_bar("TWICE", 0),
    ]
    rows += [
        make_bar("ZERO", 1),
        make_bar("ZERO", 1, 0.0, ticker="OLD.X"),
        make_bar("UNDATED", 0, date=None),
    ]
    audit_df = audit_bronze(make_df(tables.BRONZE_PRICES, rows))
    assert sorted(
        values(audit_df, "asset", "null_rows", "repeated_rows", "last_close", "passed")
    ) == [
        ("FINE", 0, 0, 10.0, True),
        ("TWICE", 0, 1, 10.0, False),
        ("UNDATED", 1, 0, None, False),
        ("ZERO", 0, 0, 0.0, False),
    ]


def test_session_coverage_counts_only_observed_trading_days():
    rows = [make_bar("FULL", day) for day in (0, 1, 2, 5, 6, 7, 8, 9)]
    rows += [make_bar("PATCHY", day) for day in (0, 5, 7)]
    coverage_df = session_coverage(
        make_clean_prices(rows), catalog("FULL", "PATCHY", "NEVER")
    )
    assert sorted(values(coverage_df.drop("first_date", "last_date"))) == [
        ("FULL", 8, 0, 0, 0, "current"),
        ("NEVER", 0, None, None, None, "never_loaded"),
        ("PATCHY", 3, 3, 2, 2, "stale"),
    ]
