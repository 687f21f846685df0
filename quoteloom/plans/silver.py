"""Jobs that build the Silver tables from the full Bronze history."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom import tables
from quoteloom.operators import cleaning
from quoteloom.operators.restatements import with_corrections
from quoteloom.operators.status import daily_status, with_status
from quoteloom.plans.drafts import Draft
from quoteloom.plans.month_index import SILVER_MONTHS
from quoteloom.quality import suites
from quoteloom.reports.inventory import monthly_summary
from quoteloom.session import run_concurrently
from quoteloom.sources.inputs import require_non_empty
from quoteloom.sources.lake import Lake, TableWrite, replace
from quoteloom.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# Commit metadata key for the inputs that Silver was last built from, if known.
SILVER_INPUTS = "silver_inputs"


def build_prices(
    lake: Lake, bronze: DataFrame, catalog: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Build and validate the clean prices, writing rejected bars to the quarantine table.

    With ``strict``, rejected bars other than duplicates and placeholders raise an error instead.
    """
    bars = _validate_and_cast(bronze, catalog, strict)
    classified_days = materialize(cleaning.classify_days(bars, catalog))
    prices = cleaning.select_valid_days(classified_days)
    run_concurrently(
        lake.spark,
        lambda: suites.PRICES_CLEAN.enforce(prices),
        lambda: lake.publish(_build_quarantine_write(lake, bars, classified_days)),
    )
    return prices


def build_status(prices: DataFrame) -> DataFrame:
    """Build and validate the daily status table."""
    status = materialize(daily_status(prices))
    suites.ASSET_DAILY_STATUS.enforce(status)
    return status


@scratch_scope()
def refresh_silver(
    lake: Lake,
    bronze: DataFrame,
    catalog: DataFrame,
    *,
    strict: bool = False,
    inputs: Mapping[str, Any] | None = None,
) -> None:
    """Fully refresh both Silver tables, their quarantine and the catalog used to build them.

    All rows are recomputed, but only month partitions whose content changed are rewritten.
    Corrections already applied to this lake are preserved. ``inputs`` identifies the versions of
    ``bronze`` and ``catalog`` so that a later run can detect new data.
    """
    bars = _validate_and_cast(bronze, catalog, strict)
    classified_days = cleaning.classify_days(
        cleaning.repartition_by_asset(bars), catalog
    )
    if lake.months(tables.PRICE_CORRECTIONS):
        classified_days = with_corrections(
            classified_days, lake.read(tables.PRICE_CORRECTIONS), catalog
        )
    # Both tables and the quarantine share one draft. Rejected days get separate window partitions.
    classified_days = with_status(
        cleaning.impute_volume(classified_days), within=["reason"]
    )
    draft = Draft(classified_days, *tables.SILVER_TABLES, among="reason IS NULL")
    (prices_write, status_write), quarantine_write = run_concurrently(
        lake.spark,
        lambda: draft.writes(lake),
        lambda: _build_quarantine_write(
            lake, bars, cleaning.restore_typed_bars(draft.rows, "reason")
        ),
    )
    lake.publish(
        prices_write,
        SILVER_MONTHS.after(lake, prices_write),
        status_write,
        replace(tables.ASSET_CATALOG, catalog),
        quarantine_write,
        notes={SILVER_INPUTS: inputs},
    )


def refresh_if_valid(lake: Lake, bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """Refresh Silver only if Bronze passes the strict quality gate. Always return the gate's report."""
    bars = suites.prepare_gate_bars(bronze, catalog)
    report = materialize(suites.STRICT_GATE.report(bars))
    if first_failure := report.filter("is_first_failure").first():
        error = suites.STRICT_GATE.failure(
            bars, first_failure.rule, first_failure.violations
        )
        log.warning("Silver is left as it is: %s", error)
    else:
        refresh_silver(lake, bronze, catalog)
    return report


def silver_summary(lake: Lake) -> DataFrame:
    """Summarise the Silver tables by month, with counts of imputed or ineligible rows."""
    flag_conditions = {
        tables.PRICES_CLEAN: "is_volume_missing",
        tables.ASSET_DAILY_STATUS: "NOT is_feature_eligible",
    }
    prices, status = (
        monthly_summary(
            lake.read(table), table, F.expr(f"count_if({condition}) AS flagged_rows")
        )
        for table, condition in flag_conditions.items()
    )
    return prices.union(status)


def _build_quarantine_write(
    lake: Lake, bars: DataFrame, classified_days: DataFrame
) -> TableWrite:
    (write,) = Draft(
        cleaning.get_quarantined_bars(bars, classified_days), tables.SILVER_QUARANTINE
    ).writes(lake)
    return write


def _validate_and_cast(
    bronze: DataFrame, catalog: DataFrame, strict: bool
) -> DataFrame:
    require_non_empty(bronze, tables.BRONZE_PRICES)
    require_non_empty(catalog, tables.ASSET_CATALOG)
    if strict:
        suites.STRICT_GATE.enforce(suites.prepare_gate_bars(bronze, catalog))
    return cleaning.cast_bars(bronze)
