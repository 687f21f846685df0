"""Index of the month partitions that contain each asset's bars, used for partition pruning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quoteloom.functions.times import month_number
from quoteloom.operators.features import HAS_VALID_PRICE
from quoteloom.operators.joins import join_unskewed
from quoteloom.sources.lake import Lake, TableWrite, replace
from quoteloom.sources.scratch import materialize
from quoteloom.tables import (
    ASSET_FEATURES,
    BIGINT,
    DATE,
    INT,
    PRICES_CLEAN,
    STRING,
    Table,
)

_INDEX_ENTRY = Table(
    "month", {"month": INT, "bars": BIGINT, "priced_bars": BIGINT, "last_date": DATE}
)


@dataclass(frozen=True)
class MonthIndex:
    """An index with one row per asset in ``table``, committed atomically with that table."""

    table: Table

    @property
    def stored(self) -> Table:
        column_types = {"asset": STRING, "months": ArrayType(_INDEX_ENTRY.schema)}
        return Table(f"{self.table.name}_months", column_types, key=("asset",))

    def entries(self, lake: Lake) -> DataFrame:
        """Return ``bars``, ``priced_bars`` and ``last_date`` for each ``asset`` and ``month``.

        If the index is missing or stale, the entries are recomputed from the table.
        """
        if lake.has(self.stored) and lake.changed_in(self.stored) == lake.changed_in(
            self.table
        ):
            return lake.read(self.stored).select("asset", F.inline("months"))
        return self._count(lake.read_or_empty(self.table))

    def months_of(self, lake: Lake, asset: str) -> list[int]:
        """Return the months that contain rows for ``asset``."""
        asset_entries = self.entries(lake).filter(F.col("asset") == asset)
        return asset_entries.agg(F.collect_set("month")).first()[0]

    def after(self, lake: Lake, write: TableWrite) -> TableWrite:
        """Build the index update for a ``write`` that overwrites the table or some of its months."""
        entries = self._count(write.rows)
        if not write.whole:
            entries = entries.union(
                self.entries(lake).filter(~F.col("month").isin(*write.months))
            )
        months = F.sort_array(F.collect_list(F.struct(*_INDEX_ENTRY.columns))).alias(
            "months"
        )
        return replace(self.stored, entries.groupBy("asset").agg(months))

    def _count(self, df: DataFrame) -> DataFrame:
        return df.groupBy(
            "asset", month_number(self.table.dated_by).alias("month")
        ).agg(
            F.count("*").alias("bars"),
            F.count_if(F.expr(HAS_VALID_PRICE)).alias("priced_bars"),
            F.max(self.table.dated_by).alias("last_date"),
        )


# Both tables in a layer have the same keys, so they share one index.
SILVER_MONTHS = MonthIndex(PRICES_CLEAN)
GOLD_MONTHS = MonthIndex(ASSET_FEATURES)


def read_asset_months(lake: Lake, table: Table, wanted: DataFrame) -> DataFrame:
    """Read the rows for each ``asset`` and ``month`` in ``wanted``, scanning only those months."""
    months_by_asset = materialize(
        wanted.groupBy("asset").agg(F.collect_set("month").alias("months"))
    )
    months, asset_count = (
        months_by_asset.select(F.posexplode("months").alias("place", "month"))
        .agg(F.collect_set("month"), F.count_if(F.col("place") == 0))
        .first()
    )
    joined = join_unskewed(
        lake.read_or_empty(table, months),
        months_by_asset,
        ["asset"],
        lookup_rows=asset_count,
    )
    is_requested_month = F.array_contains("months", month_number(table.dated_by))
    return joined.filter(is_requested_month).select(table.columns)
