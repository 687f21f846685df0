"""Row-level predicates for price bars.

They are SQL strings so that cleaning, ingestion and the quality rules share the same definitions.
Unless noted, each evaluates to true or false, never null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.tables import PRICE_COLUMNS

# How far the open and close may lie outside the day's range, to allow for provider rounding.
PRICE_TOLERANCE = 0.001

# Evaluates to null when the result depends on a null price.
WITHIN_RANGE = " AND ".join(
    f"low <= {price} + {PRICE_TOLERANCE}D AND {price} <= high + {PRICE_TOLERANCE}D"
    for price in ("open", "close")
)
OUT_OF_RANGE = f"({WITHIN_RANGE}) IS NOT TRUE"

# On days without trades, the provider sends a placeholder bar with only a close price.
IS_PLACEHOLDER = "(open = 0 AND high = 0 AND low = 0 AND close > 0 AND coalesce(volume, 0) = 0) IS TRUE"


def any_of(template: str, *columns: str) -> str:
    """Build a predicate that ORs ``template`` over the columns, substituting each for ``{}``."""
    return (
        f"({' OR '.join(template.replace('{}', column) for column in columns)}) IS TRUE"
    )


def any_null(*columns: str) -> str:
    """Build a predicate that is true if any column is null."""
    return any_of("{} IS NULL", *columns)


def any_negative(*columns: str) -> str:
    """Build a predicate that is true if any column is negative. Nulls are ignored."""
    return any_of("{} < 0", *columns)


def any_not_finite(*columns: str) -> str:
    """Build a predicate that is true if any column is infinite or NaN. Nulls are ignored.

    NaN matches because Spark orders it above infinity.
    """
    return any_of("abs({}) >= double('inf')", *columns)


def all_positive_finite(*columns: str) -> str:
    """Build a predicate that is true if all columns are positive and finite (safe for ratios)."""
    predicates = (f"{column} > 0 AND {column} < double('inf')" for column in columns)
    return f"({' AND '.join(predicates)}) IS TRUE"


def nan_prices_to_null(bars: DataFrame) -> DataFrame:
    """Replace NaN prices with null.

    Providers encode a missing price as NaN, which Spark would treat as the largest number.
    """
    return bars.withColumns(
        {price: F.expr(f"nanvl({price}, NULL)") for price in PRICE_COLUMNS}
    )
