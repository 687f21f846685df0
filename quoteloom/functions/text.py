"""Expressions for parsing user-entered text and formatting numbers and codes for display."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "-"

# All Unicode whitespace characters; the highest code point is U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_DECIMAL = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})? *\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def asset_code(text: Column) -> Column:
    """Normalize an asset code for lookup: strip, uppercase, and map null to an empty string."""
    return F.upper(strip(F.coalesce(text, F.lit(""))))


def parse_double(text: Column) -> Column:
    """Parse a decimal string. Other forms a cast would accept, such as NaN or ``1d``, give null."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """Parse a decimal string as a 64-bit integer, rounding half to even."""
    decimal_value = F.when(text.rlike(_DECIMAL), text.try_cast("decimal(38,18)"))
    return F.bround(decimal_value).try_cast("bigint")


def two_decimals(value: Column) -> Column:
    """Format a double to two decimal places, rounding its exact binary value half to even.

    Spark's formatters start from the shortest decimal representation, so they format 2.675, which
    is really 2.67499..., as 2.68. Here the fractional part is scaled by 100, which can only round
    incorrectly when the product ends in exactly .5. The multiplication's rounding error breaks that
    tie, and since 100 = 128 - 32 + 4, the error can be computed exactly.
    """
    fraction = F.abs(value) % 1
    scaled = fraction * 100
    rounding_error = fraction * 128 - scaled - fraction * 32 + fraction * 4
    cents = F.rint(
        scaled + F.when(scaled % 1 == 0.5, F.signum(rounding_error) / 4).otherwise(0)
    )
    integer_part = (F.abs(value) - fraction).try_cast("decimal(35,0)")
    amount = integer_part + cents.try_cast("decimal(3,0)") * Decimal("0.01")
    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    return F.concat(sign, amount.cast("string"))


def number_text(value: Column) -> Column:
    """Format a number to two decimal places, or as a dash if missing."""
    return F.coalesce(two_decimals(value), F.lit(MISSING))


def percent_text(fraction: Column) -> Column:
    """Format a fraction as a percentage with two decimal places, or as a dash if missing."""
    return F.coalesce(
        F.concat(two_decimals(fraction * 100), F.lit("%")), F.lit(MISSING)
    )


def code_as_words(code: Column) -> Column:
    """Format a code as a fallback label: ``deep_drawdown`` becomes ``Deep Drawdown``."""
    return F.coalesce(F.initcap(F.translate(code, "_", " ")), F.lit(MISSING))


def rank_move_text(delta: Column) -> Column:
    """Format a rank delta as a label, such as ``Improved 3``."""
    abs_delta = F.abs(delta).cast("bigint").cast("string")
    return (
        F.when(delta > 0, F.concat(F.lit("Improved "), abs_delta))
        .when(delta < 0, F.concat(F.lit("Worsened "), abs_delta))
        .when(delta == 0, "Stable")
        .otherwise("No history")
    )
