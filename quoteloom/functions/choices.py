"""CASE WHEN expressions that map ordered conditions to codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(conditions: Mapping[str, str], otherwise: str | None = None) -> Column:
    """Return the first code whose SQL condition is true. A null condition does not match."""
    branches = " ".join(
        f"WHEN {condition} THEN '{code}'" for code, condition in conditions.items()
    )
    fallback = "NULL" if otherwise is None else f"'{otherwise}'"
    return F.expr(f"CASE {branches} ELSE {fallback} END")
