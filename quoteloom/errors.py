"""Exceptions raised by jobs. The CLI reports each as an error message with exit status 1."""

from __future__ import annotations

from collections.abc import Sequence


class QuoteloomError(Exception):
    """Base class for all expected failures."""


class MissingInputError(QuoteloomError):
    """A required input is missing or empty."""


class SchemaError(QuoteloomError):
    """A declared column is missing from a table or has an incompatible type."""


class CatalogError(QuoteloomError):
    """The watch-list file contains an invalid line."""


class RejectedResponseError(QuoteloomError):
    """A provider response violated a Bronze rule during strict ingestion."""


class SqlError(QuoteloomError):
    """User-supplied SQL cannot be parsed or resolved."""


class ConcurrentWriteError(QuoteloomError):
    """Another job changed a table between this job's read and its write."""


class StaleLayerError(QuoteloomError):
    """A layer's inputs have changed since it was built."""


class ConvergenceError(QuoteloomError):
    """An iterative model did not converge."""


class UpstreamNotReadyError(QuoteloomError):
    """Required upstream tables have not been published yet."""

    def __init__(self, tables: Sequence[str]):
        self.tables = tuple(tables)
        super().__init__(f"not ready, missing or empty: {', '.join(self.tables)}")


class QualityError(QuoteloomError):
    """A table violates a data quality rule. ``samples`` holds a few of the failing records."""

    def __init__(
        self, table: str, rule: str, violations: int, samples: Sequence[dict] = ()
    ):
        self.table = table
        self.rule = rule
        self.violations = violations
        self.samples = list(samples)
        summary = f"{table} breaks rule {rule} ({violations} violations)"
        super().__init__("\n  ".join([summary, *map(str, self.samples)]))
