"""Daily market prices on Spark: ingest bars, clean them, derive features and rank every asset."""

__version__ = "0.1.0"
