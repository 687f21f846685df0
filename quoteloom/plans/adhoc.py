"""Run ad hoc SQL queries against the stored tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quoteloom import tables
from quoteloom.errors import MissingInputError, SqlError
from quoteloom.sources.inputs import require_non_empty
from quoteloom.sources.lake import Lake, read_location

_LAKE_VIEWS = (
    tables.ASSET_CATALOG,
    tables.LOAD_AUDIT,
    tables.RESPONSE_AUDIT,
    tables.LANDED_FILES,
    tables.BRONZE_QUARANTINE,
    tables.PRICE_CORRECTIONS,
    tables.PRICES_CLEAN,
    tables.ASSET_DAILY_STATUS,
    tables.SILVER_QUARANTINE,
    tables.ASSET_FEATURES,
    tables.RANKING_SNAPSHOT,
    tables.GOLD_QUARANTINE,
)


def run_sql_file(spark: SparkSession, sql_file: str | Path, store: str) -> DataFrame:
    """Run a Spark SQL query from a local file; see ``run_sql``."""
    path = Path(sql_file)
    if not path.is_file():
        raise MissingInputError(f"no SQL file at {path}")
    statement = path.read_text(encoding="utf-8-sig").strip()
    if not statement:
        raise MissingInputError(f"the SQL file {path} is blank")
    return run_sql(spark, statement, store)


def run_sql(spark: SparkSession, statement: str, store: str) -> DataFrame:
    """Run a query with the Bronze table at ``store`` registered as the ``bronze_prices`` view.

    If ``store`` is a lake, its other tables are also registered as temp views under their names.
    """
    bronze = require_non_empty(
        read_location(spark, store, tables.BRONZE_PRICES), tables.BRONZE_PRICES
    )
    bronze.createOrReplaceTempView(tables.BRONZE_PRICES.name)
    lake = Lake(spark, store)
    for table in filter(lake.has, _LAKE_VIEWS):
        lake.read(table).createOrReplaceTempView(table.name)
    try:
        return spark.sql(statement)
    except AnalysisException as error:
        raise SqlError(error.getMessage()) from error
