"""Read Parquet inputs and validate them against their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from quoteloom.errors import MissingInputError, SchemaError
from quoteloom.functions.times import to_utc_ntz
from quoteloom.sources import files
from quoteloom.tables import TIMESTAMP, TIMESTAMP_NTZ, Table


def check_schema(schema: StructType, table: Table, *, exact: bool = False) -> None:
    """Raise ``SchemaError`` unless every declared column is present with a compatible type.

    All numeric types are compatible, and ``TIMESTAMP`` is accepted for a UTC ``TIMESTAMP_NTZ``.
    Extra columns are allowed unless ``exact`` is set.
    """
    missing = [name for name in table.columns if name not in schema.names]
    if missing:
        raise SchemaError(f"{table.name} lacks columns: {', '.join(missing)}")
    extra = [name for name in schema.names if name not in table.types]
    if exact and extra:
        raise SchemaError(f"{table.name} has unexpected columns: {', '.join(extra)}")
    for name, expected in table.types.items():
        actual = schema[name].dataType
        if not _is_compatible_type(actual, expected):
            raise SchemaError(
                f"{table.name}.{name} is {actual.simpleString()}, not {expected.simpleString()}"
            )


def read_parquet(
    spark: SparkSession, path: str, table: Table, *, exact: bool = False
) -> DataFrame:
    """Read a Parquet file, or all files under a folder, and conform it to the declared schema.

    The file schema is validated first, because Spark would fill a missing column with nulls.
    """
    recursive = not files.is_partitioned(spark, path)
    reader = spark.read.option("recursiveFileLookup", recursive)
    try:
        inferred = reader.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(
                f"{table.name}: no Parquet files at {path}"
            ) from error
        raise SchemaError(f"{table.name}: {error.getMessage()}") from error
    file_schema = StructType(
        [field for field in inferred if field.name not in table.folders]
    )
    check_schema(file_schema, table, exact=exact)
    if all(file_schema[name].dataType == dtype for name, dtype in table.types.items()):
        return reader.schema(table.schema).parquet(path).select(table.columns)
    cast_columns = [
        _cast_field(file_schema[name], dtype) for name, dtype in table.types.items()
    ]
    return reader.schema(file_schema).parquet(path).select(cast_columns)


def require_non_empty(df: DataFrame, table: Table) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingInputError`` if it is empty."""
    if df.isEmpty():
        raise MissingInputError(f"{table.name} is empty")
    return df


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {dtype.simpleString()}) {col}"
        for col, dtype in table.types.items()
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, NumericType):
        return isinstance(actual, NumericType)
    is_same_type = actual.simpleString() == expected.simpleString()
    return is_same_type or (actual, expected) == (TIMESTAMP, TIMESTAMP_NTZ)


def _cast_field(field: StructField, target_type: DataType) -> Column:
    column = F.col(field.name)
    if (field.dataType, target_type) == (TIMESTAMP, TIMESTAMP_NTZ):
        column = to_utc_ntz(column)
    elif isinstance(target_type, IntegralType) and isinstance(
        field.dataType, FractionalType
    ):
        column = F.bround(column)
    return column.try_cast(target_type).alias(field.name)
