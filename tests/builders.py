"""Test data builders. All assets, tickers and prices are synthetic."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom.operators.cleaning import clean_prices
from quoteloom.operators.status import with_status
from quoteloom.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from quoteloom.sources.lake import Lake
from quoteloom.tables import ASSET_CATALOG, BRONZE_PRICES, PROVIDER_BARS, Table

NAN = float("nan")
INF = float("inf")

LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS: "2",
    MAX_BROADCAST_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(values: Mapping[str, str]) -> Iterator[None]:
    conf = SparkSession.active().conf
    original_values = {key: conf.get(key, None) for key in values}
    for key, value in values.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def make_arrow_table(
    table: Table | str, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys are null). ``table`` may be DDL."""
    schema = StructType.fromDDL(table) if isinstance(table, str) else table.schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(table: Table | str, rows: Iterable[Mapping | Sequence]) -> DataFrame:
    schema = StructType.fromDDL(table) if isinstance(table, str) else table.schema
    return SparkSession.active().createDataFrame(make_arrow_table(table, rows), schema)


def write_input(folder: Path, table: Table, rows: Iterable[Mapping | Sequence]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{table.name}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order: scalars for a single column, otherwise tuples."""
    rows = df.select(*columns or ["*"]).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def row_multiset(df: DataFrame) -> Counter:
    return Counter(map(repr, df.toArrow().to_pylist()))


def session(number: int) -> dt.date:
    """Return the date ``number`` trading sessions (weekdays) after Monday, 1 January 2024."""
    return dt.date(2024, 1, 1) + dt.timedelta(days=number // 5 * 7 + number % 5)


def make_timestamp(day: dt.date, hour: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour))


def make_bar(
    asset: str, number: int, price: float = 10.0, hour: int = 0, **overrides
) -> dict:
    """Build a valid Bronze bar for session ``number``, then apply any ``overrides``."""
    return {
        "date": make_timestamp(session(number), hour),
        "open": price * 0.99,
        "high": price * 1.01,
        "low": price * 0.98,
        "close": price,
        "adj_close": price,
        "volume": 1000,
        "asset": asset,
        "ticker": f"{asset.strip()}.X",
        **overrides,
    }


def make_provider_bar(
    run: int, asset: str, number: int, price: float = 10.0, hour: int = 0, **overrides
) -> dict:
    """Build a bar like ``make_bar``, with the provider fields for the run on session ``run``."""
    provider_fields = {"run_date": session(run), "has_adj_close": True}
    return provider_fields | make_bar(asset, number, price, hour, **overrides)


def make_history(asset: str, prices: Iterable[float], start: int = 0) -> list[dict]:
    return [
        make_bar(asset, start + index, float(price))
        for index, price in enumerate(prices)
    ]


def random_walk(seed: int, length: int) -> np.ndarray:
    return 50 * np.exp(np.random.default_rng(seed).normal(0, 0.02, length).cumsum())


def entry(asset: str, asset_type: str = "stock") -> tuple:
    return asset, asset_type, "feed", f"{asset}.X"


def catalog(*assets: str) -> DataFrame:
    return make_df(ASSET_CATALOG, map(entry, assets))


def bronze(bars: Iterable[Mapping]) -> DataFrame:
    return make_df(BRONZE_PRICES, bars)


def make_provider_bars_df(bars: Iterable[Mapping]) -> DataFrame:
    return make_df(PROVIDER_BARS, bars)


def make_clean_prices(bars: Sequence[Mapping]) -> DataFrame:
    """Clean the bars against a catalog that contains all of their assets."""
    return clean_prices(bronze(bars), catalog(*{row["asset"].strip() for row in bars}))


def make_panel(bars: Sequence[Mapping]) -> DataFrame:
    return with_status(make_clean_prices(bars))


def uncommit_last_batch(lake: Lake, stream_name: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between publishing and committing."""
    commits_dir = Path(lake.root, "_streams", stream_name, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink()
