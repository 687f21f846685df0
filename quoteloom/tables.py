"""Schema, key and partition layout definitions for all input and stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    If ``dated_by`` is set, the table is partitioned by the year and month of that column, and
    ``folders`` names the two partition columns. ``key`` is also the sort order within each file.
    Per-file min/max statistics are recorded for the string column ``indexed_by``.
    """

    name: str
    types: dict[str, DataType]
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    folders: tuple[str, str] = ("year", "month")
    file_format: str = "parquet"
    indexed_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )


def _columns_of_type(data_type: DataType, *names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, data_type)


PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
_BAR_TYPES = {**_columns_of_type(DOUBLE, *PRICE_COLUMNS), "volume": BIGINT}
_GOLD_PARTITION_COLUMNS = ("reference_year", "reference_month")

# Allowed values for the categorical columns.
INELIGIBLE_STATUSES = (
    "invalid_price",
    "calendar_gap_anomaly",
    "insufficient_history",
    "volume_missing",
)
ELIGIBILITY_STATUSES = ("eligible", *INELIGIBLE_STATUSES)
FEATURE_STATUSES = ("complete", *INELIGIBLE_STATUSES)
MOMENTUM_BUCKETS = ("strong", "neutral", "weak")
RISK_BUCKETS = ("low", "medium", "high")
RANKING_BUCKETS = ("top_3", "top_5", "middle", "tail")

# Inputs

ASSET_CATALOG = Table(
    "asset_catalog",
    _columns_of_type(STRING, "asset", "asset_type", "source", "ticker"),
    key=("asset",),
)
CATALOG_LINES = Table(
    "catalog_lines", {"line_no": BIGINT, "line": STRING}, key=("line_no",)
)
PROVIDER_BARS = Table(
    "provider_bars",
    {
        "run_date": DATE,
        "ticker": STRING,
        "date": TIMESTAMP,
        **_BAR_TYPES,
        "has_adj_close": BOOLEAN,
    },
)
PROVIDER_FILES = Table(
    "provider_files",
    {
        "file_id": BIGINT,
        "ticker": STRING,
        "fetched_at": TIMESTAMP_NTZ,
        "content": STRING,
    },
    key=("file_id",),
)
ASSET_REQUESTS = Table(
    "asset_requests",
    {
        "request_id": BIGINT,
        "requested_at": TIMESTAMP_NTZ,
        **_columns_of_type(STRING, "tool", "assets"),
        "window_days": INT,
        "threshold_pct": DOUBLE,
    },
)
CODE_LABELS = Table(
    "code_labels", _columns_of_type(STRING, "code", "kind", "label"), key=("code",)
)
SAVED_SCREENS = Table(
    "saved_screens",
    {"screen_id": BIGINT, "asset_types": ArrayType(STRING), "show_ineligible": BOOLEAN},
    key=("screen_id",),
)

# Watch list

CATALOG_REJECTS = Table(
    "catalog_rejects", {**CATALOG_LINES.types, "problem": STRING}, key=("line_no",)
)

# Bronze: raw provider bars

BRONZE_PRICES = Table(
    "bronze_prices",
    {
        "date": TIMESTAMP_NTZ,
        **_BAR_TYPES,
        **_columns_of_type(STRING, "asset", "ticker"),
    },
    key=("asset", "date"),
    dated_by="date",
    indexed_by="asset",
)
BRONZE_WATERMARKS = Table(
    "bronze_marks", {"asset": STRING, "mark": TIMESTAMP_NTZ}, key=("asset",)
)
BRONZE_QUARANTINE = Table(
    "bronze_quarantine",
    {"run_date": DATE, **BRONZE_PRICES.types, "failed_rule": STRING},
)
LOAD_AUDIT = Table(
    "load_audit",
    {
        "run_date": DATE,
        "asset": STRING,
        **_columns_of_type(
            BIGINT, "fetched_rows", "ignored_rows", "rejected_rows", "written_rows"
        ),
        "outcome": STRING,
        "mark_after": TIMESTAMP_NTZ,
    },
    key=("run_date", "asset"),
)
RESPONSE_AUDIT = Table(
    "response_audit",
    {"run_date": DATE, "is_late": BOOLEAN, "ticker": STRING, **LOAD_AUDIT.types}
    | {"unstored_rows": BIGINT},
)
LANDED_FILES = Table(
    "landed_files", {"file": STRING, "run_date": DATE, "file_rows": BIGINT}
)
FILE_BARS = Table(
    "file_bars",
    {"file_id": BIGINT, "row_no": INT, **BRONZE_PRICES.types},
    key=("file_id", "row_no"),
)
REFUSED_FILES = Table(
    "refused_files",
    {"file_id": BIGINT, **_columns_of_type(STRING, "ticker", "reason")},
    key=("file_id",),
)
FILE_OUTCOMES = Table(
    "file_outcomes",
    {
        "file_id": BIGINT,
        "ticker": STRING,
        "fetched_at": TIMESTAMP_NTZ,
        **_columns_of_type(STRING, "outcome", "reason"),
        **_columns_of_type(
            BIGINT, "fetched_rows", "ignored_rows", "rejected_rows", "written_rows"
        ),
    },
    key=("file_id",),
)

# Silver: one validated bar per asset and day

PRICES_CLEAN = Table(
    "prices_clean",
    {
        "date": DATE,
        **_columns_of_type(STRING, "asset", "ticker", "asset_type", "source"),
        **_BAR_TYPES,
        "is_volume_missing": BOOLEAN,
    },
    key=("asset", "date"),
    dated_by="date",
)
ASSET_DAILY_STATUS = Table(
    "asset_daily_status",
    {
        "date": DATE,
        **_columns_of_type(STRING, "asset", "ticker", "asset_type"),
        **_columns_of_type(
            BOOLEAN, "is_price_valid", "is_volume_missing", "is_zero_volume"
        ),
        "prev_date": DATE,
        "days_since_prev_trade": INT,
        "has_calendar_gap_anomaly": BOOLEAN,
        "history_length_days": INT,
        **_columns_of_type(
            BOOLEAN,
            "has_min_history_30d",
            "has_min_history_90d",
            "has_min_history_252d",
        ),
        "is_feature_eligible": BOOLEAN,
        "eligibility_status": STRING,
    },
    key=("asset", "date"),
    dated_by="date",
)
SILVER_TABLES = (PRICES_CLEAN, ASSET_DAILY_STATUS)
SILVER_QUARANTINE = Table(
    "silver_quarantine",
    {"asset": STRING, "date": DATE, "ticker": STRING, **_BAR_TYPES, "reason": STRING},
    dated_by="date",
)
PRICE_CORRECTIONS = Table(
    "price_corrections",
    {"asset": STRING, "date": DATE, "ticker": STRING, **_BAR_TYPES},
    key=("asset", "date"),
    dated_by="date",
)
RESTATED_ASSETS = Table("restated_assets", {"asset": STRING}, key=("asset",))

# Gold: features and rankings

ASSET_FEATURES = Table(
    "asset_features",
    {
        "reference_date": DATE,
        **_columns_of_type(STRING, "asset", "ticker", "asset_type"),
        **_columns_of_type(DOUBLE, "close", "adj_close"),
        **_columns_of_type(
            DOUBLE, "daily_return", "return_30d", "return_90d", "return_252d"
        ),
        **_columns_of_type(DOUBLE, "volatility_30d", "drawdown_252d"),
        **_columns_of_type(DOUBLE, "ma_20", "ma_90", "trend_ratio", "sharpe_like_90d"),
        "data_points_252d": INT,
        "feature_status": STRING,
        **_columns_of_type(DOUBLE, "distance_to_ma20", "distance_to_ma90"),
        **_columns_of_type(DOUBLE, "price_vs_52w_high", "price_vs_52w_low"),
        **_columns_of_type(STRING, "momentum_bucket", "risk_bucket"),
    },
    key=("asset", "reference_date"),
    dated_by="reference_date",
    folders=_GOLD_PARTITION_COLUMNS,
    indexed_by="asset",
)
RANKING_SNAPSHOT = Table(
    "ranking_snapshot",
    {
        "reference_date": DATE,
        **_columns_of_type(STRING, "asset", "ticker", "asset_type"),
        "score": DOUBLE,
        "rank_position": INT,
        **_columns_of_type(
            STRING, "ranking_bucket", "eligibility_status", "score_version"
        ),
        "has_complete_features": BOOLEAN,
        **_columns_of_type(
            DOUBLE,
            "rank_delta_7d",
            "rank_delta_30d",
            "score_delta_7d",
            "score_delta_30d",
        ),
        **_columns_of_type(STRING, "primary_signal", "secondary_signal"),
        "is_top_pick": BOOLEAN,
    },
    key=("asset", "reference_date"),
    dated_by="reference_date",
    folders=_GOLD_PARTITION_COLUMNS,
    indexed_by="asset",
)
GOLD_TABLES = (ASSET_FEATURES, RANKING_SNAPSHOT)
GOLD_QUARANTINE = Table(
    "gold_quarantine", {**PRICES_CLEAN.types, "reason": STRING}, key=("asset", "date")
)
