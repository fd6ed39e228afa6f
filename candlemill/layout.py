"""Column names and schemas for the OHLCV bar tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

OHLC = ("open", "high", "low", "close")
OHLCV = (*OHLC, "volume")
PRICE_COLUMNS = (*OHLC, "adj_close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")

# Headers used for the six value columns in price files and wide-format feed responses.
VALUE_HEADERS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

VALUE_TYPES = {**dict.fromkeys(PRICE_COLUMNS, "double"), "volume": "bigint"}

# The 20-column schema shared by stock and crypto bars, in output order.
UNIFIED_TYPES = {
    "date": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "symbol": "string",
    "asset_type": "string",
    "data_source": "string",
    "download_date": "date",
    "adj_close": "double",
    "source": "string",
    "transform_date": "date",
    "data_start_date": "date",
    "data_end_date": "date",
    "record_count": "bigint",
    "data_quality_score": "double",
    "feed_version": "string",
    "exchange": "string",
    "trading_pair": "string",
}

# Ingested bars are always stocks, which trade in whole shares.
INGEST_TYPES = {**UNIFIED_TYPES, "volume": "bigint"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in ``column_types``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"try_cast({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in column_types.items()
        ]
    )
