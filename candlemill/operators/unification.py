"""Convert stock and crypto files to the unified 20-column schema."""

from pyspark.sql import DataFrame

from candlemill.functions.cells import column_index
from candlemill.functions.scores import percent
from candlemill.functions.sql import (
    any_of,
    columns,
    with_columns,
    with_columns_evaluated_once,
    sql_literal,
    sql_literal_list,
)
from candlemill.layout import UNIFIED_TYPES, conform_to_schema
from candlemill.operators import price_files

ASSET_TYPES = ("stock", "crypto")

# Asset type detection uses exact header matches and exchange names in the file name.
ASSET_TYPE_HEADERS = ("asset_type", "Asset_Type")
CRYPTO_HEADERS = ("Exchange", "Trading_Pair", "exchange", "trading_pair")
STOCK_HEADERS = ("Adj Close", "adj_close", "symbol", "source", "feed_version")
CRYPTO_EXCHANGES = ("gemini", "binance", "bitstamp", "bitfinex", "coinbase")

# Columns specific to one asset type. They are null for the other type, even if the file has values for them.
STOCK_ONLY_COLUMNS = (
    "adj_close",
    "source",
    "transform_date",
    "data_start_date",
    "data_end_date",
    "record_count",
    "data_quality_score",
    "feed_version",
)
CRYPTO_ONLY_COLUMNS = ("exchange", "trading_pair")

UNKNOWN_SOURCE = "Unknown"

# The unified store tracks each row's source file so that reloading a file replaces its existing rows.
STORE_TYPES = {**UNIFIED_TYPES, "origin": "string"}
STORE_KEY = ("asset_type", "origin")

_LAYOUT = price_files.TargetLayout(
    UNIFIED_TYPES, per_file=["asset_type"], defaults={"data_source": "default_source"}
)


def _csv_files(files: DataFrame) -> DataFrame:
    return price_files.split_files(files.filter("endswith(file_name, '.csv')"))


def detect_asset_types(files: DataFrame) -> DataFrame:
    """Detect each CSV file's ``asset_type`` and record the first matching rule in ``decided_by``."""
    declared_type_exprs = ", ".join(
        f"get(first_row, {column_index('header', sql_literal(name))})"
        for name in ASSET_TYPE_HEADERS
    )
    with_declared_type = with_columns(
        _csv_files(files),
        declared=f"get(array_intersect(array({declared_type_exprs}), array({sql_literal_list(ASSET_TYPES)})), 0)",
    )
    name_contains_exchange = any_of(
        f"contains(lower(file_name), '{exchange}')" for exchange in CRYPTO_EXCHANGES
    )
    with_matched_rule = with_columns(
        with_declared_type,
        decided_by=f"""CASE WHEN declared IS NOT NULL THEN 'declared'
                            WHEN arrays_overlap(header, array({sql_literal_list(CRYPTO_HEADERS)})) THEN 'crypto_columns'
                            WHEN arrays_overlap(header, array({sql_literal_list(STOCK_HEADERS)})) THEN 'stock_columns'
                            WHEN {name_contains_exchange} THEN 'file_name'
                            ELSE 'default' END""",
    )
    return with_columns_evaluated_once(
        with_matched_rule,
        asset_type="""CASE WHEN decided_by = 'declared' THEN declared
                           WHEN decided_by IN ('crypto_columns', 'file_name') THEN 'crypto'
                           ELSE 'stock' END""",
    )


def inspect_files(files: DataFrame, asset_type: str | None = None) -> DataFrame:
    """Check whether each CSV file can be converted and resolve its column indices.

    If ``asset_type`` is given, it applies to all files. Otherwise it is detected per file.
    """
    if asset_type is None:
        classified = detect_asset_types(files)
    elif asset_type in ASSET_TYPES:
        classified = with_columns(_csv_files(files), asset_type=f"'{asset_type}'")
    else:
        raise ValueError(
            f"asset type must be one of {', '.join(ASSET_TYPES)}, not {asset_type!r}"
        )
    return with_columns(
        price_files.locate_columns(classified, UNIFIED_TYPES),
        **{
            f"{name}_at": f"IF(asset_type = 'stock', {name}_at, -1)"
            for name in STOCK_ONLY_COLUMNS
        },
        **{
            f"{name}_at": f"IF(asset_type = 'crypto', {name}_at, -1)"
            for name in CRYPTO_ONLY_COLUMNS
        },
        data_source_at="IF(asset_type = 'stock' AND data_source_at < 0, source_at, data_source_at)",
        default_source=f"IF(asset_type = 'stock' AND data_source_at < 0 AND source_at < 0, '{UNKNOWN_SOURCE}', NULL)",
        status=f"""CASE WHEN read_error IS NOT NULL THEN 'unreadable'
                        WHEN data_rows = 0 THEN 'empty'
                        WHEN {price_files.HAS_BAD_DATE} THEN 'bad_date'
                        ELSE 'ok' END""",
    )


def unified_rows(inspected: DataFrame) -> DataFrame:
    """Return the data rows of all convertible files in the unified schema, with ``file_name`` as the first column."""
    return _LAYOUT.rows(inspected)


def unified_files(inspected: DataFrame) -> DataFrame:
    """Return one row per file with its conversion status, plus its text and rows in the unified schema."""
    return _LAYOUT.convert(inspected).selectExpr(
        "file_name",
        "asset_type",
        "status",
        "read_error",
        "data_rows",
        r"IF(status = 'ok', regexp_replace(file_name, r'[^/]+\z', 'unified_$0'), NULL) AS output_file",
        "output_text",
        *price_files.CONTENT_COLUMNS,
    )


def summary(inspected: DataFrame) -> DataFrame:
    """Return a single-row summary of converted and failed files, with converted totals by asset type."""
    return with_columns_evaluated_once(
        inspected, converted="IF(status = 'ok', asset_type, NULL)"
    ).agg(
        *columns(
            total_files="count(*)",
            successful="count(converted)",
            failed="count_if(converted IS NULL)",
            **{
                f"{asset_type}_files": f"count_if(converted = '{asset_type}')"
                for asset_type in ASSET_TYPES
            },
            **{
                f"{asset_type}_rows": f"coalesce(sum(IF(converted = '{asset_type}', data_rows, 0)), 0)"
                for asset_type in ASSET_TYPES
            },
            success_pct=percent("count(converted)", "count(*)"),
        )
    )


def audit_metadata(files: DataFrame) -> DataFrame:
    """Compare each enriched file's recorded row count and date range with the actual values."""
    metric_columns = {
        "rows": "record_count",
        "start": "data_start_date",
        "end": "data_end_date",
    }
    metadata_exprs = price_files.typed_cells(
        {name: UNIFIED_TYPES[name] for name in metric_columns.values()}, "first_row"
    )
    with_indices = price_files.locate_columns(
        _csv_files(files), ("date", *metric_columns.values())
    )
    enriched = with_columns(
        with_indices.filter("data_rows > 0 AND record_count_at >= 0"),
        dates=price_files.FILE_DATES,
    )
    compared = enriched.select(
        "file_name",
        *columns(
            **{
                f"claimed_{metric}": metadata_exprs[name]
                for metric, name in metric_columns.items()
            }
        ),
        *columns(
            actual_rows="data_rows",
            actual_start="array_min(dates)",
            actual_end="array_max(dates)",
        ),
    )
    return with_columns(
        compared,
        outdated=any_of(
            f"NOT claimed_{metric} <=> actual_{metric}" for metric in metric_columns
        ),
    )


def from_enriched(rows: DataFrame) -> DataFrame:
    """Convert enriched stock rows to the unified store schema."""
    return conform_to_schema(
        with_columns(
            rows, asset_type="'stock'", data_source="source", origin="file_path"
        ),
        STORE_TYPES,
    )


def from_standard_crypto(rows: DataFrame) -> DataFrame:
    """Convert standardized crypto rows to the unified store schema."""
    return conform_to_schema(
        with_columns(rows, asset_type="'crypto'", origin="file_name"), STORE_TYPES
    )
