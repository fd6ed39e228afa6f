"""Standardize daily exports from crypto exchanges to a common schema."""

from pyspark.sql import DataFrame

from candlemill.functions.cells import as_date, column_index
from candlemill.functions.csv_lines import split_records
from candlemill.functions.scores import percent
from candlemill.functions.sql import columns, with_columns, with_columns_evaluated_once
from candlemill.functions.text import title_case
from candlemill.layout import OHLC, OHLCV, UNIFIED_TYPES
from candlemill.operators import price_files
from candlemill.stamp import LineageMetadata

# Export file name pattern. The capture groups are the exchange and the trading pair.
EXPORT_NAME_PATTERN = r"^historical_price_data_daily_([^_]+)_([A-Z0-9]+)\.csv\z"

# Quote currency suffixes stripped from a trading pair to get its base symbol.
QUOTE_CURRENCIES = ("USD", "USDT", "EUR", "EURT", "GBP", "GBPT")

TRIAL_FILE_COUNT = 5

_PROVENANCE_COLUMNS = (
    "symbol",
    "exchange",
    "trading_pair",
    "data_source",
    "download_date",
)
STANDARD_TYPES = {
    name: UNIFIED_TYPES[name] for name in ("date", *OHLCV, *_PROVENANCE_COLUMNS)
}
_LAYOUT = price_files.TargetLayout(
    STANDARD_TYPES,
    _PROVENANCE_COLUMNS,
    headers={name: name.title() for name in STANDARD_TYPES},
)

_AUDIT_COLUMNS = (
    "file_name",
    "status",
    "exchange_code",
    "trading_pair",
    "symbol",
    "volume_column",
    "data_rows",
)


def select_trial_files(
    files: DataFrame, num_files: int = TRIAL_FILE_COUNT
) -> DataFrame:
    """Select the first ``num_files`` CSV files by name for a trial run."""
    file_names = (
        files.filter("endswith(file_name, '.csv')")
        .select("file_name")
        .orderBy("file_name")
        .limit(num_files)
    )
    return files.join(file_names, "file_name", "left_semi")


def inspect_files(files: DataFrame) -> DataFrame:
    """Parse the file name and header of each CSV export and assign a validation status.

    Exports report volume in the base currency, the quote currency or both. A USD volume column is preferred.
    """
    parsed_df = with_columns(
        files.filter("endswith(file_name, '.csv')"),
        exchange_code=f"nullif(regexp_extract(file_name, r'{EXPORT_NAME_PATTERN}', 1), '')",
        trading_pair=f"nullif(regexp_extract(file_name, r'{EXPORT_NAME_PATTERN}', 2), '')",
    )
    enriched_df = with_columns_evaluated_once(
        parsed_df,
        symbol=rf"regexp_replace(trading_pair, r'(?<=.)(?:{'|'.join(QUOTE_CURRENCIES)})\z', '')",
        exchange=title_case("exchange_code"),
    )
    split_df = with_columns(
        price_files.split_files(enriched_df),
        volumes="filter(header, name -> contains(lower(name), 'volume'))",
    )
    with_volume_df = with_columns(
        split_df,
        volume_column="get(concat(filter(volumes, name -> contains(name, 'USD')), volumes), 0)",
    )
    return with_columns(
        price_files.locate_columns(
            with_volume_df,
            ("date", *OHLC),
            volume_at=column_index("header", "volume_column"),
        ),
        data_source="concat(exchange, ' Exchange')",
        status=f"""CASE WHEN trading_pair IS NULL THEN 'bad_name'
                        WHEN read_error IS NOT NULL THEN 'unreadable'
                        WHEN data_rows = 0 THEN 'empty'
                        WHEN {price_files.HAS_BAD_DATE} THEN 'bad_date'
                        ELSE 'ok' END""",
    )


def standardize_rows(inspected_df: DataFrame, stamp: LineageMetadata) -> DataFrame:
    """Return the data rows of all valid exports in the standard schema, with ``file_name`` as the first column."""
    return _LAYOUT.rows(inspected_df.withColumns(stamp.columns()))


def standardize_files(inspected_df: DataFrame, stamp: LineageMetadata) -> DataFrame:
    """Return one row per export with its status, standardized CSV text and rows.

    Output file names include the trading pair, so they cannot collide.
    """
    return _LAYOUT.convert(inspected_df.withColumns(stamp.columns())).selectExpr(
        *_AUDIT_COLUMNS,
        "read_error",
        "IF(status = 'ok', concat(trading_pair, '_', exchange_code, '.csv'), NULL) AS output_file",
        "output_text",
        *price_files.CONTENT_COLUMNS,
    )


def build_delivery_files(inspected_df: DataFrame, stamp: LineageMetadata) -> DataFrame:
    """Build standardized files named ``<coin>_<exchange>.csv``, appending the trading pair on a name collision.

    Exchange codes contain no underscores, so the longer form cannot collide with another file's short name.
    """
    converted_df = _LAYOUT.convert(inspected_df.withColumns(stamp.columns()))
    with_stem_df = with_columns(
        converted_df, stem="IF(status = 'ok', concat(symbol, '_', exchange_code), NULL)"
    )
    has_collision = (
        "count(stem) OVER (PARTITION BY status, coalesce(stem, file_name)) > 1"
    )
    return with_stem_df.select(
        *_AUDIT_COLUMNS,
        "read_error",
        "row_order",
        "output_text",
        *columns(
            output_file=f"concat(stem, IF({has_collision}, concat('_', trading_pair), ''), '.csv')"
        ),
    )


def delivered_lines(report: DataFrame, written_files: DataFrame) -> DataFrame:
    """Return each data line of ``written_files`` with its header and source row number."""
    joined_df = written_files.selectExpr("file_path AS output_file", "file_text").join(
        report, "output_file"
    )
    split_df = with_columns_evaluated_once(joined_df, lines=split_records("file_text"))
    return split_df.selectExpr(
        "*", "posexplode(slice(lines, 2, size(lines))) AS (index, csv_line)"
    ).selectExpr(
        "file_name",
        "row_order[index] AS row_no",
        "output_file AS output_name",
        "lines[0] AS header_line",
        "index + 1L AS line_no",
        f"IF(startswith(lines[0], 'Date,'), {as_date('csv_line')}, NULL) AS date",
        "csv_line",
    )


def audit_exports(inspected_df: DataFrame) -> DataFrame:
    """Report the fields parsed from each export's file name and flag collisions on ``<coin>_<exchange>.csv``.

    At most one file per quote currency shares a short name, so window partitions stay small. Files without a
    short name are partitioned by their own file name.
    """
    audit_df = with_columns_evaluated_once(
        inspected_df.select(*_AUDIT_COLUMNS), verdict="status"
    )
    with_short_name_df = with_columns(
        audit_df,
        short_name="IF(verdict = 'ok', concat(symbol, '_', exchange_code, '.csv'), NULL)",
    )
    return with_short_name_df.selectExpr(
        "file_name",
        "verdict AS status",
        "exchange_code AS exchange",
        "trading_pair",
        "symbol",
        "volume_column",
        "data_rows",
        "short_name",
        "count(short_name) OVER (PARTITION BY verdict, coalesce(short_name, file_name)) > 1 AS name_clash",
    )


def summary(inspected_df: DataFrame) -> DataFrame:
    """Return a one-row summary of files transformed, failures by cause, and output row, exchange and symbol counts."""
    counts_df = inspected_df.groupBy(
        "status", "symbol", *columns(exchange_key="lower(exchange_code)")
    ).agg(*columns(files="count(*)", data_rows="sum(data_rows)"))

    def sum_if(value: str, condition: str) -> str:
        return f"coalesce(sum(IF({condition}, {value}, 0)), 0)"

    return counts_df.agg(
        *columns(
            total_files=sum_if("files", "true"),
            successful=sum_if("files", "status = 'ok'"),
            failed=sum_if("files", "status != 'ok'"),
            **{
                f"{cause}_files": sum_if("files", f"status = '{cause}'")
                for cause in ("bad_name", "empty", "bad_date")
            },
            success_pct=percent(sum_if("files", "status = 'ok'"), "sum(files)"),
            rows_written=sum_if("data_rows", "status = 'ok'"),
            exchanges="count(DISTINCT IF(status = 'ok', exchange_key, NULL))",
            symbols="count(DISTINCT IF(status = 'ok', symbol, NULL))",
        )
    )


def exchange_agreement(bars: DataFrame) -> DataFrame:
    """Compute the closing price spread for each trading pair and day reported by multiple exchanges."""
    quotes = with_columns_evaluated_once(
        bars.select("trading_pair", "exchange", "date", "close"),
        day="date",
        price="close",
    )
    per_exchange_df = (
        quotes.filter("day IS NOT NULL AND price > 0")
        .groupBy("trading_pair", "day", "exchange")
        .agg(*columns(lowest="min(price)", highest="max(price)"))
    )
    spreads_df = per_exchange_df.groupBy("trading_pair", *columns(date="day")).agg(
        *columns(
            exchanges="count(*)",
            min_close="min(lowest)",
            max_close="max(highest)",
            spread_pct=percent("max(highest) - min(lowest)", "min(lowest)"),
            lowest_exchange="min(struct(lowest, exchange)).exchange",
            highest_exchange="min(struct(-highest, exchange)).exchange",
        )
    )
    return spreads_df.filter("exchanges > 1")
