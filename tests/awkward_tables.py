"""Generators for a complete set of small input tables with many edge cases.

All symbols, prices and texts are synthetic, and the malformed values are intentional.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from candlemill.layout import (
    OHLCV,
    PRICE_COLUMNS,
    UNIFIED_TYPES,
    VALUE_HEADERS,
    VALUE_COLUMNS,
)
from candlemill.plans.snapshot import RAW_LIST_FOLDER
from tests.building import make_list_rows, make_source

SYMBOLS = [
    "QZ",
    "SS",
    "BRK.A",
    "AB-C",
    "AB^C",
    "ABCDE",
    *(first + second for first in "DEFG" for second in "HIJKLMN"),
]
EDGE_CASE_SYMBOLS = ["qz", "TOOLONG", "", "É", "\U0001d400", "\uff21"]

_NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    '""',
    '"NA"',
]
_EDGE_CASE_NUMBERS = [
    " 7.5 ",
    "+.5",
    "5.",
    "1E3",
    "-2e-3",
    "0",
    "-0.0",
    '"8.25"',
    "1e999",
    "1d",
    "0x10",
    "inf",
    '"1,5"',
    " ",
]
_EDGE_CASE_DATES = [
    "2025-02-30",
    "2025-1-5",
    " 2025-01-05",
    "0000-01-01",
    "soon",
    "2025-13-01",
]
_ISSUERS = [f"Issuer {number}" for number in range(60)]
_EDGE_CASE_ISSUERS = [
    "Name  Withheld",
    " ",
    "ISSUER\u00a0 3 ",
    '"Mills, Inc."',
    '"The ""Best"" Co"',
    "Søfart 電機",
]
_EXCHANGES = ["North", "north", "North ", "South", "Unknown", "East", "West", "NA", ""]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    feed = _generate_feed_rows(rng, SYMBOLS[:-3] + EDGE_CASE_SYMBOLS)
    list_files, list_lines = make_list_rows(_generate_symbol_lists(rng))
    tables = {
        "feed_bars": feed,
        "fallback_bars": _generate_feed_rows(rng, SYMBOLS[::2]),
        "stored_bars": _generate_stored_rows(rng, feed),
        "bulk_frames": [_generate_bulk_frame(rng, frame_id) for frame_id in range(14)],
        "source_registry": _generate_registry(),
        "config_files": _generate_configs(),
        "list_files": list_files,
        "list_lines": list_lines,
        "stock_files": _generate_stock_files(rng),
        "crypto_files": _generate_crypto_files(rng),
        "staged_files": _generate_staged_files(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_price(rng: Random, error_rate: float) -> float | None:
    if rng.random() < error_rate:
        return rng.choice([None, None, None, math.nan, math.inf, -math.inf, 0.0, -3.0])
    return rng.choice(
        [round(rng.uniform(9, 11), 2), round(rng.uniform(9, 11), 7), 10.0, 10.0000005]
    )


def _generate_feed_rows(rng: Random, symbols: list[str]) -> list[dict]:
    rows = []
    for symbol in symbols:
        num_rows = (
            400
            if symbol == "QZ"
            else rng.choice([1, 9, 10, 11, 30, 30, 60, 99, 100, 120])
        )
        last_day = datetime(2025, 6, 3) - timedelta(
            days=rng.choice([0, 6, 7, 32, 33, 140, 1970, 20230])
        )
        error_rate, missing_column = rng.choice([0, 0.1, 0.6]), rng.choice(
            [*VALUE_COLUMNS, *[None] * 30]
        )
        for _ in range(num_rows):
            values = {name: _generate_price(rng, error_rate) for name in PRICE_COLUMNS}
            values["volume"] = (
                None
                if rng.random() < error_rate / 3
                else rng.choice([0, -5, *range(90, 110)])
            )
            null_columns = (
                OHLCV
                if rng.random() < error_rate / 3
                else [missing_column] if missing_column else []
            )
            bar_ts = (
                last_day
                - timedelta(days=rng.randrange(num_rows // 2 + 1))
                + timedelta(hours=rng.choice([0, 0, 23]))
            )
            rows.append(
                {
                    "symbol": symbol,
                    "bar_ts": bar_ts,
                    **values,
                    **dict.fromkeys(null_columns),
                }
            )
    rng.shuffle(rows)
    shared_key = {"symbol": "GM", "bar_ts": datetime(2025, 5, 1)}
    null_first_rows = [
        {**shared_key, **dict.fromkeys(VALUE_COLUMNS, value)} for value in [None, 1] * 6
    ]
    feed_rows = [
        {
            **row,
            "seq": 3 * seq,
            "fetched_at": datetime(2025, 4, 6)
            + timedelta(minutes=30 * rng.randrange(9)),
        }
        for seq, row in enumerate(rows + null_first_rows)
    ]
    return feed_rows + rng.sample(feed_rows, len(feed_rows) // 20)


def _generate_stored_rows(rng: Random, feed: list[dict]) -> list[dict]:
    rows = []
    for data_source in ("wide", "large", "off", "no_column", "forgotten"):
        for symbol in rng.sample([*SYMBOLS, "qz", "GONE"], 9):
            feed_rows = [row for row in feed if row["symbol"] == symbol] or feed
            for line_no, row in enumerate(
                rng.choices(feed_rows, k=rng.choice([1, 7, 40])), 1
            ):
                values = {
                    **{name: row[name] for name in PRICE_COLUMNS},
                    "volume": row["volume"] or 0,
                }
                if rng.random() < 0.3:
                    values[rng.choice(PRICE_COLUMNS)] = _generate_price(rng, 0.3)
                dates = {
                    "bar_date": row["bar_ts"].date()
                    - timedelta(days=rng.choice([0, 0, 0, 300])),
                    "download_date": date(2025, 5, rng.choice([1, 2])),
                }
                rows.append(
                    {
                        "data_source": data_source,
                        "symbol": symbol,
                        "line_no": line_no,
                        **dates,
                        **values,
                    }
                )
    return rows


def _generate_bulk_frame(rng: Random, frame_id: int) -> dict:
    requested = rng.choices([*SYMBOLS, None, "qz"], k=rng.choice([0, 3, 6, 6]))
    fields = [*VALUE_HEADERS.values(), "Close", "close", None]
    header = [
        {"ticker": ticker, "field": field}
        for ticker in [*requested[1:], "EXTRA"]
        for field in fields
    ]
    header = rng.sample([*header, None], len(header))

    def generate_row(index: int) -> dict | None:
        cells = [_generate_price(rng, 0.1) for _ in header]
        bar_ts = datetime(2025, 5, 1) + timedelta(hours=20 * index)
        malformed = [
            None,
            {"bar_ts": None, "cells": cells},
            {"bar_ts": bar_ts},
            {"bar_ts": bar_ts, "cells": cells[:9]},
        ]
        return (
            rng.choice(malformed)
            if rng.random() < 0.15
            else {"bar_ts": bar_ts, "cells": cells}
        )

    rows = [generate_row(index) for index in range(rng.choice([0, 10, 14, 25]))]
    return {
        "frame_id": frame_id,
        "requested": requested,
        "frame_columns": header,
        "frame_rows": rows,
    }


def _generate_ticker(rng: Random) -> str:
    symbol = rng.choice(SYMBOLS)
    variants = [
        symbol.lower(),
        f"\u3000{symbol}\u00a0",
        f" ticker: {symbol}",
        f'"{symbol}"',
        " ".join(symbol),
    ]
    malformed = [
        f"TICKER:SYMBOL:{symbol}",
        "ß",
        "ABCDE.F",
        "A1",
        " ",
        "NEW",
        *EDGE_CASE_SYMBOLS,
        *_NULL_TOKENS[:4],
    ]
    return rng.choice(rng.choice([[symbol], [symbol], variants, malformed]))


def _generate_symbol_lists(rng: Random) -> dict[str, list[str]]:
    headers = {
        f"{RAW_LIST_FOLDER}/NYSE.txt": "Symbol\tDescription",
        f"{RAW_LIST_FOLDER}/NYSE.csv": "Symbol,Description,Exchange",
        f"{RAW_LIST_FOLDER}/TSX.txt": "\ufeffDescription\tExchange\tSymbol\r",
        f"{RAW_LIST_FOLDER}/etf_list.csv": "Symbol,ETF Name,Description",
        f"{RAW_LIST_FOLDER}/IWB_holdings_250529.csv": 'Symbol,"Ticker",Name,Exchange',
        f"{RAW_LIST_FOLDER}/Zed.v2.csv": "Symbol,Symbol,Exchange,Source",
        f"{RAW_LIST_FOLDER}/unified_symbols.csv": "Symbol,Description",
        f"{RAW_LIST_FOLDER}/deeper/AMEX.csv": "Symbol,Description",
        f"{RAW_LIST_FOLDER}/old.bak": "Symbol,Description",
        "data/Cap Bands.csv": "Name,Ticker,Exchange",
        "data/archive/cap_bands.csv": "SYMBOL,ticker",
        "data/notes/cap_bands.csv": "Code,Exchange",
        "data/wide, all [1].csv": "Symbol",
    }

    def generate_cell(name: str) -> str:
        if "symbol" in name.lower() or "ticker" in name.lower():
            return _generate_ticker(rng)
        if "Exchange" in name or "Source" in name:
            return rng.choice(_EXCHANGES)
        return rng.choice(
            rng.choice(
                [_ISSUERS, _ISSUERS, _EDGE_CASE_ISSUERS, *[_NULL_TOKENS[:9]] * 9]
            )
        )

    def generate_line(path: str, header: str) -> str:
        separator = "\t" if path.endswith(".txt") else ","
        cells = [generate_cell(name) for name in header.split(separator)]
        cells = rng.choice([cells[:1], [*cells, "surplus"], [], *[cells] * 9])
        return separator.join(cells) + rng.choice(["", "", "\r"])

    lists = {
        path: [header, *(generate_line(path, header) for _ in range(40))]
        for path, header in headers.items()
    }
    return {**lists, "data/no_rows.csv": ["Symbol"], "data/blank.csv": [""]}


def _generate_registry() -> list[dict]:
    bands_path = "data/Cap Bands.csv"
    return [
        make_source("wide", "data/wide, all [1].csv"),
        make_source(
            'the "odd", one', f"{RAW_LIST_FOLDER}/TSX.txt", output_dir="../outside/*"
        ),
        make_source(
            "large",
            bands_path,
            "Ticker",
            filter_column="Exchange",
            filter_values=["North", "NA", None],
        ),
        make_source(
            "unfiltered",
            bands_path,
            "Ticker",
            filter_column="Sector",
            filter_values=["x"],
            output_dir="output/shared",
        ),
        make_source(
            "_no_values",
            bands_path,
            "Ticker",
            filter_column="Exchange",
            filter_values=[],
            output_dir="output/shared",
        ),
        make_source("off", bands_path, "Ticker", enabled=False),
        make_source("no_column", bands_path, "ticker"),
        make_source("no_file", "data/nowhere.csv"),
        make_source("no_rows", "data/no_rows.csv"),
    ]


def _generate_configs() -> list[dict]:
    def make_entry(file: str, ticker_column: str, **overrides: object) -> dict:
        return {
            "file": file,
            "ticker_column": ticker_column,
            "description": "A list",
            "output_dir": "out/früh",
            **overrides,
        }

    sources = {
        "wide": make_entry("data/wide, all [1].csv", "Symbol"),
        "north": make_entry(
            "data/Cap Bands.csv",
            "Ticker",
            filter_column="Exchange",
            filter_values=["North"],
        ),
        "off": make_entry("data/Cap Bands.csv", "Ticker", enabled=False),
        "lost": make_entry("data/nowhere.csv", "Symbol"),
    }
    window = {
        "start_date": "2025-04-20",
        "end_date": "2025-05-28",
        "min_data_points": 3,
    }
    specific_mode = {
        "processing_mode": "specific",
        "specific_sources": ["north", "Wide", "off", "wide", "north"],
    }
    configs = {
        "whole.json": json.dumps({"start_date": "2025-05-20", "data_sources": sources}),
        "window.json": json.dumps({**window, **specific_mode, "data_sources": sources}),
        "nothing_asked.json": json.dumps(
            {"processing_mode": "specific", "data_sources": sources}
        ),
        "cut_off.json": json.dumps({"data_sources": sources})[:-9],
    }
    return [{"file_name": name, "file_text": text} for name, text in configs.items()]


def _generate_price_file(rng: Random, header: str) -> str:
    error_rate = rng.choice([0, 0.04, 0.2, 0.7])
    date_error_rate = rng.choice([0, 0, 0, 0.2])

    def generate_cell(name: str) -> str:
        key = name.strip('"').lower().replace(" ", "_")
        if rng.random() < error_rate:
            return rng.choice(_NULL_TOKENS)
        if key in ("date", "day") or key.endswith("_date"):
            valid_date = f"2025-05-{rng.randrange(1, 5):02}" + rng.choice(
                ["", "", " 23:00:00-05:00", "T01:00"]
            )
            return (
                rng.choice(_EDGE_CASE_DATES)
                if rng.random() < date_error_rate
                else valid_date
            )
        if key == "asset_type":
            return rng.choice(["stock", "crypto", "Stock"])
        if key == "record_count":
            return rng.choice(["1", "4", "20", "4.0", " 4", "4.5", "9" * 20, "many"])
        if UNIFIED_TYPES.get(key) == "string":
            return rng.choice(["Plain", " padded ", '"with, comma"', '"say ""hi"""'])
        return (
            rng.choice(_EDGE_CASE_NUMBERS)
            if rng.random() < error_rate
            else f"{rng.uniform(9, 11):.2f}"
        )

    def generate_line() -> str:
        cells = [generate_cell(name) for name in header.split(",")]
        return ",".join(rng.choice([cells[:3], [*cells, "X"], [], *[cells] * 20]))

    ticker_lines = [
        rng.choice(["Ticker,QZ,QZ,QZ,QZ,QZ,QZ", ",1E5,NA,Qz,TOOLONG,,,X", "x,,,,,,A.B"])
    ]
    lines = [
        *rng.choice([ticker_lines, *[[]] * 7]),
        *(generate_line() for _ in range(rng.choice([0, 1, 4, 4, 20, 20, 105]))),
    ]
    line_end = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", "", "\ufeff", line_end])
        + line_end.join([header, *lines])
        + rng.choice(["", line_end])
    )
    return rng.choice(["", text[:-7], *[text] * 14])


def _generate_stock_files(rng: Random) -> list[dict]:
    headers = [
        *["Date,Open,High,Low,Close,Adj Close,Volume"] * 3,
        'volume,"close",LOW,high,open,date,adj_close,Close,Stock Splits',
        "Note,Date,Open,High,Low,Close,Volume,,Note",
        "Day,O,H,L,C,AC,V",
        "Day,Close,Open",
    ]
    folders = [
        f"output/{name}"
        for name in ("stock_data", "etf_data", "etf_list_data", "desk picks", "a/b")
    ]
    names = [
        f"{stem}.csv"
        for stem in (
            "QZ",
            "qz",
            "A B",
            "A+B%20",
            "BRK.A",
            "AB^C",
            "_x",
            "É",
            "DH",
            "DI",
            "..",
        )
    ]
    paths = [
        f"{folder}/{name}"
        for folder in [*folders, "other"]
        for name in [*names, "DH.txt", "DH.CSV"]
    ]
    return [
        {"file_path": path, "file_text": _generate_price_file(rng, rng.choice(headers))}
        for path in paths
    ]


def _generate_crypto_files(rng: Random) -> list[dict]:
    headers = [
        "unix,date,symbol,open,high,low,close,Volume BTC,Volume USD",
        "Date,Close,Open,volume usd,Volume USDT,Volume USD",
        "date,close,volume btc,volume usd,USD price",
        "date,open,high,low,close",
        "unix,close,Total VOLUME",
    ]
    exchanges = [
        "alpha",
        "ALPHA",
        "x9trade",
        "gate.io",
        "north-quay",
        "émile b",
        "two_parts",
        "",
    ]
    pairs = [
        "BTCUSD",
        "BTCUSDT",
        "BTCEURT",
        "USD",
        "USDT",
        "USDTUSD",
        "BTCUSDC",
        "1INCHGBP",
        "btcusd",
    ]
    names = [
        f"historical_price_data_daily_{exchange}_{pair}.csv"
        for exchange in exchanges
        for pair in pairs
    ]
    names += ["BTC_alpha.csv", "historical_price_data_daily_alpha_ETHUSD.txt"]
    return [
        {"file_name": name, "file_text": _generate_price_file(rng, rng.choice(headers))}
        for name in names
    ]


def _generate_staged_files(rng: Random) -> list[dict]:
    headers = [
        "symbol,source,download_date,data_start_date,data_end_date,record_count,feed_version,Date,Close,Adj Close",
        "Date,Open,High,Low,Close,Volume,Symbol,Exchange,Trading_Pair,Data_Source,Download_Date,Source,Record Count",
        "Date,Close,Exchange,Source",
        "Asset_Type,Date,Close,Data Source,Source,EXCHANGE,asset_type",
        "Date,Open,Close,Volume",
        "Close,SYMBOL",
        ",".join(UNIFIED_TYPES),
    ]
    names = [
        f"{symbol}{suffix}"
        for symbol in SYMBOLS[:20]
        for suffix in (".csv", "_GEMINI.csv", "_alpha.csv")
    ]
    return [
        {"file_name": name, "file_text": _generate_price_file(rng, rng.choice(headers))}
        for name in [*names, "a.txt"]
    ]
