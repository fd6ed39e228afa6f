"""Tests for JSON settings parsing, source configuration and source discovery."""

import json
from datetime import date

import pytest

from candlemill.operators import registry
from candlemill.sources.settings import (
    SAMPLE_SETTINGS,
    Overrides,
    SettingsError,
    parse_pacing,
    parse_settings,
)
from tests.building import make_symbol_lists, table
from tests.comparing import collect_sorted_rows

SOURCE_ENTRY = {
    "file": "a.csv",
    "ticker_column": "Symbol",
    "description": "A",
    "output_dir": "out/a",
}


def config(**overrides):
    return json.dumps({"data_sources": {"a": SOURCE_ENTRY}, **overrides})


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (config()[:-1], "not valid JSON"),
        ("[]", "not a JSON object"),
        (config(data_sources={}), "absent or empty"),
        (config(data_sources=[SOURCE_ENTRY]), "data_sources must be"),
        (config(data_sources={"a": None}), "'a' is not a JSON object"),
        (
            config(data_sources={"a": {**SOURCE_ENTRY, "file": None}}),
            "'a': file is missing",
        ),
        (
            config(data_sources={"a": {**SOURCE_ENTRY, "enabled": "true"}}),
            "enabled must be",
        ),
        (
            config(data_sources={"a": {**SOURCE_ENTRY, "filter_values": [1]}}),
            "only text",
        ),
        (config(processing_mode="ALL"), "processing_mode"),
        (config(min_data_points=True), "min_data_points must be"),
        (config(min_data_points=2**63), "out of range"),
        (config(start_date="20250101"), "start_date"),
        (config(end_date="2025-02-30"), "end_date"),
    ],
)
def test_invalid_settings_raise_descriptive_error(text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        parse_settings(text)


def test_nulls_use_defaults_and_duplicate_keys_use_last_value():
    settings = parse_settings(
        '{"min_data_points": 3, '
        + config(start_date=None, min_data_points=0, tuning=[])[1:]
    )
    assert (
        settings.start_date,
        settings.min_data_points,
        settings.processing_mode,
    ) == (date(2000, 1, 1), 0, "all")


def test_overrides_take_precedence_over_settings():
    settings = Overrides(["b"], end_date=date(2024, 1, 1)).apply(
        parse_settings(config(start_date="2020-01-01"))
    )
    assert (settings.requested(), settings.start_date, settings.end_date) == (
        ["b"],
        date(2020, 1, 1),
        date(2024, 1, 1),
    )


def test_sample_settings_are_valid():
    assert parse_settings(json.dumps(SAMPLE_SETTINGS)).requested() == ["utilities"]


def test_configured_sources_reports_validation_error(spark):
    configs_df = table(
        spark, "config_files", [{"file_name": "x.json", "file_text": "{}"}]
    )
    assert collect_sorted_rows(registry.configured_sources(configs_df), "problem") == [
        ("data_sources is absent or empty",)
    ]


def test_discover_sources_raises_when_no_csv_has_ticker_column(spark):
    with pytest.raises(SettingsError, match="no CSV list has a ticker column"):
        registry.discover_sources(
            make_symbol_lists(spark, {"data/a.csv": ["Code"], "data/b.txt": ["Symbol"]})
        )


def test_parse_pacing_reads_rate_limits_and_rejects_date_range_and_invalid_values():
    settings = {**SAMPLE_SETTINGS, "chunk_size": 7, "sleep_between_chunks": 0.5}
    assert parse_pacing(json.dumps(settings)) == {
        "chunk_size": 7,
        "chunk_pause_seconds": 0.5,
    }
    for key, value in [
        ("end_date", "2025-01-01"),
        ("chunk_size", 0),
        ("max_retries", "many"),
    ]:
        with pytest.raises(SettingsError, match=key):
            parse_pacing(json.dumps({**settings, key: value}))
