"""Parsing and validation of the JSON settings for an ingest run."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from candlemill.stamp import parse_date

PROCESSING_MODES = ("all", "specific", "auto")
DEFAULT_START_DATE = date(2000, 1, 1)
DEFAULT_MIN_ROWS = 10

SAMPLE_SETTINGS = {
    "start_date": "2015-01-01",
    "end_date": None,
    "processing_mode": "all",
    "specific_sources": [],
    "min_data_points": DEFAULT_MIN_ROWS,
    "data_sources": {
        "utilities": {
            "file": "data/holdings.csv",
            "ticker_column": "Ticker",
            "description": "Utilities among our holdings",
            "output_dir": "output/utilities_data",
            "enabled": True,
            "filter_column": "Sector",
            "filter_values": ["Utilities"],
        }
    },
}

# Maps each download rate limit key to its (RateLimitPolicy field, allowed types, minimum value).
_PACING_KEYS = {
    "chunk_size": ("chunk_size", (int,), 1),
    "max_retries": ("max_retries", (int,), 0),
    "sleep_between_chunks": ("chunk_pause_seconds", (int, float), 0),
    "initial_backoff": ("retry_pause_seconds", (int, float), 0),
}


class SettingsError(ValueError):
    """Raised when the settings are invalid."""


@dataclass(frozen=True)
class SourceSettings:
    """Settings for one symbol source. The fields match the source registry columns."""

    source_name: str
    file_path: str
    ticker_column: str
    description: str
    output_dir: str
    enabled: bool
    filter_column: str | None
    filter_values: list[str] | None


@dataclass(frozen=True)
class RunSettings:
    """Settings for an ingest run. ``sources`` preserves the order in the JSON document."""

    sources: list[SourceSettings]
    processing_mode: str
    specific_sources: list[str]
    start_date: date
    end_date: date | None
    min_data_points: int

    def requested(self) -> list[str]:
        """Return the distinct source names selected by the processing mode, in execution order."""
        if self.processing_mode == "specific":
            return list(dict.fromkeys(self.specific_sources))
        return [source.source_name for source in self.sources]


@dataclass(frozen=True)
class Overrides:
    """Per-run values that take precedence over the settings."""

    sources: Sequence[str] | None = None
    start_date: date | None = None
    end_date: date | None = None

    def apply(self, settings: RunSettings) -> RunSettings:
        """Return the settings with overrides applied. Overriding ``sources`` switches the mode to ``specific``."""
        if self.sources is not None:
            settings = replace(
                settings,
                processing_mode="specific",
                specific_sources=list(self.sources),
            )
        return replace(
            settings,
            start_date=self.start_date or settings.start_date,
            end_date=self.end_date or settings.end_date,
        )


NO_OVERRIDES = Overrides()


def parse_settings(text: str) -> RunSettings:
    """Validate JSON settings and apply defaults. Unknown keys are ignored; duplicate keys use the last value."""
    try:
        config = json.loads(text)
    except (ValueError, RecursionError) as error:
        raise SettingsError(f"not valid JSON: {error}") from error
    if not isinstance(config, dict):
        raise SettingsError("not a JSON object")
    mode = _get_optional(config, "processing_mode", str, "all")
    if mode not in PROCESSING_MODES:
        raise SettingsError(
            f"processing_mode must be one of {', '.join(PROCESSING_MODES)}, not {mode!r}"
        )
    source_configs = _get_optional(config, "data_sources", dict)
    if not source_configs:
        raise SettingsError("data_sources is absent or empty")
    min_rows = _get_optional(config, "min_data_points", int, DEFAULT_MIN_ROWS)
    if min_rows.bit_length() > 63:
        raise SettingsError("min_data_points is out of range")
    return RunSettings(
        sources=[
            _parse_source(name, source_config)
            for name, source_config in source_configs.items()
        ],
        processing_mode=mode,
        specific_sources=_get_string_list(config, "specific_sources") or [],
        start_date=_get_date(config, "start_date") or DEFAULT_START_DATE,
        end_date=_get_date(config, "end_date"),
        min_data_points=min_rows,
    )


def parse_pacing(text: str) -> dict[str, int | float]:
    """Validate JSON settings and return keyword arguments for ``RateLimitPolicy``. An ``end_date`` is rejected."""
    if parse_settings(text).end_date is not None:
        raise SettingsError(
            "a download fetches whole histories; give end_date to the ingest instead"
        )
    config = json.loads(text)
    rate_limit_settings = {
        key: config[key] for key in _PACING_KEYS if config.get(key) is not None
    }
    for key, value in rate_limit_settings.items():
        _, allowed_types, min_value = _PACING_KEYS[key]
        if type(value) not in allowed_types or value < min_value:
            raise SettingsError(
                f"{key} must be a number of at least {min_value}, not {value!r}"
            )
    return {_PACING_KEYS[key][0]: value for key, value in rate_limit_settings.items()}


def _parse_source(name: str, config: Any) -> SourceSettings:
    if not isinstance(config, dict):
        raise SettingsError(f"source {name!r} is not a JSON object")
    try:
        return SourceSettings(
            source_name=name,
            file_path=_get_required(config, "file"),
            ticker_column=_get_required(config, "ticker_column"),
            description=_get_required(config, "description"),
            output_dir=_get_required(config, "output_dir"),
            enabled=_get_optional(config, "enabled", bool, True),
            filter_column=_get_optional(config, "filter_column", str),
            filter_values=_get_string_list(config, "filter_values"),
        )
    except SettingsError as error:
        raise SettingsError(f"source {name!r}: {error}") from error


def _get_optional(
    config: dict, key: str, expected_type: type, default: Any = None
) -> Any:
    value = config.get(key)
    if value is None:
        return default
    if type(value) is not expected_type:
        raise SettingsError(
            f"{key} must be of type {expected_type.__name__}, not {type(value).__name__}"
        )
    return value


def _get_required(config: dict, key: str) -> str:
    value = _get_optional(config, key, str)
    if value is None:
        raise SettingsError(f"{key} is missing")
    return value


def _get_string_list(config: dict, key: str) -> list[str] | None:
    values = _get_optional(config, key, list)
    if values and not all(isinstance(value, str) for value in values):
        raise SettingsError(f"{key} must hold only text")
    return values


def _get_date(config: dict, key: str) -> date | None:
    text = _get_optional(config, key, str)
    try:
        return None if text is None else parse_date(text)
    except ValueError as error:
        raise SettingsError(f"{key}: {error}") from error
