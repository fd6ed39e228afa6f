"""Lineage metadata added to a run's output rows. It is always passed in explicitly, so reruns are deterministic."""

import re
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(value: date | str) -> date:
    """Parse a YYYY-MM-DD string, raising ``ValueError`` if it is invalid. Dates are returned unchanged."""
    if isinstance(value, date):
        return value
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"{value!r} is not a date of the form YYYY-MM-DD")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a day of the calendar") from error


@dataclass(frozen=True)
class LineageMetadata:
    """The download date, transform date and feed version of a run's data."""

    download_date: date
    transform_date: date
    feed_version: str

    @classmethod
    def on(
        cls,
        run_date: date | str,
        download_date: date | str | None = None,
        feed_version: str = "unknown",
    ) -> Self:
        """Validate the dates and build the metadata for a run. ``download_date`` defaults to ``run_date``."""
        run_day = parse_date(run_date)
        return cls(
            run_day if download_date is None else parse_date(download_date),
            run_day,
            feed_version,
        )

    def columns(self) -> dict[str, Column]:
        """Return the metadata as literal columns."""
        return {
            "download_date": F.lit(self.download_date),
            "transform_date": F.lit(self.transform_date),
            "feed_version": F.lit(self.feed_version),
        }
