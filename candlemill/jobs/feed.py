"""Jobs that process an entire feed without filtering by symbol list."""

from pyspark.sql import DataFrame

from candlemill.layout import VALUE_COLUMNS
from candlemill.operators import cleaning, history
from candlemill.session import bounded_tasks
from candlemill.sinks.runs import RunLog, publish
from candlemill.sources.settings import DEFAULT_MIN_ROWS


def clean_feed(
    feed: DataFrame, output_root: str, min_rows: int = DEFAULT_MIN_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Clean all symbols in one pass. Return the accepted bars and the rejected symbols with their reasons.

    Rows for rejected symbols remain in the run's ``days`` table for inspection.
    """
    run = RunLog(feed.sparkSession, output_root).begin()
    with bounded_tasks(feed):
        bars = run.write(
            "days",
            cleaning.validate_days(
                cleaning.deduplicate_feed(feed), min_rows=min_rows
            ).drop(*cleaning.EXTENT_COLUMNS),
        )
    rejects = run.write("rejects", cleaning.rejected_symbols(bars))
    run.commit()
    return (
        cleaning.accepted_rows(bars).select("symbol", "date", *VALUE_COLUMNS),
        rejects,
    )


def dedupe_feed(feed: DataFrame, output_root: str) -> DataFrame:
    """Write and return the first bar received per symbol and date, with details of the duplicates removed."""
    with bounded_tasks(feed):
        return publish(output_root, bars=cleaning.dedupe_report(feed))[0]


def merge_feed_responses(
    feed: DataFrame, fallback: DataFrame, output_root: str
) -> tuple[DataFrame, DataFrame]:
    """Select the longer of each symbol's two responses. Return the selections and the merged feed."""
    run = RunLog(feed.sparkSession, output_root).begin()
    choices = run.write("choices", history.choose_longest(feed, fallback))
    merged_feed = run.write("bars", history.chosen_rows(feed, fallback, choices))
    run.commit()
    return choices, merged_feed
