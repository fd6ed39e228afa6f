"""Streaming jobs that process feed rows. Rows are never dropped for arriving late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from candlemill.functions.prices import HAS_OHLC_VIOLATION, count_nulls
from candlemill.functions.sql import columns, sql_literal_list
from candlemill.layout import INGEST_TYPES, OHLCV, VALUE_TYPES, conform_to_schema
from candlemill.operators import cleaning, stored
from candlemill.operators.history import normalize_feed
from candlemill.operators.stored import DAY_KEY, HISTORY_KEY
from candlemill.session import bounded_tasks, run_concurrently
from candlemill.sinks.scratch import materialize, persisted
from candlemill.sinks.table import Table
from candlemill.sources.settings import DEFAULT_MIN_ROWS
from candlemill.sources.tables import SCHEMAS
from candlemill.stamp import LineageMetadata
from candlemill.streaming.job import StreamJob

_BAR_TYPES = {"symbol": "string", "date": "date", **VALUE_TYPES}


class FeedJob(StreamJob):
    """Base class for jobs that stream feed rows from Parquet files, such as those in the download's landing folder."""

    def arrivals(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return (
            reader.schema(SCHEMAS["feed_bars"])
            .parquet(landing_dir)
            .filter("bar_ts IS NOT NULL")
        )


class BarAppender(FeedJob):
    """Appends the first bar that arrives for each symbol and date. Existing rows are never updated."""

    types = {
        "symbol": "string",
        "date": "date",
        "seq": "bigint",
        **VALUE_TYPES,
        "asset_type": "string",
        "download_date": "date",
    }

    def __init__(self, spark: SparkSession, root: str, stamp: LineageMetadata) -> None:
        super().__init__(spark, root)
        self.stamp = stamp
        self.bars = Table(spark, f"{self.root}/bars", self.types, cluster_by="symbol")

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        new_bars = cleaning.deduplicate_feed(batch_df).join(
            self.bars.read_around(batch_df), ["symbol", "date"], "left_anti"
        )
        with_lineage = new_bars.withColumns(
            {"asset_type": F.lit("stock"), **self.stamp.columns()}
        )
        self.bars.append(with_lineage.select(*self.types), label)

    def read(self) -> DataFrame:
        return self.bars.read()


class StoreUpdater(FeedJob):
    """Upserts feed rows into stored histories, keeping the latest row for each day regardless of arrival order."""

    types = {
        "data_source": "string",
        **_BAR_TYPES,
        "seq": "bigint",
        "fetched_at": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.store = Table(
            spark, f"{self.root}/store", self.types, DAY_KEY, cluster_by="symbol"
        )
        self.histories = Table(
            spark, f"{self.root}/histories", dict.fromkeys(HISTORY_KEY, "string")
        )

    def set_up(self, stored_bars: DataFrame) -> None:
        """Seed the store from ``stored_bars`` unless already seeded. Only these histories will receive updates."""
        run_concurrently(
            self.spark,
            lambda: self.store.replace(
                conform_to_schema(stored.stored_days(stored_bars), self.types), "setup"
            ),
            lambda: self.histories.replace(
                stored_bars.select(*HISTORY_KEY).distinct(), "setup"
            ),
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Upsert rows newer than those already applied. Any update overrides seed rows, so their files are skipped."""
        updates = stored.latest_feed_rows(batch_df, self.histories.read())
        applied = self.store.read_around(batch_df).filter("seq IS NOT NULL")
        keys_match = " AND ".join(f"new.{name} = old.{name}" for name in DAY_KEY)
        is_stale = F.expr(
            f"{keys_match} AND (old.fetched_at, old.seq) >= (new.fetched_at, new.seq)"
        )
        self.store.upsert(
            updates.alias("new").join(applied.alias("old"), is_stale, "left_anti"),
            label,
        )

    def read(self) -> DataFrame:
        return self.store.read()


class HistoryCleaner(FeedJob):
    """Maintains cleaned histories, revalidating a symbol whenever it receives new rows.

    Each micro-batch is stored as daily aggregates. These merge exactly, so the raw rows are never reread.
    """

    types = {
        **_BAR_TYPES,
        **{name: INGEST_TYPES[name] for name in cleaning.EXTENT_COLUMNS},
    }
    reject_types = {"symbol": "string", "reason": "string", "feed_rows": "bigint"}

    def __init__(
        self, spark: SparkSession, root: str, min_rows: int = DEFAULT_MIN_ROWS
    ) -> None:
        super().__init__(spark, root)
        self.min_rows = min_rows
        self.days = Table(
            spark,
            f"{self.root}/days",
            cleaning.DAY_TYPES,
            cluster_by="symbol",
            fold=cleaning.merge_days,
        )
        self.cleaned = Table(spark, f"{self.root}/cleaned", self.types, cleaning.SYMBOL)
        self.rejects = Table(
            spark, f"{self.root}/rejects", self.reject_types, cleaning.SYMBOL
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        with bounded_tasks(batch_df):
            appended = self.days.append(cleaning.deduplicate_feed(batch_df), label)
        batch_symbols = materialize(appended.select("symbol").distinct())
        candidates = self.days.read_around(batch_symbols)
        days = cleaning.merge_days(candidates).join(
            batch_symbols, "symbol", "left_semi"
        )
        with bounded_tasks(candidates), persisted(
            cleaning.validate_days(days, min_rows=self.min_rows)
        ) as validated:
            bars = cleaning.accepted_rows(validated).select(*self.types)
            run_concurrently(
                self.spark,
                lambda: self.cleaned.upsert(bars, label, also_clear=batch_symbols),
                lambda: self.rejects.upsert(
                    cleaning.rejected_symbols(validated),
                    label,
                    also_clear=batch_symbols,
                ),
            )

    def read(self) -> DataFrame:
        return self.cleaned.read()


class ProgressMonitor(FeedJob):
    """Maintains hourly metrics for a running download. Duplicate rows are counted once.

    A few columns of every row are stored, sorted by hour. A duplicate has the same hour as its original, so each
    micro-batch deduplicates against and reaggregates only the hours it affects (fewer than 9,000 per year).
    """

    row_types = {
        "hour": "int",
        "seq": "bigint",
        "symbol": "string",
        "is_incomplete": "boolean",
        "is_inconsistent": "boolean",
    }
    counts = {
        "bars": "count(*)",
        "symbols": "count(DISTINCT symbol)",
        "incomplete_bars": "count_if(is_incomplete)",
        "inconsistent_bars": "count_if(is_inconsistent)",
    }

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        metric_types = {
            "hour_start": "timestamp_ntz",
            **dict.fromkeys(self.counts, "bigint"),
        }
        self.received = Table(spark, f"{self.root}/received", self.row_types)
        self.figures = Table(
            spark, f"{self.root}/figures", metric_types, ["hour_start"]
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        rows = normalize_feed(batch_df).selectExpr(
            "24 * unix_date(date(fetched_at)) + hour(fetched_at) AS hour",
            "seq",
            "symbol",
            f"{count_nulls(OHLCV)} > 0 AS is_incomplete",
            f"{HAS_OHLC_VIOLATION} AS is_inconsistent",
        )
        batch_hours = [
            row.hour for row in rows.select("hour").dropna().distinct().collect()
        ]
        hour_filter = F.expr(f"hour IN ({sql_literal_list(batch_hours) or 'NULL'})")
        join_keys = list(self.row_types)
        new_rows = rows.distinct().join(
            self.received.read().filter(hour_filter), join_keys, "left_anti"
        )
        self.received.append(new_rows.sortWithinPartitions("hour"), label)

        hourly_metrics = (
            self.received.read()
            .filter(hour_filter)
            .groupBy("hour")
            .agg(*columns(**self.counts))
        )
        hour_start_expr = (
            "timestampadd(HOUR, hour, TIMESTAMP_NTZ '1970-01-01') AS hour_start"
        )
        self.figures.upsert(
            hourly_metrics.selectExpr(hour_start_expr, *self.counts), label
        )

    def read(self) -> DataFrame:
        return self.figures.read()
