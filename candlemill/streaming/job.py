"""Base class for streaming jobs that read a landing folder and store their checkpoint next to their output.

Rows may arrive arbitrarily late, so no watermark could safely expire state. The streaming queries are therefore
stateless: each micro-batch is aggregated and then compared with the affected part of the job's own tables.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from candlemill.sinks.table import Table

# Cap the micro-batch size when processing a backlog, and never skip a file because of its age.
_SOURCE_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": 1024**4,
    "maxFileAge": "36500d",
}


class StreamJob(ABC):
    """Ingests files from a landing folder and its subfolders into tables under ``root``.

    The job can be stopped at any time; a new instance on the same root resumes without data loss or duplicates. A
    table is compacted once it has more than ``max_runs`` runs, which limits how many folders a micro-batch opens.
    """

    max_runs = 32

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def arrivals(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        """Return a streaming DataFrame of the rows in the landing folder."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch. Retries reuse ``label``, so pass it to every write for idempotency."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``), or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.arrivals(self.spark.readStream.options(**_SOURCE_OPTIONS), landing_dir)
            .writeStream.foreachBatch(self._step)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_dir: str) -> None:
        """Process all files that have arrived since the last checkpoint, blocking until done."""
        self.start(landing_dir).awaitTermination()

    def _step(self, batch_df: DataFrame, batch_id: int) -> None:
        self.absorb(batch_df, f"batch{batch_id}")
        for table in vars(self).values():
            if isinstance(table, Table) and len(table.runs.live()) > self.max_runs:
                table.compact()
