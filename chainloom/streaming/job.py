"""Base class and shared helpers for streaming jobs.

Chain data can arrive days late and no row may be dropped, so a watermark could never safely evict
streaming state. These jobs therefore run stateless streams and keep processed records in
date-partitioned tables. Each micro-batch reads only the partitions it affects and is idempotent,
which together with Spark's checkpointing gives exactly-once results. Batches append small files, so
the most recent partitions are compacted periodically.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chainloom.sources.schemas import SOURCE_SCHEMAS
from chainloom.sources.scratch import materialize, scratch_scope
from chainloom.sources.tables import DatePartitionedTable
from chainloom.sources.window import DateWindow

BATCHES_PER_COMPACTION = 360
COMPACTED_DAYS = 2


def read_source_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``folder`` using the schema of the raw table ``table``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        appended_tables: Sequence[DatePartitionedTable],
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._appended = appended_tables

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. After a failure, it is replayed with the same id."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def compact(self, n_days: int = COMPACTED_DAYS) -> None:
        """Compact the small files in the latest ``n_days`` partitions of each appended table."""
        for table in self._appended:
            if days := table.days()[-n_days:]:
                table.compact(DateWindow(days[0]))

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        With a trigger ``interval`` it runs indefinitely; otherwise it stops once caught up.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(materialize(batch_df, reader=self.spark), batch_id)
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                self.compact()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data available since the last checkpoint, blocking until done."""
        self.start(stream_df).awaitTermination()
