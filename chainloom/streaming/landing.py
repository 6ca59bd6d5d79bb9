"""Exactly-once ingestion of raw logs from a live feed, with backfill from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, length, lit

from chainloom.functions.chain import LOG_KEY, sum_or_zero
from chainloom.functions.times import utc_date
from chainloom.sources.tables import DatePartitionedTable
from chainloom.sources.window import DAY_COLUMN
from chainloom.streaming.job import StreamJob


class RawLogStream(StreamJob):
    """Ingests all logs as is, including removed and malformed ones, tagged with an ``origin``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._logs = DatePartitionedTable(
            spark, f"{folder}/chain_logs.parquet", ["block_number", "log_index"]
        )
        super().__init__(spark, folder, [self._logs])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._land(batch_df, "feed")

    def backfill(self, archived_logs: DataFrame) -> None:
        """Insert archived logs missing from the table. Run only while the stream is stopped."""
        self._land(archived_logs, "archive")

    def _land(self, logs: DataFrame, origin: str) -> None:
        tagged_logs = logs.drop(DAY_COLUMN).withColumn("origin", lit(origin))
        self._logs.insert_missing(tagged_logs, LOG_KEY)

    def read(self) -> DataFrame:
        return self._logs.read()

    def daily_summary(self) -> DataFrame:
        """Return daily ingestion statistics, including the number of backfilled logs."""
        return (
            self.read()
            .groupBy(utc_date("block_timestamp").alias(DAY_COLUMN))
            .agg(
                count("*").alias("n_logs"),
                count_if("removed").alias("n_removed"),
                expr("count_if(origin = 'archive') AS n_from_archive"),
                F.min("block_number").alias("first_block"),
                F.max("block_number").alias("last_block"),
                sum_or_zero(length("data")).alias("data_chars"),
            )
        )
