"""Resumable backfills that process long date ranges in batches."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from chainloom.functions.times import utc_date
from chainloom.plans.label_run import TableBuilder
from chainloom.plans.warehouse import Warehouse
from chainloom.sources.extract import Extract
from chainloom.sources.journal import Journal
from chainloom.sources.window import DateWindow

log = logging.getLogger(__name__)

# These tables have no cross-day dependencies, so they can be backfilled in arbitrary batches.
PRICE_TABLES = ("decode_swaps", "trades", "prices", "bars_1h", "token_prices_1h")


class BatchCheckpoint:
    """A durable checkpoint of the date windows that a batch job has completed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._journal = Journal(spark, path)

    def finished(self) -> list[DateWindow]:
        """Return the completed batches in completion order."""
        return [
            DateWindow(
                date.fromisoformat(record["start"]), date.fromisoformat(record["end"])
            )
            for record in self._journal.records()
        ]

    def run(
        self,
        batches: Sequence[DateWindow],
        process_batch: Callable[[DateWindow], None],
        max_batches: int | None = None,
    ) -> list[DateWindow]:
        """Process and return up to ``max_batches`` batches that contain an unprocessed day.

        A batch is checkpointed only after ``process_batch`` returns, so an interrupted batch is
        retried on the next run.
        """
        completed_days = {day for batch in self.finished() for day in batch.days()}
        pending = [
            batch for batch in batches if not completed_days.issuperset(batch.days())
        ][:max_batches]
        for batch in pending:
            log.info("starting batch %s", batch)
            process_batch(batch)
            self._journal.append({"start": batch.start, "end": batch.end})
        return pending


class PriceBackfill:
    """A named backfill of the price tables. Use a new name to reprocess the same days."""

    def __init__(
        self, extract: Extract, warehouse: Warehouse, name: str = "prices"
    ) -> None:
        self._extract = extract
        self._warehouse = warehouse
        self._builder = TableBuilder(extract, warehouse)
        self._progress = BatchCheckpoint(
            warehouse.spark, warehouse.path(f"_backfills/{name}")
        )

    def run(
        self, window: DateWindow, days_per_batch: int, max_batches: int | None = None
    ) -> list[DateWindow]:
        """Backfill the pending batches in ``window``, clamped to the warehouse's floor date."""
        batches = window.not_before(self._warehouse.floor).split(days_per_batch)
        if not self._progress.finished():
            self._warehouse.load_whitelists(self._extract)
        return self._progress.run(batches, self._fill, max_batches)

    def _fill(self, batch: DateWindow) -> None:
        for name in PRICE_TABLES:
            self._warehouse.write(name, self._builder.rows(name, batch), batch)

    def read(self, name: str) -> DataFrame:
        """Read a table and add ``batch_start``, the start date of the batch that wrote each row."""
        day = utc_date("block_timestamp")
        batches_newest_first = reversed(self._progress.finished())
        batch_starts = [
            when(batch.holds_day(day), batch.start) for batch in batches_newest_first
        ]
        return self._warehouse.read(name).withColumn(
            "batch_start", coalesce(*batch_starts, lit(None).cast("date"))
        )
