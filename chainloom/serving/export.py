"""Incremental export of a table's date partitions to its serving copy."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from chainloom.functions.times import midnight, utc_date
from chainloom.sources.journal import Journal, Record
from chainloom.sources.tables import DatePartitionedTable
from chainloom.sources.window import EARLIEST_DAY, DateWindow

SERVED_LABEL_COLUMNS = """
    trader_hour_id block_timestamp address value_usd alpha_24 beta_24 sharpe_24
""".split()


class WatermarkExport:
    """An incrementally synced serving copy of ``source``, sorted for lookups.

    The watermark is the latest exported date. It is committed only after that partition is
    written, and each sync overwrites whole partitions, so a failed sync is safe to retry.
    """

    def __init__(
        self,
        source: DatePartitionedTable,
        base_path: str,
        columns: Sequence[str] = tuple(SERVED_LABEL_COLUMNS),
        sort_by: Sequence[str] = ("address",),
    ) -> None:
        self._source = source
        self._columns = columns
        self._served = DatePartitionedTable(
            source.spark, f"{base_path}/table", sort_by, source.time_column
        )
        self._syncs = Journal(source.spark, f"{base_path}/syncs")

    def sync(self, run_at: datetime, changed_from: date = date.max) -> Record:
        """Export the watermark partition, which may have been incomplete, and all later ones.

        If earlier source partitions were rebuilt, pass the first such date as ``changed_from``.
        Returns the sync record, whose ``freshness_seconds`` is ``run_at`` minus the watermark.
        """
        last_sync = self._syncs.latest() or {"sync_number": 0, "watermark": None}
        sync_number = last_sync["sync_number"] + 1
        watermark = last_sync["watermark"] and date.fromisoformat(
            last_sync["watermark"]
        )
        window = DateWindow(min(watermark or EARLIEST_DAY, changed_from))
        source_df = self._source.read_window(window).select(*self._columns)
        export_df = source_df.withColumn("sync_number", lit(sync_number))
        self._served.replace_window(export_df, window, rebalance=False)

        served_df = self._served.read_window(window)
        (max_date,) = served_df.select(
            utc_date(F.max(self._source.time_column))
        ).first()
        watermark = max_date or watermark
        self._syncs.append(
            {
                "sync_number": sync_number,
                "run_at": run_at,
                "watermark": watermark,
                "freshness_seconds": watermark
                and (run_at - midnight(watermark)).total_seconds(),
            }
        )
        return self._syncs.latest()

    def history(self) -> list[Record]:
        """Return the records of all completed syncs."""
        return self._syncs.records()

    def read(self) -> DataFrame:
        """Read the serving copy. ``sync_number`` is the sync that last wrote a row's partition."""
        return self._served.read()
