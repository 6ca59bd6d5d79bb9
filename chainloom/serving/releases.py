"""Blue-green releases of served tables, with no downtime for readers."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from chainloom.plans.backfill import BatchCheckpoint
from chainloom.quality.parity import compare_tables
from chainloom.settings import FLOOR
from chainloom.sources.journal import Journal
from chainloom.sources.tables import DatePartitionedTable
from chainloom.sources.window import DateWindow


class ParityError(RuntimeError):
    """Raised when a version differs from its source and must not be published."""

    def __init__(self, version: int, days: list[date]) -> None:
        formatted_days = ", ".join(map(str, days))
        super().__init__(
            f"version {version} differs from its source on {formatted_days}"
        )
        self.days = days


class VersionedTable:
    """Versioned copies of ``source``, with one version live at a time.

    A new version is backfilled alongside the live one and published with a single journal record,
    so the cutover is atomic for readers. Previous versions are retained for rollback.
    """

    def __init__(
        self,
        source: DatePartitionedTable,
        base_path: str,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        floor: date = FLOOR,
    ) -> None:
        self._source = source
        self._spark = source.spark
        self._folder = base_path
        self._key = key
        self._sort_by = sort_by
        self._floor = floor
        self._swaps = Journal(self._spark, f"{base_path}/live")

    def version(self, version: int) -> DatePartitionedTable:
        """Return the table for the given version."""
        return DatePartitionedTable(
            self._spark, f"{self._folder}/v{version}", self._sort_by, floor=self._floor
        )

    def _lineage(self) -> list[int]:
        """Return the versions available for rollback, followed by the live version."""
        record = self._swaps.latest()
        return record["versions"] if record else []

    @property
    def live_version(self) -> int | None:
        """The version currently served to readers, or None if nothing is published."""
        lineage = self._lineage()
        return lineage[-1] if lineage else None

    def read(self) -> DataFrame:
        """Read the live version."""
        version = self.live_version
        if version is None:
            raise FileNotFoundError(f"no version has been published in {self._folder}")
        return self.version(version).read()

    def _progress(self, version: int) -> BatchCheckpoint:
        return BatchCheckpoint(self._spark, f"{self._folder}/fills/v{version}")

    def _unpublished(self, version: int) -> DatePartitionedTable:
        if version in self._lineage():
            raise ValueError(
                f"version {version} has been published and must not change"
            )
        return self.version(version)

    def fill(
        self,
        version: int,
        columns: Sequence[str],
        window: DateWindow,
        days_per_batch: int = 1,
        max_batches: int | None = None,
    ) -> None:
        """Backfill ``columns`` from the source over ``window``, skipping completed batches."""
        table = self._unpublished(version)

        def copy_batch(batch: DateWindow) -> None:
            table.replace_window(
                self._source.read_window(batch).select(*columns), batch
            )

        batches = window.not_before(self._floor).split(days_per_batch)
        self._progress(version).run(batches, copy_batch, max_batches)

    def refill(self, version: int, days: Sequence[date]) -> None:
        """Reload the given date partitions, such as those reported by a :class:`ParityError`."""
        table = self._unpublished(version)
        table.replace_only(
            self._source.read_partitions(days).select(table.schema.names), days
        )

    def verify(self, version: int, window: DateWindow) -> None:
        """Raise :class:`ParityError` if row counts, checksums or keys differ from the source."""
        target_df = self.version(version).read_window(window)
        source_df = self._source.read_window(window).select(target_df.columns)
        mismatched_df = compare_tables(source_df, target_df, self._key).filter(
            "NOT is_equal"
        )
        if days := sorted(
            row.block_date for row in mismatched_df.select("block_date").collect()
        ):
            raise ParityError(version, days)

    def publish(self, version: int) -> None:
        """Verify the backfill, catch up on newer source partitions, and make the version live."""
        completed_batches = self._progress(version).finished()
        if not completed_batches:
            raise ValueError(f"version {version} has not been filled")
        backfill_end = max(batch.end for batch in completed_batches)
        self.verify(version, DateWindow(self._floor, backfill_end))

        if new_days := [day for day in self._source.days() if day >= backfill_end]:
            gap = DateWindow(backfill_end, new_days[-1] + timedelta(days=1))
            self.fill(version, self.version(version).schema.names, gap, len(gap.days()))
            self.verify(version, gap)
        if version != self.live_version:
            self._swaps.append({"versions": [*self._lineage(), version]})

    def roll_back(self) -> int:
        """Roll back to the previously published version and return its number."""
        previous_versions = self._lineage()[:-1]
        if not previous_versions:
            raise ValueError("there is no earlier version to roll back to")
        self._swaps.append({"versions": previous_versions})
        return previous_versions[-1]
