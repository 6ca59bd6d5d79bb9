"""Access to the raw tables of a chain extract."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chainloom.sources.schemas import SOURCE_SCHEMAS
from chainloom.sources.seeds import SEED_KEYS, read_seed_csv
from chainloom.sources.window import EARLIEST_DAY, DateWindow

_TIME_COLUMNS = {
    "entity_tags": "polled_at",
    "book_events": "event_time",
    "book_quotes": "quoted_at",
}


@dataclass(frozen=True)
class Inputs:
    """Input configuration for a query. With only ``folder`` set, all data is read unfiltered."""

    folder: str
    start: date | None = None
    end: date | None = None
    """Limits reads to dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    floor: date | None = None
    """Overrides the earliest date the models cover."""
    seeds: str | None = None
    tables: str | None = None
    """A store of models materialized by earlier runs, to read instead of recomputing them."""

    @classmethod
    def of(cls, source: Source) -> Inputs:
        """Normalize ``source`` to an :class:`Inputs` instance."""
        return source if isinstance(source, Inputs) else cls(source)

    @property
    def days(self) -> DateWindow | None:
        """The date window to read, or None if unbounded."""
        return (
            DateWindow(self.start or EARLIEST_DAY, self.end)
            if self.start or self.end
            else None
        )


Source = str | Inputs


@dataclass(frozen=True)
class Extract:
    """A directory with one Parquet file or subdirectory, ``<table>.parquet``, per raw table.

    ``loaded_before`` excludes rows loaded at or after that timestamp, so a run stays reproducible
    as new data arrives. If ``seeds`` is set, the two whitelists are read from ``<table>.csv`` in
    that directory instead. ``days`` restricts reads to a date window.
    """

    spark: SparkSession
    root: str
    loaded_before: datetime | None = None
    seeds: str | None = None
    days: DateWindow | None = None

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Extract:
        """Open the extract described by ``source``."""
        inputs = Inputs.of(source)
        return cls(spark, inputs.folder, seeds=inputs.seeds, days=inputs.days)

    def with_history(self) -> Extract:
        """Return a copy that includes all earlier dates, for facts that remain valid over time."""
        return replace(self, days=self.days and DateWindow(EARLIEST_DAY, self.days.end))

    def read(self, table: str, window: DateWindow | None = None) -> DataFrame:
        """Read a raw table with its declared schema, optionally filtered to ``window``."""
        if self.seeds and table in SEED_KEYS:
            return read_seed_csv(self.spark, table, f"{self.seeds}/{table}.csv")
        df = self.spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
            f"{self.root}/{table}.parquet"
        )
        if self.loaded_before and "loaded_at" in df.columns:
            df = df.filter(col("loaded_at") < self.loaded_before)
        if self.days and table not in SEED_KEYS:
            df = self.days.apply(df, _TIME_COLUMNS.get(table, "block_timestamp"))
        return window.apply(df) if window else df
