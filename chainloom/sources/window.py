"""UTC date ranges used to read and overwrite tables in whole days."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from chainloom.functions.times import midnight, utc_date

DAY_COLUMN = "block_date"

# A window starting on this date covers the full history.
EARLIEST_DAY = date(1970, 1, 1)


@dataclass(frozen=True)
class DateWindow:
    """The half-open date range ``[start, end)``, unbounded if ``end`` is None."""

    start: date
    end: date | None = None

    def __post_init__(self) -> None:
        if self.end is not None and self.end < self.start:
            raise ValueError(
                f"window ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def lookback(cls, run_at: datetime, days: int) -> DateWindow:
        """Return an unbounded window starting ``days`` days before ``run_at``.

        The start is truncated to a UTC date because overwrites replace whole days.
        """
        return cls((run_at.astimezone(UTC) - timedelta(days=days)).date())

    def not_before(self, floor: date) -> DateWindow:
        """Return this window clamped to dates on or after ``floor``. The result may be empty."""
        return DateWindow(max(self.start, floor), self.end and max(self.end, floor))

    def with_lead_in(self, days: int) -> DateWindow:
        """Return this window extended back by ``days`` days, for metrics with a lookback period."""
        return DateWindow(self.start - timedelta(days=days), self.end)

    def days(self) -> list[date]:
        """Return every date in the window, which must be bounded."""
        if self.end is None:
            raise ValueError(f"the window {self} has no end")
        return [
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        ]

    def split(self, days: int) -> list[DateWindow]:
        """Split into consecutive windows of ``days`` days. The last may be shorter."""
        if days < 1:
            raise ValueError("each part needs at least one day")
        starts = self.days()[::days]
        return [
            DateWindow(start, end)
            for start, end in zip(starts, [*starts[1:], self.end])
        ]

    def __contains__(self, day: date) -> bool:
        return self.start <= day and (self.end is None or day < self.end)

    def __str__(self) -> str:
        return f"[{self.start}, {self.end or 'open'})"

    def holds_day(self, day: Column) -> Column:
        """Return a predicate that checks whether a date column falls within the window."""
        on_or_after_start = day >= self.start
        return on_or_after_start & (day < self.end) if self.end else on_or_after_start

    def apply(self, rows: DataFrame, time_column: str = "block_timestamp") -> DataFrame:
        """Filter ``rows`` to the window.

        Spark doesn't derive a partition filter from a timestamp filter, so both are applied to
        date-partitioned tables.
        """
        rows = rows.filter(col(time_column) >= midnight(self.start))
        if self.end:
            rows = rows.filter(col(time_column) < midnight(self.end))
        if DAY_COLUMN in rows.columns:
            rows = rows.filter(self.holds_day(col(DAY_COLUMN)))
        return rows


def get_distinct_days(
    rows: DataFrame, time_column: str = "block_timestamp"
) -> set[date]:
    """Return the distinct UTC dates in ``time_column``."""
    return {day for (day,) in rows.select(utc_date(time_column)).distinct().collect()}


def on_days(rows: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter ``rows`` to ``days``, pruning partitions where possible and row groups otherwise."""
    if not days:
        return rows.limit(0)
    day = col(DAY_COLUMN) if DAY_COLUMN in rows.columns else utc_date("block_timestamp")
    return (
        DateWindow(min(days), max(days) + timedelta(days=1))
        .apply(rows)
        .filter(day.isin(*days))
    )
