"""Incremental daily balances that build on the previous day's close instead of a full replay."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, expr, lit

from chainloom.functions import exact
from chainloom.functions.times import DAY, midnight, utc_date
from chainloom.holdings.history import compute_daily_changes
from chainloom.holdings.transfers import (
    HOLDING_KEY,
    get_listed_transfers,
    build_transfer_legs,
)
from chainloom.operators.grid import fill_forward, zero_if_filled, table_max
from chainloom.operators.ordered import before_row, up_to_row
from chainloom.operators.placement import prepare_lookup, repartition_by_keys
from chainloom.sources.scratch import materialize
from chainloom.sources.tables import DatePartitionedTable
from chainloom.sources.window import DAY_COLUMN, EARLIEST_DAY, DateWindow

BALANCE_COLUMNS = [DAY_COLUMN, *HOLDING_KEY, "opening_raw", "delta_raw", "closing_raw"]


class DailyBalances:
    """Persisted daily opening and closing balances of watchlist addresses, starting at ``floor``.

    History before ``floor`` is replayed once. Each later run reads only the transfers in its date
    window and the previous day's closing balances. Closing balances are stored as wide integers,
    so results do not depend on how the date range is split across runs.

    Opening balances and a sparse ledger of daily changes are stored for all addresses. An address
    added to the watchlist later is initialized from these and has rows from that run's window on.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        tokens: DataFrame,
        watchlist: DataFrame,
        floor: date,
    ) -> None:
        self._tokens = tokens
        self._watchlist = watchlist
        self._floor = floor
        self._opening = DatePartitionedTable(
            spark, f"{base_path}/opening", HOLDING_KEY, date_column=DAY_COLUMN
        )
        self._ledger = DatePartitionedTable(
            spark, f"{base_path}/ledger", HOLDING_KEY, time_column="day", floor=floor
        )
        self._days = DatePartitionedTable(
            spark, f"{base_path}/days", HOLDING_KEY, date_column=DAY_COLUMN, floor=floor
        )

    def seed(self, transfers: DataFrame) -> None:
        """Write the opening balances as of ``floor`` unless they already exist."""
        if self._opening.exists:
            return
        prior_changes = self._changes(transfers, DateWindow(EARLIEST_DAY, self._floor))
        opening_balances = prior_changes.groupBy(HOLDING_KEY).agg(
            exact.wide_sum("delta").alias("closing")
        )
        self._opening.replace(
            opening_balances.withColumn(DAY_COLUMN, lit(_day_before(self._floor)))
        )

    def advance(self, transfers: DataFrame, window: DateWindow) -> None:
        """Overwrite the date partitions in ``window``, through the last day with a leg if open-ended."""
        window = window.not_before(self._floor)
        self._ledger.replace_window(self._changes(transfers, window), window)
        prior_day, prior_balances = self._closing_before(window.start)
        # Backfill days that earlier runs may have skipped because they had no legs.
        window = DateWindow(prior_day + timedelta(days=1), window.end)
        changes = materialize(
            self._ledger.read_window(window).join(
                self._watchlist, "address", "left_semi"
            )
        )
        opening_balances = (
            prior_balances.join(self._watchlist, "address", "left_semi")
            .select(*HOLDING_KEY, col("closing").alias("delta"))
            .unionByName(self._newcomers(prior_balances, window.start))
            .withColumn("day", lit(midnight(prior_day)))
        )
        holding_window = Window.partitionBy(HOLDING_KEY).orderBy("day")
        sparse_balances = (
            repartition_by_keys(opening_balances.unionByName(changes), "address")
            .withColumn("opening", exact.wide_sum("delta", before_row(holding_window)))
            .withColumn("closing", exact.wide_sum("delta", up_to_row(holding_window)))
            .withColumns(
                {
                    f"{name}_raw": exact.narrow(name)
                    for name in ("opening", "delta", "closing")
                }
            )
        )
        last_day = coalesce(table_max(changes, "day"), lit(midnight(prior_day)))
        if window.end and any(day >= window.end for day in self._days.days()):
            last_day = lit(midnight(_day_before(window.end)))
        daily_balances = window.apply(
            fill_forward(sparse_balances, HOLDING_KEY, "day", DAY, last_day), "day"
        ).select(
            utc_date("day").alias(DAY_COLUMN),
            *HOLDING_KEY,
            expr("IF(age = 0, opening_raw, closing_raw) AS opening_raw"),
            zero_if_filled("delta_raw").alias("delta_raw"),
            "closing_raw",
            "closing",
        )
        self._days.replace_window(daily_balances, window)

    def read(self) -> DataFrame:
        """Return one row per holding and day, starting at ``floor`` or the holding's first leg."""
        return self._days.read().select(BALANCE_COLUMNS)

    def _changes(self, transfers: DataFrame, window: DateWindow) -> DataFrame:
        legs = build_transfer_legs(
            get_listed_transfers(window.apply(transfers), self._tokens)
        )
        return compute_daily_changes(legs.dropna(subset="delta_raw")).select(
            *HOLDING_KEY, "day", "delta"
        )

    def _newcomers(self, prior_balances: DataFrame, start: date) -> DataFrame:
        """Return balances before ``start``, as ``delta``, for watchlist addresses not in ``prior_balances``."""
        opening_balances = self._opening.read().select(
            *HOLDING_KEY, col("closing").alias("delta")
        )
        prior_changes = self._ledger.read_window(DateWindow(self._floor, start)).drop(
            "day"
        )
        new_addresses = prepare_lookup(
            self._watchlist.join(prior_balances, "address", "left_anti")
        )
        new_address_deltas = opening_balances.unionByName(prior_changes).join(
            new_addresses, "address", "left_semi"
        )
        return new_address_deltas.groupBy(HOLDING_KEY).agg(
            exact.wide_sum("delta").alias("delta")
        )

    def _closing_before(self, start: date) -> tuple[date, DataFrame]:
        """Return the latest non-empty day before ``start`` and its rows, or the opening balances."""
        for day in reversed([day for day in self._days.days() if day < start]):
            balances = self._days.read_window(DateWindow(day, day + timedelta(days=1)))
            if not balances.isEmpty():
                return day, balances
        return _day_before(self._floor), self._opening.read()


def _day_before(day: date) -> date:
    return day - timedelta(days=1)
