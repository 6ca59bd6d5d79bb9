"""Build validated hourly trader labels from raw logs, transactions and transfers.

A single entry point handles daily runs, backfills, full refreshes and restarts. Each table is built
from its stored upstream tables and overwrites whole daily partitions, so runs are idempotent.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import approx_count_distinct, xxhash64

from chainloom.dex import bars, pricing, swaps, trades
from chainloom.holdings import balances, transfers
from chainloom.operators.placement import repartition_by_keys
from chainloom.performance import portfolio, trailing
from chainloom.plans.models import ModelOptions
from chainloom.plans.warehouse import MODEL_TABLES, STAGES, Warehouse, selected_tables
from chainloom.session import map_concurrently
from chainloom.settings import LOOKBACK_DAYS
from chainloom.sources.extract import Extract
from chainloom.sources.scratch import scratch_scope
from chainloom.sources.window import DateWindow, get_distinct_days

log = logging.getLogger(__name__)

# Steps are listed in dependency order. Tables within a step are built concurrently.
BUILD_STEPS = [
    ["decode_swaps"],
    ["balance_deltas"],
    ["trades"],
    ["prices"],
    ["bars_1min", "bars_1h"],
    ["token_prices_1h"],
    ["balances"],
    ["smart_traders"],
]

# Tables already clustered by day: computed in date order, or row by row from daily partitions.
TABLES_BUILT_BY_DAY = {"trades", "prices", "balances"}

# One day covers the 23 preceding hours of a trailing window plus the lagged hour before them.
WARMUP_DAYS = 1

# A task whose rows span all days writes one file per day. Above this limit, rebalance first.
MAX_FILES_PER_TASK = 31


@dataclass(frozen=True)
class RunRequest:
    """Parameters for a pipeline run. The defaults describe the daily run."""

    stages: Sequence[str] = STAGES
    full_refresh: bool = False
    """Overwrite each table entirely instead of only the partitions in the window."""
    start: date | None = None
    end: date | None = None
    """If either bound is set, the days in ``[start, end)`` are rebuilt and no lookback applies."""
    run_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    lookback_days: int = LOOKBACK_DAYS
    select: Sequence[str] = tuple(MODEL_TABLES)
    """The models to rebuild: ``name``, ``+name`` with upstream, ``name+`` with downstream."""

    def __post_init__(self) -> None:
        if unknown := set(self.stages) - set(STAGES):
            raise ValueError(f"unknown stages: {', '.join(sorted(unknown))}")

    def tables(self) -> set[str]:
        """Return the selected models that belong to the requested stages."""
        selected = set().union(*map(selected_tables, self.select))
        return {name for name in selected if MODEL_TABLES[name].stage in self.stages}

    def window(self, floor_date: date, is_first_build: bool = False) -> DateWindow:
        """Return the date window to rebuild. Like a full refresh, a first build has no lookback."""
        if self.start or self.end or self.full_refresh or is_first_build:
            return DateWindow(self.start or date.min, self.end).not_before(floor_date)
        return DateWindow.lookback(self.run_at, self.lookback_days).not_before(
            floor_date
        )


@dataclass(frozen=True)
class RunReport:
    """The date window rebuilt for each table and the results of the data quality checks."""

    windows: dict[str, DateWindow]
    checks: list[Row]

    @property
    def failures(self) -> list[Row]:
        """The failed checks."""
        return [check for check in self.checks if not check.passed]

    @property
    def ok(self) -> bool:
        """Whether every check passed."""
        return not self.failures


class TableBuilder:
    """Computes a date window of any model table from the sources and stored upstream tables."""

    def __init__(
        self,
        extract: Extract,
        warehouse: Warehouse,
        options: ModelOptions = ModelOptions(),
    ) -> None:
        self._extract = extract
        self._warehouse = warehouse
        self._options = options

    def rows(self, name: str, window: DateWindow) -> DataFrame:
        """Compute the rows of table ``name`` for ``window``."""
        read = self._warehouse.read
        match name:
            case "decode_swaps":
                logs = self._extract.read("chain_logs", window)
                transactions = self._extract.read("chain_transactions", window)
                pool_whitelist = self._warehouse.seed("pool_whitelist").read()
                return swaps.decode_swaps(logs, transactions, pool_whitelist)
            case "balance_deltas":
                token_transfers = self._extract.read("token_transfers", window)
                legs = transfers.build_transfer_legs(
                    transfers.get_listed_transfers(token_transfers, self._tokens)
                )
                watchlist = swaps.watchlist(read("decode_swaps"), self._options.roles)
                return transfers.balance_deltas(
                    legs, watchlist, self._options.delta_grain
                )
            case "trades":
                return trades.trades(
                    read("decode_swaps", window), self._warehouse.pools()
                )
            case "prices":
                return trades.prices(read("trades", window))
            case "bars_1min":
                return bars.minute_bars(read("prices", window))
            case "bars_1h":
                return bars.hourly_bars(read("prices", window))
            case "token_prices_1h":
                return pricing.compute_hourly_token_prices(
                    read("bars_1h", window), self._tokens
                )
            case "balances":
                deltas = read("balance_deltas")
                prices = self._valuation_prices()
                return balances.compute_hourly_balances(
                    deltas, self._tokens, prices, by_day=True
                )
            case "smart_traders":
                stored_balances = read("balances", window.with_lead_in(WARMUP_DAYS))
                holdings = repartition_by_keys(
                    stored_balances,
                    "address",
                    n_rows=self._address_hours(stored_balances),
                )
                prices = self._valuation_prices()
                returns = portfolio.portfolio_returns(
                    holdings, prices, self._options.benchmark
                )
                return window.apply(
                    trailing.compute_trader_metrics(
                        returns, self._options.pairwise_beta
                    )
                )
        raise KeyError(name)

    def needs_rebalance(self, name: str, window: DateWindow) -> bool:
        """Return whether :meth:`rows` output needs repartitioning by day to avoid small files."""
        if name == "decode_swaps":
            return (
                len(get_distinct_days(self._extract.read("chain_logs", window)))
                > MAX_FILES_PER_TASK
            )
        if name == "smart_traders":
            days = self._warehouse.table("balances").days()
            return sum(day in window for day in days) > MAX_FILES_PER_TASK
        return name not in TABLES_BUILT_BY_DAY

    def _address_hours(self, stored_balances: DataFrame) -> int:
        """Estimate the row count of ``stored_balances`` after aggregating by address and hour."""
        deltas = self._warehouse.read("balance_deltas")
        keys = "address", xxhash64(*transfers.HOLDING_KEY)
        n_addresses, n_holdings = deltas.select(
            *map(approx_count_distinct, keys)
        ).first()
        return stored_balances.count() * n_addresses // max(n_holdings, 1)

    @cached_property
    def _tokens(self) -> DataFrame:
        return self._warehouse.tokens()

    def _valuation_prices(self) -> DataFrame:
        read = self._warehouse.read
        return self._options.valuation_prices(
            read("token_prices_1h"), read("balance_deltas")
        )


def build_tables(
    extract: Extract,
    warehouse: Warehouse,
    request: RunRequest,
    options: ModelOptions = ModelOptions(),
) -> dict[str, DateWindow]:
    """Rebuild the requested tables in dependency order and return the window rebuilt for each.

    Only the bronze stage reads the extract. An error aborts the run, but tables that were already
    written are kept.
    """
    builder = TableBuilder(extract, warehouse, options)

    def build_table(name: str) -> tuple[str, DateWindow]:
        requested_window = request.window(
            warehouse.floor, is_first_build=not warehouse.has(name)
        )
        window = (
            DateWindow(warehouse.floor)
            if MODEL_TABLES[name].is_cumulative
            else requested_window
        )
        log.info("building %s for %s", name, window)
        overwrite_window = None if request.full_refresh else window
        with scratch_scope():
            df = builder.rows(name, window)
            rebalance = builder.needs_rebalance(name, window)
            warehouse.write(name, df, overwrite_window, request.run_at, rebalance)
        return name, window

    tables = request.tables()
    warehouse.require_settings(
        replace(options, floor=warehouse.floor).as_record(),
        replaces_all=request.full_refresh and tables == set(MODEL_TABLES),
    )
    if any(MODEL_TABLES[name].stage == "bronze" for name in tables):
        warehouse.load_whitelists(extract)
    windows: dict[str, DateWindow] = {}
    for step in BUILD_STEPS:
        step_tables = [name for name in step if name in tables]
        windows.update(map_concurrently(warehouse.spark, build_table, step_tables))
    return windows


def run_labels(
    extract: Extract,
    warehouse: Warehouse,
    request: RunRequest,
    options: ModelOptions = ModelOptions(),
    publish: Callable[[RunReport], None] | None = None,
) -> RunReport:
    """Build the tables, run the data quality checks, and call ``publish`` only if all pass.

    Failed checks do not roll back the written tables.
    """
    windows = build_tables(extract, warehouse, request, options)
    with scratch_scope():
        report = RunReport(windows, warehouse.check().collect())
    for check in report.failures:
        log.error("%s.%s fails %s: %s failures", *check[:4])
    if report.ok and publish:
        publish(report)
    return report
