"""Core models for queries, derived from the raw tables or read from a built warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from chainloom.dex import bars, listings, pairs, pricing, swaps, trades
from chainloom.entities import tags
from chainloom.functions.times import DAY, HOUR, Grain
from chainloom.holdings import balances, transfers
from chainloom.operators.grid import table_max, table_min
from chainloom.operators.placement import prepare_lookup, repartition_by_keys
from chainloom.performance import portfolio, trailing
from chainloom.plans.warehouse import Warehouse
from chainloom.session import map_concurrently
from chainloom.settings import BENCHMARK_SYMBOL, FLOOR
from chainloom.sources.extract import Extract, Inputs, Source
from chainloom.sources.journal import Record
from chainloom.sources.scratch import materialize
from chainloom.sources.window import EARLIEST_DAY, DateWindow


@dataclass(frozen=True)
class ModelOptions:
    """Configuration for the hourly trader metrics."""

    floor: date = FLOOR
    """The earliest date to include."""
    roles: Sequence[str] = swaps.POOL_PARTY_COLUMNS
    """The swap columns containing the addresses whose balances are tracked."""
    delta_grain: Grain = DAY
    """Whether balance delta timestamps are truncated to the day or the hour."""
    carry_prices: bool = False
    """Whether to forward-fill missing hourly prices instead of leaving those hours unvalued."""
    pairwise_beta: bool = False
    """Whether beta uses only the hours in which both returns exist."""
    benchmark: str = BENCHMARK_SYMBOL

    def __post_init__(self) -> None:
        if self.delta_grain not in (HOUR, DAY):
            raise ValueError(
                "balances are hourly, so flows must be summed by hour or by day"
            )

    def as_record(self) -> Record:
        """Serialize these options as a warehouse settings record."""
        serialized = {"floor": str(self.floor), "delta_grain": self.delta_grain.name}
        return vars(self) | serialized | {"roles": sorted(self.roles)}

    def valuation_prices(self, token_prices: DataFrame, deltas: DataFrame) -> DataFrame:
        """Return the hourly prices used to value the balances built from ``deltas``."""
        if not self.carry_prices:
            return token_prices
        last_hour = table_max(deltas, "block_timestamp")
        return materialize(pricing.forward_fill_prices(token_prices, last_hour))


# The most accurate metrics: tracks signers, with hourly deltas and forward-filled prices.
SIGNER_OPTIONS = ModelOptions(
    roles=swaps.SIGNER_COLUMNS, delta_grain=HOUR, carry_prices=True, pairwise_beta=True
)

# For results that must match tables built without a floor date.
FULL_HISTORY_OPTIONS = ModelOptions(floor=EARLIEST_DAY)


class Models:
    """The models of one extract, each built on first access.

    Models are evaluated lazily so that Spark decodes only the columns a query needs. The
    exceptions are the small tables reused by the hourly grid, which are materialized once.
    """

    def __init__(
        self, extract: Extract, options: ModelOptions = ModelOptions()
    ) -> None:
        self.extract = extract
        self.options = options
        self.window = (extract.days or DateWindow(options.floor)).not_before(
            options.floor
        )

    @staticmethod
    def open(
        spark: SparkSession, source: Source, options: ModelOptions = ModelOptions()
    ) -> Models:
        """Open the models of ``source``, reusing stored tables compatible with ``options``."""
        inputs = Inputs.of(source)
        extract = Extract.open(spark, source)
        if not inputs.tables:
            return Models(
                extract, replace(options, floor=inputs.floor or options.floor)
            )
        warehouse = Warehouse(spark, inputs.tables)
        if not warehouse.is_built:
            raise FileNotFoundError(f"no run has built all tables in {inputs.tables}")
        stored_floor = warehouse.stored_floor
        floor = inputs.floor or (
            options.floor if options == FULL_HISTORY_OPTIONS else stored_floor
        )
        options = replace(options, floor=floor)
        if floor < stored_floor:
            return Models(extract, options)
        models_cls = (
            StoredModels
            if options.as_record() == warehouse.settings
            else StoredSwapModels
        )
        return models_cls(extract, options, warehouse)

    def refresh(self, name: str, df: DataFrame, store: str | None) -> DataFrame:
        """Overwrite the current date window of model ``name`` in ``store`` and read it back."""
        warehouse = Warehouse(self.extract.spark, store, self.options.floor)
        warehouse.write(name, df, self.window)
        return warehouse.read(name, self.window)

    def since_floor(self, table: str) -> DataFrame:
        """Read a raw table from the floor date onward."""
        return self.extract.read(table, self.window)

    @cached_property
    def tokens(self) -> DataFrame:
        """The normalized token whitelist."""
        return listings.normalize_token_whitelist(self.extract.read("token_whitelist"))

    @cached_property
    def pool_whitelist(self) -> DataFrame:
        """The raw pool whitelist."""
        return self.extract.read("pool_whitelist")

    @cached_property
    def pools(self) -> DataFrame:
        """The listed pools with metadata for both tokens."""
        return listings.build_listed_pools(self.pool_whitelist, self.tokens)

    @cached_property
    def pairs(self) -> DataFrame:
        """The constant-product pairs of two listed tokens."""
        return pairs.build_listed_pairs(
            self.extract.with_history().read("chain_logs"), self.tokens
        )

    @cached_property
    def signers(self) -> DataFrame:
        """The signer of each transaction from the floor date onward."""
        return swaps.resolve_signers(self.since_floor("chain_transactions"))

    @cached_property
    def swaps(self) -> DataFrame:
        """Decoded swaps in listed pools from the floor date onward, with their signers."""
        logs = self.since_floor("chain_logs")
        transactions = self.since_floor("chain_transactions")
        return swaps.decode_swaps(logs, transactions, self.pool_whitelist)

    @cached_property
    def trades(self) -> DataFrame:
        """One trade per swap."""
        return trades.trades(self.swaps, self.pools)

    @cached_property
    def prices(self) -> DataFrame:
        """One pool price per swap."""
        return trades.prices(self.trades)

    @cached_property
    def minute_bars(self) -> DataFrame:
        """One bar per pool and minute."""
        return bars.minute_bars(self.prices)

    @cached_property
    def hourly_bars(self) -> DataFrame:
        """One bar per pool and hour."""
        return bars.hourly_bars(self.prices)

    @cached_property
    def logged_swaps(self) -> DataFrame:
        """Swaps parsed without the signer join or deduplication, which avoids a shuffle.

        Suitable for results unaffected by signers or duplicates, such as latest prices.
        """
        logs = swaps.filter_swap_logs(
            self.since_floor("chain_logs"), self.pool_whitelist
        )
        return swaps.with_null_signers(swaps.parse_swaps(logs))

    @cached_property
    def _logged_prices(self) -> DataFrame:
        return trades.prices(trades.trades(self.logged_swaps, self.pools))

    @cached_property
    def token_prices(self) -> DataFrame:
        """One USD price per token and hour."""
        return pricing.compute_hourly_token_prices(
            bars.hourly_bars(self._logged_prices), self.tokens
        )

    @cached_property
    def observations(self) -> DataFrame:
        """The USD prices observed in pools. May contain duplicates."""
        return pricing.get_usd_observations(self._logged_prices)

    @cached_property
    def marks(self) -> DataFrame:
        """Each token's USD mark prices, effective from their timestamps."""
        return pricing.marks(self.observations)

    @cached_property
    def transfers(self) -> DataFrame:
        """The transfers of listed tokens on all days, also before the floor."""
        return transfers.get_listed_transfers(
            self.extract.read("token_transfers"), self.tokens
        )

    @cached_property
    def legs(self) -> DataFrame:
        """Transfer legs for all addresses and dates."""
        return transfers.build_transfer_legs(self.transfers)

    @cached_property
    def _legs_since_floor(self) -> DataFrame:
        listed = transfers.get_listed_transfers(
            self.since_floor("token_transfers"), self.tokens
        )
        return transfers.build_transfer_legs(listed)

    @cached_property
    def watchlist(self) -> DataFrame:
        """The addresses whose balances are tracked."""
        roles = self.options.roles
        needs_signers = not set(roles) <= set(swaps.POOL_PARTY_COLUMNS)
        return swaps.watchlist(
            self.swaps if needs_signers else self.logged_swaps, roles
        )

    @cached_property
    def watched_legs(self) -> DataFrame:
        """Watchlist transfer legs with a non-null amount, from the floor date onward."""
        legs = self._legs_since_floor.filter(isnotnull("delta_raw"))
        return legs.join(prepare_lookup(self.watchlist), "address", "left_semi")

    @cached_property
    def deltas(self) -> DataFrame:
        """Net balance changes for watchlist addresses."""
        grain = self.options.delta_grain
        return transfers.balance_deltas(self._legs_since_floor, self.watchlist, grain)

    @cached_property
    def _grid_inputs(self) -> tuple[DataFrame, DataFrame]:
        deltas, token_prices = map_concurrently(
            self.extract.spark, materialize, [self.deltas, self.token_prices]
        )
        return deltas, self.options.valuation_prices(token_prices, deltas)

    @property
    def first_hour(self) -> Column:
        """The first hour of the balance grid."""
        return table_min(self._grid_inputs[0], "block_timestamp")

    @property
    def last_hour(self) -> Column:
        """The last hour of the balance grid."""
        return table_max(self._grid_inputs[0], "block_timestamp")

    @cached_property
    def balances(self) -> DataFrame:
        """Hourly balances for each watchlist address."""
        deltas, prices = self._grid_inputs
        return balances.compute_hourly_balances(deltas, self.tokens, prices)

    @cached_property
    def returns(self) -> DataFrame:
        """Hourly portfolio values and returns for each watchlist address."""
        _, prices = self._grid_inputs
        return portfolio.portfolio_returns(
            self.balances, prices, self.options.benchmark
        )

    def balances_of(self, addresses: DataFrame) -> DataFrame:
        """Build the hourly balance grid only for ``addresses``, a materialized table."""
        deltas, prices = self._grid_inputs
        return balances.compute_hourly_balances(deltas, self.tokens, prices, addresses)

    def returns_of(self, addresses: DataFrame) -> DataFrame:
        """Compute hourly values and returns for ``addresses`` from :meth:`balances_of`."""
        holdings, (_, prices) = self.balances_of(addresses), self._grid_inputs
        return portfolio.portfolio_returns(holdings, prices, self.options.benchmark)

    @cached_property
    def metrics(self) -> DataFrame:
        """Hourly trailing metrics for each watchlist address."""
        return trailing.compute_trader_metrics(self.returns, self.options.pairwise_beta)

    @cached_property
    def polls(self) -> DataFrame:
        """Normalized entity tags per provider, address and poll."""
        return tags.normalize_tags(self.extract.with_history().read("entity_tags"))

    @cached_property
    def labels(self) -> DataFrame:
        """The current category of each tagged address."""
        return tags.resolve_current_labels(self.polls)

    def with_stored_swaps(self) -> Models:
        """Return a copy with the decoded swaps materialized for reuse by downstream models."""
        models = copy(self)
        models.swaps = models.logged_swaps = materialize(
            self.swaps.drop(*swaps.RAW_PAYLOAD_COLUMNS)
        )
        return models

    def with_closing_swaps(self) -> Models:
        """Return a copy reduced, in one scan, to the swaps needed for latest and hourly prices."""
        models = copy(self)
        models.logged_swaps = materialize(swaps.get_closing_swaps(self.logged_swaps))
        return models

    def tables(self) -> dict[str, DataFrame]:
        """Return the nine models keyed by table name, without the raw payload columns."""
        models = self.with_stored_swaps()
        deltas, _ = models._grid_inputs
        return {
            "decode_swaps": models.swaps,
            "balance_deltas": deltas,
            "trades": models.trades,
            "prices": models.prices,
            "bars_1min": models.minute_bars,
            "bars_1h": models.hourly_bars,
            "token_prices_1h": models.token_prices,
            "balances": models.balances,
            "smart_traders": models.metrics,
        }


def _stored_model_property(name: str) -> cached_property:
    return cached_property(lambda models: models.warehouse.read(name, models.window))


class StoredSwapModels(Models):
    """Models that read the option-independent swap and price tables from a built warehouse."""

    def __init__(
        self, extract: Extract, options: ModelOptions, warehouse: Warehouse
    ) -> None:
        super().__init__(extract, options)
        self.warehouse = warehouse

    tokens = cached_property(lambda models: models.warehouse.tokens())
    pool_whitelist = cached_property(
        lambda models: models.warehouse.seed("pool_whitelist").read()
    )
    swaps = _stored_model_property("decode_swaps")
    logged_swaps = _stored_model_property("decode_swaps")
    trades = _stored_model_property("trades")
    prices = _stored_model_property("prices")
    _logged_prices = _stored_model_property("prices")
    minute_bars = _stored_model_property("bars_1min")
    hourly_bars = _stored_model_property("bars_1h")
    token_prices = _stored_model_property("token_prices_1h")

    def with_stored_swaps(self) -> Models:
        """Return ``self``, since the swaps are already materialized."""
        return self

    def refresh(self, name: str, df: DataFrame, store: str | None) -> DataFrame:
        """Refresh a model unless ``store`` is the source warehouse, which only its runs update."""
        return (
            df if store == self.warehouse.folder else super().refresh(name, df, store)
        )


class StoredModels(StoredSwapModels):
    """Models read entirely from a warehouse built with the same options."""

    deltas = _stored_model_property("balance_deltas")
    metrics = _stored_model_property("smart_traders")

    @cached_property
    def balances(self) -> DataFrame:
        """The stored balances, repartitioned by address to match freshly computed ones."""
        return repartition_by_keys(
            self.warehouse.read("balances", self.window), "address"
        )

    def balances_of(self, addresses: DataFrame) -> DataFrame:
        """Read the stored balances for ``addresses``, filtering before the shuffle."""
        stored = self.warehouse.read("balances", self.window)
        return repartition_by_keys(
            balances.filter_by_addresses(stored, addresses), "address"
        )

    @property
    def first_hour(self) -> Column:
        """The first stored hour of the window."""
        return table_min(self.metrics, "block_timestamp")

    @property
    def last_hour(self) -> Column:
        """The last stored hour of the window."""
        return table_max(self.metrics, "block_timestamp")

    @cached_property
    def _grid_inputs(self) -> tuple[DataFrame, DataFrame]:
        all_prices = self.warehouse.read("token_prices_1h")
        return self.deltas, self.options.valuation_prices(all_prices, self.metrics)
