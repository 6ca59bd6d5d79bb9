"""DEX queries over an extract. Queries that persist a table write to the ``store`` directory."""

from pyspark.sql import DataFrame, SparkSession

from chainloom.dex import events, liquidity, pairs, pricing, reach, vendor_parity
from chainloom.dex import trades as trading
from chainloom.dex.registry import PoolRegistry
from chainloom.plans.models import Models
from chainloom.plans.warehouse import Warehouse
from chainloom.sources.extract import Extract, Source
from chainloom.sources.window import DAY_COLUMN, EARLIEST_DAY, DateWindow


def decode_event_table(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Write one typed table per known event type and return all fields unpivoted."""
    layouts = list(events.LAYOUTS.values())
    logs = Extract.open(spark, source).read("chain_logs")
    tables = events.write_event_tables(
        logs, layouts, Warehouse(spark, store).path("events")
    )
    return events.unpivot_event_fields(tables, layouts)


def resolve_signers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the signer and called address of each transaction from the floor date onward."""
    return Models.open(spark, source).signers


def decode_swaps(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Refresh and return the decoded swaps of listed pools, with their transaction signers."""
    models = Models.open(spark, source)
    return models.refresh("decode_swaps", models.swaps, store)


def watchlist(spark: SparkSession, source: Source) -> DataFrame:
    """Return the addresses whose balances are tracked: all swap senders and recipients."""
    return Models.open(spark, source).watchlist


def trades(spark: SparkSession, source: Source, store: str | None = None) -> DataFrame:
    """Refresh and return trades with direction, whole-token amounts, price and USD notional."""
    models = Models.open(spark, source)
    return models.refresh("trades", models.trades, store)


def prices(spark: SparkSession, source: Source, store: str | None = None) -> DataFrame:
    """Refresh and return the pool price after each swap."""
    models = Models.open(spark, source)
    return models.refresh("prices", models.prices, store)


def bars_1min(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Refresh and return one-minute bars for each pool."""
    models = Models.open(spark, source)
    return models.refresh("bars_1min", models.minute_bars, store)


def bars_1h(spark: SparkSession, source: Source, store: str | None = None) -> DataFrame:
    """Refresh and return hourly bars for each pool."""
    models = Models.open(spark, source)
    return models.refresh("bars_1h", models.hourly_bars, store)


def token_prices_1h(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Refresh and return hourly USD prices for each token."""
    models = Models.open(spark, source)
    return models.refresh("token_prices_1h", models.token_prices, store)


def execution_slippage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each trade's execution cost and slippage relative to the pre-trade pool price."""
    return trading.execution_slippage(Models.open(spark, source).trades)


def two_hop_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each token's hourly price from its most active pool, converted via WETH if needed."""
    return pricing.two_hop_prices(Models.open(spark, source).hourly_bars)


def v2_mid_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mid price of each constant-product pair after every reserve update."""
    models = Models.open(spark, source)
    mid_prices = pairs.compute_mid_prices(
        models.since_floor("chain_logs"), models.pairs
    )
    return mid_prices.select(pairs.MID_PRICE_COLUMNS)


def robust_token_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each token's hourly median price across its pools and pairs."""
    models = Models.open(spark, source)
    mid_prices = pairs.compute_mid_prices(
        models.since_floor("chain_logs"), models.pairs
    )
    pair_observations = pricing.get_usd_observations(mid_prices, venue="pair_address")
    return pricing.compute_median_prices(
        models.observations.unionByName(pair_observations)
    )


def unified_trades(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Write and return the union of pool and pair trades."""
    models = Models.open(spark, source)
    pair_trades = pairs.build_pair_trades(
        models.since_floor("chain_logs"),
        models.since_floor("chain_transactions"),
        models.pairs,
    )
    all_trades = pairs.unified_trades(models.trades, pair_trades)
    return Warehouse(spark, store).save_by_day(
        "unified_trades", all_trades, ["pool_address"]
    )


def pools_discovered(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Update the pool registry and return all discovered pools, including unlisted ones."""
    extract = Extract.open(spark, source)
    registry = PoolRegistry(spark, Warehouse(spark, store).path("pool_registry"))
    registry.update(extract.read("chain_logs"), DateWindow(EARLIEST_DAY))
    return registry.pools(extract.read("pool_whitelist"))


def decoded_events_parity(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile decoded swaps against the vendor's decoded events."""
    models = Models.open(spark, source)
    return vendor_parity.compare_with_vendor(
        models.swaps, models.since_floor("decoded_events"), models.pool_whitelist
    )


def distinct_traders_approx(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate each pool's daily and cumulative distinct traders."""
    sketches = reach.build_daily_trader_sketches(Models.open(spark, source).trades)
    stored_sketches = Warehouse(spark, store).save_by_day(
        "trader_sketches", sketches, ["pool_address"], date_column=DAY_COLUMN
    )
    return reach.estimate_distinct_traders(stored_sketches)


def lp_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the liquidity positions in listed pools."""
    read = Extract.open(spark, source).read
    return liquidity.build_positions(
        read("chain_logs"), read("chain_transactions"), read("pool_whitelist")
    )


def _load_pool_states(spark: SparkSession, source: Source) -> DataFrame:
    models = Models.open(spark, source).with_closing_swaps()
    return liquidity.get_latest_pool_states(
        models.logged_swaps, models.pools, models.token_prices
    )


def lp_position_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value, side and impermanent loss of each open liquidity position."""
    return liquidity.compute_position_values(
        lp_positions(spark, source), _load_pool_states(spark, source)
    )


def lp_liquidity_depth(spark: SparkSession, source: Source) -> DataFrame:
    """Return the liquidity and token holdings for each pool and price range."""
    return liquidity.compute_liquidity_depth(
        lp_positions(spark, source), _load_pool_states(spark, source)
    )


def lp_provider_stances(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each liquidity provider as ``bull``, ``bear`` or ``neutral``."""
    return liquidity.classify_provider_stances(
        lp_positions(spark, source), _load_pool_states(spark, source)
    )


def lp_position_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current owner, pool and tick range of each position NFT."""
    read = Extract.open(spark, source).read
    return liquidity.resolve_position_owners(
        read("token_transfers"), read("chain_logs")
    )
