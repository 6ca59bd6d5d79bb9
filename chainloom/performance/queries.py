"""Performance queries over an extract. Persisted tables are written to the ``store`` directory."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chainloom.dex import pricing, trades
from chainloom.performance import basket, cost_basis, flows, index, portfolio, trailing
from chainloom.performance import profiles as profiled
from chainloom.performance.leaderboard import leaderboard
from chainloom.performance.time_weighted import compute_time_weighted_returns
from chainloom.plans.label_run import RunRequest, build_tables
from chainloom.plans.models import SIGNER_OPTIONS, ModelOptions, Models
from chainloom.plans.warehouse import Warehouse
from chainloom.session import map_concurrently
from chainloom.sources.extract import Extract, Inputs, Source
from chainloom.sources.scratch import materialize

# Default floor date and periods for the leaderboard report.
LEADERBOARD_FLOOR = date(2026, 9, 22)
LEADERBOARD_PERIODS = (
    (datetime(2026, 9, 21, tzinfo=UTC), datetime(2026, 9, 25, 6, tzinfo=UTC)),
    (datetime(2026, 9, 27, tzinfo=UTC), datetime(2026, 9, 30, tzinfo=UTC)),
)


def portfolio_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each address's hourly value and flow-adjusted log return, with benchmark returns."""
    return Models.open(spark, source).returns


def smart_traders(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Refresh stored hourly labels: trailing return, alpha, beta, Sharpe, Sortino and turnover."""
    models = Models.open(spark, source)
    return models.refresh("smart_traders", models.metrics, store)


def smart_signers_hourly(
    spark: SparkSession, source: Source, options: ModelOptions = SIGNER_OPTIONS
) -> DataFrame:
    """Compute hourly signer labels using hourly flows, forward-filled prices and pairwise beta."""
    return Models.open(spark, source, options).metrics


def volatility_var(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each address's trailing volatility and value at risk."""
    return trailing.compute_volatility_and_var(Models.open(spark, source).returns)


def diversification(spark: SparkSession, source: Source) -> DataFrame:
    """Compute portfolio diversification metrics per address and hour."""
    models = Models.open(spark, source)
    return portfolio.compute_diversification(models.balances, models.tokens)


def market_weighted_alpha(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each address's alpha and beta against a size-weighted basket of all tokens."""
    models = Models.open(spark, source)
    market_returns = basket.compute_basket_returns(models.balances, models.tokens)
    return basket.compute_market_alpha(models.returns, market_returns)


def _load_legs_and_marks(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    models = Models.open(spark, source)
    return models.watched_legs.drop("counterparty"), materialize(models.marks)


def flows_valued_asof(spark: SparkSession, source: Source) -> DataFrame:
    """Value each deposit and withdrawal of addresses with swaps at its as-of price."""
    return flows.value_flows_asof(*_load_legs_and_marks(spark, source)).select(
        flows.FLOW_COLUMNS
    )


def pnl_net_of_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each address's daily PnL, net of deposits and withdrawals."""
    return flows.compute_daily_pnl(*_load_legs_and_marks(spark, source)).select(
        flows.PNL_COLUMNS
    )


def modified_dietz_return(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each address's daily Modified Dietz return, weighting flows by time held."""
    return flows.compute_modified_dietz(
        flows.compute_daily_pnl(*_load_legs_and_marks(spark, source))
    )


def true_time_weighted_return(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each address's daily return, compounded over the subperiods between its flows."""
    return compute_time_weighted_returns(*_load_legs_and_marks(spark, source))


def _load_fills(models: Models) -> DataFrame:
    return cost_basis.extract_fills(trades.enrich_swaps(models.swaps, models.pools))


def realized_pnl_fifo(spark: SparkSession, source: Source) -> DataFrame:
    """Compute realised PnL per sale using a FIFO cost basis."""
    return cost_basis.compute_realized_fifo_pnl(_load_fills(Models.open(spark, source)))


def realized_pnl_average_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute realised PnL per trader and token using a moving average cost basis."""
    return cost_basis.compute_realized_average_cost_pnl(
        _load_fills(Models.open(spark, source))
    )


def unrealized_pnl(spark: SparkSession, source: Source) -> DataFrame:
    """Compute unrealised PnL on each trader's open lots at the latest price."""
    models = Models.open(spark, source)
    return cost_basis.compute_unrealized_fifo_pnl(
        _load_fills(models), pricing.get_latest_prices(models.observations)
    )


def trader_leaderboard(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    periods: Sequence[tuple[datetime, datetime]] = LEADERBOARD_PERIODS,
) -> DataFrame:
    """Rank traders by realised PnL in each period, building ``trades`` first if it is missing."""
    warehouse = Warehouse(spark, store, Inputs.of(source).floor or LEADERBOARD_FLOOR)
    if not warehouse.has("trades"):
        build_tables(
            Extract.open(spark, source), warehouse, RunRequest(select=["+trades"])
        )
    leaderboards = map_concurrently(
        spark, lambda period: leaderboard(warehouse, *period), periods
    )
    return reduce(DataFrame.union, leaderboards)


def _save_index_members(models: Models, store: str | None, size: int) -> DataFrame:
    return Warehouse(models.extract.spark, store).save_by_day(
        "index_members",
        index.index_members(models.metrics, size),
        ["rank"],
        "rebalanced_at",
    )


def index_members(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    size: int = index.INDEX_SIZE,
) -> DataFrame:
    """Save and return the members of the trader index at each rebalance."""
    return _save_index_members(Models.open(spark, source, SIGNER_OPTIONS), store, size)


def trader_index(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    size: int = index.INDEX_SIZE,
) -> DataFrame:
    """Compute hourly levels for an index of the top ``size`` signers and save its members."""
    models = Models.open(spark, source, SIGNER_OPTIONS)
    members = _save_index_members(models, store, size)
    returns = models.returns_of(members)
    return index.compute_index_levels(
        returns, members, models.first_hour, models.last_hour
    )


def index_rebalance(
    spark: SparkSession, source: Source, size: int = index.INDEX_SIZE
) -> DataFrame:
    """Compute the token weights that track the trader index and their change at each rebalance."""
    models = Models.open(spark, source, SIGNER_OPTIONS)
    members = materialize(index.index_members(models.metrics, size))
    return index.compute_rebalance_weights(
        models.balances_of(members), members, models.last_hour
    )


def index_user_profiles(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Compute a signer index for each risk profile, saving the hourly metrics and members."""
    if profiles is None:
        profiles = spark.createDataFrame(
            profiled.STANDARD_PROFILES, profiled.PROFILE_SCHEMA
        )
    profiles = materialize(profiles)
    save = Warehouse(spark, store).save_by_day
    metrics = save(
        "smart_signers_hourly", smart_signers_hourly(spark, source), ["address"]
    )
    selected_members = profiled.profile_members(metrics, profiles)
    members = save(
        "profile_members", selected_members, ["profile", "rank"], "rebalanced_at"
    )
    return profiled.compute_profile_levels(metrics, members, profiles)
