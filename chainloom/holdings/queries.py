"""Holdings queries over an extract. Queries that persist a table write it under ``store``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chainloom.holdings import history, holders
from chainloom.holdings.carry_forward import DailyBalances
from chainloom.holdings.flow_classes import classify_transfers
from chainloom.holdings.transfers import HOLDING_KEY, LEG_COLUMNS
from chainloom.operators.placement import prepare_lookup
from chainloom.plans.models import Models
from chainloom.plans.warehouse import Warehouse
from chainloom.sources.extract import Extract, Source
from chainloom.sources.scratch import materialize
from chainloom.sources.window import DateWindow


def transfer_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the signed inbound and outbound legs of every listed-token transfer."""
    return Models.open(spark, source).legs.select(LEG_COLUMNS)


def transfer_flow_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify token transfers as trading, liquidity, issuance or external, and add the signer."""
    read = Extract.open(spark, source).read
    return classify_transfers(
        *map(read, ("token_transfers", "chain_logs", "chain_transactions"))
    )


def balance_deltas(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Refresh and return daily balance deltas per swapping address and listed token."""
    models = Models.open(spark, source)
    return models.refresh("balance_deltas", models.deltas, store)


def balances(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Fully refresh and return the hourly balances of swapping addresses."""
    models = Models.open(spark, source)
    return models.refresh("balances", models.balances, store)


def balance_changes(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Write and return the history of every balance, with one row per change."""
    changes = history.balance_changes(Models.open(spark, source).legs)
    return Warehouse(spark, store).save_by_day("balance_changes", changes, HOLDING_KEY)


def balance_snapshots(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Write and return end-of-day balance snapshots for every address."""
    changes = materialize(
        history.compute_daily_changes(Models.open(spark, source).legs)
    )
    snapshots = history.build_daily_snapshots(changes).select(history.SNAPSHOT_COLUMNS)
    return Warehouse(spark, store).save_by_day(
        "balance_snapshots", snapshots, HOLDING_KEY, date_column="snapshot_date"
    )


def balances_carry_forward(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    first_run_days: int = 4,
) -> DataFrame:
    """Seed the daily balances table from history, run two incremental loads and return it."""
    models = Models.open(spark, source)
    warehouse = Warehouse(spark, store, models.window.start)
    transfers = models.extract.with_history().read("token_transfers")
    path = warehouse.path("daily_balances")
    watchlist = prepare_lookup(models.watchlist)
    daily_balances = DailyBalances(
        spark, path, models.tokens, watchlist, warehouse.floor
    )
    split_date = warehouse.floor + timedelta(days=first_run_days)
    daily_balances.seed(transfers)
    daily_balances.advance(transfers, DateWindow(warehouse.floor, split_date))
    daily_balances.advance(transfers, DateWindow(split_date))
    return daily_balances.read()


def token_whales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 1% of each token's holders by balance."""
    models = Models.open(spark, source)
    return holders.token_whales(models.legs, models.pool_whitelist)


def holder_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention for each token's daily cohorts of new holders."""
    changes = materialize(
        history.compute_daily_changes(Models.open(spark, source).legs)
    )
    return holders.holder_cohorts(changes)


def address_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each address as new, active or inactive on each day."""
    return holders.address_activity(Models.open(spark, source).legs)
