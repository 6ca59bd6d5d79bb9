"""Combine long-lived address labels from all domains into one table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from chainloom.dex.liquidity import build_positions
from chainloom.entities.flows import find_deposit_addresses
from chainloom.labels import conduct
from chainloom.native.staking import withdrawals
from chainloom.native.traces import contract_deployers
from chainloom.plans.models import Models
from chainloom.sources.scratch import materialize


def _select_role(
    df: DataFrame, address_col: str, role: Column | str, count_col: str
) -> DataFrame:
    return df.select(
        col(address_col).alias("address"),
        lit(role).alias("role"),
        col(count_col).alias("n_evidence"),
    )


def build_address_roles(models: Models) -> DataFrame:
    """Return one row per address and role, with a count of supporting votes, trades or transfers.

    Roles from label providers are prefixed with ``tagged_``; the rest come from on-chain data.
    """
    models, read = models.with_stored_swaps(), models.extract.read
    tags = materialize(models.labels)
    routers = conduct.router_labels(models.swaps).filter("is_router")
    wash_traders = conduct.detect_wash_trading(models.trades).filter("is_wash")
    positions = build_positions(
        read("chain_logs"), read("chain_transactions"), models.pools
    )
    liquidity_providers = positions.filter("is_open").groupBy("provider").count()
    stakers = withdrawals(read("chain_blocks")).groupBy("address").count()
    creators = contract_deployers(
        read("chain_traces"), read("chain_receipts"), read("chain_logs")
    )
    roles = [
        _select_role(tags, "address", expr("concat('tagged_', category)"), "n_votes"),
        _select_role(
            find_deposit_addresses(models.legs, tags),
            "address",
            "exchange_deposit",
            "n_sweeps",
        ),
        _select_role(routers, "address", "router", "n_routed"),
        _select_role(
            conduct.detect_sandwich_bots(models.trades),
            "trader",
            "sandwich_bot",
            "n_sandwiches",
        ),
        _select_role(wash_traders, "trader", "wash_trader", "n_reversed"),
        _select_role(liquidity_providers, "provider", "liquidity_provider", "count"),
        _select_role(stakers, "address", "staker", "count"),
        _select_role(
            creators,
            "creator",
            expr("IF(is_factory, 'factory', 'deployer')"),
            "n_contracts",
        ),
    ]
    return reduce(DataFrame.union, roles)
