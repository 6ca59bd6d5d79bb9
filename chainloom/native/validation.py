"""Reconcile reconstructed coin movements against account balance snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from chainloom.functions import exact
from chainloom.native.staking import WEI_PER_GWEI, withdrawals
from chainloom.native.traces import native_transfers
from chainloom.native.transactions import join_receipts
from chainloom.operators.ordered import OrderedRows, previous_non_null


def build_coin_movements(
    traces: DataFrame, receipts: DataFrame, transactions: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return all balance changes in signed ``wei``: transfers, staking withdrawals and fees."""
    transfers = native_transfers(traces, receipts).selectExpr(
        "block_number",
        "stack(2, to_address, value_wei, from_address, 0 - value_wei) AS (address, wei)",
    )
    staking_withdrawals = withdrawals(blocks).selectExpr(
        "block_number", "address", f"gwei * {WEI_PER_GWEI} AS wei"
    )
    fees = join_receipts(transactions, receipts).selectExpr(
        "block_number", "signer AS address", "0 - fee_wei AS wei"
    )
    return (
        transfers.unionByName(staking_withdrawals)
        .unionByName(fees)
        .filter(isnotnull("address"))
    )


def validate_balances(account_states: DataFrame, movements: DataFrame) -> DataFrame:
    """Compare the change between an address's consecutive balance snapshots to its net movements.

    Each address's blocks are grouped by the latest preceding snapshot, so each group holds the
    movements that the next snapshot must reflect. An address's first snapshot is skipped.
    """
    snapshots = account_states.filter(isnotnull("balance")).selectExpr(
        "block_number", "lower(address) AS address", "balance"
    )
    block_totals = (
        movements.unionByName(snapshots, allowMissingColumns=True)
        .groupBy("address", "block_number")
        .agg(exact.widened_sum("wei").alias("moved"), F.max("balance").alias("balance"))
    )
    snapshot = expr("IF(balance IS NULL, NULL, struct(block_number, balance))")
    periods = (
        OrderedRows.of(block_totals, ["address"], ["block_number"])
        .measure(before=previous_non_null(snapshot))
        .rows.groupBy("address", "before")
        .agg(
            exact.wide_sum("moved").alias("expected"),
            F.max(snapshot["block_number"]).alias("block_number"),
            F.max("balance").alias("balance"),
        )
        .dropna(subset=["before", "balance"])
    )
    reconciliation = (
        periods.withColumns(
            {"now": exact.widen("balance"), "was": exact.widen("before.balance")}
        )
        .withColumn("observed", exact.subtract("now", "was"))
        .withColumn("gap", exact.subtract("observed", "expected"))
    )
    return reconciliation.select(
        "address",
        "block_number",
        col("before.block_number").alias("previous_block"),
        exact.narrow("observed").alias("observed_change"),
        exact.narrow("expected").alias("expected_change"),
        exact.narrow("gap").alias("difference"),
        (exact.narrow("gap") == 0).alias("is_consistent"),
    )
