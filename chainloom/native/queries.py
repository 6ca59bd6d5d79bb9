"""Native-coin queries over an extract."""

from pyspark.sql import DataFrame, SparkSession

from chainloom.native import staking, traces, transactions, validation
from chainloom.sources.extract import Extract, Source


def transaction_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily success and failure counts, fees and value sent for each signer."""
    read = Extract.open(spark, source).read
    return transactions.aggregate_daily_outcomes(
        read("chain_transactions"), read("chain_receipts")
    )


def native_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Return all successful native coin transfers, including internal calls."""
    read = Extract.open(spark, source).read
    return traces.native_transfers(read("chain_traces"), read("chain_receipts"))


def native_balance_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each balance snapshot with the previous one and the movements between them."""
    read = Extract.open(spark, source).read
    movements = validation.build_coin_movements(
        read("chain_traces"),
        read("chain_receipts"),
        read("chain_transactions"),
        read("chain_blocks"),
    )
    return validation.validate_balances(read("accounts_state"), movements)


def staker_withdrawals(spark: SparkSession, source: Source) -> DataFrame:
    """Rank stakers by total amount withdrawn."""
    return staking.summarize_stakers(Extract.open(spark, source).read("chain_blocks"))


def contract_deployers(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize contract deployers and the activity of their contracts."""
    read = Extract.open(spark, source).read
    return traces.contract_deployers(
        read("chain_traces"), read("chain_receipts"), read("chain_logs")
    )
