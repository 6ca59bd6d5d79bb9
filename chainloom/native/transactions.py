"""Transaction fees and statuses, which are only available from receipts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from chainloom.functions.exact import exact_sum_or_zero
from chainloom.functions.times import utc_date


def join_receipts(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return unique transactions with ``signer`` and, if known, ``status`` and ``fee_wei``."""
    deduped_receipts = receipts.selectExpr(
        "transaction_hash",
        "status",
        "CAST(gas_used AS DECIMAL(19, 0)) * effective_gas_price AS fee_wei",
    ).dropDuplicates(["transaction_hash"])
    deduped_transactions = transactions.selectExpr(
        "transaction_hash",
        "block_number",
        "block_timestamp",
        "lower(from_address) AS signer",
        "value",
    ).dropDuplicates(["transaction_hash"])
    return deduped_transactions.join(deduped_receipts, "transaction_hash", "left")


def aggregate_daily_outcomes(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Aggregate transactions by signer and day. Failed transactions pay fees but send no value."""
    return (
        join_receipts(transactions, receipts)
        .groupBy("signer", utc_date("block_timestamp").alias("block_date"))
        .agg(
            count("*").alias("n_transactions"),
            expr("count_if(status = 1) AS n_succeeded"),
            expr("count_if(status = 0) AS n_failed"),
            expr("count_if((status IN (0, 1)) IS NOT TRUE) AS n_unknown"),
            exact_sum_or_zero("fee_wei").alias("fee_wei"),
            exact_sum_or_zero("IF(status = 1, value, NULL)").alias("sent_wei"),
        )
    )
