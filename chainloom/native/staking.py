"""Staking withdrawals, which are recorded in blocks rather than in transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    try_divide,
)

from chainloom.functions.chain import sum_or_zero
from chainloom.operators.ranks import with_rank_counts
from chainloom.sources.scratch import materialize

WEI_PER_GWEI = 10**9


def withdrawals(blocks: DataFrame) -> DataFrame:
    """Return one row per withdrawal with a non-null address."""
    return (
        blocks.select(
            "block_number", "block_timestamp", explode("withdrawals").alias("payout")
        )
        .filter(isnotnull("payout.address"))
        .selectExpr(
            "block_number",
            "block_timestamp",
            "lower(payout.address) AS address",
            "payout.validator_index",
            "CAST(payout.amount AS DECIMAL(28, 0)) AS gwei",
        )
    )


def summarize_stakers(blocks: DataFrame) -> DataFrame:
    """Aggregate withdrawals by address, with each address's share and rank by total amount."""
    totals = materialize(
        withdrawals(blocks)
        .groupBy("address")
        .agg(
            count("*").alias("n_withdrawals"),
            count_distinct("validator_index").alias("n_validators"),
            sum_or_zero("gwei").alias("total_gwei"),
            F.min("block_timestamp").alias("first_paid_at"),
            F.max("block_timestamp").alias("last_paid_at"),
        )
    )
    grand_total_gwei = totals.agg(F.sum("total_gwei").cast("double")).scalar()
    return with_rank_counts(totals, [], "total_gwei", unique="address").select(
        *totals.columns,
        try_divide("total_gwei", grand_total_gwei).alias("share"),
        expr("n_above + 1 AS size_rank"),
    )
