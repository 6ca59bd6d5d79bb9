"""Token holder analytics: whale rankings, cohort retention and address activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, row_number, when

from chainloom.functions.chain import ZERO_ADDRESS, to_whole_tokens
from chainloom.functions.exact import exact_sum
from chainloom.functions.times import DAY, utc_date
from chainloom.holdings.history import build_daily_snapshots, compute_holding_streaks
from chainloom.holdings.transfers import HOLDING_KEY
from chainloom.operators.grid import fill_forward, zero_if_filled, table_max
from chainloom.operators.placement import (
    broadcast_if_small,
    prepare_lookup,
    repartition_by_keys,
)
from chainloom.operators.ranks import with_rank_counts
from chainloom.sources.scratch import materialize


def token_whales(legs: DataFrame, pools: DataFrame, top_percent: int = 1) -> DataFrame:
    """Return the top ``top_percent`` of each token's holders by balance, rounded up, with ties.

    Pools and the zero address are excluded because they hold tokens on behalf of others.
    """
    pool_addresses = pools.select(lower("pool_address").alias("address"))
    holders = materialize(
        legs.filter(col("address") != ZERO_ADDRESS)
        .groupBy(*HOLDING_KEY, "decimals")
        .agg(exact_sum("delta_raw").alias("balance_raw"))
        .filter("balance_raw > 0")
        .join(broadcast_if_small(pool_addresses), "address", "left_anti")
        .withColumn("balance", to_whole_tokens("balance_raw"))
    )
    token_supply = holders.groupBy("token_address").agg(
        F.sum("balance").alias("supply")
    )
    return (
        with_rank_counts(holders, ["token_address"], "balance_raw", unique="address")
        .filter(col("n_above") * 100 < col("n_ranked") * top_percent)
        .join(prepare_lookup(token_supply), "token_address")
        .selectExpr(
            "token_address",
            "address",
            "n_above + 1 AS holder_rank",
            "n_ranked AS n_holders",
            "balance_raw",
            "balance",
            "balance / supply AS share",
        )
    )


def holder_cohorts(daily_changes: DataFrame) -> DataFrame:
    """Compute daily retention per token, grouping holders into cohorts by first holding date.

    ``n_unbroken`` counts long-term holders who have held the token every day since that date.
    """
    first_day = F.min("day").over(Window.partitionBy(HOLDING_KEY))
    days_in_cohort = DAY.number("day") - DAY.number("cohort") + 1
    cohort_key = ["token_address", "cohort"]
    counts = (
        compute_holding_streaks(build_daily_snapshots(daily_changes))
        .withColumn("cohort", first_day)
        .groupBy(*cohort_key, "day")
        .agg(
            count("*").alias("n_holding"),
            count_if(col("days_held") == days_in_cohort).alias("n_unbroken"),
            F.sum("balance").alias("held_balance"),
        )
        .withColumn(
            "cohort_size", F.max("n_holding").over(Window.partitionBy(cohort_key))
        )
    )
    return fill_forward(
        counts, cohort_key, "day", DAY, table_max(daily_changes, "day")
    ).select(
        "token_address",
        utc_date("cohort").alias("cohort_date"),
        utc_date("day").alias("snapshot_date"),
        "cohort_size",
        *(
            zero_if_filled(name).alias(name)
            for name in ("n_holding", "n_unbroken", "held_balance")
        ),
        (zero_if_filled("n_holding") / col("cohort_size")).alias("retention"),
    )


def address_activity(legs: DataFrame) -> DataFrame:
    """Classify each address as ``new``, ``active`` or ``inactive`` daily from its first transfer.

    An address is active if it has had a transfer in the last three days.
    """
    deduplicated_legs = legs.filter(
        "direction = 'out' OR NOT (counterparty <=> address)"
    )
    counts = materialize(
        deduplicated_legs.groupBy(
            "address", DAY.floor("block_timestamp").alias("day")
        ).count()
    )
    last_day = table_max(counts, "day")
    filled = fill_forward(
        repartition_by_keys(counts, "address"), ["address"], "day", DAY, last_day
    )
    window = Window.partitionBy("address").orderBy("day")
    rolling_count = F.sum(zero_if_filled("count")).over(
        window.rowsBetween(-2, Window.currentRow)
    )
    status = when(row_number().over(window) == 1, "new").when(
        rolling_count > 0, "active"
    )
    return filled.select(
        "address",
        utc_date("day").alias("block_date"),
        zero_if_filled("count").alias("n_transfers"),
        rolling_count.alias("n_transfers_3d"),
        col("age").alias("idle_days"),
        status.otherwise("inactive").alias("status"),
    )
