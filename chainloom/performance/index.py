"""A synthetic index that tracks the top traders, rebalanced daily at midnight."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, product, when

from chainloom.functions.chain import sum_or_zero
from chainloom.functions.times import DAY, HOUR
from chainloom.operators.grid import fill_forward
from chainloom.operators.placement import broadcast_if_small
from chainloom.operators.ranks import top_n_per_group

INDEX_SIZE = 500
BASE_LEVEL = 100

# Candidates need at least 12 hourly returns and a portfolio value above the dust threshold.
CANDIDATE_FILTER = "n_obs >= 12 AND value_usd > 1 AND sharpe_24 IS NOT NULL"

MEMBER_KEY = ["rebalanced_at", "address"]


def _is_midnight() -> Column:
    return col("block_timestamp") == DAY.floor("block_timestamp")


def candidates(metrics: DataFrame) -> DataFrame:
    """Return the addresses eligible at each rebalance, based on point-in-time metrics.

    The Sharpe ratio is rounded so that floating-point noise does not break ties.
    """
    return metrics.filter(_is_midnight() & expr(CANDIDATE_FILTER)).selectExpr(
        "block_timestamp AS rebalanced_at",
        "address",
        "round(sharpe_24, 6) AS sharpe_24",
        "beta_24",
    )


def holding_period_start() -> Column:
    """Return the last midnight strictly before each hourly timestamp, as ``rebalanced_at``."""
    return DAY.floor(HOUR.shift("block_timestamp", -1)).alias("rebalanced_at")


def index_members(metrics: DataFrame, size: int = INDEX_SIZE) -> DataFrame:
    """Select the top ``size`` candidates per rebalance by Sharpe ratio, breaking ties by address."""
    eligible = candidates(metrics).drop("beta_24")
    members = top_n_per_group(
        eligible, ["rebalanced_at"], [desc("sharpe_24")], "address", size
    )
    return members.withColumn(
        "n_members", expr("count(*) OVER (PARTITION BY rebalanced_at)")
    )


def compute_index_levels(
    returns: DataFrame, members: DataFrame, first_hour: Column, last_hour: Column
) -> DataFrame:
    """Compute the hourly index return and level, with members equally weighted for 24 hours."""
    hourly_growth = (
        returns.withColumn("rebalanced_at", holding_period_start())
        .join(broadcast_if_small(members.select(MEMBER_KEY)), MEMBER_KEY)
        .groupBy("block_timestamp")
        .agg(
            count("*").alias("n_members"),
            expr("avg(exp(coalesce(logret, 0))) AS growth"),
        )
    )
    start_df = returns.sparkSession.range(1).withColumn(
        "block_timestamp", HOUR.shift(DAY.ceil(first_hour), 1)
    )
    hourly_series = (
        fill_forward(start_df, ["id"], "block_timestamp", HOUR, last_hour)
        .join(hourly_growth, "block_timestamp", "left")
        .fillna({"n_members": 0, "growth": 1.0})
        .withColumn("rebalanced_at", holding_period_start())
    )
    # A single-partition window is safe here because there is only one row per hour of history.
    cumulative_window = Window.partitionBy(lit(0)).orderBy("block_timestamp")
    return hourly_series.withColumn(
        "chained", product("growth").over(cumulative_window)
    ).selectExpr(
        "block_timestamp",
        "rebalanced_at",
        "n_members",
        "growth - 1 AS index_return",
        f"{BASE_LEVEL} * chained AS index_level",
    )


def compute_rebalance_weights(
    balances: DataFrame, members: DataFrame, last_hour: Column
) -> DataFrame:
    """Compute the index's token weights at each rebalance and their change since the previous one.

    A token's weight is its share of each member's positive holdings, averaged over all members.
    """
    positions = (
        balances.filter(_is_midnight() & expr("balance_usd > 0"))
        .withColumnRenamed("block_timestamp", "rebalanced_at")
        .join(broadcast_if_small(members), MEMBER_KEY)
        .selectExpr(
            "rebalanced_at",
            "token_address",
            """balance_usd / sum(balance_usd) OVER (PARTITION BY address, rebalanced_at) / n_members
                AS weight""",
        )
    )
    # Emit each position twice: as that day's target weight and as the next day's previous weight.
    exploded_positions = positions.withColumn(
        "days_later", expr("explode(array(0, 1))")
    ).withColumn("rebalanced_at", DAY.shift("rebalanced_at", col("days_later")))
    is_target = col("days_later") == 0
    return (
        exploded_positions.filter(col("rebalanced_at") <= last_hour)
        .groupBy("rebalanced_at", "token_address")
        .agg(
            count_if(is_target).alias("n_holders"),
            sum_or_zero(when(is_target, col("weight"))).alias("target_weight"),
            sum_or_zero(when(~is_target, col("weight"))).alias("previous_weight"),
        )
        .withColumn("weight_change", expr("target_weight - previous_weight"))
    )
