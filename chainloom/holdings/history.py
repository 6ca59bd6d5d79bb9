"""Balance history for every address, as per-block changes and daily snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, row_number, when

from chainloom.functions import exact
from chainloom.functions.chain import to_whole_tokens
from chainloom.functions.times import DAY, utc_date
from chainloom.holdings.transfers import HOLDING_KEY
from chainloom.operators.grid import fill_forward, island_id, table_max
from chainloom.operators.ordered import (
    OrderedRows,
    lead_value,
    running_wide_sum,
    up_to_row,
)
from chainloom.operators.placement import repartition_by_keys

SNAPSHOT_COLUMNS = [
    "snapshot_date",
    *HOLDING_KEY,
    "balance_raw",
    "balance",
    "last_moved_at",
]


def balance_changes(legs: DataFrame) -> DataFrame:
    """Return one row per holding and block with a non-zero net change, including the new balance.

    The balance is valid until ``valid_to_block`` (exclusive), which is null for the latest row.
    """
    changes = (
        legs.filter(isnotnull("delta_raw"))
        .groupBy(*HOLDING_KEY, "block_number")
        .agg(
            F.min("block_timestamp").alias("block_timestamp"),
            exact.widened_sum("delta_raw").alias("delta"),
        )
        .filter(~exact.is_zero("delta"))
    )
    history = OrderedRows.of(changes, HOLDING_KEY, ["block_number"]).measure(
        balance=running_wide_sum("delta"), valid_to_block=lead_value("block_number")
    )
    return history.rows.select(
        *HOLDING_KEY,
        "block_number",
        "block_timestamp",
        exact.narrow("delta").alias("delta_raw"),
        exact.narrow("balance").alias("balance_raw"),
        "valid_to_block",
    )


def compute_daily_changes(legs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate legs by holding and ``day`` into a wide integer ``delta`` and any ``extra_aggs``."""
    day = DAY.floor("block_timestamp").alias("day")
    return legs.groupBy(*HOLDING_KEY, "decimals", "is_stable", day).agg(
        exact.widened_sum("delta_raw").alias("delta"),
        expr("max(IF(delta_raw <> 0, block_timestamp, NULL)) AS moved_at"),
        *extra_aggs,
    )


def add_closing_balances(daily_changes: DataFrame) -> DataFrame:
    """Add each day's wide integer ``closing`` balance and ``last_moved_at``, partitioned by address."""
    cumulative_window = up_to_row(Window.partitionBy(HOLDING_KEY).orderBy("day"))
    return repartition_by_keys(daily_changes, "address").withColumns(
        {
            "closing": exact.wide_sum("delta", cumulative_window),
            "last_moved_at": F.max("moved_at").over(cumulative_window),
        }
    )


def build_daily_snapshots(daily_changes: DataFrame) -> DataFrame:
    """Build end-of-day snapshots of all non-zero holdings, through the last day with a leg."""
    sparse_balances = (
        add_closing_balances(daily_changes)
        .withColumn("balance_raw", exact.narrow("closing"))
        .withColumn("balance", to_whole_tokens("balance_raw"))
    )
    # Most holdings eventually stay at zero, so drop zero balances instead of forward-filling them.
    is_zero_balance = col("balance_raw").eqNullSafe(0)
    fill_end = when(is_zero_balance, DAY.shift("day", -1)).otherwise(
        table_max(daily_changes, "day")
    )
    return fill_forward(sparse_balances, HOLDING_KEY, "day", DAY, fill_end).select(
        "day", utc_date("day").alias("snapshot_date"), *SNAPSHOT_COLUMNS[1:]
    )


def compute_holding_streaks(daily_snapshots: DataFrame) -> DataFrame:
    """Return positive-balance snapshots with ``days_held``, the running count of consecutive days."""
    streak_window = Window.partitionBy(*HOLDING_KEY, "run").orderBy("day")
    return (
        daily_snapshots.filter("balance_raw > 0")
        .withColumn("run", island_id(HOLDING_KEY, "day", DAY))
        .withColumn("days_held", row_number().over(streak_window))
        .drop("run")
    )
