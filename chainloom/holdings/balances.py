"""Running balances on a dense hourly grid, marked to market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, concat_ws, expr, xxhash64

from chainloom.functions import exact
from chainloom.functions.chain import to_whole_tokens
from chainloom.functions.times import HOUR, hour_label
from chainloom.holdings.transfers import HOLDING_KEY
from chainloom.operators.grid import fill_forward, zero_if_filled, table_max, table_min
from chainloom.operators.ordered import up_to_row
from chainloom.operators.placement import (
    broadcast_if_small,
    repartition_by_keys,
    get_partition_count,
)


def filter_by_addresses(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Keep rows whose ``address`` is in the materialized table ``addresses``."""
    return df.join(
        broadcast_if_small(addresses.select("address")), "address", "left_semi"
    )


def _estimate_grid_size(deltas: DataFrame) -> int:
    """Estimate the row count of the hourly grid for ``deltas``."""
    hour = HOUR.number("block_timestamp")
    n_holdings = approx_count_distinct(xxhash64(*HOLDING_KEY))
    return deltas.select(n_holdings * (F.max(hour) - F.min(hour) + 1)).first()[0] or 0


def compute_hourly_balances(
    deltas: DataFrame,
    tokens: DataFrame,
    token_prices: DataFrame,
    addresses: DataFrame | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Compute one balance row per holding and hour over the full time range of ``deltas``.

    Balances start from zero at the first hour, so an address that spends earlier holdings goes
    negative. USD values are null for hours without a token price. If ``addresses`` is given, only
    their holdings are included, over the same time range.

    The running sum and all exact arithmetic run on the sparse changes, which are then
    forward-filled within each partition. If the prices can be broadcast, the grid is never shuffled
    and stays partitioned by address or, with ``by_day``, by day and address to match the storage
    layout. ``deltas`` and ``token_prices`` should be materialized.
    """
    first_hour = table_min(deltas, "block_timestamp")
    last_hour = table_max(deltas, "block_timestamp")
    if addresses is not None:
        deltas = filter_by_addresses(deltas, addresses)
    # Seed every holding with a zero delta so its grid starts at the first hour.
    seed_rows = deltas.select(HOLDING_KEY).withColumn("block_timestamp", first_hour)
    changes = (
        repartition_by_keys(
            deltas.unionByName(seed_rows, allowMissingColumns=True), "address"
        )
        .groupBy(*HOLDING_KEY, "block_timestamp")
        .agg(
            expr("coalesce(max(delta_raw), 0) AS delta_raw"),
            expr("coalesce(max(n_transfers), 0) AS n_transfers"),
        )
    )
    cumulative_window = up_to_row(
        Window.partitionBy(HOLDING_KEY).orderBy("block_timestamp")
    )
    sparse_balances = (
        changes.withColumn("delta", exact.widen("delta_raw"))
        .withColumn("total", exact.wide_sum("delta", cumulative_window))
        .withColumn("balance_raw", exact.narrow("total"))
        .join(broadcast_if_small(tokens), "token_address", "left")
        .withColumns(
            {
                "balance": to_whole_tokens("balance_raw"),
                "flow": to_whole_tokens("delta_raw"),
            }
        )
    )
    day_tasks = (
        get_partition_count(deltas, _estimate_grid_size(deltas)) if by_day else None
    )
    grid = fill_forward(
        sparse_balances,
        HOLDING_KEY,
        "block_timestamp",
        HOUR,
        last_hour,
        day_tasks=day_tasks,
    )

    join_keys = ["token_address", "block_timestamp"]
    prices = broadcast_if_small(token_prices.select(*join_keys, "price_usd"))
    flow_usd = zero_if_filled("flow") * col("price_usd")
    return grid.join(prices, join_keys, "left").select(
        concat_ws("-", *HOLDING_KEY, hour_label("block_timestamp")).alias("balance_id"),
        "block_timestamp",
        *HOLDING_KEY,
        "symbol",
        "decimals",
        "balance_raw",
        "balance",
        "price_usd",
        expr("balance * price_usd AS balance_usd"),
        flow_usd.alias("flow_usd"),
        F.abs(flow_usd).alias("turnover_usd"),
        zero_if_filled("delta_raw").alias("delta_raw"),
        zero_if_filled("n_transfers").alias("n_transfers"),
    )
