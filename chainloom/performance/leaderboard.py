"""Rank traders by realised PnL over an arbitrary period, using stored swaps."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from chainloom.dex.trades import enrich_swaps
from chainloom.functions.times import midnight
from chainloom.operators.ranks import with_rank_counts
from chainloom.performance import cost_basis
from chainloom.plans.warehouse import Warehouse
from chainloom.sources.scratch import materialize
from chainloom.sources.window import EARLIEST_DAY, DateWindow


def leaderboard(warehouse: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Return one ranked row per trader with a matched sale in ``[start, end)``.

    ``start`` is clamped to the warehouse's floor date. The FIFO cost basis is computed from that
    date onwards, and partitions after ``end`` are pruned. Traders with equal PnL share a rank.
    """
    floor_date = max(warehouse.floor, warehouse.stored_floor)
    start = max(start, midnight(floor_date))
    end_day = (end.astimezone(UTC) - timedelta.resolution).date() + timedelta(days=1)
    read_window = DateWindow(EARLIEST_DAY, end_day).not_before(floor_date)
    swaps = warehouse.read("decode_swaps", read_window).filter(
        col("block_timestamp") < end
    )
    sales = cost_basis.compute_realized_fifo_pnl(
        cost_basis.extract_fills(enrich_swaps(swaps, warehouse.pools()))
    )
    trader_pnl = materialize(
        sales.filter((col("block_timestamp") >= start) & (col("n_lots") > 0))
        .groupBy("trader")
        .agg(
            count("*").alias("n_sales"),
            expr("count_if(realized_pnl_usd > 0) AS n_wins"),
            F.sum("cost_usd").alias("cost_usd"),
            F.sum("realized_pnl_usd").alias("realized_pnl_usd"),
        )
    )
    return with_rank_counts(trader_pnl, [], "realized_pnl_usd", "trader").select(
        lit(start).alias("window_start"),
        *trader_pnl.columns,
        expr("n_above + 1 AS pnl_rank")
    )
