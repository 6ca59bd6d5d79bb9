"""Open-high-low-close (OHLC) bars per pool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    max_by,
    min_by,
    when,
)

from chainloom.functions.chain import chain_position
from chainloom.functions.times import HOUR, MINUTE, Grain, hour_label, minute_label
from chainloom.settings import QUOTE_SYMBOL

POOL_COLUMNS = """
    pool_address pool_name fee_tier token0_address token0_symbol token1_address token1_symbol
""".split()

PRICE_MEASURES = ["n_swaps", "n_traders", "open", "high", "low", "close", "avg_price"]
LEG_VOLUMES = ["volume_leg_in", "volume_leg_out"]


def build_bar_aggregates() -> list[Column]:
    """Return the bar aggregate expressions that need only constant-size state.

    Open and close use chain order because swaps in the same block share a timestamp. The leg
    volumes sum amounts of both tokens, so they have no meaningful unit.
    """
    price_col = "token1_per_token0"
    position = chain_position()
    is_token0_in = "token_in_symbol = token0_symbol"
    return [
        count("*").alias("n_swaps"),
        min_by(price_col, position).alias("open"),
        F.max(price_col).alias("high"),
        F.min(price_col).alias("low"),
        max_by(price_col, position).alias("close"),
        avg(price_col).alias("avg_price"),
        expr(f"sum(IF({is_token0_in}, amount_in, amount_out)) AS volume_token0"),
        expr(f"sum(IF({is_token0_in}, amount_out, amount_in)) AS volume_token1"),
        F.sum("amount_in").alias("volume_leg_in"),
        F.sum("amount_out").alias("volume_leg_out"),
    ]


def build_ohlc_bars(prices: DataFrame, grain: Grain) -> DataFrame:
    """Build one OHLC bar for each pool and time bucket that has swaps.

    Every grain is aggregated directly from swaps, since averages and distinct trader counts can't
    be rolled up from finer bars.
    """
    bucket = grain.floor("block_timestamp").alias("block_timestamp")
    n_traders = count_distinct("trader").alias("n_traders")
    return prices.groupBy(bucket, *POOL_COLUMNS).agg(*build_bar_aggregates(), n_traders)


def _bar_id(time_label: Column) -> Column:
    return concat_ws("-", "pool_address", time_label).alias("bar_id")


def minute_bars(prices: DataFrame) -> DataFrame:
    """Build minute bars with the volume in each of the pool's tokens."""
    return build_ohlc_bars(prices, MINUTE).select(
        _bar_id(minute_label("block_timestamp")),
        "block_timestamp",
        *POOL_COLUMNS,
        *PRICE_MEASURES,
        "volume_token0",
        "volume_token1",
        *LEG_VOLUMES,
    )


def hourly_bars(prices: DataFrame, quote_symbol: str = QUOTE_SYMBOL) -> DataFrame:
    """Build hourly bars with the closing USD price of tokens paired with ``quote_symbol``."""
    token0_usd = when(col("token1_symbol") == quote_symbol, col("close"))
    token1_usd = when(
        col("token0_symbol") == quote_symbol, expr("try_divide(1, close)")
    )
    return build_ohlc_bars(prices, HOUR).select(
        _bar_id(hour_label("block_timestamp")),
        "block_timestamp",
        *POOL_COLUMNS,
        *PRICE_MEASURES,
        token0_usd.alias("token0_price_usd"),
        token1_usd.alias("token1_price_usd"),
        *LEG_VOLUMES,
    )
