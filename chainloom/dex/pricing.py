"""Token USD prices derived from pool and pair prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline_outer,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from chainloom.functions.chain import CHAIN_ORDER, chain_position
from chainloom.functions.times import HOUR
from chainloom.operators.grid import fill_forward, table_max
from chainloom.operators.ranks import exact_medians
from chainloom.settings import BRIDGE_SYMBOL, QUOTE_SYMBOL
from chainloom.sources.scratch import materialize

TOKEN_HOUR_KEY = ["token_address", "block_timestamp"]


def compute_hourly_token_prices(hourly_bars: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute each token's hourly price as the mean of its pools' closing USD prices.

    In every hour with a bar, each stablecoin also gets a peg quote of 1, weighted as one extra
    pool. Tokens have no row for hours in which they have no quote.
    """
    peg = expr("struct(token_address, symbol, 1D AS price_usd, 'peg' AS venue)")
    pegs = tokens.filter("is_stable").agg(collect_list(peg)).scalar()
    closes = (
        expr(
            f"struct({side}_address AS token_address, {side}_symbol AS symbol,"
            f" {side}_price_usd AS price_usd, pool_address AS venue)"
        )
        for side in ("token0", "token1")
    )
    quotes = (
        hourly_bars.select(
            "block_timestamp", concat(array(*closes), pegs).alias("quotes")
        )
        .select("block_timestamp", inline_outer("quotes"))
        .filter(isnotnull("price_usd"))
        .distinct()
    )
    return quotes.groupBy("block_timestamp", "token_address", "symbol").agg(
        avg("price_usd").alias("price_usd"), count("*").alias("n_pools_pricing")
    )


def forward_fill_prices(token_prices: DataFrame, end_time: Column) -> DataFrame:
    """Forward-fill missing hourly token prices through ``end_time``."""
    return fill_forward(
        token_prices, ["token_address"], "block_timestamp", HOUR, end_time
    )


def two_hop_prices(
    hourly_bars: DataFrame,
    quote_symbol: str = QUOTE_SYMBOL,
    bridge_symbol: str = BRIDGE_SYMBOL,
) -> DataFrame:
    """Price each token hourly from its most active pool against the quote or bridge token.

    Prices in the bridge token are converted at the bridge's price for the same hour, which covers
    tokens with no USD pool. Each hourly window partition has at most two rows per listed pool.
    """
    quotes = hourly_bars.filter("close > 0").selectExpr(
        "block_timestamp",
        "pool_address",
        "struct(-n_swaps, pool_address) AS shallowness",
        """stack(2,
            token0_address, token0_symbol, token1_symbol, close,
            token1_address, token1_symbol, token0_symbol, 1 / close
        ) AS (token_address, symbol, against, rate)""",
    )
    symbol = col("symbol")
    rate = col("rate")
    is_direct = col("against") == quote_symbol
    bridge_usd = min_by(
        rate, when(is_direct & (symbol == bridge_symbol), col("shallowness"))
    )
    cross_rate = rate * bridge_usd.over(Window.partitionBy("block_timestamp"))
    routes = quotes.withColumns(
        {
            "hops": when(is_direct, 1).otherwise(2),
            "price_usd": when(is_direct, rate).when(
                col("against") == bridge_symbol, cross_rate
            ),
        }
    )
    route = struct("symbol", "pool_address", "hops", "price_usd")
    return (
        routes.filter(isnotnull("price_usd") & ~symbol.eqNullSafe(quote_symbol))
        .groupBy(TOKEN_HOUR_KEY)
        .agg(min_by(route, "shallowness").alias("deepest"))
        .select(*TOKEN_HOUR_KEY, "deepest.*")
    )


def convert_to_usd(
    venue_prices: DataFrame, price_column: str, quote_symbol: str = QUOTE_SYMBOL
) -> DataFrame:
    """Keep rows with a positive price against ``quote_symbol``, treating that token as USD.

    ``price_column`` is in token1 per token0. The added ``token_address`` and ``price_usd`` columns
    refer to the base (non-quote) token.
    """
    rate = col(price_column)
    token0_is_base = col("token1_symbol") == quote_symbol
    base_token = when(token0_is_base, col("token0_address")).otherwise(
        col("token1_address")
    )
    price_usd = when(token0_is_base, rate).otherwise(try_divide(lit(1), rate))
    quotes = venue_prices.filter(
        (rate > 0) & (token0_is_base | (col("token0_symbol") == quote_symbol))
    )
    return quotes.withColumns({"token_address": base_token, "price_usd": price_usd})


def get_usd_observations(
    venue_prices: DataFrame,
    venue: str = "pool_address",
    quote_symbol: str = QUOTE_SYMBOL,
) -> DataFrame:
    """Return all token USD price observations with their venue and chain ordering columns."""
    return convert_to_usd(venue_prices, "token1_per_token0", quote_symbol).select(
        col(venue).alias("venue"), *CHAIN_ORDER, "token_address", "price_usd"
    )


def marks(observations: DataFrame) -> DataFrame:
    """Return mark prices: the last observation per token and timestamp, effective from then on."""
    return observations.groupBy("token_address", "block_timestamp").agg(
        max_by("price_usd", chain_position()).alias("price_usd")
    )


def get_latest_prices(observations: DataFrame) -> DataFrame:
    """Return the latest observed price for each token."""
    return observations.groupBy("token_address").agg(
        max_by("price_usd", chain_position()).alias("price_usd")
    )


def compute_median_prices(observations: DataFrame, max_age_hours: int = 5) -> DataFrame:
    """Compute hourly median token prices across venues to limit the impact of an illiquid pool.

    Each venue's latest observation is forward-filled for up to ``max_age_hours`` after its hour.
    """
    hour = HOUR.floor("block_timestamp").alias("hour")
    closes = materialize(
        observations.groupBy(hour, "venue", "token_address")
        .agg(
            max_by("price_usd", chain_position()).alias("quote"),
            F.max("block_timestamp").alias("quoted_at"),
        )
        .withColumnRenamed("hour", "block_timestamp")
    )
    last_hour = table_max(closes, "block_timestamp")
    quotes = fill_forward(
        closes,
        ["venue", "token_address"],
        "block_timestamp",
        HOUR,
        last_hour,
        max_age_hours,
    )
    stats = quotes.groupBy(TOKEN_HOUR_KEY).agg(
        count("*").alias("n_venues"),
        F.min("quote").alias("low_usd"),
        F.max("quote").alias("high_usd"),
        F.max("quoted_at").alias("newest_at"),
    )
    return exact_medians(quotes, TOKEN_HOUR_KEY, "quote", "price_usd").join(
        stats, TOKEN_HOUR_KEY
    )
