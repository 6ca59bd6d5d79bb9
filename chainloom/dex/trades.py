"""Trades derived from swaps: direction, input and output amounts, and prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from chainloom.functions.chain import CHAIN_ORDER, to_whole_tokens
from chainloom.operators.ordered import OrderedRows, previous_non_null
from chainloom.operators.placement import broadcast_if_small

POOL_DEX = "uniswap_v3"

TRADE_COLUMNS = """
    swap_id block_number block_timestamp transaction_hash log_index dex pool_address pool_name
    fee_tier token0_address token0_symbol token0_is_stable token1_address token1_symbol
    token1_is_stable trader pool_caller beneficiary is_routed token_in_address token_in_symbol
    token_out_address token_out_symbol amount_in amount_out amount_out_per_amount_in
    token1_per_token0 notional_usd
""".split()

PRICE_COLUMNS = """
    swap_id block_number block_timestamp transaction_hash log_index pool_address pool_name fee_tier
    token0_address token0_symbol token1_address token1_symbol token1_per_token0 token0_per_token1
    token0_price_usd token1_price_usd trader token_in_symbol token_out_symbol amount_in amount_out
""".split()


def adjust_price_for_decimals(raw_price: Column) -> Column:
    """Convert a token1-per-token0 price from raw units to whole tokens."""
    return raw_price * F.expr("pow(10, token0_decimals - token1_decimals)")


def add_trade_direction(swaps: DataFrame) -> DataFrame:
    """Map a venue's token0 and token1 columns to the trader's input and output tokens.

    Token0 is the input if its amount is positive and its decimals are known; otherwise token1 is.
    The USD notional is the amount of the stablecoin leg, preferring the input if both are stable.
    """
    attrs = ("address", "symbol", "decimals", "is_stable")
    direction_exprs = {
        "raw_in": "IF(token0_in, amount0, amount1)",
        "raw_out": "0 - IF(token0_in, amount1, amount0)",
        **{
            f"token_in_{attr}": f"IF(token0_in, token0_{attr}, token1_{attr})"
            for attr in attrs
        },
        **{
            f"token_out_{attr}": f"IF(token0_in, token1_{attr}, token0_{attr})"
            for attr in attrs
        },
    }
    notional = (
        "IF(token_in_is_stable, amount_in, IF(token_out_is_stable, amount_out, NULL))"
    )
    return (
        swaps.withColumn(
            "token0_in", F.expr("amount0 > 0 AND token0_decimals IS NOT NULL")
        )
        .withColumns({name: F.expr(expr) for name, expr in direction_exprs.items()})
        .withColumns(
            {
                "trader": coalesce("initiator", "sender"),
                "amount_in": to_whole_tokens("raw_in", "token_in_decimals"),
                "amount_out": to_whole_tokens("raw_out", "token_out_decimals"),
            }
        )
        .withColumn("notional_usd", F.expr(notional))
    )


def enrich_swaps(swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Add pool metadata, token metadata and trade direction to decoded swaps."""
    return add_trade_direction(swaps.join(broadcast_if_small(pools), "pool_address"))


def trades(swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Build one trade per swap, in whole tokens, with execution rate and post-trade pool price."""
    derived_columns = {
        "dex": lit(POOL_DEX),
        "pool_caller": col("sender"),
        "beneficiary": col("recipient"),
        "amount_out_per_amount_in": try_divide("amount_out", "amount_in"),
        "token1_per_token0": adjust_price_for_decimals(col("price_raw")),
    }
    return enrich_swaps(swaps, pools).withColumns(derived_columns).select(TRADE_COLUMNS)


def prices(trades: DataFrame) -> DataFrame:
    """Return each trade's pool price and its inverse, plus USD prices if either token is stable."""
    usd_columns = {
        "token0_price_usd": F.expr(
            "CASE WHEN token1_is_stable THEN token1_per_token0 WHEN token0_is_stable THEN 1 END"
        ),
        "token1_price_usd": F.expr(
            "CASE WHEN token1_is_stable THEN 1 WHEN token0_is_stable THEN token0_per_token1 END"
        ),
    }
    with_inverse = trades.withColumn(
        "token0_per_token1", F.expr("try_divide(1, token1_per_token0)")
    )
    return with_inverse.withColumns(usd_columns).select(PRICE_COLUMNS)


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a non-null trader and positive input and output amounts."""
    return trades.filter("trader IS NOT NULL AND amount_in > 0 AND amount_out > 0")


def execution_slippage(trades: DataFrame) -> DataFrame:
    """Compute each trade's execution cost relative to the pre-trade pool price, in basis points.

    ``cost_bps`` is the total cost, and ``slippage_bps`` is the cost excluding the pool fee.
    """
    executions = trades.selectExpr(
        "swap_id",
        "pool_address",
        *CHAIN_ORDER,
        "fee_tier",
        "IF(token1_per_token0 > 0, token1_per_token0, NULL) AS price_after",
        "token_in_address = token0_address AS token0_in",
        "amount_in > 0 AND amount_out > 0 AS is_real",
        "amount_out_per_amount_in AS execution_rate",
    )
    by_pool = OrderedRows.of(executions, ["pool_address"], CHAIN_ORDER)
    return by_pool.measure(
        price_before=previous_non_null("price_after")
    ).rows.selectExpr(
        "swap_id",
        "pool_address",
        "block_timestamp",
        "price_before",
        "IF(token0_in, price_before, 1 / price_before) AS mid_rate",
        "execution_rate",
        "IF(is_real, 10000 * (1 - execution_rate / mid_rate), NULL) AS cost_bps",
        "cost_bps - fee_tier / 100 AS slippage_bps",
    )
