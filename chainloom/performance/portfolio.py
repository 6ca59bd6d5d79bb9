"""Hourly value and return of each address's portfolio."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from chainloom.operators.placement import broadcast_if_small
from chainloom.settings import BENCHMARK_SYMBOL

ADDRESS_HOUR_KEY = ["address", "block_timestamp"]


def hourly_address_window() -> WindowSpec:
    """Return a per-address window ordered by time. One row per hour limits partition skew."""
    return Window.partitionBy("address").orderBy("block_timestamp")


def log_ratio(numerator: str, denominator: str) -> Column:
    """Return ``ln(numerator / denominator)``, or null unless both are positive."""
    is_defined = f"{numerator} > 0 AND {denominator} > 0"
    return expr(f"IF({is_defined}, ln({numerator} / {denominator}), NULL)")


def get_benchmark_prices(
    token_prices: DataFrame, symbol: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Return the available hourly benchmark prices as ``btc_usd``."""
    return token_prices.filter(col("symbol") == symbol).selectExpr(
        "block_timestamp", "price_usd AS btc_usd"
    )


def portfolio_returns(
    balances: DataFrame, token_prices: DataFrame, benchmark: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Compute portfolio and benchmark log returns per address and hour.

    ``logret`` excludes the hour's deposits and withdrawals so that cash flows do not count as
    performance. ``naive_logret`` is the unadjusted return, for comparison.
    """
    portfolio_values = balances.groupBy(ADDRESS_HOUR_KEY).agg(
        F.sum("balance_usd").alias("value_usd"),
        F.sum("flow_usd").alias("net_flow_usd"),
        F.sum("turnover_usd").alias("turnover_usd"),
        count("*").alias("n_tokens"),
    )
    benchmark_prices = broadcast_if_small(get_benchmark_prices(token_prices, benchmark))
    window = hourly_address_window()
    with_previous = portfolio_values.join(
        benchmark_prices, "block_timestamp", "left"
    ).withColumns(
        {
            "value_before": lag("value_usd").over(window),
            "btc_before": lag("btc_usd").over(window),
        }
    )
    return with_previous.select(
        *portfolio_values.columns,
        "btc_usd",
        log_ratio("(value_usd - net_flow_usd)", "value_before").alias("logret"),
        log_ratio("value_usd", "value_before").alias("naive_logret"),
        log_ratio("btc_usd", "btc_before").alias("btc_logret"),
    )


def compute_diversification(balances: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute diversification metrics per address and hour over positive, priced holdings.

    ``concentration`` is the Herfindahl index (sum of squared weights): 1 for a single token, 1/n
    for n equally weighted tokens.
    """
    stablecoin_flags = broadcast_if_small(tokens.select("token_address", "is_stable"))
    positions = balances.filter("balance_usd > 0").join(
        stablecoin_flags, "token_address", "left"
    )
    return positions.groupBy(ADDRESS_HOUR_KEY).agg(
        count("*").alias("n_positions"),
        F.sum("balance_usd").alias("long_value_usd"),
        expr(
            "try_divide(sum(pow(balance_usd, 2)), pow(sum(balance_usd), 2)) AS concentration"
        ),
        expr("max(balance_usd) / sum(balance_usd) AS top_weight"),
        expr("sum(IF(is_stable, balance_usd, 0)) / sum(balance_usd) AS stable_weight"),
    )
