"""Alpha and beta against a market-wide basket instead of a single benchmark token."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lag,
    regr_slope,
    try_divide,
    var_pop,
    when,
)

from chainloom.operators.placement import broadcast_if_small, prepare_lookup

# Below this variance the basket return is effectively constant, so beta is left null.
MIN_BASKET_VARIANCE = 1e-15


def compute_basket_returns(balances: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute the hourly log return of a cap-weighted basket of all tokens except stablecoins.

    Weights are lagged by one hour. A token's positive tracked holdings serve as a proxy for its
    market capitalisation.
    """
    volatile_tokens = broadcast_if_small(tokens.filter("NOT is_stable"))
    token_window = Window.partitionBy("token_address").orderBy("block_timestamp")
    token_returns = (
        balances.join(volatile_tokens, "token_address", "left_semi")
        .groupBy("token_address", "block_timestamp")
        .agg(
            expr("sum(greatest(balance_usd, 0)) AS size"),
            F.max("price_usd").alias("price"),
        )
        .select(
            "block_timestamp",
            lag("size").over(token_window).alias("weight"),
            try_divide("price", lag("price").over(token_window)).alias("growth"),
        )
    )
    return (
        token_returns.filter("weight > 0 AND growth IS NOT NULL")
        .groupBy("block_timestamp")
        .agg(expr("ln(sum(weight * growth) / sum(weight)) AS basket_logret"))
    )


def compute_market_alpha(returns: DataFrame, basket_returns: DataFrame) -> DataFrame:
    """Compute alpha and beta per address over the hours in which both returns are non-null."""
    paired_returns = returns.join(
        prepare_lookup(basket_returns), "block_timestamp", "left"
    ).selectExpr(
        "address",
        "IF(basket_logret IS NULL, NULL, logret) AS own",
        "IF(logret IS NULL, NULL, basket_logret) AS basket",
    )
    regression_stats = paired_returns.groupBy("address").agg(
        count("own").alias("n_obs"),
        expr("expm1(sum(own)) AS total_return"),
        expr("expm1(sum(basket)) AS basket_return"),
        when(
            var_pop("basket") >= MIN_BASKET_VARIANCE, regr_slope("own", "basket")
        ).alias("beta"),
    )
    return regression_stats.withColumn(
        "alpha", expr("total_return - coalesce(beta, 0) * basket_return")
    )
