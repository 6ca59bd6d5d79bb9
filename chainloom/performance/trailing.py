"""Performance and risk metrics per address over a trailing 24-hour window."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import concat_ws, expr

from chainloom.functions.times import hour_label
from chainloom.performance.portfolio import ADDRESS_HOUR_KEY, hourly_address_window

TRAILING_HOURS = 24

# Denominators below these thresholds are floating-point noise and would give huge, unstable ratios.
MIN_BETA_DENOMINATOR = 1e-12
MIN_VARIANCE = 1e-18


def _trailing_window() -> WindowSpec:
    return hourly_address_window().rowsBetween(1 - TRAILING_HOURS, Window.currentRow)


def _with_trailing_aggregates(
    returns: DataFrame, aggregates: dict[str, str]
) -> DataFrame:
    window = _trailing_window()
    return returns.withColumns(
        {name: expr(sql).over(window) for name, sql in aggregates.items()}
    )


def compute_trader_metrics(
    returns: DataFrame, pairwise_beta: bool = False
) -> DataFrame:
    """Compute trailing return, alpha, beta, Sharpe, Sortino and turnover per address and hour.

    ``n_obs`` is the number of non-null hourly returns in the window. By default, beta sums each
    series over its own non-null hours. ``pairwise_beta`` uses only hours where both series are
    non-null, which gives a true regression slope.
    """
    x, y = "logret", "btc_logret"
    if pairwise_beta:
        x, y = f"IF({y} IS NULL, NULL, {x})", f"IF({x} IS NULL, NULL, {y})"
    aggregates = {
        "n_obs": "count(logret)",
        "own_sum": "sum(logret)",
        "btc_sum": "sum(btc_logret)",
        "variance": "var_samp(logret)",
        "squared_losses": "sum(IF(logret < 0, logret * logret, 0))",
        "turnover_24": "sum(turnover_usd)",
        "n": f"count({x})",
        "sx": f"sum({x})",
        "sy": f"sum({y})",
        "sxy": f"sum({x} * {y})",
        "syy": f"sum({y} * {y})",
    }
    moments = _with_trailing_aggregates(returns, aggregates).selectExpr(
        "*",
        "n * syy - sy * sy AS btc_spread",
        f"sqrt({TRAILING_HOURS}) * try_divide(own_sum, n_obs) AS scaled_mean",
        "try_divide(squared_losses, n_obs) AS downside",
    )
    row_id = concat_ws("-", "address", hour_label("block_timestamp"))
    return moments.withColumn("trader_hour_id", row_id).selectExpr(
        "trader_hour_id",
        "block_timestamp",
        "address",
        "value_usd",
        "net_flow_usd",
        "n_tokens",
        "btc_usd",
        "logret",
        "btc_logret",
        "n_obs",
        "expm1(own_sum) AS geometric_return_24",
        "expm1(btc_sum) AS btc_return_24",
        f"""IF(abs(btc_spread) >= {MIN_BETA_DENOMINATOR}, (n * sxy - sx * sy) / btc_spread, NULL)
            AS beta_24""",
        "geometric_return_24 - coalesce(beta_24, 0) * btc_return_24 AS alpha_24",
        f"IF(variance >= {MIN_VARIANCE}, scaled_mean / sqrt(variance), NULL) AS sharpe_24",
        f"IF(downside >= {MIN_VARIANCE}, scaled_mean / sqrt(downside), NULL) AS sortino_24",
        "try_divide(turnover_24, abs(value_usd)) AS turnover_ratio_24",
        "turnover_usd",
        "turnover_24",
    )


def compute_volatility_and_var(returns: DataFrame) -> DataFrame:
    """Compute trailing daily volatility and one-hour 95% value at risk (VaR).

    VaR uses the historical method: the linearly interpolated 5th percentile of hourly log returns.
    """
    aggregates = {
        "n_obs": "count(logret)",
        "sigma": "stddev_samp(logret)",
        "btc_sigma": "stddev_samp(btc_logret)",
        "logrets": "collect_list(logret)",
    }
    with_percentile = _with_trailing_aggregates(returns, aggregates).selectExpr(
        "*",
        "sort_array(logrets) AS sorted",
        "0.05D * (n_obs - 1) AS place",
        "get(sorted, int(place)) AS below",
        "below + (place - int(place)) * (get(sorted, int(place) + 1) - below) AS worst",
    )
    return with_percentile.selectExpr(
        *ADDRESS_HOUR_KEY,
        "n_obs",
        f"sigma * sqrt({TRAILING_HOURS}) AS sigma_24",
        f"btc_sigma * sqrt({TRAILING_HOURS}) AS btc_sigma_24",
        "1 - exp(worst) AS var_95",
        "IF(value_usd > 0, var_95 * value_usd, NULL) AS var_95_usd",
    )
