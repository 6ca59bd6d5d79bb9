"""Markouts: post-trade price moves, measured against the quoted mid price."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt, when

from chainloom.operators.asof import asof_join


def compute_mid_prices(quotes: DataFrame) -> DataFrame:
    """Compute ``mid`` per market and ``quoted_at``, skipping one-sided, locked or crossed quotes."""
    valid_quotes = quotes.filter("best_bid > 0 AND best_ask > best_bid")
    mid = expr("max_by(double(best_bid + best_ask) / 2, quote_id) AS mid")
    return valid_quotes.groupBy("market", "quoted_at").agg(mid)


def compute_fill_markouts(
    executions: DataFrame,
    mid_prices: DataFrame,
    horizon: timedelta = timedelta(minutes=5),
    max_quote_age: timedelta = timedelta(minutes=5),
    min_fills: int = 10,
    min_t_statistic: float = 3,
) -> DataFrame:
    """Compare fills with the mid at execution and ``horizon`` later, per account and market.

    ``edge_bps`` is the price improvement over the mid, which makers earn and takers pay.
    ``markout_bps`` is the subsequent move of the mid in the account's favour. Both are averaged
    over the ``n_measured`` fills that have a fresh quote at both times. An account ``is_informed``
    if its mean markout is positive and statistically significant. Liquidations are excluded because
    they are involuntary.
    """
    fills = executions.filter("kind = 'fill'").selectExpr(
        "address", "market", "event_id", "event_time", "side", "double(price) AS price"
    )
    lookup_times = fills.withColumn(
        "is_later", expr("explode(array(false, true))")
    ).withColumn(
        "moment",
        when(col("is_later"), fills.event_time + horizon).otherwise(fills.event_time),
    )
    quotes = mid_prices.withColumn("moment", col("quoted_at"))
    is_fresh = col("quoted_at") >= col("moment") - max_quote_age
    fills_with_mids = (
        asof_join(lookup_times, quotes, ["market"], "moment", ["event_id"])
        .groupBy(fills.columns)
        .agg(
            F.max(when(is_fresh & ~col("is_later"), col("mid"))).alias("mid"),
            F.max(when(is_fresh & col("is_later"), col("mid"))).alias("later"),
        )
        .withColumn(
            "bps", expr("IF(later > 0, IF(side = 'buy', 10000, -10000) / mid, NULL)")
        )
    )
    account_stats = fills_with_mids.groupBy("address", "market").agg(
        count("*").alias("n_fills"),
        count("bps").alias("n_measured"),
        expr("avg(bps * (mid - price)) AS edge_bps"),
        expr("avg(bps * (later - mid)) AS markout_bps"),
        expr("stddev_samp(bps * (later - mid)) AS deviation"),
    )
    is_significant = col("markout_bps") * sqrt("n_measured") > min_t_statistic * col(
        "deviation"
    )
    is_informed = ((col("n_measured") >= min_fills) & is_significant).eqNullSafe(True)
    return account_stats.withColumn("is_informed", is_informed).drop("deviation")
