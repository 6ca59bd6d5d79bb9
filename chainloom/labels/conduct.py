"""Labels based on trading behaviour: routers, sandwich bots and wash traders."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    struct,
    when,
)

from chainloom.dex.trades import filter_valid_trades
from chainloom.functions.chain import CHAIN_ORDER, LOG_KEY, sum_or_zero
from chainloom.operators.ordered import before_row, up_to_row
from chainloom.sources.scratch import materialize


def router_labels(swaps: DataFrame, min_signers: int = 2) -> DataFrame:
    """Aggregate swaps per pool caller, flagging routers: callers used by several other signers."""
    callers = materialize(
        swaps.filter(isnotnull("sender"))
        .groupBy(
            col("sender").alias("address"), "pool_address", "initiator", "is_routed"
        )
        .count()
        .groupBy("address")
        .agg(
            F.sum("count").alias("n_swaps"),
            expr("sum(IF(is_routed, count, 0)) AS n_routed"),
            expr("count(DISTINCT nullif(initiator, address)) AS n_signers"),
            count_distinct("pool_address").alias("n_pools"),
        )
    )
    return callers.withColumns(
        {
            "swap_share": col("n_swaps") / callers.agg(F.sum("n_swaps")).scalar(),
            "is_router": col("n_signers") >= min_signers,
        }
    )


def _cumulative_flow(in_direction: Column, window: WindowSpec) -> Column:
    """Return the running trade count and USD volume for one trade direction.

    Volume is summed as decimals, with values that overflow the decimal type summed separately, so
    that one huge trade doesn't cause precision loss for later small trades.
    """
    usd = when(in_direction, expr("coalesce(notional_usd, 0)")).otherwise(0)
    usd_decimal = usd.try_cast("decimal(27, 10)")
    return struct(
        count_if(in_direction).over(window).alias("trades"),
        F.sum(coalesce(usd_decimal, lit(0))).over(window).alias("usd"),
        F.sum(when(usd_decimal.isNull(), usd).otherwise(0))
        .over(window)
        .alias("absurd"),
    )


def detect_sandwich_bots(trades: DataFrame) -> DataFrame:
    """Return one row per trader who front-ran and back-ran other traders within a block.

    Victims are trades in the front-run's direction that precede the attacker's next trade, so
    their count and volume are differences of running totals, partitioned by pool and block.
    """
    partition_cols = ["pool_address", "block_number"]
    running_window = up_to_row(Window.partitionBy(partition_cols).orderBy(CHAIN_ORDER))
    sells_token0 = expr("token_in_address = token0_address")
    flows = {
        "selling": _cumulative_flow(sells_token0, running_window),
        "buying": _cumulative_flow(~sells_token0, running_window),
    }
    trader_window = Window.partitionBy(*partition_cols, "trader").orderBy(CHAIN_ORDER)
    next_trade = lead(struct("sells_token0", "transaction_hash", *flows)).over(
        trader_window
    )
    sandwiches = (
        filter_valid_trades(trades)
        .withColumns({"sells_token0": sells_token0, **flows})
        .withColumn("back", next_trade)
        .filter(
            "back.sells_token0 <> sells_token0 AND back.transaction_hash <> transaction_hash"
        )
        .selectExpr(
            "trader",
            "block_timestamp",
            "IF(sells_token0, selling, buying) AS at_front",
            "IF(sells_token0, back.selling, back.buying) AS at_back",
        )
        .filter("at_back.trades > at_front.trades")
    )
    victim_usd = expr(
        "(at_back.usd - at_front.usd) + (at_back.absurd - at_front.absurd)"
    )
    return sandwiches.groupBy("trader").agg(
        count("*").alias("n_sandwiches"),
        expr("sum(at_back.trades - at_front.trades) AS n_victim_trades"),
        F.sum(victim_usd).alias("victim_usd"),
        F.min("block_timestamp").alias("first_seen_at"),
        F.max("block_timestamp").alias("last_seen_at"),
    )


def _bucket_trades(
    trades: DataFrame, within_seconds: int, tolerance: float
) -> DataFrame:
    """Expand each trade into a candidate (``offer``) row for its input and probes for its output.

    The candidate falls in one time bucket (``span``) and one amount bucket (``cell``). Probes cover
    the same and next time buckets, and every amount bucket that overlaps the tolerance range.
    """
    span_micros = within_seconds * 1_000_000
    log_lower = math.log1p(-tolerance)
    log_upper = math.log1p(tolerance)
    # Slightly narrow the buckets and widen the tolerance range to guard against rounding errors.
    bucket_width = 0.99 * (log_upper - log_lower)
    epsilon = 1e-9
    time_bucketed = trades.selectExpr(
        "*",
        "unix_micros(block_timestamp) AS micros",
        f"micros DIV {span_micros} AS own_span",
    )
    unpivoted = time_bucketed.selectExpr(
        "trader",
        "pool_address",
        *CHAIN_ORDER,
        "notional_usd",
        f"""stack(3,
            'offer', token_in_address, amount_in, own_span, micros,
            'same_span', token_out_address, amount_out, own_span, micros,
            'next_span', token_out_address, amount_out, own_span + 1, micros + {span_micros}
        ) AS (role, token, amount, span, at)""",
    )
    return unpivoted.selectExpr(
        "*",
        "IF(role = 'offer', amount, NULL) AS offered",
        f"""explode(sequence(
            floor((ln(amount) + IF(role = 'offer', 0, {log_lower - epsilon}D)) / {bucket_width}D),
            floor((ln(amount) + IF(role = 'offer', 0, {log_upper + epsilon}D)) / {bucket_width}D)
        )) AS cell""",
    )


def flag_reversed_trades(
    trades: DataFrame, within_seconds: int, tolerance: float
) -> DataFrame:
    """Flag valid trades as ``is_reversed`` if the trader soon swapped a similar amount back.

    Pairwise comparison would be quadratic for the high-volume bots this targets. Instead, amounts
    are split into buckets no wider than the tolerance range, and time into buckets of
    ``within_seconds``. A range that overlaps a bucket covers one of its boundaries, so the bucket
    has a match if and only if its min or max amount matches. For each of the few amount buckets it
    overlaps, a trade therefore only needs the min and max over the rest of its own time bucket and
    the start of the next.
    """
    if not 0 < tolerance < 1:
        raise ValueError(f"tolerance must lie between 0 and 1, not {tolerance}")
    bucket_window = Window.partitionBy(
        "span", "cell", "trader", "pool_address", "token"
    )
    frames = {
        "same_span": before_row(bucket_window.orderBy(*map(desc, CHAIN_ORDER))),
        "next_span": up_to_row(bucket_window.orderBy("at", isnull("offered"))),
    }
    amount = col("amount")
    amount_diffs = [
        when(col("role") == role, F.abs(agg_func("offered").over(frame) - amount))
        for role, frame in frames.items()
        for agg_func in (F.min, F.max)
    ]
    return (
        _bucket_trades(filter_valid_trades(trades), within_seconds, tolerance)
        .withColumn("has_match", least(*amount_diffs) <= amount * tolerance)
        .groupBy(*LOG_KEY, "trader", "notional_usd")
        .agg((count_if("has_match") > 0).alias("is_reversed"))
    )


def detect_wash_trading(
    trades: DataFrame,
    within_seconds: int = 600,
    tolerance: float = 0.01,
    min_reversed: int = 3,
    min_share: float = 0.25,
) -> DataFrame:
    """Return one row per trader with at least one reversed trade.

    ``is_wash`` is true if the trader's reversals meet both ``min_reversed`` and ``min_share``.
    """
    trader_stats = (
        flag_reversed_trades(trades, within_seconds, tolerance)
        .groupBy("trader")
        .agg(
            count("*").alias("n_trades"),
            count_if("is_reversed").alias("n_reversed"),
            expr("count_if(is_reversed) / count(*) AS reversed_share"),
            sum_or_zero(expr("IF(is_reversed, notional_usd, NULL)")).alias(
                "reversed_usd"
            ),
        )
    )
    is_wash = (col("n_reversed") >= min_reversed) & (col("reversed_share") >= min_share)
    return trader_stats.filter("n_reversed > 0").withColumn("is_wash", is_wash)
