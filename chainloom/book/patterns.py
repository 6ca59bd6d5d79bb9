"""Detect quoting patterns: two-sided market making, preserving queue priority, and spoofing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr, max_by, when

from chainloom.book.orders import deduplicate_events
from chainloom.functions.chain import sum_or_zero
from chainloom.functions.times import micros_between
from chainloom.operators.asof import asof_join
from chainloom.operators.ordered import (
    OrderedRows,
    preceding_max,
    lead_value,
    running_sum,
)

ACCOUNT_MARKET_KEY = ["address", "market"]


def detect_market_makers(
    resting_spans: DataFrame, min_two_sided_share: float = 0.25, min_resting: int = 4
) -> DataFrame:
    """Flag market makers per market by two-sided quoting time and peak resting order count.

    Each order adds 1 to its side's count when placed and subtracts 1 when it ends. Running sums of
    these deltas give the resting orders in each interval, so overlapping time is counted once.
    """
    count_deltas = (
        resting_spans.selectExpr(
            "*", "stack(2, placed_at, 1, ended_at, -1) AS (at, step)"
        )
        .groupBy(*ACCOUNT_MARKET_KEY, "at")
        .agg(
            expr("sum(IF(side = 'buy', step, 0)) AS buy_step"),
            expr("sum(IF(side = 'sell', step, 0)) AS sell_step"),
        )
    )
    resting_counts = OrderedRows.of(count_deltas, ACCOUNT_MARKET_KEY, ["at"]).measure(
        buys=running_sum("buy_step"),
        sells=running_sum("sell_step"),
        until=lead_value("at"),
    )
    interval_micros = micros_between("at", "until")
    quoted_micros = sum_or_zero(when(expr("buys + sells > 0"), interval_micros))
    two_sided_micros = sum_or_zero(
        when(expr("buys > 0 AND sells > 0"), interval_micros)
    )
    quote_stats = resting_counts.rows.groupBy(ACCOUNT_MARKET_KEY).agg(
        (quoted_micros / 1e6).alias("quoted_seconds"),
        (two_sided_micros / 1e6).alias("two_sided_seconds"),
        (two_sided_micros / quoted_micros).alias("two_sided_share"),
        expr("max(buys + sells) AS max_resting"),
    )
    return quote_stats.withColumn(
        "is_market_maker",
        (col("two_sided_share") >= min_two_sided_share)
        & (col("max_resting") >= min_resting),
    )


def compute_quote_hysteresis(
    resting_spans: DataFrame,
    executions: DataFrame,
    min_drift_bps: float = 5,
    min_orders: int = 10,
    min_held_share: float = 0.25,
    min_tranche_share: float = 0.05,
) -> DataFrame:
    """Measure each account's tendency to preserve queue priority in each market.

    Repricing or resizing an order loses its priority, so a maker that values priority avoids both.
    An order is *held* if the last traded price drifted by at least ``min_drift_bps`` between its
    placement and its end. It is a *tranche* if it adds size at a price where the account already
    has a resting order. ``is_hysteretic`` requires the minimum order count and both minimum shares.
    """
    level_key = [*ACCOUNT_MARKET_KEY, "side", "price"]
    spans = resting_spans.select(*level_key, "event_id", "placed_at", "ended_at")
    span_boundaries = (
        OrderedRows.of(spans, level_key, ["placed_at", "event_id"])
        .measure(occupied_until=preceding_max("ended_at"))
        .rows.selectExpr(
            *ACCOUNT_MARKET_KEY,
            "event_id",
            "(occupied_until > placed_at) IS TRUE AS is_tranche",
            "stack(2, placed_at, true, ended_at, false) AS (event_time, is_start)",
        )
    )
    last_prices = executions.groupBy("market", "event_time").agg(
        max_by("price", "event_id").cast("double").alias("traded")
    )
    price_drifts = (
        asof_join(span_boundaries, last_prices, ["market"], "event_time", ["event_id"])
        .groupBy(*ACCOUNT_MARKET_KEY, "event_id", "is_tranche")
        .agg(
            expr("max(IF(is_start, traded, NULL)) AS at_start"),
            expr("max(IF(is_start, NULL, traded)) AS at_end"),
        )
        .withColumn("drift", expr("10000 * abs(at_end / at_start - 1)"))
    )
    n_orders = count("*")
    n_held = count_if(col("drift") >= min_drift_bps)
    quote_stats = price_drifts.groupBy(ACCOUNT_MARKET_KEY).agg(
        n_orders.alias("n_orders"),
        n_held.alias("n_held"),
        (n_held / n_orders).alias("held_share"),
        avg("drift").alias("mean_drift_bps"),
        count_if("is_tranche").alias("n_tranches"),
        (count_if("is_tranche") / n_orders).alias("tranche_share"),
    )
    return quote_stats.withColumn(
        "is_hysteretic",
        (col("n_orders") >= min_orders)
        & (col("held_share") >= min_held_share)
        & (col("tranche_share") >= min_tranche_share),
    )


def detect_spoofing(
    orders: DataFrame,
    events: DataFrame,
    max_lifetime_seconds: float = 5,
    min_size_ratio: int = 10,
) -> DataFrame:
    """Find large unfilled orders cancelled quickly while the account traded the opposite side.

    Fills during an order's lifetime are the running fill total just after cancellation minus the
    total just before placement, which avoids a range join between orders and fills.
    """
    lifetime = micros_between("placed_at", "cancelled_at")
    candidates = orders.filter(
        (col("n_fills") == 0) & lifetime.between(0, max_lifetime_seconds * 1e6)
    )
    span_boundaries = candidates.selectExpr(
        *ACCOUNT_MARKET_KEY,
        "IF(side = 'buy', 'sell', 'buy') AS side",
        "event_id",
        "struct(order_id, address, market, side, size, placed_at, cancelled_at) AS candidate",
        "stack(2, placed_at, -1, cancelled_at, 1) AS (event_time, edge)",
    )
    fills = deduplicate_events(events.filter("kind = 'fill' AND size > 0")).selectExpr(
        *ACCOUNT_MARKET_KEY, "side", "event_id", "event_time", "0 AS edge", "size"
    )
    running_totals = OrderedRows.of(
        span_boundaries.unionByName(fills, allowMissingColumns=True),
        [*ACCOUNT_MARKET_KEY, "side"],
        ["event_time", "edge", "event_id"],
    ).measure(n_fills=running_sum(expr("int(edge = 0)")), filled=running_sum("size"))
    return (
        running_totals.rows.filter("edge <> 0")
        .groupBy("candidate")
        .agg(
            expr("sum(edge * n_fills) AS n_opposite_fills"),
            expr("CAST(sum(edge * filled) AS DECIMAL(28, 6)) AS opposite_size"),
        )
        .select("candidate.*", "n_opposite_fills", "opposite_size")
        .filter("n_opposite_fills > 0")
        .filter(col("size") >= col("opposite_size") * min_size_ratio)
    )
