"""Reconstruct orders from place, fill and cancel events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    min_by,
    when,
)

from chainloom.functions.chain import sum_or_zero
from chainloom.functions.times import micros_between
from chainloom.operators.grid import table_max
from chainloom.operators.ordered import OrderedRows, latest, running_sum
from chainloom.operators.ranks import exact_medians
from chainloom.sources.scratch import materialize

# SQL predicate that a valid order or execution must satisfy.
HAS_VALID_TERMS = (
    "market IS NOT NULL AND side IN ('buy', 'sell') AND price > 0 AND size > 0"
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Lowercase addresses and deduplicate events by ``event_id``."""
    return events.withColumn("address", lower("address")).dropDuplicates(["event_id"])


def get_executions(events: DataFrame) -> DataFrame:
    """Return deduplicated fills and liquidations with valid terms."""
    return deduplicate_events(
        events.filter(f"kind IN ('fill', 'liquidation') AND {HAS_VALID_TERMS}")
    )


def build_orders(events: DataFrame) -> DataFrame:
    """Build one row per order with its terms, fill totals and earliest cancel time.

    Terms come from the first ``place`` event for each ``order_id``. Fills and cancels are matched
    on that id regardless of time or address, because the feed may deliver them out of order.
    """
    order_events = events.filter(
        "order_id IS NOT NULL AND kind IN ('place', 'fill', 'cancel')"
    )
    terms = expr(
        "struct(event_id, event_time AS placed_at, address, market, side, price, size)"
    )
    return (
        deduplicate_events(order_events)
        .groupBy("order_id")
        .agg(
            min_by(terms, expr("IF(kind = 'place', event_id, NULL)")).alias("terms"),
            expr("count_if(kind = 'fill') AS n_fills"),
            sum_or_zero(expr("IF(kind = 'fill', size, NULL)")).alias("filled"),
            expr("min(IF(kind = 'cancel', event_time, NULL)) AS cancelled_at"),
        )
        .select("order_id", "terms.*", "n_fills", "filled", "cancelled_at")
        .filter(HAS_VALID_TERMS)
    )


def get_open_orders(orders: DataFrame) -> DataFrame:
    """Return the orders still open after all events, with their queue position per price level."""
    resting_orders = orders.filter("cancelled_at IS NULL AND size > filled").selectExpr(
        "order_id",
        "address",
        "market",
        "side",
        "price",
        "CAST(size - filled AS DECIMAL(28, 6)) AS remaining",
        "placed_at",
        "event_id",
    )
    queues = OrderedRows.of(
        resting_orders, ["market", "side", "price"], ["event_id"]
    ).measure(queue_position=running_sum(lit(1)), size_through=running_sum("remaining"))
    size_ahead = expr("CAST(size_through - remaining AS DECIMAL(28, 6))")
    return queues.rows.withColumn("size_ahead", size_ahead).drop(
        "event_id", "size_through"
    )


def compute_resting_spans(events: DataFrame) -> DataFrame:
    """Return orders with a non-empty resting interval from ``placed_at`` to ``ended_at``.

    An order ends at the earliest of its first cancel, the fill that completes it, and the end of
    the feed.
    """
    orders = materialize(build_orders(events))
    fills = deduplicate_events(
        events.filter("kind = 'fill' AND order_id IS NOT NULL")
    ).selectExpr("order_id", "event_time", "event_id", "size AS fill_size")
    # The size row has a null event time, so it sorts first and is forward-filled onto the fills.
    sizes = orders.filter("n_fills > 0").select("order_id", "size")
    cumulative_fills = OrderedRows.of(
        fills.unionByName(sizes, allowMissingColumns=True),
        ["order_id"],
        ["event_time", "event_id"],
    ).measure(order_size=latest("size"), filled=running_sum("fill_size"))
    completion_times = (
        cumulative_fills.rows.filter("filled >= order_size")
        .groupBy("order_id")
        .agg(F.min("event_time").alias("completed_at"))
    )
    ended_at = least("cancelled_at", "completed_at", table_max(events, "event_time"))
    return (
        orders.join(completion_times, "order_id", "left")
        .withColumn("ended_at", ended_at)
        .filter("ended_at > placed_at")
    )


def compute_cancel_ratios(
    orders: DataFrame, min_orders: int = 100, min_ratio: float = 0.9
) -> DataFrame:
    """Compute the cancel ratio and median time to cancel for each address.

    Addresses that place many orders and cancel nearly all of them are flagged as high-frequency.
    """
    lifetime_ms = greatest(micros_between("placed_at", "cancelled_at") / 1000, lit(0))
    lifetimes = materialize(
        orders.select(
            "address",
            "n_fills",
            when(isnotnull("cancelled_at"), lifetime_ms).alias("life_ms"),
        )
    )
    counts = lifetimes.groupBy("address").agg(
        count("*").alias("n_orders"),
        count("life_ms").alias("n_cancelled"),
        expr("count_if(n_fills > 0) AS n_filled"),
        expr("count(life_ms) / count(*) AS cancel_ratio"),
    )
    medians = exact_medians(lifetimes, ["address"], "life_ms", "median_life_ms")
    return counts.join(medians, "address", "left").withColumn(
        "is_high_frequency",
        (col("n_orders") >= min_orders) & (col("cancel_ratio") >= min_ratio),
    )
