"""Token flows by entity category, exchange inflows, and deposit address detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnotnull

from chainloom.entities.tags import EXCHANGE, get_addresses_in_category
from chainloom.functions.exact import exact_sum_or_zero
from chainloom.functions.times import DAY, utc_date
from chainloom.holdings.history import (
    compute_daily_changes,
    build_daily_snapshots,
    compute_holding_streaks,
)
from chainloom.holdings.transfers import HOLDING_KEY
from chainloom.operators.ordered import OrderedRows, running_sum
from chainloom.operators.placement import broadcast_if_small, prepare_lookup
from chainloom.sources.scratch import materialize


def compute_category_flows(legs: DataFrame, tag_history: DataFrame) -> DataFrame:
    """Aggregate inflows and outflows by day, category and token using point-in-time tags.

    Each tag version adds 1 to a running count when it starts and subtracts 1 when it ends. A leg
    belongs to a category while the count is positive. This counts each leg once even if several
    providers agree, and avoids joining legs to every tag version of their address.
    """
    category_key = ["address", "category"]
    validity_events = materialize(
        tag_history.selectExpr(
            *category_key,
            "stack(2, timestamp_from, 1, timestamp_to, -1) AS (block_timestamp, step)"
        ).filter(isnotnull("block_timestamp"))
    )
    candidate_legs = legs.join(
        broadcast_if_small(validity_events.select(category_key).distinct()), "address"
    ).select(
        *category_key, "block_timestamp", "log_index", "token_address", "delta_raw"
    )
    # Validity events have a null log index, so they sort before legs with the same timestamp.
    timeline = OrderedRows.of(
        candidate_legs.unionByName(validity_events, allowMissingColumns=True),
        category_key,
        ["block_timestamp", "log_index"],
    ).measure(n_valid=running_sum("step"))
    return (
        timeline.rows.filter("step IS NULL AND n_valid > 0")
        .groupBy(
            utc_date("block_timestamp").alias("block_date"), "category", "token_address"
        )
        .agg(
            count("*").alias("n_legs"),
            count_distinct("address").alias("n_addresses"),
            exact_sum_or_zero("greatest(delta_raw, 0)").alias("inflow_raw"),
            exact_sum_or_zero("greatest(0 - delta_raw, 0)").alias("outflow_raw"),
            exact_sum_or_zero("delta_raw").alias("net_raw"),
        )
    )


def find_deposit_addresses(legs: DataFrame, labels: DataFrame) -> DataFrame:
    """Find untagged addresses that receive tokens and forward them only to one exchange wallet.

    ``labels`` should be a materialized table of current labels because it is read twice.
    """
    recipient = expr("IF(direction = 'out', counterparty, NULL)")
    forwarders = (
        legs.filter("delta_raw <> 0 AND counterparty <> address")
        .groupBy("address", "direction", "counterparty")
        .agg(count("*").alias("n_legs"), F.min("block_timestamp").alias("first_at"))
        .groupBy("address")
        .agg(
            count(recipient).alias("n_receivers"),
            F.min(recipient).alias("exchange_address"),
            expr("count_if(direction = 'in') AS n_depositors"),
            expr("sum(IF(direction = 'out', n_legs, 0)) AS n_sweeps"),
            expr("min(IF(direction = 'out', first_at, NULL)) AS timestamp_from"),
        )
        .filter("n_receivers = 1 AND n_depositors > 0")
    )
    exchange_wallets = labels.filter(col("category") == EXCHANGE).selectExpr(
        "address AS exchange_address", "entity_name"
    )
    return (
        forwarders.join(labels, "address", "left_anti")
        .join(broadcast_if_small(exchange_wallets), "exchange_address")
        .select(
            "address",
            "exchange_address",
            "entity_name",
            "n_depositors",
            "n_sweeps",
            "timestamp_from",
        )
    )


def compute_exchange_inflows_by_age(legs: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate exchange inflows by day, token and the sender's holding period in days.

    Inflows of long-held tokens are a common signal that long-term holders are selling.
    Both ``legs`` and ``labels`` should be materialized because they are read several times.
    """
    exchange_addresses = prepare_lookup(
        get_addresses_in_category(labels, EXCHANGE).union(
            find_deposit_addresses(legs, labels).select("address")
        )
    )
    deposits = (
        legs.filter("delta_raw < 0")
        .join(exchange_addresses.toDF("counterparty"), "counterparty", "left_semi")
        .groupBy(*HOLDING_KEY, DAY.floor("block_timestamp").alias("day"))
        .agg(count("*").alias("n_transfers"), expr("-sum(amount) AS amount"))
        .join(exchange_addresses, "address", "left_anti")
    )
    previous_day_streaks = compute_holding_streaks(
        build_daily_snapshots(materialize(compute_daily_changes(legs)))
    ).select(*HOLDING_KEY, DAY.shift("day", 1).alias("day"), "days_held")
    return (
        deposits.join(previous_day_streaks, [*HOLDING_KEY, "day"], "left")
        .groupBy(
            utc_date("day").alias("block_date"),
            "token_address",
            expr("coalesce(days_held, 0) AS days_held"),
        )
        .agg(
            F.sum("n_transfers").alias("n_transfers"),
            count("*").alias("n_senders"),
            F.sum("amount").alias("amount"),
        )
    )
