"""Realized and unrealized PnL from trades against stablecoins.

Lot matching looks sequential, but has a closed form in running totals. A trader's purchases of a
token form consecutive intervals of cumulative quantity, which sales consume in FIFO order. Any
quantity sold beyond the available inventory is permanently unmatched, so the unmatched total is the
running maximum of cumulative sales minus cumulative purchases, floored at zero. This needs only
running sums and maxima in exact raw units, so even a single bot's fills can be distributed across
the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, least, when

from chainloom.dex.trades import filter_valid_trades
from chainloom.functions import exact
from chainloom.functions.chain import CHAIN_ORDER, sum_or_zero, to_whole_tokens
from chainloom.operators.ordered import (
    OrderedRows,
    preceding_max,
    group_max,
    group_sum,
    latest,
    running_sum,
    running_wide_sum,
)
from chainloom.operators.placement import prepare_lookup

POSITION_KEY = ["trader", "token_address"]

_SALE_COLUMNS = [
    "swap_id",
    "block_timestamp",
    "decimals",
    "quantity",
    "matched",
    "money",
]


def extract_fills(enriched_swaps: DataFrame) -> DataFrame:
    """Return listed-token trades against stablecoins, with raw ``quantity`` and USD ``money``."""
    return (
        filter_valid_trades(enriched_swaps)
        .filter("token_in_is_stable <> token_out_is_stable")
        .selectExpr(
            "swap_id",
            "trader",
            *CHAIN_ORDER,
            "token_in_is_stable AS is_buy",
            "IF(is_buy, token_out_address, token_in_address) AS token_address",
            "IF(is_buy, token_out_decimals, token_in_decimals) AS decimals",
            "IF(is_buy, raw_out, raw_in) AS quantity",
            "notional_usd AS money",
        )
    )


def _compute_running_inventory(fills: DataFrame) -> OrderedRows:
    """Add the position's running inventory totals to each fill.

    ``bought`` is the cumulative quantity purchased and ``used`` is the part consumed by sales,
    both as wide integers. ``matched`` is the fill's quantity, less any amount sold in excess of
    the inventory.
    """
    zero = exact.widen("0")
    return (
        OrderedRows.of(fills, POSITION_KEY, CHAIN_ORDER)
        .with_columns(
            purchase=exact.widen("IF(is_buy, quantity, 0)"),
            sale=exact.widen("IF(is_buy, 0, quantity)"),
        )
        .measure(bought=running_wide_sum("purchase"), sold=running_wide_sum("sale"))
        .with_columns(ahead=exact.subtract("sold", "bought"))
        .measure(most_ahead=preceding_max("ahead"))
        .with_columns(
            unmatched_before=greatest(zero, "most_ahead"),
            unmatched=greatest(zero, "most_ahead", "ahead"),
        )
        .with_columns(
            excess=exact.subtract("unmatched", "unmatched_before"),
            used=exact.subtract("sold", "unmatched"),
        )
        .with_columns(matched=col("quantity") - exact.narrow("excess"))
    )


def _match_fifo_lots(fills: DataFrame) -> DataFrame:
    """Return one row per matched (sale, lot) pair, plus one per sale with no matching lot.

    Each purchase and each matched sale is an interval of cumulative quantity. With the intervals
    sorted by start, each start begins at most one overlap: between the current ``lot`` and the
    current ``sale``.
    """
    interval_cols = {
        "stop": expr("IF(is_buy, bought, used)"),
        "length": exact.widen("matched"),
    }
    intervals = (
        _compute_running_inventory(fills)
        .with_columns(**interval_cols)
        .with_columns(start=exact.subtract("stop", "length"), is_sale=~col("is_buy"))
        .rows.select(*POSITION_KEY, *_SALE_COLUMNS, "start", "stop", "is_sale")
    )
    lot = expr("IF(is_sale, NULL, struct(stop, money / double(quantity) AS unit_cost))")
    sale = expr("IF(is_sale AND matched > 0, struct(stop, swap_id), NULL)")
    return (
        OrderedRows.of(intervals, POSITION_KEY, ["start", "is_sale", "swap_id"])
        .measure(lot=latest(lot), sale=latest(sale))
        .rows.withColumn("overlaps", expr("matched > 0 AND sale.stop > start"))
        .filter("is_sale OR overlaps")
        .withColumn("overlap_stop", least("lot.stop", "sale.stop"))
        .withColumn("overlap", exact.subtract("overlap_stop", "start"))
        .withColumn("swap_id", expr("IF(is_sale, swap_id, sale.swap_id)"))
    )


def compute_realized_fifo_pnl(fills: DataFrame) -> DataFrame:
    """Compute realized PnL per sale by matching it to the oldest open lots."""

    def get_sale_value(value: Column) -> Column:
        return F.max(when(col("is_sale"), value))

    cost = when(col("overlaps"), exact.to_double("overlap") * col("lot.unit_cost"))
    return (
        _match_fifo_lots(fills)
        .groupBy("swap_id", *POSITION_KEY)
        .agg(
            get_sale_value(col("block_timestamp")).alias("block_timestamp"),
            get_sale_value(to_whole_tokens("quantity")).alias("sold_quantity"),
            get_sale_value(to_whole_tokens("matched")).alias("matched_quantity"),
            count_if("overlaps").alias("n_lots"),
            get_sale_value(expr("double(matched) / double(quantity) * money")).alias(
                "proceeds_usd"
            ),
            sum_or_zero(cost).alias("cost_usd"),
        )
        .withColumn("realized_pnl_usd", expr("proceeds_usd - cost_usd"))
    )


def compute_unrealized_fifo_pnl(
    fills: DataFrame, latest_prices: DataFrame
) -> DataFrame:
    """Compute unrealized PnL per open position, marked to the token's latest price."""
    open_lots = (
        _compute_running_inventory(fills)
        .measure(all_used=group_max("used"))
        .rows.filter("is_buy AND bought > all_used")
        .withColumn("beyond", exact.subtract("bought", "all_used"))
        .withColumn("unsold", least("quantity", exact.narrow("beyond")))
    )
    positions = open_lots.groupBy(POSITION_KEY).agg(
        F.sum(to_whole_tokens("unsold")).alias("open_quantity"),
        count("*").alias("n_open_lots"),
        F.min("block_timestamp").alias("oldest_lot_at"),
        expr("sum(double(unsold) / double(quantity) * money) AS cost_usd"),
    )
    return positions.join(
        prepare_lookup(latest_prices), "token_address", "left"
    ).selectExpr(
        *positions.columns,
        "price_usd",
        "open_quantity * price_usd AS value_usd",
        "value_usd - cost_usd AS unrealized_pnl_usd",
    )


def compute_realized_average_cost_pnl(fills: DataFrame) -> DataFrame:
    """Compute realized PnL per position using the moving average cost method.

    Each sale retains the same fraction of every earlier purchase's cost basis. The fraction of a
    purchase that remains open is therefore the product of the fractions retained by all later
    sales. It is computed from a difference of running sums of logarithms, and is zero if any later
    sale closed the position.
    """
    # For numerical stability, each log formula is used where the other would round the retained
    # fraction to 0 or 1.
    log_retained_fraction = expr("""CASE WHEN is_buy OR held = 0 THEN 0
                WHEN matched < held THEN log1p(-(matched / (held + matched)))
                ELSE ln(held / (held + matched)) END""")
    position_history = (
        _compute_running_inventory(fills)
        .with_columns(holding=exact.subtract("bought", "used"))
        .with_columns(held=exact.to_double("holding"))
        .with_columns(log_kept=log_retained_fraction, sells_out=expr("int(held = 0)"))
        .measure(
            kept_so_far=running_sum("log_kept"),
            kept_in_all=group_sum("log_kept"),
            sellouts_so_far=running_sum("sells_out"),
            sellouts_in_all=group_sum("sells_out"),
        )
    )
    fill_fractions = position_history.rows.selectExpr(
        "*",
        "is_buy AND sellouts_so_far = sellouts_in_all AS survives",
        "IF(survives, exp(kept_in_all - kept_so_far), 0) AS kept",
        "IF(is_buy, kept - 1, double(matched) / double(quantity)) AS realized_share",
    )
    return fill_fractions.groupBy(POSITION_KEY).agg(
        count_if("is_buy").alias("n_buys"),
        expr("count_if(NOT is_buy) AS n_sells"),
        expr("sum(realized_share * money) AS realized_pnl_usd"),
        F.sum(to_whole_tokens(expr("quantity - matched"))).alias("unmatched_quantity"),
        F.sum(col("kept") * to_whole_tokens("quantity")).alias("open_quantity"),
        expr("sum(kept * money) AS open_cost_usd"),
    )
