"""Daily PnL and returns, adjusted for deposits and withdrawals.

The inputs are the transfer legs of the tracked addresses and a materialized table of token
``prices``. Stablecoins are always priced at 1 USD, and other tokens have no value before their
first price.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, isnull, lag, max_by

from chainloom.functions import exact
from chainloom.functions.chain import sum_or_zero, to_whole_tokens
from chainloom.functions.times import DAY, micros_between, utc_date
from chainloom.holdings.history import compute_daily_changes
from chainloom.holdings.transfers import HOLDING_KEY
from chainloom.operators.asof import asof_join
from chainloom.operators.grid import fill_forward, zero_if_filled, table_max
from chainloom.operators.ordered import before_row, up_to_row
from chainloom.operators.placement import prepare_lookup, repartition_by_keys
from chainloom.sources.scratch import materialize

FLOW_COLUMNS = """
    transaction_hash log_index direction block_timestamp address token_address amount price_usd
    priced_at flow_usd
""".split()

PNL_COLUMNS = """
    address block_date start_value_usd end_value_usd net_flow_usd n_unpriced pnl_usd
""".split()

# Returns on dust balances are meaningless, so they are null unless capital exceeds this threshold.
MIN_CAPITAL_USD = 1


def usd_mark(price_col: str) -> Column:
    """Return the token's USD price from ``price_col``, or 1 for stablecoins."""
    return expr(f"IF(is_stable, 1D, {price_col})")


def value_flows_asof(legs: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each transfer leg at the latest price as of its timestamp, with no look-ahead."""
    quotes = prices.withColumn("priced_at", F.col("block_timestamp"))
    return asof_join(
        legs, quotes, ["token_address"], "block_timestamp", ["log_index"]
    ).withColumns(
        {
            "price_usd": usd_mark("price_usd"),
            "priced_at": expr("IF(is_stable, NULL, priced_at)"),
            "flow_usd": F.col("amount") * usd_mark("price_usd"),
        }
    )


def _daily_marks(prices: DataFrame, last_day: Column) -> DataFrame:
    """Return each token's price at the start and end of each ``day``."""
    closing_prices = prices.groupBy(
        "token_address", DAY.ceil("block_timestamp").alias("midnight")
    ).agg(max_by("price_usd", "block_timestamp").alias("end_mark"))
    filled_prices = fill_forward(
        closing_prices, ["token_address"], "midnight", DAY, DAY.shift(last_day, 1)
    )
    return filled_prices.select(
        "token_address",
        DAY.shift("midnight", -1).alias("day"),
        lag("end_mark")
        .over(Window.partitionBy("token_address").orderBy("midnight"))
        .alias("start_mark"),
        "end_mark",
    )


def compute_daily_pnl(legs: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute daily PnL per address since its first transfer, as change in value minus net flows.

    ``weighted_flow_usd`` weights each flow by the fraction of the day remaining when it occurred.
    """
    remaining_micros = micros_between(
        "block_timestamp", DAY.shift("block_timestamp", 1)
    )
    daily_changes = materialize(
        compute_daily_changes(
            value_flows_asof(legs.drop("transaction_hash"), prices),
            F.sum("flow_usd").alias("flow"),
            F.sum(F.col("flow_usd") * (remaining_micros / (DAY.value * 1e6))).alias(
                "weighted_flow"
            ),
            count_if(isnull("flow_usd")).alias("unpriced"),
        )
    )
    holding_window = Window.partitionBy(HOLDING_KEY).orderBy("day")
    holdings = (
        repartition_by_keys(daily_changes, "address")
        .withColumn("opening", exact.wide_sum("delta", before_row(holding_window)))
        .withColumn("closing", exact.wide_sum("delta", up_to_row(holding_window)))
        .withColumns(
            {
                col: to_whole_tokens(exact.to_double(col))
                for col in ("opening", "closing")
            }
        )
    )
    last_day = table_max(daily_changes, "day")
    daily_totals = (
        fill_forward(holdings, HOLDING_KEY, "day", DAY, last_day)
        .join(
            prepare_lookup(_daily_marks(prices, last_day)),
            ["token_address", "day"],
            "left",
        )
        .withColumn("opening", expr("IF(age = 0, opening, closing)"))
        .groupBy("address", utc_date("day").alias("block_date"))
        .agg(
            sum_or_zero(F.col("opening") * usd_mark("start_mark")).alias(
                "start_value_usd"
            ),
            sum_or_zero(F.col("closing") * usd_mark("end_mark")).alias("end_value_usd"),
            sum_or_zero(zero_if_filled("flow")).alias("net_flow_usd"),
            sum_or_zero(zero_if_filled("weighted_flow")).alias("weighted_flow_usd"),
            F.sum(zero_if_filled("unpriced")).alias("n_unpriced"),
        )
    )
    return daily_totals.withColumn(
        "pnl_usd", expr("end_value_usd - start_value_usd - net_flow_usd")
    )


def compute_modified_dietz(daily_pnl: DataFrame) -> DataFrame:
    """Compute the daily Modified Dietz return: PnL / (start value + time-weighted flows)."""
    return daily_pnl.selectExpr(
        "address",
        "block_date",
        "pnl_usd",
        "weighted_flow_usd",
        "start_value_usd + weighted_flow_usd AS capital_usd",
        f"IF(capital_usd > {MIN_CAPITAL_USD}, pnl_usd / capital_usd, NULL) AS dietz_return",
    )
