"""True time-weighted returns, which revalue the portfolio at every cash flow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
    product,
)

from chainloom.functions import exact
from chainloom.functions.chain import to_whole_tokens
from chainloom.functions.times import DAY, utc_date
from chainloom.holdings.transfers import HOLDING_KEY
from chainloom.operators.asof import asof_join
from chainloom.operators.grid import fill_forward, table_max
from chainloom.operators.ordered import OrderedRows, lead_value, running_wide_sum
from chainloom.operators.placement import prepare_lookup
from chainloom.performance.flows import MIN_CAPITAL_USD, usd_mark
from chainloom.sources.scratch import materialize


def _pieces(deltas: DataFrame) -> DataFrame:
    """Split each address's days into subperiods at every transfer, from its first active day."""
    first_days = deltas.groupBy("address").agg(
        DAY.floor(F.min("starts_at")).alias("starts_at")
    )
    last_day = table_max(deltas, "starts_at")
    day_starts = fill_forward(first_days, ["address"], "starts_at", DAY, last_day).drop(
        "age"
    )
    boundaries = day_starts.union(deltas.select(day_starts.columns)).distinct()
    ordered = OrderedRows.of(boundaries, ["address"], ["starts_at"])
    subperiods = ordered.measure(ends_at=lead_value("starts_at"))
    return subperiods.rows.withColumn(
        "ends_at", coalesce("ends_at", DAY.shift("starts_at", 1))
    )


def _holdings_by_subperiod(deltas: DataFrame, subperiods: DataFrame) -> DataFrame:
    """Return each subperiod's non-zero token balances, with at most one row per listed token."""
    holding_cols = [*HOLDING_KEY, "decimals", "is_stable"]
    holdings = prepare_lookup(
        deltas.groupBy(holding_cols).agg(F.min("starts_at").alias("since"))
    )
    period_tokens = (
        subperiods.join(holdings, "address").filter("starts_at >= since").drop("since")
    )
    # Deltas have a null ``ends_at``, so they sort before the subperiod starting at the same time.
    timeline = OrderedRows.of(
        period_tokens.unionByName(deltas, allowMissingColumns=True),
        HOLDING_KEY,
        ["starts_at", "ends_at"],
    )
    return (
        timeline.measure(held=running_wide_sum("delta"))
        .rows.filter(isnotnull("ends_at") & ~exact.is_zero("held"))
        .withColumn("amount", to_whole_tokens(exact.to_double("held")))
    )


def _marks_at_boundaries(subperiods: DataFrame, marks: DataFrame) -> DataFrame:
    """Look up each token's mark price as of every distinct subperiod boundary.

    Addresses share boundary timestamps, so the result is much smaller than the holdings it is
    joined to.
    """
    boundaries = subperiods.select(
        explode(array("starts_at", "ends_at")).alias("block_timestamp")
    )
    priced_tokens = marks.agg(collect_set("token_address")).scalar()
    lookup_keys = (
        boundaries.distinct()
        .withColumn("tokens", priced_tokens)
        .select("block_timestamp", explode_outer("tokens").alias("token_address"))
    )
    return asof_join(lookup_keys, marks, ["token_address"], "block_timestamp")


def compute_time_weighted_returns(legs: DataFrame, marks: DataFrame) -> DataFrame:
    """Compute each address's exact daily time-weighted return.

    Each day is split into subperiods at every cash flow. Holdings are constant within a subperiod,
    so its return reflects only price movement. The daily return compounds the subperiods whose
    opening and closing values exceed ``MIN_CAPITAL_USD``.
    """
    starts_at = F.col("block_timestamp").alias("starts_at")
    deltas = materialize(
        legs.groupBy(*HOLDING_KEY, "decimals", "is_stable", starts_at).agg(
            exact.widened_sum("delta_raw").alias("delta")
        )
    )
    subperiods = materialize(_pieces(deltas))
    prices = prepare_lookup(_marks_at_boundaries(subperiods, marks))
    opening_prices = prices.toDF("starts_at", "token_address", "opening")
    closing_prices = prices.toDF("ends_at", "token_address", "closing")
    portfolio_values = (
        _holdings_by_subperiod(deltas, subperiods)
        .join(opening_prices, ["starts_at", "token_address"], "left")
        .join(closing_prices, ["ends_at", "token_address"], "left")
        .filter(usd_mark("opening").isNotNull())
        .groupBy("address", "starts_at")
        .agg(
            *(
                F.sum(F.col("amount") * usd_mark(col)).alias(col)
                for col in ("opening", "closing")
            )
        )
    )
    growth_factor = expr(
        f"IF(least(opening, closing) > {MIN_CAPITAL_USD}, closing / opening, NULL)"
    )
    return (
        subperiods.join(portfolio_values, ["address", "starts_at"], "left")
        .groupBy("address", utc_date("starts_at").alias("block_date"))
        .agg(
            count("*").alias("n_periods"),
            count(growth_factor).alias("n_valued"),
            (product(growth_factor) - 1).alias("twr"),
        )
    )
