"""Margin account equity, leverage and liquidation levels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    signum,
    try_divide,
    when,
)

from chainloom.book.orders import HAS_VALID_TERMS, get_executions, deduplicate_events
from chainloom.functions.times import DAY, HOUR, Grain, utc_date
from chainloom.operators.grid import fill_forward, table_max
from chainloom.operators.ordered import up_to_row
from chainloom.operators.placement import prepare_lookup, repartition_by_keys
from chainloom.sources.scratch import materialize

# An account is liquidated when its equity falls below this fraction of its gross exposure.
MAINTENANCE_MARGIN = 0.05

MICROS = 1_000_000


def _to_micros(column: str) -> str:
    """Return SQL that scales a six-decimal value to integer micros, so products are not rounded."""
    return f"CAST({column} * {MICROS} AS DECIMAL(18, 0))"


def _usd(amount_expr: str) -> Column:
    """Convert an amount scaled by ``MICROS**2``, the scale of size times price, to USD."""
    return expr(f"double({amount_expr}) / {MICROS**2}")


def _aggregate_account_changes(events: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate exact position and cash changes per account, market and time bucket.

    Deposits, withdrawals and all other non-execution events are grouped under a null market.
    """
    ledger_entries = deduplicate_events(events).selectExpr(
        "address",
        "event_time",
        f"kind IN ('fill', 'liquidation') AND {HAS_VALID_TERMS} AS executed",
        "IF(executed, market, NULL) AS book",
        f"IF(executed, IF(side = 'buy', 1, -1) * {_to_micros('size')}, 0) AS bought",
        f"IF(executed, bought * {_to_micros('price')}, 0) AS spent",
        "CASE kind WHEN 'deposit' THEN amount_usd WHEN 'withdraw' THEN -amount_usd END AS moved",
        f"coalesce({_to_micros('moved')} * {MICROS}, 0) AS paid_in",
    )
    bucket = grain.floor("event_time").alias("bucket")
    return ledger_entries.groupBy("address", col("book").alias("market"), bucket).agg(
        F.sum("bought").alias("position"),
        expr("sum(paid_in - spent) AS cash"),
        F.sum("paid_in").alias("paid_in"),
        expr("sum(abs(spent)) AS traded"),
    )


def _mark_to_market(events: DataFrame, grain: Grain) -> DataFrame:
    """Compute end-of-bucket ``position``, ``cash`` and ``exposure`` per account and market.

    ``mark`` is the market's last execution price across all accounts. The result is partitioned by
    address.
    """
    max_event_time = table_max(events, "event_time")
    close_prices = (
        get_executions(events)
        .groupBy("market", grain.floor("event_time").alias("bucket"))
        .agg(
            expr(f"max_by({_to_micros('price')}, struct(event_time, event_id)) AS mark")
        )
    )
    marks = fill_forward(
        close_prices, ["market"], "bucket", grain, max_event_time
    ).drop("age")

    position_key = ["address", "market"]
    cumulative_window = up_to_row(Window.partitionBy(position_key).orderBy("bucket"))
    balances = repartition_by_keys(
        _aggregate_account_changes(events, grain), "address"
    ).withColumns(
        {
            column: F.sum(column).over(cumulative_window)
            for column in ("position", "cash")
        }
    )
    return (
        fill_forward(balances, position_key, "bucket", grain, max_event_time)
        .join(prepare_lookup(marks), ["market", "bucket"], "left")
        .withColumn("exposure", expr("coalesce(position * mark, 0)"))
    )


def _aggregate_account_totals(positions: DataFrame) -> DataFrame:
    """Aggregate equity, gross exposure and net exposure per account and day.

    Sums stay exact until the conversion to USD, so zero equity never becomes a tiny positive value.
    """
    return positions.groupBy("address", utc_date("bucket").alias("event_date")).agg(
        _usd("sum(cash + exposure)").alias("equity_usd"),
        _usd("sum(abs(exposure))").alias("gross_usd"),
        _usd("sum(exposure)").alias("net_usd"),
    )


def flag_accounts_at_risk(
    events: DataFrame, margin: float = MAINTENANCE_MARGIN
) -> DataFrame:
    """Return end-of-day snapshots since each account's first event, flagging those below margin."""
    equity = col("equity_usd")
    gross = col("gross_usd")
    return _aggregate_account_totals(_mark_to_market(events, DAY)).withColumns(
        {
            "leverage": when(equity > 0, gross / equity),
            "at_risk": (gross > 0) & (equity < gross * margin),
        }
    )


def classify_account_styles(
    accounts: DataFrame,
    min_fund_equity_usd: float = 100_000,
    max_fund_leverage: float = 2,
    max_hedged_tilt: float = 0.2,
) -> DataFrame:
    """Flag accounts as funds, hedged or short for each day on which they hold positions.

    A fund has high equity and low leverage. ``tilt`` is net over gross exposure, from -1 (fully
    short) to 1 (fully long); near 0, positions in different markets hedge each other.
    """
    tilt = expr("net_usd / gross_usd")
    has_min_equity = col("equity_usd") >= min_fund_equity_usd
    return accounts.filter("gross_usd > 0").select(
        "address",
        "event_date",
        tilt.alias("tilt"),
        (has_min_equity & (col("leverage") <= max_fund_leverage)).alias("is_fund"),
        (F.abs(tilt) <= max_hedged_tilt).alias("is_hedged"),
        (tilt < -max_hedged_tilt).alias("is_short"),
    )


def build_liquidation_map(
    events: DataFrame, margin: float = MAINTENANCE_MARGIN
) -> DataFrame:
    """Aggregate each market's open positions by distance to liquidation.

    ``move_percent`` is the adverse price move in that market alone, floored to a whole percent,
    that takes the account below maintenance margin; 0 includes accounts already below it. It is
    null for long positions that would not be liquidated even at a price of zero. Where notional is
    concentrated, liquidations will amplify the price move.
    """
    last_day = DAY.floor(table_max(events, "event_time"))
    positions = materialize(
        _mark_to_market(events, DAY).filter(col("bucket") == last_day)
    )
    excess_margin = greatest(col("equity_usd") - col("gross_usd") * margin, lit(0))
    # A price drop also lowers a long's margin requirement, while a rise increases a short's.
    margin_sensitivity = col("notional") * (1 - signum("position") * margin)
    return (
        positions.filter("position <> 0")
        .join(_aggregate_account_totals(positions), "address")
        .withColumn("notional", _usd("abs(exposure)"))
        .withColumn("move", try_divide(excess_margin, margin_sensitivity))
        .groupBy(
            "market",
            expr("IF(position > 0, 'long', 'short') AS position_side"),
            expr(
                "IF(position < 0 OR move < 1, floor(100 * move), NULL) AS move_percent"
            ),
        )
        .agg(count("*").alias("n_accounts"), F.sum("notional").alias("notional_usd"))
    )


def compute_hourly_equity(events: DataFrame) -> DataFrame:
    """Compute hourly account equity in the token balance format, so the same metrics apply.

    Flow is deposits minus withdrawals, and turnover is the traded notional.
    """
    return (
        _mark_to_market(events, HOUR)
        .groupBy("address", col("bucket").alias("block_timestamp"))
        .agg(
            _usd("sum(cash + exposure)").alias("balance_usd"),
            _usd("sum(IF(age = 0, paid_in, 0))").alias("flow_usd"),
            _usd("sum(IF(age = 0, traded, 0))").alias("turnover_usd"),
        )
    )


def aggregate_liquidations_by_level(
    events: DataFrame, significant_digits: int = 3
) -> DataFrame:
    """Aggregate liquidations by market, hour, side and price level.

    A level is the price truncated to ``significant_digits``, which gives levels of similar relative
    width in every market. The price is truncated as a string to avoid rounding.
    """
    digits = f"string({_to_micros('price')})"
    level = f"bigint(rpad(left({digits}, {significant_digits}), length({digits}), '0'))"
    return (
        get_executions(events.filter("kind = 'liquidation'"))
        .groupBy(
            "market",
            HOUR.floor("event_time").alias("hour_start"),
            expr(f"CAST({level} * 0.000001 AS DECIMAL(18, 6)) AS price_level"),
            expr("IF(side = 'sell', 'long', 'short') AS position_side"),
        )
        .agg(
            count("*").alias("n_liquidations"),
            count_distinct("address").alias("n_addresses"),
            F.sum("size").alias("total_size"),
            expr("sum(double(price * size)) AS notional_usd"),
        )
    )
