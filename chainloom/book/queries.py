"""Order-book queries over an extract."""

from pyspark.sql import DataFrame, SparkSession

from chainloom.book import margin, markouts, orders, patterns
from chainloom.performance.portfolio import portfolio_returns
from chainloom.performance.trailing import compute_trader_metrics
from chainloom.plans.models import FULL_HISTORY_OPTIONS, Models
from chainloom.sources.extract import Extract, Source
from chainloom.sources.scratch import materialize


def _events(spark: SparkSession, source: Source) -> DataFrame:
    return Extract.open(spark, source).read("book_events")


def book_open_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return every open order with its queue position."""
    return orders.get_open_orders(orders.build_orders(_events(spark, source)))


def book_cancel_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's cancel ratio and median time to cancel."""
    return orders.compute_cancel_ratios(orders.build_orders(_events(spark, source)))


def book_market_makers(spark: SparkSession, source: Source) -> DataFrame:
    """Return two-sided quoting time and peak resting order count per account and market."""
    return patterns.detect_market_makers(
        orders.compute_resting_spans(_events(spark, source))
    )


def book_quote_hysteresis(spark: SparkSession, source: Source) -> DataFrame:
    """Flag accounts that keep queue priority by holding quotes through drift and using tranches."""
    events = _events(spark, source)
    return patterns.compute_quote_hysteresis(
        orders.compute_resting_spans(events), orders.get_executions(events)
    )


def book_spoof_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return large orders cancelled within seconds while the account traded the opposite side."""
    events = _events(spark, source)
    return patterns.detect_spoofing(orders.build_orders(events), events)


def book_fill_markouts(spark: SparkSession, source: Source) -> DataFrame:
    """Return spread capture and post-trade markouts per account and market."""
    mid_prices = markouts.compute_mid_prices(
        Extract.open(spark, source).read("book_quotes")
    )
    return markouts.compute_fill_markouts(
        orders.get_executions(_events(spark, source)), mid_prices
    )


def book_at_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Return each margin account's daily equity, leverage and liquidation risk flag."""
    return margin.flag_accounts_at_risk(_events(spark, source))


def book_account_styles(spark: SparkSession, source: Source) -> DataFrame:
    """Flag margin accounts as funds, hedged or short for each day."""
    return margin.classify_account_styles(book_at_risk(spark, source))


def book_liquidation_map(spark: SparkSession, source: Source) -> DataFrame:
    """Return the notional that each additional 1% price move would liquidate, per market."""
    return margin.build_liquidation_map(_events(spark, source))


def book_smart_traders(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly trader metrics for margin accounts, which can be short, unlike spot traders."""
    balances = margin.compute_hourly_equity(_events(spark, source))
    token_prices = materialize(
        Models.open(spark, source, FULL_HISTORY_OPTIONS).token_prices
    )
    metrics = compute_trader_metrics(
        portfolio_returns(balances, token_prices), pairwise_beta=True
    )
    return metrics.drop("n_tokens").withColumnRenamed("block_timestamp", "hour_start")


def liquidations_by_price_level(spark: SparkSession, source: Source) -> DataFrame:
    """Return liquidations aggregated by market, hour and price level."""
    return margin.aggregate_liquidations_by_level(_events(spark, source))
