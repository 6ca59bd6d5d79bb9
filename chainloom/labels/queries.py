"""Label queries over an extract."""

from pyspark.sql import DataFrame, SparkSession

from chainloom.labels import backtest, conduct, quantiles, roles, verdict
from chainloom.labels.verdict import SmartTraderRule
from chainloom.plans.models import FULL_HISTORY_OPTIONS, Models
from chainloom.sources.extract import Source
from chainloom.sources.scratch import materialize


def _materialize_metrics(models: Models, columns: list[str]) -> DataFrame:
    """Materialize the metrics to avoid recomputation, as ranking samples them before sorting."""
    return materialize(models.metrics.select(columns))


def quantile_labels(
    spark: SparkSession,
    source: Source,
    whale_rank: float = quantiles.WHALE_RANK,
    active_rank: float = quantiles.ACTIVE_RANK,
) -> DataFrame:
    """Return each address's hourly size and activity ranks and the resulting labels."""
    metrics = _materialize_metrics(Models.open(spark, source), quantiles.RANK_INPUTS)
    return quantiles.quantile_labels(metrics, whale_rank, active_rank)


def label_cutoffs_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the hourly p50, p90 and p99 portfolio values."""
    return quantiles.estimate_size_cutoffs(Models.open(spark, source).returns)


def smart_trader_verdict(
    spark: SparkSession, source: Source, rule: SmartTraderRule = SmartTraderRule()
) -> DataFrame:
    """Return each address's hourly smart-trader flag and first failed test, if any."""
    metrics = _materialize_metrics(Models.open(spark, source), verdict.VERDICT_INPUTS)
    verdicts = verdict.with_verdict(quantiles.with_activity_rank(metrics), rule)
    return verdicts.select(verdict.VERDICT_COLUMNS)


def label_validity_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the validity intervals of each address's whale, active and smart labels."""
    models = Models.open(spark, source)
    metrics = _materialize_metrics(models, verdict.VERDICT_INPUTS).filter(
        quantiles.IS_RANKED
    )
    return verdict.build_validity_intervals(
        verdict.with_labels(metrics), models.last_hour
    )


def label_backtest(
    spark: SparkSession, source: Source, rule: SmartTraderRule = SmartTraderRule()
) -> DataFrame:
    """Compare the next-day returns of labelled and unlabelled addresses for each hour."""
    metrics = _materialize_metrics(Models.open(spark, source), backtest.BACKTEST_INPUTS)
    return backtest.backtest(verdict.with_labels(metrics, rule))


def router_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the addresses that call pools, with routers flagged."""
    return conduct.router_labels(Models.open(spark, source).swaps)


def sandwich_bots(spark: SparkSession, source: Source) -> DataFrame:
    """Return traders who front-run and back-run other traders within a block."""
    return conduct.detect_sandwich_bots(Models.open(spark, source).trades)


def wash_trade_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return traders who reverse their own trades within minutes."""
    return conduct.detect_wash_trading(Models.open(spark, source).trades)


def address_roles(spark: SparkSession, source: Source) -> DataFrame:
    """One table of who each address is and what it has done on chain, also before the floor."""
    return roles.build_address_roles(Models.open(spark, source, FULL_HISTORY_OPTIONS))
