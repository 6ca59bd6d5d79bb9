"""Data quality queries over an extract."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from chainloom.plans.models import Models
from chainloom.plans.warehouse import MODEL_CHECKS
from chainloom.quality import checks, source_audit, timeliness
from chainloom.sources.extract import Extract, Source

# The sources that record an ingestion timestamp for each row.
LOADED_SOURCES = ("chain_logs", "chain_transactions", "token_transfers")

# By default, freshness is evaluated at these fixed daily run times so results are reproducible.
CHECK_TIMES = tuple(datetime(2026, 10, day, 6, tzinfo=UTC) for day in (1, 2, 3))


def dq_model_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Run the data tests for all nine models without writing the models to the warehouse."""
    return checks.run_checks(Models.open(spark, source).tables(), MODEL_CHECKS)


def dq_source_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check the raw sources for duplicates, orphaned records and malformed values."""
    return source_audit.audit_sources(Extract.open(spark, source))


def dq_freshness(
    spark: SparkSession,
    source: Source,
    checked_at: Sequence[datetime] = CHECK_TIMES,
    warn_after: timedelta = timeliness.WARN_AFTER,
    error_after: timedelta = timeliness.ERROR_AFTER,
) -> DataFrame:
    """Report the freshness of each chain source's latest block at each check time."""
    extract = Extract.open(spark, source)
    sources = {name: extract.read(name) for name in ("chain_blocks", *LOADED_SOURCES)}
    return timeliness.freshness(sources, checked_at, warn_after, error_after)


def load_lag_sli(spark: SparkSession, source: Source) -> DataFrame:
    """Report each source's load lag and how many rows miss the daily run's lookback window."""
    extract = Extract.open(spark, source)
    return timeliness.compute_load_lags(
        {name: extract.read(name) for name in LOADED_SOURCES}
    )
