"""Source freshness checks and ingestion lag metrics."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    explode,
    floor,
    lit,
    percentile_approx,
    when,
)

from chainloom.functions.times import DAY, micros_between, utc_date
from chainloom.settings import LOOKBACK_DAYS
from chainloom.sources.schemas import SOURCE_KEYS

WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)

# Accuracy for percentile_approx: the relative rank error is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 10_000


def _union_sources(sources: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    tagged_dfs = (
        df.select(lit(name).alias("source_name"), *columns)
        for name, df in sources.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def freshness(
    sources: Mapping[str, DataFrame],
    checked_at: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the age of each source's latest block and its freshness status at each check time.

    An empty source gets the status ``error``.
    """
    max_timestamp = F.max("block_timestamp").alias("latest_timestamp")
    latest_df = _union_sources(
        {name: df.agg(max_timestamp) for name, df in sources.items()},
        "latest_timestamp",
    )
    age = floor(
        micros_between("latest_timestamp", "checked_at").cast("decimal(19, 0)") / 10**6
    )
    status = (
        when(age.isNull() | (age > error_after.total_seconds()), "error")
        .when(age > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    return latest_df.withColumn("checked_at", explode(lit(list(checked_at)))).select(
        "source_name",
        "checked_at",
        "latest_timestamp",
        age.cast("long").alias("age_seconds"),
        status.alias("status"),
    )


def compute_load_lags(
    sources: Mapping[str, DataFrame], lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute ingestion lag statistics (block time to load time) per source and day.

    Daily runs miss rows that arrive after the lookback window, so those days need a backfill.
    """
    deduplicated = {
        name: df.dropDuplicates(SOURCE_KEYS[name]) for name, df in sources.items()
    }
    lag = micros_between("block_timestamp", "loaded_at") / 1e6
    quantiles = percentile_approx(lag, [0.5, 0.99], LAG_ACCURACY)
    return (
        _union_sources(deduplicated, "block_timestamp", "loaded_at")
        .groupBy("source_name", utc_date("block_timestamp").alias("block_date"))
        .agg(
            count("*").alias("n_rows"),
            count_if(lag > lookback_days * DAY.value).alias("n_beyond_lookback"),
            F.max(lag).alias("max_lag_seconds"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p99_seconds"),
        )
    )
