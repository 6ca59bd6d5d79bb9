"""Labels based on each address's hourly percentile rank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, rank, when

from chainloom.functions.times import DAY
from chainloom.operators.bands import count_by_bucket, quantile_buckets
from chainloom.operators.placement import prepare_lookup, repartition_by_keys

RANK_INPUTS = "address block_timestamp value_usd turnover_ratio_24".split()
QUANTILE_COLUMNS = (
    "address block_timestamp size_rank activity_rank is_whale is_active".split()
)

# Portfolios worth $1 or less are dust or have incomplete history, so they are not ranked.
IS_RANKED = "value_usd > 1"

WHALE_RANK = 0.99
ACTIVE_RANK = 0.9

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_MEASURES = {
    "size_rank": "round(value_usd, 2)",
    "activity_rank": "round(coalesce(turnover_ratio_24, 0), 6)",
}


def _replace_with_rank(
    df: DataFrame, measure: str, counts: DataFrame, n_rows: int
) -> DataFrame:
    """Replace ``measure`` with its percent rank, using lower-bucket counts and in-bucket rank."""
    # Buckets of tied rows need not be co-located, so salt them to avoid skew.
    salt = when(col("_band") % 2 == 1, F.hash("address"))
    partition_cols = {"_day": DAY.number("block_timestamp"), "_part": salt}
    # An address's rows mostly share a bucket, so sorting by address improves shuffle compression.
    presorted = df.withColumns(partition_cols).sortWithinPartitions(
        "address", "block_timestamp"
    )
    rank_window = Window.partitionBy(
        "block_timestamp", "_band", *partition_cols
    ).orderBy(measure)
    return (
        repartition_by_keys(presorted, "_band", *partition_cols, n_rows=n_rows)
        .withColumn("_below", rank().over(rank_window) - 1)
        .join(counts, ["block_timestamp", "_band"], "left")
        .withColumn(measure, expr("(below_band + _below) / greatest(in_group - 1, 1)"))
    )


def _with_hourly_ranks(metrics: DataFrame, *rank_cols: str) -> DataFrame:
    """Add each measure's percent rank within the hour, or null for rows excluded from ranking.

    Each rank costs one shuffle of the eligible rows only. ``metrics`` should be materialized.
    """
    is_ranked = expr(IS_RANKED).eqNullSafe(True)
    measures = {name: expr(_MEASURES[name]) for name in rank_cols}
    ranked = eligible = metrics.filter(is_ranked).withColumns(measures)
    n_rows = eligible.count()
    for name, bucket in zip(rank_cols, quantile_buckets(eligible, rank_cols)):
        counts = count_by_bucket(
            eligible.withColumn("_band", bucket), ["block_timestamp"], "_band"
        )
        bucketed = ranked.withColumn("_band", bucket)
        ranked = _replace_with_rank(
            bucketed, name, prepare_lookup(counts), n_rows
        ).select(eligible.columns)
    return ranked.unionByName(metrics.filter(~is_ranked), allowMissingColumns=True)


def with_size_rank(metrics: DataFrame, whale_rank: float = WHALE_RANK) -> DataFrame:
    """Add the exact ``size_rank`` by portfolio value rounded to cents, and ``is_whale``."""
    ranked = _with_hourly_ranks(metrics, "size_rank")
    return ranked.withColumn("is_whale", col("size_rank") >= whale_rank)


def with_activity_rank(
    metrics: DataFrame, active_rank: float = ACTIVE_RANK
) -> DataFrame:
    """Add the exact ``activity_rank`` by trailing turnover ratio, and ``is_active``."""
    ranked = _with_hourly_ranks(metrics, "activity_rank")
    return ranked.withColumn("is_active", col("activity_rank") >= active_rank)


def with_size_and_activity_ranks(
    metrics: DataFrame, whale_rank: float = WHALE_RANK, active_rank: float = ACTIVE_RANK
) -> DataFrame:
    """Add the columns from both :func:`with_size_rank` and :func:`with_activity_rank`."""
    flags = {
        "is_whale": col("size_rank") >= whale_rank,
        "is_active": col("activity_rank") >= active_rank,
    }
    return _with_hourly_ranks(metrics, *_MEASURES).withColumns(flags)


def quantile_labels(
    metrics: DataFrame, whale_rank: float = WHALE_RANK, active_rank: float = ACTIVE_RANK
) -> DataFrame:
    """Return size and activity ranks and their labels for each ranked address and hour."""
    eligible = metrics.filter(IS_RANKED).select(RANK_INPUTS)
    return with_size_and_activity_ranks(eligible, whale_rank, active_rank).select(
        QUANTILE_COLUMNS
    )


def estimate_size_cutoffs(returns: DataFrame) -> DataFrame:
    """Estimate the hourly p50, p90 and p99 portfolio values without sorting."""
    cutoffs = percentile_approx("value_usd", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        returns.filter(IS_RANKED)
        .groupBy("block_timestamp")
        .agg(count("*").alias("n_addresses"), cutoffs.alias("cutoffs"))
        .selectExpr(
            "block_timestamp",
            "n_addresses",
            "cutoffs[0] AS p50_usd",
            "cutoffs[1] AS p90_usd",
            "cutoffs[2] AS p99_usd",
        )
    )
