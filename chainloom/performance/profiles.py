"""Compute trader indexes for any number of configurable risk profiles in a single run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    product,
    sequence,
)

from chainloom.functions.times import DAY, HOUR
from chainloom.operators.grid import table_max, table_min
from chainloom.operators.placement import broadcast_if_small, prepare_lookup
from chainloom.operators.ranks import top_n_per_group
from chainloom.performance.index import (
    BASE_LEVEL,
    MEMBER_KEY,
    candidates,
    holding_period_start,
)

# A profile selects the top ``size`` traders by Sharpe ratio within its beta range, and shorts the
# benchmark by ``hedge`` times their mean beta: 0 is unhedged, 1 is market neutral, and above 1
# reverses the market exposure.
PROFILE_SCHEMA = (
    "profile STRING, size INT, min_beta DOUBLE, max_beta DOUBLE, hedge DOUBLE"
)

STANDARD_PROFILES = [
    ("neutral", 500, -0.2, 0.2, 0.0),
    ("high_beta", 100, 0.8, 3.0, 0.0),
    ("hedged", 500, -2.0, 2.0, 1.0),
    ("net_short", 100, 0.2, 2.0, 2.0),
]


def _beta_bucket(beta_col: str) -> Column:
    """Clamp beta to [-4, 4] and assign it to a bucket of width 0.25."""
    return expr(f"floor(4 * least(greatest({beta_col}, -4), 4))")


def profile_members(metrics: DataFrame, profiles: DataFrame) -> DataFrame:
    """Select each profile's members at each midnight rebalance, with ``rank`` and ``beta_24``.

    The range join is bucketed by beta, so a candidate is compared only with profiles whose beta
    range overlaps its bucket.
    """
    buckets = sequence(_beta_bucket("min_beta"), _beta_bucket("max_beta"))
    eligible = (
        candidates(metrics)
        .withColumn("beta", F.round("beta_24", 6))
        .withColumn("band", _beta_bucket("beta"))
        .join(prepare_lookup(profiles.withColumn("band", explode(buckets))), "band")
        .filter("beta BETWEEN min_beta AND max_beta")
    )
    (max_size,) = profiles.agg(F.max("size")).first()
    ranked = top_n_per_group(
        eligible, ["profile", "rebalanced_at"], [desc("sharpe_24")], "address", max_size
    )
    return ranked.filter("rank <= size").select(
        "profile", *MEMBER_KEY, "rank", "sharpe_24", "beta_24"
    )


def compute_profile_levels(
    metrics: DataFrame, members: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute each profile's hourly return and index level.

    The result covers every hour after the first midnight in the stored ``metrics``.
    """
    hourly_returns = (
        metrics.select(
            "address", "block_timestamp", holding_period_start(), "logret", "btc_logret"
        )
        .join(broadcast_if_small(members), MEMBER_KEY)
        .groupBy("profile", "block_timestamp")
        .agg(
            count("*").alias("n_members"),
            avg("beta_24").alias("mean_beta"),
            expr("avg(expm1(coalesce(logret, 0))) AS members_return"),
            expr("expm1(max(btc_logret)) AS benchmark_return"),
        )
    )
    first_hour = HOUR.number(DAY.ceil(table_min(metrics, "block_timestamp"))) + 1
    last_hour = HOUR.number(table_max(metrics, "block_timestamp"))
    # Each profile has one row per hour, so partition size is bounded by the length of the history.
    cumulative_window = Window.partitionBy("profile").orderBy("block_timestamp")
    return (
        profiles.withColumns({"first": first_hour, "last": last_hour})
        .withColumn(
            "hour", expr("explode(IF(first <= last, sequence(first, last), NULL))")
        )
        .select("profile", "hedge", HOUR.start(col("hour")).alias("block_timestamp"))
        .join(hourly_returns, ["profile", "block_timestamp"], "left")
        .fillna(0)
        .withColumn("benchmark_weight", expr("0 - hedge * mean_beta"))
        .withColumn(
            "index_return", expr("members_return + benchmark_weight * benchmark_return")
        )
        .select(
            "profile",
            "block_timestamp",
            holding_period_start(),
            "n_members",
            "mean_beta",
            "benchmark_weight",
            "index_return",
            (
                BASE_LEVEL * product(1 + col("index_return")).over(cumulative_window)
            ).alias("index_level"),
        )
    )
