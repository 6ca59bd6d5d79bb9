"""Per-trader behavioural features, with decile binning and standardisation for models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    log1p,
    percentile_approx,
    stddev_pop,
)

from chainloom.functions.chain import sum_or_zero
from chainloom.functions.times import HOUR
from chainloom.operators.ranks import exact_medians
from chainloom.sources.scratch import materialize

# Counts and amounts span orders of magnitude, so they are log-transformed before scaling.
HEAVY_TAILED_FEATURES = [
    "n_trades",
    "n_pools",
    "n_active_hours",
    "volume_usd",
    "median_trade_usd",
]
FEATURES = [*HEAVY_TAILED_FEATURES, "buy_share"]

# Round vectors so that floating-point summation order can't affect a model.
VECTOR_DECIMALS = 9

CUT_POINT_ACCURACY = 10_000
TRAINING_ROWS_PER_TASK = 250_000


def trader_features(trades_df: DataFrame) -> DataFrame:
    """Compute activity counts, USD volume, median trade size and buy share for each trader."""
    pays_in_stable = (
        "IF(token_in_address = token0_address, token0_is_stable, token1_is_stable)"
    )
    trade_facts_df = materialize(
        trades_df.filter(isnotnull("trader")).select(
            "trader",
            "pool_address",
            HOUR.number("block_timestamp").alias("hour"),
            expr("IF(notional_usd > 0, notional_usd, NULL) AS usd"),
            expr(pays_in_stable).alias("is_buy"),
        )
    )
    totals_df = trade_facts_df.groupBy("trader").agg(
        F.count("*").alias("n_trades"),
        count_distinct("pool_address").alias("n_pools"),
        count_distinct("hour").alias("n_active_hours"),
        sum_or_zero("usd").alias("volume_usd"),
        expr("count_if(is_buy) / count(*) AS buy_share"),
    )
    medians_df = exact_medians(trade_facts_df, ["trader"], "usd", "median_trade_usd")
    features_df = totals_df.join(medians_df, "trader", "left").fillna(
        0, ["median_trade_usd"]
    )
    return features_df.select("trader", *FEATURES)


def fit_deciles(features_df: DataFrame) -> dict[str, list[float]]:
    """Estimate the nine decile cut points of each feature in a single pass."""
    probs = [i / 10 for i in range(1, 10)]
    percentiles = features_df.select(
        *(
            percentile_approx(name, probs, CUT_POINT_ACCURACY).alias(name)
            for name in FEATURES
        )
    ).first()
    return {name: [float(cut) for cut in percentiles[name] or []] for name in FEATURES}


def assign_deciles(
    features_df: DataFrame, cut_points: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Return one row per trader and feature; ``decile`` counts the cut points below the value."""

    def build_decile_struct(name: str) -> Column:
        decile_sql = " + ".join(
            ["0", *(f"int({name} > {cut!r}D)" for cut in cut_points[name])]
        )
        return expr(
            f"struct('{name}' AS feature, double({name}) AS feature_value, {decile_sql} AS decile)"
        )

    return features_df.select(
        "trader", inline(array(*map(build_decile_struct, cut_points)))
    )


def _log_if_heavy_tailed(name: str) -> Column:
    return log1p(name) if name in HEAVY_TAILED_FEATURES else col(name)


@dataclass(frozen=True)
class FeatureScaler:
    """Standardises features to zero mean and unit variance using training set statistics."""

    n_traders: int
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, features_df: DataFrame) -> FeatureScaler:
        """Compute the row count, means and standard deviations in a single pass."""
        cols = [_log_if_heavy_tailed(name) for name in FEATURES]
        count, means, stddevs = features_df.select(
            F.count("*"), array(*map(avg, cols)), array(*map(stddev_pop, cols))
        ).first()
        return cls(count, means, stddevs)

    def vector(self) -> Column:
        """Return the standardised features as an array column. Constant features map to 0."""
        return array(
            *(
                (
                    F.round(
                        (_log_if_heavy_tailed(name) - mean) / stddev, VECTOR_DECIMALS
                    )
                    if stddev
                    else lit(0.0)
                )
                for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
            )
        )


def repartition_for_training(
    df: DataFrame, n_rows: int, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition and sort by ``key_cols`` so that a seeded fit is reproducible on any cluster.

    Spark's random sampling depends on partitioning and row order, which would otherwise be
    determined by the input file layout.
    """
    n_partitions = 1 + n_rows // TRAINING_ROWS_PER_TASK
    return df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
