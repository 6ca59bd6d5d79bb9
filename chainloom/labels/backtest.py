"""Backtest labels against next-day returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, count, count_if, expr, first, struct

from chainloom.functions.times import HOUR
from chainloom.labels.quantiles import IS_RANKED
from chainloom.labels.verdict import LABEL_FLAGS, VERDICT_INPUTS
from chainloom.operators.ranks import large_group_medians
from chainloom.performance.trailing import TRAILING_HOURS
from chainloom.sources.scratch import materialize

BACKTEST_INPUTS = [*VERDICT_INPUTS, "geometric_return_24"]

# Standard errors below this threshold are treated as rounding noise.
MIN_STANDARD_ERROR = 1e-6

_GROUP = ["block_timestamp", "label", "is_held"]


def _compute_outcomes(labelled: DataFrame) -> DataFrame:
    """Compute the next-day return (``gain``) per ranked address, hour and label.

    ``is_held`` is the label's current flag and ``is_kept`` is the same flag one day later.
    """
    window = Window.partitionBy("address").orderBy(HOUR.number("block_timestamp"))
    state = struct("geometric_return_24", *LABEL_FLAGS.values())
    next_day_state = first(state).over(
        window.rangeBetween(TRAILING_HOURS, TRAILING_HOURS)
    )
    flags = ", ".join(
        f"'{label}', {flag}, later.{flag}" for label, flag in LABEL_FLAGS.items()
    )
    outcomes = labelled.withColumn("later", next_day_state).filter(IS_RANKED)
    outcomes = outcomes.select("block_timestamp", *LABEL_FLAGS.values(), "later")
    return materialize(
        outcomes.filter("later.geometric_return_24 IS NOT NULL")
    ).selectExpr(
        "block_timestamp",
        "later.geometric_return_24 AS gain",
        f"stack({len(LABEL_FLAGS)}, {flags}) AS (label, is_held, is_kept)",
    )


def backtest(labelled: DataFrame) -> DataFrame:
    """Compare the next-day returns of labelled and unlabelled addresses per hour and label.

    ``t_statistic`` uses Welch's t-test. ``n_kept`` counts addresses still labelled a day later.
    """
    outcomes = _compute_outcomes(labelled)
    group_stats = (
        outcomes.groupBy(_GROUP)
        .agg(
            count("*").alias("n"),
            avg("gain").alias("mean"),
            expr("var_samp(gain) / count(*) AS noise"),
            count_if("is_kept").alias("kept"),
        )
        .join(large_group_medians(outcomes, _GROUP, "gain", "median"), _GROUP)
    )

    def select_stats(condition: str) -> Column:
        return expr(f"max(IF({condition}, struct(n, mean, median, noise, kept), NULL))")

    comparison = group_stats.groupBy("block_timestamp", "label").agg(
        select_stats("is_held").alias("held"), select_stats("NOT is_held").alias("rest")
    )
    return comparison.withColumn(
        "error", expr("sqrt(held.noise + rest.noise)")
    ).selectExpr(
        "block_timestamp",
        "label",
        "coalesce(held.n, 0) AS n_labelled",
        "coalesce(rest.n, 0) AS n_others",
        "held.mean AS mean_labelled",
        "rest.mean AS mean_others",
        "held.median AS median_labelled",
        "rest.median AS median_others",
        f"IF(error >= {MIN_STANDARD_ERROR}, (held.mean - rest.mean) / error, NULL) AS t_statistic",
        "coalesce(held.kept, 0) AS n_kept",
    )
