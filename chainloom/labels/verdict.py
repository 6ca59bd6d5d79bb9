"""Smart-trader classification and validity intervals for hourly labels."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, isnull, when

from chainloom.functions.times import HOUR
from chainloom.labels.quantiles import with_size_and_activity_ranks
from chainloom.operators.grid import island_id

# Input columns required to compute ranks and verdicts.
VERDICT_INPUTS = """
    address block_timestamp n_obs value_usd turnover_ratio_24 alpha_24 beta_24 sharpe_24
""".split()

VERDICT_COLUMNS = ["address", "block_timestamp", "is_smart", "failed_test"]

# Maps each label to its hourly boolean flag column.
LABEL_FLAGS = {"whale": "is_whale", "active": "is_active", "smart": "is_smart"}


@dataclass(frozen=True)
class SmartTraderRule:
    """Smart-trader thresholds: active, and consistently beating the benchmark with low beta."""

    min_observations: int = 12
    min_value_usd: float = 1
    min_activity_rank: float = 0.5
    min_alpha: float = 0.0001
    max_abs_beta: float = 0.8
    min_sharpe: float = 0.5

    def tests(self) -> dict[str, Column]:
        """Return the test predicates by name, in evaluation order."""
        return {
            "history": col("n_obs") >= self.min_observations,
            "size": col("value_usd") > self.min_value_usd,
            "activity": col("activity_rank") >= self.min_activity_rank,
            "alpha": col("alpha_24") > self.min_alpha,
            "beta": F.abs("beta_24") <= self.max_abs_beta,
            "sharpe": col("sharpe_24") >= self.min_sharpe,
        }


def _apply_rule_tests(df: DataFrame, tests: Mapping[str, Column]) -> DataFrame:
    failures = (
        when(~predicate.eqNullSafe(True), name) for name, predicate in tests.items()
    )
    evaluated = df.withColumn("failed_test", coalesce(*failures))
    return evaluated.withColumn("is_smart", isnull("failed_test"))


def with_verdict(
    ranked_metrics: DataFrame, rule: SmartTraderRule = SmartTraderRule()
) -> DataFrame:
    """Add ``is_smart`` and ``failed_test``, the first failing test. Nulls count as failures."""
    return _apply_rule_tests(ranked_metrics, rule.tests())


def with_labels(
    metrics: DataFrame, rule: SmartTraderRule = SmartTraderRule()
) -> DataFrame:
    """Add size and activity ranks and all ``LABEL_FLAGS`` to materialized hourly metrics.

    Tests that don't need a rank run first, so their inputs can be pruned before ranking shuffles.
    """
    tests = rule.tests()
    pre_rank_tests = {
        name: predicate for name, predicate in tests.items() if name != "activity"
    }
    outcomes = {name: ~col("failed_test").eqNullSafe(name) for name in pre_rank_tests}
    return _apply_rule_tests(
        with_size_and_activity_ranks(_apply_rule_tests(metrics, pre_rank_tests)),
        tests | outcomes,
    )


def find_label_runs(
    labelled: DataFrame, flags: Mapping[str, str] = LABEL_FLAGS
) -> DataFrame:
    """Return the first and last hour of each run of consecutive hours per address and label."""
    labels = array(*(when(col(flag), label) for label, flag in flags.items()))
    return (
        labelled.select("address", "block_timestamp", explode(labels).alias("label"))
        .filter(isnotnull("label"))
        .withColumn("run", island_id(["address", "label"], "block_timestamp", HOUR))
        .transform(_aggregate_runs, "block_timestamp", "block_timestamp")
    )


def merge_runs_at_boundary(runs: DataFrame, boundary: Column) -> DataFrame:
    """Merge each run ending the hour before ``boundary`` with the run starting at ``boundary``."""
    is_adjacent = HOUR.shift("final_hour", 1) == boundary
    numbered = runs.withColumn(
        "run", when(is_adjacent, boundary).otherwise(runs["timestamp_from"])
    )
    return _aggregate_runs(numbered, "timestamp_from", "final_hour")


def _aggregate_runs(numbered: DataFrame, first: str, final: str) -> DataFrame:
    run_bounds = numbered.groupBy("address", "label", "run").agg(
        F.min(first).alias("timestamp_from"), F.max(final).alias("final_hour")
    )
    return run_bounds.drop("run")


def runs_to_intervals(runs: DataFrame, last_hour: Column) -> DataFrame:
    """Add ``n_hours`` and the exclusive end ``timestamp_to``, which is null for open runs."""
    timestamp_to = when(col("final_hour") < last_hour, HOUR.shift("final_hour", 1))
    n_hours = HOUR.number("final_hour") - HOUR.number("timestamp_from") + 1
    return runs.withColumns({"timestamp_to": timestamp_to, "n_hours": n_hours})


def build_validity_intervals(
    labelled: DataFrame, last_hour: Column, flags: Mapping[str, str] = LABEL_FLAGS
) -> DataFrame:
    """Build one validity interval per address, label and run of consecutive labelled hours.

    ``timestamp_to`` is exclusive, and null if the label still applies at ``last_hour``.
    """
    return runs_to_intervals(find_label_runs(labelled, flags), last_hour).drop(
        "final_hour"
    )
