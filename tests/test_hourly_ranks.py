"""Compare hourly ranks with a window function on synthetic metrics with ties and extreme values."""

from math import inf, nan
from random import Random

import pytest

from chainloom.labels import quantiles, verdict
from chainloom.sources.scratch import materialize
from tests.compare import assert_same_rows, get_physical_plan
from tests.made_up import at, make_df

METRICS_SCHEMA = """address STRING, block_timestamp TIMESTAMP, n_obs BIGINT, value_usd DOUBLE,
    turnover_ratio_24 DOUBLE, alpha_24 DOUBLE, beta_24 DOUBLE, sharpe_24 DOUBLE"""


@pytest.fixture(scope="module")
def metrics(cluster_like):
    rng = Random(3)

    def sample_value():
        edge_case = rng.choice([None, 0.0, -0.0, 5.0, 5.0, 5.004, inf, nan])
        return rng.choice([edge_case, rng.uniform(-1, 9), rng.uniform(-1, 9)])

    rows = [
        (f"a{trader_id}", at(hours=hour), 24, sample_value(), sample_value(), 1, 0, 1)
        for trader_id in range(500)
        for hour in (0, 1, 30)
    ]
    only_row_in_hour = ("a0", at(hours=31), 24, 7, 7, 1, 0, 1)
    return materialize(
        make_df(cluster_like, METRICS_SCHEMA, [*rows, *rows[:9], only_row_in_hour])
    )


def test_ranks_match_percent_rank_partitioned_by_hour(metrics):
    rank_sql_prefix = "percent_rank() OVER (PARTITION BY block_timestamp ORDER BY"
    expected = metrics.filter("value_usd > 1").selectExpr(
        "address",
        "block_timestamp",
        f"{rank_sql_prefix} round(value_usd, 2)) AS size_rank",
        f"{rank_sql_prefix} round(coalesce(turnover_ratio_24, 0), 6)) AS activity_rank",
    )
    assert_same_rows(
        quantiles.quantile_labels(metrics).select(expected.columns), expected
    )


def test_labelling_does_not_materialize_metrics_and_shuffles_only_ranking_columns(
    metrics,
):
    labelled = verdict.with_labels(metrics).select(
        *verdict.VERDICT_COLUMNS, "size_rank"
    )
    assert set(metrics.inputFiles()) <= set(labelled.inputFiles())
    shuffles = [
        node
        for node in get_physical_plan(labelled).split("\n\n")
        if "hashpartitioning" in node
    ]
    assert len(shuffles) == 2 and not any("sharpe_24" in node for node in shuffles)
