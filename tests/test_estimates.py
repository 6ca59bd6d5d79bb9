"""Check that sketches and approximations stay within their error bounds of the exact results."""

from datetime import date
from math import ceil, floor

from chainloom.dex import reach
from chainloom.dex.queries import distinct_traders_approx
from chainloom.labels.queries import label_cutoffs_approx
from chainloom.quality.queries import load_lag_sli
from tests.compare import records

RANK_TOLERANCE = 0.002


def is_approx_quantile(estimate, probability, sorted_values):
    min_rank = max(floor((probability - RANK_TOLERANCE) * len(sorted_values)), 1)
    max_rank = min(
        ceil((probability + RANK_TOLERANCE) * len(sorted_values)) + 1,
        len(sorted_values),
    )
    epsilon = 1e-9 * abs(estimate)
    return (
        sorted_values[min_rank - 1] - epsilon
        <= estimate
        <= sorted_values[max_rank - 1] + epsilon
    )


def test_sketches_have_bounded_size_and_deduplicate_traders_across_days(spark):
    trades = spark.range(300_000).selectExpr(
        "'pool' AS pool_address",
        "timestamp_seconds(id DIV 150000 * 86400) AS block_timestamp",
        "string(id % 200000) AS trader",
    )
    sketches = reach.build_daily_trader_sketches(trades)
    header_bytes = 40
    assert all(
        len(row.sketch) <= 16 * 1024 + header_bytes for row in sketches.collect()
    )
    second_day = records(reach.estimate_distinct_traders(sketches))[1]
    assert second_day["block_date"] == date(1970, 1, 2)
    assert abs(second_day["traders_day"] / 150_000 - 1) < 0.05
    assert abs(second_day["traders_to_date"] / 200_000 - 1) < 0.05
