"""Tests for the physical plan properties that determine how the core jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from chainloom.dex.queries import lp_position_value
from chainloom.labels import conduct
from chainloom.plans.models import Models
from chainloom.sources.scratch import materialize
from tests.compare import get_physical_plan


@pytest.fixture(scope="module")
def models(cluster_like, tiny_dir):
    return Models.open(cluster_like, tiny_dir)


def get_shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]


def test_date_floor_is_pushed_down_to_all_scans_and_large_unused_columns_are_pruned(
    models,
):
    plan = get_physical_plan(models.swaps)
    assert (
        plan.count("GreaterThanOrEqual(block_timestamp") == plan.count("/chain_") == 3
    )
    assert not any("input:" in schema for schema in re.findall("ReadSchema: .*", plan))


def test_no_shuffle_is_keyed_by_pool_or_token_alone(models):
    for df in (
        models.minute_bars,
        models.deltas,
        conduct.detect_wash_trading(models.trades),
    ):
        plan = get_physical_plan(df)
        assert not {"pool_address", "token_address"} & set(get_shuffle_keys(plan))
        assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_token_prices_do_not_scan_transactions_or_shuffle_swaps(models):
    plan = get_physical_plan(models.token_prices)
    assert "chain_transactions" not in plan
    assert not any("transaction_hash" in keys for keys in get_shuffle_keys(plan))


def test_metrics_use_single_shuffle_by_address(models):
    assert get_shuffle_keys(get_physical_plan(models.metrics)) == ["address"]


def test_hourly_grid_is_generated_after_filtering_to_index_members(models):
    members_df = materialize(models.watchlist.limit(3))
    for df in (models.balances_of(members_df), models.returns_of(members_df)):
        plan = get_physical_plan(df)
        assert plan.index("Generate") < plan.index("LeftSemi")


def test_swap_logs_are_shuffled_once_and_transactions_are_filtered_before_shuffle(
    models,
):
    plan = get_physical_plan(models.swaps)
    log_keys, _, transaction_keys = get_shuffle_keys(plan)
    assert log_keys == transaction_keys == "transaction_hash"
    plan_after_scan = plan[plan.index("chain_transactions") :]
    assert plan_after_scan.index("LeftSemi") < plan_after_scan.index("SortAggregate")


def test_lp_position_value_scans_logs_twice(cluster_like, tiny_dir, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(lp_position_value(cluster_like, tiny_dir)))
    assert "".join(plans).count("chain_logs.parquet") == 2
