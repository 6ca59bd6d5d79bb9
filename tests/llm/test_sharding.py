"""Tests for bounded-load consistent hashing against a sequential traversal of the hash ring."""

from collections import Counter, defaultdict

import pytest

from chainloom.llm import sharding
from chainloom.llm.sharding import (
    compute_shard_capacities,
    place_rows,
    build_ring_nodes,
    ring_position,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows


def assert_shards_balanced_and_contiguous(assignments, n_shards):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert [
        len(slots_by_shard[shard]) for shard in range(n_shards)
    ] == compute_shard_capacities(len(assignments), n_shards, 0)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_clockwise_probing_skips_only_full_shards(cluster_like):
    docs_df = cluster_like.range(900).toDF("doc_id")
    assignments = place_rows(docs_df, 5, slack=0.05, virtual_nodes=3)
    assert "Python" not in get_physical_plan(
        assignments
    ) and "NestedLoop" not in get_physical_plan(assignments)
    assignments = assignments.withColumn("position", ring_position("doc_id")).collect()
    ring = build_ring_nodes(cluster_like, 5, 3).collect()
    shard_sizes = Counter(row.shard for row in assignments)
    assert max(shard_sizes.values()) == 189
    n_displaced = 0
    for row in assignments:
        clockwise_nodes = sorted(
            ring, key=lambda node: (node.position - row.position) % sharding.RING_SIZE
        )
        probe_order = [node.shard for node in clockwise_nodes]
        assert all(
            shard_sizes[shard] == 189
            for shard in probe_order[: probe_order.index(row.shard)]
        )
        n_displaced += row.shard != probe_order[0]
    assert 0 < n_displaced < 450


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    docs_df = spark.range(6001).toDF("doc_id")
    before, after = (
        sorted(place_rows(docs_df, n_shards).collect()) for n_shards in (3, 4)
    )
    assert_shards_balanced_and_contiguous(before, 3)
    assert_shards_balanced_and_contiguous(after, 4)
    assert sum(old.shard != new.shard for old, new in zip(before, after)) < 6001 * (
        1 / 4 + 0.05
    )
    assert sorted(place_rows(docs_df.repartition(3), 3).collect()) == before


def test_preserves_columns_and_balance_with_edge_cases_and_hot_key(spark):
    docs_df = documents(
        spark, make_edge_case_rows() + [(7, "same", "a")] * 20 + [(7, "other", "a")] * 5
    )
    assignments_df = place_rows(docs_df, 3)
    assert_shards_balanced_and_contiguous(assignments_df.collect(), 3)
    assert to_multiset(assignments_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("slot")
    )


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_rows_than_shards(spark, n_rows):
    assignments = place_rows(
        documents(spark, make_edge_case_rows()[:n_rows]), 8
    ).collect()
    assert len(assignments) == n_rows
    assert_shards_balanced_and_contiguous(assignments, 8)
