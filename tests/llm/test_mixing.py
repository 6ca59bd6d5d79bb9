"""Tests for per-source mix targets and for dependent rounding, which must preserve sums and be unbiased."""

from collections import Counter
from dataclasses import replace
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import col, when

from chainloom.llm.mixing import MixConfig, mix_documents, plan_mix
from chainloom.llm.queries import default_mix_config
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, split_words


def test_excess_over_cap_is_fully_redistributed(spark):
    # The weights are 3, 1, 2, 3. The null source exceeds its cap only after B's excess is redistributed.
    sizes = {"B": 10, "a": 100, "c": 100, None: 90}
    docs_df = documents(
        spark, [(1, "w " * size, source) for source, size in sizes.items()]
    )
    targets = dict(
        plan_mix(docs_df, default_mix_config()).select("source", "target").collect()
    )
    assert targets == pytest.approx({"B": 20, "a": 250 / 3, "c": 500 / 3, None: 180})


def test_targets_across_partitions_match_iterative_redistribution(cluster_like):
    rng = Random(3)
    sources = [*sorted(f"{rng.choice('aZé🙂')}{i}" for i in range(400)), None]
    sizes = {source: rng.randrange(60) for source in sources}
    weights, expected = dict(zip(sources, cycle([3, 1, 2]))), {}
    while weights:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(expected.values())) / sum(
            weights.values()
        )
        shares = {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        expected |= capped or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in expected
        }
    docs_df = documents(
        cluster_like, [(1, "w " * size, source) for source, size in sizes.items()]
    )
    targets = dict(
        plan_mix(docs_df, default_mix_config()).select("source", "target").collect()
    )
    assert targets == pytest.approx(expected)


def test_multilevel_rounding_meets_targets_and_is_unbiased_and_partition_independent(
    spark, cluster_like
):
    rng = Random(2)
    rows = [(n, "w " * rng.choice([3, 40]), rng.choice("aab")) for n in range(6000)]
    config = MixConfig(col("source_size"), total_ratio=1.3, fan_in=16)
    plan = sorted(plan_mix(documents(spark, rows), config).collect())
    for source in "ab":
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 20
        )
    for size in (3, 40):
        copies = Counter(row.copies for row in plan if row.size == size)
        assert set(copies) == {1, 2}
        assert copies[2] / copies.total() == pytest.approx(0.3, abs=0.03)

    repartitioned_df = documents(cluster_like, rows[::-1]).repartition(3)
    assert sorted(plan_mix(repartitioned_df, config).collect()) == plan
    assert sorted(plan_mix(repartitioned_df, replace(config, seed=1)).collect()) != plan


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_mix_contains_planned_number_of_copies_per_row(spark, rows):
    docs_df = documents(spark, rows)
    plan = plan_mix(docs_df, default_mix_config()).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert all(0 <= row.copies <= 2 for row in plan)
    copies = {(row.doc_id, row.source): row.copies for row in plan}
    assert not any(copies.get((doc_id, "a")) for doc_id in (9000, 9001))
    mixed_df = mix_documents(docs_df, default_mix_config())
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(row for row in rows for _ in range(copies[row[0], row[2]]))
    assert to_multiset(mixed_df, "doc_id", "text", "source") == expected


def test_source_without_weight_is_excluded_even_when_others_are_capped(spark):
    docs_df = documents(spark, [(1, "a b", "wanted"), (2, "c d e f g h", "other")])
    config = MixConfig(when(col("source") == "wanted", 1))
    assert to_multiset(plan_mix(docs_df, config), "doc_id", "target", "copies") == {
        (1, 4, 2): 1,
        (2, 0, 0): 1,
    }
