"""Compare the sliced, order-dependent operators with plain Python results on skewed data."""

from collections import Counter, defaultdict
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from chainloom.functions import exact
from chainloom.operators import ordered
from chainloom.operators.asof import asof_join
from chainloom.operators.ordered import OrderedRows
from chainloom.operators.ranks import (
    exact_medians,
    large_group_medians,
    top_n_per_group,
    with_rank_counts,
)
from tests.compare import to_sorted_tuples
from tests.made_up import make_df

SCHEMA = "id INT, k STRING, v BIGINT"


def generate_skewed_rows(size=600):
    """Generate skewed rows with null keys, many ties and a run of nulls longer than any slice."""
    choice = Random(3).choice
    keys = ["hot"] * 12 + ["a", "z", None]
    values = [None, -4, 0, 0, 0, 0, 1, 2, 9]
    rows = [
        (n, choice(keys), None if 150 < n < 480 else choice(values))
        for n in range(size)
    ]
    return [*rows, (size, "single", 5), (size + 1, "blank", None)]


ROWS = generate_skewed_rows()


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    return groups


@pytest.fixture(params=["spark", "cluster_like"], ids=["one slice", "many slices"])
def rows(request):
    return make_df(request.getfixturevalue(request.param), SCHEMA, ROWS)


def test_window_measures_match_python_reference(rows):
    result = (
        OrderedRows.of(rows, ["k"], ["id"])
        .with_columns(w=exact.widen(f"v * {10**33}BD"))
        .measure(
            total=ordered.running_sum("v"),
            peak=ordered.running_max("v"),
            earlier_peak=ordered.preceding_max("v"),
            latest=ordered.latest("v"),
            previous=ordered.previous_non_null("v"),
            following=ordered.lead_value("v"),
            all_total=ordered.group_sum("v"),
            all_peak=ordered.group_max("v"),
            wide_total=ordered.running_wide_sum("w"),
        )
        .measure(peak_total=ordered.running_max("total"))
        .with_columns(wide_total=exact.narrow("wide_total"))
    )
    expected = []
    for group in group_by_key(ROWS).values():
        group_values = [v for _, _, v in group if v is not None]
        seen, running_totals = [], []
        for (row_id, _, v), (_, _, next_v) in zip(
            group, [*group[1:], (None, None, None)]
        ):
            preceding = seen
            seen = seen + [v] * (v is not None)
            running_totals.append(sum(seen))
            max_values = max(seen, default=None), max(preceding, default=None)
            last_values = seen[-1] if seen else None, (
                preceding[-1] if preceding else None
            )
            group_aggregates = sum(group_values) if group_values else None, max(
                group_values, default=None
            )
            expected.append(
                (
                    row_id,
                    sum(seen),
                    *max_values,
                    *last_values,
                    next_v,
                    *group_aggregates,
                    sum(seen) * 10**33,
                    max(running_totals),
                )
            )
    assert to_sorted_tuples(result.rows.drop("k", "v", "w")) == sorted(expected)


def test_hot_key_is_distributed_across_partitions(cluster_like):
    df = make_df(cluster_like, SCHEMA, ROWS)
    result_df = (
        OrderedRows.of(df, ["k"], ["id"]).measure(total=ordered.running_sum("v")).rows
    )
    partition_sizes = Counter(
        row.task for row in result_df.withColumn("task", spark_partition_id()).collect()
    )
    assert len(group_by_key(ROWS)["hot"]) > 0.7 * len(ROWS)
    assert max(partition_sizes.values()) < 0.3 * len(ROWS)


@pytest.mark.parametrize("keys", [["k"], []], ids=["per key", "overall"])
def test_rank_counts_are_exact_with_many_ties(rows, keys):
    non_null_rows = [row for row in ROWS if row[2] is not None]
    expected = []
    for row_id, key, v in non_null_rows:
        values = [
            other
            for _, other_key, other in non_null_rows
            if not keys or other_key == key
        ]
        expected.append(
            (
                row_id,
                sum(x < v for x in values),
                sum(x > v for x in values),
                len(values),
            )
        )
    ranked_df = with_rank_counts(rows.dropna(subset="v"), keys, "v", unique="id")
    assert (
        to_sorted_tuples(ranked_df, "id", "n_below", "n_above", "n_ranked") == expected
    )


def test_medians_are_exact_for_odd_and_even_counts(rows):
    scaled_df = rows.withColumn("v", expr("v * id + id % 3"))
    expected = {
        key: median(values)
        for key, group in group_by_key(ROWS).items()
        if (values := [v * n + n % 3 for n, _, v in group if v is not None])
    }
    assert (
        dict(to_sorted_tuples(exact_medians(scaled_df, ["k"], "v", "median")))
        == expected
    )


def test_large_group_medians_are_exact_and_sort_few_rows(cluster_like, monkeypatch):
    groups = {
        "odd": [n * 0.37 for n in range(3001)],
        "even": [n**1.5 / 100 for n in range(3000)],
        "far apart": [-5.0] * 200 + [9e9] * 200,
        "tied": [0.0] * 500 + [1.0, -1.0, 2.0],
        "alone": [4.0],
    }
    values = [(key, v) for key, group in groups.items() for v in [*group, None]]
    sorted_row_counts = []
    original_of = OrderedRows.of

    def record_row_count(counts_df, keys, order):
        sorted_row_counts.append(counts_df.count())
        return original_of(counts_df, keys, order)

    monkeypatch.setattr(OrderedRows, "of", record_row_count)
    df = make_df(cluster_like, "k STRING, v DOUBLE", [*values, ("void", None)])
    medians_df = large_group_medians(df, ["k"], "v", "median")
    assert dict(to_sorted_tuples(medians_df)) == {
        key: median(group) for key, group in groups.items()
    }
    assert 0 < sum(sorted_row_counts) < len(values) / 20


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_latest_eligible_row(rows, strict):
    offers = [
        ("hot", 3, "x"),
        ("hot", 10, None),
        ("hot", 55, "y"),
        ("a", 20, "z"),
        ("b", 0, "w"),
    ]
    right_df = make_df(rows.sparkSession, "k STRING, t INT, offer STRING", offers)
    left_df = rows.withColumn("t", expr("int(id / 10)"))
    joined_df = asof_join(left_df, right_df, ["k"], "t", ["id"], strict)
    expected = []
    for row_id, key, _ in ROWS:
        candidates = [
            offer for k, t, offer in offers if k == key and t + strict <= row_id // 10
        ]
        expected.append((row_id, candidates[-1] if candidates else None))
    assert to_sorted_tuples(joined_df, "id", "offer") == expected


def test_top_n_per_group_breaks_ties_by_unique_column(rows):
    top_df = top_n_per_group(rows.dropna(subset="v"), ["k"], [desc("v")], "id", size=3)
    expected = [
        (row[0], rank)
        for group in group_by_key(row for row in ROWS if row[2] is not None).values()
        for rank, row in enumerate(sorted(group, key=lambda row: -row[2])[:3], start=1)
    ]
    assert to_sorted_tuples(top_df, "id", "rank") == sorted(expected)
