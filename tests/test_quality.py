"""Tests for data quality, freshness and parity checks, using tables with known defects."""

from datetime import UTC, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from chainloom.quality.checks import TableChecks, run_checks
from chainloom.quality.parity import compare_tables
from chainloom.quality.timeliness import freshness
from tests.compare import get_physical_plan, records, to_sorted_tuples
from tests.made_up import at, make_df

VERSION_SCHEMA = "id INT, block_timestamp TIMESTAMP, a STRING, b STRING, c ARRAY<STRING>, inserted_at INT"


def test_each_check_type_reports_its_failure_count(spark):
    ids = [1, 1, 1, 2, 2, 3, None, None]
    kinds = ["ok", "ok", "bad", "bad", "worse", None, "OK", "ok"]
    tables = {
        "facts": make_df(spark, "id INT, kind STRING", list(zip(ids, kinds))),
        "kinds": make_df(spark, "name STRING", [("Ok",), ("bad",)]),
        "nothing": make_df(spark, "id INT", []),
    }
    checks = {
        "facts": TableChecks(
            ["id", "kind"], ["id"], {"kind": ["ok"]}, {"kind": ("kinds", "name")}
        ),
        "nothing": TableChecks(["id"], ["id"]),
    }
    assert to_sorted_tuples(run_checks(tables, checks)) == [
        ("facts", "id", "not_null", 2, False),
        ("facts", "id", "unique", 2, False),
        ("facts", "kind", "accepted_values", 3, False),
        ("facts", "kind", "not_null", 1, False),
        ("facts", "kind", "relationships", 1, False),
        ("nothing", "id", "not_null", 0, True),
        ("nothing", "id", "unique", 0, True),
    ]


def test_duplicate_counts_are_exact_for_similar_keys(cluster_like):
    ids = ["", "a", "é", "aé", "日本", "日末", None, *(f"key-{i}" for i in range(200))]
    rows = [(row_id, "a", at(seconds=1800 * i)) for i, row_id in enumerate(ids)]
    rows += [*rows[:8], rows[0], ("x", None, None), ("y", None, None), ("z", "a", None)]
    keyed_df = make_df(
        cluster_like, "id STRING, who STRING, moment TIMESTAMP", rows
    ).selectExpr("id", "struct(who, moment) AS key")
    results_df = run_checks(
        {"keyed": keyed_df}, {"keyed": TableChecks(unique=["id", "key"])}
    )
    assert to_sorted_tuples(results_df, "column_name", "n_failures") == [
        ("id", 7),
        ("key", 9),
    ]


def test_uniqueness_check_does_not_shuffle_unique_keys(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    keyed_df = spark.range(1000).selectExpr("concat('key-', id) AS long_key")
    results_df = run_checks(
        {"keyed": keyed_df}, {"keyed": TableChecks(unique=["long_key"])}
    )
    assert to_sorted_tuples(results_df, "n_failures", "passed") == [(0, True)]
    assert plans and "hashpartitioning(long_key" not in "".join(plans)


def test_freshness_status_changes_only_above_thresholds_and_empty_source_is_error(
    spark,
):
    schema = "block_timestamp TIMESTAMP"
    sources = {
        "full": make_df(spark, schema, [(at(-3),), (at(0),)]),
        "void": make_df(spark, schema, []),
    }
    check_times = [
        at(seconds=age).replace(tzinfo=UTC) for age in (-0.5, 60.9, 61, 120, 121)
    ]
    results_df = freshness(
        sources, check_times, timedelta(minutes=1), timedelta(minutes=2)
    )
    assert to_sorted_tuples(results_df, "source_name", "age_seconds", "status") == [
        ("full", -1, "pass"),
        ("full", 60, "pass"),
        ("full", 61, "warn"),
        ("full", 120, "warn"),
        ("full", 121, "error"),
        *[("void", None, "error")] * 5,
    ]


def test_parity_reports_each_difference_type_with_consistent_checksums(spark):
    v1_rows = [
        (1, at(0), None, "x", ["y"], 1),
        (2, at(0), "x", "x", None, 1),
        (3, at(1), None, "x", [], 1),
        (4, at(2), "x", "x", [None, "y"], 1),
        (5, at(2), "x", "x", ["y, z"], 1),
        (6, at(3), "x", "x", [], 1),
    ]
    v2_rows = [
        (2, at(0), "x", "x", None, 2),
        (1, at(0), None, "x", ["y"], 2),
        (3, at(1), "x", None, [], 2),
        (4, at(2), "x", "x", ["y", None], 2),
        (5, at(2), "x", "x", ["y", "z"], 2),
        (7, at(4), "x", "x", [], 2),
    ]
    parity_df = compare_tables(
        make_df(spark, VERSION_SCHEMA, v1_rows),
        make_df(spark, VERSION_SCHEMA, v2_rows),
        ["id"],
    )
    assert [row[1:7] for row in to_sorted_tuples(parity_df)] == [
        (2, 2, 0, 0, 0, True),
        (1, 1, 0, 0, 1, False),
        (2, 2, 0, 0, 2, False),
        (1, 0, 1, 0, 0, False),
        (0, 1, 0, 1, 0, False),
    ]
    for day in records(parity_df):
        assert (day["checksum_v1"] == day["checksum_v2"]) == day["is_equal"]
        assert (day["checksum_v1"] is None) == (day["rows_v1"] == 0)


def test_compare_tables_rejects_mismatched_columns(spark):
    df = make_df(spark, VERSION_SCHEMA, [])
    with pytest.raises(ValueError, match="only one of the tables: b"):
        compare_tables(df, df.drop("b", "inserted_at"), ["id"])
