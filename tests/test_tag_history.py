"""Tests for merging provider polls into the SCD Type 2 tag history."""

from pyspark.sql.functions import col

from chainloom.entities.history import TagHistory, build_tag_history
from chainloom.plans.models import Models
from chainloom.sqlspec import build_statement
from tests.compare import (
    assert_same_rows,
    list_parquet_files,
    run_sql,
    to_sorted_tuples,
)
from tests.made_up import ALICE, at, make_df

POLL_SCHEMA = """provider STRING, address STRING, polled_at TIMESTAMP, record_id BIGINT, category STRING,
    entity_name STRING, confidence DOUBLE"""


def polls(spark, categories_by_day):
    rows = [
        ("p", ALICE, at(day), day, category, None, day / 10)
        for day, category in categories_by_day.items()
    ]
    return make_df(spark, POLL_SCHEMA, rows)


def test_merge_extends_closes_and_splits_versions(spark, tmp_path):
    history = TagHistory(spark, str(tmp_path))
    columns = "timestamp_from", "timestamp_to", "category", "n_polls"
    history.merge(polls(spark, {0: "fund", 2: "fund"}))
    history.merge(polls(spark, {3: "fund", 4: None, 5: "fund"}))
    assert to_sorted_tuples(history.read(), *columns) == [
        (at(0), at(4), "fund", 3),
        (at(5), None, "fund", 1),
    ]
    files_before = list_parquet_files(tmp_path)
    history.merge(polls(spark, {1: "bot"}))
    assert files_before < list_parquet_files(tmp_path)
    assert to_sorted_tuples(history.read(), *columns) == [
        (at(0), at(1), "fund", 1),
        (at(1), at(2), "bot", 1),
        (at(2), at(4), "fund", 2),
        (at(5), None, "fund", 1),
    ]


def test_out_of_order_and_replayed_merges_match_full_rebuild(
    spark, unruly_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("chainloom.sources.layers.LAYERS_PER_MERGE", 2)
    polls_df = Models.open(spark, unruly_dir).polls
    expected = run_sql(unruly_dir, build_statement("entity_label_history"))
    assert_same_rows(build_tag_history(polls_df), expected)

    history = TagHistory(spark, str(tmp_path))
    is_odd = col("record_id") % 2 == 1
    for batch_filter in (is_odd, ~is_odd, is_odd):
        history.merge(polls_df.filter(batch_filter))
    assert_same_rows(history.read(), expected)
