"""Tests for partitioned tables, journals, scratch storage and whitelists."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from chainloom.operators.placement import broadcast_if_small
from chainloom.plans.warehouse import Warehouse
from chainloom.settings import FLOOR
from chainloom.sources.extract import Extract
from chainloom.sources.journal import Journal
from chainloom.sources.scratch import materialize, scratch_scope, get_shared_folder
from chainloom.sources.tables import DatePartitionedTable, HashPartitionedTable
from chainloom.sources.window import DateWindow
from tests.compare import list_parquet_files, get_physical_plan, to_sorted_tuples
from tests.made_up import at, make_df

SCHEMA = "id INT, block_timestamp TIMESTAMP, v STRING"
SECOND_AND_THIRD_DAY = DateWindow(date(2026, 9, 24), date(2026, 9, 26))


def rows(spark, *values):
    """Build a DataFrame from (id, value) pairs, each dated `id % 10` days after FLOOR."""
    return make_df(
        spark, SCHEMA, [(row_id, at(row_id % 10, hours=23), v) for row_id, v in values]
    )


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = DatePartitionedTable(
        spark, str(tmp_path / "a table"), ["v"], floor=FLOOR
    )
    partitioned_table.replace(rows(spark, (0, "a"), (1, "b"), (2, "c"), (3, "d")))
    return partitioned_table


def content(table):
    return dict(to_sorted_tuples(table.read(), "id", "v"))


def test_replace_window_clears_stale_partitions_and_preserves_files_outside_window(
    spark, table
):
    files_before = list_parquet_files(table.path)
    for _ in range(2):
        table.replace_window(rows(spark, (11, "new")), SECOND_AND_THIRD_DAY)
    assert content(table) == {0: "a", 11: "new", 3: "d"}
    assert {
        file.parent.name[-2:] for file in files_before & list_parquet_files(table.path)
    } == {"23", "26"}


def test_long_ids_with_shared_prefixes_compress_well(spark, tmp_path):
    hourly_df = spark.range(48_000).selectExpr(
        "concat(sha2(string(id DIV 24), 256), lpad(string(id % 24), 2, '0')) AS v",
        "TIMESTAMP '2026-09-23 00:00:00Z' AS block_timestamp",
    )
    partitioned_table = DatePartitionedTable(spark, str(tmp_path), ["v"])
    partitioned_table.replace(hourly_df)
    assert (
        sum(file.stat().st_size for file in list_parquet_files(tmp_path)) < 3 * 48_000
    )
    assert to_sorted_tuples(partitioned_table.read()) == to_sorted_tuples(hourly_df)


def test_row_outside_window_fails_write_and_leaves_table_unchanged(spark, table):
    files_before = list_parquet_files(table.path)
    with pytest.raises(PySparkException, match="outside the window"):
        table.replace_window(rows(spark, (11, "in"), (10, "out")), SECOND_AND_THIRD_DAY)
    assert list_parquet_files(table.path) == files_before


def test_rejects_writes_before_date_floor_or_with_mismatched_schema(spark, table):
    with pytest.raises(ValueError, match="before the floor"):
        table.replace_window(rows(spark), DateWindow(date(2026, 9, 22)))
    with pytest.raises(ValueError, match="holds struct"):
        table.append(rows(spark, (5, "x")).drop("v"))


def test_empty_table_is_readable_and_unmanaged_files_are_preserved(spark, table):
    unmanaged_file = Path(table.path, "_note.txt")
    unmanaged_file.write_text("not ours")
    table.replace(rows(spark))
    assert (
        table.read().columns == ["id", "block_timestamp", "v"] and content(table) == {}
    )
    assert unmanaged_file.exists()


def test_replace_rejects_directory_with_unmanaged_data(spark, tmp_path):
    rows(spark, (1, "theirs")).write.parquet(str(tmp_path / "block_date=2026-09-24"))
    files_before = list_parquet_files(tmp_path)
    with pytest.raises(FileExistsError, match="not a table"):
        DatePartitionedTable(spark, str(tmp_path)).replace(rows(spark, (1, "ours")))
    assert list_parquet_files(tmp_path) == files_before


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_parquet_files(table.path)
    table.upsert(rows(spark, (1, "changed"), (12, "added")), ["id"])
    assert content(table) == {0: "a", 1: "changed", 2: "c", 12: "added", 3: "d"}
    assert len(files_before & list_parquet_files(table.path)) == 2


def test_insert_missing_adds_each_new_key_once(spark, table):
    for _ in range(2):
        table.insert_missing(
            rows(spark, (1, "ignored"), (11, "new"), (11, "new")), ["id"]
        )
    assert to_sorted_tuples(table.read(), "id", "v") == [
        (0, "a"),
        (1, "b"),
        (2, "c"),
        (3, "d"),
        (11, "new"),
    ]


def test_compaction_merges_files_and_preserves_rows(spark, table):
    table.append(rows(spark, (10, "e"), (11, "f"), (12, "g")))
    content_before = content(table)
    table.compact(SECOND_AND_THIRD_DAY)
    assert content(table) == content_before
    partition_days = sorted(
        file.parent.name[-2:] for file in list_parquet_files(table.path)
    )
    assert partition_days == ["23", "23", "24", "25", "26"]


def test_read_window_prunes_partitions_and_files_are_clustered(spark, table):
    table.replace(rows(spark, (1, "m"), (11, "z"), (21, "a"), (3, "b")))
    window_df = table.read_window(SECOND_AND_THIRD_DAY)
    assert {Path(file).parent.name for file in window_df.inputFiles()} == {
        "block_date=2026-09-24",
        "block_date=2026-09-25",
    }
    assert table.read_window(DateWindow(date(2030, 1, 1))).schema == window_df.schema
    assert [row.v for row in window_df.collect()] == ["a", "m", "z"]


def test_hash_partitioned_table_rejects_shard_count_change(spark, tmp_path):
    HashPartitionedTable(spark, str(tmp_path), ["id"], shards=2).replace(
        rows(spark, (1, "a"))
    )
    with pytest.raises(ValueError, match="3 shards"):
        HashPartitionedTable(spark, str(tmp_path), ["id"], shards=3)


def test_journal_ignores_partially_written_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() is None
    journal.append({"day": FLOOR})
    (tmp_path / "crashed.draft").write_text('{"day": ')
    journal.append({"day": "später"})
    assert journal.records() == [{"day": "2026-09-23"}, {"day": "später"}]


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    unscoped_files = get_input_paths(materialize(spark.range(3)))
    with scratch_scope():
        scoped_files = get_input_paths(materialize(spark.range(3)))
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in scoped_files
    )
    assert all(map(Path.exists, unscoped_files)) and not any(
        map(Path.exists, scoped_files)
    )


def test_checkpoint_dir_is_optional_only_in_local_mode(monkeypatch):
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "warehouse"}, sparkContext=context
        )

    monkeypatch.delenv("CHAINLOOM_LOCAL_SCRATCH", raising=False)
    assert get_shared_folder(make_stub_session("local[2]")) == "warehouse"
    monkeypatch.setenv("CHAINLOOM_LOCAL_SCRATCH", "elsewhere")
    assert get_shared_folder(make_stub_session("local[2]")) == "elsewhere"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn"))


def test_broadcasts_only_tables_known_to_be_small(cluster_like):
    def is_broadcast(df):
        return "BroadcastHashJoin" in get_physical_plan(
            cluster_like.range(9).join(df, "id")
        )

    def make_materialized_df(n_rows):
        return materialize(cluster_like.range(n_rows).selectExpr("xxhash64(id) AS id"))

    assert is_broadcast(broadcast_if_small(make_materialized_df(100)))
    assert is_broadcast(broadcast_if_small(make_materialized_df(50_000)))
    assert not is_broadcast(
        broadcast_if_small(make_materialized_df(50_000), max_rows=49_999)
    )
    assert not is_broadcast(broadcast_if_small(make_materialized_df(1_200_000)))
    assert not is_broadcast(broadcast_if_small(cluster_like.range(100)))


def test_load_whitelists_preserves_csv_values_and_overwrites_existing_rows(
    spark, tmp_path
):
    tokens_csv = "token_address,symbol,decimals,is_stable\n0xB,Ü,6,true\n"
    pool_header = "pool_address,pool_name,fee_tier,token_a_address,token_b_address\n"
    (tmp_path / "token_whitelist.csv").write_text(tokens_csv, encoding="utf-8")
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    for pool_row in ("0xE,old,1,0xA,0xB\n", '0xF," a, ""b""\\\nc ",500,0xb,0xA\n'):
        (tmp_path / "pool_whitelist.csv").write_text(pool_header + pool_row)
        warehouse.load_whitelists(Extract(spark, "unused", seeds=str(tmp_path)))
    assert to_sorted_tuples(
        warehouse.seed("pool_whitelist").read(), "pool_address"
    ) == [("0xF",)]
    assert to_sorted_tuples(warehouse.pools()) == [
        ("0xf", ' a, "b"\\\nc ', 500, "0xa", None, None, None, "0xb", "Ü", 6, True)
    ]
