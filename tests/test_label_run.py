"""Compare daily runs, backfills, restarts and merges with a full refresh."""

import re
import shutil
from datetime import UTC, date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from chainloom.catalog import discover_queries
from chainloom.functions.times import utc_date
from chainloom.plans.backfill import BatchCheckpoint
from chainloom.plans.label_run import RunRequest, TableBuilder, build_tables, run_labels
from chainloom.plans.models import SIGNER_OPTIONS
from chainloom.plans.queries import model_catalog
from chainloom.plans.swap_merge import MergedSwaps
from chainloom.plans.warehouse import MODEL_TABLES, Warehouse
from chainloom.settings import FLOOR
from chainloom.sources.extract import Extract, Inputs
from chainloom.sources.window import DateWindow, get_distinct_days
from chainloom.sqlspec import build_statement
from tests.compare import (
    assert_same_rows,
    list_parquet_files,
    get_physical_plan,
    records,
    run_sql,
    to_sorted_tuples,
)
from tests.made_up import (
    BOB,
    BTC_POOL,
    POOLS,
    at,
    make_df,
    place,
    make_swap_log,
    transaction,
)

FIRST_RUN_AT = at(6, hours=6).replace(tzinfo=UTC)
DAILY_RUN_AT = at(8, hours=6).replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def first_run(spark, unruly_dir, tmp_path_factory):
    """Build a warehouse from the rows loaded before FIRST_RUN_AT and return its path."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first-run")))
    extract = Extract(spark, unruly_dir, loaded_before=FIRST_RUN_AT)
    build_tables(extract, warehouse, RunRequest(run_at=FIRST_RUN_AT))
    return warehouse.folder


@pytest.fixture
def warehouse(spark, first_run, tmp_path):
    return Warehouse(spark, str(shutil.copytree(first_run, tmp_path / "store")))


def assert_matches_full_refresh(warehouse, data_dir):
    for name in MODEL_TABLES:
        assert_same_rows(warehouse.read(name), run_sql(data_dir, build_statement(name)))


def test_daily_run_preserves_older_partitions_and_reads_them_for_lookback(
    spark, unruly_dir, warehouse
):
    files_before = list_parquet_files(warehouse.folder)
    build_tables(Extract(spark, unruly_dir), warehouse, RunRequest(run_at=DAILY_RUN_AT))

    def should_be_preserved(file):
        return (
            file.parent.name < "block_date=2026-09-28" and file.parts[-3] != "balances"
        )

    assert files_before & list_parquet_files(warehouse.folder) == set(
        filter(should_be_preserved, files_before)
    )
    window = DateWindow(date(2026, 9, 28))
    insert_timestamps = (
        warehouse.table("trades").read_window(window).select("inserted_at").distinct()
    )
    assert to_sorted_tuples(insert_timestamps) == [(at(8, hours=6),)]
    full_history = TableBuilder(None, warehouse).rows(
        "smart_traders", DateWindow(FLOOR)
    )
    assert_same_rows(
        warehouse.read("smart_traders", window), window.apply(full_history)
    )


def test_daily_run_respects_lookback_window_for_empty_table(
    spark, unruly_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    bronze_request = RunRequest(["bronze"], run_at=DAILY_RUN_AT)
    empty_extract = Extract(spark, unruly_dir, loaded_before=at(-9).replace(tzinfo=UTC))
    published = []
    report = run_labels(
        empty_extract, warehouse, bronze_request, publish=published.append
    )
    assert len(report.checks) == 47 and len(report.failures) == 37 and not published

    build_tables(Extract(spark, unruly_dir), warehouse, bronze_request)
    assert warehouse.table("balance_deltas").days()[0] == date(2026, 9, 28)


def test_rejects_options_that_differ_from_stored_options(spark, unruly_dir, warehouse):
    files_before = list_parquet_files(warehouse.folder)
    for request in (RunRequest(), RunRequest(["gold"], full_refresh=True)):
        with pytest.raises(ValueError, match="full refresh"):
            build_tables(Extract(spark, unruly_dir), warehouse, request, SIGNER_OPTIONS)
    assert list_parquet_files(warehouse.folder) == files_before


@pytest.mark.parametrize(
    ("selector", "expected"),
    [
        ("balance_deltas", "balance_deltas"),
        ("+bars_1h", "decode_swaps trades prices bars_1h"),
        ("token_prices_1h+", "token_prices_1h balances smart_traders"),
        ("+balance_deltas+", "decode_swaps balance_deltas balances smart_traders"),
    ],
)
def test_selectors_resolve_upstream_and_downstream_tables(selector, expected):
    assert RunRequest(select=[selector]).tables() == set(expected.split())


def test_selective_rebuild_rewrites_only_selected_tables_and_keeps_descriptions(
    spark, warehouse
):
    files_before = list_parquet_files(warehouse.folder)
    request = RunRequest(select=["bars_1min", "smart_traders"], full_refresh=True)
    build_tables(Extract(spark, "/nowhere"), warehouse, request)
    changed_tables = {
        file.parts[-3] for file in files_before ^ list_parquet_files(warehouse.folder)
    }
    assert changed_tables == {"bars_1min", "smart_traders"}

    catalog = records(model_catalog(spark, "/nowhere", warehouse.folder))
    for name in MODEL_TABLES:
        stored = warehouse.read(name).toArrow()
        column_metadata = {
            row["column_name"]: row for row in catalog if row["table_name"] == name
        }
        assert warehouse.table(name).description
        assert (
            len({row["description"] for row in column_metadata.values()} - {None})
            == stored.num_columns
        )
        assert {
            column: (row["n_rows"], row["n_nulls"])
            for column, row in column_metadata.items()
        } == {
            column: (stored.num_rows, stored[column].null_count)
            for column in stored.column_names
        }
    assert sum(len(row["checks"]) for row in catalog) == 47
    assert column_metadata["trader_hour_id"]["checks"] == ["not_null", "unique"]
    assert (
        column_metadata["address"]["layout"],
        column_metadata["n_obs"]["data_type"],
    ) == ("cluster", "bigint")


def test_gold_stage_shuffles_stored_balances_once(cluster_like, first_run):
    builder = TableBuilder(None, Warehouse(cluster_like, first_run))
    assert (
        get_physical_plan(builder.rows("smart_traders", DateWindow(FLOOR))).count(
            "hashpartitioning"
        )
        == 1
    )


def get_rebuild_plan(table_name, warehouse, extract=None):
    """Rebuild the table and return the write's physical plan, whose tree lists operators last to first."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        build_tables(
            extract, warehouse, RunRequest(select=[table_name], full_refresh=True)
        )
    return plans[warehouse.path(table_name)]


def test_balances_are_written_in_bounded_tasks_without_shuffling_hourly_grid(
    warehouse, monkeypatch
):
    expected = warehouse.read("balances").toArrow()
    monkeypatch.setattr(
        "chainloom.operators.placement.ROWS_PER_TASK", expected.num_rows // 30
    )
    plan = get_rebuild_plan("balances", warehouse)
    assert plan.index("Generate") < plan.index(" Exchange")
    assert 25 <= len(list_parquet_files(warehouse.path("balances"))) <= 45
    assert_same_rows(warehouse.read("balances"), expected)


@pytest.mark.parametrize("name", ["trades", "prices"])
def test_narrow_transformations_of_stored_partitions_rebuild_without_shuffle(
    warehouse, name
):
    expected = warehouse.read(name).toArrow()
    assert "hashpartitioning" not in get_rebuild_plan(name, warehouse)
    assert_same_rows(warehouse.read(name), expected)


def test_metrics_are_repartitioned_by_date_only_when_spanning_many_days(
    warehouse, monkeypatch
):
    expected = warehouse.read("smart_traders").toArrow()
    monkeypatch.setattr(
        "chainloom.operators.placement.ROWS_PER_TASK", expected.num_rows // 20
    )
    plan = get_rebuild_plan("smart_traders", warehouse)
    (n_tasks,) = re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)
    assert 16 <= int(n_tasks) <= 25
    assert_same_rows(warehouse.read("smart_traders"), expected)

    monkeypatch.setattr("chainloom.plans.label_run.MAX_FILES_PER_TASK", 2)
    assert "hashpartitioning(block_date" in get_rebuild_plan("smart_traders", warehouse)
    assert_same_rows(warehouse.read("smart_traders"), expected)


def test_queries_respect_date_window_and_floor(spark, unruly_dir, first_run):
    def get_result_days(query_name, **inputs):
        df = discover_queries()[query_name](
            spark, Inputs(unruly_dir, end=date(2026, 9, 25), **inputs)
        )
        return sorted(day.day for day in get_distinct_days(df))

    assert get_result_days("trades", start=date(2026, 9, 1)) == [23, 24]
    assert get_result_days("trades", floor=date(2026, 9, 22)) == [22, 23, 24]
    assert get_result_days("trades", start=date(2026, 9, 24), tables=first_run) == [24]
    assert get_result_days("transfer_flow_classes", start=date(2026, 9, 22)) == [
        22,
        23,
        24,
    ]


def test_source_read_prunes_date_partitions_outside_window(spark, unruly_dir, tmp_path):
    logs = Extract(spark, unruly_dir).read("chain_logs")
    dated_logs = logs.withColumn("block_date", utc_date("block_timestamp"))
    dated_logs.write.partitionBy("block_date").parquet(
        str(tmp_path / "chain_logs.parquet")
    )
    # Corrupt the first day's partition so that reading any of its files fails.
    for file in list_parquet_files(
        tmp_path / "chain_logs.parquet" / "block_date=2026-09-21"
    ):
        Path(file).write_text("not Parquet")
    window = DateWindow(FLOOR, date(2026, 9, 25))
    pruned_logs = Extract(spark, str(tmp_path)).read("chain_logs", window)
    assert "PartitionFilters: [isnotnull(block_date" in get_physical_plan(pruned_logs)
    assert pruned_logs.count() == window.apply(logs).count() > 0


def test_checkpoint_skips_completed_batches_and_retries_failed_ones(spark, tmp_path):
    batches = DateWindow(FLOOR, date(2026, 10, 1)).split(3)
    attempts = []

    def fail_on_second_call(batch):
        attempts.append(batch)
        if len(attempts) == 2:
            raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        BatchCheckpoint(spark, str(tmp_path)).run(batches, fail_on_second_call)
    restarted = BatchCheckpoint(spark, str(tmp_path))
    assert restarted.run(batches, fail_on_second_call) == batches[1:]
    assert (
        restarted.finished() == batches
        and restarted.run(batches, fail_on_second_call) == []
    )


@pytest.fixture
def swaps(spark, tmp_path):
    return MergedSwaps(spark, str(tmp_path), make_df(spark, "pool_whitelist", POOLS))


@pytest.fixture
def merge(spark, swaps):
    def merge_batch(batch_id, log_positions, tx_positions):
        swaps.merge(
            make_df(
                spark,
                "chain_logs",
                [
                    make_swap_log(BTC_POOL, position, 1, -1, 1)
                    for position in log_positions
                ],
            ),
            make_df(
                spark,
                "chain_transactions",
                [transaction(position, BOB) for position in tx_positions],
            ),
            batch_id,
        )
        return list_parquet_files(swaps.table.path)

    return merge_batch


def test_late_transaction_sets_swap_initiator_and_rewrites_only_its_partition(
    swaps, merge
):
    old = place(at(0), 1)
    unrelated = place(at(1), 2)
    new = place(at(7), 3)
    files_before = merge(1, [old, unrelated, unrelated], [new])
    files_after = merge(2, [new, old], [old, old])
    assert [file.parent.name for file in files_before & files_after] == [
        "block_date=2026-09-24"
    ]
    assert merge(2, [new, old], [old, old]) == files_after
    stored = swaps.table.read().withColumn("tx", col("transaction_index"))
    assert to_sorted_tuples(stored, "tx", "initiator", "inserted_in", "updated_in") == [
        (1, BOB, 1, 2),
        (2, None, 1, None),
        (3, BOB, 2, None),
    ]


def test_merge_matches_rows_across_dates_without_reading_unrelated_partitions(
    swaps, merge, tmp_path
):
    unrelated = place(at(1), 1)
    existing = place(at(5), 2)
    files_before = merge(
        1,
        [unrelated, existing, place(at(3), 3)],
        [unrelated, existing, place(at(2), 4)],
    )
    # Corrupt the unrelated partition so that reading it fails.
    for file in tmp_path.glob("*/block_date=2026-09-24/*.parquet"):
        file.write_text("not Parquet")
    files_after = merge(2, [place(at(5), 4)], [place(at(6), 3)])
    assert {file.parent.name for file in files_before - files_after} == {
        "block_date=2026-09-26"
    }
    stored = swaps.table.read_window(DateWindow(at(2).date()))
    assert to_sorted_tuples(stored, "transaction_index", "initiator") == [
        (2, BOB),
        (3, BOB),
        (4, BOB),
    ]
