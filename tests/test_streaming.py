"""Check that streaming results match batch results despite out-of-order rows, duplicates and crashes."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chainloom.plans.models import Models
from chainloom.sources.extract import Extract
from chainloom.sources.layers import MergeOnReadTable
from chainloom.sqlspec import build_statement
from chainloom.streaming.job import read_source_stream
from chainloom.streaming.landing import RawLogStream
from chainloom.streaming.swaps import MinuteBarStream
from chainloom.streaming.totals import BalanceStream, BookFeatureStream
from tests.compare import (
    assert_same_rows,
    list_parquet_files,
    records,
    run_sql,
    to_sorted_tuples,
)
from tests.made_up import (
    ALICE,
    BOB,
    COIN,
    ETH_POOL,
    at,
    make_df,
    place,
    make_swap_log,
    transaction,
    transfer,
)


@pytest.fixture
def models(spark, unruly_dir):
    return Models.open(spark, unruly_dir)


@pytest.fixture
def feed(spark, unruly_dir, tmp_path):
    def make_out_of_order_stream(table_name):
        """Stream the table as two overlapping, randomly ordered batches so many rows arrive days late."""
        arrow_table = pq.read_table(f"{unruly_dir}/{table_name}.parquet")
        indices = Random(table_name).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        one_third = len(indices) // 3
        (tmp_path / table_name).mkdir()
        for batch_id, batch_indices in enumerate(
            [indices[:-one_third], indices[one_third:]]
        ):
            pq.write_table(
                arrow_table.take(batch_indices),
                tmp_path / table_name / f"{batch_id}.parquet",
            )
        return read_source_stream(
            spark, table_name, str(tmp_path / table_name), files_per_batch=1
        )

    return make_out_of_order_stream


def run_with_crash_and_restart(job, stream_df):
    """Crash the job after the second batch is written but before it is committed, then restart it."""
    original_apply, batch_ids = job.apply, []

    def apply_and_crash_once(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise OSError("made-up crash")

    job.apply = apply_and_crash_once
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(stream_df)
    job.catch_up(stream_df)
    assert batch_ids == [0, 1, 1]
    return job.read()


def test_sliding_windows_count_each_event_exactly_once(
    spark, feed, tmp_path, unruly_dir, monkeypatch
):
    monkeypatch.setattr("chainloom.streaming.job.BATCHES_PER_COMPACTION", 2)
    result_df = run_with_crash_and_restart(
        BookFeatureStream(spark, str(tmp_path / "job")), feed("book_events")
    )
    assert_same_rows(
        result_df, run_sql(unruly_dir, build_statement("book_window_features"))
    )
    partition_dirs = sorted((tmp_path / "job" / "events").glob("block_date=*"))
    assert [len(list_parquet_files(path)) for path in partition_dirs[-3:]] == [2, 1, 1]


def test_archive_backfill_covers_outage_without_duplicates(
    spark, models, feed, tmp_path, unruly_dir
):
    job = RawLogStream(spark, str(tmp_path / "job"))
    run_with_crash_and_restart(job, feed("chain_logs").filter("day(loaded_at) <> 25"))
    for _ in range(2):
        job.backfill(
            models.extract.read("chain_logs").filter("day(loaded_at) IN (24, 25, 26)")
        )

    expected = run_sql(unruly_dir, build_statement("unique_logs"))
    ingested_df = (
        Extract(spark, job.folder).read("chain_logs").select(expected.column_names)
    )
    assert_same_rows(ingested_df, expected)
    n_missed = sum(
        loaded_at.day == 25 for loaded_at in expected["loaded_at"].to_pylist()
    )
    assert (
        sum(day["n_from_archive"] for day in records(job.daily_summary()))
        == n_missed
        > 0
    )


def test_small_batch_writes_totals_only_for_affected_keys(spark, models, tmp_path):
    job = BalanceStream(spark, str(tmp_path), models.tokens)
    job.apply(models.extract.read("token_transfers"), 0)
    files_before = list_parquet_files(tmp_path)
    job.apply(
        make_df(
            spark, "token_transfers", [transfer(place(at(1), 1), COIN, BOB, ALICE, 7)]
        ),
        1,
    )
    assert files_before < list_parquet_files(tmp_path)
    (new_file,) = list_parquet_files(tmp_path / "totals") - files_before
    assert pq.read_metadata(new_file).num_rows == 2


def test_layers_are_compacted_and_replays_are_idempotent(spark, tmp_path, monkeypatch):
    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    monkeypatch.setattr("chainloom.sources.layers.LAYERS_PER_MERGE", 2)
    table = MergeOnReadTable(spark, str(tmp_path), sum_by_key, ["key"])
    for revision in [0, 1, 1, 2, 3, 4, 2, 5, 6, 7, 8]:
        rows = [("a", 2**revision)] * (revision != 2)
        table.add(make_df(spark, "key STRING, n BIGINT", rows), revision)
    assert to_sorted_tuples(table.read()) == [("a", 511 - 4)]
    assert table.layers().count() == 2 and len(list_parquet_files(tmp_path)) <= 5


@pytest.mark.parametrize("pushed_keys", [0, 10])
def test_minute_bars_resolve_signer_from_transaction_on_different_day(
    spark, models, tmp_path, monkeypatch, pushed_keys
):
    monkeypatch.setattr("chainloom.dex.signer_search.MAX_PUSHED_KEYS", pushed_keys)
    logs = [make_swap_log(ETH_POOL, place(at(3), tx), 1, -1, 1) for tx in (1, 2)]
    transaction_rows = [
        transaction(place(at(day), tx), BOB) for day, tx in ((3, 1), (0, 2))
    ]
    transactions_df = make_df(spark, "chain_transactions", transaction_rows)
    job = MinuteBarStream(spark, str(tmp_path), transactions_df, models.pools)
    job.apply(make_df(spark, "chain_logs", logs), 0)
    assert to_sorted_tuples(job.read(), "n_swaps", "n_traders") == [(2, 1)]
