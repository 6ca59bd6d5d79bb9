"""CLI tests on a synthetic extract that passes all data quality checks."""

import shutil

import pytest

from chainloom.cli import build_parser, main
from tests.made_up import (
    ALICE,
    BOB,
    BTC_POOL,
    WBTC,
    at,
    place,
    make_swap_log,
    transaction,
    transfer,
    write_extract,
)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    locations = [place(at(hours=hour), hour) for hour in range(0, 50, 7)]
    return write_extract(
        tmp_path_factory.mktemp("clean"),
        chain_blocks=locations,
        chain_logs=[
            make_swap_log(BTC_POOL, location, 1, -1, 600) for location in locations
        ],
        chain_transactions=[transaction(location, ALICE) for location in locations],
        token_transfers=[
            transfer(location, WBTC, BOB, ALICE, 10**8) for location in locations
        ],
    )


def run(*args):
    return main([str(arg) for arg in args])


def test_clean_run_publishes_output_and_passes_checks(spark, source, tmp_path, capsys):
    store_dir = tmp_path / "store"
    serving_dir = tmp_path / "serving"
    assert (
        run("run", "--source", source, "--store", store_dir, "--serving", serving_dir)
        == 0
    )
    assert spark.read.parquet(str(serving_dir / "table")).count() == 49
    assert run("check", "--store", store_dir) == 0
    assert capsys.readouterr().out.count("pass ") == 47
    assert (
        spark.read.parquet(str(serving_dir / "smart_trader_verdict" / "table")).count()
        == 49
    )

    query_args = (
        "--source",
        "/nowhere",
        "--store",
        store_dir,
        "--output",
        tmp_path / "out",
    )
    assert run("query", "portfolio_returns", *query_args, "--start", "2026-09-24") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 25
    assert (
        run(
            "leaderboard",
            "--store",
            store_dir,
            "--start",
            "2026-09-01",
            "--end",
            "2026-10-01",
        )
        == 0
    )


def test_run_exits_nonzero_when_checks_fail(unruly_dir, tmp_path):
    assert (
        run("run", "--source", unruly_dir, "--store", tmp_path, "--stages", "bronze")
        == 1
    )


@pytest.mark.parametrize(
    ("when", "status"), [("2026-09-26T12:00", 0), ("2026-09-28", 1)]
)
def test_freshness_check_fails_only_for_stale_sources(source, when, status):
    assert run("freshness", "--source", source, "--at", when) == status


def test_backfill_stops_after_max_batches(source, tmp_path):
    backfill_args = (
        "--start",
        "2026-09-01",
        "--end",
        "2026-09-26",
        "--days-per-batch",
        2,
        "--max-batches",
        1,
    )
    assert run("backfill", "--source", source, "--store", tmp_path, *backfill_args) == 0
    assert len(list(tmp_path.glob("token_prices_1h/block_date=*"))) == 2


def test_intraday_bounds_expand_to_whole_days():
    bounds = "--start 2026-09-24T05:00 --end 2026-09-24T06:00".split()
    args = build_parser().parse_args(["run", "--source", "a", "--store", "b", *bounds])
    assert (args.start, args.end) == (at(1).date(), at(2).date())


def test_lists_queries_and_writes_query_output(spark, source, tmp_path, capsys):
    assert run("list") == 0 and "router_labels " in capsys.readouterr().out
    assert run("query", "trades", "--source", source, "--output", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8


def test_stream_processes_available_data_and_terminates(spark, source, tmp_path):
    feed_dir = tmp_path / "feed"
    store_dir = tmp_path / "store"
    (feed_dir / "token_transfers").mkdir(parents=True)
    shutil.copy(f"{source}/token_transfers.parquet", feed_dir / "token_transfers")
    assert (
        run(
            "stream",
            "balances",
            "--source",
            source,
            "--feed",
            feed_dir,
            "--store",
            store_dir,
        )
        == 0
    )
    assert spark.read.parquet(str(store_dir / "totals" / "layers")).count() == 2
