"""Test the label store on synthetic hourly metrics where the smart label depends only on the Sharpe ratio."""

from datetime import UTC

import pytest

from chainloom.labels.store import (
    INTERVALS,
    QUANTILES,
    VERDICTS,
    LabelStore,
    diff_intervals,
)
from chainloom.plans.warehouse import Warehouse
from chainloom.sources.scratch import materialize
from chainloom.sources.window import DateWindow
from tests.compare import assert_same_rows, list_parquet_files, to_sorted_tuples
from tests.made_up import at, make_df

METRICS_SCHEMA = """address STRING, block_timestamp TIMESTAMP, n_obs BIGINT, value_usd DOUBLE,
    turnover_ratio_24 DOUBLE, alpha_24 DOUBLE, beta_24 DOUBLE, sharpe_24 DOUBLE"""
RUN_AT = at(9).replace(tzinfo=UTC)


@pytest.fixture
def labels(spark, tmp_path):
    return LabelStore(Warehouse(spark, str(tmp_path / "store")))


@pytest.fixture
def serving(tmp_path):
    return str(tmp_path / "serving")


@pytest.fixture
def run(spark, labels, serving, tmp_path):
    def rebuild_labels(first_day, hours, **smart_hours_by_address):
        rows = [("idle", at(hours=hour), 24, 5, 0, 1, 0, 0) for hour in hours]
        for rank, (address, smart_hours) in enumerate(
            smart_hours_by_address.items(), start=1
        ):
            rows += [
                (address, at(hours=hour), 24, 5, rank, 1, 0, int(hour in smart_hours))
                for hour in hours
            ]
        window = DateWindow(at(first_day).date())
        warehouse = Warehouse(spark, str(tmp_path / "store"))
        warehouse.write("smart_traders", make_df(spark, METRICS_SCHEMA, rows), window)
        return labels.maintain(window.start, RUN_AT, serving)

    return rebuild_labels


def smart(intervals, *columns):
    return to_sorted_tuples(
        intervals.filter("label = 'smart'"), "address", "timestamp_from", *columns
    )


def test_intervals_are_extended_closed_deleted_and_reopened_across_window_boundary(
    labels, run, serving
):
    run(0, range(60), a=range(10, 60), b=[*range(30, 50), 55])
    intervals_before = materialize(labels.read(INTERVALS))
    first_day_files = list_parquet_files(
        f"{labels.table(VERDICTS).path}/block_date=2026-09-23"
    )
    run(2, range(48, 80), a=range(48, 80), b=[70])
    changes = diff_intervals(intervals_before, labels.read(INTERVALS))
    assert smart(changes, "timestamp_to", "n_hours", "change") == [
        ("a", at(hours=10), None, 70, "updated"),
        ("b", at(hours=30), at(2), 18, "updated"),
        ("b", at(hours=55), None, None, "deleted"),
        ("b", at(hours=70), at(hours=71), 1, "inserted"),
    ]
    assert first_day_files and first_day_files < list_parquet_files(
        labels.table(VERDICTS).path
    )

    run(2, [])
    served = labels.served(INTERVALS, serving).read()
    assert smart(served, "timestamp_to") == [
        ("a", at(hours=10), None),
        ("b", at(hours=30), None),
    ]


def test_failed_check_blocks_export_until_later_run_passes(labels, run, serving):
    run(0, range(96), a=range(96))
    quantiles = labels.table(QUANTILES)
    first_day = DateWindow(at(0).date(), at(1).date())
    valid_df = materialize(quantiles.read_window(first_day))
    quantiles.append(valid_df.limit(1))

    results = run(1, range(24, 96), a=[])
    assert [(row.table_name, row.check_name) for row in results if not row.passed] == [
        (QUANTILES, "unique")
    ]
    assert smart(labels.served(INTERVALS, serving).read(), "n_hours") == [
        ("a", at(0), 96)
    ]

    quantiles.replace_window(valid_df, first_day)
    run(3, range(72, 96), a=[])
    for name in (VERDICTS, INTERVALS):
        stored = labels.read(name)
        assert_same_rows(
            labels.served(name, serving).read().select(stored.columns), stored
        )
