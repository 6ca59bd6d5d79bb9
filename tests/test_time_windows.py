"""Tests for UTC time buckets and the date windows processed by pipeline runs."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest

from chainloom.functions.times import DAY, HOUR, hour_label, minute_label, utc_date
from chainloom.plans.label_run import RunRequest
from chainloom.settings import FLOOR
from chainloom.sources.window import DateWindow
from tests.compare import to_sorted_tuples
from tests.made_up import make_df

RUN_AT = datetime(2026, 10, 1, 6, tzinfo=UTC)


def make_september_date(day):
    return date(2026, 9, day)


def test_buckets_ignore_session_time_zone(cluster_like):
    timestamps = [
        (datetime(2026, 9, 26, 23, 59, 59, 999999),),
        (datetime(2026, 9, 27),),
    ]
    columns = [
        HOUR.floor("t"),
        DAY.ceil("t"),
        utc_date("t"),
        hour_label("t"),
        minute_label("t"),
    ]
    buckets_df = (
        make_df(cluster_like, "t TIMESTAMP", timestamps).select(columns).toDF(*"abcde")
    )
    last_hour = datetime(2026, 9, 26, 23)
    next_day = datetime(2026, 9, 27)
    assert to_sorted_tuples(buckets_df) == [
        (
            last_hour,
            next_day,
            make_september_date(26),
            "2026-09-26T23",
            "2026-09-26T23:59:00",
        ),
        (
            next_day,
            next_day,
            make_september_date(27),
            "2026-09-27T00",
            "2026-09-27T00:00:00",
        ),
    ]


def test_lookback_starts_at_utc_midnight():
    assert RunRequest(run_at=RUN_AT).window(FLOOR) == DateWindow(
        make_september_date(28)
    )
    run_at_utc_plus_12 = datetime(2026, 10, 1, 6, tzinfo=timezone(timedelta(hours=12)))
    assert RunRequest(run_at=run_at_utc_plus_12).window(FLOOR) == DateWindow(
        make_september_date(27)
    )


@pytest.mark.parametrize(
    ("request_", "expected"),
    [
        (RunRequest(run_at=RUN_AT, lookback_days=30), DateWindow(FLOOR)),
        (RunRequest(run_at=RUN_AT, full_refresh=True), DateWindow(FLOOR)),
        (
            RunRequest(run_at=RUN_AT, start=make_september_date(24)),
            DateWindow(make_september_date(24)),
        ),
        (
            RunRequest(start=make_september_date(1), end=make_september_date(25)),
            DateWindow(FLOOR, make_september_date(25)),
        ),
        (
            RunRequest(start=make_september_date(1), end=make_september_date(5)),
            DateWindow(FLOOR, FLOOR),
        ),
    ],
)
def test_explicit_window_overrides_lookback_and_is_clamped_to_date_floor(
    request_, expected
):
    assert request_.window(FLOOR) == expected


def test_first_build_covers_all_days():
    assert RunRequest(run_at=RUN_AT).window(FLOOR, is_first_build=True) == DateWindow(
        FLOOR
    )


def test_split_covers_every_day_once():
    windows = DateWindow(make_september_date(1), make_september_date(9)).split(3)
    assert [(window.start.day, window.end.day) for window in windows] == [
        (1, 4),
        (4, 7),
        (7, 9),
    ]
    assert DateWindow(FLOOR, FLOOR).split(3) == []


def test_rejects_invalid_windows_and_unknown_stages():
    with pytest.raises(ValueError, match="before its start"):
        DateWindow(make_september_date(2), make_september_date(1))
    with pytest.raises(ValueError, match="no end"):
        DateWindow(FLOOR).split(1)
    with pytest.raises(ValueError, match="platinum"):
        RunRequest(stages=["platinum"])
