"""Test balances and returns on small inputs that can be verified by hand."""

from math import exp, log, sqrt
from random import Random
from statistics import linear_regression, mean, stdev

import pytest
from pytest import approx

from chainloom.holdings import history
from chainloom.holdings.carry_forward import DailyBalances
from chainloom.performance import trailing
from chainloom.plans.models import SIGNER_OPTIONS, ModelOptions, Models
from chainloom.settings import FLOOR
from chainloom.sources.window import DateWindow
from tests.compare import records, to_sorted_tuples
from tests.made_up import (
    ALICE,
    BOB,
    COIN,
    COIN_POOL,
    at,
    make_df,
    place,
    make_swap_log,
    transaction,
    transfer,
    write_extract,
)

MAX_DECIMAL = 10**38 - 1


@pytest.fixture
def models(spark, tmp_path):
    def build_models(deltas, usd_prices=None, options=ModelOptions()):
        """Build models from Alice's (hour, signed raw amount) COIN deltas and hourly USD prices."""
        prices = usd_prices or {0: 1}
        positions = {hour: place(at(hours=hour), 1000 + hour) for hour in prices}
        logs = [
            make_swap_log(COIN_POOL, position, 1, -1, 1 / prices[hour])
            for hour, position in positions.items()
        ]
        parties_by_inflow = {True: (BOB, ALICE), False: (ALICE, BOB)}
        transfers = [
            transfer(
                place(at(hours=hour), tx),
                COIN,
                *parties_by_inflow[delta > 0],
                abs(delta)
            )
            for tx, (hour, delta) in enumerate(deltas)
        ]
        data_dir = write_extract(
            tmp_path / "raw",
            chain_logs=logs,
            chain_transactions=[
                transaction(position, ALICE) for position in positions.values()
            ],
            token_transfers=transfers,
        )
        return Models.open(spark, data_dir, options)

    return build_models


def test_daily_flows_apply_at_start_of_day_and_unpriced_hours_have_null_value(models):
    pipeline = models(
        [(-1, 999), (5, 3 * 10**6), (30, -4 * 10**6)], {0: 4, 2: 16, 24: 1}
    )
    grid = to_sorted_tuples(
        pipeline.balances, "block_timestamp", "balance", "balance_usd", "flow_usd"
    )
    assert len(grid) == 25
    assert grid[:3] == [
        (at(0), 3, 12, 12),
        (at(hours=1), 3, None, None),
        (at(hours=2), 3, 48, 0),
    ]
    assert grid[24] == (at(1), -1, -1, -4)


def test_returns_exclude_deposits_and_forward_fill_missing_prices(models):
    pipeline = models(
        [(0, 10**6), (2, 9 * 10**6), (3, 10**6)], {0: 1, 3: 4}, SIGNER_OPTIONS
    )
    assert to_sorted_tuples(
        pipeline.returns, "block_timestamp", "value_usd", "logret", "naive_logret"
    ) == [
        (at(hours=0), 1, None, None),
        (at(hours=1), 1, 0, 0),
        (at(hours=2), 10, 0, approx(log(10))),
        (at(hours=3), 44, approx(log(4)), approx(log(4.4))),
    ]


TRANSIENT_OVERFLOW_DELTAS = [
    (1, MAX_DECIMAL),
    (25, MAX_DECIMAL),
    (49, -MAX_DECIMAL),
    (73, -MAX_DECIMAL),
]


def test_balance_is_null_only_during_decimal_overflow(models):
    pipeline = models(TRANSIENT_OVERFLOW_DELTAS)
    expected = [MAX_DECIMAL, None, MAX_DECIMAL, 0]

    def collect_balances(df, order_col):
        return [
            balance
            for _, balance in to_sorted_tuples(
                df.filter(df.address == ALICE), order_col, "balance_raw"
            )
        ]

    assert collect_balances(pipeline.balances, "block_timestamp")[::24] == expected
    assert (
        collect_balances(history.balance_changes(pipeline.legs), "block_number")
        == expected
    )
    snapshots = history.build_daily_snapshots(
        history.compute_daily_changes(pipeline.legs)
    )
    assert collect_balances(snapshots, "snapshot_date") == expected[:3]


@pytest.mark.parametrize(
    "cuts", [[], [2], [1, 4, 5]], ids=["one run", "beyond 38 digits", "in a lull"]
)
def test_daily_balances_are_independent_of_run_boundaries(
    spark, models, tmp_path, cuts
):
    pipeline = models(
        [
            (-30, 5),
            (1, MAX_DECIMAL - 5),
            (25, MAX_DECIMAL),
            (49, -MAX_DECIMAL),
            (6 * 24, -1),
        ]
    )
    transfers = pipeline.extract.read("token_transfers")
    daily_balances = DailyBalances(
        spark, str(tmp_path / "daily"), pipeline.tokens, pipeline.watchlist, FLOOR
    )
    daily_balances.seed(transfers)
    split_dates = [at(day_offset).date() for day_offset in cuts]
    windows = [
        DateWindow(start, end)
        for start, end in zip([FLOOR, *split_dates], [*split_dates, None])
    ]
    for window in [*windows, *reversed(windows)]:
        daily_balances.advance(window.apply(transfers), window)
    assert [row[3:] for row in to_sorted_tuples(daily_balances.read())] == [
        (5, MAX_DECIMAL - 5, MAX_DECIMAL),
        (MAX_DECIMAL, MAX_DECIMAL, None),
        (None, -MAX_DECIMAL, MAX_DECIMAL),
        *[(MAX_DECIMAL, 0, MAX_DECIMAL)] * 3,
        (MAX_DECIMAL, -1, MAX_DECIMAL - 1),
    ]


def test_new_watchlist_address_gets_opening_balance_from_full_history(
    spark, models, tmp_path
):
    pipeline = models([(-30, 10), (1, 20), (49, 5)])
    transfers = pipeline.extract.read("token_transfers")
    split_date = at(2).date()
    addresses_by_window = {
        DateWindow(FLOOR, split_date): [(BOB,)],
        DateWindow(split_date): [(BOB,), (ALICE,)],
    }
    for window, addresses in addresses_by_window.items():
        watchlist = make_df(spark, "address STRING", addresses)
        daily_balances = DailyBalances(
            spark, str(tmp_path / "daily"), pipeline.tokens, watchlist, FLOOR
        )
        daily_balances.seed(transfers)
        daily_balances.advance(window.apply(transfers), window)
    assert to_sorted_tuples(
        daily_balances.read(), "address", "block_date", "opening_raw", "closing_raw"
    ) == [
        (BOB, FLOOR, -10, -30),
        (BOB, at(1).date(), -30, -30),
        (BOB, split_date, -30, -35),
        # The first run stopped at its last transfer date, so the second also backfills the next day.
        (ALICE, at(1).date(), 30, 30),
        (ALICE, split_date, 30, 35),
    ]


def make_hourly_returns_df(spark, trader_returns, benchmark_returns):
    schema = """address STRING, block_timestamp TIMESTAMP, value_usd DOUBLE, net_flow_usd DOUBLE,
        turnover_usd DOUBLE, n_tokens BIGINT, btc_usd DOUBLE, logret DOUBLE, btc_logret DOUBLE"""
    hourly_returns = enumerate(zip(trader_returns, benchmark_returns))
    return make_df(
        spark,
        schema,
        [(ALICE, at(hours=n), -8, 0, 1, 1, 1, x, y) for n, (x, y) in hourly_returns],
    )


def test_trailing_metrics_match_reference_formulas_over_last_24_hours(spark):
    rng = Random(2)
    trader_returns = [
        None if hour % 7 == 0 else rng.gauss(0, 0.02) for hour in range(40)
    ]
    benchmark_returns = [rng.gauss(0, 0.01) for _ in trader_returns]
    returns_df = make_hourly_returns_df(spark, trader_returns, benchmark_returns)
    latest = records(trailing.compute_trader_metrics(returns_df, pairwise_beta=True))[
        -1
    ]

    xs, ys = zip(
        *(
            (x, y)
            for x, y in zip(trader_returns[-24:], benchmark_returns[-24:])
            if x is not None
        )
    )
    beta = linear_regression(ys, xs).slope
    assert latest["n_obs"] == len(xs)
    assert latest["beta_24"] == approx(beta)
    assert latest["alpha_24"] == approx(
        exp(sum(xs)) - 1 - beta * (exp(sum(benchmark_returns[-24:])) - 1)
    )
    assert latest["sharpe_24"] == approx(sqrt(24) * mean(xs) / stdev(xs))
    assert latest["sortino_24"] == approx(
        mean(xs) * sqrt(24 / mean(min(x, 0) ** 2 for x in xs))
    )
    assert latest["turnover_ratio_24"] == 3


def test_risk_ratios_are_null_for_constant_returns(spark):
    metrics = trailing.compute_trader_metrics(
        make_hourly_returns_df(spark, [0.3] * 30, [0.1] * 30)
    )
    assert set(to_sorted_tuples(metrics, "beta_24", "sharpe_24", "sortino_24")) == {
        (None, None, None)
    }
