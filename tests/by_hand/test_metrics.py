"""Tests for operators downstream of hourly returns and metrics, using hand-built inputs."""

from math import exp, log, sqrt
from statistics import stdev

from pyspark.sql.functions import expr, lit
from pytest import approx

from chainloom.labels import backtest, verdict
from chainloom.operators.grid import table_max, table_min
from chainloom.performance import index, profiles, trailing
from chainloom.performance.queries import market_weighted_alpha
from tests.compare import records, to_sorted_tuples
from tests.made_up import (
    ALICE,
    BOB,
    COIN,
    COIN_POOL,
    ETH_POOL,
    WETH,
    at,
    make_df,
    place,
    make_swap_log,
    transfer,
    write_extract,
)

# Metrics for an address that narrowly meets every smart-trader criterion.
DEFAULT_METRICS = {
    "n_obs": 12,
    "value_usd": 10,
    "turnover_ratio_24": 1,
    "alpha_24": 0.00011,
    "beta_24": 0.8,
    "sharpe_24": 0.5,
    **dict.fromkeys("geometric_return_24 logret btc_logret btc_usd".split()),
    **dict.fromkeys("net_flow_usd turnover_usd n_tokens".split(), 0),
}


def make_hourly_metrics_df(spark, rows):
    """Build a DataFrame from (address, hour, overrides) tuples applied to ``DEFAULT_METRICS``."""
    schema = (
        "address STRING, block_timestamp TIMESTAMP, "
        + " DOUBLE, ".join(DEFAULT_METRICS)
        + " DOUBLE"
    )
    full_rows = [
        DEFAULT_METRICS
        | {"address": address, "block_timestamp": at(0, hour)}
        | overrides
        for address, hour, overrides in rows
    ]
    return make_df(spark, schema, full_rows)


def test_default_beta_sums_each_series_over_its_non_null_hours(cluster_like):
    series = [(0.1, 0.2), (None, 0.1), (0.3, None), (-0.2, -0.4)]
    returns_df = make_hourly_metrics_df(
        cluster_like,
        [
            ("a", hour, {"logret": x, "btc_logret": y})
            for hour, (x, y) in enumerate(series)
        ],
    ).drop("n_obs", "alpha_24", "beta_24", "geometric_return_24")
    last_row = records(trailing.compute_trader_metrics(returns_df))[-1]
    beta = (3 * 0.10 - 0.2 * -0.1) / (3 * 0.21 - 0.1**2)
    assert (last_row["n_obs"], last_row["beta_24"]) == (3, approx(beta))
    assert last_row["alpha_24"] == approx(exp(0.2) - 1 - beta * (exp(-0.1) - 1))

    risk_metrics = trailing.compute_volatility_and_var(returns_df)
    risk_metrics = to_sorted_tuples(
        risk_metrics, "block_timestamp", "sigma_24", "var_95_usd"
    )
    assert risk_metrics[1][1:] == (None, None)
    assert risk_metrics[3][1:] == approx(
        (stdev([0.1, 0.3, -0.2]) * sqrt(24), 10 * (1 - exp(-0.17)))
    )


def test_ties_share_a_rank_and_labels_report_first_failed_criterion(cluster_like):
    cases = {
        "activity": {"turnover_ratio_24": None, "sharpe_24": 0},
        "alpha": {"alpha_24": 0.0001},
        "beta": {"beta_24": -0.81},
        "history": {"n_obs": 11, "turnover_ratio_24": 0.0000004},
        "idle": {"turnover_ratio_24": 0},
        "none": {"value_usd": 10.004},
        "sharpe": {"sharpe_24": None, "value_usd": 11, "turnover_ratio_24": 2},
        "size": {"value_usd": 1},
    }
    labelled_df = verdict.with_labels(
        make_hourly_metrics_df(
            cluster_like, [(address, 0, cases[address]) for address in cases]
        )
    )
    assert to_sorted_tuples(
        labelled_df, "address", "failed_test", "activity_rank", "is_whale", "is_active"
    ) == [
        ("activity", "activity", 0, False, False),
        ("alpha", "alpha", 0.5, False, False),
        ("beta", "beta", 0.5, False, False),
        ("history", "history", 0, False, False),
        ("idle", "activity", 0, False, False),
        ("none", None, 0.5, False, False),
        ("sharpe", "sharpe", 1, True, True),
        ("size", "size", None, None, None),
    ]


def test_backtest_compares_next_day_returns_of_labelled_and_unlabelled_addresses(
    cluster_like,
):
    returns = {"a": 0.3, "b": 0.5, "c": 0, "d": 0, "e": 0.3, "f": None}
    rows = [
        (address, hour, {"geometric_return_24": returns[address]})
        for address in returns
        for hour in (0, 24)
    ]
    is_smart = expr(
        "address = 'a' OR address = 'b' AND block_timestamp < '2026-09-24 00:00:00Z'"
    )
    flags = {"is_smart": is_smart, "is_whale": lit(False), "is_active": lit(False)}
    _, smart_row, whale_row = to_sorted_tuples(
        backtest.backtest(make_hourly_metrics_df(cluster_like, rows).withColumns(flags))
    )
    assert smart_row[2:] == approx(
        (2, 3, 0.4, 0.1, 0.4, 0, 0.3 / sqrt(0.02 / 2 + 0.03 / 3), 1)
    )
    assert whale_row[2:] == (0, 5, None, approx(0.22), None, 0.3, None, 0)


def test_indexes_rebalance_to_top_ranked_addresses_each_midnight(cluster_like):
    metrics_df = make_hourly_metrics_df(
        cluster_like,
        [
            ("a", 0, {"sharpe_24": 1, "beta_24": 0.2}),
            ("b", 0, {"sharpe_24": 1.0000001, "beta_24": 1}),
            ("c", 0, {"sharpe_24": 2, "beta_24": None}),
            ("d", 0, {"sharpe_24": 9, "n_obs": 11}),
            ("a", 1, {"logret": log(1.2), "btc_logret": log(2)}),
            ("b", 1, {"logret": log(0.6), "btc_logret": log(2)}),
            ("c", 1, {"btc_logret": log(2)}),
        ],
    )
    members_df = index.index_members(metrics_df, size=2)
    assert to_sorted_tuples(members_df, "rank", "address") == [(1, "c"), (2, "a")]
    time_range = table_min(metrics_df, "block_timestamp"), table_max(
        metrics_df, "block_timestamp"
    )
    levels_df = index.compute_index_levels(metrics_df, members_df, *time_range)
    assert to_sorted_tuples(levels_df) == [
        (at(0, 1), at(0), 2, approx(0.1), approx(110))
    ]

    holdings = [
        ("a", "x", 1),
        ("a", "y", 3),
        ("c", "x", 7),
        ("c", "z", -5),
        ("b", "z", 9),
    ]
    balances_df = make_df(
        cluster_like,
        "block_timestamp TIMESTAMP, address STRING, token_address STRING, balance_usd DOUBLE",
        [(at(day), *holding) for holding in holdings for day in (0, 1)],
    )
    weights_df = index.compute_rebalance_weights(
        balances_df, members_df, table_max(balances_df, "block_timestamp")
    )
    assert to_sorted_tuples(
        weights_df, "rebalanced_at", "token_address", "weight_change"
    ) == [
        (at(day), token, sign * weight)
        for day, sign in enumerate([1, -1])
        for token, weight in (("x", 0.625), ("y", 0.375))
    ]

    profile_rows = [
        ("empty", 5, 7.0, 9.0, 1.0),
        ("one", 1, 0.0, 1.0, 0.0),
        ("short", 5, 0.2, 1.0, 2.0),
    ]
    profiles_df = make_df(cluster_like, profiles.PROFILE_SCHEMA, profile_rows)
    levels_df = profiles.compute_profile_levels(
        metrics_df, profiles.profile_members(metrics_df, profiles_df), profiles_df
    )
    assert to_sorted_tuples(
        levels_df, "profile", "n_members", "benchmark_weight", "index_level"
    ) == [
        ("empty", 0, 0, 100),
        ("one", 1, 0, approx(120)),
        ("short", 2, approx(-1.2), approx(100 * (1 - 0.1 - 1.2))),
    ]


def test_market_portfolio_has_unit_beta_and_zero_alpha(cluster_like, tmp_path):
    logs = [
        make_swap_log(pool, place(at(0, hour), hour, log_index), 1, -1, price**hour)
        for log_index, (pool, price) in enumerate([(ETH_POOL, 4), (COIN_POOL, 1)])
        for hour in range(3)
    ]
    transfers = [
        transfer(place(at(day), 9, log_index), token, BOB, ALICE, amount * 10**6)
        for log_index, (day, token, amount) in enumerate(
            [(0, WETH, 100), (0, COIN, 300), (1, COIN, 1)]
        )
    ]
    data_dir = write_extract(tmp_path, chain_logs=logs, token_transfers=transfers)
    ((address, *metrics),) = to_sorted_tuples(
        market_weighted_alpha(cluster_like, data_dir)
    )
    assert (address, metrics) == (
        ALICE,
        approx([2, 1900 / 400 - 1, 1900 / 400 - 1, 1, 0]),
    )
