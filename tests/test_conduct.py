"""Tests for wash trade and sandwich attack detection, which avoid pairwise trade comparisons."""

from random import Random

from chainloom.labels import conduct
from tests.compare import to_sorted_tuples
from tests.made_up import at, make_df

SCHEMA = """
    log_index BIGINT, block_timestamp TIMESTAMP, trader STRING, token_in_address STRING,
    token_out_address STRING, amount_in DOUBLE, amount_out DOUBLE, notional_usd DOUBLE,
    transaction_hash STRING, block_number BIGINT, pool_address STRING, token0_address STRING
"""


def make_trade(
    log_index,
    trader,
    direction,
    second=0,
    amount_in=1.0,
    amount_out=1.0,
    usd=None,
    tx=None,
):
    """Build a trade row in the test pool; ``direction`` is the input token then the output token."""
    location = tx or str(log_index), 1, "pool", "a"
    return (
        log_index,
        at(seconds=second),
        trader,
        *direction,
        amount_in,
        amount_out,
        usd,
        *location,
    )


def get_reversed_log_indices(spark, trades):
    flagged_df = conduct.flag_reversed_trades(make_df(spark, SCHEMA, trades), 600, 0.01)
    return [
        log_index
        for log_index, is_reversed in to_sorted_tuples(
            flagged_df, "log_index", "is_reversed"
        )
        if is_reversed
    ]


def test_reversed_trades_match_brute_force(spark):
    rng = Random(4)
    seconds = sorted(rng.randrange(0, 9000, 20) for _ in range(700))
    trades = [
        make_trade(
            log_index,
            "bot",
            rng.choice(["ab", "ba"]),
            second,
            *(2 ** rng.random() for _ in "io"),
        )
        for log_index, second in enumerate(seconds)
    ]
    expected = [
        log_index
        for log_index, timestamp, _, _, token_out, _, amount_out, *_ in trades
        if any(
            token_in == token_out
            and (later_timestamp - timestamp).total_seconds() <= 600
            and abs(amount_in - amount_out) <= 0.01 * amount_out
            for _, later_timestamp, _, token_in, _, amount_in, *_ in trades[
                log_index + 1 :
            ]
        )
    ]
    assert 100 < len(expected) < 600
    assert get_reversed_log_indices(spark, trades) == expected


def test_reversal_time_window_and_amount_tolerance_are_inclusive(spark):
    reversals = {
        "in time": (600, 100),
        "late": (601, 100),
        "low": (1, 99),
        "high": (1, 101.0001),
    }
    trades = [
        make_trade(i, trader, "ab", amount_out=100.0)
        for i, trader in enumerate(reversals)
    ]
    trades += [
        make_trade(9 + i, trader, "ba", *reversal, 7.0)
        for i, (trader, reversal) in enumerate(reversals.items())
    ]
    assert get_reversed_log_indices(spark, trades) == [0, 2]


def test_sandwich_requires_victim_between_separate_transactions(spark):
    block_trades = [
        make_trade(0, "giant", "ab", usd=1e25),
        make_trade(1, "bot", "ab", usd=1000.0),
        make_trade(2, "victim", "ab", usd=10.25),
        make_trade(3, "opposite", "ba", usd=500.0),
        make_trade(4, "unpriced", "ab"),
        make_trade(5, "bot", "ba", usd=1001.0),
        make_trade(6, "atomic", "ab", tx="same"),
        make_trade(7, "bystander", "ab", usd=3.0),
        make_trade(8, "atomic", "ba", tx="same"),
        make_trade(9, "alone", "ab"),
        make_trade(10, "alone", "ba"),
    ]
    bots_df = conduct.detect_sandwich_bots(make_df(spark, SCHEMA, block_trades))
    assert to_sorted_tuples(bots_df) == [("bot", 1, 2, 10.25, at(0), at(0))]
