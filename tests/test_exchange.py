"""Test the pipeline from raw logs to prices on small inputs that can be verified by hand."""

import json

import pytest
from pytest import approx

from chainloom.dex import events
from chainloom.dex.registry import PoolRegistry
from chainloom.plans.models import Models
from chainloom.sources.extract import Extract
from chainloom.sources.window import DateWindow
from chainloom.sqlspec import build_statement
from tests.compare import assert_same_rows, records, run_sql, to_sorted_tuples
from tests.made_up import (
    ALICE,
    BOB,
    BTC_POOL,
    COIN_POOL,
    HALF_LISTED_POOL,
    PEG_POOL,
    ROUTER,
    at,
    make_df,
    place,
    uppercase_hex,
    make_swap_log,
    transaction,
    word,
    write_extract,
)

NOON = at(hours=12)


@pytest.fixture
def models(spark, tmp_path):
    def build_models(logs, transactions=()):
        data_dir = write_extract(
            tmp_path, chain_logs=logs, chain_transactions=transactions
        )
        return Models.open(spark, data_dir)

    return build_models


def test_swaps_exclude_duplicate_removed_unlisted_and_pre_floor_logs(models):
    valid_log = make_swap_log(uppercase_hex(BTC_POOL), place(at(0), 1, 7), 1, -1, 1)
    logs = [
        valid_log,
        valid_log,
        make_swap_log(BTC_POOL, place(at(seconds=-1), 2), 1, -1, 1),
        make_swap_log(BTC_POOL, place(NOON, 3), 1, -1, 1, removed=True),
        make_swap_log(BTC_POOL, place(NOON, 4), 1, -1, 1, topics=[]),
        make_swap_log(BOB, place(NOON, 5), 1, -1, 1),
        make_swap_log(None, place(NOON, 6), 1, -1, 1),
    ]
    assert to_sorted_tuples(models(logs).swaps, "swap_id", "pool_address") == [
        (f"0x{word(1)}-7", BTC_POOL)
    ]


def test_trader_is_transaction_signer_and_is_routed_is_nullable(models):
    logs = [make_swap_log(BTC_POOL, place(NOON, tx, tx), 1, -1, 1) for tx in range(4)]
    logs[3]["topics"] = logs[3]["topics"][:1]
    signers = {0: uppercase_hex(BOB), 1: ROUTER, 3: BOB}
    pipeline = models(
        logs, [transaction(place(NOON, tx), signer) for tx, signer in signers.items()]
    )
    assert to_sorted_tuples(pipeline.trades, "log_index", "trader", "is_routed") == [
        (0, BOB, True),
        (1, ROUTER, False),
        (2, ROUTER, False),
        (3, BOB, None),
    ]


def test_truncated_payload_nulls_only_incomplete_fields(models):
    full_log = make_swap_log(BTC_POOL, place(NOON, 1), -5, 10**30, 4, tick=-195432)
    truncated_log = {**full_log, "log_index": 1, "data": full_log["data"][:150]}
    columns = "log_index", "amount0", "amount1", "price_raw", "tick", "tick_raw"
    assert to_sorted_tuples(models([full_log, truncated_log]).swaps, *columns) == [
        (0, -5, 10**30, 4.0, -195432, 2**120 - 195432),
        (1, -5, 10**30, None, None, None),
    ]


def test_trades_derive_direction_from_sign_and_notional_from_stablecoin_leg(models):
    logs = [
        make_swap_log(BTC_POOL, place(NOON, 1, 0), 2 * 10**8, -120_000 * 10**6, 600),
        make_swap_log(BTC_POOL, place(NOON, 1, 1), -(10**8), 61_000 * 10**6, 610),
        make_swap_log(BTC_POOL, place(NOON, 1, 2), 0, 0, 610),
        make_swap_log(HALF_LISTED_POOL, place(NOON, 1, 3), 5 * 10**6, -1, 1),
    ]
    columns = "token_in_symbol amount_in amount_out_per_amount_in token1_per_token0 notional_usd"
    assert to_sorted_tuples(models(logs).trades, "log_index", *columns.split()) == [
        (0, "WBTC", 2, 60_000, approx(60_000), 120_000),
        (1, "USDT", 61_000, 1 / 61_000, approx(61_000), 61_000),
        (2, "USDT", 0, None, approx(61_000), 0),
        (3, "USDT", 5, None, None, 5),
    ]


def test_bars_order_by_log_index_within_block_and_invert_price_when_token0_is_usdt(
    models,
):
    prices_by_log_index = {5: 4, 9: 16, 2: 1, 7: 64}
    logs = [
        make_swap_log(
            COIN_POOL, place(NOON, 100 - index, index), 10**6, -2 * 10**6, price
        )
        for index, price in prices_by_log_index.items()
    ]
    pipeline = models(logs)
    (minute_bar,), (hourly_bar,) = records(pipeline.minute_bars), records(
        pipeline.hourly_bars
    )
    assert minute_bar["bar_id"] == f"{COIN_POOL}-2026-09-23T12:00:00"
    assert [minute_bar[name] for name in ("open", "high", "low", "close")] == [
        1,
        64,
        1,
        16,
    ]
    assert (
        minute_bar["volume_token0"],
        minute_bar["volume_token1"],
        minute_bar["n_traders"],
    ) == (4, 8, 1)
    assert (hourly_bar["token0_price_usd"], hourly_bar["token1_price_usd"]) == (
        None,
        1 / 16,
    )


def test_stablecoin_price_averages_pool_prices_and_usd_peg_in_each_hour_with_a_bar(
    models,
):
    logs = [
        make_swap_log(PEG_POOL, place(NOON, 1), 1, -1, 4),
        make_swap_log(COIN_POOL, place(at(hours=15), 2), 1, -1, 16),
    ]
    columns = "block_timestamp", "symbol", "price_usd", "n_pools_pricing"
    assert to_sorted_tuples(models(logs * 2).token_prices, *columns) == [
        (NOON, "PEG", (0.25 + 1) / 2, 2),
        (NOON, "USDT", 1, 1),
        (at(hours=15), "COIN", 1 / 16, 1),
        (at(hours=15), "PEG", 1, 1),
        (at(hours=15), "USDT", 1, 1),
    ]


def test_new_event_type_is_decoded_from_layout_alone(spark, tmp_path):
    layout_spec = {
        "topic0": "0xfee",
        "topics": {"from": "address"},
        "data": {"order": "int"},
    }
    layouts = list(events.parse_layouts(json.dumps({"FeePaid": layout_spec})).values())
    raw_log = {
        **place(NOON, 1),
        "topics": ["0xfee", "0x" + word(ALICE)],
        "data": "0x" + word(-3),
    }
    tables = events.write_event_tables(
        make_df(spark, "chain_logs", [raw_log]), layouts, str(tmp_path)
    )
    assert (tmp_path / "fee_paid" / "block_date=2026-09-23").is_dir()
    fields = events.unpivot_event_fields(tables, layouts)
    assert to_sorted_tuples(fields, "field_name", "address_value", "number_value") == [
        ("from", ALICE, None),
        ("order", None, -3),
    ]


@pytest.mark.parametrize(
    "data", [{"x": "float"}, {"not a name": "int"}, {"log_index": "int"}]
)
def test_rejects_invalid_event_layout(data):
    with pytest.raises(ValueError, match="Broken"):
        events.EventLayout("Broken", "0x", {}, data)


def test_pool_discovery_is_independent_of_window_order(spark, unruly_dir, tmp_path):
    read = Extract(spark, unruly_dir).read
    registry = PoolRegistry(spark, str(tmp_path))
    earlier = DateWindow(at(-2).date(), at(2).date())
    later = DateWindow(at(2).date())
    for window in (later, earlier, later):
        registry.update(read("chain_logs"), window)
    expected = run_sql(unruly_dir, build_statement("pools_discovered"))
    assert_same_rows(registry.pools(read("pool_whitelist")), expected)
