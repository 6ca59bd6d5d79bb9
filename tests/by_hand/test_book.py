"""One hour of one market, on the day before the floor."""

from decimal import Decimal

from tests.made_up import (
    ALICE,
    BOB,
    BTC_POOL,
    address,
    at,
    place,
    uppercase_hex,
    make_swap_log,
)

FUND = address(0xF00000)


def make_book_event(
    event_id,
    seconds,
    account,
    kind,
    order_id=None,
    side=None,
    price=None,
    size=None,
    usd=None,
):
    return (
        event_id,
        at(-1, seconds=seconds),
        account,
        kind,
        "BTC",
        order_id,
        side,
        price,
        size,
        usd,
    )


TABLES = {
    "book_events": [
        make_book_event(1, 0, ALICE, "deposit", usd=100),
        make_book_event(2, 0, ALICE, "place", 1, "buy", 100, 5),
        make_book_event(3, 1, BOB, "place", 2, "buy", 100, 3),
        *[make_book_event(4, 2, uppercase_hex(ALICE), "fill", 1, "buy", 100, 2)] * 2,
        # Spoofing case: 10x Alice's opposite-side fill, cancelled after exactly five seconds.
        make_book_event(5, 4, ALICE, "place", 3, "sell", 110, 10),
        make_book_event(6, 9, ALICE, "fill", 1, "buy", 100, 1),
        make_book_event(7, 9, ALICE, "cancel", 3),
        # Edge cases: cancellation before placement, duplicate order id, null price.
        make_book_event(8, 10, BOB, "place", 4, "sell", 120, 1),
        make_book_event(9, 9, BOB, "cancel", 4),
        make_book_event(10, 11, BOB, "place", 1, "sell", 130, 9),
        make_book_event(11, 12, BOB, "place", 5, "buy", None, 1),
        make_book_event(12, 15, ALICE, "place", 6, "buy", 100, 1),
        make_book_event(13, 20, FUND, "deposit", usd=200_000),
        make_book_event(14, 900, FUND, "fill", None, "buy", 100, 1),
        make_book_event(
            15, 3600, BOB, "liquidation", None, "sell", Decimal("67.89"), 1
        ),
    ],
    "book_quotes": [
        # Five minutes after the first fill, these quotes are just within the staleness limit.
        (1, at(-1, seconds=2), "BTC", 1, 2),
        (2, at(-1, seconds=2), "BTC", 100, 102),
        (3, at(-1, seconds=5), "BTC", 90, 90),
        (4, at(-1, seconds=309), "BTC", 104, 106),
    ],
    "chain_logs": [
        make_swap_log(BTC_POOL, place(at(-1, hour), hour), 1, -1, raw_price)
        for hour, raw_price in enumerate([1, 4])
    ],
}

EXPECTED = {
    "book_open_orders": [
        "order_id address remaining queue_position size_ahead",
        (1, ALICE, 2, 1, 0),
        (2, BOB, 3, 2, 2),
        (6, ALICE, 1, 3, 5),
    ],
    "book_cancel_ratio": [
        "address n_orders n_cancelled n_filled cancel_ratio median_life_ms",
        (BOB, 2, 1, 0, 1 / 2, 0),
        (ALICE, 3, 1, 1, 1 / 3, 5000),
    ],
    "book_market_makers": [
        "address quoted_seconds two_sided_seconds max_resting is_market_maker",
        (BOB, 3599, 0, 1, False),
        (ALICE, 3600, 5, 2, False),
    ],
    "book_quote_hysteresis": [
        "address n_orders n_held n_tranches mean_drift_bps",
        (BOB, 1, 0, 0, None),
        (ALICE, 3, 1, 1, 3211 / 2),
    ],
    "book_spoof_flags": [
        "order_id address n_opposite_fills opposite_size",
        (3, ALICE, 1, 1),
    ],
    "book_at_risk": [
        "address equity_usd net_usd leverage at_risk",
        (BOB, 0.0, -67.89, None, True),
        (ALICE, 3.67, 203.67, 203.67 / 3.67, True),
        (FUND, 199_967.89, 67.89, 67.89 / 199_967.89, False),
    ],
    "book_account_styles": [
        "address is_fund is_hedged is_short",
        (BOB, False, False, True),
        (ALICE, False, False, False),
        (FUND, True, False, False),
    ],
    "book_liquidation_map": [
        "position_side move_percent n_accounts notional_usd",
        ("long", 0, 1, 203.67),
        ("long", None, 1, 67.89),
        ("short", 0, 1, 67.89),
    ],
    "book_smart_traders": [
        f"hour_start value_usd btc_usd alpha_24 WHERE address = '{ALICE}'",
        (at(-1), 100.0, 100.0, None),
        (at(-1, 1), 3.67, 400.0, -0.9633),
    ],
    "book_fill_markouts": [
        "address n_fills n_measured edge_bps markout_bps is_informed",
        (ALICE, 2, 2, 10_000 / 101, (0 + 40_000 / 101) / 2, False),
        (FUND, 1, 0, None, None, False),
    ],
    "liquidations_by_price_level": [
        "hour_start price_level position_side n_addresses notional_usd",
        (at(-1, 1), Decimal("67.8"), "long", 1, 67.89),
    ],
}


def test_query_matches_expected(check, query):
    check(query)
