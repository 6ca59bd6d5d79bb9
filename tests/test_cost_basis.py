"""Compare closed-form PnL calculations with sequential, fill-by-fill reference implementations."""

from collections import defaultdict, deque
from fractions import Fraction
from random import Random

import pytest

from chainloom.performance import cost_basis
from tests.compare import to_sorted_tuples
from tests.made_up import COIN, at, make_df

SCHEMA = """
    swap_id STRING, trader STRING, is_buy BOOLEAN, quantity DECIMAL(38, 0), money DOUBLE,
    log_index BIGINT, block_timestamp TIMESTAMP, block_number BIGINT, transaction_hash STRING,
    token_address STRING, decimals INT
"""

# Small "bot" quantities often close a position exactly; "giant" totals exceed 38 digits.
QUANTITIES = {
    "bot": [1, 2, 3, 5],
    "giant": [10**38 - 1, 9 * 10**37, 10**27, 1],
    "casual": [7, 40],
}


def generate_fills():
    rng = Random(11)
    traders = rng.choices(list(QUANTITIES), weights=[7, 2, 1], k=400)
    for index, trader in enumerate(traders):
        is_buy = rng.random() < 0.52
        quantity = rng.choice(QUANTITIES[trader])
        yield f"{index:03d}", trader, is_buy, quantity, rng.randint(1, 99)


FILLS = list(generate_fills())


def close(value):
    return pytest.approx(float(value), rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module")
def fills(cluster_like):
    rows = [(*fill, n, at(0), 1, "0x", COIN, 0) for n, fill in enumerate(FILLS)]
    return make_df(cluster_like, SCHEMA, rows[::-1])


def match_fifo():
    lots_by_trader, sales = defaultdict(deque), []
    for swap_id, trader, is_buy, quantity, notional in FILLS:
        lots = lots_by_trader[trader]
        if is_buy:
            lots.append((quantity, Fraction(notional, quantity)))
            continue
        matched = cost = n_lots = 0
        while lots and matched < quantity:
            lot_size, unit_cost = lots.popleft()
            consumed = min(lot_size, quantity - matched)
            matched = matched + consumed
            cost = cost + consumed * unit_cost
            n_lots = n_lots + 1
            if consumed < lot_size:
                lots.appendleft((lot_size - consumed, unit_cost))
        pnl = Fraction(notional * matched, quantity) - cost
        sales.append((swap_id, n_lots, close(matched), close(cost), close(pnl)))
    return sales, lots_by_trader


def test_realized_fifo_pnl_matches_sales_to_oldest_lots(fills):
    sales, _ = match_fifo()
    columns = "swap_id", "n_lots", "matched_quantity", "cost_usd", "realized_pnl_usd"
    assert (
        to_sorted_tuples(cost_basis.compute_realized_fifo_pnl(fills), *columns) == sales
    )
    assert {0, 1, 2, 3} <= {n_lots for _, n_lots, *_ in sales}


def test_open_lots_are_marked_to_market(fills):
    _, lots_by_trader = match_fifo()
    mark_prices = make_df(
        fills.sparkSession, "token_address STRING, price_usd DOUBLE", [(COIN, 2.0)]
    )
    expected = [
        (
            trader,
            len(lots),
            close(sum(quantity * unit_cost for quantity, unit_cost in lots)),
            close(2 * sum(quantity for quantity, _ in lots)),
        )
        for trader, lots in sorted(lots_by_trader.items())
        if lots
    ]
    unrealized = cost_basis.compute_unrealized_fifo_pnl(fills, mark_prices)
    assert (
        to_sorted_tuples(unrealized, "trader", "n_open_lots", "cost_usd", "value_usd")
        == expected
        != []
    )


def test_average_cost_pnl_matches_sequential_reference(fills):
    states = defaultdict(lambda: (0, 0, 0, 0))
    for _, trader, is_buy, quantity, notional in FILLS:
        pnl, unmatched, position, cost = states[trader]
        if is_buy:
            states[trader] = pnl, unmatched, position + quantity, cost + notional
            continue
        matched = min(quantity, position)
        sold_cost = cost * Fraction(matched, position or 1)
        pnl += Fraction(notional * matched, quantity) - sold_cost
        states[trader] = (
            pnl,
            unmatched + quantity - matched,
            position - matched,
            cost - sold_cost,
        )
    columns = (
        "trader",
        "realized_pnl_usd",
        "unmatched_quantity",
        "open_quantity",
        "open_cost_usd",
    )
    assert to_sorted_tuples(
        cost_basis.compute_realized_average_cost_pnl(fills), *columns
    ) == [(trader, *map(close, state)) for trader, state in sorted(states.items())]
