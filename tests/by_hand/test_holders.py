"""Holder query tests on six days of one token's transfers, including flows to a tagged exchange."""

from chainloom.functions.chain import ZERO_ADDRESS
from tests.made_up import (
    ALICE,
    BOB,
    COIN,
    ETH_POOL,
    ROUTER,
    address,
    at,
    place,
    uppercase_hex,
    transfer,
)

DEPOSIT = address(0xD00000)
EXCHANGE = address(0xE00000)
TOKEN_UNIT = 10**6

TRANSFERS = [
    (0, ZERO_ADDRESS, ALICE, 10),
    (0, ZERO_ADDRESS, BOB, 10),
    (0, ZERO_ADDRESS, ETH_POOL, 99),
    (1, BOB, ROUTER, 10),
    (2, ROUTER, BOB, 6),
    (2, ALICE, DEPOSIT, 4),
    (3, DEPOSIT, EXCHANGE, 4),
    (5, EXCHANGE, EXCHANGE, 1),
]

TABLES = {
    "token_transfers": [
        transfer(place(at(day), n), COIN, sender, receiver, amount * TOKEN_UNIT)
        for n, (day, sender, receiver, amount) in enumerate(TRANSFERS)
    ],
    "entity_tags": [
        (1, "a", f" {uppercase_hex(EXCHANGE)} ", at(0), " Exchange ", "Zed", 0.5),
        (2, "b", EXCHANGE, at(0), "exchange", " Émile ", 0.9),
        (3, "c", EXCHANGE, at(4), "bot", "", None),
        (4, "a", ROUTER, at(1), "fund", None, None),
        (5, "a", ROUTER, at(1), "Market -_Maker", None, None),
        (6, "a", ROUTER, at(2), " ", None, None),
        (7, "a", ALICE[:-1], at(0), "fund", None, None),
    ],
}


def day(offset):
    return at(offset).date()


EXPECTED = {
    "token_whales": [
        "address holder_rank n_holders balance share",
        (BOB, 1, 4, 6.0, 0.3),
        (ALICE, 1, 4, 6.0, 0.3),
    ],
    "holder_cohorts": [
        f"snapshot_date n_holding n_unbroken held_balance WHERE cohort_date = '{day(0)}'",
        (day(0), 3, 3, 119.0),
        (day(1), 2, 2, 109.0),
        *((day(offset), 3, 2, 111.0) for offset in range(2, 6)),
    ],
    "address_activity": [
        f"block_date n_transfers n_transfers_3d idle_days status WHERE address = '{ALICE}'",
        (day(0), 1, 1, 0, "new"),
        (day(1), 0, 1, 1, "active"),
        (day(2), 1, 2, 0, "active"),
        (day(3), 0, 1, 1, "active"),
        (day(4), 0, 1, 2, "active"),
        (day(5), 0, 0, 3, "inactive"),
    ],
    "entity_tags_normalize": [
        "record_id address category entity_name",
        (1, EXCHANGE, "exchange", "Zed"),
        (2, EXCHANGE, "exchange", "Émile"),
        (3, EXCHANGE, "bot", None),
        (5, ROUTER, "market_maker", None),
        (6, ROUTER, None, None),
    ],
    "entity_labels_current": [
        "address category entity_name confidence n_votes n_providers",
        (EXCHANGE, "exchange", "Zed", 0.7, 2, 3),
    ],
    "entity_token_flows": [
        "block_date category n_legs inflow_raw net_raw",
        (day(1), "market_maker", 1, 10 * TOKEN_UNIT, 10 * TOKEN_UNIT),
        (day(3), "exchange", 1, 4 * TOKEN_UNIT, 4 * TOKEN_UNIT),
        (day(5), "bot", 2, TOKEN_UNIT, 0),
        (day(5), "exchange", 2, TOKEN_UNIT, 0),
    ],
    "deposit_address_labels": [
        "address exchange_address entity_name n_depositors n_sweeps timestamp_from",
        (DEPOSIT, EXCHANGE, "Zed", 1, 1, at(3)),
    ],
    "holders_to_exchanges": [
        "block_date days_held n_transfers amount",
        (day(2), 2, 1, 4.0),
    ],
}


def test_query_matches_expected(check, query):
    check(query)
