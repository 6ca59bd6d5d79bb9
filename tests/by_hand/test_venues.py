"""DEX query tests on three V3 pools, one V2 pair and two liquidity positions."""

import json

from chainloom.functions.chain import ZERO_ADDRESS
from tests.made_up import (
    ALICE,
    BOB,
    BRIDGED_POOL,
    COIN,
    COIN_POOL,
    ETH_POOL,
    ROUTER,
    USDT,
    WETH,
    address,
    at,
    make_log,
    place,
    make_swap_log,
    transaction,
    transfer,
)

FACTORY, PAIR, NFT = (address(0xD0 + n) for n in range(3))
TOKEN_UNIT = 10**6

# The tick at which sqrt(price) is 4.
UPPER_TICK = 27727


def tx(tx_number, log_index=0):
    return place(at(seconds=tx_number), tx_number, log_index)


def make_vendor_swap(tx_number, amount0, amount1):
    args = json.dumps(
        list(map(str, [ROUTER, ALICE, amount0, amount1, "ignored", 1, 0]))
    )
    return tx(tx_number) | {
        "address": ETH_POOL,
        "event_signature": "Swap(address)",
        "args": args,
    }


def make_position_nft_transfer(log_position, sender, receiver):
    return transfer(
        log_position, NFT, sender, receiver, None, event_type="ERC-721", token_id="7"
    )


TABLES = {
    "chain_logs": [
        make_log(
            "PoolCreated", FACTORY, place(at(-2), 90), WETH, USDT, 3000, 60, ETH_POOL
        ),
        make_log("PoolCreated", BOB, place(at(-1), 91), WETH, COIN, 1, 1, ETH_POOL),
        make_log("PairCreated", FACTORY, place(at(-1), 92), WETH, USDT, PAIR, 1),
        *[make_swap_log(ETH_POOL, tx(1), TOKEN_UNIT, -4 * TOKEN_UNIT, 4)] * 2,
        make_swap_log(ETH_POOL, tx(2), TOKEN_UNIT, -3_900_000, 1),
        make_swap_log(ETH_POOL, tx(3), -TOKEN_UNIT, 2 * TOKEN_UNIT, 4),
        make_swap_log(COIN_POOL, tx(4), TOKEN_UNIT, -TOKEN_UNIT, 1),
        *(
            make_swap_log(BRIDGED_POOL, tx(tx_number), TOKEN_UNIT, -16 * TOKEN_UNIT, 16)
            for tx_number in (5, 6)
        ),
        make_log("Sync", PAIR, tx(7), 10, 60),
        make_log("Sync", PAIR, tx(8), 0, 5),
        make_log("Sync", PAIR, tx(6 * 3600), 1, 8),
        make_log(
            "PairSwap",
            PAIR,
            tx(9),
            ROUTER,
            BOB,
            3 * TOKEN_UNIT,
            0,
            TOKEN_UNIT,
            12 * TOKEN_UNIT,
        ),
        make_log(
            "Mint",
            ETH_POOL,
            tx(10),
            ROUTER,
            0,
            UPPER_TICK,
            ROUTER,
            10 * TOKEN_UNIT,
            7_500_000,
            0,
        ),
        make_log(
            "Burn",
            ETH_POOL,
            tx(11),
            ROUTER,
            0,
            UPPER_TICK,
            2 * TOKEN_UNIT,
            500_000,
            2 * TOKEN_UNIT,
        ),
        make_log("Collect", ETH_POOL, tx(11, 1), ROUTER, 0, UPPER_TICK, ALICE, 3, 4),
        make_log("Mint", ETH_POOL, tx(12), ROUTER, 0, 100, ROUTER, TOKEN_UNIT, 0, 0),
        make_log("Mint", ETH_POOL, tx(13), ROUTER, 0, 887273, ROUTER, TOKEN_UNIT, 0, 0),
    ],
    "chain_transactions": [
        transaction(tx(tx_number), BOB if tx_number == 2 else ALICE)
        for tx_number in (1, 2, 10, 11)
    ],
    "decoded_events": [
        make_vendor_swap(1, TOKEN_UNIT, -4 * TOKEN_UNIT),
        make_vendor_swap(2, 1, 2),
        make_vendor_swap(99, 1, 1),
    ],
    "token_transfers": [
        transfer(tx(1, 1), WETH, ALICE, ETH_POOL, TOKEN_UNIT),
        transfer(tx(1, 2), USDT, ROUTER, None, TOKEN_UNIT),
        transfer(tx(10, 3), WETH, ALICE, ETH_POOL, 7_500_000),
        make_position_nft_transfer(tx(10, 4), ZERO_ADDRESS, ALICE),
        make_position_nft_transfer(tx(20, 5), ALICE, BOB),
    ],
}

EXPECTED = {
    "execution_slippage": [
        f"block_timestamp mid_rate cost_bps slippage_bps WHERE pool_address = '{ETH_POOL}'",
        (at(seconds=1), None, None, None),
        (at(seconds=2), 4.0, 250.0, 220.0),
        (at(seconds=3), 1.0, 5000.0, 4970.0),
    ],
    "two_hop_prices": [
        "token_address pool_address hops price_usd",
        (WETH, ETH_POOL, 1, 4.0),
        (COIN, BRIDGED_POOL, 2, 0.25),
    ],
    "v2_mid_prices": ["reserve0 token1_per_token0", (0, None), (1, 8.0), (10, 6.0)],
    "robust_token_prices": [
        f"block_timestamp price_usd n_venues WHERE token_address = '{WETH}'",
        *((at(hours=hour), 5.0, 2) for hour in range(6)),
        (at(hours=6), 8.0, 1),
    ],
    "unified_trades": [
        "trader token_in_address amount_in amount_out notional_usd WHERE dex = 'uniswap_v2'",
        (ROUTER, WETH, 2.0, 12.0, 12.0),
    ],
    "decoded_events_parity": [
        "status differing_fields",
        ("differs", "amount0,amount1"),
        ("equal", None),
        ("only_ours", None),
        ("only_theirs", None),
    ],
    "pools_discovered": [
        "pool_address factory_address fee_tier created_at is_listed n_swaps",
        (ETH_POOL, FACTORY, 3000, at(-2), True, 3),
    ],
    "router_labels": [
        "address n_swaps n_routed n_signers n_pools is_router",
        (ROUTER, 6, 2, 2, 3, True),
    ],
    "trader_features": [
        f"n_trades n_pools volume_usd median_trade_usd buy_share WHERE trader = '{ROUTER}'",
        (4, 3, 3.0, 1.5, 0.5),
    ],
    "lp_positions": [
        "provider liquidity deposited0 withdrawn1 collected1 n_events",
        (ROUTER, TOKEN_UNIT, 0, 0, 0, 1),
        (ALICE, 8 * TOKEN_UNIT, 7_500_000, 2 * TOKEN_UNIT, 4, 3),
    ],
    "lp_position_value": [
        "provider side amount0 amount1 value_usd impermanent_loss",
        (ROUTER, "token1", 0.0, 1.0001**50 - 1, 1.0001**50 - 1, None),
        (ALICE, "both", 2.0, 8.0, 16.0, 20 / 30 - 1),
    ],
    "lp_liquidity_depth": [
        "tick_lower tick_upper n_positions liquidity side",
        (0, 100, 2, 9 * TOKEN_UNIT, "token1"),
        (100, UPPER_TICK, 1, 8 * TOKEN_UNIT, "both"),
    ],
    "lp_provider_stances": ["provider stance", (ROUTER, "bull"), (ALICE, "neutral")],
    "lp_position_owners": [
        "token_id owner minted_to n_transfers pool_address tick_upper",
        ("7", BOB, ALICE, 2, ETH_POOL, UPPER_TICK),
    ],
    "transfer_flow_classes": [
        "log_index flow_class initiated_by",
        (1, "swap", "sender"),
        (2, "routing", "third_party"),
        (3, "liquidity", "sender"),
        (4, "mint", "recipient"),
        (5, "external", "unknown"),
    ],
}


def test_query(check, query):
    check(query)
