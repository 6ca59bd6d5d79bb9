"""Query tests on three transactions from one signer: partly reverted, failed and missing a receipt."""

from tests.made_up import (
    ALICE,
    BOB,
    COIN,
    PEG,
    ROUTER,
    at,
    make_log,
    place,
    uppercase_hex,
    transaction,
)

START, PAID, FAILED, UNKNOWN = (place(at(seconds=n), n) for n in range(4))
NO_TRANSACTION = UNKNOWN | {"transaction_hash": None}


def make_trace(
    position,
    trace_index,
    trace_address,
    sender,
    receiver,
    value,
    trace_type="call",
    call_type=None,
    error=None,
):
    action = dict(
        from_address=sender, to_address=receiver, call_type=call_type, value=value
    )
    trace_fields = {
        "trace_index": trace_index,
        "trace_type": trace_type,
        "trace_address": trace_address,
        "error": error,
    }
    return position | trace_fields | {"action": action}


def payout(address, validator_index, amount):
    return {"address": address, "validator_index": validator_index, "amount": amount}


TABLES = {
    "chain_transactions": [
        *[transaction(PAID, ALICE, 10)] * 2,
        transaction(FAILED, uppercase_hex(ALICE), 20),
        transaction(UNKNOWN, ALICE, 40),
    ],
    "chain_receipts": [
        *[PAID | {"status": 1, "gas_used": 2, "effective_gas_price": 3}] * 2,
        FAILED | {"status": 0, "gas_used": 1, "effective_gas_price": 5},
        START | {"status": 1, "gas_used": 9, "effective_gas_price": 9},
    ],
    "chain_traces": [
        *[make_trace(PAID, 0, [], ALICE, ROUTER, 10)] * 2,
        make_trace(PAID, 1, [1], ROUTER, BOB, 4, error="Reverted"),
        make_trace(PAID, 2, [1, 0], BOB, ALICE, 1, "create"),
        make_trace(PAID, 3, [2], ROUTER, BOB, 10, call_type="delegatecall"),
        make_trace(PAID, 4, [3], ROUTER, COIN, 0, "create"),
        make_trace(PAID, 5, [10], ROUTER, BOB, 2),
        make_trace(FAILED, 0, [], ALICE, BOB, 20),
        make_trace(UNKNOWN, 6, [], ALICE, PEG, 40, "create"),
        make_trace(NO_TRANSACTION, 7, [], None, BOB, 7, "reward"),
    ],
    "chain_logs": [
        *[make_log("Sync", uppercase_hex(COIN), PAID, 1, 1)] * 2,
        make_log("Sync", COIN, FAILED, 1, 1, removed=True),
    ],
    "chain_blocks": [
        START
        | {"withdrawals": [payout(BOB, 1, 5), payout(uppercase_hex(BOB), 1, 5), None]},
        PAID | {"withdrawals": [payout(ROUTER, 2, 10), payout(ALICE, None, None)]},
        FAILED | {"withdrawals": [payout(None, 3, 99)]},
    ],
    "accounts_state": [
        position | {"address": ALICE, "balance": balance}
        for position, balance in (
            (START, 1000),
            (PAID, 984),
            (FAILED, None),
            (UNKNOWN, 940),
        )
    ],
}

EXPECTED = {
    "transaction_outcomes": [
        "signer n_transactions n_succeeded n_failed n_unknown fee_wei sent_wei",
        (ALICE, 3, 1, 1, 1, 11, 10),
    ],
    "native_transfers": [
        "trace_index from_address to_address value_wei depth",
        (0, ALICE, ROUTER, 10, 0),
        (5, ROUTER, BOB, 2, 1),
        (6, ALICE, PEG, 40, 0),
        (7, None, BOB, 7, 0),
    ],
    "native_balance_validation": [
        "difference observed_change expected_change is_consistent",
        (0, -16, -16, True),
        (1, -44, -45, False),
    ],
    "staker_withdrawals": [
        "address n_withdrawals n_validators total_gwei share size_rank",
        (BOB, 2, 1, 10, 0.5, 1),
        (ROUTER, 1, 1, 10, 0.5, 1),
        (ALICE, 1, 0, 0, 0.0, 3),
    ],
    "contract_deployers": [
        "creator n_contracts is_factory n_logs",
        (ROUTER, 1, True, 1),
        (ALICE, 1, False, 0),
    ],
    "dq_source_checks": [
        "check_name n_checked n_failed",
        ("log_block", 1, 0),
        ("log_repeats", 3, 1),
        ("log_transaction", 1, 0),
        ("pool_tokens", 7, 1),
        ("swap_payload", 0, 0),
        ("transaction_receipt", 3, 1),
        ("transaction_repeats", 4, 1),
        ("transfer_quantity", 0, 0),
        ("transfer_repeats", 0, 0),
    ],
}


def test_query(check, query):
    check(query)
