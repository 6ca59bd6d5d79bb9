"""Test data. All addresses, hashes, tags and amounts are synthetic, some deliberately malformed."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainloom.dex.events import LAYOUTS
from chainloom.functions.chain import ZERO_ADDRESS
from chainloom.sources.schemas import SOURCE_SCHEMAS


def address(number: int) -> str:
    return f"0x{number:040x}"


def uppercase_hex(text: str) -> str:
    return "0x" + text[2:].upper()


def at(day: float = 0, hours: float = 0, seconds: float = 0) -> datetime:
    """Return the UTC timestamp at the given offset from the data start date, 2026-09-23."""
    return datetime(2026, 9, 23) + timedelta(days=day, hours=hours, seconds=seconds)


WBTC, WETH, USDT, COIN, PEG, UNLISTED = (address(0xA0 + n) for n in range(6))
(
    BTC_POOL,
    ETH_POOL,
    COIN_POOL,
    PEG_POOL,
    BRIDGED_POOL,
    HALF_LISTED_POOL,
    SECOND_BTC_POOL,
) = (address(0xB0 + n) for n in range(7))
ALICE = address(0xA11CE)
BOB = address(0xB0B)
ROUTER = address(0xC0DE)

TOKENS = [
    (uppercase_hex(WBTC), "WBTC", 8, False),
    (WETH, "WETH", 6, False),
    (uppercase_hex(USDT), "USDT", 6, True),
    (COIN, "COIN", 6, False),
    (PEG, "PEG", 6, True),
]
POOLS = [
    (uppercase_hex(BTC_POOL), "WBTC/USDT", 500, uppercase_hex(USDT), WBTC),
    (ETH_POOL, "WETH/USDT", 3000, WETH, USDT),
    (COIN_POOL, "COIN/USDT", 3000, COIN, USDT),
    (PEG_POOL, "PEG/USDT", 100, PEG, USDT),
    (BRIDGED_POOL, "COIN/WETH", 3000, COIN, WETH),
    (HALF_LISTED_POOL, "UNLISTED/USDT", 10000, UNLISTED, USDT),
    (SECOND_BTC_POOL, "WBTC/USDT", 3000, WBTC, USDT),
]


def make_arrow_table(ddl: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts; ``ddl`` is a DDL schema or a source table name."""
    schema = to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS.get(ddl, ddl)))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, ddl: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def write_extract(output_dir: Path, **tables: list) -> str:
    """Write a Parquet extract with the test whitelists and given rows; other tables are empty."""
    tables = {"token_whitelist": TOKENS, "pool_whitelist": POOLS, **tables}
    output_dir.mkdir(exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def word(value: int | str) -> str:
    return f"{(int(value, 16) if isinstance(value, str) else value) % 2**256:064x}"


def place(timestamp: datetime, tx: int, log_index: int = 0) -> dict:
    """Return the columns identifying a row's on-chain location, assuming one block per second."""
    block_number = int((timestamp - at(-10)).total_seconds())
    return {
        "block_number": block_number,
        "block_timestamp": timestamp,
        "block_hash": "0x" + word(block_number),
        "transaction_hash": "0x" + word(tx),
        "transaction_index": tx,
        "log_index": log_index,
        "loaded_at": timestamp,
    }


def make_log(
    event: str, emitter: str, location: dict, *values: int | str, **overrides
) -> dict:
    n_indexed = len(LAYOUTS[event].topics)
    topics = [
        LAYOUTS[event].topic0,
        *("0x" + word(value) for value in values[:n_indexed]),
    ]
    data = "0x" + "".join(map(word, values[n_indexed:]))
    return {**location, "address": emitter, "topics": topics, "data": data, **overrides}


def make_swap_log(
    pool: str,
    location: dict,
    amount0: int,
    amount1: int,
    raw_price: float,
    tick: int = 0,
    **overrides,
) -> dict:
    sqrt_price_x96 = int(raw_price**0.5 * 2**96)
    return make_log(
        "Swap",
        pool,
        location,
        ROUTER,
        ALICE,
        amount0,
        amount1,
        sqrt_price_x96,
        1,
        tick,
        **overrides,
    )


def transaction(location: dict, signer: str, value: int = 0) -> dict:
    return {
        **location,
        "from_address": signer,
        "to_address": ROUTER,
        "value": value,
        "gas": 1,
    }


def transfer(
    location: dict, token: str, sender, receiver, quantity, **overrides
) -> dict:
    addresses = {"from_address": sender, "to_address": receiver}
    quantity_str = None if quantity is None else str(quantity)
    return {
        **location,
        "address": token,
        "event_type": "ERC-20",
        **addresses,
        "quantity": quantity_str,
        **overrides,
    }


class _EdgeCaseChainGenerator:
    """Generate chain data with frequent ties and edge cases.

    Uses low-cardinality wallets and timestamps, and round amounts.
    """

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice
        self.tables = {name: [] for name in SOURCE_SCHEMAS if "whitelist" not in name}
        self.wallets = [address(0xABC0 + n) for n in range(14)]
        self.pairs = [address(0xD0 + n) for n in range(3)]
        self.ids = count(1)

    def rarely(self, default, *rare_values):
        return self.pick(rare_values) if self.random.random() < 0.06 else default

    def wallet(self) -> str:
        wallet = self.pick([self.wallets[0]] * 7 + self.wallets)
        return self.pick([wallet, uppercase_hex(wallet)])

    def add(self, table: str, row: dict) -> None:
        if "loaded_at" in row:
            row = {
                **row,
                "loaded_at": row["loaded_at"]
                + timedelta(days=self.rarely(0, -1, 4, 6)),
            }
        row = {"removed": self.rarely(False, None, True), **row}
        self.tables[table] += [row] * self.rarely(1, 2, 3)

    def add_log(self, event: str, emitter: str, location: dict, *values) -> None:
        row = make_log(
            event, self.rarely(emitter, uppercase_hex(emitter), None), location, *values
        )
        data, topics = row["data"], row["topics"]
        data_variants = (
            None,
            data[:100],
            uppercase_hex(data),
            "0xzz" + data[4:],
            data + "00",
        )
        row["data"] = self.rarely(data, *data_variants)
        row["topics"] = self.rarely(
            topics, [], None, topics[:1], topics[:2], [*topics, topics[0]]
        )
        self.add("chain_logs", row)

    def swap(self, location: dict, pool: str) -> None:
        sign = self.pick([1, -1])
        units = [0, 99, 100, 100, 101, 102, 300]
        amounts = sign * self.pick(units) * 10**6, -sign * self.pick(units) * 10**6
        sqrt_price_x96 = self.rarely(int(self.random.uniform(1, 1.1) * 2**96), 0)
        fields = [
            self.wallet(),
            self.wallet(),
            *amounts,
            sqrt_price_x96,
            5,
            self.rarely(-7, 2**40, 2**127),
        ]
        self.add_log("Swap", pool, location, *fields)
        args_json = json.dumps([self.rarely(str(field), "1") for field in fields])
        args = self.rarely(
            args_json,
            None,
            args_json[:-1],
            args_json + "]",
            json.dumps(fields),
            '["1"]',
        )
        if pool in (BTC_POOL, ETH_POOL) and self.rarely(True, False):
            decoded_event = {
                "address": uppercase_hex(pool),
                "event_signature": "Swap(address)",
                "args": args,
            }
            self.add("decoded_events", {**location, **decoded_event})

    def other_event(self, location: dict, pool: str) -> None:
        amounts = [self.pick([0, 3, 5]) * 10**6 for _ in range(4)]
        ticks = self.pick([(-900, 100), (100, 3000), (2500, 4000), (5, 5), (0, 900000)])
        tokens = self.pick([(WBTC, USDT), (USDT, COIN), (USDT, COIN), (USDT, UNLISTED)])
        pair = self.pick(self.pairs)
        wallet = self.wallet()
        event, emitter, *values = self.pick(
            [
                ("Mint", pool, ROUTER, *ticks, wallet, *amounts[:3]),
                ("Mint", pool, ROUTER, *ticks, wallet, *amounts[:3]),
                ("Burn", pool, ROUTER, *ticks, *amounts[:3]),
                ("Collect", pool, ROUTER, *ticks, wallet, *amounts[:2]),
                (
                    "PoolCreated",
                    wallet,
                    *tokens,
                    self.rarely(500, 2**40),
                    -10,
                    self.rarely(pool, pair),
                ),
                ("PairCreated", wallet, *tokens, pair, 1),
                ("Sync", pair, *amounts[:2]),
                ("PairSwap", pair, wallet, wallet, *amounts),
            ]
        )
        self.add_log(event, emitter, location, *values)

    def transfer(self, location: dict, pool: str) -> None:
        addresses = [
            self.rarely(self.wallet(), None, ZERO_ADDRESS, pool) for _ in range(2)
        ]
        if self.random.random() < 0.1:
            addresses[0] = self.pick([addresses[0], ZERO_ADDRESS])
            nft_fields = {
                "event_type": "ERC-721",
                "token_id": self.pick([None, "01", *"123456789"]),
            }
            self.add(
                "token_transfers",
                transfer(location, ROUTER, *addresses, 1, **nft_fields),
            )
            return
        addresses = self.rarely(addresses, [addresses[0], BOB], [BOB, self.wallets[1]])
        token = self.pick([WBTC, WETH, USDT, uppercase_hex(USDT), COIN, PEG, UNLISTED])
        edge_case_quantities = None, "", "-5", "1e6", " 7", "7\n", "٧", "9" * 39, "0"
        quantity = self.rarely(
            self.pick([7, 7, 14, 131]) * 10**6, *edge_case_quantities
        )
        self.add("token_transfers", transfer(location, token, *addresses, quantity))

    def transaction(self, location: dict) -> None:
        if self.rarely(True, False):
            tx_row = transaction(location, self.wallet(), self.pick([0, 10**20]))
            self.add("chain_transactions", tx_row)
        if self.rarely(True, False):
            gas_fields = {
                "gas_used": 21000,
                "cumulative_gas_used": 1,
                "effective_gas_price": 10**15,
            }
            self.add(
                "chain_receipts",
                {**location, **gas_fields, "status": self.rarely(1, 0, None, 2)},
            )
        for trace_address in self.random.sample(
            [[], [0], [0, 0], [0, 1], [1], [1, 0], [10]], 3
        ):
            action = {
                "from_address": self.rarely(self.wallet(), None),
                "to_address": self.pick([self.wallet(), BTC_POOL]),
                "call_type": self.pick(["call", "call", None, "delegatecall"]),
                "value": self.rarely(10**21, 0, None),
            }
            trace = {
                "trace_index": next(self.ids),
                "transaction_hash": self.rarely(location["transaction_hash"], None),
                "trace_type": self.rarely("call", "create"),
                "trace_address": trace_address,
                "action": action,
                "error": self.rarely(None, "Reverted"),
            }
            self.add("chain_traces", {**location, **trace})

    def block(self, timestamp: datetime) -> None:
        pool = self.pick([BTC_POOL, *(pool[0].lower() for pool in POOLS)])
        log_indexes = count()
        for _ in range(self.pick([1, 2, 6])):
            tx = self.random.getrandbits(40)
            self.transaction(place(timestamp, tx))
            for emit in (self.swap, self.other_event, self.transfer):
                emit(place(timestamp, tx, next(log_indexes)), pool)
        withdrawal = {
            "validator_index": self.pick([1, 2, None]),
            "amount": self.pick([5, None]),
        }
        withdrawals = [{**withdrawal, "address": self.rarely(self.wallet(), None)}] * 2
        block_fields = {
            "miner": BOB,
            "withdrawals": self.pick([None, [], [None], withdrawals]),
        }
        self.tables["chain_blocks"] += [
            {**place(timestamp, 0), **block_fields}
        ] * self.rarely(1, 0)
        state = {
            "address": self.wallet().lower(),
            "balance": self.pick([None, 0, 10**21]),
        }
        self.add(
            "accounts_state", {**place(timestamp, 0), **state, "is_contract": False}
        )

    def tag(self, wallet: str, category: str | None) -> None:
        record = {
            "record_id": next(self.ids),
            "provider": self.pick("abc"),
            "address": self.rarely(
                wallet, f" {uppercase_hex(wallet)} ", wallet[:-1], wallet + "\n", None
            ),
            "polled_at": at(self.random.randint(-2, 7)),
            "category": category,
            "entity_name": self.pick(["Zed", "Zed", " Zed ", "Émile", "", None]),
            "confidence": self.pick([None, 0.5, 0.9]),
        }
        self.add("entity_tags", record)

    def book_event(self, burst: int) -> None:
        kind = self.pick(["place"] * 5 + ["fill"] * 3 + ["cancel"] * 2)
        event = {
            "event_id": next(self.ids),
            "event_time": at(burst / 2, seconds=self.random.randint(-3, 4)),
            "address": self.pick([ALICE, uppercase_hex(ALICE), BOB]),
            "kind": self.rarely(
                kind, "liquidation", "liquidation", "deposit", "withdraw"
            ),
            "market": self.rarely("BTC", "ETH", None),
            "order_id": self.rarely(20 * burst + self.random.randrange(22), None),
            "side": self.rarely(self.pick(["buy", "sell"]), None, "BUY"),
            "price": self.rarely(
                Decimal(self.pick(["7.456", "7.5", "1000", "0.000012"])), None, 0
            ),
            "size": self.rarely(
                Decimal(self.pick(["0.5", "1", "10", "40"])), None, 0, -1
            ),
            "amount_usd": self.pick([None, 100]),
        }
        self.add("book_events", event)

    def book_quote(self, burst: int) -> None:
        quote = {
            "quote_id": next(self.ids),
            "quoted_at": at(burst / 2, seconds=self.pick([-301, -300, 0, 2, 300, 302])),
            "market": self.rarely("BTC", "ETH"),
            "best_bid": self.rarely(self.pick([7, 8, 9]), None, 0),
            "best_ask": self.rarely(self.pick([9, 10]), None),
        }
        self.add("book_quotes", quote)


def write_edge_case_extract(output_dir: Path, seed: int = 1) -> str:
    """Write an extract with all kinds of dirty data and many rows on time bucket boundaries."""
    generator = _EdgeCaseChainGenerator(seed)
    dense_hours = range(18, 60)
    sparse_hours = range(-48, 8 * 24, 12)
    for hour in sorted({*dense_hours, *sparse_hours}):
        for second in generator.random.sample([0, 1, 59, 600, 601, 1200, 3599], 4):
            generator.block(at(hours=hour, seconds=second))
    raw_categories = [
        "Market Maker",
        "market-_maker",
        " BOT",
        "fund",
        "retail",
        " ",
        None,
    ]
    for _ in range(25):
        generator.tag(generator.wallets[1], "Exchange")
        generator.tag(generator.wallets[2], "exploiter")
        for wallet in (generator.wallets[0], *generator.wallets[3:8]):
            generator.tag(wallet, generator.pick(raw_categories))
    for i in range(900):
        generator.book_event(burst=i % 15)
    for i in range(45):
        generator.book_quote(burst=i % 15)
    return write_extract(output_dir, **generator.tables)
