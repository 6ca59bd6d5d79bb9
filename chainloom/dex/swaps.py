"""Swaps in listed pools, decoded from raw logs and joined to their transaction signers.

A swap log only identifies the contract that called the pool, which is almost always a router. The
actual trader is the transaction signer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    max_by,
    struct,
    substring,
)

from chainloom.dex.events import LAYOUTS, filter_event_logs
from chainloom.dex.listings import filter_by_pools
from chainloom.functions import words
from chainloom.functions.chain import LOG_KEY, chain_position
from chainloom.functions.times import HOUR
from chainloom.operators.placement import bloom_prefilter

SWAP = LAYOUTS["Swap"]
SWAP_SIGNATURE = "Swap(address,address,int256,int256,uint160,uint128,int24)"

# Address columns for balance tracking: either the pool's counterparties or the transaction signers.
POOL_PARTY_COLUMNS = ("sender", "recipient")
SIGNER_COLUMNS = ("initiator",)

RAW_PAYLOAD_COLUMNS = ("raw_data", "raw_topics")

SWAP_COLUMNS = """
    swap_id block_number block_timestamp block_hash transaction_hash transaction_index log_index
    pool_address initiator tx_to sender recipient amount0 amount1 price_raw liquidity tick_raw tick
    raw_data raw_topics is_routed event_signature
""".split()


def swap_id() -> Column:
    """Build a unique swap ID from the transaction hash and log index."""
    return concat_ws("-", *LOG_KEY)


def filter_swap_logs(logs: DataFrame, pools: DataFrame) -> DataFrame:
    """Return the live raw Swap logs emitted by ``pools``, without deduplicating."""
    return filter_by_pools(filter_event_logs(logs, [SWAP]), pools)


def parse_swaps(swap_logs: DataFrame) -> DataFrame:
    """Parse raw Swap logs into typed columns.

    Amounts are in raw units and positive for pool inflows. Undecodable fields become null, and the
    row is kept with its raw payload for inspection.
    """
    raw_fields = swap_logs.withColumns({field: SWAP.word(field) for field in SWAP.data})
    return raw_fields.select(
        *LOG_KEY,
        "block_number",
        "block_timestamp",
        "block_hash",
        "transaction_index",
        lower("address").alias("pool_address"),
        _parse_topic_address(1).alias("sender"),
        _parse_topic_address(2).alias("recipient"),
        words.signed("amount0").alias("amount0"),
        words.signed("amount1").alias("amount1"),
        words.squared_q96("sqrt_price_x96").alias("price_raw"),
        words.unsigned("liquidity").alias("liquidity"),
        words.unsigned("tick", bits=120).alias("tick_raw"),
        words.signed("tick").try_cast("int").alias("tick"),
        col("data").alias("raw_data"),
        col("topics").alias("raw_topics"),
    )


def _parse_topic_address(topic_index: int) -> Column:
    return concat(lit("0x"), lower(substring(words.topic(topic_index), 27, 40)))


def resolve_signers(transactions: DataFrame) -> DataFrame:
    """Return one row per transaction with its signer (``initiator``) and target (``tx_to``)."""
    return transactions.selectExpr(
        "transaction_hash",
        "lower(from_address) AS initiator",
        "lower(to_address) AS tx_to",
    ).dropDuplicates(["transaction_hash"])


def resolve_event_signers(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Run :func:`resolve_signers` for ``events``, using a Bloom filter to reduce the shuffle."""
    return resolve_signers(bloom_prefilter(transactions, events, "transaction_hash"))


def _add_derived_columns(swaps: DataFrame) -> DataFrame:
    """Add the derived columns. A swap is routed if its signer didn't call the pool directly."""
    return swaps.withColumns(
        {
            "swap_id": swap_id(),
            "is_routed": expr("initiator IS NOT NULL AND initiator <> sender"),
            "event_signature": lit(SWAP_SIGNATURE),
        }
    )


def join_signers(swaps: DataFrame, signers: DataFrame) -> DataFrame:
    """Left join parsed swaps to their signers. Unmatched swaps are marked as not routed.

    The join has no hot key, since the gas limit bounds how many logs one transaction can emit.
    """
    return _add_derived_columns(swaps.join(signers, "transaction_hash", "left"))


def with_null_signers(swaps: DataFrame) -> DataFrame:
    """Add null signers and derived columns to parsed swaps, for queries that don't need signers."""
    null_address = lit(None).cast("string")
    return _add_derived_columns(
        swaps.withColumns({"initiator": null_address, "tx_to": null_address})
    )


def decode_swaps(
    logs: DataFrame, transactions: DataFrame, pools: DataFrame
) -> DataFrame:
    """Return the decoded swaps of ``pools`` with their signers, one row per ``swap_id``."""
    swap_logs = filter_swap_logs(logs, pools)
    # Repartition once so that deduplication and the join share a single shuffle.
    deduplicated = parse_swaps(
        swap_logs.repartition("transaction_hash").dropDuplicates(LOG_KEY)
    )
    return join_signers(
        deduplicated, resolve_event_signers(swap_logs, transactions)
    ).select(SWAP_COLUMNS)


def get_closing_swaps(swaps: DataFrame) -> DataFrame:
    """Return the last priced and unpriced swaps per pool and hour, which set closing prices."""
    grouped = swaps.groupBy(
        "pool_address", HOUR.number("block_timestamp"), col("price_raw") > 0
    )
    swap = struct(*swaps.drop(*RAW_PAYLOAD_COLUMNS).columns)
    return grouped.agg(max_by(swap, chain_position()).alias("last")).select("last.*")


def watchlist(
    swaps: DataFrame, address_columns: Sequence[str] = POOL_PARTY_COLUMNS
) -> DataFrame:
    """Return each distinct non-null ``address`` found in ``address_columns``."""
    addresses = swaps.select(explode(array(*address_columns)).alias("address"))
    return addresses.filter(isnotnull("address")).distinct()
