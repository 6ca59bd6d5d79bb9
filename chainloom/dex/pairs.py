"""Constant-product (Uniswap V2) pairs, discovered solely from their on-chain events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, min_by

from chainloom.dex.events import LAYOUTS, LOG_COLUMNS, decode_events, filter_event_logs
from chainloom.dex.listings import add_token_metadata
from chainloom.dex.swaps import resolve_event_signers, swap_id
from chainloom.dex.trades import add_trade_direction, adjust_price_for_decimals
from chainloom.functions.chain import chain_position
from chainloom.operators.placement import prepare_lookup

PAIR_DEX = "uniswap_v2"

MID_PRICE_COLUMNS = [
    *LOG_COLUMNS,
    *"pair_address token0_address token1_address reserve0 reserve1 token1_per_token0".split(),
]

UNIFIED_TRADE_COLUMNS = """
    swap_id dex block_timestamp pool_address trader token_in_address token_out_address amount_in
    amount_out notional_usd
""".split()


def build_listed_pairs(logs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return pairs with both tokens listed, using each pair's earliest creation event."""
    token_addresses = expr("struct(token0 AS token0_address, token1 AS token1_address)")
    pairs = (
        decode_events(logs, LAYOUTS["PairCreated"])
        .filter(isnotnull("pair"))
        .groupBy(col("pair").alias("pair_address"))
        .agg(min_by(token_addresses, chain_position()).alias("created"))
        .select("pair_address", "created.*")
    )
    return add_token_metadata(pairs, tokens).dropna(
        subset=["token0_symbol", "token1_symbol"]
    )


def _decode_pair_events(
    logs: DataFrame, event_name: str, pairs: DataFrame
) -> DataFrame:
    events = decode_events(logs, LAYOUTS[event_name]).withColumnRenamed(
        "emitter", "pair_address"
    )
    return events.join(prepare_lookup(pairs), "pair_address")


def compute_mid_prices(logs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the mid price (reserve ratio, excluding fees and slippage) at each reserve update."""
    raw_price = expr("try_divide(double(reserve1), double(reserve0))")
    return _decode_pair_events(logs, "Sync", pairs).withColumn(
        "token1_per_token0", adjust_price_for_decimals(raw_price)
    )


def build_pair_trades(
    logs: DataFrame, transactions: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Build one trade per pair swap, netting each token's input and output amounts."""
    swaps = _decode_pair_events(logs, "PairSwap", pairs).withColumns(
        {
            "swap_id": swap_id(),
            "dex": lit(PAIR_DEX),
            "pool_address": col("pair_address"),
            "amount0": expr("amount0_in - amount0_out"),
            "amount1": expr("amount1_in - amount1_out"),
        }
    )
    signers = resolve_event_signers(
        filter_event_logs(logs, [LAYOUTS["PairSwap"]]), transactions
    )
    return add_trade_direction(swaps.join(signers, "transaction_hash", "left")).select(
        UNIFIED_TRADE_COLUMNS
    )


def unified_trades(pool_trades: DataFrame, pair_trades: DataFrame) -> DataFrame:
    """Union pool and pair trades under a common schema, with ``dex`` identifying the source."""
    return pool_trades.select(UNIFIED_TRADE_COLUMNS).unionByName(pair_trades)
