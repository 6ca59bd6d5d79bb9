"""Token holdings, valuation and ownership of concentrated liquidity positions."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lead,
    lit,
    lower,
    max_by,
    nullif,
    struct,
    when,
)

from chainloom.dex.events import LAYOUTS, EventLayout, decode_events
from chainloom.dex.listings import filter_by_pools
from chainloom.dex.swaps import resolve_event_signers
from chainloom.functions import exact
from chainloom.functions.chain import (
    CHAIN_ORDER,
    LOG_KEY,
    ZERO_ADDRESS,
    chain_position,
    is_live,
    to_whole_tokens,
)
from chainloom.operators.asof import asof_join
from chainloom.operators.ordered import up_to_row
from chainloom.operators.placement import prepare_lookup
from chainloom.sources.scratch import materialize

# Tick t corresponds to the price TICK_BASE^t. Pools only accept ticks in [-MAX_TICK, MAX_TICK].
TICK_BASE = 1.0001
MAX_TICK = 887272

POSITION_KEY = ["pool_address", "provider", "tick_lower", "tick_upper"]
HOLDING_COLUMNS = ["amount0", "amount1", "side", "value_usd"]

# Maps each event that modifies a position to the column prefix for its token amounts.
EVENT_AMOUNT_PREFIXES = {
    "Mint": "deposited",
    "Burn": "withdrawn",
    "Collect": "collected",
}


def _is_complete(layout: EventLayout) -> Column:
    return reduce(and_, map(isnotnull, layout.fields), col("event_name") == layout.name)


def build_positions(
    logs: DataFrame, transactions: DataFrame, pools: DataFrame
) -> DataFrame:
    """Return one row per listed pool, provider and tick range, with exact totals in raw units.

    Most positions are owned on chain by a single manager contract, so the transaction signer is
    used as the provider when known. Events with an undecodable field are dropped. Liquidity can be
    negative when a position's history predates the input data.
    """
    layouts = [LAYOUTS[event] for event in EVENT_AMOUNT_PREFIXES]
    events = materialize(
        decode_events(filter_by_pools(logs, pools), *layouts)
        .filter(reduce(or_, map(_is_complete, layouts)))
        .filter(col("tick_lower").between(-MAX_TICK, MAX_TICK))
        .filter(col("tick_upper").between(-MAX_TICK, MAX_TICK))
    )
    with_signers = events.join(
        resolve_event_signers(events, transactions), "transaction_hash", "left"
    )
    amount_exprs = {
        f"{prefix}{token_index}": f"IF(event_name = '{event}', amount{token_index}, 0)"
        for event, prefix in EVENT_AMOUNT_PREFIXES.items()
        for token_index in (0, 1)
    }
    changes = with_signers.selectExpr(
        "emitter AS pool_address",
        "coalesce(initiator, owner) AS provider",
        "int(tick_lower) AS tick_lower",
        "int(tick_upper) AS tick_upper",
        "block_timestamp",
        "coalesce(IF(event_name = 'Burn', 0 - liquidity, liquidity), 0) AS liquidity",
        *(f"{expr} AS {name}" for name, expr in amount_exprs.items()),
    )
    totals = changes.groupBy(POSITION_KEY).agg(
        *(exact.exact_sum(name).alias(name) for name in ("liquidity", *amount_exprs)),
        count("*").alias("n_events"),
        F.min("block_timestamp").alias("first_event_at"),
        F.max("block_timestamp").alias("last_event_at"),
    )
    return totals.withColumn("is_open", col("liquidity") > 0)


def get_latest_pool_states(
    swaps: DataFrame, pools: DataFrame, token_prices: DataFrame
) -> DataFrame:
    """Return the latest raw price and token USD prices for each pool with both tokens listed."""
    states = (
        swaps.filter("price_raw > 0")
        .groupBy("pool_address")
        .agg(max_by("price_raw", chain_position()).alias("price"))
        .join(pools.dropna(subset=["token0_symbol", "token1_symbol"]), "pool_address")
    )
    usd_prices = token_prices.groupBy("token_address").agg(
        max_by("price_usd", "block_timestamp")
    )
    for side in ("token0", "token1"):
        states = states.join(
            usd_prices.toDF(f"{side}_address", f"{side}_usd"), f"{side}_address", "left"
        )
    return states


def _open(positions: DataFrame) -> DataFrame:
    return positions.filter("is_open AND tick_lower < tick_upper")


def _with_holdings(ranges: DataFrame, pool_states: DataFrame) -> DataFrame:
    """Add the token amounts and USD value of each tick range at its pool's latest price.

    A range holds only token0 when the price is below it and only token1 when the price is above it.
    The ``side`` column indicates which tokens are held.
    """
    holdings = ranges.join(prepare_lookup(pool_states), "pool_address").selectExpr(
        "*",
        f"pow({TICK_BASE}D, tick_lower / 2) AS root_lower",
        f"pow({TICK_BASE}D, tick_upper / 2) AS root_upper",
        "least(greatest(sqrt(price), root_lower), root_upper) AS root",
        "double(liquidity) * (1 / root - 1 / root_upper) AS raw0",
        "double(liquidity) * (root - root_lower) AS raw1",
        """CASE root WHEN root_lower THEN 'token0' WHEN root_upper THEN 'token1' ELSE 'both' END
            AS side""",
    )
    amounts = {
        f"amount{n}": to_whole_tokens(f"raw{n}", f"token{n}_decimals") for n in (0, 1)
    }
    value_usd = F.expr("amount0 * token0_usd + amount1 * token1_usd")
    return holdings.withColumns(amounts).withColumn("value_usd", value_usd)


def compute_position_values(positions: DataFrame, pool_states: DataFrame) -> DataFrame:
    """Value open positions at their pool's latest price.

    ``impermanent_loss`` compares a position's current holdings plus withdrawals with the value of
    holding the deposited tokens instead. Fees are excluded.
    """
    return _with_holdings(_open(positions), pool_states).selectExpr(
        *POSITION_KEY,
        *HOLDING_COLUMNS,
        """try_divide(
            (raw0 + withdrawn0) * price + raw1 + withdrawn1, deposited0 * price + deposited1
        ) - 1 AS impermanent_loss""",
    )


def compute_liquidity_depth(positions: DataFrame, pool_states: DataFrame) -> DataFrame:
    """Compute each pool's liquidity between adjacent position boundaries, like order book depth.

    A position adds liquidity at its lower tick and removes it at its upper tick. After aggregation,
    a pool has at most one row per tick, regardless of how many positions it has.
    """
    tick_deltas = (
        _open(positions)
        .selectExpr("*", "stack(2, tick_lower, 1, tick_upper, -1) AS (tick, step)")
        .groupBy("pool_address", col("tick").alias("tick_lower"))
        .agg(
            F.sum("step").alias("step"),
            exact.widened_sum("step * liquidity").alias("added"),
        )
    )
    tick_window = Window.partitionBy("pool_address").orderBy("tick_lower")
    levels = tick_deltas.withColumns(
        {
            "tick_upper": lead("tick_lower").over(tick_window),
            "n_positions": F.sum("step").over(up_to_row(tick_window)),
            "total": exact.wide_sum("added", up_to_row(tick_window)),
        }
    )
    ranges = levels.filter("n_positions > 0").withColumn(
        "liquidity", exact.narrow("total")
    )
    return _with_holdings(ranges, pool_states).select(
        "pool_address",
        "tick_lower",
        "tick_upper",
        "n_positions",
        "liquidity",
        *HOLDING_COLUMNS,
    )


def classify_provider_stances(
    positions: DataFrame, pool_states: DataFrame
) -> DataFrame:
    """Classify each provider's market stance from their open positions.

    In a pool with exactly one stablecoin, a position holding only the stablecoin is a bid: it buys
    the other token as it falls, supporting its price. A position holding only the other token is an
    ask. The stance is ``bull`` with more bids than asks, ``bear`` with fewer, else ``neutral``.
    """
    is_one_sided = "side <> 'both' AND token0_is_stable <> token1_is_stable"
    holds_stable = "IF(side = 'token0', token0_is_stable, token1_is_stable)"
    providers = (
        _with_holdings(_open(positions), pool_states)
        .groupBy("provider")
        .agg(
            count("*").alias("n_positions"),
            count_distinct("pool_address").alias("n_pools"),
            F.expr("count_if(side = 'both') AS n_two_sided"),
            F.expr(f"count_if({is_one_sided} AND {holds_stable}) AS n_bids"),
            F.expr(f"count_if({is_one_sided} AND NOT {holds_stable}) AS n_asks"),
            F.sum("value_usd").alias("value_usd"),
        )
    )
    stance = "IF(n_bids = n_asks, 'neutral', IF(n_bids > n_asks, 'bull', 'bear'))"
    return providers.withColumn("stance", F.expr(stance))


def resolve_position_owners(transfers: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the current owner, pool and tick range of each position NFT.

    NFT transfers don't identify the position, so each NFT is matched to the last pool Mint event
    that precedes its minting in the same transaction.
    """
    nft_transfers = (
        transfers.filter(
            is_live() & F.expr("event_type = 'ERC-721' AND token_id IS NOT NULL")
        )
        .select(
            *CHAIN_ORDER,
            lower("address").alias("nft_address"),
            "token_id",
            lower("to_address").alias("receiver"),
            (lower("from_address") == ZERO_ADDRESS).alias("is_minting"),
        )
        .dropDuplicates(LOG_KEY)
    )
    transfer = struct(*CHAIN_ORDER, "receiver")
    nfts = (
        nft_transfers.groupBy("nft_address", "token_id")
        .agg(
            F.max(transfer).alias("last"),
            F.min(when(col("is_minting"), transfer)).alias("minting"),
            count("*").alias("n_transfers"),
        )
        .select(
            "nft_address",
            "token_id",
            nullif("last.receiver", lit(ZERO_ADDRESS)).alias("owner"),
            col("last.block_timestamp").alias("owned_since"),
            col("minting.receiver").alias("minted_to"),
            "n_transfers",
            "minting.transaction_hash",
            "minting.log_index",
        )
    )
    mints = decode_events(logs, LAYOUTS["Mint"]).selectExpr(
        *LOG_KEY,
        "emitter AS pool_address",
        "try_cast(tick_lower AS INT) AS tick_lower",
        "try_cast(tick_upper AS INT) AS tick_upper",
    )
    matched = asof_join(
        nfts, mints, ["transaction_hash"], "log_index", ["token_id"], strict=True
    )
    return matched.drop(*LOG_KEY)
