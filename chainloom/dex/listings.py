"""Whitelist lookup tables with lowercase join keys and pool tokens in on-chain order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from chainloom.operators.placement import broadcast_if_small

TOKEN_ATTRIBUTES = ["symbol", "decimals", "is_stable"]

TOKEN_PAIR_COLUMNS = [
    f"{side}_{attr}"
    for side in ("token0", "token1")
    for attr in ("address", *TOKEN_ATTRIBUTES)
]


def normalize_token_whitelist(token_whitelist: DataFrame) -> DataFrame:
    """Return the token whitelist with lowercase addresses."""
    return token_whitelist.select(
        lower("token_address").alias("token_address"), *TOKEN_ATTRIBUTES
    )


def add_token_metadata(venues: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add each token's symbol, decimals and stablecoin flag to pools or pairs; null if unlisted."""
    tokens = broadcast_if_small(tokens)
    for side in ("token0", "token1"):
        metadata = tokens.toDF(
            *(f"{side}_{attr}" for attr in ("address", *TOKEN_ATTRIBUTES))
        )
        venues = venues.join(metadata, f"{side}_address", "left")
    return venues


def build_listed_pools(pool_whitelist: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return one row per listed pool, with metadata for both tokens.

    The whitelist lists a pool's tokens in arbitrary order, but events use the on-chain order, in
    which token0 has the smaller address.
    """
    pools = pool_whitelist.selectExpr(
        "lower(pool_address) AS pool_address",
        "pool_name",
        "fee_tier",
        "least(lower(token_a_address), lower(token_b_address)) AS token0_address",
        "greatest(lower(token_a_address), lower(token_b_address)) AS token1_address",
    )
    enriched = add_token_metadata(pools, tokens)
    return enriched.select("pool_address", "pool_name", "fee_tier", *TOKEN_PAIR_COLUMNS)


def filter_by_pools(
    df: DataFrame, pools: DataFrame, address_column: str = "address"
) -> DataFrame:
    """Keep rows whose ``address_column`` matches a ``pool_address`` in ``pools``, ignoring case."""
    pool_addresses = broadcast_if_small(
        pools.select(lower("pool_address").alias("_listed"))
    )
    return df.join(pool_addresses, lower(address_column) == col("_listed"), "left_semi")
