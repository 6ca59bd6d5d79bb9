"""Split token transfers into signed legs, one for the sender and one for the receiver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lower, when

from chainloom.functions.chain import CHAIN_ORDER, LOG_KEY, is_live, to_whole_tokens
from chainloom.functions.exact import exact_sum
from chainloom.functions.times import DAY, Grain
from chainloom.operators.placement import broadcast_if_small

LEG_KEY = [*LOG_KEY, "direction"]

LEG_COLUMNS = [
    *LEG_KEY,
    *"block_number block_timestamp token_address address counterparty delta_raw amount".split(),
]

# Composite key identifying one address's balance in one token.
HOLDING_KEY = ["address", "token_address"]


def has_valid_quantity() -> Column:
    """Check whether a raw transfer's quantity consists of 1 to 38 ASCII digits."""
    return col("quantity").rlike(r"^[0-9]{1,38}\z")


def get_listed_transfers(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return deduplicated live transfers of listed tokens, joined with token metadata.

    ``sender`` and ``receiver`` are lowercase and nullable. An invalid ``quantity`` becomes null.
    """
    token_metadata = broadcast_if_small(
        tokens.select("token_address", "decimals", "is_stable")
    )
    parsed = transfers.filter(is_live()).select(
        *CHAIN_ORDER,
        lower("address").alias("token_address"),
        lower("from_address").alias("sender"),
        lower("to_address").alias("receiver"),
        when(has_valid_quantity(), col("quantity").cast("decimal(38, 0)")).alias(
            "quantity"
        ),
    )
    return parsed.join(token_metadata, "token_address").distinct()


def build_transfer_legs(listed_transfers: DataFrame) -> DataFrame:
    """Unpivot each transfer into an ``out`` leg for the sender and an ``in`` leg for the receiver.

    The two legs sum to zero. Legs with a null address are dropped.
    """
    legs = listed_transfers.selectExpr(
        *CHAIN_ORDER,
        "token_address",
        "decimals",
        "is_stable",
        """stack(2,
            'out', sender, receiver, 0 - quantity,
            'in', receiver, sender, quantity
        ) AS (direction, address, counterparty, delta_raw)""",
    )
    return legs.filter(isnotnull("address")).withColumn(
        "amount", to_whole_tokens("delta_raw")
    )


def balance_deltas(
    legs: DataFrame, watchlist: DataFrame, grain: Grain = DAY
) -> DataFrame:
    """Aggregate legs into net balance changes per watchlist address, token and time bucket.

    Unlike balances, deltas don't depend on earlier days, so any day can be recomputed on its own.
    Legs with a null quantity count as transfers but don't affect the sum.
    """
    bucket = grain.floor("block_timestamp").alias("block_timestamp")
    deltas = legs.groupBy(bucket, *HOLDING_KEY).agg(
        exact_sum("delta_raw").alias("delta_raw"), count("*").alias("n_transfers")
    )
    # Aggregate before joining so that hot keys such as routers don't skew the join.
    return deltas.join(watchlist, "address", "left_semi").select(deltas.columns)
