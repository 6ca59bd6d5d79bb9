"""Registry of all pools, discovered from their creation events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, struct

from chainloom.dex.events import LAYOUTS, decode_events
from chainloom.functions.chain import CHAIN_ORDER, chain_position
from chainloom.functions.times import DAY
from chainloom.operators.placement import broadcast_if_small
from chainloom.sources.tables import DatePartitionedTable, HashPartitionedTable
from chainloom.sources.window import DateWindow

POOL_ATTRIBUTES = [
    "factory_address",
    "token0_address",
    "token1_address",
    "fee_tier",
    "tick_spacing",
]


def decode_pool_creations(logs: DataFrame) -> DataFrame:
    """Decode PoolCreated events from any factory, dropping those with a null pool address."""
    events = decode_events(logs, LAYOUTS["PoolCreated"]).filter(isnotnull("pool"))
    return events.selectExpr(
        "pool AS pool_address",
        "emitter AS factory_address",
        "token0 AS token0_address",
        "token1 AS token1_address",
        "try_cast(fee AS INT) AS fee_tier",
        "try_cast(tick_spacing AS INT) AS tick_spacing",
        *CHAIN_ORDER,
    )


def count_daily_swaps(logs: DataFrame) -> DataFrame:
    """Count swaps per emitting contract and day, including unlisted pools."""
    return (
        decode_events(logs, LAYOUTS["Swap"])
        .groupBy(
            DAY.floor("block_timestamp").alias("block_timestamp"),
            col("emitter").alias("pool_address"),
        )
        .agg(count("*").alias("n_swaps"))
    )


class PoolRegistry:
    """Stored pools and their swap counts. Updates are idempotent and can run in any date order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._pools = HashPartitionedTable(
            spark, f"{path}/pools", ["pool_address"], shards=4
        )
        self._swap_counts = DatePartitionedTable(
            spark, f"{path}/swap_counts", ["pool_address"]
        )

    def update(self, logs: DataFrame, window: DateWindow) -> None:
        """Ingest the logs in ``window``, keeping the earliest creation event for each pool."""
        logs = window.apply(logs)
        creations = decode_pool_creations(logs)
        if self._pools.exists:
            existing_pools = self._pools.read().join(
                creations, "pool_address", "left_semi"
            )
            creations = creations.unionByName(existing_pools)
        first = min_by(struct(*POOL_ATTRIBUTES, *CHAIN_ORDER), chain_position()).alias(
            "first"
        )
        pools = (
            creations.groupBy("pool_address")
            .agg(first)
            .select("pool_address", "first.*")
        )
        self._pools.upsert(pools, ["pool_address"])
        self._swap_counts.replace_window(count_daily_swaps(logs), window)

    def pools(self, pool_whitelist: DataFrame) -> DataFrame:
        """Return one row per registered pool, with its whitelist status and total swap count."""
        listed = pool_whitelist.selectExpr(
            "lower(pool_address) AS pool_address", "true AS listed"
        )
        swap_counts = (
            self._swap_counts.read()
            .groupBy("pool_address")
            .agg(F.sum("n_swaps").alias("seen"))
        )
        return (
            self._pools.read()
            .join(broadcast_if_small(listed), "pool_address", "left")
            .join(swap_counts, "pool_address", "left")
            .selectExpr(
                "pool_address",
                *POOL_ATTRIBUTES,
                "block_timestamp AS created_at",
                "listed IS NOT NULL AS is_listed",
                "coalesce(seen, 0) AS n_swaps",
            )
        )
