"""Approximate distinct trader counts per pool, using mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
)

from chainloom.functions.times import utc_date
from chainloom.operators.ordered import up_to_row

# 2^14 HyperLogLog registers of one byte each, for a standard error of 0.8%.
SKETCH_BITS = 14


def build_daily_trader_sketches(trades: DataFrame) -> DataFrame:
    """Return the exact swap count and a HyperLogLog sketch of traders for each pool and day."""
    return (
        trades.filter(isnotnull("trader"))
        .groupBy("pool_address", utc_date("block_timestamp").alias("block_date"))
        .agg(
            count("*").alias("n_swaps"),
            hll_sketch_agg("trader", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_traders(sketches: DataFrame) -> DataFrame:
    """Estimate each pool's daily and cumulative distinct traders over the days in ``sketches``."""
    window = up_to_row(Window.partitionBy("pool_address").orderBy("block_date"))
    return sketches.select(
        "pool_address",
        "block_date",
        "n_swaps",
        hll_sketch_estimate("sketch").alias("traders_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
            "traders_to_date"
        ),
    )
