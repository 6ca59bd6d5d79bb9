"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), in plain SQL.

Each shard has many virtual nodes on a hash ring, and a key maps to the first node clockwise from
its hash. A shard accepts rows in a deterministic pseudorandom order until it reaches capacity.
Overflow rows are rerouted clockwise to the next node of a shard with spare capacity. Each iteration
fills at least one shard, and iterations after the first process only the few overflow rows.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from chainloom.llm.frames import store

RING_BITS = 62
RING_SIZE = 1 << RING_BITS

# The ring is broadcast, so its size is limited.
MAX_RING_NODES = 1 << 20

# Each shard's rows are ranked in ranges. Target number per shuffle partition, across all shards.
RANGES_PER_PARTITION = 16


def ring_position(*cols: Column | str) -> Column:
    """Hash the given columns to a position on the ring."""
    return shiftrightunsigned(xxhash64(*cols), 64 - RING_BITS)


def build_ring_nodes(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return each node's ``shard`` and ``position``. Adding shards never moves existing nodes."""
    shard = expr(f"int(id div {virtual_nodes})")
    node_index = col("id") % virtual_nodes
    nodes = spark.range(n_shards * virtual_nodes, numPartitions=1)
    return nodes.select(
        shard.alias("shard"), ring_position(shard, node_index).alias("position")
    )


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard. Capacities differ by at most one."""
    base_capacity, remainder = divmod(n_rows + ceil(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def _lookup_by_shard(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[shard]")


def _route_to_shards(df: DataFrame, nodes: DataFrame, cell_bits: int) -> DataFrame:
    """Add the ``shard`` of the first node at or after each row's ``position``.

    Each node owns the arc before it. The ring is split into equal-width cells, and each arc is
    exploded into the cells it overlaps. This turns the range lookup into an equi-join with one or
    two candidates per row.
    """
    ring_window = Window.partitionBy(lit(0)).orderBy("position", "shard")
    max_pos = F.max("position").over(Window.partitionBy(lit(0)))
    arcs = nodes.select(
        "shard",
        coalesce(lag("position").over(ring_window), max_pos - RING_SIZE).alias("after"),
        col("position").alias("until"),
    )
    shift = RING_BITS - cell_bits
    cell_range = sequence(shiftright("after", shift), shiftright("until", shift))
    cells = array_distinct(
        transform(cell_range, lambda cell: pmod(cell, 1 << cell_bits))
    )
    join_condition = expr(
        f"cell = shiftright(position, {shift})"
        f" AND pmod(until - position, {RING_SIZE}) < until - after"
    )
    arcs_by_cell = broadcast(store(arcs.withColumn("cell", explode(cells))))
    return df.join(arcs_by_cell, join_condition).select(*df.columns, "shard")


def _assign_requested_slots(routed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the rows in the given ranges, each with a candidate ``slot`` in its shard."""
    row_number = F.row_number().over(
        Window.partitionBy("shard", "piece").orderBy("turn")
    )
    joined = routed.join(broadcast(ranges), ["shard", "piece"])
    return joined.withColumn("slot", col("first") + row_number - 1)


def place_rows(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 1024,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up; without slack, the
    counts differ by at most one. Changing the number of shards reassigns close to the minimum
    number of rows. The result depends only on row values, not on their order or partitioning.
    ``df`` is scanned several times, so it should be materialized.

    Null keys are treated like any other key. Duplicate keys and duplicate rows each get their own
    slot and overflow normally. Text content is unrestricted, empty input gives empty output, and
    existing ``shard`` or ``slot`` columns are replaced.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise ValueError(
            f"need 1 to {MAX_RING_NODES} ring nodes, and no negative slack"
        )
    spark = df.sparkSession
    n_ranges = RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    range_bits = (n_ranges // n_shards).bit_length()
    cell_bits = (n_shards * virtual_nodes).bit_length()

    df = df.drop("shard", "slot")
    hashable_cols = [f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype]
    pending = df.select(
        struct("*").alias("row"),
        ring_position(key).alias("position"),
        ring_position(lit("turn"), *hashable_cols).alias("turn"),
    ).withColumn("piece", shiftright("turn", RING_BITS - range_bits))

    n_rows = df.count()
    capacities = compute_shard_capacities(n_rows, n_shards, slack)
    loads = [0] * n_shards
    results = []
    nodes = build_ring_nodes(spark, n_shards, virtual_nodes)
    capacity = _lookup_by_shard(capacities)
    for _ in range(n_shards):
        routed = _route_to_shards(
            pending, nodes.filter(_lookup_by_shard(loads) < capacity), cell_bits
        )
        end = _lookup_by_shard(loads) + F.sum("count").over(
            Window.partitionBy("shard").orderBy("piece")
        )
        ranges = store(
            routed.groupBy("shard", "piece")
            .count()
            .select(
                "shard", "piece", (end - col("count")).alias("first"), end.alias("end")
            )
        )
        accepted = _assign_requested_slots(
            routed, ranges.filter(col("first") < capacity)
        ).filter(col("slot") < capacity)
        results.append(accepted.select("row.*", "shard", "slot"))
        for shard, requested_load in (
            ranges.groupBy("shard").agg(F.max("end")).collect()
        ):
            loads[shard] = min(requested_load, capacities[shard])
        if sum(loads) == n_rows:
            return reduce(DataFrame.union, results)
        overflow = _assign_requested_slots(
            routed, ranges.filter(col("end") > capacity)
        ).filter(col("slot") >= capacity)
        pending = store(overflow.select(pending.columns))
    raise ValueError("the rows changed while they were being placed")
