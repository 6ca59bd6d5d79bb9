"""Data distribution helpers: size-checked broadcasts, Bloom filters and repartitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from chainloom.sources.files import SMALL_TABLE_ROWS, is_small
from chainloom.sources.scratch import materialize

# Bloom filter size in 64-bit words. Gives a false positive rate of about 1% at ten million keys.
BLOOM_FILTER_WORDS = 1 << 21

# Number of rows, at a few hundred bytes each, that a task can sort or aggregate without spilling.
ROWS_PER_TASK = 400_000


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Add a broadcast hint if both ``df`` and its input files are small.

    Use on materialized tables and on filters, projections, aggregations and key lookups over
    them, since those never have more rows than their input files. Larger DataFrames are returned
    without a hint and use a shuffle join, where adaptive query execution (AQE) handles skew.
    """
    return broadcast(df) if is_small(df, max_rows) else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as the lookup side of a many-to-one join that may be skewed.

    Once materialized, its size is known, so it can be broadcast if small. Otherwise it enters the
    join through a plain shuffle, which AQE skew join optimization requires: AQE cannot split a
    skewed partition when one side comes directly from an aggregation on the join key.
    """
    return broadcast_if_small(materialize(df))


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the rows whose ``key`` is in ``keys_df``, plus a few false positives.

    Use before a join in which most rows of ``df`` have no match. The keys are broadcast as a Bloom
    filter, so ``df`` is not shuffled. The filter never exceeds ``BLOOM_FILTER_WORDS`` rows; more
    keys only raise the false positive rate.
    """
    word_index = pmod(xxhash64(key), lit(BLOOM_FILTER_WORDS))
    bit_positions = (
        f"int(shiftright(xxhash64({key}), {shift}) & 63)" for shift in (40, 46, 52)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
    bloom_filter = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == col("filter_word")) & (
        mask.bitwiseAND(col("filter_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def get_partition_count(df: DataFrame, n_rows: int = 0) -> int:
    """Return the configured shuffle partition count, increased if needed to fit ``n_rows``."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, -(-n_rows // ROWS_PER_TASK))


def repartition_by_keys(df: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Hash-partition by ``keys`` into all shuffle partitions, or more to fit ``n_rows`` rows.

    Use before an operation that expands ``df`` to ``n_rows`` rows, where AQE would otherwise size
    the tasks for the small input. Later aggregations and windows on these keys need no further
    shuffle.
    """
    return df.repartition(get_partition_count(df, n_rows), *keys)
