"""Exact ranks, medians and top-N rows for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from chainloom.operators.bands import count_by_bucket, quantile_buckets
from chainloom.operators.ordered import OrderedRows, group_sum, running_sum
from chainloom.operators.placement import prepare_lookup
from chainloom.sources.scratch import materialize

TOP_ROWS_SALTS = 256


def with_rank_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, unique: str
) -> DataFrame:
    """Add counts of the group's rows with a lower and a higher ``value_col``, and the group size.

    The new columns are ``n_below``, ``n_above`` and ``n_ranked``. ``unique`` is a tiebreaker column
    that identifies rows within a group, so even a very large tie can be split across tasks.
    """
    one = lit(1)
    ranked_df = (
        OrderedRows.of(df, keys, [value_col, unique])
        .measure(_place=running_sum(one), n_ranked=group_sum(one))
        .by_leading_order()
        .measure(_place_in_tie=running_sum(one), _tied=group_sum(one))
        .rows
    )
    n_below = col("_place") - col("_place_in_tie")
    n_above = col("n_ranked") - n_below - col("_tied")
    return ranked_df.select(
        *df.columns, n_below.alias("n_below"), n_above.alias("n_above"), "n_ranked"
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per group as ``output_col``.

    Nulls are ignored, and groups with only nulls are omitted. The median of an even number of
    values is the mean of the middle two. Unlike Spark's built-in exact median, this does not hold
    all of a group's values in one task's memory.
    """
    counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    ordered = OrderedRows.of(counts, keys, [value_col])
    cumulative_counts = ordered.measure(
        through=running_sum("copies"), total=group_sum("copies")
    ).rows
    median_rows = cumulative_counts.filter(
        "2 * through >= total AND 2 * (through - copies) <= total"
    )
    return median_rows.groupBy(*keys).agg(avg(value_col).alias(output_col))


def large_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute :func:`exact_medians` for large groups in a materialized table, excluding null keys.

    Bucket counts locate the quantile buckets that contain each group's median, and only the rows
    in those buckets are shuffled.
    """
    non_null_df = df.filter(isnotnull(value_col))
    bucketed_df = non_null_df.withColumn(
        "_band", *quantile_buckets(non_null_df, [value_col])
    )
    median_buckets = (
        count_by_bucket(bucketed_df, keys, "_band")
        .filter("2 * (below_band + in_band) >= in_group AND 2 * below_band <= in_group")
        .withColumn("skipped", F.min("below_band").over(Window.partitionBy(*keys)))
    )
    candidates = bucketed_df.join(prepare_lookup(median_buckets), [*keys, "_band"])
    counts = candidates.groupBy(*keys, value_col, "skipped", "in_group").agg(
        count("*").alias("copies")
    )
    ordered = OrderedRows.of(materialize(counts), keys, [value_col])
    median_rows = ordered.measure(through=running_sum("copies")).rows.filter(
        "2 * (skipped + through) >= in_group AND 2 * (skipped + through - copies) <= in_group"
    )
    return median_rows.groupBy(*keys).agg(avg(value_col).alias(output_col))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    unique: str,
    size: int,
) -> DataFrame:
    """Return the top ``size`` rows per group by ``order_by``, then ``unique``, with their ``rank``.

    A first pass takes the top rows per salted key, which bounds each group's size in the final pass.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by, unique)
        )
        return candidates.withColumn("rank", rank).filter(col("rank") <= size)

    salt = pmod(xxhash64(unique), lit(TOP_ROWS_SALTS))
    return take_top_n(take_top_n(df, *keys, salt), *keys)
