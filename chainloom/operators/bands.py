"""Quantile bucketing, used to rank large groups with bucket counts and small per-bucket sorts.

Bucket boundaries are approximate quantiles. They only affect load balancing: the ranks are exact
for any choice of boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    count,
    get,
    lit,
    percentile_approx,
    when,
)

from chainloom.operators.ordered import unbounded_frame, up_to_row

N_SPLITS = 127
QUANTILE_ACCURACY = 1000


def quantile_buckets(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    """Return a bucket index expression for each numeric column, non-decreasing in its value.

    Odd-numbered buckets hold a single distinct value, and every frequent value gets its own.
    """
    probabilities = [i / (N_SPLITS + 1) for i in range(1, N_SPLITS + 1)]
    quantiles = df.select(
        [percentile_approx(col, probabilities, QUANTILE_ACCURACY) for col in cols]
    )
    return [
        _band(F.col(col), splits or [0]) for col, splits in zip(cols, quantiles.first())
    ]


def _band(value: Column, sorted_splits: Sequence[float]) -> Column:
    splits = array_distinct(lit(sorted_splits))

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get(splits, index + step - 1) < value, index + step).otherwise(
            index
        )

    steps = [1 << power for power in reversed(range(len(sorted_splits).bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        binary_search_step,
        lambda index: 2 * index + when(get(splits, index) == value, 1).otherwise(0),
    )


def count_by_bucket(
    df: DataFrame, group_keys: Sequence[str], bucket_col: str
) -> DataFrame:
    """Return row counts for each group and bucket.

    ``in_band`` counts the bucket, ``below_band`` all lower buckets, and ``in_group`` the group.
    """
    bucket_window = Window.partitionBy(*group_keys).orderBy(bucket_col)
    counts = df.groupBy(*group_keys, bucket_col).agg(count("*").alias("in_band"))
    return counts.withColumns(
        {
            "below_band": F.sum("in_band").over(up_to_row(bucket_window))
            - F.col("in_band"),
            "in_group": F.sum("in_band").over(unbounded_frame(bucket_window)),
        }
    )
