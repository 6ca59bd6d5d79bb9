"""Forward fill and gaps-and-islands helpers for bucketed time series.

Inputs have at most one row per key and time bucket, so each window partition is bounded by the
length of the history, regardless of the number of underlying events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from chainloom.functions.times import DAY, Grain


def table_min(df: DataFrame, value: Column | str) -> Column:
    """Return the minimum of ``value`` in ``df`` as a scalar subquery."""
    return df.agg(F.min(value)).scalar()


def table_max(df: DataFrame, value: Column | str) -> Column:
    """Return the maximum of ``value`` in ``df`` as a scalar subquery."""
    return df.agg(F.max(value)).scalar()


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    grain: Grain,
    end_time: Column,
    max_age: int | None = None,
    day_tasks: int | None = None,
) -> DataFrame:
    """Forward-fill each row into every bucket before its key's next row, through ``end_time``.

    ``time_col`` is set to the start of the bucket, and ``age`` is the number of buckets since the
    original row (0 for the row itself). If ``max_age`` is set, a row is carried forward by at most
    that many buckets. If ``day_tasks`` is set, the result has that many range partitions, sorted
    by day and keys. The sort happens before the rows are exploded into buckets.
    """
    bucket = grain.number(time_col)
    next_bucket = lead(bucket).over(Window.partitionBy(*keys).orderBy(time_col))
    age_limits = [next_bucket - bucket - 1, grain.number(end_time) - bucket]
    if max_age is not None:
        age_limits.append(lit(max_age))
    age_bounds = {"_youngest": lit(0), "_oldest": least(*age_limits).cast("int")}
    spans = df.withColumns(age_bounds)
    if day_tasks:
        sort_cols = ["_day", *keys, time_col]
        daily_spans = _split_spans_by_day(spans, time_col, grain).repartitionByRange(
            day_tasks, *sort_cols
        )
        spans = daily_spans.sortWithinPartitions(*sort_cols).drop("_day")
    return (
        spans.withColumn(
            "age", explode(when(col("_oldest") >= 0, sequence(*age_bounds)))
        )
        .withColumn(time_col, grain.shift(time_col, col("age")))
        .drop(*age_bounds)
    )


def _split_spans_by_day(spans: DataFrame, time_col: str, grain: Grain) -> DataFrame:
    """Explode each span into one row per ``_day`` it overlaps, clipping its ages to that day."""
    days = sequence(
        DAY.number(time_col), DAY.number(grain.shift(time_col, col("_oldest")))
    )
    buckets_per_day = DAY.value // grain.value
    age_at_midnight = (col("_day") * buckets_per_day - grain.number(time_col)).cast(
        "int"
    )
    return spans.withColumn(
        "_day", explode(when(col("_oldest") >= 0, days))
    ).withColumns(
        {
            "_youngest": greatest("_youngest", age_at_midnight),
            "_oldest": least("_oldest", age_at_midnight + buckets_per_day - 1),
        }
    )


def zero_if_filled(value_col: str) -> Column:
    """Return ``value_col`` for original rows and 0 for rows added by :func:`fill_forward`."""
    return expr(f"IF(age = 0, {value_col}, 0)")


def island_id(keys: Sequence[str], time_col: str, grain: Grain) -> Column:
    """Return an ID for each run of consecutive buckets, unique within a key."""
    return grain.number(time_col) - row_number().over(
        Window.partitionBy(*keys).orderBy(time_col)
    )
