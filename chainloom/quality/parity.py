"""Daily reconciliation of two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, to_json, xxhash64
from pyspark.sql.types import AtomicType

from chainloom.functions.times import utc_date

_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}


def _row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Compute a 64-bit row hash. Includes null indicators because Spark's hash skips nulls."""
    parts = []
    for column in columns:
        is_atomic = isinstance(df.schema[column].dataType, AtomicType)
        parts += [
            isnull(column),
            col(column) if is_atomic else to_json(column, _EXACT_JSON),
        ]
    return xxhash64(*parts).cast("decimal(19, 0)")


def compare_tables(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    ignore: Sequence[str] = ("inserted_at",),
    time_column: str = "block_timestamp",
) -> DataFrame:
    """Return both tables' row counts and checksums, and missing/changed key counts, per UTC date.

    Every key is compared within its date. Only keys and row hashes are shuffled. Each checksum is
    a sum of row hashes, so it doesn't depend on row order or file layout.
    """
    columns = sorted(set(left.columns) - set(ignore))
    if mismatched := set(columns) ^ (set(right.columns) - set(ignore)):
        raise ValueError(
            f"columns in only one of the tables: {', '.join(sorted(mismatched))}"
        )
    day = utc_date(time_column).alias("block_date")
    hashes = [
        df.select(day, struct(*key).alias("key"), _row_hash(df, columns).alias(version))
        for version, df in (("v1", left), ("v2", right))
    ]
    key_stats = (
        hashes[0]
        .unionByName(hashes[1], allowMissingColumns=True)
        .groupBy("block_date", "key")
        .agg(
            *map(
                expr,
                [
                    "count(v1) AS n1",
                    "count(v2) AS n2",
                    "sum(v1) AS h1",
                    "sum(v2) AS h2",
                ],
            )
        )
    )
    is_match = "n1 = n2 AND h1 = h2"
    return key_stats.groupBy("block_date").agg(
        expr("sum(n1) AS rows_v1"),
        expr("sum(n2) AS rows_v2"),
        expr("count_if(n2 = 0) AS only_v1"),
        expr("count_if(n1 = 0) AS only_v2"),
        expr(f"count_if(n1 > 0 AND n2 > 0 AND NOT ({is_match})) AS n_changed"),
        expr(f"every({is_match}) AS is_equal"),
        expr("string(sum(h1)) AS checksum_v1"),
        expr("string(sum(h2)) AS checksum_v2"),
    )
