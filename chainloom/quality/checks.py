"""Declarative column-level data quality checks."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    shiftright,
    substring,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from chainloom.functions.times import HOUR
from chainloom.operators.placement import broadcast_if_small
from chainloom.session import map_concurrently
from chainloom.sources.scratch import materialize

_FAILURES_SCHEMA = "column_name STRING, check_name STRING, n_failures BIGINT"


@dataclass(frozen=True)
class TableChecks:
    """Column constraints for one table.

    ``not_null`` counts null values, ``unique`` counts values that occur more than once, and
    ``accepted_values`` counts distinct values outside the allowed set. ``relationships`` maps a
    column to a parent table and column, and counts distinct orphaned values, ignoring case.
    """

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[object]] = field(default_factory=dict)
    relationships: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def listed(self) -> list[tuple[str, str]]:
        """Return a (column, check name) pair for every check."""
        return [
            (column, check)
            for check, columns in vars(self).items()
            for column in columns
        ]


def _count(violations: DataFrame, column: str, check: str) -> DataFrame:
    return violations.select(
        lit(column).alias("column_name"),
        lit(check).alias("check_name"),
        count(column).alias("n_failures"),
    )


def _bitmap_position(column: str, dtype: DataType) -> tuple[Column, Column]:
    """Map a value to its (word, bit) position in a sparse bitmap of 64-bit words.

    Equal values map to the same position. Keys that differ only in their last two digits, or in
    their hour, usually share a word.
    """
    value = col(column)
    if dtype == StringType():
        prefix = substring(value.cast("binary"), 1, octet_length(value) - 2)
        suffix = substring(value, -2, 2)
        tens = F.ascii(suffix)
        ones = F.ascii(substring(suffix, 2, 1))
        word = xxhash64(prefix, shiftright(tens, 2), shiftright(ones, 4))
        return word, tens % 4 * 16 + ones % 16
    if (
        isinstance(dtype, StructType)
        and dtype.fields
        and dtype[-1].dataType == TimestampType()
    ):
        *key_fields, timestamp = (value[name] for name in dtype.names)
        hour = coalesce(HOUR.number(timestamp), lit(0))
        return xxhash64(*key_fields, shiftright(hour, 6)), hour.bitwiseAND(63).cast(
            "int"
        )
    return xxhash64(value), lit(0)


def _find_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Return every occurrence of each duplicated value, plus a few false positives.

    A bitmap word has no duplicates if its set-bit count equals its row count. Only the words are
    shuffled for this test, and the column is rescanned only if some word has a collision.
    """
    word, bit = _bitmap_position(column, df.select(column).schema[0].dataType)
    positions = df.filter(isnotnull(column)).select(
        column, word.alias("_word"), bit.alias("_bit")
    )
    has_collision = expr(
        "bit_count(bit_or(shiftleft(1L, _bit))) < count(*) AS _falls_short"
    )
    words = positions.groupBy("_word").agg(has_collision)
    candidate_words = materialize(words.filter("_falls_short").select("_word"))
    if candidate_words.isEmpty():
        return positions.limit(0)
    return positions.join(broadcast_if_small(candidate_words), "_word", "left_semi")


def _count_failures(
    df: DataFrame, checks: TableChecks, tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield failure counts for one table's checks. All not-null checks share a single scan."""
    if checks.not_null:
        # Predicate pushdown lets the reader skip row groups whose statistics show no nulls.
        null_rows = df.filter(reduce(or_, map(isnull, checks.not_null)))
        counts = null_rows.select(
            [count_if(isnull(name)).alias(name) for name in checks.not_null]
        )
        per_column = counts.unpivot([], None, "column_name", "n_failures")
        yield per_column.withColumn("check_name", lit("not_null"))
    for column in checks.unique:
        value_counts = (
            _find_duplicate_candidates(df, column)
            .groupBy(column)
            .agg(count("*").alias("_copies"))
        )
        yield _count(value_counts.filter("_copies > 1"), column, "unique")
    for column, accepted in checks.accepted_values.items():
        invalid_values = (
            df.select(column).filter(~col(column).isin(*accepted)).distinct()
        )
        yield _count(invalid_values, column, "accepted_values")
    for column, (parent, parent_column) in checks.relationships.items():
        parent_keys = tables[parent].select(lower(parent_column).alias(column))
        child_keys = df.select(lower(column).alias(column)).distinct()
        yield _count(
            child_keys.join(parent_keys, column, "left_anti"), column, "relationships"
        )


def run_checks(
    tables: Mapping[str, DataFrame], checks: Mapping[str, TableChecks]
) -> DataFrame:
    """Check all tables concurrently and return ``n_failures`` and ``passed`` for each check.

    Checks on a table missing from ``tables`` fail with a null failure count.
    """
    spark = next(iter(tables.values())).sparkSession

    def check_table(name: str) -> DataFrame:
        if name in tables:
            results = reduce(
                DataFrame.unionByName,
                _count_failures(tables[name], checks[name], tables),
            )
        else:
            unevaluated = [(*check, None) for check in checks[name].listed()]
            results = spark.createDataFrame(unevaluated, _FAILURES_SCHEMA)
        return materialize(results.withColumn("table_name", lit(name)))

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, check_table, checks)
    ).selectExpr(
        "table_name",
        "column_name",
        "check_name",
        "n_failures",
        "n_failures <=> 0 AS passed",
    )
