"""Compare wide-integer arithmetic with Python's arbitrary-precision integers."""

from itertools import product

import pytest
from pyspark.sql.functions import col

from chainloom.functions import exact
from tests.compare import records, to_sorted_tuples
from tests.made_up import make_df

MAX_DECIMAL = 10**38 - 1
BOUNDARY_VALUES = [
    0,
    1,
    -1,
    10**27 - 1,
    10**27,
    -(10**27),
    -(10**27) - 1,
    3 * 10**30 + 7,
    MAX_DECIMAL,
    -MAX_DECIMAL,
]


def narrowed(value):
    return value if abs(value) <= MAX_DECIMAL else None


def test_sums_are_null_only_if_final_total_overflows(spark):
    groups = [list(values) for values in product(BOUNDARY_VALUES, repeat=3)]
    groups += [
        [MAX_DECIMAL] * 50 + [-MAX_DECIMAL] * 49,
        [10**27 - 1] * 30 + [-MAX_DECIMAL, -(10**28)],
    ]
    rows = [
        (group_id, value)
        for group_id, values in enumerate(groups)
        for value in [*values, None]
    ]
    sums = (
        make_df(spark, "number INT, v DECIMAL(38, 0)", rows)
        .groupBy("number")
        .agg(exact.exact_sum("v").alias("direct"), exact.widened_sum("v").alias("w"))
        .select(
            "number",
            "direct",
            exact.narrow("w").alias("narrowed"),
            exact.is_zero("w").alias("is_zero"),
            exact.to_double("w").alias("approximate"),
        )
    )
    assert to_sorted_tuples(sums) == [
        (
            group_id,
            narrowed(total),
            narrowed(total),
            total == 0,
            pytest.approx(total, rel=1e-14),
        )
        for group_id, total in enumerate(map(sum, groups))
    ]


def test_all_null_input_sums_to_null_or_zero_depending_on_variant(spark):
    nulls = make_df(spark, "v DECIMAL(38, 0)", [(None,)])
    sums = nulls.select(exact.exact_sum("v"), exact.exact_sum_or_zero("v")).first()
    assert tuple(sums) == (None, 0)


def test_sums_and_differences_preserve_numeric_ordering(spark):
    pairs = make_df(
        spark,
        "a DECIMAL(38, 0), b DECIMAL(38, 0)",
        list(product(BOUNDARY_VALUES, repeat=2)),
    )
    results = pairs.withColumns({"x": exact.widen("a"), "y": exact.widen("b")}).select(
        "a",
        "b",
        exact.add("x", "y").alias("plus"),
        exact.subtract("x", "y").alias("minus"),
    )
    for row in records(results.withColumn("is_less", col("plus") < col("minus"))):
        a, b = int(row["a"]), int(row["b"])
        assert tuple(row["plus"].values()) == divmod(a + b, 10**27)
        assert tuple(row["minus"].values()) == divmod(a - b, 10**27)
        assert row["is_less"] == (b < 0)
