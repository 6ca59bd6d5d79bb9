"""Data catalogue of the stored model tables for downstream consumers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField

from chainloom.plans.warehouse import MODEL_TABLES, Warehouse

_COLUMN_METADATA_SCHEMA = """
    table_name STRING, column_name STRING, data_type STRING, description STRING,
    checks ARRAY<STRING>, layout STRING
"""


def _get_column_metadata(table_name: str, column: StructField) -> tuple:
    model = MODEL_TABLES[table_name]
    checks = sorted(
        check for name, check in model.checks.listed() if name == column.name
    )
    layouts = {"block_timestamp": "partition"} | dict.fromkeys(
        model.cluster_by, "cluster"
    )
    data_type = column.dataType.simpleString()
    description = column.metadata.get("comment")
    return (
        table_name,
        column.name,
        data_type,
        description,
        checks,
        layouts.get(column.name),
    )


def _count_nulls(table_name: str, df: DataFrame) -> DataFrame:
    null_count_exprs = (
        f"count_if({column} IS NULL) AS {column}" for column in df.columns
    )
    counts = df.selectExpr("count(*) AS n_rows", *null_count_exprs)
    return counts.unpivot("n_rows", None, "column_name", "n_nulls").withColumn(
        "table_name", lit(table_name)
    )


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return one row per model column with its type, description, checks, layout and null count."""
    tables = {name: warehouse.read(name) for name in MODEL_TABLES}
    metadata_rows = [
        _get_column_metadata(name, column)
        for name, df in tables.items()
        for column in df.schema
    ]
    null_counts = reduce(
        DataFrame.union, (_count_nulls(name, df) for name, df in tables.items())
    )
    column_metadata = warehouse.spark.createDataFrame(
        metadata_rows, _COLUMN_METADATA_SCHEMA
    )
    return column_metadata.join(null_counts, ["table_name", "column_name"])
