"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainloom.sources.schemas import SOURCE_SCHEMAS

RELATIVE_TOLERANCE = 1e-7
ABSOLUTE_TOLERANCE = 1e-6


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by all non-float, non-nested columns and cast timestamps to naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    table = pa.table(columns, names=table.column_names)
    return table.sort_by(sort_keys) if sort_keys else table


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the sorted rows as dictionaries, with timestamps in naive UTC."""
    return _sort_rows(data).to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, with timestamps in naive UTC."""
    return [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]


def _find_mismatched_indices(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> list[int]:
    if pa.types.is_floating(actual.type) and pa.types.is_floating(expected.type):
        is_close = np.isclose(
            actual.to_numpy(),
            expected.to_numpy(),
            RELATIVE_TOLERANCE,
            ABSOLUTE_TOLERANCE,
        )
        both_null = actual.is_null().to_numpy() & expected.is_null().to_numpy()
        return np.flatnonzero(~(is_close | both_null)).tolist()
    if actual.equals(expected):
        return []
    pairs = enumerate(zip(actual.to_pylist(), expected.to_pylist()))
    return [
        i
        for i, (left, right) in pairs
        if left != right or type(left) is not type(right)
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"wanted {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        mismatches = _find_mismatched_indices(actual[name], expected[name])
        assert not mismatches, (
            f"{name} differs in {len(mismatches)} rows; it is {actual[name][mismatches[0]]}"
            f" in {expected.slice(mismatches[0], 1).to_pylist()[0]}"
        )


def list_parquet_files(directory: str | Path) -> set[Path]:
    """List Parquet files recursively. Spark never reuses file names, so a rewrite changes the set."""
    return {file for file in Path(directory).rglob("*.parquet") if file.is_file()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
