"""Partitioned Parquet tables with idempotent partition overwrites and upserts.

All writes use Spark's own writer in append or dynamic partition overwrite mode. New files are
staged and swapped in when the job commits, so a failed job leaves existing data unchanged. A table
is never created in a directory with unrelated files. Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, raise_error, when, xxhash64
from pyspark.sql.types import DataType, DateType, IntegerType, StructField, StructType

from chainloom.functions.times import utc_date
from chainloom.sources.files import RemotePath, is_small
from chainloom.sources.journal import Journal
from chainloom.sources.scratch import materialize
from chainloom.sources.window import DAY_COLUMN, DateWindow

_SCHEMA_FOLDER = "_schema"

# Parquet v2 delta-encodes sorted ids, and zstd halves the size of hex strings.
_FILE_FORMAT = {"compression": "zstd", "parquet.writer.version": "v2"}


class PartitionedTable:
    """A Parquet table with one partition column, sorted by ``cluster_by`` within each file.

    The schema is stored alongside the data, so an empty table is still readable and columns can
    be added without rewriting files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_field: StructField,
        partition_expr: Column,
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition = partition_field
        self._partition_value = partition_expr
        self._cluster_by = list(cluster_by)
        self._schemas = Journal(spark, f"{path}/{_SCHEMA_FOLDER}")

    @property
    def schema(self) -> StructType | None:
        """The stored schema, or None if the table has never been written."""
        record = self._schemas.latest()
        return StructType.fromJson(record) if record else None

    @property
    def exists(self) -> bool:
        """Whether the table has been created, even if it is empty."""
        return self.schema is not None

    def set_schema(self, schema: StructType) -> None:
        """Store the schema that subsequent reads apply to all data files."""
        stored_schema = self.schema
        if (
            stored_schema is None
            or stored_schema.simpleString() != schema.simpleString()
        ):
            self._schemas.append(schema.toNullable().jsonValue())

    @property
    def description(self) -> str | None:
        """The table comment, or None if it has not been set."""
        return (self._schemas.latest() or {}).get("comment")

    def describe(self, description: str, comments: Mapping[str, str]) -> None:
        """Store the table description and column comments with the schema."""
        record = self._schemas.latest()
        fields = [
            field | {"metadata": {"comment": comments[field["name"]]}}
            for field in record["fields"]
        ]
        if (
            updated_record := record | {"fields": fields, "comment": description}
        ) != record:
            self._schemas.append(updated_record)

    def read(self) -> DataFrame:
        """Read the entire table."""
        return self._read_folders([self.path])

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the partitions with the given partition values."""
        return self._read_folders(self._folders_of(values))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to."""
        values = df.select(self._partition_value).distinct().collect()
        return self.read_partitions(value for (value,) in values)

    def replace(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the table's data and schema with ``df``.

        Pass ``rebalance=False`` to skip the shuffle if ``df`` is already evenly distributed.
        """
        if not self.exists:
            self._create(df.schema)
        self._overwrite(
            self._partitioned(df), self._folders(lambda value: True), rebalance
        )
        self.set_schema(df.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions that have rows in ``df``."""
        self._require_schema(df.schema)
        self._write(self._partitioned(df), "overwrite")

    def replace_only(self, df: DataFrame, values: Iterable[object]) -> None:
        """Overwrite the given partitions with ``df``, truncating any that receive no rows."""
        self._require_schema(df.schema)
        self._overwrite(self._partitioned(df), self._folders_of(values), rebalance=True)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for duplicates."""
        self._require_schema(df.schema)
        self._write(self._partitioned(df), "append")

    def missing(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return one row per key not yet in the table. Each key must map to a single partition."""
        deduped_df = df.dropDuplicates(list(key))
        if not self.exists:
            return deduped_df
        existing_df = self.read_partitions_of(df)
        if is_small(df):
            # Broadcast a small batch so the existing keys are scanned without a full shuffle.
            existing_df = existing_df.join(
                broadcast(df.select(*key)), list(key), "left_semi"
            )
        return deduped_df.join(existing_df, list(key), "left_anti").select(df.columns)

    def insert_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the rows returned by :meth:`missing`."""
        self.append(self.missing(df, key))

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert ``df``, replacing all existing rows with a matching key.

        Each key must map to a single partition, as only the partitions in ``df`` are rewritten.
        """
        if self.exists:
            df = materialize(df)
            unchanged_df = self.read_partitions_of(df).join(df, list(key), "left_anti")
            df = df.unionByName(unchanged_df)
        self.replace_partitions(df)

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read folders by path. Unlike a partition filter, this avoids listing other partitions."""
        schema = self.schema
        if schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(null_columns).limit(0)
        data_fields = [field for field in schema if field.name != self._partition.name]
        reader = self.spark.read.schema(StructType([*data_fields, self._partition]))
        return (
            reader.option("basePath", self.path).parquet(*folders).select(schema.names)
        )

    def _create(self, schema: StructType) -> None:
        if any(
            name != _SCHEMA_FOLDER
            for name in RemotePath(self.spark, self.path).children()
        ):
            raise FileExistsError(
                f"{self.path} holds files that are not a table of this library"
            )
        self.set_schema(schema)

    def _require_schema(self, schema: StructType) -> None:
        stored_schema = self.schema
        if stored_schema is None:
            self._create(schema)
        elif _column_types(stored_schema) != _column_types(schema):
            raise ValueError(
                f"{self.path} holds {stored_schema.simpleString()}, not {schema.simpleString()}"
            )

    def _partition_values(self) -> list[str]:
        prefix = f"{self._partition.name}="
        names = RemotePath(self.spark, self.path).children()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _folders(self, predicate: Callable[[str], bool]) -> list[str]:
        values = filter(predicate, self._partition_values())
        return [f"{self.path}/{self._partition.name}={value}" for value in values]

    def _folders_of(self, values: Iterable[object]) -> list[str]:
        requested_values = set(map(str, values))
        return self._folders(lambda value: value in requested_values)

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._partition.name, self._partition_value)

    def _overwrite(
        self, df: DataFrame, folders: Sequence[str], rebalance: bool
    ) -> None:
        """Overwrite the partitions in ``df`` and truncate the remaining ``folders``."""
        sentinel_files = {
            folder: RemotePath(self.spark, folder).any_child() for folder in folders
        }
        self._write(df, "overwrite", rebalance)
        for folder, sentinel_file in sentinel_files.items():
            # If an old file still exists after the overwrite, its partition received no rows.
            if (
                sentinel_file
                and RemotePath(self.spark, f"{folder}/{sentinel_file}").exists()
            ):
                empty_df = df.drop(self._partition.name).limit(0)
                empty_df.write.mode("overwrite").parquet(folder)

    def _write(self, df: DataFrame, mode: str, rebalance: bool = True) -> None:
        column = self._partition.name
        if rebalance:
            # Unlike repartition, the rebalance hint splits a skewed partition across tasks.
            df = df.hint("rebalance", column)
        writer = df.sortWithinPartitions(column, *self._cluster_by).write.partitionBy(
            column
        )
        writer = writer.options(partitionOverwriteMode="dynamic", **_FILE_FORMAT)
        writer.mode(mode).parquet(self.path)


def _column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema.toNullable()}


class DatePartitionedTable(PartitionedTable):
    """A table partitioned by UTC date.

    The date comes from ``date_column`` if given, and is otherwise derived from ``time_column``.
    Overwriting a window that starts before ``floor`` raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cluster_by: Sequence[str] = (),
        time_column: str = "block_timestamp",
        date_column: str | None = None,
        floor: date = date.min,
    ) -> None:
        partition_field = StructField(date_column or DAY_COLUMN, DateType())
        date_expr = col(date_column) if date_column else utc_date(time_column)
        super().__init__(spark, path, partition_field, date_expr, cluster_by)
        self.time_column = time_column
        self._floor = floor

    def read_window(self, window: DateWindow) -> DataFrame:
        """Read only the date partitions in ``window``."""
        return self._read_folders(self._folders_in(window))

    def days(self) -> list[date]:
        """Return the partition dates in order. An overwritten partition may be empty."""
        return [date.fromisoformat(value) for value in self._partition_values()]

    def replace_window(
        self, df: DataFrame, window: DateWindow, rebalance: bool = True
    ) -> None:
        """Overwrite the partitions in ``window`` with ``df``, truncating any that receive no rows.

        Other partitions are untouched. A row outside the window fails the write before it commits.
        Pass ``rebalance=False`` to skip the shuffle if tasks are balanced and span few dates each.
        """
        if window.start < self._floor:
            raise ValueError(
                f"{self.path}: window {window} starts before the floor {self._floor}"
            )
        self._require_schema(df.schema)
        date_expr = self._partition_value
        range_error = raise_error(f"row outside the window {window}")
        validated_date = when(window.holds_day(date_expr), date_expr).otherwise(
            range_error
        )
        partitioned_df = df.withColumn(self._partition.name, validated_date)
        self._overwrite(partitioned_df, self._folders_in(window), rebalance)

    def compact(self, window: DateWindow) -> None:
        """Compact the small files left by appends in ``window`` into fewer, sorted files."""
        self.replace_partitions(self.read_window(window))

    def _folders_in(self, window: DateWindow) -> list[str]:
        return self._folders(lambda value: date.fromisoformat(value) in window)


class HashPartitionedTable(PartitionedTable):
    """A current-state table, hash-partitioned on ``key`` so merges touch only the affected shards.

    ``shards`` is fixed for the lifetime of the table. It is encoded in the partition column name,
    so opening the table with a different shard count raises an error.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], shards: int = 16
    ) -> None:
        partition_field = StructField(f"shard_of_{shards}", IntegerType())
        shard_expr = pmod(xxhash64(*key), lit(shards)).cast("int")
        super().__init__(spark, path, partition_field, shard_expr, key)
        prefixes = {
            name.partition("=")[0] for name in RemotePath(spark, path).children()
        }
        if any(
            name.startswith("shard_of_") and name != partition_field.name
            for name in prefixes
        ):
            raise ValueError(f"{path} was not written with {shards} shards")
