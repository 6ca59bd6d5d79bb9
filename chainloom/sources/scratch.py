"""Intermediate tables materialized in the cluster's shared checkpoint directory."""

import atexit
import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from chainloom.sources.files import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "CHAINLOOM_LOCAL_SCRATCH"

# The file system and path of each table that this process has materialized.
_TablePaths = list[tuple[JavaObject, JavaObject]]

_unscoped_tables: _TablePaths = []
_scoped_tables: ContextVar[_TablePaths] = ContextVar("made", default=_unscoped_tables)
_locations: WeakKeyDictionary[DataFrame, tuple[JavaObject, JavaObject]] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share this machine's disk, may go without the setting.
    It then uses the folder in ``$CHAINLOOM_LOCAL_SCRATCH``, or else its warehouse folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's shared scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/chainloom-{app_id}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage and tolerates executor loss. Unlike a cache, the table also has a known
    size and supports column pruning for each consumer. It is read with the ``reader`` session if
    one is given, and is deleted when its :func:`scratch_scope` or this process exits.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _locations[materialized_df] = hadoop_path(spark, path)
    _scoped_tables.get().append(_locations[materialized_df])
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` results that are no longer needed, ignoring other DataFrames."""
    _delete_tables([_locations.pop(df) for df in dfs if df in _locations])


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize` created within this scope.

    Use it around work that writes out its results, such as a command or a streaming micro-batch.
    """
    table_paths: _TablePaths = []
    token = _scoped_tables.set(table_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        _delete_tables(table_paths)


def _delete_tables(table_paths: _TablePaths) -> None:
    for file_system, path in table_paths:
        file_system.delete(path, True)


@atexit.register
def _cleanup_unscoped_tables() -> None:
    # Best effort: the files cannot be deleted if the JVM has already shut down.
    with suppress(Py4JError, ConnectionError):
        _delete_tables(_unscoped_tables)
