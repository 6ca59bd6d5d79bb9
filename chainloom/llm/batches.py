"""Run vectorised Python over Spark partitions in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import chainloom
from chainloom.sources.files import RemotePath
from chainloom.sources.scratch import new_scratch_path

# Small enough that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20

# With Spark's default, each task would hold several copies of a 64 MB batch off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

Batches = Iterator[pa.RecordBatch]

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in schema order.

    Sets a small Arrow batch size on the session if none is configured.
    """
    spark = df.sparkSession
    _ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for cols in func(batches):
            arrays = [
                _to_arrow_array(*pair)
                for pair in zip(cols, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(chainloom.__file__).parent
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = new_scratch_path(spark, "library") + ".zip"
        RemotePath(spark, zip_path).create_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each totalling less than ``limit`` excluding its last item."""
    if len(sizes):
        chunk_ids = (np.cumsum(sizes) - sizes) // limit
        split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def slice_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Slice batches to about ``limit`` bytes of ``column`` each. Values are never split."""
    for batch in batches:
        for chunk in chunk_by_size(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[chunk]


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal integer ``keys``."""
    key_changes = [np.diff(batch[key].to_numpy()) != 0 for key in keys]
    return np.flatnonzero(np.r_[True, np.any(key_changes, axis=0)])


def align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rebatch rows so that no group spans two batches. The input must be sorted by ``keys``."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_group_starts(combined, keys)[-1]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and ``len(values) + 1`` offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`flatten`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with ``0 <= j < counts[i]``, in order, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )
