"""Durable job metadata: watermarks, completed batches, live versions and schemas."""

import json
from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from chainloom.sources.files import RemotePath

Record = dict[str, Any]


class Journal:
    """A single-writer, append-only log stored as a directory of numbered JSON records.

    Each record is written to a temporary file and then renamed, so appends are atomic for readers
    and a crash never corrupts earlier records.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def _file(self, name: str) -> RemotePath:
        return RemotePath(self._spark, f"{self._path}/{name}")

    def _numbered(self, sequence_number: int) -> RemotePath:
        return self._file(f"{sequence_number:010d}.json")

    def _count(self) -> int:
        """Count records using exponential search to avoid listing a large directory.

        This relies on records being numbered from 1 without gaps.
        """
        limit = 1
        while self._numbered(limit).exists():
            limit *= 2
        candidates = range(limit // 2 + 1, limit)
        return limit // 2 + bisect_left(
            candidates, True, key=lambda n: not self._numbered(n).exists()
        )

    def records(self) -> list[Record]:
        """Return all records, oldest first."""
        return [
            json.loads(self._numbered(n + 1).read_text()) for n in range(self._count())
        ]

    def latest(self) -> Record | None:
        """Return the latest record, or None if the journal is empty."""
        n_records = self._count()
        return json.loads(self._numbered(n_records).read_text()) if n_records else None

    def append(self, record: Record) -> None:
        """Append a record, serializing dates and timestamps as ISO 8601 strings."""
        temp_file = self._file(f"{uuid4().hex}.draft")
        temp_file.create_text(
            json.dumps(record, default=lambda value: value.isoformat())
        )
        temp_file.rename(self._numbered(self._count() + 1))
