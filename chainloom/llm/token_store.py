"""Store a corpus as flat files of token ids, with Elias-Fano encoded document offsets.

A store is a directory of parts and a Parquet ``manifest`` that lists them in document order.

``<part>.ids``
    The concatenated token ids of the part's documents, as little-endian unsigned integers of 2 or
    4 bytes. A trainer can memory-map this file directly.
``<part>.index``
    A header followed by two :class:`EliasFano` sequences: the documents' token offsets and their
    ``doc_id`` values. This takes about two bytes per document, versus 16 for two 64-bit arrays.

Each task attempt writes to unique file names, and only attempts that Spark commits are listed in
the manifest. Orphaned files from a lost executor are therefore never read.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from pathlib import Path
from struct import Struct
from urllib.parse import quote
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from chainloom.llm.batches import (
    Batches,
    to_binary_array,
    chunk_by_size,
    to_list_array,
    map_batches,
    slice_batches,
)
from chainloom.llm.elias_fano import EliasFano
from chainloom.llm.encoding import encoder_for
from chainloom.llm.frames import doc_id_column, clean_text_column
from chainloom.sources.files import hadoop_path

PART_TOKENS = 1 << 27
PART_DOCUMENTS = 1 << 20
READ_TOKENS = 1 << 19

# Magic bytes, bytes per token id, number of leading null doc_ids, and the first non-null doc_id.
_HEADER = Struct("<4sBIq")
_MAGIC_BYTES = b"EFT1"

_PARTS_SCHEMA = "task INT, number INT, name STRING, first_doc_id BIGINT, n_docs BIGINT, n_tokens BIGINT"


@dataclass(frozen=True)
class PartIndex:
    """Index of the document ids and token offsets in one part."""

    id_bytes: int
    n_unnamed: int
    first_doc_id: int
    bounds: EliasFano
    id_steps: EliasFano
    """Each ``doc_id`` minus ``first_doc_id``, or 0 for the leading documents with a null id."""

    @classmethod
    def of(
        cls, doc_ids: list[int | None], lengths: list[int], id_bytes: int
    ) -> "PartIndex":
        """Build an index from documents sorted by id, nulls first."""
        n_nulls = doc_ids.count(None)
        first_id = next(iter(doc_ids[n_nulls:]), 0)
        deltas = [0] * n_nulls + [doc_id - first_id for doc_id in doc_ids[n_nulls:]]
        offsets = EliasFano.of(np.cumsum([0, *lengths]))
        return cls(
            id_bytes,
            n_nulls,
            first_id,
            offsets,
            EliasFano.of(np.array(deltas, np.uint64)),
        )

    @classmethod
    def read(cls, content: bytes) -> "PartIndex":
        """Deserialize the contents of an ``.index`` file."""
        magic, *fields = _HEADER.unpack_from(content)
        if magic != _MAGIC_BYTES:
            raise ValueError("not the index of a token store")
        offsets, remaining = EliasFano.read(memoryview(content)[_HEADER.size :])
        return cls(*fields, offsets, EliasFano.read(remaining)[0])

    def __bytes__(self) -> bytes:
        header = _HEADER.pack(
            _MAGIC_BYTES, self.id_bytes, self.n_unnamed, self.first_doc_id
        )
        return header + bytes(self.bounds) + bytes(self.id_steps)

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        """Return the ``doc_id`` values of documents ``start`` to ``stop - 1``."""
        deltas = enumerate(self.id_steps.select(start, stop).tolist(), start)
        return [
            None if i < self.n_unnamed else self.first_doc_id + delta
            for i, delta in deltas
        ]


class PartReader:
    """Random-access reader for the documents of one part, given its URI without an extension."""

    def __init__(self, uri: str) -> None:
        self._files, self._path = FileSystem.from_uri(uri)
        with self._files.open_input_file(f"{self._path}.index") as file:
            self.index = PartIndex.read(file.read())

    def __len__(self) -> int:
        return self.index.id_steps.count

    def documents(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Read token ids and part-relative offsets for documents ``start`` to ``stop - 1``."""
        offsets = self.index.bounds.select(start, stop + 1).view(np.int64)
        id_bytes = self.index.id_bytes
        with self._files.open_input_file(f"{self._path}.ids") as file:
            content = file.read_at(
                (offsets[-1] - offsets[0]) * id_bytes, offsets[0] * id_bytes
            )
        return np.frombuffer(content, f"<u{id_bytes}"), offsets


def _resolve_uri(spark: SparkSession, store_dir: str) -> str:
    fs, path = hadoop_path(spark, store_dir)
    return quote(fs.makeQualified(path).toString().replace("s3a://", "s3://"), ":/@")


def _write_parts(
    batches: Batches, uri: str, definition: Broadcast, end_id: int, part_tokens: int
) -> Iterator[list]:
    # Each task has one core, but by default the tokenizer starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    fs, store_dir = FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    remaining = slice_batches(batches, limit=1 << 21)
    for part_number, first_batch in zip(count(), remaining):
        encoder = encoder_for(definition.value)
        id_bytes = 2 if max(encoder.n_ids - 1, end_id) < 1 << 16 else 4
        name, doc_ids, lengths = (
            f"part-{partition_id:05}-{part_number:03}-{uuid4().hex}",
            [],
            [],
        )
        with fs.open_output_stream(f"{store_dir}/{name}.ids") as file:
            for batch in chain([first_batch], remaining):
                ids, offsets = encoder.encode(batch["text"])
                file.write(
                    np.insert(
                        ids.astype(f"<u{id_bytes}"), offsets[1:], end_id
                    ).tobytes()
                )
                doc_ids += batch["doc_id"].to_pylist()
                lengths += (np.diff(offsets) + 1).tolist()
                if (
                    file.tell() >= part_tokens * id_bytes
                    or len(doc_ids) >= PART_DOCUMENTS
                ):
                    break
        with fs.open_output_stream(f"{store_dir}/{name}.index") as file:
            file.write(bytes(PartIndex.of(doc_ids, lengths, id_bytes)))
        yield [
            [value]
            for value in (
                partition_id,
                part_number,
                name,
                doc_ids[0],
                len(doc_ids),
                sum(lengths),
            )
        ]


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    part_tokens: int = PART_TOKENS,
) -> None:
    """Tokenize documents into a new store in ``doc_id`` order, appending ``end_id`` to each.

    ``store_dir`` must be accessible to all executors. The writer rolls over to a new part soon
    after ``part_tokens`` tokens, and never splits a document. Null or empty text is stored as just
    ``end_id``. Null ids sort first, ties are broken by a hash of the text, and duplicate rows are
    preserved. Other columns are ignored, and empty input produces a store with no parts.
    """
    spark = docs.sparkSession
    fs, path = hadoop_path(spark, store_dir)
    fs.mkdirs(path)
    write_parts = partial(
        _write_parts,
        uri=_resolve_uri(spark, store_dir),
        definition=spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text("utf-8")
        ),
        end_id=end_id,
        part_tokens=part_tokens,
    )
    sorted_docs = (
        docs.select(doc_id_column(docs), clean_text_column(docs))
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    # There is only one row per part, so a single-partition window is safe for the running total.
    running_window = Window.partitionBy(lit(0)).orderBy("task", "number")
    start_offset = F.sum("n_tokens").over(running_window) - col("n_tokens")
    parts = map_batches(sorted_docs, write_parts, _PARTS_SCHEMA).withColumn(
        "start", start_offset
    )
    parts.drop("task", "number").write.parquet(f"{store_dir}/manifest")


def _read_parts(batches: Batches, uri: str, packed: bool) -> Iterator[list]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        reader = PartReader(f"{uri}/{entry['name']}")
        lengths = np.diff(reader.index.bounds.select(0, len(reader) + 1))
        for chunk in chunk_by_size(lengths, READ_TOKENS):
            ids, offsets = reader.documents(chunk.start, chunk.stop)
            doc_ids = reader.index.doc_ids(chunk.start, chunk.stop)
            if packed:
                documents = to_binary_array(
                    ids.astype("<u4"), 4 * (offsets - offsets[0])
                )
            else:
                documents = to_list_array(ids, np.diff(offsets))
            yield [doc_ids, entry["start"] + offsets[:-1], documents]


def read_token_store(
    spark: SparkSession, store_dir: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and ``start`` offset in the corpus.

    Token ids are returned as an array or, if ``packed``, as binary little-endian 32-bit integers.
    """
    manifest = spark.read.parquet(f"{store_dir}/manifest").select("name", "start")
    parts = manifest.repartition(max(manifest.count(), 1))
    read_parts = partial(_read_parts, uri=_resolve_uri(spark, store_dir), packed=packed)
    ids_type = "BINARY" if packed else "ARRAY<INT>"
    return map_batches(
        parts, read_parts, f"doc_id BIGINT, start BIGINT, ids {ids_type}"
    )
