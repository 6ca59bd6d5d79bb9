"""Shared schema conventions and DataFrame helpers for the corpus operators.

A document table has an integer ``doc_id`` and a ``text`` column. Both are nullable, and duplicate
rows are allowed. Operators select their input columns first to avoid column name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from chainloom.sources.scratch import materialize

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id_column(docs: DataFrame) -> Column:
    """Return ``doc_id`` cast to long."""
    return docs["doc_id"].cast("long").alias("doc_id")


def clean_text_column(docs: DataFrame, column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(docs[column].cast("string")), lit("")).alias(column)


def row_key(docs: DataFrame) -> Column:
    """Build a composite join key from the document id and a hash of the text.

    The key is null-safe: null struct fields compare equal, so rows with a null id still join.
    """
    return struct(
        doc_id_column(docs), xxhash64(clean_text_column(docs)).alias("text_hash")
    )


def exclude_by_row_key(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on :func:`row_key` against ``exclusions.key``, preserving all columns."""
    keys = store(exclusions.select("key").distinct()).hint("shuffle_hash")
    return docs.join(keys, row_key(docs) == keys["key"], "left_anti")


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files.

    Shuffle files would otherwise accumulate on executor disks until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
