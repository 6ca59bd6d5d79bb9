"""Score documents with a byte-level context-tree model and a word-level unigram model.

Both models map a 64-bit key (a byte n-gram or a word hash) to a log probability, and both grow with
the corpus. A text's score is the sum over its keys. A bounded number of the most frequent entries
is broadcast, which resolves most lookups and removes all hot keys. The remaining rare keys are
resolved exactly with a shuffle join. Texts are read twice and never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)

from chainloom.llm.batches import (
    Batches,
    flatten,
    to_list_array,
    map_batches,
    slice_batches,
)
from chainloom.llm.context_tree import MAX_DEPTH, compute_gram_log_probabilities
from chainloom.llm.frames import doc_id_column, store, clean_text_column
from chainloom.llm.words import Words, ngram_hashes
from chainloom.sources.scratch import release

MAX_BROADCAST_ENTRIES = 1 << 19

# A task flushes its partial counts once it has buffered more than this many entries.
_HELD_ENTRIES = 1 << 20

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
_BOUNDARY_MARKER = b"\xff"

# Key of the end-of-text token. Word keys are negative and n-gram keys are non-negative.
_END_TOKEN = np.iinfo(np.int64).min


def _extract_ngram_keys(
    texts: pa.Array, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the concatenated keys and per-text key counts, for tokens and for byte n-grams."""
    lowered = pc.ascii_lower(texts)
    words = Words.of(lowered)
    tokens = np.insert(
        words.hashes().view(np.int64) | _END_TOKEN, words.bounds[1:], _END_TOKEN
    )
    normalized = pc.binary_join(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lowered)), " "
    )
    padded = pc.binary_join_element_wise(
        _BOUNDARY_MARKER * depth, normalized.cast(pa.binary()), _BOUNDARY_MARKER, b""
    )
    grams, gram_counts = ngram_hashes(*flatten(padded), depth + 1, base=256)
    return [(tokens, np.diff(words.bounds) + 1), (grams.view(np.int64), gram_counts)]


def _count_keys(batch: pa.RecordBatch, depth: int) -> np.ndarray:
    """Return a three-row array of sorted distinct keys, training counts and total counts."""
    is_training = batch["is_training"].to_numpy(zero_copy_only=False)
    keys, counts = map(np.concatenate, zip(*_extract_ngram_keys(batch["text"], depth)))
    distinct_keys, total_counts = np.unique(keys, return_counts=True)
    is_held_out = np.tile(~is_training, 2).repeat(counts)
    held_out_keys, held_out_counts = np.unique(keys[is_held_out], return_counts=True)
    key_counts = np.array([distinct_keys, total_counts, total_counts])
    key_counts[1, distinct_keys.searchsorted(held_out_keys)] -= held_out_counts
    return key_counts


def _merge_counts(held: np.ndarray, key_counts: np.ndarray) -> np.ndarray:
    positions = held[0].searchsorted(key_counts[0])
    is_existing = held[0].take(positions, mode="clip") == key_counts[0]
    held[1:, positions[is_existing]] += key_counts[1:, is_existing]
    insert_positions = positions[~is_existing]
    new_entries = key_counts[:, ~is_existing]
    return np.array(
        [np.insert(old, insert_positions, new) for old, new in zip(held, new_entries)]
    )


def _count(batches: Batches, depth: int) -> Iterator[np.ndarray]:
    """Yield partial aggregates per key: ``count`` in training texts and ``uses`` in all texts."""
    batch_counts = (
        _count_keys(batch, depth) for batch in slice_batches(batches, limit=1 << 21)
    )
    for buffered in batch_counts:
        for key_counts in batch_counts:
            buffered = _merge_counts(buffered, key_counts)
            if buffered.shape[1] > _HELD_ENTRIES:
                break
        yield from np.array_split(buffered, -(-buffered.shape[1] >> 16), axis=1)


def _score(batches: Batches, depth: int, frequent: Broadcast) -> Iterator[list]:
    """Yield each text's partial scores from the broadcast entries, plus its unmatched keys."""
    index, log10_p, is_known = frequent.value
    for batch in slice_batches(batches):
        columns = [batch["doc_id"], batch["is_training"]]
        for keys, counts in _extract_ngram_keys(batch["text"], depth):
            entries = index.get_indexer(keys)
            starts = np.cumsum(counts) - counts
            misses = np.flatnonzero(entries < 0)
            fields = {
                "n": counts,
                "n_known": np.add.reduceat(is_known[entries], starts, dtype=np.int64),
                "log10_p": np.add.reduceat(log10_p[entries], starts),
                "missed": to_list_array(
                    keys[misses], np.diff(misses.searchsorted([*starts, len(keys)]))
                ),
            }
            columns.append(pa.record_batch(fields).to_struct_array())
        yield columns


def _find_min_frequency_bucket(entries: DataFrame, limit: int) -> int:
    """Return the lowest frequency bucket with at most ``limit`` entries in or above it.

    There are at most 256 buckets, so their counts are safe to collect.
    """
    min_bucket, total = 1 << 10, 0
    for bucket, size in entries.groupBy("band").count().orderBy(desc("band")).collect():
        total += size
        if total > limit:
            break
        min_bucket = bucket
    return min_bucket


def _train(texts: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """Train both models and return an entry per key in ``texts`` and the training token count."""
    partial_counts = map_batches(
        texts, partial(_count, depth=depth), "key LONG, count LONG, uses LONG"
    )
    counts = store(
        partial_counts.groupBy("key").agg(
            F.sum("count").alias("count"), expr("int(4 * log2(sum(uses))) AS band")
        )
    )
    tokens = counts.where("key < 0")
    grams = counts.where("key >= 0")
    n_tokens, vocab_size = tokens.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    smoothed_log_prob = F.log10((col("count") + 1) / (n_tokens + vocab_size + 1))
    gram_log_probs = compute_gram_log_probabilities(
        grams.withColumnRenamed("key", "gram"), depth
    )
    entries = store(
        tokens.withColumn("log10_p", smoothed_log_prob)
        .unionByName(grams.join(gram_log_probs.toDF("key", "log10_p"), "key"))
        .selectExpr("key", "band", "log10_p", "count > 0 AS is_known")
    )
    release(counts, gram_log_probs)
    return entries, n_tokens


def score_documents(
    docs: DataFrame,
    training: Column,
    depth: int = 4,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Each text is split into ASCII-lowercased words followed by an end marker. Each output row has:

    - ``doc_id`` and ``is_training``;
    - ``score``, the log10 probability of the space-joined words and end marker under context-tree
      weighting with ``depth`` bytes of context, also expressed as ``bits_per_byte``;
    - ``unigram_score``, the log10 probability of the tokens with add-one smoothing;
    - ``n_tokens``, ``n_known`` (those seen in training) and ``train_tokens`` (the training total).

    A null or empty text consists of the end marker only. Rows where ``training`` is null are scored
    but not trained on. With no training data, each byte costs eight bits. Duplicate rows each
    count, null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be 0 to {MAX_DEPTH}")
    is_training = coalesce(training, lit(False)).alias("is_training")
    texts = docs.select(doc_id_column(docs), is_training, clean_text_column(docs))
    entries, train_tokens = _train(texts, depth)

    is_frequent = col("band") >= _find_min_frequency_bucket(entries, broadcast_entries)
    frequent_entries = (
        entries.where(is_frequent).select("key", "log10_p", "is_known").toArrow()
    )
    keys, log10_p, is_known = (column.to_numpy() for column in frequent_entries.columns)
    # Unmatched keys get index -1, so append a sentinel that contributes nothing to the sums.
    frequent = pd.Index(keys), np.append(log10_p, 0.0), np.append(is_known, False)
    score_schema = (
        "STRUCT<n: BIGINT, n_known: BIGINT, log10_p: DOUBLE, missed: ARRAY<BIGINT>>"
    )
    partial_scores = map_batches(
        texts,
        partial(
            _score,
            depth=depth,
            frequent=docs.sparkSession.sparkContext.broadcast(frequent),
        ),
        f"doc_id BIGINT, is_training BOOLEAN, tokens {score_schema}, grams {score_schema}",
    )
    partial_scores = store(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )

    rare_scores = (
        partial_scores.selectExpr(
            "row", "explode(concat(tokens.missed, grams.missed)) AS key"
        )
        .join(entries.where(~is_frequent).hint("shuffle_hash"), "key")
        .groupBy("row")
        .agg(
            expr("count_if(key < 0 AND is_known) AS rare_known"),
            expr("sum(IF(key < 0, log10_p, 0)) AS rare_tokens"),
            expr("sum(IF(key < 0, 0, log10_p)) AS rare_grams"),
        )
    )
    return partial_scores.join(rare_scores, "row", "left").selectExpr(
        "doc_id",
        "is_training",
        "grams.log10_p + coalesce(rare_grams, 0) AS score",
        f"-score / {log10(2)}D / grams.n AS bits_per_byte",
        "tokens.log10_p + coalesce(rare_tokens, 0) AS unigram_score",
        "tokens.n AS n_tokens",
        "tokens.n_known + coalesce(rare_known, 0) AS n_known",
        f"{train_tokens}L AS train_tokens",
    )
