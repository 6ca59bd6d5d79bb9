"""A text classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) uses per-feature learning rates, and its L1
term leaves most weights at exactly zero. Shards of the training data are processed in parallel,
and their states are averaged after each epoch. Scoring is one sparse dot product per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from chainloom.llm.batches import Batches, map_batches, slice_batches
from chainloom.llm.frames import doc_id_column, store, clean_text_column
from chainloom.llm.words import GOLDEN_RATIO, Words, ngram_hashes
from chainloom.sources.scratch import release

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# Byte classes: lowercase or non-ASCII, uppercase, and digit. Any other byte is its own class.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[128:] = ord("a")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-Proximal hyperparameters and the training set size limit."""

    max_examples: int = 20_000
    """Maximum number of labelled documents to train on, sampled by a hash of their ids."""
    epochs: int = 3
    shards: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative linearised loss."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def _encode_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Encode each word's first and last byte class, length bucket and consecutive-repeat flag."""
    is_repeat = np.r_[False, hashes[1:] == hashes[:-1], False]
    is_repeat[words.bounds] = False
    length_and_repeat = (
        np.minimum(words.ends - words.starts, 16) // 4 * 2 + is_repeat[: len(hashes)]
    )
    first = _BYTE_CLASS[words.data[words.starts]]
    last = _BYTE_CLASS[words.data[words.ends - 1]]
    return length_and_repeat.view(np.uint64) << 16 | first << 8 | last


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract hashed features in CSR format: row offsets, feature indices and values.

    The features are unigrams and bigrams of words and of word shapes, which generalise to unseen
    words. Two more encode the bias and the log-scale word count bucket. An n-gram's value is the
    square root of its relative frequency, so each feature group has roughly unit L2 norm.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    row_keys = np.arange(len(texts) + 1, dtype=np.uint64) << FEATURE_BITS + 1

    def build_keys(
        group_id: int, ngrams: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        indices = (ngrams + (group_id << 32)) * np.uint64(
            GOLDEN_RATIO
        ) >> 64 - FEATURE_BITS
        return np.repeat(row_keys[:-1], counts) | indices

    groups = [
        (values, width)
        for values in (hashes, _encode_word_shapes(words, hashes))
        for width in (1, 2)
    ]
    keys = [
        build_keys(group_id, *ngram_hashes(values, words.bounds, width))
        for group_id, (values, width) in enumerate(groups)
    ]
    # The bit above the feature index flags document-level features.
    length_bucket = np.log2(n_words + 1).astype(np.uint64) + 1
    keys += [
        build_keys(len(groups), x, 1) | N_FEATURES
        for x in (length_bucket, 0 * length_bucket)
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys, row_keys)
    frequencies = counts / np.repeat(np.maximum(n_words, 1), np.diff(offsets))
    values = np.where(keys & N_FEATURES, 1.0, np.sqrt(frequencies))
    return offsets, (keys & N_FEATURES - 1).view(np.int64), values


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _train_shard(
    batches: Batches, state: Broadcast, training: TrainingConfig
) -> Iterator[list]:
    """Train on one shard, starting from the broadcast state, and yield the state deltas."""
    z, n = local_state = state.value.copy()
    for batch in slice_batches(batches):
        offsets, all_indices, all_values = features(batch["text"])
        for label, (start, stop) in zip(batch["label"].to_pylist(), pairwise(offsets)):
            indices = all_indices[start:stop]
            values = all_values[start:stop]
            n_old = n[indices]
            weights = training.weights(z[indices], n_old)
            gradient = (_sigmoid(np.sum(weights * values)) - label) * values
            n[indices] = n_new = n_old + gradient**2
            z[indices] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / training.alpha * weights
            )
    deltas = local_state - state.value
    updated_indices = np.flatnonzero(deltas[1])
    yield [updated_indices, *deltas[:, updated_indices]]


def _build_training_examples(
    df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    valid_df = labels_df.select(
        doc_id_column(labels_df), col("label").cast("double")
    ).dropna()
    mean_labels_df = valid_df.groupBy("doc_id").agg(avg("label").alias("label"))
    sample_df = mean_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    labelled_df = df.select(doc_id_column(df), clean_text_column(df)).join(
        broadcast(sample_df), "doc_id"
    )
    return store(
        labelled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def train(
    df: DataFrame, labels_df: DataFrame, training: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Train on the documents with a 0 or 1 ``label`` in ``labels_df`` and return the weights.

    Rows with a null id or label are dropped. For duplicate ids, labels are averaged and the
    lexicographically smallest text is used. With no training examples, all weights are zero and
    every score is 0.5.
    """
    sc = df.sparkSession.sparkContext
    examples_df = _build_training_examples(df, labels_df, training.max_examples)
    state = np.zeros((2, N_FEATURES))
    for epoch in range(training.epochs):
        shuffle_key = xxhash64("doc_id", lit(epoch))
        shard_id = pmod(shuffle_key, training.shards).cast("int")
        sharded_df = examples_df.repartitionById(training.shards, shard_id)
        train_fn = partial(_train_shard, state=sc.broadcast(state), training=training)
        deltas_df = map_batches(
            sharded_df.sortWithinPartitions(shuffle_key),
            train_fn,
            "at INT, z DOUBLE, n DOUBLE",
        )
        summed_deltas = deltas_df.groupBy("at").sum("z", "n").toArrow()
        indices, *sums = (column.to_numpy() for column in summed_deltas.columns)
        state[:, indices] += np.array(sums) / training.shards
    release(examples_df)
    return training.weights(*state)


def _score(batches: Batches, weights: Broadcast) -> Iterator[list]:
    for batch in slice_batches(batches):
        offsets, indices, values = features(batch["text"])
        margins = np.add.reduceat(weights.value[indices] * values, offsets[:-1])
        yield [batch["doc_id"], _sigmoid(margins)]


def classify(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 given its full text.

    Null text is scored as an empty string. Duplicate rows are each scored, null ids are preserved,
    other columns are ignored, and empty input produces no rows.
    """
    score_fn = partial(_score, weights=df.sparkSession.sparkContext.broadcast(weights))
    return map_batches(
        df.select(doc_id_column(df), clean_text_column(df)),
        score_fn,
        "doc_id LONG, score DOUBLE",
    )
