"""Tests for distributed context tree weighting against a sequential, bit-by-bit reference model."""

from collections import Counter, defaultdict
from math import log, log10
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from chainloom.llm import lm_scoring
from chainloom.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


class SequentialContextTree:
    def __init__(self, depth):
        self.depth = depth
        # Per node: counts of zeros and ones, then the KT, children's and weighted log probabilities.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def log10_p(self, words, learn):
        """Return the sum, over all bits, of the change in the root's weighted log10 probability."""
        data = b"\xff" * self.depth + b" ".join(words) + b"\xff"
        total = 0.0
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            for bit_index, bit in enumerate(map(int, bits)):
                delta = 0.0
                for depth in range(self.depth, -1, -1):
                    key = data[offset - depth : offset], bits[:bit_index]
                    zeros, ones, log_kt, log_children, prev_log_weighted = self.nodes[
                        key
                    ]
                    log_kt += log(((ones if bit else zeros) + 0.5) / (zeros + ones + 1))
                    log_children += delta
                    log_weighted = (
                        log_kt
                        if depth == self.depth
                        else np.logaddexp(log_kt, log_children) - log(2)
                    )
                    delta = log_weighted - prev_log_weighted
                    if learn:
                        self.nodes[key] = (
                            zeros + 1 - bit,
                            ones + bit,
                            log_kt,
                            log_children,
                            log_weighted,
                        )
                total += delta
        return total / log(10)


@pytest.mark.parametrize("depth, broadcast_entries", [(4, 60), (0, 10_000)])
def test_scores_match_sequential_reference(cluster_like, depth, broadcast_entries):
    rng = Random(9)
    texts = [generate_text(rng, 25, vocabulary=30) for _ in range(12)]
    texts += ["W1 w2\n\tW3 É", "unseen Zebra"]
    rows = make_document_rows(texts) + make_edge_case_rows(n_long_words=300)
    tokenized_docs = [
        [word.lower() for word in split_words(text)] for _, text, _ in rows
    ]
    training_mask = [
        doc_id is not None and doc_id >= 0 and doc_id % 4 != 1 for doc_id, _, _ in rows
    ]
    tree = SequentialContextTree(depth)
    counts = Counter()
    for words in (
        words
        for words, is_training in zip(tokenized_docs, training_mask)
        if is_training
    ):
        tree.log10_p(words, learn=True)
        counts.update([*words, "end"])

    expected = []
    for (doc_id, _, _), words, is_training in zip(rows, tokenized_docs, training_mask):
        token_counts, score = [
            counts[token] for token in [*words, "end"]
        ], tree.log10_p(words, learn=False)
        unigram_score = sum(
            log10((c + 1) / (counts.total() + len(counts) + 1)) for c in token_counts
        )
        bits_per_byte = -score / log10(2) / (len(b" ".join(words)) + 1)
        token_stats = (
            len(token_counts),
            sum(c > 0 for c in token_counts),
            counts.total(),
        )
        expected.append(
            (doc_id, is_training, score, bits_per_byte, unigram_score, *token_stats)
        )

    training_filter = expr("doc_id >= 0 AND doc_id % 4 <> 1")
    actual = score_documents(
        documents(cluster_like, rows), training_filter, depth, broadcast_entries
    )
    actual, expected = (
        sorted(scores, key=lambda row: (str(row[0]), row[5]))
        for scores in (actual.collect(), expected)
    )
    assert list(map(tuple, actual)) == [pytest.approx(row) for row in expected]


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    docs_df = documents(spark, make_document_rows(["word " * 400_000]))
    (row,) = score_documents(docs_df, lit(False), depth=1).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.unigram_score) == (
        400_001,
        0,
        0,
        0,
    )
    assert row.score == pytest.approx(-2_000_000 * log10(256))


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), lit(True), depth=1).collect() == []


def test_summed_partial_counts_are_independent_of_flush_frequency(monkeypatch):
    monkeypatch.setattr(lm_scoring, "_HELD_ENTRIES", 400)
    rng = Random(13)
    texts = [generate_text(rng, 20, vocabulary=200) for _ in range(30)]
    batch = pa.record_batch({"text": texts, "is_training": [True, True, False] * 10})

    def aggregate_counts(batches):
        partial_counts = list(lm_scoring._count(iter(batches), depth=3))
        return (
            len(partial_counts),
            pd.DataFrame(np.hstack(partial_counts).T).groupby(0).sum(),
        )

    (single_batch_flushes, expected), (multi_batch_flushes, actual) = aggregate_counts(
        [batch]
    ), aggregate_counts(batch[n : n + 1] for n in range(30))
    assert single_batch_flushes == 1 < multi_batch_flushes < 30 and actual.equals(
        expected
    )
