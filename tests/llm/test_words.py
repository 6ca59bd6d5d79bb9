"""Tests for the vectorised text helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainloom.llm.batches import slice_batches, align_batches_to_groups
from chainloom.llm.frames import clean_text_column
from chainloom.llm.words import Words, ngram_hashes

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.text("ab\x00é \n\x0b ", max_size=30), max_size=6), st.integers(1, 5))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, ngram_size):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    hashes, counts = ngram_hashes(words.hashes(), words.bounds, ngram_size)
    words_per_doc = [text.encode().split() for text in texts]
    expected = [
        list(zip(*(doc_words[offset:] for offset in range(ngram_size))))
        for doc_words in words_per_doc
    ]
    assert counts.tolist() == list(map(len, expected))
    ngrams = sum(expected, [])
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_batch_slices_are_bounded_and_align_to_groups_without_data_loss():
    keys = np.repeat([3, 5, 8, 9], [1, 7, 2, 4])
    batch = pa.record_batch({"key": keys, "text": ["x" * 10] * 13 + ["y" * 500]})
    slices = list(slice_batches(iter([batch]), limit=25))
    assert max(map(len, slices)) == 3
    keys_per_batch = [
        aligned_batch["key"].to_pylist()
        for aligned_batch in align_batches_to_groups(iter(slices), ["key"])
    ]
    assert sum(keys_per_batch, []) == keys.tolist()
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == 4


def test_clean_text_column_replaces_invalid_utf8(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert docs_df.select(F.hex(clean_text_column(docs_df))).first()[0] == "61EFBFBD62"
