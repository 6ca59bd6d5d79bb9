"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chainloom.llm import minhash, near_duplicates, prefixes
from chainloom.llm.minhash import Similarity
from chainloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.brute_force import are_near_duplicates, cluster_by_all_pairs, shingles
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    base_text = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    sliding_words = generate_text(rng, 400).split()
    threshold_words = generate_text(rng, 104).split()
    texts = [apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(70)]
    texts += [
        " ".join(sliding_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [f"{passage} {generate_text(rng, 25)}" for _ in range(40)]
    # The two excerpts have Jaccard similarities of exactly 0.8 and 0.79 to the full text.
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:84]),
        " ".join(threshold_words[21:]),
    ]
    texts += ["two words", "TWO\nwords ", "words two", base_text.upper()]
    rng.shuffle(texts)
    return make_document_rows(texts) + make_edge_case_rows()


def test_clusters_and_link_counts_are_exact_when_groups_span_tiles(
    cluster_like, monkeypatch, rows
):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET_NODES", 4)
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK_NODES", 8)
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK_NODES", 3)
    clusters_df = cluster_near_duplicates(documents(cluster_like, rows))
    assert to_multiset(clusters_df, "doc_id", "class_id", "n_links") == Counter(
        cluster_by_all_pairs(rows)[0]
    )


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    docs_df, (expected, clusters) = documents(spark, rows), cluster_by_all_pairs(rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (expected[i][1],) for i in set(map(min, clusters))
    )
    assert set(to_multiset(deduplicated_df, "doc_id", "text", "source")) <= set(rows)


@pytest.fixture
def tiled(monkeypatch):
    """Record the row counts passed to pair generation, first for buckets and then for clusters."""
    counts = []
    original_tiles = near_duplicates._tiles

    def tiles_spy(blocks_df):
        counts.append(blocks_df.count())
        return original_tiles(blocks_df)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    return counts


def test_counts_links_in_large_cluster_without_generating_pairs(spark, tiled):
    rng = Random(14)
    base_text = generate_text(rng, 250)
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(5000)]
    clusters_df = cluster_near_duplicates(documents(spark, make_document_rows(texts)))
    assert to_multiset(clusters_df, "class_id", "n_links") == {(0, 4999): 5000}
    assert tiled == [0, 0]


def test_texts_sharing_only_a_passage_are_not_paired(spark, tiled):
    rng = Random(15)
    passage = generate_text(rng, 80)
    texts = [f"{passage} own{i} {generate_text(rng, 30)}" for i in range(5000)]
    clusters_df = cluster_near_duplicates(
        documents(spark, make_document_rows([*texts, f"{texts[7]} too"]))
    )
    linked_df = clusters_df.filter("n_links > 0")
    assert to_multiset(linked_df, "doc_id", "class_id", "n_links") == {
        (7, 7, 1): 1,
        (5000, 7, 1): 1,
    }
    assert tiled[0] < len(texts)


@pytest.mark.parametrize("n_common", [prefixes.COMMON_SHINGLES, 20])
def test_prefix_filtering_preserves_links_between_texts_sharing_a_passage(
    spark, monkeypatch, n_common
):
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET_NODES", 1)
    monkeypatch.setattr(prefixes, "COMMON_SHINGLES", n_common)
    rng = Random(16)
    passage = generate_text(rng, 84)
    suffixes = [generate_text(rng, 60).split() for _ in range(12)]
    lengths = 0, 2, 5, 19, 20, 21, 22, 26, 45, 60
    rows = make_document_rows(
        [" ".join([passage, *suffix[:n]]) for suffix in suffixes for n in lengths]
    )
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert to_multiset(clusters_df, "doc_id", "class_id", "n_links") == Counter(
        cluster_by_all_pairs(rows)[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_pruning_keeps_all_near_duplicates_and_drops_dissimilar_pairs(
    monkeypatch, rows
):
    monkeypatch.setattr(minhash, "_MATRIX_BYTES", 1 << 12)
    texts = [text or "" for _, text, _ in rows]
    similarity = Similarity()
    shingle_sets = similarity.shingle_sets(pa.array(texts))
    reference_sets = list(map(shingles, texts))
    left, right = similarity.prune(
        similarity.signatures(shingle_sets), *np.triu_indices(len(shingle_sets), 1)
    )
    for a, b in zip(left, right):
        assert len(reference_sets[a] & reference_sets[b]) > 0.4 * len(
            reference_sets[a] | reference_sets[b]
        )
    is_match = similarity.verify(shingle_sets, left, right)
    assert set(zip(left[is_match], right[is_match])) == {
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if are_near_duplicates(reference_sets[a], reference_sets[b])
    }
