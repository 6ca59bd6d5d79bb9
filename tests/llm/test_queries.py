"""Tests for the queries' derived columns, using sample documents plus edge-case rows."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from chainloom.llm import queries
from tests.llm.brute_force import cluster_by_all_pairs, find_repeats_by_all_windows
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, split_words


@pytest.fixture(scope="module")
def rows(spark, tiny_dir):
    sample_df = queries.read_table(spark, tiny_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return [*map(tuple, sample_df.collect()), *make_edge_case_rows(n_long_words=3000)]


@pytest.fixture(scope="module")
def folder(spark, rows, tiny_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    queries.read_table(spark, tiny_dir, "benchmark").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_source_mix_is_150_percent_of_corpus_and_meets_each_target(spark, folder):
    plan = queries.source_mix(spark, folder).collect()
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_one_seventh_holdout_is_excluded_from_training_and_compresses_well(
    spark, folder, rows
):
    def is_held_out(doc_id):
        return doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2

    scores = queries.language_model_scores(spark, folder).collect()
    n_train_tokens = sum(
        len(split_words(text)) + 1
        for doc_id, text, _ in rows
        if not is_held_out(doc_id)
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores)
    assert {row.train_tokens for row in scores} == {n_train_tokens}
    bits_per_byte = sorted(row.bits_per_byte for row in scores if row.held_out)
    assert bits_per_byte[len(bits_per_byte) // 2] < 3


def test_shards_include_document_size_and_checksum(spark, folder, rows):
    shards_df = queries.document_shards(spark, folder)
    contents = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    assert to_multiset(
        shards_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(content) + 1, crc32(content), "rows", None)
        for doc_id, content in contents
    )


def test_repeated_spans_match_brute_force(spark, folder, rows):
    assert to_multiset(queries.repeated_spans(spark, folder)) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in find_repeats_by_all_windows(
            rows, 400
        )
    )


def test_near_duplicate_clusters_match_brute_force(spark, folder, rows):
    expected, _ = cluster_by_all_pairs(rows)
    assert to_multiset(queries.near_duplicate_classes(spark, folder)) == Counter(
        expected
    )


def test_flags_only_documents_containing_benchmark_items(spark, folder, rows):
    benchmark_df = queries.read_table(spark, folder, "benchmark")
    items = [item.text.casefold() for item in benchmark_df.collect()]
    contaminated_ids = {
        row[:1]
        for row in rows
        if any(item in (row[1] or "").casefold() for item in items)
    }
    flagged_df = queries.benchmark_leaks(spark, folder).filter("contaminated")
    assert (
        contaminated_ids and set(to_multiset(flagged_df, "doc_id")) == contaminated_ids
    )
