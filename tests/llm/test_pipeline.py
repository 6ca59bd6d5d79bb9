"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from collections import Counter
from random import Random

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.made_up import make_df

# Synthetic benchmark item.
BENCHMARK_QUESTION = (
    "which of these twelve invented rivers flows past the old mill into the sea"
)


def write_corpus(spark, corpus_dir, rows):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = make_df(
        spark, "item_id BIGINT, text STRING", [(0, BENCHMARK_QUESTION)]
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(12)
    base_text = generate_text(rng, 200)
    stage_cases = [
        base_text,
        base_text,
        f"{base_text} more",
        "too short",
        "spam " * 50,
        f"{base_text[:90]} {BENCHMARK_QUESTION}",
    ]
    rows = [(doc_id, text, "A") for doc_id, text in enumerate(stage_cases)]
    rows += [
        (doc_id, generate_text(rng, 50), "A") for doc_id in range(10, 20)
    ] + make_edge_case_rows()
    corpus_pipeline.main([write_corpus(spark, tmp_path, rows), f"{tmp_path}/shards"])
    result = spark.read.parquet(f"{tmp_path}/shards").collect()

    # Source A is small and highly weighted, so each of its remaining documents is sampled twice.
    sample_counts = Counter(row.doc_id for row in result if row.source == "A")
    assert sample_counts == dict.fromkeys([0, *range(10, 20)], 2)
    assert not {9000, 9001, 9002, 9005} & {row.doc_id for row in result}
    assert {(row.doc_id, row.text, row.source) for row in result} <= set(rows)
    assert {row.key for row in result} == {"own"}
    shard_sizes = Counter(row.shard for row in result)
    assert (
        len(shard_sizes) == 8
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert len({(row.shard, row.slot) for row in result}) == len(result)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
