"""Tests for the quality classifier, including its accuracy on held-out documents."""

from collections import Counter
from random import Random

import numpy as np
from pyspark.sql.functions import expr

from chainloom.llm.classifier import TrainingConfig, classify, train
from chainloom.llm.queries import quality_scores, read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.made_up import make_df

LABEL_SCHEMA = "doc_id BIGINT, label INT"


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    scores_df = quality_scores(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    joined_df = scores_df.join(labels_df, "doc_id")
    confusion_matrix = to_multiset(joined_df.filter("held_out"), "quality", "predicted")
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )
    assert confusion_matrix[0, 0] > 2 * confusion_matrix[0, 1]

    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels_df = joined_df.select(
        "doc_id", expr("IF(held_out, 1 - quality, quality) AS quality")
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores_df)


def test_learns_word_order_with_sparse_weights(spark):
    rng = Random(10)
    phrases = "red fox", "fox red"
    texts = [
        f"{generate_text(rng, 4)} {phrases[n % 2]} {generate_text(rng, 4)}"
        for n in range(900)
    ]
    docs_df = documents(spark, make_document_rows(texts))
    weights = train(
        docs_df, make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(700)])
    )
    held_out = classify(docs_df, weights).filter("doc_id >= 700").collect()
    assert all(round(row.score) == row.doc_id % 2 for row in held_out)
    assert 0 < np.count_nonzero(weights) < 700


def test_handles_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows()
    labels = [(9000, 0), (9001, 0), (9003, 1), (9003, 1), (9004, 0), (9004, 1)]
    labels += [(None, 1), (9005, None)]
    docs_df = documents(spark, rows)
    scores = classify(
        docs_df, train(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(row[0] for row in rows)
    assert all(0 < row.score < 1 for row in scores)
    scores = dict(scores)
    assert scores[9000] == scores[9001] == scores[9002] < 0.5 < scores[9003]


def test_scores_are_one_half_without_training_examples(spark):
    docs_df = documents(spark, make_document_rows([None, ""]))
    empty_df = documents(spark, [])
    weights = train(
        empty_df, make_df(spark, LABEL_SCHEMA, []), TrainingConfig(epochs=1)
    )
    assert to_multiset(classify(docs_df, weights)) == {(0, 0.5): 1, (1, 0.5): 1}
    assert classify(empty_df, weights).collect() == []
