"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality), each stored as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length

from chainloom.llm import classifier
from chainloom.llm.decontamination import flag_contaminated
from chainloom.llm.frames import doc_id_column, store, clean_text_column
from chainloom.llm.host_rules import evaluate_documents
from chainloom.llm.lm_scoring import score_documents
from chainloom.llm.mixing import MixConfig, plan_mix
from chainloom.llm.near_duplicates import cluster_near_duplicates
from chainloom.llm.repeats import remove_repeats
from chainloom.llm.sharding import place_rows
from chainloom.llm.token_store import read_token_store, write_token_store
from chainloom.llm.wrappers import extract_main_text, induce_wrappers
from chainloom.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = [3, 1, 2]
N_SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def default_mix_config() -> MixConfig:
    """Return a 1.5x mix config that cycles weights 3, 1, 2 over sources by name, null last."""
    weight_index = (col("source_rank") - 1) % len(SOURCE_WEIGHTS)
    return MixConfig(lit(SOURCE_WEIGHTS)[weight_index], total_ratio=1.5, max_copies=2)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of copies and words sampled from each document by the default mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), default_mix_config())
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using wrappers induced from the same pages."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, induce_wrappers(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on six of seven folds."""
    scores = score_documents(read_table(spark, data_dir, "documents"), ~_in_fold(2, 7))
    return scores.selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "bits_per_byte",
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a new token store and read back their offsets and checksums.

    The store is left in the shared scratch directory. ``tokenizer_dir`` defaults to
    ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store_dir = new_scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir, "documents"), store_dir, tokenizer_path, END_ID
    )
    return read_token_store(spark, store_dir, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using Jaccard >= 0.8 on 5-word shingles."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scores = classifier.classify(docs, classifier.train(docs, labels.filter(~held_out)))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one."""
    docs = read_table(spark, data_dir, "documents")
    entries = docs.select(
        doc_id_column(docs),
        (octet_length(clean_text_column(docs)).cast("long") + 1).alias("size"),
        crc32(clean_text_column(docs)).alias("text_crc32"),
    )
    return place_rows(store(entries), N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining bytes."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    docs, benchmark = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)
