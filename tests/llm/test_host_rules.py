"""Tests for the quality rules: hand-computed counts, host failure rate shrinkage and SQL parity."""

from random import Random

import duckdb
import pytest

from chainloom.llm.host_rules import drop_rejected, evaluate_documents
from chainloom.llm.queries import quality_verdicts
from chainloom.sqlspec import build_statement
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_and_thresholds(spark):
    filler = [f"f{n}" for n in range(10, 50)]
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "a a a a a": (5, 5, 0, 0, 0, True),
        "a a a a a a": (6, 6, 0, 0, 6, True),
        "é🙂 x <b>\x0b#": (3, 8, 3, 0, 0, True),
        "x\n\n \n \nx\nx\r\nx": (4, 4, 0, 2, 0, True),
        " ".join(filler[:10]): (10, 30, 0, 0, 0, False),
        " ".join(["a b c d e", *filler, "a b\nc d e"]): (50, 130, 0, 0, 10, False),
        " ".join(["a b c d e", *filler[1:], "a b c d e"]): (49, 127, 0, 0, 10, True),
    }
    evaluated_df = evaluate_documents(documents(spark, make_document_rows(list(cases))))
    assert evaluated_df.orderBy("doc_id").select(*COUNT_COLUMNS).collect() == list(
        cases.values()
    )


def test_drops_entire_spam_host_but_shrinkage_keeps_small_host(spark):
    rng = Random(1)
    hosts = {f"fine{n}": (40, 2 + n % 5) for n in range(20)}
    hosts |= {"spam": (60, 54), "small": (3, 2), None: (30, 27)}
    rows = [
        (n, "buy now" if n < n_bad else generate_text(rng, 20), host)
        for host, (n_docs, n_bad) in hosts.items()
        for n in range(n_docs)
    ]
    docs_df = documents(spark, rows)
    filtered_df = drop_rejected(docs_df)
    assert filtered_df.schema == docs_df.schema
    assert to_multiset(filtered_df, "source") == {
        (host,): n_docs - n_bad
        for host, (n_docs, n_bad) in hosts.items()
        if host != "spam"
    }
    assert "Python" not in get_physical_plan(
        filtered_df
    ) and "Arrow" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize("table", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, table):
    docs_df = {
        "sample": spark.read.parquet(f"{sample_dir}/documents.parquet"),
        "odd": documents(spark, make_edge_case_rows(3000)),
        "empty": documents(spark, []),
    }[table]
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as connection:
        connection.register(
            "documents", docs_df.select("doc_id", "text", "source").toArrow()
        )
        expected = connection.sql(build_statement("quality_verdicts")).to_arrow_table()
    assert_same_rows(quality_verdicts(spark, str(tmp_path)), expected)


def test_long_text_is_counted_without_truncation(spark):
    half = " ".join(map(str, range(100_000)))
    evaluated_df = evaluate_documents(
        documents(spark, make_document_rows([f"{half} middle {half}"]))
    )
    assert to_multiset(evaluated_df, "n_words", "n_repeat_words") == {
        (200_001, 200_000): 1
    }
