"""Helpers for building small test corpora. All text is synthetic."""

from collections import Counter
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.made_up import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    key row unit size copies count node data host kept score position turn piece first slot label
""".split()


def generate_text(rng: Random, n_words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_rows(n_long_words: int = 30_000) -> list[tuple]:
    """Build rows with nulls in each column, blank and long texts, duplicate rows and IDs, and extreme IDs."""
    rng = Random(0)
    duplicate_row = (9003, generate_text(rng, 120), "b")
    return [
        (9000, None, "a"),
        (9001, "", "a"),
        (9002, " \t\r\n\x0b\x0c ", None),
        duplicate_row,
        duplicate_row,
        (9004, generate_text(rng, 30), "a"),
        (9004, generate_text(rng, 40), "b"),
        (None, generate_text(rng, 25), "b"),
        (None, generate_text(rng, 35), None),
        (None, None, None),
        (-(2**63), "Ünï cödé 日本語 🙂\x00 " + generate_text(rng, 15), "é"),
        (2**63 - 1, generate_text(rng, n_long_words), "a"),
        (9005, "x" * 3000, "a"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' internal names."""
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def make_document_rows(texts: list[str], source: str = "a") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
