"""Seed data: the token and pool whitelists, maintained manually as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from chainloom.sources.schemas import SOURCE_SCHEMAS

SEED_KEYS = {"token_whitelist": "token_address", "pool_whitelist": "pool_address"}

# RFC 4180 CSV: quotes are escaped by doubling, fields may span lines, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
}


def read_seed_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a seed CSV with its declared schema, failing on a header mismatch or malformed value."""
    reader = spark.read.schema(SOURCE_SCHEMAS[table]).options(**CSV_DIALECT)
    return reader.csv(path, mode="FAILFAST", enforceSchema=False)
