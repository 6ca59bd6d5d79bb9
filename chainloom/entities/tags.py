"""Normalization and conflict resolution for address tags from external providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, max_by, struct

# TAG_KEY identifies a provider's tag for an address; POLL_KEY identifies one poll of that tag.
TAG_KEY = ["provider", "address"]
POLL_KEY = [*TAG_KEY, "polled_at"]

EXCHANGE = "exchange"
EXPLOITER = "exploiter"


def deduplicate_polls(records: DataFrame) -> DataFrame:
    """Keep the record with the highest ``record_id`` for each poll."""
    record = struct("record_id", "category", "entity_name", "confidence")
    deduplicated = records.groupBy(POLL_KEY).agg(
        max_by(record, "record_id").alias("record")
    )
    return deduplicated.select(*POLL_KEY, "record.*")


def normalize_tags(tags: DataFrame) -> DataFrame:
    """Normalize tag formatting, drop invalid addresses, and deduplicate to one row per poll.

    Null categories are preserved because they indicate that the provider withdrew the tag.
    """
    normalized = tags.selectExpr(
        "provider",
        "lower(trim(address)) AS address",
        "polled_at",
        "record_id",
        "nullif(regexp_replace(lower(trim(category)), '[ _-]+', '_'), '') AS category",
        "nullif(trim(entity_name), '') AS entity_name",
        "confidence",
    )
    return deduplicate_polls(
        normalized.filter(col("address").rlike(r"^0x[0-9a-f]{40}\z"))
    )


def resolve_current_labels(polls: DataFrame) -> DataFrame:
    """Select one category per address by majority vote over each provider's latest poll.

    Ties resolve to the lexicographically smallest category, so row order never affects the result.
    """
    tag = struct("category", "entity_name", "confidence")
    vote_counts = (
        polls.groupBy(TAG_KEY)
        .agg(max_by(tag, "polled_at").alias("tag"))
        .filter(isnotnull("tag.category"))
        .groupBy("address", "tag.category")
        .agg(
            F.min("tag.entity_name").alias("entity_name"),
            avg("tag.confidence").alias("confidence"),
            count("*").alias("n_votes"),
        )
    )
    top_label = expr(
        "min_by(struct(category, entity_name, confidence, n_votes), struct(-n_votes, category))"
    )
    return (
        vote_counts.groupBy("address")
        .agg(top_label.alias("winner"), F.sum("n_votes").alias("n_providers"))
        .select("address", "winner.*", "n_providers")
    )


def get_addresses_in_category(labels: DataFrame, category: str) -> DataFrame:
    """Return the addresses whose current category is ``category``."""
    return labels.filter(col("category") == category).select("address")
