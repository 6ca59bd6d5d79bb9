"""Provider tags as a slowly changing dimension (SCD Type 2) with a validity interval per version."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, when

from chainloom.entities.tags import TAG_KEY, deduplicate_polls
from chainloom.functions.times import utc_date
from chainloom.operators.ordered import (
    OrderedRows,
    lead_value,
    previous_non_null,
    running_max,
)
from chainloom.operators.placement import prepare_lookup
from chainloom.sources.layers import MergeOnReadTable
from chainloom.sources.scratch import materialize, scratch_scope
from chainloom.sources.tables import DatePartitionedTable
from chainloom.sources.window import DateWindow

HISTORY_COLUMNS = [
    *TAG_KEY,
    "timestamp_from",
    "timestamp_to",
    "category",
    "entity_name",
    "n_polls",
]

_TAG_COLUMNS = ["category", "entity_name"]
_RUN_COLUMNS = [*TAG_KEY, *_TAG_COLUMNS, "timestamp_from", "last_polled_at", "n_polls"]


def _polls_to_runs(polls: DataFrame) -> DataFrame:
    return polls.selectExpr(
        *TAG_KEY,
        *_TAG_COLUMNS,
        "polled_at AS timestamp_from",
        "polled_at AS last_polled_at",
        "1L AS n_polls",
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge consecutive runs of polls with the same tag into versions."""
    tag = struct(*_TAG_COLUMNS)
    version_start = when(~tag.eqNullSafe(col("tag_before")), col("timestamp_from"))
    versioned_runs = (
        OrderedRows.of(runs, TAG_KEY, ["timestamp_from"])
        .measure(
            tag_before=previous_non_null(tag), next_from=lead_value("timestamp_from")
        )
        .measure(version_from=running_max(version_start))
    )
    return (
        versioned_runs.rows.groupBy(*TAG_KEY, *_TAG_COLUMNS, "version_from")
        .agg(
            max_by("next_from", "timestamp_from").alias("timestamp_to"),
            F.max("last_polled_at").alias("last_polled_at"),
            F.sum("n_polls").alias("n_polls"),
        )
        .withColumnRenamed("version_from", "timestamp_from")
    )


def _drop_withdrawn_tags(versions: DataFrame) -> DataFrame:
    return versions.filter(isnotnull("category")).select(HISTORY_COLUMNS)


def build_tag_history(polls: DataFrame) -> DataFrame:
    """Collapse consecutive polls with the same category and entity name into one row per version.

    ``timestamp_to`` is exclusive and marks the next change or withdrawal, if any.
    """
    return _drop_withdrawn_tags(_merge_adjacent_runs(_polls_to_runs(polls)))


def _get_latest_revision(versions: DataFrame) -> DataFrame:
    """Return the versions in the latest revision of each (provider, address) key."""
    latest_revisions = versions.groupBy(TAG_KEY).agg(
        F.max("revision").alias("revision")
    )
    return versions.join(latest_revisions, latest_revisions.columns, "left_semi")


class TagHistory:
    """Persisted output of :func:`build_tag_history`, updated incrementally as polls arrive."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._polls = DatePartitionedTable(
            spark, f"{base_path}/polls", ["address"], time_column="polled_at"
        )
        self._versions = MergeOnReadTable(
            spark, f"{base_path}/versions", _get_latest_revision, ["address"]
        )

    def merge(self, polls: DataFrame) -> None:
        """Extend or close open versions and insert new ones, handling late and duplicate polls.

        Writes are append-only and limited to the polls and the versions of the affected keys.
        """
        with scratch_scope():
            batch = materialize(polls)
            revision = self._versions.revision + 1
            self._polls.insert_missing(batch, ["record_id"])
            runs = self._touched_runs(batch) if revision else _polls_to_runs(batch)
            self._versions.add(
                _merge_adjacent_runs(runs).withColumn("revision", lit(revision))
            )

    def _touched_runs(self, batch: DataFrame) -> DataFrame:
        """Return the full history of the keys in ``batch`` as runs of polls.

        Stored versions last polled before the key's earliest poll in the batch are reused. Only
        later versions are rebuilt from individual polls, so a late poll can still split a version.
        """
        affected_keys = prepare_lookup(
            batch.groupBy(TAG_KEY).agg(F.min("polled_at").alias("delivered_from"))
        )
        versions = materialize(
            _get_latest_revision(self._versions.layers().join(affected_keys, TAG_KEY))
        )
        is_before_batch = col("last_polled_at") < col("delivered_from")
        candidate_starts = (
            versions.filter(~is_before_batch)
            .select(*TAG_KEY, "timestamp_from")
            .union(affected_keys)
        )
        replay_starts = prepare_lookup(
            candidate_starts.groupBy(TAG_KEY).agg(
                F.min("timestamp_from").alias("since")
            )
        )
        (first_day,) = replay_starts.select(utc_date(F.min("since"))).first()
        polls = self._polls.read_window(DateWindow(first_day or date.max)).join(
            replay_starts, TAG_KEY
        )
        replay_polls = deduplicate_polls(
            polls.filter("polled_at >= since").select(batch.columns)
        )
        return (
            versions.filter(is_before_batch)
            .select(_RUN_COLUMNS)
            .unionByName(_polls_to_runs(replay_polls))
        )

    def read(self) -> DataFrame:
        """Return the tag history for all polls merged so far."""
        return _drop_withdrawn_tags(self._versions.read())
