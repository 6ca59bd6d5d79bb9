"""Tests for incremental exports, schema evolution and versioned table releases."""

from datetime import UTC, date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from chainloom.serving.export import WatermarkExport
from chainloom.serving.releases import ParityError, VersionedTable
from chainloom.serving.schema import (
    DestructiveChangeError,
    SchemaChanges,
    evolve_schema,
)
from chainloom.settings import FLOOR
from chainloom.sources.tables import DatePartitionedTable
from chainloom.sources.window import DateWindow
from tests.compare import list_parquet_files, to_sorted_tuples
from tests.made_up import at, make_df

SCHEMA = "id INT, block_timestamp TIMESTAMP, score FLOAT, fee DECIMAL(5, 2)"
COLUMNS = ["id", "block_timestamp"]
RUN_AT = at(4, hours=6).replace(tzinfo=UTC)


def rows(spark, *ids):
    """Build a DataFrame with one row per ID, each dated `id % 10` days after FLOOR."""
    return make_df(
        spark,
        SCHEMA,
        [(row_id, at(row_id % 10), 0.5, Decimal("1.25")) for row_id in ids],
    )


@pytest.fixture
def source(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "source"))
    table.replace(rows(spark, 0, 1))
    return table


@pytest.fixture
def export(source, tmp_path):
    return WatermarkExport(source, str(tmp_path / "served"), COLUMNS, ["id"])


@pytest.fixture
def releases(source, tmp_path):
    return VersionedTable(source, str(tmp_path / "served"), ["id"])


def test_sync_reexports_watermark_day_and_recovers_from_crash_before_commit(
    spark, source, export
):
    export.sync(RUN_AT)
    source.append(rows(spark, 11, 2))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("chainloom.sources.journal.Journal.append", lambda *_: 1 / 0)
        export.sync(RUN_AT)
    sync_record = export.sync(RUN_AT)
    assert to_sorted_tuples(export.read(), "id", "sync_number") == [
        (0, 1),
        (1, 2),
        (2, 2),
        (11, 2),
    ]
    assert (sync_record["watermark"], sync_record["freshness_seconds"]) == (
        "2026-09-25",
        54 * 3600,
    )
    assert len(export.history()) == 2


def test_days_before_watermark_are_exported_only_with_changed_from(
    spark, source, export
):
    export.sync(RUN_AT)
    source.append(rows(spark, 10))
    export.sync(RUN_AT)
    assert to_sorted_tuples(export.read(), "id") == [(0,), (1,)]
    export.sync(RUN_AT, changed_from=FLOOR)
    assert to_sorted_tuples(export.read(), "id") == [(0,), (1,), (10,)]


def test_additive_changes_apply_without_rewriting_files(source):
    files_before = list_parquet_files(source.path)
    target_schema = StructType.fromDDL(
        "id BIGINT, block_timestamp TIMESTAMP, score DOUBLE, fee DECIMAL(20, 4), note STRING"
    )
    assert evolve_schema(source, target_schema) == SchemaChanges(
        ["note"], ["id", "score", "fee"], {}
    )
    assert evolve_schema(source, target_schema) == SchemaChanges([], [], {})
    assert (
        source.read().schema == target_schema
        and list_parquet_files(source.path) == files_before
    )
    assert to_sorted_tuples(source.read())[0] == (0, at(0), 0.5, Decimal("1.25"), None)


def test_destructive_schema_change_is_rejected_and_reports_all_offending_columns(
    source,
):
    schema_before = source.schema
    target_ddl = "id SMALLINT, block_timestamp TIMESTAMP, fee DECIMAL(5, 3), a STRING, b INT NOT NULL"
    with pytest.raises(DestructiveChangeError) as exc_info:
        evolve_schema(source, StructType.fromDDL(target_ddl))
    assert sorted(exc_info.value.columns) == ["b", "fee", "id", "score"]
    assert source.schema == schema_before


def test_publish_catches_up_switches_version_and_supports_rollback(
    spark, source, releases
):
    backfill_window = DateWindow(date(2026, 1, 1), date(2026, 9, 25))
    releases.fill(1, COLUMNS, backfill_window, days_per_batch=2)
    releases.publish(1)
    releases.fill(2, [*COLUMNS, "score"], backfill_window, max_batches=1)
    first_day_files = list_parquet_files(releases.version(2).path)
    releases.fill(2, [*COLUMNS, "score"], backfill_window)
    source.append(rows(spark, 3))
    assert releases.read().columns == COLUMNS and first_day_files < list_parquet_files(
        releases.version(2).path
    )

    releases.publish(2)
    assert to_sorted_tuples(releases.read(), "id", "score") == [
        (0, 0.5),
        (1, 0.5),
        (3, 0.5),
    ]
    with pytest.raises(ValueError, match="must not change"):
        releases.fill(1, COLUMNS, backfill_window)
    assert releases.roll_back() == 1 and to_sorted_tuples(releases.read(), "id") == [
        (0,),
        (1,),
    ]
    with pytest.raises(ValueError, match="no earlier version"):
        releases.roll_back()


def test_parity_failure_blocks_publish_until_version_is_refilled(
    spark, source, releases
):
    releases.fill(1, COLUMNS, DateWindow(FLOOR, date(2026, 9, 25)), days_per_batch=2)
    source.append(rows(spark, 10))
    with pytest.raises(ParityError) as exc_info:
        releases.publish(1)
    assert exc_info.value.days == [FLOOR] and releases.live_version is None

    releases.refill(1, exc_info.value.days)
    releases.publish(1)
    assert to_sorted_tuples(releases.read(), "id") == [(0,), (1,), (10,)]
