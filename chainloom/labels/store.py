"""Persisted label tables that the daily run updates, validates and exports."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnotnull, least, lit, struct

from chainloom.functions.times import HOUR, midnight
from chainloom.labels import quantiles, verdict
from chainloom.operators.grid import table_max
from chainloom.plans.warehouse import Warehouse
from chainloom.quality.checks import TableChecks, run_checks
from chainloom.serving.export import WatermarkExport
from chainloom.session import map_concurrently
from chainloom.sources.journal import Journal
from chainloom.sources.scratch import materialize, scratch_scope
from chainloom.sources.tables import DatePartitionedTable
from chainloom.sources.window import DateWindow

log = logging.getLogger(__name__)

QUANTILES = "quantile_labels"
VERDICTS = "smart_trader_verdict"
INTERVALS = "label_validity_intervals"

LABEL_KEYS = {
    QUANTILES: ["address", "block_timestamp"],
    VERDICTS: ["address", "block_timestamp"],
    INTERVALS: ["address", "label", "timestamp_from"],
}


class LabelStore:
    """Manages the hourly rank, hourly verdict and validity interval tables built from metrics.

    Intervals are partitioned by the date of their final hour. An incremental run therefore only
    rewrites partitions from just before its window onward, regardless of when an interval began.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rule: verdict.SmartTraderRule = verdict.SmartTraderRule(),
    ) -> None:
        self._warehouse = warehouse
        self._rule = rule
        self._changes = Journal(warehouse.spark, warehouse.path("_label_changes"))

    def table(self, name: str) -> DatePartitionedTable:
        """Return the label table with the given name."""
        time_column = "final_hour" if name == INTERVALS else "block_timestamp"
        path = self._warehouse.path(name)
        return DatePartitionedTable(
            self._warehouse.spark, path, LABEL_KEYS[name], time_column
        )

    def read(self, name: str) -> DataFrame:
        """Read a label table, dropping the internal ``final_hour`` column."""
        return self.table(name).read().drop("final_hour")

    def served(self, name: str, serving_dir: str) -> WatermarkExport:
        """Return the export that syncs a label table to ``serving_dir``."""
        table = self.table(name)
        return WatermarkExport(table, f"{serving_dir}/{name}", table.schema.names)

    def maintain(
        self, start: date, run_at: datetime, serving_dir: str | None = None
    ) -> list[Row]:
        """Update labels for metrics rebuilt from ``start`` onward and return the check results.

        If ``serving_dir`` is set and all checks pass, export the changes, including any still
        pending from earlier runs.
        """
        if not self.table(INTERVALS).exists:
            start = self._warehouse.floor
        pending_from = (self._changes.latest() or {}).get("unexported_from")
        with scratch_scope():
            changed_from = self._last_day_before(start)
            unexported_from = min(
                changed_from, date.fromisoformat(pending_from or str(date.max))
            )
            self._changes.append({"unexported_from": unexported_from})
            self._update(DateWindow(start), DateWindow(changed_from))
            results = self.check().collect()
        for failure in (result for result in results if not result.passed):
            log.error("%s.%s fails %s: %s failures", *failure[:4])
        if serving_dir and all(result.passed for result in results):
            exports = [self.served(name, serving_dir) for name in LABEL_KEYS]
            map_concurrently(
                self._warehouse.spark,
                lambda export: export.sync(run_at, unexported_from),
                exports,
            )
            self._changes.append({"unexported_from": None})
        return results

    def check(self) -> DataFrame:
        """Check that each table's key is unique and non-null."""
        tables = {
            name: self.read(name).select(*key) for name, key in LABEL_KEYS.items()
        }
        return run_checks(
            {name: df.withColumn("key", struct("*")) for name, df in tables.items()},
            {
                name: TableChecks(not_null=key, unique=["key"])
                for name, key in LABEL_KEYS.items()
            },
        )

    def _last_day_before(self, start: date) -> date:
        """Return the latest date with metrics before ``start``, or ``start`` if there is none.

        An update may extend, close or reopen that date's intervals.
        """
        metrics = self._warehouse.table("smart_traders")
        for day in reversed([day for day in metrics.days() if day < start]):
            if not metrics.read_window(
                DateWindow(day, day + timedelta(days=1))
            ).isEmpty():
                return day
        return start

    def _update(self, window: DateWindow, lookback: DateWindow) -> None:
        metrics = self._warehouse.read("smart_traders", window).select(
            verdict.VERDICT_INPUTS
        )
        columns = dict.fromkeys([*quantiles.QUANTILE_COLUMNS, *verdict.VERDICT_COLUMNS])
        labelled = verdict.with_labels(metrics, self._rule).select(*columns)
        hourly_labels = materialize(labelled.sortWithinPartitions(LABEL_KEYS[VERDICTS]))

        boundary = lit(midnight(window.start))
        prior_runs = verdict.find_label_runs(hourly_labels.limit(0))
        if self.table(INTERVALS).exists:
            prior_runs = (
                self.table(INTERVALS)
                .read_window(lookback)
                .filter(col("timestamp_from") < boundary)
                .withColumn("final_hour", least("final_hour", HOUR.shift(boundary, -1)))
                .select(prior_runs.columns)
            )
        runs = verdict.merge_runs_at_boundary(
            prior_runs.union(verdict.find_label_runs(hourly_labels)), boundary
        )
        last_hour = table_max(
            self._warehouse.read("smart_traders", lookback), "block_timestamp"
        )

        ranked = hourly_labels.filter(isnotnull("size_rank")).select(
            quantiles.QUANTILE_COLUMNS
        )
        self.table(QUANTILES).replace_window(ranked, window)
        self.table(VERDICTS).replace_window(
            hourly_labels.select(verdict.VERDICT_COLUMNS), window
        )
        self.table(INTERVALS).replace_window(
            verdict.runs_to_intervals(runs, last_hour), lookback
        )


def diff_intervals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots, marking each interval as inserted, updated, deleted or unchanged."""
    join_keys = LABEL_KEYS[INTERVALS]
    old = before.selectExpr(
        *join_keys, "timestamp_to AS previous_to", "n_hours AS previous_n_hours"
    )
    change_expr = """CASE
        WHEN previous_n_hours IS NULL THEN 'inserted'
        WHEN n_hours IS NULL THEN 'deleted'
        WHEN n_hours = previous_n_hours AND timestamp_to <=> previous_to THEN 'unchanged'
        ELSE 'updated'
    END AS change"""
    joined = after.join(old, join_keys, "full")
    return joined.selectExpr(
        *join_keys, "timestamp_to", "n_hours", "previous_n_hours", change_expr
    )
