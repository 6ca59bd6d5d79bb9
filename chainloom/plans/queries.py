"""End-to-end jobs that process an extract, write to ``store`` and return the stored results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chainloom.plans.backfill import PriceBackfill
from chainloom.plans.documentation import describe_models
from chainloom.plans.label_run import RunRequest, build_tables, run_labels
from chainloom.plans.warehouse import Warehouse
from chainloom.settings import FLOOR
from chainloom.sources.extract import Extract, Inputs, Source
from chainloom.sources.tables import HashPartitionedTable
from chainloom.sources.window import DateWindow

# The date range covered by the initial load of the price tables.
INITIAL_LOAD = DateWindow(FLOOR, date(2026, 10, 1))


def _open_extract_and_warehouse(
    spark: SparkSession, source: Source, store: str | None
) -> tuple[Extract, Warehouse]:
    return Extract.open(spark, source), Warehouse(
        spark, store, Inputs.of(source).floor or FLOOR
    )


def label_run_full_refresh(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Rebuild and test all nine tables. Return the hourly labels and whether all tests passed."""
    extract, warehouse = _open_extract_and_warehouse(spark, source, store)
    report = run_labels(extract, warehouse, RunRequest(full_refresh=True))
    return warehouse.read("smart_traders").withColumn("run_ok", lit(report.ok))


def model_catalog(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Write and return the column catalog of the nine tables, building them first if needed."""
    extract, warehouse = _open_extract_and_warehouse(spark, source, store)
    if not warehouse.is_built:
        build_tables(extract, warehouse, RunRequest(full_refresh=True))
    catalog = HashPartitionedTable(
        spark, warehouse.path("catalog"), ["table_name", "column_name"], shards=1
    )
    catalog.replace(describe_models(warehouse))
    return catalog.read()


def backfill_batched(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    window: DateWindow = INITIAL_LOAD,
    days_per_batch: int = 3,
) -> DataFrame:
    """Backfill the price tables by running one trial batch, then resuming with the rest."""
    extract, warehouse = _open_extract_and_warehouse(spark, source, store)
    PriceBackfill(extract, warehouse).run(window, days_per_batch, max_batches=1)
    resumed = PriceBackfill(extract, warehouse)
    resumed.run(window, days_per_batch)
    return resumed.read("token_prices_1h")
