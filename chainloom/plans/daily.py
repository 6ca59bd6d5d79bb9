"""The scheduled pipeline: build models and labels, run data quality checks, and export."""

from chainloom.labels.store import LabelStore
from chainloom.plans.label_run import RunReport, RunRequest, run_labels
from chainloom.plans.models import ModelOptions
from chainloom.plans.warehouse import Warehouse
from chainloom.serving.export import WatermarkExport
from chainloom.sources.extract import Extract


def run_and_publish(
    extract: Extract,
    warehouse: Warehouse,
    request: RunRequest,
    options: ModelOptions = ModelOptions(),
    serving_dir: str | None = None,
) -> RunReport:
    """Build and validate the models and, if the hourly metrics were rebuilt, the derived labels.

    Metrics and labels are exported to ``serving_dir`` only if all checks pass.
    """
    model_report = run_labels(extract, warehouse, request, options)
    if "smart_traders" not in model_report.windows:
        return model_report
    start = model_report.windows["smart_traders"].start
    export_dir = serving_dir if model_report.ok else None
    label_checks = LabelStore(warehouse).maintain(start, request.run_at, export_dir)
    report = RunReport(model_report.windows, [*model_report.checks, *label_checks])
    if report.ok and serving_dir:
        WatermarkExport(warehouse.table("smart_traders"), serving_dir).sync(
            request.run_at, start
        )
    return report
