"""End-to-end pipeline from raw CSV lines to stored reports and dashboard datasets."""

import json
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallycart.functions.rules import (
    HIGH_DISCOUNT_PCT,
    NEW_CUSTOMER_DAYS,
    AB_TEST_START,
    VARIANTS,
)
from tallycart.session import run_concurrently
from tallycart.sources.scratch import new_scratch_path
from tallycart.sources.shop import Shop
from tallycart.sources.store import Store
from tallycart.workflows.core_reports import store_core_reports
from tallycart.workflows.csv_import import read_import_lines, import_lines
from tallycart.workflows.dashboard import validate_control_totals, export_datasets
from tallycart.workflows.reports import (
    CORE_REPORTS,
    DASHBOARD_DATASETS,
    describe_stored,
)


def csv_to_dashboard(
    lines: DataFrame,
    output_dir: str,
    expected: Mapping[str, object] | None = None,
    **options,
) -> DataFrame:
    """Populate the ``tables``, ``reports`` and ``dashboard`` stores and summarise the 12 outputs.

    Reports and datasets record the version of the imported tables they were built from, so a
    restart reruns only the unfinished steps, while new files trigger all of them. Changing
    ``options`` reruns the export. If the imported orders do not match an ``expected`` control
    total, reports and datasets are left unchanged.
    """
    spark = lines.sparkSession
    table_store, report_store, dashboard_store = (
        Store(spark, f"{output_dir}/{name}")
        for name in ("tables", "reports", "dashboard")
    )
    import_lines(lines, table_store)

    shop = Shop(lambda table: table_store.read(table).drop("file_name", "line_no"))
    totals = validate_control_totals(shop, expected)
    report_metadata = {"tables_version": table_store.version}
    dashboard_metadata = {
        **report_metadata,
        "settings": json.dumps(options, sort_keys=True, default=str),
    }
    steps = []
    if report_store.notes != report_metadata:
        steps.append(partial(store_core_reports, shop, report_store, **report_metadata))
    if dashboard_store.notes != dashboard_metadata:
        export_args = (shop, dashboard_store, DASHBOARD_DATASETS, totals, options)
        steps.append(partial(export_datasets, *export_args, **dashboard_metadata))
    run_concurrently(spark, steps)
    dashboard_store.place_datasets()
    return describe_stored(report_store, CORE_REPORTS, "output_name").union(
        describe_stored(dashboard_store, DASHBOARD_DATASETS, "output_name")
    )


def run_csv_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_files: bool = False,
    expected: Mapping[str, object] | None = None,
    start: date = AB_TEST_START,
    variants: Sequence[str] = VARIANTS,
    new_days: int = NEW_CUSTOMER_DAYS,
    threshold: float = HIGH_DISCOUNT_PCT,
) -> DataFrame:
    """Import the CSV files, store the core reports and export the dashboard datasets."""
    lines = read_import_lines(spark, data_dir, raw_files)
    options = {
        "start": start,
        "variants": variants,
        "new_days": new_days,
        "threshold": threshold,
    }
    return csv_to_dashboard(
        lines, output_dir or new_scratch_path(spark, "output"), expected, **options
    )
