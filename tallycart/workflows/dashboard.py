"""Export the dashboard datasets as CSV, together or individually.

Each dataset has a different grain, so they are separate data sources and are not meant to be
joined. After every run, each is available at ``<output folder>/datasets/<name>``. Jobs that
export a single dataset return its rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from tallycart.functions.money import as_double
from tallycart.functions.rules import (
    HIGH_DISCOUNT_PCT,
    NEW_CUSTOMER_DAYS,
    AB_TEST_START,
    VARIANTS,
)
from tallycart.plans.revenue import check_control_totals, monthly_revenue_control_totals
from tallycart.session import run_concurrently
from tallycart.sources.shop import Shop, validate_table_schemas, open_shop
from tallycart.sources.store import Store, publish
from tallycart.workflows import reports
from tallycart.workflows.reports import (
    DASHBOARD_DATASETS,
    EXACT_AMOUNT_TYPE,
    RELEASED_DATASETS,
    Report,
    describe_stored,
)


def validate_control_totals(
    shop: Shop, expected: Mapping[str, object] | None
) -> dict[str, object]:
    """Return the control totals. Raise ``TotalsMismatchError`` if any differ from ``expected``."""
    totals = monthly_revenue_control_totals(shop.orders).first().asDict()
    check_control_totals(totals, expected or {})
    return totals


def export_datasets(
    shop: Shop,
    store: Store,
    datasets: Sequence[Report],
    totals: Mapping[str, object],
    options: Mapping[str, object],
    **notes,
) -> None:
    """Overwrite the datasets in one commit, provided the monthly export matches ``totals``."""
    with store.transaction(**notes) as txn:

        def write_dataset(report: Report) -> None:
            txn.replace_csv(report.stored_as, report.build(shop, **options))

        run_concurrently(
            store.spark, (partial(write_dataset, report) for report in datasets)
        )
        exported_totals = _exported_totals(txn.read(reports.BY_MONTH.stored_as))
        check_control_totals(exported_totals.first().asDict(), totals)


def _exported_totals(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.agg(
        count("*").alias("total_months"),
        as_double(F.sum(col("total_net_revenue").cast(EXACT_AMOUNT_TYPE))).alias(
            "total_net_revenue"
        ),
        F.sum("total_orders").alias("total_orders"),
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
    )


def _export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    report: Report,
    **options,
) -> DataFrame:
    report_df = report.build(open_shop(spark, data_dir), **options)
    return publish(report_df, report.stored_as, output_dir, as_csv=True)


def _export_all(
    store: Store,
    data_dir: str,
    datasets: Sequence[Report],
    expected: Mapping[str, object] | None,
    options: Mapping[str, object],
) -> DataFrame:
    validate_table_schemas(
        store.spark, data_dir, sorted({t for report in datasets for t in report.tables})
    )
    shop = open_shop(store.spark, data_dir)
    export_datasets(
        shop, store, datasets, validate_control_totals(shop, expected), options
    )
    return describe_stored(store, datasets, "dataset")


def run_export_csv_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: Mapping[str, object] | None = None,
    start: date = AB_TEST_START,
    variants: Sequence[str] = VARIANTS,
    new_days: int = NEW_CUSTOMER_DAYS,
    threshold: float = HIGH_DISCOUNT_PCT,
) -> DataFrame:
    """Export the seven dashboard datasets, validate their control totals and return a summary."""
    options = {
        "start": start,
        "variants": variants,
        "new_days": new_days,
        "threshold": threshold,
    }
    return _export_all(
        Store(spark, output_dir), data_dir, DASHBOARD_DATASETS, expected, options
    )


def run_dashboard_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: Mapping[str, object] | None = None,
    start: date = AB_TEST_START,
    variants: Sequence[str] = VARIANTS,
    new_days: int = NEW_CUSTOMER_DAYS,
    threshold: float = HIGH_DISCOUNT_PCT,
) -> DataFrame:
    """Publish all dashboard CSV sources, including the regional chart's, and list their paths.

    ``expected`` holds any subset of the control totals, as reported by the upstream system. On a
    mismatch, nothing is written and the error lists each differing total with both values.
    """
    store = Store(spark, output_dir)
    options = {
        "start": start,
        "variants": variants,
        "new_days": new_days,
        "threshold": threshold,
    }
    summary_df = _export_all(store, data_dir, RELEASED_DATASETS, expected, options)
    return summary_df.withColumn("path", concat(lit(store.dataset_path("")), "dataset"))


def run_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the monthly trend of net revenue, orders and average order value."""
    return _export(spark, data_dir, output_dir, reports.BY_MONTH)


def run_customer_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one row per buyer for the Pareto and customer value views."""
    return _export(spark, data_dir, output_dir, reports.BY_CUSTOMER)


def run_discount_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = HIGH_DISCOUNT_PCT,
) -> DataFrame:
    """Export the comparison of high-discount customers with all others."""
    return _export(
        spark, data_dir, output_dir, reports.BY_DISCOUNT, threshold=threshold
    )


def run_ab_test_overall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = AB_TEST_START,
    variants: Sequence[str] = VARIANTS,
) -> DataFrame:
    """Export the checkout A/B test results per variant."""
    return _export(
        spark, data_dir, output_dir, reports.BY_VARIANT, start=start, variants=variants
    )


def run_ab_test_by_customer_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = AB_TEST_START,
    new_days: int = NEW_CUSTOMER_DAYS,
    variants: Sequence[str] = VARIANTS,
) -> DataFrame:
    """Export the checkout A/B test results, segmented by new and repeat customers."""
    options = {"start": start, "new_days": new_days, "variants": variants}
    return _export(spark, data_dir, output_dir, reports.BY_VARIANT_AND_TYPE, **options)


def run_customer_value_by_channel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export buyers and their spend to date per acquisition channel."""
    return _export(spark, data_dir, output_dir, reports.BY_CHANNEL)


def run_order_line_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every order line with its order, product and customer details."""
    return _export(spark, data_dir, output_dir, reports.BY_LINE)
