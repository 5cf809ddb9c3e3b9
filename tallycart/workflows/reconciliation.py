"""Reconcile each report's revenue with its source to show what its joins drop or duplicate."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tallycart.errors import TotalsMismatchError
from tallycart.functions.money import as_double, totals_match, sum_or_zero
from tallycart.functions.rules import is_in_ab_test
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import Shop, open_shop
from tallycart.workflows import reports

# These reports have no joins, so their revenue must match the source to the cent.
_ALL_ORDER_REPORTS = (reports.BY_MONTH, reports.BY_DISCOUNT, reports.BY_VARIANT)
# These all drop orders with no matching customer, so they must fall short by the same amount.
_KNOWN_CUSTOMER_REPORTS = (reports.BY_REGION, reports.BY_CUSTOMER, reports.BY_CHANNEL)


def report_reconciliation(shop: Shop) -> DataFrame:
    """Return source revenue, reported revenue and the difference for nine reports, to the cent."""
    sources = [
        (
            shop.orders,
            "net_amount",
            (reports.BY_MONTH, reports.BY_DISCOUNT, *_KNOWN_CUSTOMER_REPORTS),
        ),
        (
            shop.orders.filter(is_in_ab_test()),
            "net_amount",
            (reports.BY_VARIANT, reports.BY_VARIANT_AND_TYPE),
        ),
        (shop.order_items, "line_total", (reports.BY_CATEGORY, reports.BY_LINE)),
    ]
    totals = []
    for source_df, amount_column, downstream_reports in sources:
        report_names = lit([report.name for report in downstream_reports])
        source_total = source_df.agg(F.sum(amount_column).alias("source"))
        totals.append(source_total.select(explode(report_names), "source", lit(None)))
        totals += [
            report.totals(report.build(shop)).select(
                lit(report.name), lit(None), "revenue"
            )
            for report in downstream_reports
        ]
    source_revenue = sum_or_zero("source")
    reported_revenue = sum_or_zero("reported")
    return (
        reduce(DataFrame.union, totals)
        .toDF("report", "source", "reported")
        .groupBy("report")
        .agg(
            as_double(source_revenue).alias("source_revenue"),
            as_double(reported_revenue).alias("reported_revenue"),
            as_double(reported_revenue - source_revenue).alias("difference"),
        )
    )


def check_reconciliation(reconciliation: DataFrame) -> None:
    """Raise ``TotalsMismatchError`` for differences not caused by unmatched or duplicate rows."""
    rows_by_report = {row.report: row for row in reconciliation.collect()}
    all_order_totals = [rows_by_report[report.name] for report in _ALL_ORDER_REPORTS]
    mismatches = [
        f"{row.report} differs from its source by {row.difference}"
        for row in all_order_totals
        if not totals_match(row.reported_revenue, row.source_revenue)
    ]
    revenues = {
        report.name: rows_by_report[report.name].reported_revenue
        for report in _KNOWN_CUSTOMER_REPORTS
    }
    if not totals_match(min(revenues.values()), max(revenues.values())):
        mismatches.append(f"the reports on known customers disagree: {revenues}")
    if mismatches:
        raise TotalsMismatchError(mismatches)


def run_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's revenue with its source and fail on unexpected differences."""
    reconciliation = materialize(report_reconciliation(open_shop(spark, data_dir)))
    check_reconciliation(reconciliation)
    return reconciliation
