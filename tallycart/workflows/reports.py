"""Definitions of the reports that the workflows publish, with helpers to compute their totals."""

import inspect
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallycart.functions.money import as_double
from tallycart.plans import (
    categories,
    customers,
    discounts,
    experiments,
    marketing,
    revenue,
)
from tallycart.sources.shop import Shop
from tallycart.sources.store import Store

# Reported amounts are doubles that represent whole cents. Cast to this type to sum them exactly.
EXACT_AMOUNT_TYPE = "decimal(28,2)"


@dataclass(frozen=True)
class Report:
    """A report definition: its transformation, source tables and revenue column."""

    compute: Callable[..., DataFrame]
    tables: tuple[str, ...]
    revenue_column: str
    dataset: str | None = None

    @property
    def name(self) -> str:
        """The report name, taken from its ``compute`` function."""
        return self.compute.__name__

    @property
    def stored_as(self) -> str:
        """The name of the report's table or CSV dataset in a store."""
        return self.dataset or self.name

    def build(self, shop: Shop, **options) -> DataFrame:
        """Build the report, passing only the options that ``compute`` accepts."""
        parameters = inspect.signature(self.compute).parameters
        report_options = {
            name: value for name, value in options.items() if name in parameters
        }
        return self.compute(
            *(getattr(shop, table) for table in self.tables), **report_options
        )

    def totals(self, df: DataFrame) -> DataFrame:
        """Aggregate the report's output to one row with its ``row_count`` and exact ``revenue``."""
        amount = col(self.revenue_column).cast(EXACT_AMOUNT_TYPE)
        return df.agg(count("*").alias("row_count"), F.sum(amount).alias("revenue"))


_ORDER_TABLES = ("orders",)
_BUYER_TABLES = ("orders", "customers")
_LINE_TABLES = ("order_items", "products", "orders")

BY_REGION = Report(revenue.revenue_by_region_year, _BUYER_TABLES, "total_net_revenue")
TOP_CUSTOMERS = Report(customers.top_customers_by_spend, _BUYER_TABLES, "total_spend")
BY_CATEGORY = Report(categories.category_performance, _LINE_TABLES, "total_revenue")
ABOVE_AVERAGE = Report(
    customers.above_average_customers, _ORDER_TABLES, "above_average_revenue"
)
MARKETING = Report(
    marketing.marketing_roi_by_channel, ("marketing",), "total_attributed_revenue"
)

# Dataset names must match the data source names that the dashboard workbooks expect.
BY_MONTH = Report(
    revenue.monthly_revenue,
    _ORDER_TABLES,
    "total_net_revenue",
    "tableau_a1_monthly_revenue",
)
BY_CUSTOMER = Report(
    customers.customer_spend, _BUYER_TABLES, "total_spend", "tableau_a3_customer_pareto"
)
BY_DISCOUNT = Report(
    discounts.discount_segments,
    _ORDER_TABLES,
    "total_revenue",
    "tableau_a4_discount_segments",
)
BY_VARIANT = Report(
    experiments.ab_test_overall,
    _ORDER_TABLES,
    "total_net_revenue",
    "tableau_a5_ab_overall",
)
BY_VARIANT_AND_TYPE = Report(
    experiments.ab_test_by_customer_type,
    _BUYER_TABLES,
    "total_net_revenue",
    "tableau_a6_ab_segments",
)
BY_CHANNEL = Report(
    customers.customer_value_by_channel,
    _BUYER_TABLES,
    "total_customer_revenue",
    "tableau_a7_customer_value_by_channel",
)
BY_LINE = Report(
    categories.order_line_dataset,
    (*_LINE_TABLES, "customers"),
    "line_total",
    "tableau_a8_category_interactive",
)

CORE_REPORTS = (BY_REGION, TOP_CUSTOMERS, BY_CATEGORY, ABOVE_AVERAGE, MARKETING)
DASHBOARD_DATASETS = (
    BY_MONTH,
    BY_CUSTOMER,
    BY_DISCOUNT,
    BY_VARIANT,
    BY_VARIANT_AND_TYPE,
    BY_CHANNEL,
    BY_LINE,
)
RELEASED_DATASETS = (*DASHBOARD_DATASETS, BY_REGION)


def describe_stored(
    store: Store, reports: Iterable[Report], name_column: str
) -> DataFrame:
    """Read each report from the store and return its name, ``row_count`` and ``revenue_total``."""
    summaries = (
        report.totals(store.read(report.stored_as)).select(
            lit(report.stored_as).alias(name_column),
            "row_count",
            as_double("revenue").alias("revenue_total"),
        )
        for report in reports
    )
    return reduce(DataFrame.union, summaries)
