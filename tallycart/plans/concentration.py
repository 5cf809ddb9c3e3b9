"""Revenue concentration across customers and products. All ranks are exact."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, when

from tallycart.functions.money import (
    as_double,
    zero_if_null,
    percent,
    ratio,
    rounded_mean,
    rounded_percent,
)
from tallycart.operators.ranking import with_running_totals
from tallycart.plans.frames import (
    buyers,
    deduplicate_lines,
    deduplicated_spend_by_customer,
)
from tallycart.sources.shop import open_shop

TOP_PERCENT = 5
# Cumulative revenue thresholds, in percent, for product classes A and B.
CLASS_A_PCT = 80
CLASS_B_PCT = 95


def _rank_by_spend(
    spend_df: DataFrame, *by: str, head: Column | None = None
) -> DataFrame:
    return with_running_totals(
        spend_df, [desc("spend"), "customer_id"], "spend", by, head
    )


def _is_in_top_percent(top_percent: float) -> Column:
    """Check whether a row ranks in its group's ``top_percent``, rounding the row count up."""
    return (col("position") - 1) * 100 < col("group_rows") * Decimal(str(top_percent))


def _is_within_cumulative_share(share_pct: int, amount_col: str) -> Column:
    """Check whether the preceding rows sum to less than ``share_pct`` of the group's total."""
    return (col("running_total") - col(amount_col)) * 100 < col(
        "group_total"
    ) * share_pct


def customer_pareto(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank known buyers by spend, with cumulative Pareto shares. Orders are not deduplicated."""
    return _rank_by_spend(
        buyers(orders, customers).select("customer_id", "spend")
    ).select(
        "customer_id",
        as_double("spend").alias("total_spend"),
        col("position").alias("spend_rank"),
        as_double("running_total").alias("running_revenue"),
        rounded_percent("running_total", "group_total").alias("cumulative_revenue_pct"),
        rounded_percent("position", "group_rows").alias("cumulative_customer_pct"),
    )


def top_percent_customer_profile(
    orders: DataFrame, customers: DataFrame, top_percent: float = TOP_PERCENT
) -> DataFrame:
    """Aggregate the top spenders by region and channel, with their share of all buyers' spend."""
    return (
        _rank_by_spend(buyers(orders, customers), head=_is_in_top_percent(top_percent))
        .groupBy("region", "acquisition_channel")
        .agg(
            count("*").alias("total_customers"),
            as_double(F.sum("spend")).alias("total_revenue"),
            rounded_mean("spend").alias("average_customer_spend"),
            rounded_mean("total_orders").alias("average_orders_per_customer"),
            rounded_percent(F.sum("spend"), F.max("group_total")).alias(
                "revenue_share_pct"
            ),
        )
    )


def spend_concentration(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each region's Gini coefficient and Pareto measures for buyers with positive spend.

    Orders are deduplicated. The sum of pairwise differences needs no self-join: each buyer's spend
    is added once per lower-ranked buyer and subtracted once per higher-ranked buyer.
    """
    spend_df = (
        deduplicated_spend_by_customer(orders)
        .filter(col("spend") > 0)
        .join(customers.select("customer_id", "region"), "customer_id")
    )
    spend, revenue = col("spend"), F.sum("spend")
    pairwise_diff_sum = F.sum(spend * (col("group_rows") + 1 - 2 * col("position")))
    return (
        _rank_by_spend(spend_df, "region")
        .groupBy("region")
        .agg(
            count("*").alias("buyers"),
            as_double(revenue).alias("total_revenue"),
            ratio(pairwise_diff_sum, revenue * count("*")).alias("gini"),
            count_if(_is_within_cumulative_share(80, "spend")).alias(
                "buyers_for_80_pct"
            ),
            percent(F.sum(when(_is_in_top_percent(5), spend)), revenue).alias(
                "top_5_pct_share"
            ),
        )
    )


def product_pareto_classes(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Assign ABC classes to the catalogue by cumulative revenue. Order lines are deduplicated.

    Products with zero revenue, or negative revenue due to refunds, are unranked as ``No revenue``.
    """
    sales = (
        deduplicate_lines(order_items, "product_id", "line_total")
        .groupBy("product_id")
        .agg(F.sum("line_total").alias("revenue"))
    )
    catalogue = products.join(sales, "product_id", "left").select(
        "product_id",
        as_double(zero_if_null("revenue")).alias("total_revenue"),
        greatest("revenue", lit(0)).alias("earned"),
    )
    has_revenue = col("earned") > 0
    return with_running_totals(
        catalogue, [desc("earned"), "product_id"], "earned"
    ).select(
        "product_id",
        "total_revenue",
        when(has_revenue, col("position")).alias("revenue_rank"),
        when(has_revenue, percent("running_total", "group_total")).alias(
            "cumulative_revenue_pct"
        ),
        when(~has_revenue, "No revenue")
        .when(_is_within_cumulative_share(CLASS_A_PCT, "earned"), "A")
        .when(_is_within_cumulative_share(CLASS_B_PCT, "earned"), "B")
        .otherwise("C")
        .alias("product_class"),
    )


def run_customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all buyers ranked by spend, with running revenue and cumulative shares."""
    shop = open_shop(spark, data_dir)
    return customer_pareto(shop.orders, shop.customers)


def run_top_percent_customer_profile(
    spark: SparkSession, data_dir: str, top_percent: float = TOP_PERCENT
) -> DataFrame:
    """Report revenue from the ``top_percent`` of buyers by region and acquisition channel."""
    shop = open_shop(spark, data_dir)
    return top_percent_customer_profile(shop.orders, shop.customers, top_percent)


def run_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer spend concentration for each region."""
    shop = open_shop(spark, data_dir)
    return spend_concentration(shop.orders, shop.customers)


def run_product_pareto_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ABC classification of products by cumulative revenue."""
    shop = open_shop(spark, data_dir)
    return product_pareto_classes(shop.products, shop.order_items)
