"""Spend per customer and per acquisition channel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, struct, when

from tallycart.functions.money import (
    as_double,
    mean,
    zero_if_null,
    rounded_mean,
    rounded_percent,
    sum_or_zero,
)
from tallycart.functions.rules import is_returned
from tallycart.operators.joins import (
    reduce_by_keys,
    join_copartitioned,
    summarise_by_key,
)
from tallycart.plans.frames import (
    buyers,
    get_order_customer_ids,
    sold_lines,
    spend_by_customer,
    deduplicate_orders,
    deduplicate_sold_lines,
)
from tallycart.sources.shop import open_shop
from tallycart.sources.store import publish

TOP_CUSTOMERS = 10


def customer_spend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per known buyer, by descending spend then id. Orders are not deduplicated."""
    return (
        buyers(orders, customers)
        .select(
            "customer_id",
            "region",
            "acquisition_channel",
            as_double("spend").alias("total_spend"),
            "total_orders",
        )
        .orderBy(desc("total_spend"), "customer_id")
    )


def top_customers_by_spend(
    orders: DataFrame, customers: DataFrame, top: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top rows of ``customer_spend``. Spark's per-partition top-N avoids a full sort."""
    return customer_spend(orders, customers).limit(top)


def is_above_average_spend(spend_df: DataFrame) -> Column:
    """Check whether a row's ``spend`` is strictly above the exact mean spend in ``spend_df``."""
    totals = spend_df.agg(
        struct(F.sum("spend").alias("total"), count("spend").alias("count"))
    )
    totals = totals.scalar()
    return col("spend") * totals["count"] > totals["total"]


def above_average_customers(orders: DataFrame) -> DataFrame:
    """Return one row with the count and revenue share of customers with above-average spend.

    Orders are not deduplicated, and every ``customer_id`` counts, even without a customer record.
    """
    spend_df = spend_by_customer(orders)
    above_average_revenue = F.sum(when(col("above"), col("spend")))
    return spend_df.withColumn("above", is_above_average_spend(spend_df)).agg(
        count_if("above").alias("above_average_customers"),
        rounded_mean("spend").alias("average_customer_spend"),
        as_double(above_average_revenue).alias("above_average_revenue"),
        rounded_percent(above_average_revenue, F.sum("spend")).alias(
            "revenue_share_pct"
        ),
    )


def customer_value_by_channel(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate buyers and spend to date per acquisition channel, as a proxy for lifetime value."""
    return (
        buyers(orders, customers)
        .groupBy("acquisition_channel")
        .agg(
            count("*").alias("total_customers"),
            rounded_mean("spend").alias("average_customer_spend"),
            as_double(F.sum("spend")).alias("total_customer_revenue"),
            rounded_mean("total_orders").alias("average_orders_per_customer"),
        )
        .orderBy(desc("average_customer_spend"), "acquisition_channel")
    )


def favourite_categories(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each customer's ``top_category`` by line revenue, breaking ties by ascending name."""

    def sum_revenue(df: DataFrame, by: Sequence[str]) -> DataFrame:
        return df.groupBy(*by).agg(sum_or_zero("revenue").alias("revenue"))

    categorised = products.filter(isnotnull("category"))
    lines = sold_lines(
        order_items, categorised, get_order_customer_ids(orders), "category"
    )
    lines = deduplicate_sold_lines(
        lines, order_items, "customer_id", "category", "line_total"
    )
    sales = lines.withColumnRenamed("line_total", "revenue")
    return (
        reduce_by_keys(
            sales,
            ["customer_id", "category"],
            sum_revenue,
            keys_from=orders,
            together=True,
        )
        .groupBy("customer_id")
        .agg(
            F.min(struct(-col("revenue"), "category"))["category"].alias("top_category")
        )
    )


def _order_activity(orders: DataFrame) -> DataFrame:
    return (
        deduplicate_orders(
            orders,
            "customer_id",
            "order_date",
            "net_amount",
            "discount_pct",
            "is_returned",
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            count_if(is_returned()).alias("returns"),
            F.sum("net_amount").alias("spend"),
            mean("discount_pct").alias("average_discount_pct"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def customer_profiles(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one profile per customer from deduplicated data, including customers with no orders."""
    dfs = [
        customers,
        summarise_by_key(orders, "customer_id", _order_activity),
        favourite_categories(orders, order_items, products),
    ]
    return join_copartitioned(
        dfs, "customer_id", "left", size_from=[customers, orders]
    ).select(
        "customer_id",
        "region",
        "acquisition_channel",
        zero_if_null("orders").alias("total_orders"),
        zero_if_null("returns").alias("returned_orders"),
        as_double(zero_if_null("spend")).alias("total_spend"),
        "average_discount_pct",
        "first_order_date",
        "last_order_date",
        "top_category",
    )


def run_top_customers_by_spend(
    spark: SparkSession, data_dir: str, top: int = TOP_CUSTOMERS
) -> DataFrame:
    """Report the top customers by spend, with their region, channel and order count."""
    shop = open_shop(spark, data_dir)
    return top_customers_by_spend(shop.orders, shop.customers, top)


def run_above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and revenue of customers with above-average spend."""
    return above_average_customers(open_shop(spark, data_dir).orders)


def run_customer_profile_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one profile per customer: spend, dates, discounts, returns and favourite category."""
    shop = open_shop(spark, data_dir)
    profiles = customer_profiles(
        shop.customers, shop.orders, shop.order_items, shop.products
    )
    return publish(profiles, "customer_profiles", output_dir)
