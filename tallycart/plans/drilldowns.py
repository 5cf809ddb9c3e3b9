"""Drill-down queries: row-level detail for the reports, and aggregates by other dimensions.

Like the core reports, they read the tables without deduplicating, so the two can be reconciled.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    inline,
    lag,
    lit,
    struct,
    when,
    year,
)

from tallycart.functions.dates import month_start, year_month
from tallycart.functions.money import (
    as_double,
    percent,
    rounded_growth,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
)
from tallycart.functions.rules import (
    HIGH_DISCOUNT_PCT,
    NEW_CUSTOMER_DAYS,
    AB_TEST_START,
    customer_type,
    days_since_signup,
    has_valid_variant,
    is_in_ab_test,
    is_new_customer,
    is_returned,
)
from tallycart.operators.ranking import sort_with_salt
from tallycart.plans.customers import is_above_average_spend
from tallycart.plans.discounts import summarise_customer_discounts
from tallycart.plans.frames import (
    filter_dated_orders,
    sold_lines,
    spend_by_customer,
    with_customer,
    with_product,
)
from tallycart.plans.revenue import (
    monthly_totals,
    revenue_by,
    revenue_measures,
    revenue_totals,
)
from tallycart.sources.shop import open_shop

_ORDER_SUMMARY_COLUMNS = ("order_id", "customer_id", "order_date", "net_amount")


def _aggregate_by_month(
    df: DataFrame, date_column: str, *aggregates: Column
) -> DataFrame:
    monthly = df.groupBy(month_start(date_column).alias("year_month")).agg(*aggregates)
    return monthly.withColumn("year_month", year_month("year_month"))


# Orders


def run_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, order count and average order value as a single row."""
    return revenue_totals(open_shop(spark, data_dir).orders).select(*revenue_measures())


def run_largest_orders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the largest orders by net amount, any one of which can skew an average."""
    orders = (
        open_shop(spark, data_dir).orders.select(*_ORDER_SUMMARY_COLUMNS).distinct()
    )
    return orders.orderBy(desc("net_amount"), "order_id").limit(top)


def run_returned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the returned order rows used to compute the return rates."""
    return (
        open_shop(spark, data_dir)
        .orders.filter(is_returned())
        .select(*_ORDER_SUMMARY_COLUMNS)
    )


def run_regional_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows used in the regional reports, with the customer's region."""
    shop = open_shop(spark, data_dir)
    orders_with_region = with_customer(shop.orders, shop.customers, "region")
    return orders_with_region.select(*_ORDER_SUMMARY_COLUMNS, "order_year", "region")


def run_variant_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order rows with a valid checkout variant, including those before the test."""
    orders = open_shop(spark, data_dir).orders
    return orders.filter(has_valid_variant()).select(
        *_ORDER_SUMMARY_COLUMNS, "ab_variant"
    )


def run_checkout_test_orders(
    spark: SparkSession, data_dir: str, start: date = AB_TEST_START
) -> DataFrame:
    """Return the order rows included in the checkout A/B test."""
    orders = open_shop(spark, data_dir).orders
    return orders.filter(is_in_ab_test(start)).select(
        *_ORDER_SUMMARY_COLUMNS, "ab_variant"
    )


def run_new_customer_orders(
    spark: SparkSession, data_dir: str, new_days: int = NEW_CUSTOMER_DAYS
) -> DataFrame:
    """Return the order rows from new customers, with the number of days since signup."""
    shop = open_shop(spark, data_dir)
    return (
        with_customer(shop.orders, shop.customers, "signup_date")
        .filter(is_new_customer(new_days))
        .select(*_ORDER_SUMMARY_COLUMNS, days_since_signup().alias("days_since_signup"))
    )


# Revenue


def run_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly revenue totals to calendar years."""
    return (
        monthly_totals(open_shop(spark, data_dir).orders)
        .groupBy(year("month").alias("order_year"))
        .agg(
            count("*").alias("total_months"),
            F.sum("revenue").alias("revenue"),
            F.sum("total_orders").alias("total_orders"),
        )
        .select("order_year", "total_months", *revenue_measures())
    )


def run_revenue_by_channel_and_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order value by sales channel and device."""
    orders = open_shop(spark, data_dir).orders.withColumnRenamed(
        "channel", "sales_channel"
    )
    keys = ("sales_channel", "device")
    return revenue_totals(orders, *keys).select(*keys, *revenue_measures())


def run_monthly_revenue_by_customer_type(
    spark: SparkSession, data_dir: str, new_days: int = NEW_CUSTOMER_DAYS
) -> DataFrame:
    """Return monthly revenue from known customers by customer type (new or repeat)."""
    shop = open_shop(spark, data_dir)
    totals = revenue_totals(
        with_customer(shop.orders, shop.customers, "signup_date"),
        month_start("order_date").alias("month"),
        customer_type(new_days).alias("customer_type"),
    )
    return totals.select(
        year_month("month").alias("year_month"), "customer_type", *revenue_measures()
    )


def run_channel_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales channel's monthly revenue and growth over its prior month with orders."""
    orders = filter_dated_orders(open_shop(spark, data_dir).orders)
    previous_revenue = lag("revenue").over(
        Window.partitionBy("channel").orderBy("month")
    )
    return revenue_by(
        orders, "channel", month_start("order_date").alias("month")
    ).select(
        col("channel").alias("sales_channel"),
        year_month("month").alias("year_month"),
        as_double("revenue").alias("total_net_revenue"),
        rounded_growth("revenue", previous_revenue).alias("growth_pct"),
    )


def run_regional_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's share of revenue from known customers, by stored ``order_year``."""
    shop = open_shop(spark, data_dir)
    orders_with_region = with_customer(shop.orders, shop.customers, "region")
    year_revenue = F.sum("revenue").over(Window.partitionBy("order_year"))
    return revenue_by(orders_with_region, "order_year", "region").select(
        "order_year",
        "region",
        rounded_percent("revenue", year_revenue).alias("revenue_share_pct"),
    )


def run_monthly_orders_and_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of orders and customers per month."""
    return _aggregate_by_month(
        open_shop(spark, data_dir).orders,
        "order_date",
        count_distinct("order_id").alias("total_orders"),
        count_distinct("customer_id").alias("total_customers"),
    )


def run_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returned orders per month and sum their amounts, which still count as revenue."""
    return _aggregate_by_month(
        open_shop(spark, data_dir).orders,
        "order_date",
        count_distinct(when(is_returned(), col("order_id"))).alias("returned_orders"),
        as_double(F.sum(when(is_returned(), col("net_amount")))).alias(
            "returned_revenue"
        ),
    )


def run_discounts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean discount and mean net amount of the order rows in each sales channel."""
    by_channel = open_shop(spark, data_dir).orders.groupBy(
        col("channel").alias("sales_channel")
    )
    return by_channel.agg(
        rounded_mean("discount_pct").alias("average_discount_pct"),
        rounded_mean("net_amount").alias("average_amount"),
    )


# Customers


def run_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table used by the reports, with typed columns and full column names."""
    return open_shop(spark, data_dir).customers


def run_monthly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new accounts per month."""
    customers = open_shop(spark, data_dir).customers
    return _aggregate_by_month(customers, "signup_date", count("*").alias("signups"))


def run_buyers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts with at least one order per region; regions with none report 0."""
    shop = open_shop(spark, data_dir)
    buyer_ids = (
        shop.orders.select("customer_id")
        .distinct()
        .withColumn("has_ordered", lit(True))
    )
    accounts = shop.customers.join(buyer_ids, "customer_id", "left")
    return accounts.groupBy("region").agg(count("has_ordered").alias("buyers"))


def run_customers_by_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers and their total spend, grouped by order count."""
    by_order_count = spend_by_customer(open_shop(spark, data_dir).orders).groupBy(
        "total_orders"
    )
    return by_order_count.agg(
        count("*").alias("total_customers"),
        as_double(F.sum("spend")).alias("total_spend"),
    )


def run_customer_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average order value per customer."""
    totals = revenue_totals(open_shop(spark, data_dir).orders, "customer_id")
    return totals.select("customer_id", *revenue_measures())


def run_customer_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's unrounded percentage of total revenue."""
    orders = open_shop(spark, data_dir).orders
    share = percent("spend", orders.agg(F.sum("net_amount")).scalar())
    return spend_by_customer(orders).select(
        "customer_id", share.alias("revenue_share_pct")
    )


def run_customer_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last order month."""
    by_customer = open_shop(spark, data_dir).orders.groupBy("customer_id")
    return by_customer.agg(
        year_month(F.min("order_date")).alias("first_month"),
        year_month(F.max("order_date")).alias("last_month"),
    )


def run_days_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days from signup to first order per known buyer; negative if it predates signup."""
    shop = open_shop(spark, data_dir)
    first_orders = shop.orders.groupBy("customer_id").agg(
        F.min("order_date").alias("order_date")
    )
    return first_orders.join(shop.customers, "customer_id").select(
        "customer_id", days_since_signup().alias("days_to_first_order")
    )


def run_customer_discount_segments(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_DISCOUNT_PCT
) -> DataFrame:
    """Return each customer's discount segment and average discount."""
    return summarise_customer_discounts(
        open_shop(spark, data_dir).orders, threshold
    ).select(
        "customer_id",
        "discount_segment",
        as_double("mean_discount").alias("average_discount_pct"),
    )


def _get_above_average_spenders(orders: DataFrame) -> DataFrame:
    customer_spend = spend_by_customer(orders)
    return customer_spend.filter(is_above_average_spend(customer_spend))


def run_above_average_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each customer with above-average spend."""
    spenders = _get_above_average_spenders(open_shop(spark, data_dir).orders)
    return spenders.select("customer_id", as_double("spend").alias("total_spend"))


def run_above_average_spenders_by_region(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count known customers with above-average spend and sum their spend, by region."""
    shop = open_shop(spark, data_dir)
    by_region = (
        _get_above_average_spenders(shop.orders)
        .join(shop.customers, "customer_id")
        .groupBy("region")
    )
    return by_region.agg(
        count("*").alias("total_customers"),
        as_double(F.sum("spend")).alias("total_spend"),
    )


# Products


def run_sold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines used for category performance, with product data and return flag."""
    shop = open_shop(spark, data_dir)
    return_flags = shop.orders.select("order_id", "is_returned")
    return sold_lines(
        shop.order_items,
        shop.products,
        return_flags,
        "category",
        "margin_pct",
        copies_from=return_flags,
    ).select(
        "item_id", "order_id", "category", "line_total", "margin_pct", "is_returned"
    )


def run_orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per category, the denominator of the category's return rate."""
    shop = open_shop(spark, data_dir)
    lines = with_product(shop.order_items, shop.products, "category")
    # Both sides have one row per order, so duplicates and large orders cannot fan out the join.
    return (
        lines.groupBy("order_id")
        .agg(collect_set(struct("category")).alias("categories"))
        .join(shop.orders.select("order_id").distinct(), "order_id")
        .select(inline("categories"))
        .groupBy("category")
        .agg(count("*").alias("total_orders"))
    )


def run_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum line revenue per product ID, including IDs missing from the product table."""
    by_product = open_shop(spark, data_dir).order_items.groupBy("product_id")
    return by_product.agg(as_double(F.sum("line_total")).alias("total_revenue"))


# Campaigns


def run_campaign_net_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed revenue minus budget for each campaign row."""
    return open_shop(spark, data_dir).marketing.select(
        "campaign_id",
        col("channel").alias("marketing_channel"),
        "budget",
        "attributed_revenue",
        as_double(col("attributed_revenue") - col("budget")).alias("net_return"),
    )


def run_campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed revenue per budget dollar for each campaign row."""
    roi = rounded_ratio("attributed_revenue", "budget").alias("marketing_roi")
    return open_shop(spark, data_dir).marketing.select("campaign_id", "channel", roi)


def run_campaigns_by_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all campaign rows sorted by budget in descending order."""
    campaigns = open_shop(spark, data_dir).marketing.select(
        "campaign_id", "channel", "budget"
    )
    return sort_with_salt(campaigns, desc("budget"), "campaign_id")
