"""Marketing cost, ROI and customer value by channel.

Campaign channels are matched to customer acquisition channels by exact name. Both are unrelated
to an order's sales channel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    desc,
    get,
    isnotnull,
    lit,
    posexplode,
    rank,
    struct,
    when,
    year,
)

from tallycart.functions.money import (
    as_double,
    percent,
    ratio,
    rounded_ratio,
    sum_or_zero,
)
from tallycart.functions.rules import days_since_signup
from tallycart.plans.customers import customer_value_by_channel
from tallycart.plans.frames import (
    deduplicate_orders,
    deduplicated_spend_by_customer,
    with_customer,
)
from tallycart.sources.shop import open_shop

HORIZON_DAYS = (60, 180, 365)


def marketing_roi_by_channel(marketing: DataFrame) -> DataFrame:
    """Aggregate budget and attributed revenue per channel, without deduplication.

    ``marketing_roi`` is revenue divided by budget; cost is not subtracted.
    """
    budget = F.sum("budget")
    revenue = F.sum("attributed_revenue")
    return (
        marketing.groupBy("channel")
        .agg(
            as_double(budget).alias("total_budget"),
            as_double(revenue).alias("total_attributed_revenue"),
            rounded_ratio(revenue, budget).alias("marketing_roi"),
        )
        .orderBy(desc("marketing_roi"), "channel")
    )


def channel_value_vs_roi(
    orders: DataFrame, customers: DataFrame, marketing: DataFrame
) -> DataFrame:
    """Rank channels by customer value and campaign ROI, including those in only one source."""
    customer_value = customer_value_by_channel(orders, customers)
    measures = (
        "total_customers",
        "average_customer_spend",
        "total_budget",
        "marketing_roi",
    )
    channels = (
        customer_value.withColumnRenamed("acquisition_channel", "channel")
        .unionByName(marketing_roi_by_channel(marketing), allowMissingColumns=True)
        .groupBy("channel")
        .agg(*(F.max(name).alias(name) for name in measures))
    )
    # Unpartitioned windows are safe here because there is only one row per channel.
    return channels.withColumns(
        {
            "value_rank": rank().over(Window.orderBy(desc("average_customer_spend"))),
            "roi_rank": rank().over(Window.orderBy(desc("marketing_roi"))),
        }
    )


def channel_value_curve(
    orders: DataFrame, customers: DataFrame, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compute conversion and revenue per signup by acquisition channel and horizon in days.

    Lifetime spend favours the channels with the oldest customers, so a customer is included in a
    horizon only if the order history covers all of it. Orders are deduplicated.
    """
    early_orders = with_customer(
        orders, customers, "acquisition_channel", "signup_date"
    )
    early_orders = early_orders.withColumn("age", days_since_signup()).filter(
        col("age").between(0, max(horizons))
    )
    horizon_spend = [
        F.sum(when(col("age") <= days, col("net_amount"))) for days in horizons
    ]
    purchases = (
        deduplicate_orders(
            early_orders,
            "customer_id",
            "acquisition_channel",
            "signup_date",
            "age",
            "net_amount",
        )
        .groupBy("customer_id", "acquisition_channel", "signup_date")
        .agg(
            F.min("age").alias("first_age"), array(*horizon_spend).alias("spend_within")
        )
    )
    order_date_range = orders.agg(
        struct(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    ).scalar()
    signups = count("is_signup")
    buyers = count_if(col("first_age") <= col("horizon_days"))
    revenue = sum_or_zero(get("spend_within", "place"))
    return (
        customers.withColumn("is_signup", lit(True))
        .unionByName(purchases, allowMissingColumns=True)
        .select("*", posexplode(lit(list(horizons))).alias("place", "horizon_days"))
        .filter(col("signup_date") >= order_date_range["first"])
        .filter(date_add("signup_date", "horizon_days") <= order_date_range["last"])
        .groupBy("acquisition_channel", "horizon_days")
        .agg(
            signups.alias("signups"),
            buyers.alias("buyers"),
            percent(buyers, signups).alias("conversion_pct"),
            as_double(revenue).alias("net_revenue"),
            ratio(revenue, signups).alias("revenue_per_signup"),
        )
    )


def channel_acquisition_payback(
    orders: DataFrame, customers: DataFrame, marketing: DataFrame
) -> DataFrame:
    """Compare each channel's yearly budget with that year's signups and their lifetime spend.

    Orders and campaigns are deduplicated. Campaigns and customers with a null channel or date are
    excluded.
    """
    customer_spend = deduplicated_spend_by_customer(orders)
    cohort_customers = customers.join(customer_spend, "customer_id", "left").select(
        col("acquisition_channel").alias("channel"),
        year("signup_date").alias("cohort_year"),
        "customer_id",
        "spend",
    )
    campaigns = marketing.select(
        "campaign_id", "channel", year("start_date").alias("cohort_year"), "budget"
    ).distinct()
    budget = sum_or_zero("budget")
    signups = count("customer_id")
    revenue = sum_or_zero("spend")
    return (
        cohort_customers.unionByName(campaigns, allowMissingColumns=True)
        .filter(isnotnull("channel") & isnotnull("cohort_year"))
        .groupBy("channel", "cohort_year")
        .agg(
            as_double(budget).alias("total_budget"),
            signups.alias("signups"),
            as_double(revenue).alias("customer_revenue"),
            ratio(budget, signups).alias("cost_per_signup"),
            ratio(revenue, budget).alias("payback_multiple"),
        )
    )


def run_marketing_roi_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report budget, attributed revenue and revenue per budget dollar by marketing channel."""
    return marketing_roi_by_channel(open_shop(spark, data_dir).marketing)


def run_channel_value_vs_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by both customer value and campaign ROI."""
    shop = open_shop(spark, data_dir)
    return channel_value_vs_roi(shop.orders, shop.customers, shop.marketing)


def run_channel_value_curve(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZON_DAYS
) -> DataFrame:
    """Compare acquisition channels at equal customer tenure."""
    shop = open_shop(spark, data_dir)
    return channel_value_curve(shop.orders, shop.customers, horizons)


def run_channel_acquisition_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost per signup and acquisition payback by channel and year."""
    shop = open_shop(spark, data_dir)
    return channel_acquisition_payback(shop.orders, shop.customers, shop.marketing)
