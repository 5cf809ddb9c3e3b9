"""Spend, returns and customer retention by discount level."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
    year,
)

from tallycart.functions.money import (
    as_double,
    percent,
    precise_mean,
    ratio,
    rounded_mean,
    round_approximate_amount,
    rounded_ratio,
    sum_or_zero,
)
from tallycart.functions.rules import (
    HIGH_DISCOUNT_PCT,
    discount_out_of_range,
    discount_segment,
    is_returned,
)
from tallycart.operators.joins import summarise_by_key
from tallycart.plans.frames import get_customer_orders, deduplicate_orders
from tallycart.sources.shop import open_shop

# Discount bands in percent, as (exclusive lower bound, inclusive upper bound).
DISCOUNT_BANDS = ((0, 10), (10, 20), (20, 30), (30, 100))


def summarise_customer_discounts(
    orders: DataFrame, threshold: float = HIGH_DISCOUNT_PCT
) -> DataFrame:
    """Compute segment, mean discount, order count and spend per customer, without deduplicating."""

    def aggregate_by_customer(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(
            discount_segment(threshold).alias("discount_segment"),
            precise_mean("discount_pct").alias("mean_discount"),
            count_distinct("order_id").alias("total_orders"),
            F.sum("net_amount").alias("spend"),
        )

    return summarise_by_key(orders, "customer_id", aggregate_by_customer)


def discount_segments(
    orders: DataFrame, threshold: float = HIGH_DISCOUNT_PCT
) -> DataFrame:
    """Compare customers whose mean discount exceeds ``threshold`` percent with all others."""
    return (
        summarise_customer_discounts(orders, threshold)
        .groupBy("discount_segment")
        .agg(
            count("*").alias("total_customers"),
            round_approximate_amount(precise_mean("mean_discount"), 15).alias(
                "average_discount_pct"
            ),
            rounded_mean("total_orders").alias("average_orders_per_customer"),
            rounded_mean("spend").alias("average_customer_spend"),
            as_double(F.sum("spend")).alias("total_revenue"),
            rounded_ratio(F.sum("spend"), F.sum("total_orders")).alias(
                "average_order_value"
            ),
        )
        .orderBy("average_discount_pct", desc("discount_segment"))
    )


def discount_segment_migration(
    orders: DataFrame, threshold: float = HIGH_DISCOUNT_PCT
) -> DataFrame:
    """Count year-over-year customer transitions between discount segments, or to ``Inactive``.

    Orders are deduplicated. The latest year is excluded as a ``from_year``: it has no next year yet.
    """
    next_year = (
        Window.partitionBy("customer_id").orderBy("from_year").rangeBetween(1, 1)
    )
    transitions = (
        get_customer_orders(orders, "net_amount", "discount_pct")
        .groupBy("customer_id", year("order_date").alias("from_year"))
        .agg(
            discount_segment(threshold).alias("from_segment"),
            F.sum("net_amount").alias("spend"),
        )
        .withColumns(
            {
                "to_segment": coalesce(
                    F.max("from_segment").over(next_year), lit("Inactive")
                ),
                "next_spend": F.max("spend").over(next_year),
            }
        )
        .groupBy("from_year", "from_segment", "to_segment")
        .agg(
            count("*").alias("total_customers"),
            sum_or_zero("next_spend").alias("revenue"),
        )
    )
    # From here on there are at most six rows per year.
    cohort_size = F.sum("total_customers").over(
        Window.partitionBy("from_year", "from_segment")
    )
    return (
        transitions.withColumn(
            "latest_year", F.max("from_year").over(Window.partitionBy())
        )
        .filter(col("from_year") < col("latest_year"))
        .select(
            "from_year",
            "from_segment",
            "to_segment",
            "total_customers",
            percent("total_customers", cohort_size).alias("share_pct"),
            as_double("revenue").alias("next_year_revenue"),
        )
    )


def _discount_band() -> Column:
    discount = col("discount_pct")
    band = when(discount.isNull() | discount_out_of_range(), "unknown").when(
        discount == 0, "0"
    )
    for low, high in DISCOUNT_BANDS:
        band = band.when(discount <= high, f"{low}-{high}")
    return band


def discount_depth_performance(orders: DataFrame) -> DataFrame:
    """Compute value and return rate of deduplicated orders per sales channel and discount band."""
    return (
        deduplicate_orders(
            orders,
            "customer_id",
            "channel",
            "discount_pct",
            "net_amount",
            "is_returned",
        )
        .groupBy(
            col("channel").alias("sales_channel"),
            _discount_band().alias("discount_band"),
        )
        .agg(
            count("*").alias("total_orders"),
            count_distinct("customer_id").alias("total_customers"),
            as_double(F.sum("net_amount")).alias("total_net_revenue"),
            ratio(F.sum("net_amount"), count("*")).alias("average_order_value"),
            percent(count_if(is_returned()), count("*")).alias("return_rate_pct"),
        )
    )


def run_discount_segment_migration(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_DISCOUNT_PCT
) -> DataFrame:
    """Report whether customers stay in their discount segment, switch or churn a year later."""
    return discount_segment_migration(open_shop(spark, data_dir).orders, threshold)


def run_discount_depth_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order value and return rate by discount depth."""
    return discount_depth_performance(open_shop(spark, data_dir).orders)
