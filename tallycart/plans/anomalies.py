"""Anomaly detection for daily revenue by region, to catch missing loads, outages and spikes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    explode,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)

from tallycart.functions.money import as_double, zero_if_null
from tallycart.operators.joins import join_null_safe
from tallycart.plans.frames import (
    filter_dated_orders,
    deduplicate_orders,
    with_customer,
)
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import open_shop

BASELINE_DAYS = 28
ANOMALY_MAD_THRESHOLD = 5


def _doubled_median(values: Column, count: int) -> Column:
    sorted_values = sort_array(values)
    return sorted_values[(count - 1) // 2] + sorted_values[count // 2]


def daily_revenue_anomalies(
    orders: DataFrame,
    customers: DataFrame,
    days: int = BASELINE_DAYS,
    deviations: int = ANOMALY_MAD_THRESHOLD,
) -> DataFrame:
    """Compare each region's daily revenue with its rolling median over the preceding ``days``.

    A day is flagged ``high`` or ``low`` if it differs by more than ``deviations`` times the median
    absolute deviation (MAD); the flag is null if the MAD is 0. Medians keep a single outlier from
    distorting the baseline for the following weeks. Days without orders count as 0, only known
    customers are included, and orders are deduplicated.
    """
    if days < 1:
        raise ValueError("the usual level needs at least one day")
    orders_with_region = with_customer(filter_dated_orders(orders), customers, "region")
    daily_revenue = materialize(
        deduplicate_orders(
            orders_with_region, "customer_id", "region", "order_date", "net_amount"
        )
        .groupBy("region", "order_date")
        .agg(F.sum("net_amount").alias("revenue"))
    )
    date_bounds = daily_revenue.agg(F.min("order_date"), F.max("order_date")).first()
    start_date, end_date = (lit(day).cast("date") for day in date_bounds)
    all_dates = explode(sequence(start_date, end_date))
    date_spine = (
        daily_revenue.select("region").distinct().withColumn("order_date", all_dates)
    )
    baseline_window = (
        Window.partitionBy("region").orderBy("order_date").rowsBetween(-days, -1)
    )

    # Scale the median by 2 and the MAD by 4 to avoid division and keep both exact.
    median_x2 = col("halves")
    mad_x4 = col("quarters")
    abs_deviations_x2 = transform(
        "recent", lambda revenue: F.abs(2 * revenue - median_x2)
    )
    deviation_x4 = 4 * col("revenue") - 2 * median_x2
    anomaly_label = when(F.abs(deviation_x4) <= deviations * mad_x4, "normal").when(
        deviation_x4 > 0, "high"
    )
    return (
        join_null_safe(date_spine, daily_revenue, ["region", "order_date"], "left")
        .withColumn("revenue", zero_if_null("revenue"))
        .withColumn("recent", collect_list("revenue").over(baseline_window))
        .filter(datediff("order_date", start_date) >= days)
        .withColumn("halves", _doubled_median(col("recent"), days))
        .withColumn("quarters", _doubled_median(abs_deviations_x2, days))
        .select(
            "region",
            "order_date",
            as_double("revenue").alias("net_revenue"),
            (as_double(median_x2) / 2).alias("usual_revenue"),
            (as_double(mad_x4) / 4).alias("usual_deviation"),
            when(mad_x4 > 0, anomaly_label.otherwise("low")).alias("anomaly"),
        )
    )


def run_daily_revenue_anomalies(
    spark: SparkSession,
    data_dir: str,
    days: int = BASELINE_DAYS,
    deviations: int = ANOMALY_MAD_THRESHOLD,
) -> DataFrame:
    """Flag the days on which a region's revenue is far above or below its rolling baseline."""
    shop = open_shop(spark, data_dir)
    return daily_revenue_anomalies(shop.orders, shop.customers, days, deviations)
