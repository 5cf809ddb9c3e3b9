"""Retention and repeat purchase metrics. Orders are deduplicated; undated orders are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    first,
    lag,
    lit,
    unix_date,
    when,
    year,
)

from tallycart.functions.dates import month_index, month_start, year_month
from tallycart.functions.money import as_double, percent, ratio, sum_or_zero
from tallycart.functions.rules import HIGH_DISCOUNT_PCT, discount_segment
from tallycart.operators.ranking import with_running_totals
from tallycart.plans.frames import get_customer_orders
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import open_shop

RFM_SCORES = 5
LOYALTY_DAYS = 180


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of buyers grouped by first order month."""
    # Aggregating first limits skew: every customer is reduced to one row per month.
    active_months = (
        get_customer_orders(orders, "net_amount")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("net_amount").alias("spend"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_months = active_months.groupBy("cohort", "month").agg(
        count("*").alias("active_customers"), sum_or_zero("spend").alias("revenue")
    )
    # Every cohort member is active in the first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_months.withColumn("cohort_customers", cohort_size).select(
        year_month("cohort").alias("cohort_month"),
        (month_index("month") - month_index("cohort")).alias("months_since"),
        "cohort_customers",
        "active_customers",
        percent("active_customers", "cohort_customers").alias("retention_pct"),
        as_double("revenue").alias("net_revenue"),
    )


def first_order_discount_loyalty(
    orders: DataFrame, days: int = LOYALTY_DAYS, threshold: float = HIGH_DISCOUNT_PCT
) -> DataFrame:
    """Compute repeat purchase rates by first-order discount segment and cohort year.

    Segmenting on all of a customer's orders biases the extremes towards one-time buyers, so only
    the first order date is used. Every buyer is observed for the same number of ``days``; buyers
    whose observation period extends beyond the order history are excluded.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    max_order_date = orders.agg(F.max("order_date")).scalar()
    in_followup_period = datediff("order_date", "first_day").between(1, days)
    eligible_buyers = (
        get_customer_orders(orders, "net_amount", "discount_pct")
        .groupBy("customer_id", "order_date")
        .agg(
            discount_segment(threshold).alias("segment"),
            F.sum("net_amount").alias("spend"),
        )
        .withColumn("first_day", first("order_date").over(customer_window))
        .withColumn("discount_segment", first("segment").over(customer_window))
        .filter(date_add("first_day", days) <= max_order_date)
        .groupBy("customer_id", "first_day", "discount_segment")
        .agg(
            bool_or(in_followup_period).alias("came_back"),
            F.sum(when(in_followup_period, col("spend"))).alias("spend"),
        )
    )
    return eligible_buyers.groupBy(
        year("first_day").alias("cohort_year"), "discount_segment"
    ).agg(
        count("*").alias("buyers"),
        count_if("came_back").alias("repeat_buyers"),
        percent(count_if("came_back"), count("*")).alias("repeat_pct"),
        ratio(sum_or_zero("spend"), count("*")).alias("later_revenue_per_buyer"),
    )


def repeat_purchase_intervals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute repeat buyer counts and days between consecutive orders per acquisition channel.

    The exact median and 90th percentile are computed from a histogram of gap lengths, which has at
    most one row per channel and gap length.
    """
    customer_window = Window.partitionBy("customer_id")
    previous_order_date = lag("order_date").over(customer_window.orderBy("order_date"))
    order_days = (
        get_customer_orders(orders)
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders"))
        .select(
            "customer_id",
            "orders",
            datediff("order_date", previous_order_date).alias("wait"),
            (F.sum("orders").over(customer_window) > 1).alias("repeats"),
        )
        .join(customers, "customer_id")
    )
    # A day's first order gets the gap since the previous order date; the rest get a gap of 0.
    # A customer's very first order has a null gap, so the null-gap rows give the buyer count.
    histogram = (
        order_days.selectExpr(
            "acquisition_channel",
            "repeats",
            "stack(2, wait, 1L, 0, orders - 1) AS (days, times)",
        )
        .filter(col("times") > 0)
        .groupBy("acquisition_channel", "repeats", "days")
        .agg(F.sum("times").alias("times"))
    )
    gap_days = col("days")
    frequency = col("times")
    gap_count = when(gap_days.isNotNull(), frequency)
    channel_window = Window.partitionBy("acquisition_channel")
    cumulative = histogram.withColumns(
        {
            "gaps_so_far": F.sum(gap_count).over(channel_window.orderBy(gap_days)),
            "all_gaps": F.sum(gap_count).over(channel_window),
        }
    )

    def percentile(pct: int) -> Column:
        return F.min(when(col("gaps_so_far") * 100 >= col("all_gaps") * pct, gap_days))

    return cumulative.groupBy("acquisition_channel").agg(
        F.sum(when(gap_days.isNull(), frequency)).alias("buyers"),
        sum_or_zero(when(gap_days.isNull() & col("repeats"), frequency)).alias(
            "repeat_buyers"
        ),
        sum_or_zero(gap_count).alias("gaps"),
        ratio(F.sum(gap_days * frequency), F.sum(gap_count)).alias("mean_gap_days"),
        percentile(50).alias("median_gap_days"),
        percentile(90).alias("p90_gap_days"),
    )


def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend; ties get the same score.

    A score is 1 plus the number of quintile boundaries the value strictly exceeds. This needs only
    four exact boundaries per measure and avoids a global ranking of buyers.
    """
    rfm_metrics = materialize(
        get_customer_orders(orders, "net_amount")
        .groupBy("customer_id")
        .agg(
            unix_date(F.max("order_date")).alias("last_day"),
            count("*").alias("total_orders"),
            sum_or_zero("net_amount").alias("spend"),
        )
    )
    boundaries = _compute_quintile_boundaries(
        rfm_metrics, ["last_day", "total_orders", "spend"]
    )

    def score(measure: str) -> Column:
        exceeded = [
            (col(measure) > bound).cast("int") for bound in boundaries[measure][:-1]
        ]
        return sum(exceeded, lit(1))

    latest_day = int(max(boundaries["last_day"], default=0))
    return rfm_metrics.select(
        "customer_id",
        (latest_day - col("last_day")).alias("recency_days"),
        "total_orders",
        as_double("spend").alias("total_spend"),
        score("last_day").alias("recency_score"),
        score("total_orders").alias("frequency_score"),
        score("spend").alias("spend_score"),
    )


def _compute_quintile_boundaries(df: DataFrame, measures: list[str]) -> dict[str, list]:
    """Return the exact 20th, 40th, ... 100th percentiles (nearest rank) of each measure."""
    histogram = (
        df.unpivot([], measures, "measure", "value").groupBy("measure", "value").count()
    )
    cumulative = with_running_totals(histogram, ["value"], "count", by=["measure"])
    scaled_running_total = col("running_total") * RFM_SCORES
    boundary_exprs = [
        F.min(when(scaled_running_total >= col("group_total") * quintile, col("value")))
        for quintile in range(1, RFM_SCORES + 1)
    ]
    boundaries = dict(
        cumulative.groupBy("measure").agg(array(*boundary_exprs)).collect()
    )
    return {measure: boundaries.get(measure, []) for measure in measures}


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and revenue for each monthly cohort of first-time buyers."""
    return cohort_retention(open_shop(spark, data_dir).orders)


def run_first_order_discount_loyalty(
    spark: SparkSession,
    data_dir: str,
    days: int = LOYALTY_DAYS,
    threshold: float = HIGH_DISCOUNT_PCT,
) -> DataFrame:
    """Compare repeat purchase rates of buyers with and without a high first-order discount."""
    return first_order_discount_loyalty(
        open_shop(spark, data_dir).orders, days, threshold
    )


def run_repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeat buyers and days between orders for each acquisition channel."""
    shop = open_shop(spark, data_dir)
    return repeat_purchase_intervals(shop.orders, shop.customers)


def run_customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each buyer's recency, frequency and spend (RFM) scores for targeting."""
    return customer_rfm_scores(open_shop(spark, data_dir).orders)
