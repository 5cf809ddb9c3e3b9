"""Revenue over time and by region. Returned and negative orders are always included."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    month,
    rank,
    sequence,
    when,
)

from tallycart.errors import TotalsMismatchError
from tallycart.functions.dates import month_start, year_month
from tallycart.functions.money import (
    as_double,
    ratio,
    rounded_growth,
    rounded_percent,
    rounded_ratio,
    totals_match,
    sum_or_zero,
)
from tallycart.operators.distinct import count_ids
from tallycart.plans.frames import (
    get_customer_orders,
    filter_dated_orders,
    deduplicate_orders,
    with_customer,
)
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import open_shop

WEEK_DAYS = 7
FOUR_WEEK_DAYS = 28


def revenue_by(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum exact ``revenue`` by ``keys``, without deduplication."""
    return orders.groupBy(*keys).agg(F.sum("net_amount").alias("revenue"))


def revenue_totals(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate raw order rows by ``keys`` into exact ``revenue`` and distinct ``total_orders``."""
    totals = count_ids(orders, "order_id", keys, revenue=F.sum("net_amount"))
    return totals.withColumnRenamed("ids", "total_orders")


def revenue_measures() -> list[Column]:
    """Return the report columns for ``revenue``, ``total_orders`` and average order value."""
    return [
        as_double("revenue").alias("total_net_revenue"),
        col("total_orders"),
        rounded_ratio("revenue", "total_orders").alias("average_order_value"),
    ]


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Compute ``revenue_totals`` per order date ``month``, which is null for undated orders."""
    return revenue_totals(orders, month_start("order_date").alias("month"))


def revenue_by_region_year(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute revenue, orders and average order value by region and stored ``order_year``.

    Orders without a matching customer are excluded.
    """
    return (
        revenue_totals(
            with_customer(orders, customers, "region"), "region", "order_year"
        )
        .select("region", "order_year", *revenue_measures())
        .orderBy("region", "order_year")
    )


def regional_yoy_growth(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare each region's yearly revenue with its most recent prior year that had orders.

    Orders are not deduplicated.
    """
    previous_revenue = lag("revenue").over(
        Window.partitionBy("region").orderBy("order_year")
    )
    return (
        revenue_by(with_customer(orders, customers, "region"), "region", "order_year")
        .withColumn("previous", previous_revenue)
        .select(
            "region",
            "order_year",
            as_double("revenue").alias("total_net_revenue"),
            as_double("previous").alias("previous_year_revenue"),
            rounded_growth("revenue", "previous").alias("yoy_growth_pct"),
        )
        .orderBy("region", "order_year")
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Compute revenue, orders and average order value per calendar month from raw order rows."""
    return (
        monthly_totals(orders)
        .select(year_month("month").alias("year_month"), *revenue_measures())
        .orderBy("year_month")
    )


def monthly_revenue_control_totals(orders: DataFrame) -> DataFrame:
    """Return one row of control totals: month count, revenue, orders, first and last month."""
    return monthly_totals(orders).agg(
        count("*").alias("total_months"),
        as_double(F.sum("revenue")).alias("total_net_revenue"),
        F.sum("total_orders").alias("total_orders"),
        year_month(F.min("month")).alias("first_month"),
        year_month(F.max("month")).alias("last_month"),
    )


def check_control_totals(
    actual: Mapping[str, object], expected: Mapping[str, object]
) -> None:
    """Raise ``TotalsMismatchError`` listing each expected total that differs from ``actual``."""
    if unknown := sorted(set(expected) - set(actual)):
        raise ValueError(f"no such control totals: {', '.join(unknown)}")

    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return totals_match(actual_value, float(expected_value))
        return actual_value == expected_value

    mismatches = [
        f"{name} is {actual[name]}, expected {value}"
        for name, value in expected.items()
        if not values_match(actual[name], value)
    ]
    if mismatches:
        raise TotalsMismatchError(mismatches)


def monthly_seasonality(orders: DataFrame) -> DataFrame:
    """Compute each month's revenue share and rank within its year, and its year-over-year growth.

    Overall growth inflates later months; a true seasonal peak keeps its rank across years.
    """
    year_window = Window.partitionBy("order_year")
    yoy_window = (
        Window.partitionBy("order_month").orderBy("order_year").rangeBetween(-1, -1)
    )
    revenue_by_month = revenue_by(
        filter_dated_orders(orders),
        F.year("order_date").alias("order_year"),
        month("order_date").alias("order_month"),
    )
    return revenue_by_month.select(
        "order_year",
        "order_month",
        as_double("revenue").alias("total_net_revenue"),
        rounded_percent("revenue", F.sum("revenue").over(year_window)).alias(
            "share_of_year_pct"
        ),
        rank().over(year_window.orderBy(desc("revenue"))).alias("rank_in_year"),
        rounded_growth("revenue", F.max("revenue").over(yoy_window)).alias(
            "same_month_yoy_pct"
        ),
    )


def daily_revenue_rolling(orders: DataFrame) -> DataFrame:
    """Compute daily, rolling and year-to-date revenue per calendar day from deduplicated orders.

    Distinct buyer counts are not additive across days. Instead, each order date starts an active
    interval for its customer, ending after 28 days or at their next order date. The rolling count
    is the running sum of interval starts (+1) and ends (-1). Every window partition holds at most
    one row per calendar day.
    """
    orders = filter_dated_orders(orders)
    date_spine = orders.agg(
        explode(sequence(F.min("order_date"), F.max("order_date"))).alias("order_date")
    ).withColumn("in_calendar", lit(True))
    sales = deduplicate_orders(orders, "order_date", "net_amount")

    next_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    buyer_deltas = (
        orders.filter(isnotnull("customer_id"))
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("end", least(next_date, date_add("order_date", FOUR_WEEK_DAYS)))
        .selectExpr("stack(2, order_date, 1, end, -1) AS (order_date, buyer_change)")
    )

    daily_totals = (
        date_spine.unionByName(sales, allowMissingColumns=True)
        .unionByName(buyer_deltas, allowMissingColumns=True)
        .groupBy("order_date")
        .agg(
            bool_or("in_calendar").alias("in_calendar"),
            count("order_id").alias("total_orders"),
            sum_or_zero("net_amount").alias("revenue"),
            sum_or_zero("buyer_change").alias("buyer_change"),
        )
        .filter("in_calendar")
    )
    date_window = Window.orderBy("order_date")
    ytd_window = Window.partitionBy(F.year("order_date")).orderBy("order_date")

    def trailing_revenue(num_days: int) -> Column:
        return as_double(
            F.sum("revenue").over(date_window.rowsBetween(1 - num_days, 0))
        )

    return daily_totals.select(
        "order_date",
        "total_orders",
        as_double("revenue").alias("net_revenue"),
        trailing_revenue(WEEK_DAYS).alias("revenue_7d"),
        trailing_revenue(FOUR_WEEK_DAYS).alias("revenue_28d"),
        F.sum("buyer_change").over(date_window).alias("buyers_28d"),
        as_double(F.sum("revenue").over(ytd_window)).alias("revenue_ytd"),
    )


def regional_growth_levers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Decompose each region's yearly revenue change into buyer, frequency and order value effects.

    Revenue is buyers * orders per buyer * average order value. The factors are moved from their
    previous-year to their current-year values in that order, so the effects sum to the change.
    Years are derived from the order date and orders are deduplicated. A region appears for a year
    only if it also had orders in the previous year.
    """
    regional_orders = with_customer(filter_dated_orders(orders), customers, "region")
    agg_exprs = {
        "buyers": count_distinct("customer_id"),
        "total_orders": count("*"),
        "revenue": sum_or_zero("net_amount"),
    }
    yoy_window = Window.partitionBy("region").orderBy("order_year").rangeBetween(-1, -1)
    yearly_totals = (
        get_customer_orders(regional_orders, "region", "net_amount")
        .groupBy("region", F.year("order_date").alias("order_year"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {f"earlier_{name}": F.max(name).over(yoy_window) for name in agg_exprs}
        )
        .filter(isnotnull("earlier_buyers"))
    )
    revenue = col("revenue")
    previous_revenue = col("earlier_revenue")
    scaled_by_buyers = ratio(previous_revenue * col("buyers"), "earlier_buyers")
    scaled_by_orders = ratio(
        previous_revenue * col("total_orders"), "earlier_total_orders"
    )
    return yearly_totals.select(
        "region",
        "order_year",
        "buyers",
        "total_orders",
        as_double(revenue - previous_revenue).alias("revenue_change"),
        (scaled_by_buyers - previous_revenue).alias("buyer_effect"),
        (scaled_by_orders - scaled_by_buyers).alias("frequency_effect"),
        (revenue - scaled_by_orders).alias("order_value_effect"),
    )


def regional_growth_bridge(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a yearly revenue bridge per region: customers gained, lost, spending more and less.

    Years are derived from the order date and orders are deduplicated. Current revenue equals
    previous revenue + gained + increase - lost - decrease.
    """
    yearly_spend = (
        get_customer_orders(orders, "net_amount")
        .groupBy("customer_id", F.year("order_date").alias("year"))
        .agg(sum_or_zero("net_amount").alias("spend"))
        .join(customers, "customer_id")
    )
    # Emit each year's spend as "now" for that year and "before" for the next. Null means no orders.
    yoy_spend = (
        yearly_spend.selectExpr(
            "customer_id",
            "region",
            "stack(2, year, spend, NULL, year + 1, NULL, spend) AS (order_year, now, before)",
        )
        .groupBy("customer_id", "region", "order_year")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    current_spend = col("now")
    previous_spend = col("before")
    components = {
        "previous_revenue": previous_spend,
        "gained_revenue": when(previous_spend.isNull(), current_spend),
        "lost_revenue": when(current_spend.isNull(), previous_spend),
        "increase_revenue": when(
            current_spend > previous_spend, current_spend - previous_spend
        ),
        "decrease_revenue": when(
            current_spend < previous_spend, previous_spend - current_spend
        ),
        "current_revenue": current_spend,
    }
    bridge = yoy_spend.groupBy("region", "order_year").agg(
        *(as_double(sum_or_zero(expr)).alias(name) for name, expr in components.items())
    )
    # Drop the first year (no baseline) and the last (created by the year + 1 shift above).
    year = col("order_year")
    all_years = Window.partitionBy()
    is_comparable = (year > F.min(year).over(all_years)) & (
        year < F.max(year).over(all_years)
    )
    return (
        bridge.withColumn("inner_year", is_comparable)
        .filter("inner_year")
        .drop("inner_year")
    )


def run_revenue_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net revenue, orders and average order value by customer region and year."""
    shop = open_shop(spark, data_dir)
    return revenue_by_region_year(shop.orders, shop.customers)


def run_regional_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's year-over-year revenue growth."""
    shop = open_shop(spark, data_dir)
    return regional_yoy_growth(shop.orders, shop.customers)


def run_monthly_revenue_control_totals(
    spark: SparkSession, data_dir: str, expected: Mapping[str, object] | None = None
) -> DataFrame:
    """Return monthly revenue control totals, validated against ``expected`` if provided."""
    totals = monthly_revenue_control_totals(open_shop(spark, data_dir).orders)
    if expected:
        totals = materialize(totals)
        check_control_totals(totals.first().asDict(), expected)
    return totals


def run_monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's share and rank within its year, to separate seasonality from growth."""
    return monthly_seasonality(open_shop(spark, data_dir).orders)


def run_daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue with rolling revenue and rolling distinct buyers."""
    return daily_revenue_rolling(open_shop(spark, data_dir).orders)


def run_regional_growth_levers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each region's growth to buyer count, order frequency and order value."""
    shop = open_shop(spark, data_dir)
    return regional_growth_levers(shop.orders, shop.customers)


def run_regional_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's yearly revenue change by customer behaviour."""
    shop = open_shop(spark, data_dir)
    return regional_growth_bridge(shop.orders, shop.customers)
