"""Trend, seasonality and forecasts of monthly revenue by region, using deduplicated orders."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    inline,
    lit,
    log,
    month,
    regr_sxx,
    regr_sxy,
    struct,
    when,
)

from tallycart.functions.dates import month_index, year_month
from tallycart.functions.money import as_double, zero_if_null, ratio
from tallycart.models.outlook import CUT_OFF, HORIZON_MONTHS
from tallycart.plans.frames import revenue_by_region_month
from tallycart.sources.shop import open_shop

# The forecast's baseline level is the shop's mean revenue over this many months up to the cut-off.
LEVEL_MONTHS = 6


def revenue_trend_and_season(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate each region's annual growth factor and seasonal index for each month of the year.

    Log revenue is fitted by least squares with month-of-year fixed effects and a linear time trend,
    so the slope comes only from variation within the same month across years. Only months with
    positive revenue are used. Estimates are null for a region with no month observed in at least
    two years.
    """
    time_index = month_index("month")
    log_revenue = log("revenue")
    monthly_stats = (
        revenue_by_region_month(orders, customers)
        .filter(col("revenue") > 0)
        .groupBy("region", month("month").alias("month_of_year"))
        .agg(
            count("*").alias("observations"),
            avg(time_index).alias("mean_time"),
            avg(log_revenue).alias("mean_log"),
            regr_sxy(log_revenue, time_index).alias("covariation"),
            regr_sxx(log_revenue, time_index).alias("variation"),
        )
    )
    region_window = Window.partitionBy("region")
    slope = ratio(
        F.sum("covariation").over(region_window), F.sum("variation").over(region_window)
    )

    def demean(name: str) -> Column:
        return col(name) - avg(name).over(region_window)

    return monthly_stats.select(
        "region",
        "month_of_year",
        "observations",
        exp(demean("mean_log") - slope * demean("mean_time")).alias("seasonal_index"),
        exp(12 * slope).alias("annual_growth_factor"),
    )


def regional_revenue_forecast(
    orders: DataFrame,
    customers: DataFrame,
    cut_off: date = CUT_OFF,
    months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return each region's forecast and actual revenue for the months after the cut-off.

    The forecast is top-down because small regions are too noisy to estimate seasonality separately.
    The shop-wide baseline is scaled by the ratio of the same month last year to last year's
    baseline, capturing both seasonality and growth. It is then allocated to regions by their share
    of trailing 12-month revenue. With insufficient history, the baseline is carried forward flat.
    """
    if not 1 <= months <= 12 or (cut_off + timedelta(days=1)).day != 1:
        raise ValueError(
            "the cut-off must end a month, and the horizon be 1 to 12 months"
        )
    # Month offset from the cut-off: 0 is the last historical month, 1 the first forecast month.
    offset = month_index("month") - month_index(lit(cut_off))

    def sum_revenue(start_offset: int, end_offset: int) -> Column:
        return F.sum(when(offset.between(start_offset, end_offset), col("revenue")))

    steps = (
        struct(
            lit(step).alias("step"),
            sum_revenue(step - 12, step - 12).alias("year_before"),
            sum_revenue(step, step).alias("actual"),
        )
        for step in range(1, months + 1)
    )
    region_stats = (
        revenue_by_region_month(orders, customers)
        .groupBy("region")
        .agg(
            F.min(offset).alias("first_month"),
            greatest(sum_revenue(-11, 0), lit(0)).alias("last_year"),
            sum_revenue(1 - LEVEL_MONTHS, 0).alias("level"),
            sum_revenue(-11 - LEVEL_MONTHS, -12).alias("earlier_level"),
            array(*steps).alias("steps"),
        )
        .filter(col("first_month") <= 0)
        .select("*", inline("steps"))
    )
    step_window = Window.partitionBy("step")

    def sum_all_regions(name: str) -> Column:
        return zero_if_null(F.sum(name).over(step_window))

    has_enough_history = F.min("first_month").over(step_window) <= -11 - LEVEL_MONTHS
    is_comparable = (
        has_enough_history
        & (sum_all_regions("earlier_level") > 0)
        & (sum_all_regions("year_before") > 0)
    )
    factor = when(
        is_comparable,
        ratio(sum_all_regions("year_before"), sum_all_regions("earlier_level")),
    )
    share = ratio("last_year", sum_all_regions("last_year"))
    forecast = (
        as_double(sum_all_regions("level")) * factor.otherwise(1 / LEVEL_MONTHS) * share
    )
    return region_stats.select(
        "region",
        year_month(add_months(lit(cut_off), "step")).alias("year_month"),
        F.round(greatest(forecast, lit(0.0)), 2).alias("forecast_revenue"),
        as_double(zero_if_null("actual")).alias("actual_revenue"),
    )


def run_revenue_trend_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's revenue into trend and monthly seasonality."""
    shop = open_shop(spark, data_dir)
    return revenue_trend_and_season(shop.orders, shop.customers)


def run_regional_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = CUT_OFF,
    months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast each region's monthly revenue and report it alongside actuals."""
    shop = open_shop(spark, data_dir)
    return regional_revenue_forecast(shop.orders, shop.customers, cut_off, months)
