"""Lapse (churn) risk and spend forecasts for each buyer in the months after a cut-off date.

The models are trained on a historical snapshot: features are computed as of an earlier date, and
labels are observed by the cut-off. Given enough history, that date is one year back, so that the
training period covers the same season as the forecast. Orders after the cut-off are used only to
report actuals alongside predictions. Orders are deduplicated.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tallycart.functions.money import as_double, mean, ratio, sum_or_zero
from tallycart.models.label_effects import TargetEncoder
from tallycart.models.linear import dampen_outliers, fit
from tallycart.plans.frames import get_customer_orders
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import open_shop

CUT_OFF = date(2024, 6, 30)
HORIZON_MONTHS = 6

# Prior weight, in orders, for shrinking a buyer's average order value towards the overall mean.
PRIOR_ORDERS = 3
# Scales beyond which outliers are dampened. Otherwise a guest account with millions of orders, a
# spike in one account's order rate or a mistyped discount could distort the fit.
ORDER_SCALE = 25
SURGE_SCALE = 20
DISCOUNT_SCALE = 50


def add_months(day: date, months: int) -> date:
    """Shift a date by the given number of months. Month-end dates stay at month end."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = monthrange(year, month + 1)[1]
    is_month_end = day.day == monthrange(day.year, day.month)[1]
    return date(year, month + 1, last_day if is_month_end else min(day.day, last_day))


def _choose_training_cut_off(orders: DataFrame, cut_off: date, months: int) -> date:
    seasonal_cut_off = add_months(cut_off, -max(12, months))
    earlier_orders = orders.filter(
        col("order_date") <= lit(add_months(seasonal_cut_off, -months))
    )
    return (
        add_months(cut_off, -months) if earlier_orders.isEmpty() else seasonal_cut_off
    )


def _customer_snapshot(as_of: date, horizon_end: date) -> Column:
    """Aggregate a customer's features up to ``as_of`` and labels from then to ``horizon_end``."""
    age_days = datediff(lit(as_of), "order_date")
    in_horizon = (age_days < 0) & (col("order_date") <= lit(horizon_end))

    def mask_future(value: Column) -> Column:
        return when(age_days >= 0, value)

    return struct(
        count(mask_future(age_days)).alias("orders"),
        F.min(mask_future(age_days)).alias("days_since_last"),
        F.max(mask_future(age_days)).alias("days_since_first"),
        F.sum(mask_future(exp(-age_days / 90))).alias("orders_lately"),
        F.sum(mask_future(exp(-age_days / 365))).alias("orders_this_year"),
        mean(mask_future(col("discount_pct"))).alias("discount"),
        as_double(sum_or_zero(mask_future(col("net_amount")))).alias("spend"),
        count_if(in_horizon).alias("next_orders"),
        as_double(sum_or_zero(when(in_horizon, col("net_amount")))).alias("next_spend"),
    )


def _log_count(column: str) -> Column:
    return log(dampen_outliers(column, ORDER_SCALE) + 0.1)


def _build_training_and_scoring_sets(
    orders: DataFrame, customers: DataFrame, cut_off: date, months: int
) -> tuple[DataFrame, DataFrame]:
    """Build buyer snapshots at the training and scoring cut-offs in one pass over the orders."""
    train_cut_off = _choose_training_cut_off(orders, cut_off, months)
    buyers = materialize(
        get_customer_orders(orders, "net_amount", "discount_pct")
        .groupBy("customer_id")
        .agg(
            _customer_snapshot(
                train_cut_off, min(add_months(train_cut_off, months), cut_off)
            ).alias("rehearsal"),
            _customer_snapshot(cut_off, add_months(cut_off, months)).alias("present"),
        )
        .filter("present.orders > 0")
        .join(
            customers.select("customer_id", "acquisition_channel"),
            "customer_id",
            "left",
        )
    )
    train_df, scoring_df = (
        buyers.select("customer_id", "acquisition_channel", f"{snapshot}.*")
        for snapshot in ("rehearsal", "present")
    )
    return train_df.filter("orders > 0"), scoring_df


def _with_prediction(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label: Column,
    family: str,
    exposure: Column,
) -> DataFrame:
    """Fit on ``train_df`` and add an exposure-scaled ``prediction`` column to ``scoring_df``."""
    outcomes = {"channel_effect": label}
    channel_encoder = TargetEncoder(
        train_df, "acquisition_channel", "customer_id", family, outcomes, exposure
    )
    features = {
        "frequency": _log_count("orders"),
        "recency": log1p(col("days_since_last") / 30),
        "tenure": log1p(col("days_since_first") / 30),
        "recent_pace": _log_count("orders_lately"),
        "yearly_pace": _log_count("orders_this_year"),
        "discount_use": dampen_outliers("discount", DISCOUNT_SCALE) / 10,
        "channel_effect": col("channel_effect"),
    }
    model = fit(channel_encoder.add_to(train_df), features, label, family, exposure)
    return channel_encoder.add_to(scoring_df).withColumn(
        "prediction", exposure * model.predict(features)
    )


def customer_lapse_risk(
    orders: DataFrame,
    customers: DataFrame,
    cut_off: date = CUT_OFF,
    months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return each buyer's probability of not ordering in the horizon, with the actual outcome."""
    train_df, scoring_df = _build_training_and_scoring_sets(
        orders, customers, cut_off, months
    )
    lapsed = col("next_orders") == 0
    return _with_prediction(train_df, scoring_df, lapsed, "binomial", lit(1.0)).select(
        "customer_id",
        F.round("prediction", 6).alias("lapse_probability"),
        lapsed.alias("lapsed"),
    )


def customer_value_forecast(
    orders: DataFrame,
    customers: DataFrame,
    cut_off: date = CUT_OFF,
    months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast each buyer's horizon spend as expected orders times order value, with actuals."""
    train_df, scoring_df = _build_training_and_scoring_sets(
        orders, customers, cut_off, months
    )
    exposure = col("orders_this_year") + 1
    next_orders = exposure * dampen_outliers(col("next_orders") / exposure, SURGE_SCALE)
    expected_orders = col("prediction")
    global_order_value = scoring_df.agg(ratio(F.sum("spend"), F.sum("orders"))).scalar()
    order_value = (col("spend") + PRIOR_ORDERS * global_order_value) / (
        col("orders") + PRIOR_ORDERS
    )
    return _with_prediction(
        train_df, scoring_df, next_orders, "poisson", exposure
    ).select(
        "customer_id",
        F.round(expected_orders * greatest(order_value, lit(0.0)), 2).alias(
            "predicted_spend"
        ),
        col("next_spend").alias("actual_spend"),
    )


def run_customer_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = CUT_OFF,
    months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Predict each buyer's risk of not ordering in the coming months, for retention campaigns."""
    shop = open_shop(spark, data_dir)
    return customer_lapse_risk(shop.orders, shop.customers, cut_off, months)


def run_customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = CUT_OFF,
    months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast each buyer's spend over the coming months."""
    shop = open_shop(spark, data_dir)
    return customer_value_forecast(shop.orders, shop.customers, cut_off, months)
