"""Order return risk prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from tallycart.functions.money import as_double, zero_if_null
from tallycart.functions.rules import is_new_customer
from tallycart.models.label_effects import TargetEncoder
from tallycart.models.linear import fit
from tallycart.models.outlook import CUT_OFF
from tallycart.operators.joins import lookup
from tallycart.plans.frames import filter_dated_orders, deduplicate_orders, with_product
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import Shop, open_shop

# A customer's return rate is smoothed towards a prior rate weighted as this many orders.
PRIOR_ORDERS = 10
PRIOR_RETURN_RATE = 0.1

_CATEGORY_AGGREGATIONS = {
    "category_sum": F.sum,
    "category_mean": avg,
    "category_highest": F.max,
}


def _aggregate_category_effects(shop: Shop, orders: DataFrame) -> DataFrame:
    """Return the sum, mean and maximum of the target-encoded product categories in each order."""
    order_categories = materialize(
        with_product(shop.order_items, shop.products, "category")
        .groupBy("order_id")
        .agg(collect_set(xxhash64("category")).alias("categories"))
        .join(orders, "order_id")
        .select("order_id", "outcome", explode("categories").alias("category"))
    )
    outcomes = {"effect": col("outcome")}
    encoder = TargetEncoder(
        order_categories, "category", "order_id", "binomial", outcomes
    )
    agg_exprs = (
        agg_func("effect").alias(name)
        for name, agg_func in _CATEGORY_AGGREGATIONS.items()
    )
    return encoder.add_to(order_categories).groupBy("order_id").agg(*agg_exprs)


def _customer_return_log_odds() -> Column:
    """Compute the smoothed leave-one-out log odds of a return from a customer's labelled orders."""
    other_orders = zero_if_null("settled") - isnotnull("outcome").cast("int")
    other_returns = zero_if_null("returns") - zero_if_null("outcome")
    rate = (other_returns + PRIOR_ORDERS * PRIOR_RETURN_RATE) / (
        other_orders + PRIOR_ORDERS
    )
    rate = when(isnotnull("customer_id"), rate).otherwise(PRIOR_RETURN_RATE)
    return log(rate / (1 - rate))


def order_return_risk(shop: Shop, cut_off: date = CUT_OFF) -> DataFrame:
    """Predict the return probability of each order after the cut-off, alongside its actual flag.

    Trains a logistic regression on orders up to the cut-off whose ``is_returned`` flag is 0 or 1.
    Features are the order's categories, amount, discount and channel, and the customer's account
    age and return history. Orders are deduplicated, and later flags never leak into the model.
    """
    after_cut_off = col("order_date") > lit(cut_off)
    return_flag = col("is_returned")
    columns = (
        "customer_id",
        "order_date",
        "net_amount",
        "discount_pct",
        "channel",
        "is_returned",
    )
    orders = materialize(
        deduplicate_orders(filter_dated_orders(shop.orders), *columns).withColumn(
            "outcome", when(~after_cut_off & return_flag.isin(0, 1), return_flag)
        )
    )
    customer_history = (
        orders.groupBy("customer_id")
        .agg(count("outcome").alias("settled"), F.sum("outcome").alias("returns"))
        .join(
            shop.customers.select("customer_id", "signup_date"), "customer_id", "left"
        )
    )
    outcomes = {"channel_effect": col("outcome")}
    channel_encoder = TargetEncoder(orders, "channel", "order_id", "binomial", outcomes)
    with_history = lookup(
        channel_encoder.add_to(orders),
        customer_history,
        "customer_id",
        "left",
        keys_from=orders,
    )
    features_df = materialize(
        with_history.join(_aggregate_category_effects(shop, orders), "order_id", "left")
    )

    train_df = features_df.filter(isnotnull("outcome"))
    discount = as_double("discount_pct")
    features = {
        "amount": log1p(greatest(as_double("net_amount"), lit(0.0))) / 3,
        "discount": when(discount.between(0, 100), discount / 20),
        "new_customer": is_new_customer(),
        "customer_record": _customer_return_log_odds(),
        **{name: col(name) for name in ("channel_effect", *_CATEGORY_AGGREGATIONS)},
    }
    probability = fit(train_df, features, col("outcome"), "binomial").predict(features)
    return features_df.filter(after_cut_off).select(
        "order_id", F.round(probability, 6).alias("return_probability"), "is_returned"
    )


def run_order_return_risk(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict the return probability of each new order from historical returns."""
    return order_return_risk(open_shop(spark, data_dir), cut_off)
