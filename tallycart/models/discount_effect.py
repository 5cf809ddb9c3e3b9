"""Discount effects estimated by regression with two-way (customer and month) fixed effects.

Demeaning each customer's orders absorbs the customer fixed effects (Frisch-Waugh-Lovell theorem).
This leaves one coefficient per calendar month and one for the discount, so Spark aggregates the
normal equations and only that small system is solved on the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    size,
    struct,
)

from tallycart.functions.dates import month_index
from tallycart.functions.money import ratio, sum_or_zero
from tallycart.functions.rules import is_returned
from tallycart.plans.frames import get_customer_orders
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import open_shop

OUTCOMES = ("order_value", "return_rate")
# Relative threshold below which residual discount variation, or a singular value of the month
# normal matrix, is treated as rounding error.
RELATIVE_TOLERANCE = 1e-11

_VARIABLES = ("discount", *OUTCOMES)
_RESULT_SCHEMA = (
    "outcome string, total_orders long, total_customers long, "
    "raw_slope double, adjusted_slope double"
)


def discount_effect_within_customer(orders: DataFrame) -> DataFrame:
    """Estimate the change in order value and return rate per percentage point of discount.

    The raw slope comes from pooled OLS over all orders. The adjusted slope also controls for
    customer and month fixed effects. A slope that is not identifiable is null. Orders are
    deduplicated and must have a customer, a date, an amount and a discount between 0 and 100.
    """
    customer_sums = materialize(_aggregate_customer_sums(orders))
    totals = customer_sums.agg(
        count("*").alias("customers"),
        *(
            sum_or_zero(name).alias(name)
            for name in customer_sums.columns
            if name != "months"
        ),
        *(
            sum_or_zero(_demeaned_cross_product(name)).alias(f"{name}_within")
            for name in _VARIABLES
        ),
    ).first()

    def pooled_covariation(name: str) -> int:
        cross_product = int(totals[f"{name}_product"])
        num_orders = totals["orders"]
        return num_orders * cross_product - int(totals["discount"]) * int(totals[name])

    within_sums = np.array([totals[f"{name}_within"] for name in _VARIABLES])
    residual_variation, *covariations = (
        within_sums - _month_effect_contributions(customer_sums)
    ).tolist()
    rows = [
        (
            outcome,
            totals["orders"],
            totals["customers"],
            (
                pooled_covariation(outcome) / pooled_covariation("discount")
                if pooled_covariation("discount")
                else None
            ),
            (
                covariation / residual_variation
                if residual_variation > RELATIVE_TOLERANCE * within_sums[0]
                else None
            ),
        )
        for outcome, covariation in zip(OUTCOMES, covariations)
    ]
    return orders.sparkSession.createDataFrame(rows, _RESULT_SCHEMA)


def _aggregate_customer_sums(orders: DataFrame) -> DataFrame:
    """Sum each variable and its product with the discount per customer.

    Values are scaled to integer hundredths so that the sums are exact.
    """
    valid_orders = orders.filter(
        col("discount_pct").between(0, 100) & isnotnull("net_amount")
    )
    values = (col("discount_pct"), col("net_amount"), is_returned().cast("int") * 100)
    scaled = (
        (value * 100).cast("decimal(18)").alias(n)
        for n, value in zip(_VARIABLES, values)
    )
    sums = {"orders": lit(1), **{name: col(name) for name in _VARIABLES}}
    sums |= {f"{name}_product": col("discount") * col(name) for name in _VARIABLES}
    return (
        get_customer_orders(valid_orders, *scaled)
        .groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .groupBy("customer_id")
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            collect_list(struct("month", "orders", *_VARIABLES)).alias("months"),
        )
        .drop("customer_id")
    )


def _demeaned_cross_product(name: str) -> Column:
    """Return the sum of a variable times the discount, both demeaned within the customer."""
    num_orders = col("orders")
    return ratio(
        num_orders * col(f"{name}_product") - col("discount") * col(name), num_orders
    )


def _month_effect_contributions(customer_sums: DataFrame) -> np.ndarray:
    """Return the part of each ``_demeaned_cross_product`` total explained by month effects."""
    num_orders = col("orders")
    month_sums = col("own")
    customer_months = customer_sums.filter(size("months") > 1).withColumn(
        "own", explode("months")
    )
    demeaned_sums = (
        F.sum(
            ratio(num_orders * month_sums[n] - month_sums.orders * col(n), num_orders)
        )
        for n in _VARIABLES
    )
    by_month = sorted(
        customer_months.groupBy("own.month").agg(*demeaned_sums).collect()
    )
    if not by_month:
        return np.zeros(len(_VARIABLES))

    # Weight each pair of months in which the same customer ordered. The date range bounds the
    # number of pairs, so they are safe to collect.
    month_pairs = (
        customer_months.select("orders", "own", explode("months").alias("other"))
        .filter("own.month < other.month")
        .groupBy("own.month", "other.month")
        .agg(F.sum(month_sums.orders / num_orders * col("other.orders")))
    )
    month_idx = {row.month: i for i, row in enumerate(by_month)}
    weights = np.zeros((len(month_idx), len(month_idx)))
    for month_a, month_b, weight in month_pairs.collect():
        weights[month_idx[month_a], month_idx[month_b]] = weights[
            month_idx[month_b], month_idx[month_a]
        ] = weight
    demeaned_totals = np.array([row[1:] for row in by_month])
    normal_matrix = np.diag(weights.sum(axis=1)) - weights
    return (
        np.linalg.lstsq(normal_matrix, demeaned_totals[:, 0], rcond=RELATIVE_TOLERANCE)[
            0
        ]
        @ demeaned_totals
    )


def run_discount_effect_within_customer(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate the within-customer effect of discounts on order value and return rate."""
    return discount_effect_within_customer(open_shop(spark, data_dir).orders)
