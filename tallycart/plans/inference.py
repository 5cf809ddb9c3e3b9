"""Statistical inference for the checkout A/B test.

Variants are assigned per customer, and a customer's orders are correlated. Every method here
therefore treats the customer, not the order, as the independent unit. Orders are deduplicated.
"""

import math
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    percentile,
    regr_slope,
    sqrt,
    var_samp,
    when,
    xxhash64,
)

from tallycart.functions.money import (
    as_double,
    mean,
    percent,
    precise_ratio,
    ratio,
    sum_or_zero,
)
from tallycart.functions.rules import (
    CONTROL,
    NEW_CUSTOMER_DAYS,
    AB_TEST_START,
    TREATMENT,
    is_in_ab_test,
    is_returned,
)
from tallycart.plans.experiments import when_variant, get_test_orders_with_customer_type
from tallycart.plans.frames import get_customer_orders, deduplicate_orders
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import open_shop

# Critical z-value for a two-sided 95 percent confidence interval.
Z_95 = 1.96

RESAMPLES = 2003
# Number of customers whose bootstrap weights a task holds in memory at once.
_RESAMPLE_BATCH_SIZE = 256

_VARIANT_SUFFIXES = (("a", CONTROL), ("b", TREATMENT))
_VARIANT_TOTAL_COLUMNS = ("orders_a", "sum_a", "orders_b", "sum_b")


def _build_variant_aggregates(column: str) -> list[Column]:
    """Build aggregate expressions for the non-null count and sum of ``column`` per variant."""
    aggs = []
    for suffix, variant in _VARIANT_SUFFIXES:
        value = when_variant(variant, column)
        aggs += [
            F.count(value).alias(f"orders_{suffix}"),
            sum_or_zero(value).alias(f"sum_{suffix}"),
        ]
    return aggs


def _has_single_variant() -> Column:
    return (col("orders_a") > 0) != (col("orders_b") > 0)


def _compare_means(
    test_orders: DataFrame, measure: Column, difference_name: str
) -> DataFrame:
    """Run a z-test of B's mean ``measure`` against A's per segment, clustered by customer."""
    order_values = test_orders.withColumn("value", measure)
    customer_totals = materialize(
        deduplicate_orders(
            order_values, "customer_id", "customer_type", "ab_variant", "value"
        )
        .withColumn("segment", explode(array(lit("Overall"), "customer_type")))
        .groupBy("segment", "customer_id")
        .agg(*_build_variant_aggregates("value"))
    )
    # One row for each of the three segments.
    segment_totals = customer_totals.groupBy("segment").agg(
        *(F.sum(name).alias(f"all_{name}") for name in _VARIANT_TOTAL_COLUMNS)
    )
    segment_totals = segment_totals.filter(
        (col("all_orders_a") > 0) & (col("all_orders_b") > 0)
    )

    def variant_mean(suffix: str) -> Column:
        return precise_ratio(F.sum(f"sum_{suffix}"), F.sum(f"orders_{suffix}"))

    def influence(suffix: str) -> Column:
        """Return a customer's influence on the variant mean; exactly 0 if their mean equals it."""
        all_orders = col(f"all_orders_{suffix}")
        all_sum = col(f"all_sum_{suffix}")
        scaled_residual = col(f"sum_{suffix}") * all_orders - all_sum * col(
            f"orders_{suffix}"
        )
        return ratio(scaled_residual, F.pow(all_orders, 2))

    segment_stats = (
        customer_totals.join(broadcast(segment_totals), "segment")
        .groupBy("segment")
        .agg(
            F.sum("orders_a").alias("orders_a"),
            F.sum("orders_b").alias("orders_b"),
            as_double(variant_mean("b") - variant_mean("a")).alias(difference_name),
            sqrt(F.sum(F.pow(influence("b") - influence("a"), 2))).alias(
                "standard_error"
            ),
        )
    )
    difference = col(difference_name)
    standard_error = col("standard_error")
    z_score = ratio(difference, standard_error)
    return segment_stats.withColumns(
        {
            "z_score": z_score,
            "ci_low": difference - Z_95 * standard_error,
            "ci_high": difference + Z_95 * standard_error,
            "significant": coalesce(F.abs(z_score) > Z_95, lit(False)),
        }
    )


def ab_test_significance(
    orders: DataFrame,
    customers: DataFrame,
    start: date = AB_TEST_START,
    new_days: int = NEW_CUSTOMER_DAYS,
) -> DataFrame:
    """Run a z-test of B's mean order amount against A's, overall and per customer type."""
    test_orders = get_test_orders_with_customer_type(
        orders.filter(isnotnull("net_amount")), customers, start, new_days
    )
    return _compare_means(test_orders, col("net_amount"), "aov_difference")


def ab_test_return_guardrail(
    orders: DataFrame,
    customers: DataFrame,
    start: date = AB_TEST_START,
    new_days: int = NEW_CUSTOMER_DAYS,
) -> DataFrame:
    """Run a z-test on the return rate in percent, since returns can offset larger order values."""
    test_orders = get_test_orders_with_customer_type(orders, customers, start, new_days)
    return _compare_means(
        test_orders, is_returned().cast("decimal(1,0)") * 100, "return_rate_difference"
    )


def ab_test_pre_period_adjusted(
    orders: DataFrame, start: date = AB_TEST_START
) -> DataFrame:
    """Return each variant's mean per-customer order value, with a CUPED pre-period adjustment.

    Removing the component predicted by pre-period orders reduces variance without changing the
    expected difference (Deng, Xu, Kohavi and Walker, 2013). Customers exposed to both variants are
    excluded, and those without pre-period orders are not adjusted.
    """
    is_pre_period = col("order_date") < lit(start)
    eligible = orders.filter(
        isnotnull("net_amount") & (is_pre_period | is_in_ab_test(start))
    )
    pre_period_amount = when(is_pre_period, col("net_amount"))
    test_variant = when(~is_pre_period, col("ab_variant")).alias("ab_variant")
    test_period_mean = ratio(
        col("sum_a") + col("sum_b"), col("orders_a") + col("orders_b")
    )
    participants = materialize(
        get_customer_orders(eligible, test_variant, "net_amount")
        .groupBy("customer_id")
        .agg(
            *_build_variant_aggregates("net_amount"),
            mean(pre_period_amount).alias("before"),
        )
        .filter(_has_single_variant())
        .select(
            when(col("orders_a") > 0, CONTROL).otherwise(TREATMENT).alias("ab_variant"),
            "before",
            test_period_mean.alias("during"),
        )
    )
    # Missing pre-period values are imputed with the mean, so they do not affect the slope.
    slope_expr = when(F.max("before") > F.min("before"), regr_slope("during", "before"))
    slope, pre_mean = participants.agg(slope_expr, avg("before")).first()
    theta = slope or 0.0
    adjusted = col("during") - theta * coalesce(
        col("before") - (pre_mean or 0.0), lit(0.0)
    )
    return participants.groupBy("ab_variant").agg(
        F.count("*").alias("total_customers"),
        lit(theta).alias("theta"),
        avg("during").alias("raw_mean"),
        avg(adjusted).alias("adjusted_mean"),
        var_samp("during").alias("raw_variance"),
        var_samp(adjusted).alias("adjusted_variance"),
    )


def _resampled_sums(df: DataFrame, seed: Column, measures: list[str]) -> DataFrame:
    """Sum ``measures`` for each bootstrap ``resample``. Resample 0 is the original sample.

    Each row's weights are drawn from a Poisson(1) distribution, using a SplitMix64 generator
    initialised with the row's ``seed``. Each task emits only partial sums, one row per resample.
    """

    def sum_partition(batches):
        poisson_cdf = np.cumsum(
            [math.exp(-1) / math.factorial(count) for count in range(12)]
        )
        weight_lookup = np.searchsorted(
            poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
        ).astype(float)
        # Each 64-bit generator output yields four 16-bit draws.
        steps = np.arange(1, RESAMPLES // 4 + 2, dtype=np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        sums = np.zeros((len(measures), RESAMPLES + 1))
        for batch in batches:
            seeds, *values = (column.to_numpy() for column in batch.columns)
            for offset in range(0, len(seeds), _RESAMPLE_BATCH_SIZE):
                chunk = slice(offset, offset + _RESAMPLE_BATCH_SIZE)
                state = seeds[chunk, None].view(np.uint64) + steps
                state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
                state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
                weights = weight_lookup[
                    (state ^ (state >> 31)).view("<u2")[:, : RESAMPLES + 1]
                ]
                weights[:, 0] = 1
                sums += np.stack([value[chunk] for value in values]) @ weights
        yield pa.record_batch(
            [np.arange(RESAMPLES + 1), *sums], ["resample", *measures]
        )

    return (
        df.select(seed, *(as_double(name) for name in measures))
        .mapInArrow(
            sum_partition,
            ", ".join(["resample long", *(f"{name} double" for name in measures)]),
        )
        .groupBy("resample")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def ab_test_bootstrap_interval(
    orders: DataFrame, start: date = AB_TEST_START, seed: int = 0
) -> DataFrame:
    """Estimate B's percentage uplift in mean order amount, with a 95 percent confidence interval.

    This is a Poisson bootstrap: instead of redrawing rows, each resample weights every customer by
    the number of times they would have been drawn. The weights are seeded by customer ID and whole
    cents sum exactly, so the result is independent of partitioning and retries. Customers exposed
    to both variants are excluded.
    """
    test_orders = orders.filter(is_in_ab_test(start) & isnotnull("net_amount"))
    customer_totals = (
        get_customer_orders(
            test_orders, "ab_variant", (col("net_amount") * 100).alias("cents")
        )
        .groupBy("customer_id")
        .agg(*_build_variant_aggregates("cents"))
        .filter(_has_single_variant())
        .withColumns(
            {
                f"customers_{suffix}": col(f"orders_{suffix}") > 0
                for suffix, _ in _VARIANT_SUFFIXES
            }
        )
    )
    measures = [*_VARIANT_TOTAL_COLUMNS, "customers_a", "customers_b"]
    resamples = _resampled_sums(
        customer_totals, xxhash64(lit(seed), "customer_id"), measures
    )

    is_observed = col("resample") == 0
    mean_a = ratio("sum_a", "orders_a")
    mean_b = ratio("sum_b", "orders_b")
    uplift = percent(mean_b - mean_a, mean_a)
    estimate = F.max(when(is_observed, uplift))

    def confidence_bound(quantile: float) -> Column:
        return when(
            estimate.isNotNull(), percentile(when(~is_observed, uplift), quantile)
        )

    return resamples.agg(
        sum_or_zero(when(is_observed, col("customers_a")))
        .cast("long")
        .alias("customers_a"),
        sum_or_zero(when(is_observed, col("customers_b")))
        .cast("long")
        .alias("customers_b"),
        estimate.alias("aov_uplift_pct"),
        confidence_bound(0.025).alias("ci_low"),
        confidence_bound(0.975).alias("ci_high"),
        lit(RESAMPLES).alias("resamples"),
    )


def run_ab_test_significance(
    spark: SparkSession,
    data_dir: str,
    start: date = AB_TEST_START,
    new_days: int = NEW_CUSTOMER_DAYS,
) -> DataFrame:
    """Test whether B's order value differs significantly from A's, overall and by customer type."""
    shop = open_shop(spark, data_dir)
    return ab_test_significance(shop.orders, shop.customers, start, new_days)


def run_ab_test_return_guardrail(
    spark: SparkSession,
    data_dir: str,
    start: date = AB_TEST_START,
    new_days: int = NEW_CUSTOMER_DAYS,
) -> DataFrame:
    """Test whether variant B changes the return rate, overall and by customer type."""
    shop = open_shop(spark, data_dir)
    return ab_test_return_guardrail(shop.orders, shop.customers, start, new_days)


def run_ab_test_pre_period_adjusted(
    spark: SparkSession, data_dir: str, start: date = AB_TEST_START
) -> DataFrame:
    """Compare the variants, using each customer's pre-period orders to reduce variance (CUPED)."""
    return ab_test_pre_period_adjusted(open_shop(spark, data_dir).orders, start)


def run_ab_test_bootstrap_interval(
    spark: SparkSession, data_dir: str, start: date = AB_TEST_START, seed: int = 0
) -> DataFrame:
    """Compute a bootstrap confidence interval for variant B's uplift in average order value."""
    return ab_test_bootstrap_interval(open_shop(spark, data_dir).orders, start, seed)
