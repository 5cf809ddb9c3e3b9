"""Checkout A/B test results by variant, segment and day, and variant assignment checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallycart.functions.money import (
    as_double,
    percent,
    precise_ratio,
    ratio,
    round_amount,
    round_approximate_amount,
    rounded_ratio,
    sum_or_zero,
)
from tallycart.functions.rules import (
    CONTROL,
    NEW_CUSTOMER_DAYS,
    AB_TEST_START,
    TREATMENT,
    VARIANTS,
    customer_type,
    has_valid_variant,
    is_in_ab_test,
    is_returned,
)
from tallycart.plans.frames import (
    filter_dated_orders,
    deduplicate_orders,
    with_customer,
)
from tallycart.sources.shop import open_shop

# Chi-square critical value for p = 0.001 with one degree of freedom, assuming an even split.
SAMPLE_RATIO_MISMATCH_CHI_SQUARE = 10.83


def when_variant(variant: str, value: Column | str) -> Column:
    """Return ``value`` for rows of the given variant, and null otherwise."""
    return when(
        col("ab_variant") == variant, col(value) if isinstance(value, str) else value
    )


def variant_measures() -> list[Column]:
    """Return the reported measure columns. Average order value excludes null amounts."""
    return [
        col("total_orders"),
        col("total_customers"),
        as_double("revenue").alias("total_net_revenue"),
        rounded_ratio("revenue", "amounts").alias("average_order_value"),
    ]


def _variant_totals(test_orders: DataFrame, *group_columns: str) -> DataFrame:
    return test_orders.groupBy("ab_variant", *group_columns).agg(
        count_distinct("order_id").alias("total_orders"),
        count_distinct("customer_id").alias("total_customers"),
        F.sum("net_amount").alias("revenue"),
        count("net_amount").alias("amounts"),
    )


def get_test_orders_with_customer_type(
    orders: DataFrame,
    customers: DataFrame,
    start: date = AB_TEST_START,
    new_days: int = NEW_CUSTOMER_DAYS,
    variants: Sequence[str] = VARIANTS,
) -> DataFrame:
    """Return the test's order rows from known customers, with a ``customer_type`` column."""
    matched = with_customer(
        orders.filter(is_in_ab_test(start, variants)), customers, "signup_date"
    )
    return matched.withColumn("customer_type", customer_type(new_days))


def ab_test_overall(
    orders: DataFrame, start: date = AB_TEST_START, variants: Sequence[str] = VARIANTS
) -> DataFrame:
    """Return orders, customers, revenue and mean order value per variant, without deduplicating."""
    return (
        _variant_totals(orders.filter(is_in_ab_test(start, variants)))
        .select("ab_variant", *variant_measures())
        .orderBy("ab_variant")
    )


def ab_test_by_customer_type(
    orders: DataFrame,
    customers: DataFrame,
    start: date = AB_TEST_START,
    new_days: int = NEW_CUSTOMER_DAYS,
    variants: Sequence[str] = VARIANTS,
) -> DataFrame:
    """Return ``ab_test_overall`` measures for known customers, by customer type at order time."""
    test_orders = get_test_orders_with_customer_type(
        orders, customers, start, new_days, variants
    )
    return (
        _variant_totals(test_orders, "customer_type")
        .select("ab_variant", "customer_type", *variant_measures())
        .orderBy("customer_type", "ab_variant")
    )


def ab_test_uplift(
    orders: DataFrame,
    customers: DataFrame,
    start: date = AB_TEST_START,
    new_days: int = NEW_CUSTOMER_DAYS,
) -> DataFrame:
    """Compare B with A overall and by customer type, as the total can mask opposite effects."""
    customer_cols = ("signup_date", lit(True).alias("is_known"))
    joined = with_customer(
        orders.filter(is_in_ab_test(start)), customers, *customer_cols, how="left"
    )
    segments = array(lit("Overall"), when(col("is_known"), customer_type(new_days)))
    segmented = joined.withColumn("segment", explode(segments)).filter(
        isnotnull("segment")
    )
    pivoted = (
        _variant_totals(segmented, "segment")
        .groupBy("segment")
        .agg(
            *(
                F.sum(when_variant(variant, name)).alias(f"{name}_{suffix}")
                for suffix, variant in (("a", CONTROL), ("b", TREATMENT))
                for name in ("total_orders", "revenue", "amounts")
            )
        )
        .fillna(0, ["total_orders_a", "total_orders_b"])
    )
    mean_a, mean_b = (
        precise_ratio(f"revenue_{suffix}", f"amounts_{suffix}") for suffix in "ab"
    )
    return pivoted.select(
        "segment",
        col("total_orders_a").alias("orders_a"),
        col("total_orders_b").alias("orders_b"),
        round_amount(mean_a).alias("aov_a"),
        round_amount(mean_b).alias("aov_b"),
        round_approximate_amount(mean_b - mean_a, 14).alias("aov_difference"),
        round_approximate_amount(percent(mean_b - mean_a, mean_a), 11).alias(
            "aov_uplift_pct"
        ),
    )


def ab_test_cumulative_daily(
    orders: DataFrame, start: date = AB_TEST_START
) -> DataFrame:
    """Return cumulative measures per variant and order date, from deduplicated orders.

    Customers are counted on their first day in a variant, so the running sum is a distinct count.
    """
    test_orders = orders.filter(is_in_ab_test(start))
    first_order_dates = (
        test_orders.filter(isnotnull("customer_id"))
        .groupBy("ab_variant", "customer_id")
        .agg(F.min("order_date").alias("order_date"))
    )
    daily_aggregates = {
        "total_orders": count("order_id"),
        "total_customers": count("customer_id"),
        "revenue": F.sum("net_amount"),
        "amounts": count("net_amount"),
        "returns": count_if(is_returned()),
    }
    cumulative_window = Window.partitionBy("ab_variant").orderBy("order_date")
    return (
        deduplicate_orders(
            test_orders, "ab_variant", "order_date", "net_amount", "is_returned"
        )
        .unionByName(first_order_dates, allowMissingColumns=True)
        .groupBy("ab_variant", "order_date")
        .agg(*(aggregate.alias(name) for name, aggregate in daily_aggregates.items()))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in daily_aggregates}
        )
        .select(
            "ab_variant",
            "order_date",
            "total_orders",
            "total_customers",
            as_double("revenue").alias("total_net_revenue"),
            ratio("revenue", "amounts").alias("average_order_value"),
            percent("returns", "total_orders").alias("return_rate_pct"),
        )
    )


def ab_test_assignment_check(
    orders: DataFrame, start: date = AB_TEST_START
) -> DataFrame:
    """Return one row with invalid assignment counts and a sample ratio mismatch check."""
    in_test_period = col("order_date") >= lit(start)
    orders_to_check = (
        filter_dated_orders(orders)
        .filter(in_test_period | has_valid_variant())
        .withColumn("running", in_test_period)
    )
    in_test_period = col("running")
    error_conditions = {
        "early_orders": ~in_test_period,
        "unassigned_orders": in_test_period & isnull("ab_variant"),
        "stray_orders": in_test_period & ~has_valid_variant(),
    }
    is_participant = in_test_period & isnotnull("customer_id")
    per_customer = (
        deduplicate_orders(orders_to_check, "customer_id", "ab_variant", "running")
        .groupBy("customer_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ),
            (count_if(when_variant(CONTROL, is_participant)) > 0).alias("saw_a"),
            (count_if(when_variant(TREATMENT, is_participant)) > 0).alias("saw_b"),
        )
    )
    saw_a, saw_b = col("saw_a"), col("saw_b")
    only_a = count_if(saw_a & ~saw_b)
    only_b = count_if(saw_b & ~saw_a)
    chi_square = ratio(F.pow(only_a - only_b, 2), only_a + only_b)
    return per_customer.agg(
        *(sum_or_zero(name).alias(name) for name in error_conditions),
        only_a.alias("customers_a"),
        only_b.alias("customers_b"),
        count_if(saw_a & saw_b).alias("customers_both"),
        chi_square.alias("chi_square"),
        coalesce(chi_square > SAMPLE_RATIO_MISMATCH_CHI_SQUARE, lit(False)).alias(
            "uneven_split"
        ),
    )


def run_ab_test_uplift(
    spark: SparkSession,
    data_dir: str,
    start: date = AB_TEST_START,
    new_days: int = NEW_CUSTOMER_DAYS,
) -> DataFrame:
    """Compare B's average order value with A's, overall and for new and repeat customers."""
    shop = open_shop(spark, data_dir)
    return ab_test_uplift(shop.orders, shop.customers, start, new_days)


def run_ab_test_cumulative_daily(
    spark: SparkSession, data_dir: str, start: date = AB_TEST_START
) -> DataFrame:
    """Return daily cumulative measures per variant, to show whether the results have converged."""
    return ab_test_cumulative_daily(open_shop(spark, data_dir).orders, start)


def run_ab_test_assignment_check(
    spark: SparkSession, data_dir: str, start: date = AB_TEST_START
) -> DataFrame:
    """Check the checkout test for sample ratio mismatch and invalid variant assignments."""
    return ab_test_assignment_check(open_shop(spark, data_dir).orders, start)
