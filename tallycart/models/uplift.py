"""Uplift model that recommends a checkout variant for each customer."""

from datetime import date
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from tallycart.functions.money import mean
from tallycart.functions.rules import (
    CONTROL,
    NEW_CUSTOMER_DAYS,
    AB_TEST_START,
    TREATMENT,
    is_in_ab_test,
)
from tallycart.models.label_effects import TargetEncoder
from tallycart.models.linear import Features, LinearModel, dampen_outliers, fit
from tallycart.models.outlook import DISCOUNT_SCALE
from tallycart.plans.frames import get_customer_orders
from tallycart.session import run_concurrently
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import open_shop

NUM_FOLDS = 2
CATEGORICAL_COLUMNS = ("region", "acquisition_channel")


def _summarise_accounts(
    orders: DataFrame, customers: DataFrame, start: date
) -> DataFrame:
    """Add each customer's pre-test order stats, and test outcome if they used only one variant."""
    is_pre_test = col("order_date") < lit(start)
    amount = col("net_amount")
    treated = when(
        is_in_ab_test(start) & amount.isNotNull(), col("ab_variant") == TREATMENT
    )
    has_single_variant = F.min(treated) == F.max(treated)
    mean_test_value = mean(when(is_in_ab_test(start), amount))
    order_stats = (
        get_customer_orders(orders, "ab_variant", "net_amount", "discount_pct")
        .groupBy("customer_id")
        .agg(
            count_if(is_pre_test).alias("earlier_orders"),
            mean(when(is_pre_test, amount)).alias("earlier_value"),
            mean(when(is_pre_test, col("discount_pct"))).alias("earlier_discount"),
            when(has_single_variant, F.max(treated)).alias("treated"),
            when(has_single_variant, mean_test_value).alias("observed_order_value"),
        )
    )
    return customers.join(order_stats, "customer_id", "left")


def _with_treatment_interactions(features: Features, treated: Column) -> Features:
    """Add a treatment indicator coded as +/-0.5 and its interaction with each feature."""
    centered_treatment = treated.cast("double") - 0.5
    interactions = {
        f"{name}_by_variant": feature.cast("double") * centered_treatment
        for name, feature in features.items()
    }
    return {**features, "variant": centered_treatment, **interactions}


def ab_test_personal_uplift(
    orders: DataFrame, customers: DataFrame, start: date = AB_TEST_START
) -> DataFrame:
    """Predict each customer's order value under variants A and B, and recommend a variant.

    The regression interacts the treatment with covariates that the test cannot have affected:
    account age, region, channel and pre-test orders. It is trained on customers who ordered under
    exactly one variant and drops effects indistinguishable from noise, so the recommendation is A
    unless there is evidence for B. Predictions are out-of-fold: a customer's own outcome never
    leaks into their score, so the observed columns can be used to validate the targeting.
    """
    days_before_start = datediff(lit(start), "signup_date")
    feature_exprs = {
        "signed_up_during_test": days_before_start <= 0,
        "new_at_start": days_before_start.between(1, NEW_CUSTOMER_DAYS),
        "had_ordered": col("earlier_orders") > 0,
        "frequency": log1p("earlier_orders"),
        "order_value": log1p(greatest("earlier_value", lit(0.0))),
        "discount_use": dampen_outliers("earlier_discount", DISCOUNT_SCALE) / 10,
    }
    account_features = materialize(
        _summarise_accounts(orders, customers, start)
        .withColumns(feature_exprs)
        .select(
            "customer_id",
            "treated",
            "observed_order_value",
            *CATEGORICAL_COLUMNS,
            *feature_exprs,
        )
    )
    fold = pmod(xxhash64("customer_id"), lit(NUM_FOLDS))
    outcome = col("observed_order_value")

    # Target-encode the categorical columns per model and variant, using only training folds.
    accounts = account_features
    for column in CATEGORICAL_COLUMNS:
        outcomes = {
            f"{column}_{k}_{variant}": when((fold != k) & in_variant, outcome)
            for k in range(NUM_FOLDS)
            for variant, in_variant in (("a", ~col("treated")), ("b", col("treated")))
        }
        encoder = TargetEncoder(
            account_features, column, "customer_id", "gaussian", outcomes
        )
        accounts = encoder.add_to(accounts)

    def build_features(holdout_fold: int) -> Features:
        features = {name: col(name) for name in feature_exprs}
        for column in CATEGORICAL_COLUMNS:
            effect_a, effect_b = (
                col(f"{column}_{holdout_fold}_{variant}") for variant in "ab"
            )
            features |= {
                f"{column}_level": effect_a + effect_b,
                f"{column}_gap": effect_b - effect_a,
            }
        return features

    def fit_fold_model(holdout_fold: int) -> LinearModel:
        train_df = accounts.filter(isnotnull("treated") & (fold != holdout_fold))
        features = _with_treatment_interactions(
            build_features(holdout_fold), col("treated")
        )
        return fit(train_df, features, outcome, "gaussian")

    fit_jobs = [
        partial(fit_fold_model, holdout_fold) for holdout_fold in range(NUM_FOLDS)
    ]
    models = run_concurrently(orders.sparkSession, fit_jobs)

    def score_fold(holdout_fold: int, model: LinearModel) -> DataFrame:
        treatment_by_column = {"expected_value_a": False, "expected_value_b": True}
        return accounts.filter(fold == holdout_fold).withColumns(
            {
                name: F.round(
                    model.predict(
                        _with_treatment_interactions(
                            build_features(holdout_fold), lit(treated)
                        )
                    ),
                    2,
                )
                for name, treated in treatment_by_column.items()
            }
        )

    def to_variant_label(treated: Column) -> Column:
        return when(treated, TREATMENT).when(~treated, CONTROL)

    uplift = F.round(col("expected_value_b") - col("expected_value_a"), 2)
    return reduce(DataFrame.union, starmap(score_fold, enumerate(models))).select(
        "customer_id",
        "expected_value_a",
        "expected_value_b",
        uplift.alias("expected_uplift"),
        to_variant_label(uplift > 0).alias("recommended_variant"),
        to_variant_label(col("treated")).alias("observed_variant"),
        "observed_order_value",
    )


def run_ab_test_personal_uplift(
    spark: SparkSession, data_dir: str, start: date = AB_TEST_START
) -> DataFrame:
    """Recommend checkout variant A or B for each customer, to target the rollout."""
    shop = open_shop(spark, data_dir)
    return ab_test_personal_uplift(shop.orders, shop.customers, start)
