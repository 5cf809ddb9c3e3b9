"""Campaign response curves with diminishing returns, and budget reallocation across channels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    isnotnull,
    lit,
    log,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    when,
)

from tallycart.functions.money import as_double, clip, zero_if_null, ratio, sum_or_zero
from tallycart.operators.joins import join_null_safe
from tallycart.plans.frames import deduplicated_spend_by_customer
from tallycart.sources.shop import open_shop

# Maximum fractional change per channel, as the curves are unreliable far from current budgets.
MAX_SHIFT = 0.5
# Fitted elasticities are shrunk towards a prior weighted as this many campaigns, then clipped to
# the range in which returns are positive but diminishing.
PRIOR_CAMPAIGNS = 10
PRIOR_ELASTICITY = 0.5
ELASTICITY_RANGE = (0.05, 0.95)
# Prior weight, in signups, for shrinking a channel's spend per signup towards the overall mean.
PRIOR_SIGNUPS = 50
# Number of grid search steps for the shadow price (the marginal return shared by the channels).
SHADOW_PRICE_STEPS = 500


def _get_paid_campaigns(marketing: DataFrame) -> DataFrame:
    paid = marketing.filter(col("budget") > 0)
    return paid.select(
        "campaign_id", "channel", "budget", "attributed_revenue"
    ).distinct()


def fit_campaign_response_curves(marketing: DataFrame) -> DataFrame:
    """Regress log revenue on log budget for each channel, using deduplicated campaigns.

    The slope, ``elasticity``, is the percentage increase in revenue for a 1% increase in budget,
    so ``marginal_roi`` is the return on the next dollar. Only campaigns with a positive budget and
    revenue are used, and a fit requires at least two distinct budgets.
    """
    budget = col("budget")
    revenue = col("attributed_revenue")
    x, y = log(budget), log(revenue)
    can_fit = F.max(budget) > F.min(budget)
    r_squared = ratio(F.pow(regr_sxy(y, x), 2), regr_sxx(y, x) * regr_syy(y, x))
    return (
        _get_paid_campaigns(marketing)
        .filter(revenue > 0)
        .groupBy("channel")
        .agg(
            count("*").alias("campaigns"),
            ratio(F.sum(revenue), F.sum(budget)).alias("average_roi"),
            when(can_fit, regr_slope(y, x)).alias("elasticity"),
            when(can_fit, regr_intercept(y, x)).alias("intercept"),
            when(can_fit & (F.max(revenue) > F.min(revenue)), r_squared).alias(
                "r_squared"
            ),
        )
        .withColumn("marginal_roi", col("elasticity") * col("average_roi"))
    )


def _compute_customer_value_index(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each channel's smoothed spend per signup relative to the overall mean."""
    channels = (
        customers.join(deduplicated_spend_by_customer(orders), "customer_id", "left")
        .groupBy(col("acquisition_channel").alias("channel"))
        .agg(count("*").alias("signups"), sum_or_zero("spend").alias("spend"))
    )
    all_channels = Window.partitionBy()
    mean_spend = ratio(
        F.sum("spend").over(all_channels), F.sum("signups").over(all_channels)
    )
    index = (ratio("spend", mean_spend) + PRIOR_SIGNUPS) / (
        col("signups") + PRIOR_SIGNUPS
    )
    return channels.select("channel", when(mean_spend > 0, index).alias("value_index"))


def _build_channel_curves(
    marketing: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    elasticity_range: Sequence[float],
) -> DataFrame:
    """Return each paid channel's budget, ROI, elasticity, value index and log marginal value."""
    measured_budget = F.sum(when(isnotnull("attributed_revenue"), col("budget")))
    baseline = (
        _get_paid_campaigns(marketing)
        .groupBy("channel")
        .agg(
            as_double(F.sum("budget")).alias("current_budget"),
            zero_if_null(ratio(F.sum("attributed_revenue"), measured_budget)).alias(
                "roi"
            ),
        )
    )
    campaigns = col("campaigns")
    smoothed = (col("elasticity") * campaigns + PRIOR_ELASTICITY * PRIOR_CAMPAIGNS) / (
        campaigns + PRIOR_CAMPAIGNS
    )
    marginal_value = col("elasticity") * col("roi") * col("customer_value_index")
    return (
        join_null_safe(
            baseline, fit_campaign_response_curves(marketing), ["channel"], "left"
        )
        .join(_compute_customer_value_index(orders, customers), "channel", "left")
        .select(
            *baseline.columns,
            when(smoothed.isNotNull(), clip(smoothed, *elasticity_range)).alias(
                "elasticity"
            ),
            coalesce("value_index", lit(1.0)).alias("customer_value_index"),
        )
        .withColumn(
            "log_worth",
            when(isnotnull("channel") & (col("roi") > 0), log(marginal_value)),
        )
    )


def marketing_budget_reallocation(
    marketing: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    max_shift: float = MAX_SHIFT,
    elasticity_range: Sequence[float] = ELASTICITY_RANGE,
) -> DataFrame:
    """Reallocate the current total budget to maximise revenue weighted by customer value.

    A channel's revenue follows its response curve and is weighted by ``customer_value_index``, the
    long-term spend of the customers it acquires relative to all customers. At the optimum, marginal
    value is equal across channels, subject to ``max_shift``. This shadow price is found by grid
    search over the range of current marginal values, interpolating between the two steps that
    bracket the current total budget. Null channels and those without a curve are left unchanged.
    """
    if not 0 <= max_shift < 1:
        raise ValueError("max_shift is a share from 0 up to, but not including, 1")
    # From here on there is one row per channel, or per channel and step.
    all_channels = Window.partitionBy()
    step_window = Window.partitionBy("step")
    log_marginal_value = col("log_worth")
    budget = col("current_budget")
    step = col("step")

    def scale_at(grid_step: Column) -> Column:
        log_price = (
            col("lowest")
            + (col("highest") - col("lowest")) * grid_step / SHADOW_PRICE_STEPS
        )
        unclipped_scale = exp(
            (log_marginal_value - log_price) / (1 - col("elasticity"))
        )
        return clip(coalesce(unclipped_scale, lit(1.0)), 1 - max_shift, 1 + max_shift)

    def overspend_at(grid_step: Column) -> Column:
        return F.sum((budget * (scale_at(grid_step) - 1)).cast("decimal(28,4)")).over(
            step_window
        )

    overspend = col("over")
    next_overspend = col("over_next")
    step_fraction = zero_if_null(ratio(overspend, overspend - next_overspend))
    proposal = (
        _build_channel_curves(marketing, orders, customers, elasticity_range)
        .withColumn("lowest", F.min(log_marginal_value).over(all_channels))
        .withColumn("highest", F.max(log_marginal_value).over(all_channels))
        .withColumn("step", explode(sequence(lit(0), lit(SHADOW_PRICE_STEPS - 1))))
        .withColumns({"over": overspend_at(step), "over_next": overspend_at(step + 1)})
        .filter(
            (overspend >= 0) & ((next_overspend < 0) | (step == SHADOW_PRICE_STEPS - 1))
        )
        .withColumn(
            "scale",
            scale_at(step) + (scale_at(step + 1) - scale_at(step)) * step_fraction,
        )
    )
    scale = col("scale")
    elasticity = col("elasticity")
    revenue = budget * col("roi")
    return proposal.select(
        "channel",
        "current_budget",
        F.round(budget * scale, 2).alias("proposed_budget"),
        F.round(budget * scale - budget, 2).alias("budget_change"),
        "elasticity",
        "customer_value_index",
        exp(log_marginal_value).alias("current_marginal_value"),
        (exp(log_marginal_value) * F.pow(scale, elasticity - 1)).alias(
            "proposed_marginal_value"
        ),
        F.round(revenue, 2).alias("current_revenue"),
        F.round(revenue * F.pow(scale, zero_if_null(elasticity)), 2).alias(
            "expected_revenue"
        ),
    )


def run_campaign_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how attributed revenue grows with campaign budget in each channel."""
    return fit_campaign_response_curves(open_shop(spark, data_dir).marketing)


def run_marketing_budget_reallocation(
    spark: SparkSession,
    data_dir: str,
    max_shift: float = MAX_SHIFT,
    elasticity_range: Sequence[float] = ELASTICITY_RANGE,
) -> DataFrame:
    """Propose how to move budget between channels without changing its total."""
    shop = open_shop(spark, data_dir)
    tables = (shop.marketing, shop.orders, shop.customers)
    return marketing_budget_reallocation(*tables, max_shift, elasticity_range)
