"""Test holdout accuracy, data leakage, and model behaviour on messy or empty tables."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tallycart import open_shop
from tallycart.catalog import discover_jobs
from tallycart.models import recommendations
from tallycart.models.outlook import CUT_OFF, add_months, customer_value_forecast
from tests.shops import generate_messy_shop, order
from tests.support import assert_same_rows, query, collect_rows, write_shop

JOBS = discover_jobs()

PRE_CUTOFF_CUSTOMERS_SQL = (
    "SELECT DISTINCT customer_id FROM shop_orders"
    " WHERE customer_id IS NOT NULL AND order_date <= DATE '2024-06-30'"
)
# Job name -> (SQL for the expected keys, prediction column, upper bound of the prediction).
COVERAGE = {
    "customer_lapse_risk": (PRE_CUTOFF_CUSTOMERS_SQL, "lapse_probability", 1),
    "customer_value_forecast": (PRE_CUTOFF_CUSTOMERS_SQL, "predicted_spend", 1e9),
    "order_return_risk": (
        "SELECT DISTINCT order_id FROM shop_orders WHERE order_date > DATE '2024-06-30'",
        "return_probability",
        1,
    ),
    "customer_behaviour_clusters": (
        "SELECT DISTINCT customer_id FROM shop_orders"
        " WHERE customer_id IS NOT NULL AND order_date IS NOT NULL",
        "cluster",
        4,
    ),
    "regional_revenue_forecast": (
        "SELECT DISTINCT region, unnest(range(6)) FROM shop_orders JOIN shop_customers"
        " USING (customer_id) WHERE order_date <= DATE '2024-06-30'",
        "forecast_revenue",
        1e9,
    ),
}
SMALL_DATASET_FIXTURES = ["messy_dir", "worked_dir", "blank_dir", "empty_dir"]


def compute_auc(scores, labels):
    """Compute ROC AUC from score ranks and boolean labels, counting ties as half."""
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


@pytest.mark.parametrize("data", SMALL_DATASET_FIXTURES)
@pytest.mark.parametrize("name", COVERAGE)
def test_predictions_cover_all_keys_and_are_in_range(spark, request, name, data):
    data_dir, (keys_sql, column, upper_bound) = (
        request.getfixturevalue(data),
        COVERAGE[name],
    )
    result = JOBS[name](spark, data_dir).collect()
    assert Counter(row[0] for row in result) == Counter(
        row[0] for row in query(data_dir, keys_sql)
    )
    assert all(0 <= row[column] <= upper_bound for row in result)


@pytest.mark.parametrize(
    "name, outcome",
    [
        ("customer_lapse_risk", "lapsed"),
        ("customer_value_forecast", "actual_spend"),
        ("regional_revenue_forecast", "actual_revenue"),
        ("product_recommendations", None),
    ],
)
def test_post_cutoff_orders_do_not_leak_into_predictions(
    spark, messy_dir, tmp_path, name, outcome
):
    tables = generate_messy_shop(seed=1)
    tables["orders"] = [
        row for row in tables["orders"] if (row["order_date"] or CUT_OFF) <= CUT_OFF
    ]
    full_df, past_df = (
        JOBS[name](spark, data_dir)
        for data_dir in (messy_dir, write_shop(tmp_path, **tables))
    )
    columns = [column for column in full_df.columns if column != outcome]
    assert_same_rows(
        collect_rows(full_df.select(columns)), collect_rows(past_df.select(columns))
    )


def test_post_cutoff_return_flags_do_not_leak_into_predictions(
    spark, messy_dir, tmp_path
):
    tables = generate_messy_shop(seed=1)
    for row in tables["orders"]:
        if (row["order_date"] or CUT_OFF) > CUT_OFF:
            row["is_returned"] = 1
    results = (
        JOBS["order_return_risk"](spark, data_dir)
        for data_dir in (messy_dir, write_shop(tmp_path, **tables))
    )
    assert_same_rows(*(collect_rows(df.drop("is_returned")) for df in results))


def get_post_cutoff_spend(data_dir):
    return dict(
        query(
            data_dir,
            "SELECT customer_id, coalesce(sum(net_amount), 0)::DOUBLE"
            " FROM (SELECT DISTINCT * FROM shop_orders)"
            " WHERE order_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'"
            " GROUP BY customer_id",
        )
    )


def test_lapse_risk_auc_and_calibration(spark, sample_dir):
    result = JOBS["customer_lapse_risk"](spark, sample_dir).toPandas()
    assert (
        result.lapsed != result.customer_id.isin(get_post_cutoff_spend(sample_dir))
    ).all()
    assert compute_auc(result.lapse_probability, result.lapsed) > 0.8
    assert result.lapse_probability.mean() == pytest.approx(
        result.lapsed.mean(), abs=0.05
    )


def test_value_forecast_predicts_top_decile_and_total_spend(spark, sample_dir):
    result = JOBS["customer_value_forecast"](spark, sample_dir).toPandas()
    assert np.allclose(
        result.actual_spend,
        result.customer_id.map(get_post_cutoff_spend(sample_dir)).fillna(0),
    )
    top_decile = result.nlargest(len(result) // 10, "predicted_spend")
    assert top_decile.actual_spend.sum() > 0.45 * result.actual_spend.sum()
    assert result.predicted_spend.sum() == pytest.approx(
        result.actual_spend.sum(), rel=0.15
    )


def test_value_forecast_is_accurate_when_orders_are_skewed_to_one_customer(
    spark, large_sample_dir
):
    shop = open_shop(spark, large_sample_dir)
    orders = shop.orders.withColumn(
        "customer_id", expr("if(order_id % 3 = 0, 0, customer_id)")
    )
    result = customer_value_forecast(orders, shop.customers).toPandas()
    totals = result.groupby(result.customer_id == 0).sum()
    assert list(totals.predicted_spend) == pytest.approx(
        list(totals.actual_spend), rel=0.15
    )


def test_return_risk_auc_and_calibration(spark, sample_dir):
    result = (
        JOBS["order_return_risk"](spark, sample_dir)
        .where("is_returned IN (0, 1)")
        .toPandas()
    )
    assert compute_auc(result.return_probability, result.is_returned == 1) > 0.65
    assert result.return_probability.mean() == pytest.approx(
        result.is_returned.mean(), abs=0.02
    )


def test_regional_forecast_outperforms_six_month_mean_baseline(spark, sample_dir):
    monthly_rows = query(
        sample_dir,
        "SELECT region, month(order_date), coalesce(sum(net_amount), 0)::DOUBLE"
        " FROM (SELECT DISTINCT * FROM shop_orders) JOIN shop_customers USING (customer_id)"
        " WHERE year(order_date) = 2024 GROUP BY ALL",
    )
    revenue = defaultdict(float, {row[:2]: row[2] for row in monthly_rows})
    error = baseline_error = 0
    for region, month, forecast, actual in collect_rows(
        JOBS["regional_revenue_forecast"](spark, sample_dir)
    ):
        assert actual == pytest.approx(revenue[region, int(month[-2:])])
        error += abs(forecast - actual)
        baseline_error += abs(sum(revenue[region, m] for m in range(1, 7)) / 6 - actual)
    assert error < 0.7 * baseline_error


def test_recovers_and_extrapolates_known_trend_and_seasonality(spark, tmp_path):
    seasonality = [0.5, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2]
    order_dates = [add_months(date(2022, 1, 15), n) for n in range(36)]
    orders = [
        order(n, 1, day, round(1e6 * 1.2 ** (n / 12) * seasonality[n % 12], 2))
        for n, day in enumerate(order_dates)
    ]
    data_dir = write_shop(tmp_path, orders=orders, customers=[(1, None)])
    fitted = (
        JOBS["revenue_trend_and_season"](spark, data_dir)
        .orderBy("month_of_year")
        .toPandas()
    )
    assert np.allclose(fitted.seasonal_index, seasonality)
    assert np.allclose(fitted.annual_growth_factor, 1.2)
    forecast = JOBS["regional_revenue_forecast"](spark, data_dir).toPandas()
    assert len(forecast) == 6
    assert np.allclose(forecast.forecast_revenue, forecast.actual_revenue)


def compute_squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def test_clusters_converge_near_best_inertia_of_random_restarts(spark, sample_dir):
    result = sorted(
        collect_rows(JOBS["customer_behaviour_clusters"](spark, sample_dir))
    )
    expected = query(
        sample_dir,
        "SELECT customer_id, count(*), coalesce(sum(net_amount), 0)::DOUBLE,"
        " max(max(order_date)) OVER () - max(order_date), coalesce(avg(discount_pct), 0)"
        " FROM (SELECT DISTINCT * FROM shop_orders)"
        " WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id",
    )
    assert_same_rows([row[:-1] for row in result], expected)

    _, order_counts, spend, recency, discount, labels = np.array(result).T
    points = np.column_stack(
        [np.log(order_counts), np.log1p(spend.clip(0)), recency, discount]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def get_centroid_distances(labels):
        return compute_squared_distances(
            points, [points[labels == k].mean(axis=0) for k in range(5)]
        )

    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(20):
        distances = compute_squared_distances(
            points, rng.choice(points, 5, replace=False)
        )
        for _ in range(30):
            distances = get_centroid_distances(distances.argmin(axis=1))
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    assert set(labels) == set(range(5))
    assert (get_centroid_distances(labels).argmin(axis=1) == labels).mean() > 0.97
    assert (
        get_centroid_distances(labels)[np.arange(len(labels)), labels.astype(int)].sum()
        < 1.1 * best_inertia
    )


def split_purchases_at_cutoff(data_dir):
    """Return pre- and post-cutoff products per customer, and the pre-cutoff baskets."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    baskets = defaultdict(set)
    for customer, product, order_id, order_date in query(
        data_dir,
        "SELECT customer_id, product_id, order_id, order_date FROM shop_order_items"
        " JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)"
        " WHERE customer_id IS NOT NULL AND order_date IS NOT NULL",
    ):
        (history if order_date <= CUT_OFF else holdout)[customer].add(product)
        if order_date <= CUT_OFF:
            baskets[order_id].add(product)
    return history, holdout, baskets.values()


def get_recommendations(spark, data_dir):
    rankings = defaultdict(list)
    for customer, rank, product in sorted(
        collect_rows(JOBS["product_recommendations"](spark, data_dir))
    ):
        rankings[customer].append(product)
        assert rank == len(rankings[customer])
    return rankings


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("data", SMALL_DATASET_FIXTURES)
def test_recommendations_match_brute_force_scoring(spark, request, monkeypatch, data):
    monkeypatch.setattr(recommendations, "CANDIDATE_BLOCK", 7)
    data_dir = request.getfixturevalue(data)
    history, _, baskets = split_purchases_at_cutoff(data_dir)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    basket_counts = Counter(product for basket in baskets for product in basket)
    affinity = Counter()
    for (a, b), pair_count in Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    ).items():
        confidence = pair_count / (basket_counts[a] + recommendations.PRIOR_BASKETS)
        has_min_support = pair_count >= recommendations.MIN_SHARED_BASKETS
        if has_min_support and confidence >= recommendations.MIN_CONFIDENCE:
            affinity[a, b] = int(confidence * recommendations.SCORE_SCALE)

    def get_top_candidates(products):
        def score(candidate):
            popularity = (
                buyer_counts[candidate] / len(history) * recommendations.SCORE_SCALE
            )
            return popularity + sum(
                affinity[product, candidate] for product in products
            )

        return sorted(buyer_counts.keys() - products, key=lambda c: (-score(c), c))[:10]

    expected = {
        customer: get_top_candidates(products) for customer, products in history.items()
    }
    assert get_recommendations(spark, data_dir) == {
        c: top for c, top in expected.items() if top
    }


def test_recommendations_outperform_best_sellers_on_holdout(spark, sample_dir):
    history, holdout, _ = split_purchases_at_cutoff(sample_dir)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = get_recommendations(spark, sample_dir)
    best_sellers = {
        c: [p for p in ranked_products if p not in products][:10]
        for c, products in history.items()
    }

    def count_hits(rankings):
        return sum(bool(holdout[c] & set(products)) for c, products in rankings.items())

    assert all(
        len(set(recommended[customer]) - history[customer]) == 10
        for customer in history
    )
    assert count_hits(recommended) > 1.05 * count_hits(best_sellers)


def test_uplift_recovers_simulated_regional_effects(spark, tmp_path):
    rng = random.Random(6)
    effects = {"North": 30, "South": -30}
    customers = [
        (n, rng.choice(list(effects)), None, "2023-01-01") for n in range(2400)
    ]
    orders = []
    for customer, region, *_ in customers[:2000]:
        variant = rng.choice("AB")
        amount = round(rng.gauss(100, 20) + effects[region] * (variant == "B"), 2)
        orders.append(
            order(customer, customer, "2024-07-01", amount, ab_variant=variant)
        )
    data_dir = write_shop(tmp_path, customers=customers, orders=orders)
    result = (
        JOBS["ab_test_personal_uplift"](spark, data_dir)
        .orderBy("customer_id")
        .collect()
    )
    assert [row.recommended_variant for row in result] == [
        "AB"[c[1] == "North"] for c in customers
    ]
    for row, (_, region, *_) in zip(result, customers):
        assert 0.5 < row.expected_uplift / effects[region] < 1.2


def test_customers_recommended_variant_b_have_higher_observed_uplift(
    spark, large_sample_dir
):
    result = JOBS["ab_test_personal_uplift"](spark, large_sample_dir).toPandas()
    means = result.groupby(
        ["recommended_variant", "observed_variant"]
    ).observed_order_value.mean()
    assert means["B", "B"] - means["B", "A"] > 2 * max(
        means["A", "B"] - means["A", "A"], 0
    )


@pytest.mark.parametrize("data", SMALL_DATASET_FIXTURES)
def test_uplift_recommends_variant_for_every_customer(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = JOBS["ab_test_personal_uplift"](spark, data_dir).collect()
    assert_same_rows(
        [row[:1] for row in result],
        query(data_dir, "SELECT customer_id FROM shop_customers"),
    )
    assert all(
        row.recommended_variant == "AB"[row.expected_uplift > 0] for row in result
    )


@pytest.mark.parametrize("data", ["sample_dir", *SMALL_DATASET_FIXTURES])
def test_reallocation_preserves_total_budget_and_is_optimal(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = JOBS["marketing_budget_reallocation"](spark, data_dir).collect()
    budgets = query(
        data_dir,
        "SELECT channel, sum(budget)::DOUBLE FROM (SELECT DISTINCT * FROM shop_marketing)"
        " WHERE budget > 0 GROUP BY channel",
    )
    assert_same_rows([row[:2] for row in result], budgets)
    assert sum(row.budget_change for row in result) == pytest.approx(
        0, abs=0.01 * len(result)
    )
    assert all(
        abs(row.budget_change) <= row.current_budget / 2 + 0.01 for row in result
    )
    assert all(
        row.budget_change == 0 for row in result if row.current_marginal_value is None
    )

    eligible_channels = [
        row for row in result if row.current_marginal_value is not None
    ]
    for source, target in permutations(eligible_channels, 2):
        can_decrease = source.proposed_budget > source.current_budget * 0.51
        can_increase = target.proposed_budget < target.current_budget * 1.49
        if can_decrease and can_increase:
            assert (
                target.proposed_marginal_value <= source.proposed_marginal_value * 1.01
            )


def test_reallocation_favours_channel_with_higher_customer_value(spark, tmp_path):
    channels = ("Search", "Social")
    marketing = [
        (n, channels[n % 2], 100 * (n // 2 + 1) ** 2, 900 * (n // 2 + 1))
        for n in range(8)
    ]
    customers = [(n, None, channels[n % 2]) for n in range(100)]
    orders = [order(n, n, "2024-01-01", 120 - 40 * (n % 2)) for n in range(100)]
    data_dir = write_shop(
        tmp_path, marketing=marketing, customers=customers, orders=orders
    )
    search, social = (
        JOBS["marketing_budget_reallocation"](spark, data_dir)
        .orderBy("channel")
        .collect()
    )
    # With square-root response curves, optimal budgets are proportional to the squared value index.
    assert (search.customer_value_index, social.customer_value_index) == pytest.approx(
        (1.1, 0.9)
    )
    assert search.proposed_budget / social.proposed_budget == pytest.approx(
        (1.1 / 0.9) ** 2, 1e-4
    )


@pytest.fixture(scope="module")
def many_labels_dir(tmp_path_factory):
    """Write a dataset with 41 categories and 21 channels; only the last of each has an effect.

    Category 40 has a much higher return rate. Channel 20 customers have a higher repeat purchase
    rate and positive uplift from variant B.
    """
    rng = random.Random(8)
    customers = []
    orders = []
    items = []
    for customer in range(4100):
        channel = min(customer % 41 // 2, 20)
        customers.append((customer, "North", f"channel {channel:02d}", "2021-01-01"))
        variant, repeat_rate = rng.choice("AB"), 0.9 if channel == 20 else 0.3
        repeat_dates = [
            day for day in ("2023-09-01", "2024-09-01") if rng.random() < repeat_rate
        ]
        for day in ["2022-05-01", "2024-06-10", *repeat_dates]:
            category = rng.randrange(41)
            returned = int(rng.random() < (0.8 if category == 40 else 0.05))
            uplift = 60 * (channel == 20 and variant == "B" and day > "2024")
            amount = round(rng.gauss(100, 10) + uplift, 2)
            items.append((len(items), len(orders), category, 1))
            orders.append(
                order(
                    len(orders),
                    customer,
                    day,
                    amount,
                    is_returned=returned,
                    ab_variant=variant,
                )
            )
    products = [(n, f"category {n % 41:02d}") for n in range(81)]
    tables = {
        "customers": customers,
        "orders": orders,
        "order_items": items,
        "products": products,
    }
    return write_shop(tmp_path_factory.mktemp("labels"), **tables)


@pytest.mark.parametrize(
    "name, column, planted, others",
    [
        ("order_return_risk", "return_probability", 0.8, 0.05),
        # The other folds contain 80 of the channel's customers; smoothing adds 20 at the base rate.
        ("customer_lapse_risk", "lapse_probability", 0.8 * 0.1 + 0.2 * 0.7, 0.7),
        ("ab_test_personal_uplift", "expected_uplift", 60, 0),
    ],
)
def test_recovers_effect_of_rarest_level_in_high_cardinality_feature(
    spark, many_labels_dir, name, column, planted, others
):
    result_df = JOBS[name](spark, many_labels_dir)
    has_effect = col("customer_id") % 41 == 40
    if "order_id" in result_df.columns:
        result_df = result_df.join(
            open_shop(spark, many_labels_dir).order_items, "order_id"
        )
        has_effect = col("product_id") == 40
    means = dict(result_df.groupBy(has_effect).avg(column).collect())
    assert means == pytest.approx(
        {True: planted, False: others}, abs=0.15 * abs(planted - others)
    )


def test_value_forecast_recovers_effect_of_rarest_channel(spark, many_labels_dir):
    df = JOBS["customer_value_forecast"](spark, many_labels_dir)
    means = dict(
        df.groupBy(col("customer_id") % 41 == 40).avg("predicted_spend").collect()
    )
    assert means[True] / means[False] == pytest.approx(0.9 / 0.3, rel=0.2)


def test_discount_slopes_match_dummy_variable_regression(spark, messy_dir):
    customers, months, *numeric_columns = zip(
        *query(
            messy_dir,
            "SELECT customer_id, strftime(order_date, '%Y-%m'), discount_pct, net_amount,"
            " if(is_returned = 1, 100, 0) FROM (SELECT DISTINCT * FROM shop_orders)"
            " WHERE discount_pct BETWEEN 0 AND 100 AND customer_id IS NOT NULL"
            " AND order_date IS NOT NULL AND net_amount IS NOT NULL",
        )
    )
    discount, *outcomes = np.array(numeric_columns, float)
    dummies = [
        np.array(factor) == level
        for factor in (customers, months)
        for level in set(factor)
    ]

    def fit_slope(outcome, controls):
        return np.linalg.lstsq(
            np.column_stack([discount, *controls]), outcome, rcond=1e-10
        )[0][0]

    result = collect_rows(JOBS["discount_effect_within_customer"](spark, messy_dir))
    for row, outcome in zip(result, outcomes, strict=True):
        slopes = fit_slope(outcome, [np.ones(len(outcome))]), fit_slope(
            outcome, dummies
        )
        assert row[1:] == pytest.approx(
            (len(outcome), len(set(customers)), *slopes), rel=1e-9
        )


def test_adjusted_slope_is_null_when_discount_is_collinear_with_fixed_effects(
    spark, tmp_path, empty_dir
):
    customer_months = [(c, m) for c in range(1, 8) for m in range(1, 12) if (c + m) % 3]
    orders = [
        order(n, c, date(2024, m, 1), 2 * (c + 3 * m), discount_pct=c + 3 * m)
        for n, (c, m) in enumerate(customer_months)
    ]
    job = JOBS["discount_effect_within_customer"]
    result = collect_rows(job(spark, write_shop(tmp_path, orders=orders)))
    assert result == [
        ("order_value", 51, 7, 2.0, None),
        ("return_rate", 51, 7, 0.0, None),
    ]
    assert [row[1:] for row in collect_rows(job(spark, empty_dir))] == [
        (0, 0, None, None)
    ] * 2
