"""Test that estimates match the exact results within their stated error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallycart.plans import estimates
from tallycart.plans.inference import run_ab_test_bootstrap_interval
from tests.shops import order
from tests.support import large_table_paths, query, collect_rows, write_shop


@pytest.fixture(params=["large_sample_dir", "messy_dir", "blank_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within_tolerance(value, sorted_values, quantile, tolerance):
    """Assert that ``value`` is within ``tolerance`` ranks of ``quantile`` in ``sorted_values``."""
    min_rank = sorted_values.index(value) + 1
    max_rank = min_rank + sorted_values.count(value) - 1
    assert min_rank - tolerance <= len(sorted_values) * quantile <= max_rank + tolerance


def test_buyer_counts_at_every_rollup_level(spark, data_dir):
    buyers = defaultdict(set)
    for customer_id, region, order_date in query(
        data_dir,
        "SELECT customer_id, region, order_date FROM shop_orders JOIN shop_customers"
        " USING (customer_id) WHERE order_date IS NOT NULL",
    ):
        buyers["month", region, order_date.year, order_date.month].add(customer_id)
        buyers["year", region, order_date.year, None].add(customer_id)
        buyers["region", region, None, None].add(customer_id)
        buyers["total", None, None, None].add(customer_id)
    actual = collect_rows(estimates.run_approx_buyers_rollup(spark, data_dir))
    assert Counter(row[:4] for row in actual) == Counter(buyers.keys())
    for *group_key, estimate in actual:
        assert estimate == pytest.approx(len(buyers[tuple(group_key)]), rel=0.05, abs=2)


def test_spend_thresholds(spark, data_dir):
    spends = query(
        data_dir,
        "SELECT sum(net_amount) AS spend FROM shop_orders JOIN shop_customers USING (customer_id)"
        " GROUP BY customer_id HAVING spend IS NOT NULL ORDER BY spend DESC",
    )
    spends = [float(spend) for (spend,) in spends]
    actual = collect_rows(estimates.run_approx_spend_thresholds(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (top_pct, len(spends)) for top_pct in (1, 5, 10, 20, 50) if spends
    ]
    for top_pct, _, threshold in actual:
        assert_rank_within_tolerance(
            threshold, spends, top_pct / 100, len(spends) / 1000 + 1
        )


def test_order_value_quantiles(spark, data_dir):
    groups = query(
        data_dir,
        "SELECT strftime(order_date, '%Y-%m'), channel, list(net_amount ORDER BY net_amount)"
        " FROM (SELECT DISTINCT * FROM shop_orders)"
        " WHERE order_date IS NOT NULL AND net_amount IS NOT NULL GROUP BY ALL",
    )
    actual = {
        r[:2]: r[2:]
        for r in collect_rows(
            estimates.run_approx_order_value_quantiles(spark, data_dir)
        )
    }
    assert len(actual) == len(groups)
    for month, channel, amounts in groups:
        count, *quantile_values = actual[month, channel]
        assert count == len(amounts)
        for quantile, value in zip((0.5, 0.9, 0.99), quantile_values):
            assert_rank_within_tolerance(value, amounts, quantile, count / 200 + 1)


def test_best_sellers_match_exact_heavy_hitters(spark, data_dir):
    expected = query(
        data_dir,
        "SELECT product_id, count(*) AS lines, sum(lines) OVER () AS total FROM shop_order_items"
        " WHERE product_id IS NOT NULL GROUP BY product_id QUALIFY lines * 1000 >= total",
    )
    assert sorted(
        collect_rows(estimates.run_approx_best_sellers(spark, data_dir))
    ) == sorted(expected)


def test_category_buyer_overlap(spark, data_dir):
    category_buyers = query(
        data_dir,
        "SELECT category, list(DISTINCT customer_id) FROM shop_order_items"
        " JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)"
        " WHERE category IS NOT NULL AND customer_id IS NOT NULL GROUP BY category",
    )
    pairs = list(combinations(sorted(category_buyers), 2))
    actual = sorted(
        collect_rows(estimates.run_approx_category_buyer_overlap(spark, data_dir))
    )
    assert [row[:2] for row in actual] == [(a[0], b[0]) for a, b in pairs]
    for (_, _, union_size, intersection_size), ((_, a), (_, b)) in zip(actual, pairs):
        tolerance = max(0.05 * len({*a, *b}), 2)
        assert abs(union_size - len({*a, *b})) <= tolerance
        assert abs(intersection_size - len(set(a) & set(b))) <= tolerance
        assert 0 <= intersection_size <= union_size


def write_skewed_ab_test_shop(path):
    """Write 100 customers per variant, with one outlier who spends as much as the rest of B."""
    amounts = np.random.default_rng(1).lognormal(4, 1, 200).round(2)
    amounts[1] = 9000
    orders = [
        order(n, n, "2024-07-01", amount, ab_variant="AB"[n % 2])
        for n, amount in enumerate(amounts)
    ]
    return write_shop(path, orders=orders)


@pytest.mark.parametrize("data", ["large_sample_dir", "sample_dir", None])
def test_bootstrap_interval_matches_customer_level_resampling(
    spark, request, tmp_path, data
):
    data_dir = (
        request.getfixturevalue(data) if data else write_skewed_ab_test_shop(tmp_path)
    )
    customers = query(
        data_dir,
        "SELECT min(ab_variant), sum(net_amount)::DOUBLE, count(*)"
        " FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_date >= DATE '2024-06-01'"
        " AND ab_variant IN ('A', 'B') AND customer_id IS NOT NULL AND net_amount IS NOT NULL"
        " GROUP BY customer_id HAVING count(DISTINCT ab_variant) = 1 ORDER BY customer_id",
    )
    a, b = (
        np.array([row[1:] for row in customers if row[0] == variant])
        for variant in "AB"
    )

    def compute_uplift(a, b):
        return 100 * (np.divide(*b.sum(axis=0)) / np.divide(*a.sum(axis=0)) - 1)

    rng = np.random.default_rng(0)
    replicates = [
        compute_uplift(rng.choice(a, len(a)), rng.choice(b, len(b)))
        for _ in range(5000)
    ]
    low, high = np.percentile(replicates, [2.5, 97.5])
    actual = run_ab_test_bootstrap_interval(spark, data_dir).first()
    assert (actual.customers_a, actual.customers_b) == (len(a), len(b))
    assert actual.aov_uplift_pct == pytest.approx(compute_uplift(a, b), rel=1e-9)
    assert (actual.ci_low, actual.ci_high) == pytest.approx(
        (low, high), abs=0.1 * (high - low)
    )


@pytest.mark.parametrize(
    "amounts, customers",
    [
        ([], (0, 0)),
        ([("B", 5)], (0, 1)),
        ([("A", "0.10"), ("A", "0.20"), ("A", "-0.30"), ("B", 5)], (3, 1)),
    ],
)
def test_bootstrap_interval_is_null_for_missing_or_zero_baseline(
    spark, tmp_path, amounts, customers
):
    orders = [
        order(n, n, "2024-07-01", amount, ab_variant=v)
        for n, (v, amount) in enumerate(amounts)
    ]
    result_df = run_ab_test_bootstrap_interval(
        spark, write_shop(tmp_path, orders=orders)
    )
    assert collect_rows(result_df) == [(*customers, None, None, None, 2003)]


def test_bootstrap_is_independent_of_partitioning(spark, sample_dir):
    single_partition_rows = collect_rows(
        run_ab_test_bootstrap_interval(spark, sample_dir)
    )
    with large_table_paths(spark):
        assert (
            collect_rows(run_ab_test_bootstrap_interval(spark, sample_dir))
            == single_partition_rows
        )
