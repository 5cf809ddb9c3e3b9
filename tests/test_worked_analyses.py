"""Test the analyses and drill-downs against hand-calculated results for the worked example."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallycart.catalog import discover_jobs
from tests.support import assert_same_rows, collect_rows, write_shop

JOBS = discover_jobs()

HIGH = "High Discount (>20%)"
STANDARD = "Standard Discount (<=20%)"
MONTHS = ["2022-03", "2023-03", "2024-05", "2024-06", "2024-07", "2024-08", "2024-09"]
SPEND_BY_CUSTOMER = {1: 150.0, 2: 150.0, 3: 80.0, 4: 20.01, 5: 40.0, 99: 39.99}


def build_z_test_row(segment, orders_a, orders_b, difference, *customer_residuals):
    std_error = math.hypot(*customer_residuals)
    interval = (difference - 1.96 * std_error, difference + 1.96 * std_error)
    z_score = difference / std_error if std_error else None
    return (
        segment,
        orders_a,
        orders_b,
        difference,
        std_error,
        z_score,
        *interval,
        abs(z_score or 0) > 1.96,
    )


EXPECTED = {
    "customer_pareto": [
        (1, 150.0, 1, 150.0, 34.09, 20.0),
        (2, 150.0, 2, 300.0, 68.18, 40.0),
        (3, 80.0, 3, 380.0, 86.36, 60.0),
        (5, 40.0, 4, 420.0, 95.45, 80.0),
        (4, 20.01, 5, 440.01, 100.0, 100.0),
    ],
    "channel_value_vs_roi": [
        ("Search", 2, 115.0, 400.0, 2.5, 1, 1),
        ("Social", 2, 95.0, 200.0, 0.5, 2, 2),
        ("Email", 1, 20.01, 0.0, None, 3, 3),
    ],
    "monthly_seasonality": [
        (2022, 3, 100.0, 100.0, 1, None),
        (2023, 3, 60.0, 100.0, 1, -40.0),
        (2024, 5, 50.0, 15.63, 3, None),
        (2024, 6, 150.0, 46.88, 1, None),
        (2024, 7, 20.01, 6.25, 4, None),
        (2024, 8, 79.99, 25.0, 2, None),
        (2024, 9, 20.0, 6.25, 5, None),
    ],
    "cohort_retention": [
        ("2022-03", 0, 2, 2, 100.0, 100.0),
        ("2022-03", 12, 2, 1, 50.0, 60.0),
        ("2022-03", 26, 2, 1, 50.0, 50.0),
        ("2022-03", 30, 2, 1, 50.0, 20.0),
        ("2024-06", 0, 1, 1, 100.0, 150.0),
        ("2024-07", 0, 1, 1, 100.0, 20.01),
        ("2024-08", 0, 2, 2, 100.0, 79.99),
    ],
    "customer_rfm_scores": [
        (1, 91, 2, 150.0, 1, 1, 4),
        (2, 93, 2, 150.0, 1, 1, 4),
        (3, 0, 3, 80.0, 5, 5, 3),
        (4, 53, 2, 20.01, 2, 1, 1),
        (5, 29, 2, 40.0, 4, 1, 2),
        (99, 30, 1, 39.99, 3, 1, 1),
    ],
    # Customer 1 ordered under both variants, so their two residuals partly cancel.
    "ab_test_significance": [
        build_z_test_row(
            "Overall", 2, 3, 70 / 3 - 70.005, 79.97 / 9 - 15.0025, 15.0025, 79.97 / 9
        ),
        build_z_test_row("New", 1, 1, -90.0),
        build_z_test_row("Repeat", 1, 2, -10.005, 9.9975, 9.9975),
    ],
    "ab_test_return_guardrail": [
        build_z_test_row("Overall", 3, 3, -100 / 3, 200 / 9, 200 / 9),
        build_z_test_row("New", 1, 1, -100.0),
        build_z_test_row("Repeat", 2, 2, 0.0),
    ],
    "regional_growth_levers": [
        ("South", 2023, 1, 1, 60.0, 0.0, 0.0, 60.0),
        ("South", 2024, 3, 5, 20.01, 120.0, 120.0, -219.99),
    ],
    "order_totals": [(480.0, 12, 40.0)],
    "yearly_revenue": [
        (2022, 1, 100.0, 2, 50.0),
        (2023, 1, 60.0, 1, 60.0),
        (2024, 5, 320.0, 9, 35.56),
    ],
    "revenue_by_channel_and_device": [
        ("web", "desktop", 210.0, 5, 42.0),
        ("web", "mobile", 49.99, 1, 49.99),
        ("web", "tablet", 20.01, 2, 10.01),
        ("app", "mobile", 200.0, 4, 50.0),
    ],
    "monthly_revenue_by_customer_type": [
        ("2022-03", "Repeat", 100.0, 2, 50.0),
        ("2023-03", "Repeat", 60.0, 1, 60.0),
        ("2024-05", "Repeat", 50.0, 1, 50.0),
        ("2024-06", "New", 100.01, 1, 100.01),
        ("2024-06", "Repeat", 49.99, 1, 49.99),
        ("2024-07", "New", 10.01, 1, 10.01),
        ("2024-07", "Repeat", 10.0, 1, 10.0),
        ("2024-08", "Repeat", 40.0, 2, 20.0),
        ("2024-09", "Repeat", 20.0, 1, 20.0),
    ],
    "channel_monthly_growth": [
        ("web", "2022-03", 100.0, None),
        ("web", "2024-05", 50.0, -50.0),
        ("web", "2024-06", 49.99, -0.02),
        ("web", "2024-07", 20.01, -59.97),
        ("web", "2024-08", 40.0, 99.9),
        ("web", "2024-09", 20.0, -50.0),
        ("app", "2022-03", 0.0, None),
        ("app", "2023-03", 60.0, None),
        ("app", "2024-06", 100.01, 66.68),
        ("app", "2024-08", 39.99, -60.01),
    ],
    "regional_revenue_shares": [
        (2022, "North", 100.0),
        (2022, "South", 0.0),
        (2023, "South", 100.0),
        (2024, "North", 71.43),
        (2024, "South", 28.57),
    ],
    "monthly_orders_and_buyers": [
        *zip(MONTHS, [2, 1, 1, 2, 2, 3, 1], [2, 1, 1, 1, 1, 2, 1])
    ],
    "monthly_returns": [
        *zip(
            MONTHS, [0, 1, 0, 1, 0, 0, 0], [None, 60.0, None, 100.01, None, None, None]
        )
    ],
    "discounts_by_channel": [("web", 14.17, 40.0), ("app", 27.5, 50.0)],
    "monthly_signups": [
        (month, 1)
        for month in ("2021-12", "2022-01", "2023-01", "2024-04", "2024-07", None)
    ],
    "buyers_by_region": [("North", 2), ("South", 3), ("West", 0)],
    "customers_by_order_count": [(1, 1, 39.99), (2, 4, 360.01), (3, 1, 80.0)],
    "customer_order_values": [
        *zip(
            SPEND_BY_CUSTOMER,
            SPEND_BY_CUSTOMER.values(),
            [2, 2, 3, 2, 2, 1],
            [75.0, 75.0, 26.67, 10.01, 20.0, 39.99],
        )
    ],
    "customer_revenue_shares": [
        (customer, spend / 4.8) for customer, spend in SPEND_BY_CUSTOMER.items()
    ],
    "customer_active_months": [
        (1, "2024-06", "2024-06"),
        (2, "2022-03", "2024-05"),
        (3, "2022-03", "2024-09"),
        (4, "2024-07", "2024-07"),
        (5, "2024-08", "2024-08"),
        (99, "2024-08", "2024-08"),
    ],
    "days_to_first_order": [(1, 60), (2, 104), (3, 78), (4, -1), (5, None)],
    "customer_discount_segments": [
        *zip(
            SPEND_BY_CUSTOMER,
            [HIGH, STANDARD, HIGH, *[STANDARD] * 3],
            [20.01, 20.0, 35.0, None, 5.0, 0.0],
        )
    ],
    "above_average_spenders": [(1, 150.0), (2, 150.0)],
    "above_average_spenders_by_region": [("North", 2, 300.0)],
    "orders_by_category": [("Audio", 3), ("Books", 3)],
    "revenue_by_product": [(1, 159.99), (2, 50.01), (3, 139.99), (77, 40.0)],
    "campaign_net_returns": [
        (1, "Search", 100, 450, 350.0),
        (2, "Search", 300, 550, 250.0),
        (3, "Social", 200, 100, -100.0),
        (4, "Email", 0, 75, 75.0),
    ],
    "campaign_roi": [
        *zip(
            [1, 2, 3, 4],
            ["Search", "Search", "Social", "Email"],
            [4.5, 1.83, 0.5, None],
        )
    ],
}

# Expected row IDs for the drill-down jobs, which return source rows.
EXPECTED_IDS = {
    "returned_orders": [103, 105],
    "regional_orders": [*range(101, 110), 111, 112],
    "variant_orders": [*range(104, 111), 112],
    "checkout_test_orders": [*range(105, 111), 112],
    "new_customer_orders": [105, 108],
    "customer_accounts": [*range(1, 7)],
    "sold_lines": [*range(1, 8)],
}
EXPECTED_SORTED_IDS = {
    "largest_orders": [105, 101, 103, 104, 106, 109, 110, 111, 108, 107],
    "campaigns_by_budget": [2, 3, 1, 4],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_returns_expected_rows(spark, worked_dir, name):
    assert_same_rows(collect_rows(JOBS[name](spark, worked_dir)), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_IDS | EXPECTED_SORTED_IDS)
def test_drill_down_returns_expected_ids(spark, worked_dir, name):
    ids = [row[0] for row in JOBS[name](spark, worked_dir).collect()]
    assert (ids if name in EXPECTED_SORTED_IDS else sorted(ids)) == (
        EXPECTED_IDS | EXPECTED_SORTED_IDS
    )[name]


def test_order_line_dataset_drops_lines_with_unmatched_product_or_customer(
    spark, worked_dir
):
    orders = {
        101: (2, date(2022, 3, 15), 2022, 3, "North", "desktop", "web"),
        103: (3, date(2023, 3, 5), 2023, 3, "South", "mobile", "app"),
        105: (1, date(2024, 6, 1), 2024, 6, "North", "mobile", "app"),
        106: (1, date(2024, 6, 2), 2024, 6, "North", "mobile", "web"),
    }
    assert collect_rows(JOBS["order_line_dataset"](spark, worked_dir)) == [
        (1, 101, *orders[101], "Audio", 60, 40, 0),
        (2, 101, *orders[101], "Books", 40, 25, 0),
        (3, 103, *orders[103], "Books", 60, 25, 1),
        (4, 105, *orders[105], "Audio", 50, 40, 1),
        (5, 105, *orders[105], "Audio", Decimal("50.01"), 10, 1),
        (6, 106, *orders[106], "Audio", Decimal("49.99"), 40, 0),
    ]


def test_every_cube_level_sums_to_total_revenue(spark, worked_dir):
    cube = JOBS["category_dashboard_cube"](spark, worked_dir)
    revenue_by_level = cube.groupBy("rolled_up").agg(F.sum("total_revenue"))
    assert_same_rows(
        collect_rows(revenue_by_level), [(level, 310.0) for level in range(32)]
    )
    totals = [row[6:] for row in collect_rows(cube.filter("rolled_up = 31"))]
    assert_same_rows(
        totals, [("Audio", 210.0, 32.5, 3, 33.33), ("Books", 100.0, 25.0, 2, 50.0)]
    )


@pytest.mark.parametrize("days, high", [(349, (0, 0.0, 0.0)), (350, (1, 100.0, 60.0))])
def test_loyalty_counts_repeat_purchase_on_last_day_of_window(
    spark, worked_dir, days, high
):
    result = collect_rows(JOBS["first_order_discount_loyalty"](spark, worked_dir, days))
    assert_same_rows(result, [(2022, HIGH, 1, *high), (2022, STANDARD, 1, 0, 0.0, 0.0)])


def test_spelling_variants_map_to_most_frequent_spelling(spark, tmp_path):
    customers = [*enumerate(["North", "North", "north", " North", "Norte", None])]
    result = JOBS["label_spelling_variants"](
        spark, write_shop(tmp_path, customers=customers)
    )
    expected = [
        ("shop_customers", "region", variant, 1, "North")
        for variant in ("north", " North")
    ]
    assert_same_rows(collect_rows(result), expected)


def test_reports_are_consistent_with_each_other(spark, sample_dir):
    def run_job(name):
        return collect_rows(JOBS[name](spark, sample_dir))

    assert run_job("customer_spend")[:10] == run_job("top_customers_by_spend")
    regional_revenue = {row[:2]: row[2] for row in run_job("revenue_by_region_year")}
    assert all(
        regional_revenue[row[:2]] == row[2] for row in run_job("regional_yoy_growth")
    )

    months, revenue, orders, _ = zip(*run_job("monthly_revenue"))
    non_null_months = sorted(filter(None, months))
    totals = (
        len(months),
        sum(revenue),
        sum(orders),
        non_null_months[0],
        non_null_months[-1],
    )
    assert_same_rows(run_job("monthly_revenue_control_totals"), [totals])
