"""Test the core reports and their options against hand-calculated results for a small dataset."""

from datetime import date
from decimal import Decimal

import pytest

from tallycart.catalog import discover_jobs
from tallycart.errors import TotalsMismatchError
from tests.shops import order
from tests.support import assert_same_rows, collect_rows, write_shop

JOBS = discover_jobs()

CUSTOMER_SPEND_ROWS = [
    (1, "North", "Search", 150.00, 2),
    (2, "North", "Social", 150.00, 2),
    (3, "South", "Search", 80.00, 3),
    (5, "South", "Social", 40.00, 2),
    (4, "South", "Email", 20.01, 2),
]

EXPECTED = {
    "revenue_by_region_year": [
        ("North", 2022, 100.00, 1, 100.00),
        ("North", 2024, 200.00, 3, 66.67),
        ("South", 2022, 0.00, 1, 0.00),
        ("South", 2023, 60.00, 1, 60.00),
        ("South", 2024, 80.01, 5, 16.00),
    ],
    "top_customers_by_spend": CUSTOMER_SPEND_ROWS,
    "customer_spend": CUSTOMER_SPEND_ROWS,
    "category_performance": [
        ("Audio", 210.00, 32.50, 33.33),
        ("Books", 139.99, 25.00, 33.33),
    ],
    "above_average_customers": [(2, 80.00, 300.00, 62.50)],
    "marketing_roi_by_channel": [
        ("Search", 400.00, 1000.00, 2.50),
        ("Social", 200.00, 100.00, 0.50),
        ("Email", 0.00, 75.00, None),
    ],
    "monthly_revenue": [
        ("2022-03", 100.00, 2, 50.00),
        ("2023-03", 60.00, 1, 60.00),
        ("2024-05", 50.00, 1, 50.00),
        ("2024-06", 150.00, 2, 75.00),
        ("2024-07", 20.01, 2, 10.01),
        ("2024-08", 79.99, 3, 26.66),
        ("2024-09", 20.00, 1, 20.00),
    ],
    "monthly_revenue_control_totals": [(7, 480.00, 12, "2022-03", "2024-09")],
    "regional_yoy_growth": [
        ("North", 2022, 100.00, None, None),
        ("North", 2024, 200.00, 100.00, 100.00),
        ("South", 2022, 0.00, None, None),
        ("South", 2023, 60.00, 0.00, None),
        ("South", 2024, 80.01, 60.00, 33.35),
    ],
    "discount_segments": [
        ("Standard Discount (<=20%)", 4, 8.33, 1.75, 62.50, 250.00, 35.71),
        ("High Discount (>20%)", 2, 27.51, 2.50, 115.00, 230.00, 46.00),
    ],
    "ab_test_overall": [("A", 4, 3, 180.00, 60.00), ("B", 3, 2, 70.00, 23.33)],
    "ab_test_by_customer_type": [
        ("A", "New", 1, 1, 100.01, 100.01),
        ("B", "New", 1, 1, 10.01, 10.01),
        ("A", "Repeat", 2, 1, 40.00, 40.00),
        ("B", "Repeat", 2, 2, 59.99, 30.00),
    ],
    "customer_value_by_channel": [
        ("Search", 2, 115.00, 230.00, 2.50),
        ("Social", 2, 95.00, 190.00, 2.00),
        ("Email", 1, 20.01, 20.01, 2.00),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, worked_dir, name):
    assert collect_rows(JOBS[name](spark, worked_dir)) == EXPECTED[name]


def test_top_customers_respects_limit_on_ties(spark, worked_dir):
    assert (
        collect_rows(JOBS["top_customers_by_spend"](spark, worked_dir, top=1))
        == CUSTOMER_SPEND_ROWS[:1]
    )


def test_discount_threshold_changes_segments_and_labels(spark, worked_dir):
    segments = JOBS["discount_segments"](spark, worked_dir, threshold=20.01)
    assert [row[:2] for row in collect_rows(segments)] == [
        ("Standard Discount (<=20.01%)", 5),
        ("High Discount (>20.01%)", 1),
    ]


def test_start_date_and_new_customer_window_are_configurable(spark, worked_dir):
    result = JOBS["ab_test_by_customer_type"](
        spark, worked_dir, start=date(2024, 6, 2), new_days=61
    )
    assert [row[:3] for row in collect_rows(result)] == [
        ("B", "New", 2),
        ("A", "Repeat", 2),
        ("B", "Repeat", 1),
    ]


def test_top_percent_rounds_customer_count_up(spark, worked_dir):
    job = JOBS["top_percent_customer_profile"]
    assert sum(row.total_customers for row in job(spark, worked_dir, 40).collect()) == 2
    assert (
        sum(row.total_customers for row in job(spark, worked_dir, 40.5).collect()) == 3
    )


@pytest.mark.parametrize(
    "by, filters, expected",
    [
        ([], {}, [("Audio", 210.0, 32.5, 33.33), ("Books", 100.0, 25.0, 50.0)]),
        ([], {"region": "South"}, [("Books", 60.0, 25.0, 100.0)]),
        ([], {"device": []}, []),
        (
            ["order_year", "sales_channel"],
            {"order_month": [6, None], "device": ["mobile"]},
            [
                (2024, "app", "Audio", 100.01, 25.0, 100.0),
                (2024, "web", "Audio", 49.99, 40.0, 0.0),
            ],
        ),
    ],
)
def test_category_slice_applies_filters_and_grouping(
    spark, worked_dir, by, filters, expected
):
    result = JOBS["category_performance_slice"](spark, worked_dir, by, filters)
    assert_same_rows(collect_rows(result), expected)


def test_category_slice_filter_matches_nulls(spark, blank_dir):
    result = JOBS["category_performance_slice"](
        spark, blank_dir, ["region"], {"region": [None]}
    )
    assert collect_rows(result) == [(None, None, None, None, 0.0)]


def test_category_slice_rejects_unknown_dimensions(spark, worked_dir):
    with pytest.raises(ValueError, match="colour"):
        JOBS["category_performance_slice"](spark, worked_dir, ["colour"], {})


def test_each_control_total_mismatch_is_reported(spark, worked_dir):
    job = JOBS["monthly_revenue_control_totals"]
    totals = {
        "total_net_revenue": Decimal("480.00"),
        "total_orders": 12,
        "last_month": "2024-09",
    }
    assert (
        collect_rows(job(spark, worked_dir, totals))
        == EXPECTED["monthly_revenue_control_totals"]
    )
    with pytest.raises(TotalsMismatchError) as exc_info:
        job(
            spark,
            worked_dir,
            {**totals, "total_net_revenue": 480.01, "total_months": 8},
        )
    assert exc_info.value.problems == [
        "total_net_revenue is 480.0, expected 480.01",
        "total_months is 7, expected 8",
    ]


def test_mean_of_repeating_decimals_rounds_half_up(spark, tmp_path):
    # Three customers average 0.01 / 3 each and one averages 0.01, so the overall mean is 0.005.
    discounts = [(c, d) for c in (1, 2, 3) for d in ("0.01", 0, 0)] + [(4, "0.01")]
    orders = [
        order(n, c, None, 1, discount_pct=d) for n, (c, d) in enumerate(discounts)
    ]
    segments = JOBS["discount_segments"](spark, write_shop(tmp_path, orders=orders))
    assert segments.first().average_discount_pct == 0.01


def test_uplift_between_repeating_decimals_rounds_half_up(spark, tmp_path):
    # The means are 800 / 3 and 803 / 3, an uplift of exactly 0.375%.
    amounts = zip("AAABBB", (800, 0, 0, 803, 0, 0))
    orders = [
        order(n, n, "2024-07-01", amount, ab_variant=v)
        for n, (v, amount) in enumerate(amounts)
    ]
    result = JOBS["ab_test_uplift"](spark, write_shop(tmp_path, orders=orders))
    assert collect_rows(result) == [("Overall", 3, 3, 266.67, 267.67, 1.0, 0.38)]
