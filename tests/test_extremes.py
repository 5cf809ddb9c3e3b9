"""Test values at their data type limits, which also simulate the totals of a very large dataset."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from tallycart.catalog import discover_jobs
from tests.shops import make_change, order
from tests.support import collect_rows, write_shop

MAX_AMOUNT = Decimal("9999999999999999.99")
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    ids = (LOWEST_ID, HIGHEST_ID)
    dates = ("2022-06-15", "2023-06-15", "2024-06-15", "2024-06-16", "2024-11-15")
    extra_fields = {
        "discount_pct": "999.99",
        "is_returned": 2**31 - 1,
        "channel": "web",
    }
    orders = [
        order(
            HIGHEST_ID - n,
            ids[n % 2],
            dates[n % 5],
            MAX_AMOUNT / (3, 1)[n % 2],
            ab_variant="AB"[n % 2],
            **extra_fields,
        )
        for n in range(1000)
    ]
    return write_shop(
        tmp_path_factory.mktemp("extreme"),
        customers=[(id_, "North", "Search", "2022-06-15") for id_ in ids],
        orders=[
            *orders,
            order(LOWEST_ID, 0, "2024-07-01", "0.01", order_year=2**31 - 1),
        ],
        order_items=[
            (LOWEST_ID + n, HIGHEST_ID - n // 2, ids[n % 2], MAX_AMOUNT)
            for n in range(40)
        ],
        products=[(id_, str(id_), "-999.99") for id_ in ids],
        marketing=[
            (LOWEST_ID, "Search", "0.01", MAX_AMOUNT),
            (HIGHEST_ID, "Search", MAX_AMOUNT, "0.01"),
        ],
        order_feed=[
            make_change(
                HIGHEST_ID,
                "update",
                0,
                order(HIGHEST_ID, LOWEST_ID, dates[0], -MAX_AMOUNT),
            )
        ],
    )


def test_all_jobs_run_without_overflow_or_validation_errors(spark, extreme_dir):
    def run_job(job):
        return job(spark, extreme_dir).collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_job, job) for name, job in discover_jobs().items()
        }
    failures = {
        name: str(future.exception())[:200]
        for name, future in futures.items()
        if future.exception()
    }
    assert not failures, "\n".join(map(str, failures.items()))


def test_uplift_handles_very_large_totals(spark, extreme_dir):
    overall_df = discover_jobs()["ab_test_uplift"](spark, extreme_dir).filter(
        "segment = 'Overall'"
    )
    assert collect_rows(overall_df.select("aov_difference", "aov_uplift_pct")) == [
        (float(MAX_AMOUNT * 2 / 3), 200.0)
    ]


def test_quantiles_are_exact_input_values(spark, extreme_dir):
    actual = collect_rows(
        discover_jobs()["approx_order_value_quantiles"](spark, extreme_dir)
    )
    assert {amount for row in actual for amount in row[3:]} <= {
        Decimal("0.01"),
        MAX_AMOUNT / 3,
        MAX_AMOUNT,
    }
