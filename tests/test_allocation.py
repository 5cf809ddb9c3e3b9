"""Test that revenue allocation is exact to the cent, regardless of order size or amount."""

from decimal import Decimal

import pytest

from tallycart import Store
from tallycart.errors import TotalsMismatchError
from tallycart.workflows import allocation
from tests.shops import order
from tests.support import assert_same_rows, collect_rows, write_shop

MAX_AMOUNT = "9999999999999999.99"
# (order amount, line totals, expected allocation per line)
CASES = [
    ("1.00", [5, 5, 5], ["0.34", "0.33", "0.33"]),
    ("-0.10", [1, -2, None], ["-0.03", "-0.07", "0.00"]),
    ("0.03", [0, None], ["0.02", "0.01"]),
    (
        MAX_AMOUNT,
        [MAX_AMOUNT, MAX_AMOUNT],
        ["5000000000000000.00", "4999999999999999.99"],
    ),
]


@pytest.mark.parametrize("lines_per_task", [2, allocation.LINES_PER_TASK])
def test_allocates_leftover_cents_by_largest_remainder(
    spark, tmp_path, monkeypatch, lines_per_task
):
    monkeypatch.setattr(allocation, "LINES_PER_TASK", lines_per_task)
    orders = [order(n, 1, None, case[0]) for n, case in enumerate(CASES)]
    orders += [order(8, 1, None, 7), order(9, 1, None, None)]
    lines = [
        (10 * n + k, n, 1, x)
        for n, case in enumerate(CASES)
        for k, x in enumerate(case[1])
    ]
    data_dir = write_shop(
        tmp_path, orders=orders * 2, order_items=[*lines, lines[0], (90, 9)]
    )
    result_df = allocation.run_net_revenue_allocation(spark, data_dir)
    amounts = [Decimal(amount) for case in CASES for amount in case[2]]
    expected = [
        (None, 8, Decimal("7.00")),
        *((*line[:2], a) for line, a in zip(lines, amounts)),
    ]
    assert_same_rows(
        collect_rows(result_df.select("item_id", "order_id", "allocated_amount")),
        expected,
    )


def test_allocation_is_not_written_on_totals_mismatch(
    spark, worked_dir, tmp_path, monkeypatch
):
    original_fn = allocation.net_revenue_allocation
    monkeypatch.setattr(
        allocation,
        "net_revenue_allocation",
        lambda *tables: original_fn(*tables).filter("order_id > 101"),
    )
    with pytest.raises(TotalsMismatchError, match="380.00, expected 480.00"):
        allocation.run_net_revenue_allocation(spark, worked_dir, tmp_path)
    assert Store(spark, tmp_path).tables == []
