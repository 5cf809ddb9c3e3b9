"""Streaming reports are correct after every batch, regardless of arrival order or restarts."""

import os

import pytest

from tallycart import Store, open_shop
from tallycart.sources.shop import stream_table
from tallycart.streaming import reports
from tests.shops import WORKED_EXAMPLE, make_change, generate_messy_shop, order
from tests.support import add_file, assert_matches_sql, collect_rows, write_shop

STREAMED_TABLES = {
    "stream_monthly_revenue": ["orders"],
    "stream_ab_test_by_customer_type": ["orders"],
    "stream_category_performance": ["orders", "order_items"],
    "stream_daily_order_activity": ["order_feed"],
    "stream_customer_spend": ["order_feed"],
}


def test_running_stream_joins_items_to_late_arriving_orders(spark, tmp_path):
    data_dir = write_shop(tmp_path / "in", **{**WORKED_EXAMPLE, "orders": []})
    order_items, orders = (
        stream_table(spark, data_dir, t, files_per_batch=1)
        for t in ("order_items", "orders")
    )
    report = reports.live_category_performance(
        order_items, orders, open_shop(spark, data_dir).products
    )
    query = report.start(Store(spark, tmp_path / "out"), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_rows(report.read(Store(spark, tmp_path / "out"))) == []
        add_file(data_dir, "orders", WORKED_EXAMPLE["orders"])
        query.processAllAvailable()
    finally:
        query.stop()
    result = report.read(Store(spark, tmp_path / "out"))
    assert_matches_sql(result, "stream_category_performance", data_dir)


def test_customer_spend_updates_when_order_is_reassigned(spark, tmp_path):
    customers = [(1, "North", "Search"), (2, "South", "Email")]
    orders = [order(10, 1, None, 30), order(11, 2, None, None)]
    data_dir = write_shop(tmp_path / "in", customers=customers, orders=orders)

    def apply_changes(*changes):
        add_file(data_dir, "order_feed", changes)
        spend_df = reports.run_stream_customer_spend(spark, data_dir, tmp_path / "out")
        return sorted(
            collect_rows(spend_df.select("customer_id", "total_spend", "total_orders"))
        )

    assert apply_changes(make_change(1, "update", 1, order(10, 2, None, 35))) == [
        (2, 35.0, 2)
    ]
    assert apply_changes(make_change(2, "delete", 3, {"order_id": 10})) == [
        (2, None, 1)
    ]
    assert apply_changes(make_change(3, "update", 2, order(10, 1, None, 99))) == [
        (2, None, 1)
    ]
    assert apply_changes(make_change(4, "update", 4, order(10, 1, None, 5))) == [
        (1, 5.0, 1),
        (2, None, 1),
    ]


def test_stream_reads_file_with_old_modification_time(spark, tmp_path):
    data_dir = write_shop(tmp_path / "in", orders=[order(1, 1, "2024-01-01", 10)])
    reports.run_stream_monthly_revenue(spark, data_dir, tmp_path / "out")
    add_file(data_dir, "orders", [order(2, 1, "2024-01-02", 5)])
    os.utime(max((tmp_path / "in/shop_orders.parquet").iterdir()), (10**9, 10**9))
    result = reports.run_stream_monthly_revenue(spark, data_dir, tmp_path / "out")
    assert collect_rows(result) == [("2024-01", 15.0, 2, 7.5)]


def test_empty_source_returns_empty_report_and_preserves_session_config(
    spark, tmp_path
):
    (tmp_path / "shop_orders.parquet").mkdir()
    original_conf = spark.conf.getAll
    assert collect_rows(reports.run_stream_monthly_revenue(spark, str(tmp_path))) == []
    assert spark.conf.getAll == original_conf
