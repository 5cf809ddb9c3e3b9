"""Test that applying the change feed incrementally matches a full recompute."""

import random
from datetime import datetime

import pytest

from tallycart import Store
from tallycart.catalog import discover_jobs
from tallycart.incremental import keyed_table
from tallycart.incremental.history import run_order_version_history
from tallycart.incremental.refresh import (
    ORDER_LINES_TABLE,
    run_order_line_dataset_refresh,
    run_orders_upsert,
)
from tallycart.operators import key_ranges
from tests.shops import WORKED_EXAMPLE, make_change, generate_messy_shop, order
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    write_shop,
)

CHANGE_FEED_JOBS = [
    "orders_upsert",
    "monthly_revenue_restatement",
    "order_line_dataset_refresh",
    "order_version_history",
]


@pytest.mark.parametrize("name", CHANGE_FEED_JOBS)
def test_matches_full_recompute_after_out_of_order_changes_failures_and_reruns(
    spark, tmp_path, stop_at_commit, name
):
    tables = generate_messy_shop(seed=2, orders=120)
    feed = tables.pop("order_feed")
    data_dir = write_shop(tmp_path / "in", **tables)
    output_dir = tmp_path / "out"

    def run_job():
        return discover_jobs()[name](spark, data_dir, output_dir, batches=1)

    add_file(data_dir, "order_feed", feed[0::3])
    assert_matches_sql(run_job(), name, data_dir)

    add_file(data_dir, "order_feed", feed[1::3])
    version = Store(spark, output_dir).version
    with stop_at_commit(1):
        run_job()
    assert Store(spark, output_dir).version == version
    assert_matches_sql(run_job(), name, data_dir)

    add_file(data_dir, "order_feed", feed[2::3])
    run_job()
    assert_matches_sql(run_job(), name, data_dir)
    assert Store(spark, output_dir).version == version + 2


def test_late_arriving_change_does_not_overwrite_newer_state(spark, tmp_path):
    orders = [order(n, 1, "2024-01-01", 10) for n in (1, 2, 3, 4)]
    feed = [
        make_change(1, "delete", 5, {"order_id": 1}),
        make_change(2, "update", 4, order(1, 1, "2024-01-01", 11), delay_hours=200),
        make_change(3, "delete", 5, {"order_id": 2}),
        make_change(4, "update", 100, order(2, 1, "2024-01-01", 22)),
        make_change(6, "update", 5, order(3, 1, "2024-01-01", None)),
        make_change(5, "update", 5, order(3, 1, "2024-01-01", 33), delay_hours=200),
    ]
    merged_df = run_orders_upsert(
        spark, write_shop(tmp_path, orders=orders, order_feed=feed)
    )
    assert_same_rows(
        collect_rows(merged_df.select("order_id", "net_amount")),
        [(2, 22), (3, None), (4, 10)],
    )


def test_refresh_writes_only_lines_of_changed_orders(spark, tmp_path):
    data_dir = write_shop(tmp_path / "in", **WORKED_EXAMPLE)
    output_dir = tmp_path / "out"
    run_order_line_dataset_refresh(spark, data_dir, output_dir)
    base_paths = Store(spark, output_dir).paths(ORDER_LINES_TABLE)
    add_file(
        data_dir,
        "order_feed",
        [make_change(1, "update", 0, order(105, 3, "2024-06-01", 1))],
    )
    run_order_line_dataset_refresh(spark, data_dir, output_dir)
    store = Store(spark, output_dir)
    assert store.paths(ORDER_LINES_TABLE) == base_paths
    assert {
        row.order_id for row in store.read(f"{ORDER_LINES_TABLE}_patches").collect()
    } == {105}


@pytest.mark.parametrize("fold_at_share", [0, 1000])
def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch, fold_at_share
):
    monkeypatch.setattr(keyed_table, "MAX_PATCH_FOLDERS", 2)
    monkeypatch.setattr(keyed_table, "FOLD_AT_SHARE", fold_at_share)
    rng, store, expected = random.Random(4), Store(spark, tmp_path), {}
    table = keyed_table.KeyedTable(store, "rows", "key")
    for step in range(7):
        updates = {
            key: [(step, key)] * rng.randrange(3) for key in rng.sample(range(8), 4)
        }
        expected |= updates
        updates_df = spark.createDataFrame(
            sum(updates.values(), []), "step int, key long"
        )
        with store.transaction() as transaction:
            table.write(
                transaction, updates_df, spark.createDataFrame(zip(updates), "key long")
            )
        assert_same_rows(collect_rows(table.read()), sum(expected.values(), []))
        assert all(len(store.paths(name)) <= 2 for name in store.tables)
    expected_subset = [row for key in range(4) for row in expected.get(key, [])]
    assert_same_rows(
        collect_rows(table.read(spark.range(4).toDF("key"))), expected_subset
    )


@pytest.mark.usefixtures("as_if_large")
def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = keyed_table.KeyedTable(store, "rows", "id")
    with store.transaction() as transaction:
        table.write(
            transaction, spark.range(1_000_000).selectExpr("id * 7 % 1000000 AS id")
        )

    expected = [(5,), (7,), (999_990,)]
    keys_df = spark.createDataFrame([*expected, (None,), (-1,)], "id long")
    assert_same_rows(collect_rows(table.read(keys_df)), expected)
    scan_df = key_ranges.build_key_range_filter(keys_df, "id")(store.read("rows"))
    scan_df.collect()
    metrics = (
        scan_df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    )
    assert 0 < metrics.apply("numOutputRows").value() <= 50_000


def test_late_arriving_change_corrects_version_history(spark, tmp_path):
    def make_timestamp(hour):
        return datetime(2025, 1, 1, hour)

    feed = [
        make_change(1, "update", 1, order(1, 1, None, 10)),
        make_change(2, "delete", 4, {"order_id": 1}),
        make_change(4, "insert", 6, order(1, 1, None, 30)),
        make_change(3, "update", 6, order(1, 1, None, 99), delay_hours=50),
        make_change(5, "update", 2, order(1, 1, None, None), delay_hours=50),
        make_change(6, "delete", 3, {"order_id": 2}),
    ]
    data_dir = write_shop(
        tmp_path / "in", orders=[order(1, 1, None, 10)], order_feed=feed
    )

    def collect_history(*columns, **options):
        history_df = run_order_version_history(
            spark, data_dir, tmp_path / "out", **options
        )
        return sorted(collect_rows(history_df.select(*columns)))

    assert collect_history("version", "valid_from", "valid_to", "net_amount") == [
        (1, None, make_timestamp(2), 10),
        (2, make_timestamp(2), make_timestamp(4), None),
        (3, make_timestamp(6), None, 30),
    ]
    assert collect_history("net_amount", batches=1, as_of="2025-01-01 02:00") == [
        (None,)
    ]
    assert (
        collect_history("net_amount", batches=1, as_of="2025-01-01T06:00+01:00") == []
    )
