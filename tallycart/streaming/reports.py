"""Streaming reports that handle late, out-of-order and duplicate rows.

Results are independent of arrival order and micro-batch boundaries.

The monthly and daily reports are streaming aggregations. The others need exact distinct counts,
unbounded joins or retractions. They maintain a pre-aggregated detail table, upsert the keys
affected by each batch, and adjust their totals by the delta between the old and new rows for
those keys.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from tallycart.functions.dates import month_start, to_utc_date, year_month
from tallycart.functions.money import as_double, sum_or_zero
from tallycart.functions.rules import (
    NEW_CUSTOMER_DAYS,
    AB_TEST_START,
    is_in_ab_test,
    is_returned,
)
from tallycart.incremental.keyed_table import KeyedTable
from tallycart.incremental.ledger import OrderLedger
from tallycart.incremental.totals import sum_measures_by_key
from tallycart.operators.joins import reduce_by_keys
from tallycart.operators.key_ranges import build_key_range_filter
from tallycart.operators.sizes import repartition_by_keys
from tallycart.plans.categories import CATEGORY_TOTALS, category_measures
from tallycart.plans.experiments import (
    get_test_orders_with_customer_type,
    variant_measures,
)
from tallycart.plans.frames import with_product
from tallycart.plans.revenue import revenue_measures
from tallycart.sources.shop import open_shop, stream_table
from tallycart.sources.store import Store, Transaction
from tallycart.streaming.runner import LiveReport, deduplicate_stream

LATE_AFTER_HOURS = 24


def _non_null_indicator(column: str) -> Column:
    return isnotnull(column).cast("long")


def _build_aggregate_report(aggregated_df: DataFrame, table: str) -> LiveReport:
    """Build a complete-mode report that rewrites a per-period aggregate table after each batch."""
    return LiveReport(
        aggregated_df,
        update=lambda txn, batch_df: txn.replace(table, batch_df),
        read=lambda store: store.read(table),
        output_mode="complete",
    )


def live_monthly_revenue(orders: DataFrame) -> LiveReport:
    """Build the monthly revenue report from an order stream, deduplicated by order ID."""
    orders_with_month = orders.select(
        "order_id", month_start("order_date").alias("month"), "net_amount"
    )
    monthly_revenue = (
        deduplicate_stream(orders_with_month, "order_id")
        .groupBy("month")
        .agg(F.sum("net_amount").alias("revenue"), count("*").alias("total_orders"))
        .select(year_month("month").alias("year_month"), *revenue_measures())
    )
    return _build_aggregate_report(monthly_revenue, "monthly_revenue")


def live_daily_order_activity(feed: DataFrame) -> LiveReport:
    """Build a report of order changes by UTC event date, including all late arrivals."""
    delay_micros = unix_micros("received_at") - unix_micros("changed_at")
    changes = feed.select(
        "change_id",
        "op",
        "net_amount",
        to_utc_date("changed_at").alias("change_day"),
        (delay_micros > LATE_AFTER_HOURS * 3_600_000_000).alias("late"),
    )
    op = col("op")
    inserted_revenue = sum_or_zero(when(op == "insert", col("net_amount")))
    daily_activity = (
        deduplicate_stream(changes, "change_id")
        .groupBy("change_day")
        .agg(
            count("*").alias("changes"),
            *(
                count_if(op == op_type).alias(f"{op_type}s")
                for op_type in ("insert", "update", "delete")
            ),
            as_double(inserted_revenue).alias("inserted_revenue"),
            count_if("late").alias("late_changes"),
        )
    )
    return _build_aggregate_report(daily_activity, "daily_order_activity")


def _merge_detail_batch(
    txn: Transaction,
    table_name: str,
    keys: Sequence[str],
    batch_df: DataFrame,
    increments: DataFrame,
    get_contribution: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame | None]:
    """Merge a batch's ``increments`` into a detail table, summing non-key columns by ``keys``.

    Returns the new and old contributions to the report totals of the rows that match an increment
    on the first key. The old contribution is ``None`` if the table did not exist yet.
    """
    detail_table = KeyedTable(txn.store, table_name, keys[0])
    measures = [name for name in increments.columns if name not in keys]
    deltas = reduce_by_keys(
        increments,
        keys,
        lambda df, by: sum_measures_by_key(by, measures, df),
        keys_from=batch_df,
    )
    if not detail_table.exists():
        detail_table.write(txn, deltas)
        return get_contribution(txn.read(table_name)), None
    deltas = txn.hold(deltas)
    before_df = txn.hold(detail_table.read(keys=deltas))
    after_df = txn.hold(
        sum_measures_by_key(
            keys, measures, repartition_by_keys(before_df.unionByName(deltas), *keys)
        )
    )
    detail_table.write(txn, after_df)
    return get_contribution(after_df), get_contribution(before_df)


def _read_if_exists(txn: Transaction, table: str) -> list[DataFrame]:
    return [txn.store.read(table)] if table in txn.store else []


def live_ab_test_by_customer_type(
    orders: DataFrame,
    customers: DataFrame,
    start_date: date = AB_TEST_START,
    new_customer_days: int = NEW_CUSTOMER_DAYS,
) -> LiveReport:
    """Build the checkout A/B test report by variant and customer type, deduplicating orders.

    The detail table has one row per customer, variant and type, for exact distinct customer counts.
    """
    table = "ab_test_by_customer_type"
    group_cols = ["ab_variant", "customer_type"]
    measures = ["total_orders", "total_customers", "revenue", "amounts"]

    def with_customer_count(df: DataFrame) -> DataFrame:
        return df.withColumn("total_customers", lit(1))

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = txn.hold(batch_df)
        pruned_customers = build_key_range_filter(batch_df, "customer_id")(customers)
        increments = get_test_orders_with_customer_type(
            batch_df, pruned_customers, start_date, new_customer_days
        ).select(
            "customer_id",
            *group_cols,
            lit(1).alias("total_orders"),
            col("net_amount").alias("revenue"),
            _non_null_indicator("net_amount").alias("amounts"),
        )
        keys = ["customer_id", *group_cols]
        after_df, before_df = _merge_detail_batch(
            txn, "test_customers", keys, batch_df, increments, with_customer_count
        )
        totals = sum_measures_by_key(
            group_cols,
            measures,
            after_df,
            *_read_if_exists(txn, table),
            minus=before_df,
        )
        txn.replace(
            table, totals.select(*group_cols, *variant_measures(), "revenue", "amounts")
        )

    ab_test_orders = orders.filter(is_in_ab_test(start_date)).select(
        "order_id", "customer_id", "order_date", "ab_variant", "net_amount"
    )
    return LiveReport(
        deduplicate_stream(ab_test_orders, "order_id"),
        apply_batch,
        read=lambda store: store.read(table).drop("revenue", "amounts"),
    )


def _get_matched_sales(detail: DataFrame) -> DataFrame:
    """Return the sales rows whose order has arrived, at most one per order and category."""
    order_window = Window.partitionBy("order_id")
    flags = {
        "total_orders": (F.sum("arrivals").over(order_window) > 0).cast("long"),
        "returned_orders": (F.sum("returns").over(order_window) > 0).cast("long"),
    }
    flagged_df = repartition_by_keys(detail, "order_id").withColumns(flags)
    return flagged_df.filter((col("total_orders") == 1) & (col("lines") > 0))


def live_category_performance(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> LiveReport:
    """Build the category performance report from line and order streams, ignoring duplicates.

    Lines match their order regardless of which arrives first. A stream-stream join would keep every
    line in state indefinitely and send all of an order's lines to one task, so lines are stored
    pre-aggregated by order and category instead.
    """
    table = "category_performance"

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_df = txn.hold(batch_df)
        is_line = isnotnull("item_id")
        pruned_products = build_key_range_filter(batch_df, "product_id")(products)
        sales = with_product(
            batch_df.filter(is_line), pruned_products, "category", "margin_pct"
        ).select(
            "order_id",
            "category",
            lit(1).alias("lines"),
            col("line_total").alias("revenue"),
            col("margin_pct").alias("margin_sum"),
            _non_null_indicator("margin_pct").alias("margins"),
        )
        order_arrivals = batch_df.filter(~is_line).select(
            "order_id", lit(1).alias("arrivals"), "returns"
        )
        increments = sales.unionByName(order_arrivals, allowMissingColumns=True)
        keys = ["order_id", "category"]
        after_df, before_df = _merge_detail_batch(
            txn, "order_categories", keys, batch_df, increments, _get_matched_sales
        )
        totals = sum_measures_by_key(
            ["category"],
            CATEGORY_TOTALS,
            after_df,
            *_read_if_exists(txn, table),
            minus=before_df,
        )
        txn.replace(table, totals.withColumns(category_measures()))

    lines = deduplicate_stream(
        order_items.dropna(subset=["order_id", "product_id"]), "item_id"
    )
    # Orders only set flags, so duplicates are harmless and no deduplication state is needed.
    order_flags = orders.select("order_id", is_returned().cast("long").alias("returns"))
    return LiveReport(
        lines.unionByName(order_flags, allowMissingColumns=True),
        apply_batch,
        read=lambda store: store.read(table).drop(*CATEGORY_TOTALS),
    )


def live_customer_spend(
    feed: DataFrame, orders: DataFrame, customers: DataFrame
) -> LiveReport:
    """Build a report of spend per known customer from an ``orders`` snapshot and its CDC feed.

    The order ledger serves as the detail table and also handles duplicate and stale changes.
    """
    measures = ["total_orders", "spend", "amounts"]

    def get_spend_table(store: Store) -> KeyedTable:
        return KeyedTable(store, "customer_spend", "customer_id")

    def select_measures(orders: DataFrame) -> DataFrame:
        return orders.select(
            "customer_id",
            lit(1).alias("total_orders"),
            col("net_amount").alias("spend"),
            _non_null_indicator("net_amount").alias("amounts"),
        )

    def build_report_rows(totals: DataFrame, customers_df: DataFrame) -> DataFrame:
        total_spend = when(col("amounts") > 0, as_double("spend")).alias("total_spend")
        return (
            totals.filter(col("total_orders") > 0)
            .join(customers_df, "customer_id")
            .select(
                "customer_id", "region", "acquisition_channel", total_spend, *measures
            )
        )

    def get_ledger(store: Store) -> OrderLedger:
        return OrderLedger(store, ["customer_id", "net_amount"])

    def initialize_tables(txn: Transaction) -> None:
        initial_df = select_measures(get_ledger(txn.store).start(txn, orders))
        totals = sum_measures_by_key(["customer_id"], measures, initial_df)
        get_spend_table(txn.store).write(txn, build_report_rows(totals, customers))

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if merge_result := get_ledger(txn.store).merge(txn, txn.hold(batch_df)):
            spend_table = get_spend_table(txn.store)
            deltas = txn.hold(
                sum_measures_by_key(
                    ["customer_id"],
                    measures,
                    select_measures(merge_result.after),
                    minus=select_measures(merge_result.before),
                )
            )
            totals = sum_measures_by_key(
                ["customer_id"], measures, spend_table.read(keys=deltas), deltas
            )
            updated_df = build_report_rows(
                totals, build_key_range_filter(deltas, "customer_id")(customers)
            )
            spend_table.write(
                txn, updated_df, cleared=deltas.dropna(subset="customer_id")
            )

    return LiveReport(
        feed.select(
            "change_id", "changed_at", "op", "order_id", "customer_id", "net_amount"
        ),
        apply_batch,
        read=lambda store: get_spend_table(store).read().drop("spend", "amounts"),
        prepare=initialize_tables,
    )


def run_stream_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored monthly revenue report from unprocessed order files."""
    report = live_monthly_revenue(stream_table(spark, data_dir, "orders"))
    return report.catch_up(Store(spark, output_dir))


def run_stream_daily_order_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored daily order activity report from unprocessed CDC events."""
    report = live_daily_order_activity(stream_table(spark, data_dir, "order_feed"))
    return report.catch_up(Store(spark, output_dir))


def run_stream_ab_test_by_customer_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored checkout A/B test report from unprocessed order files."""
    orders = stream_table(spark, data_dir, "orders")
    report = live_ab_test_by_customer_type(orders, open_shop(spark, data_dir).customers)
    return report.catch_up(Store(spark, output_dir))


def run_stream_category_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored category performance report from unprocessed orders and order lines."""
    lines, orders = (
        stream_table(spark, data_dir, table) for table in ("order_items", "orders")
    )
    report = live_category_performance(
        lines, orders, open_shop(spark, data_dir).products
    )
    return report.catch_up(Store(spark, output_dir))


def run_stream_customer_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored customer spend report from unprocessed CDC events."""
    shop = open_shop(spark, data_dir)
    feed = stream_table(spark, data_dir, "order_feed")
    return live_customer_spend(feed, shop.orders, shop.customers).catch_up(
        Store(spark, output_dir)
    )
