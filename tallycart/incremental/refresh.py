"""Incrementally refresh stored orders, monthly totals and order lines from the change feed.

Each job performs an initial load on its first run, then merges the feed one batch per commit. An
interrupted run leaves the last committed state readable, and reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallycart.functions.dates import month_start, year_month
from tallycart.functions.money import as_double, zero_if_null
from tallycart.incremental.keyed_table import KeyedTable
from tallycart.incremental.ledger import OrderLedger, split_into_arrival_batches
from tallycart.incremental.totals import sum_measures_by_key
from tallycart.operators.key_ranges import build_key_range_filter
from tallycart.plans.categories import enrich_unique_order_lines
from tallycart.sources.shop import Shop, open_shop
from tallycart.sources.store import Store

MONTHLY_TOTALS_TABLE = "monthly_totals"
ORDER_LINES_TABLE = "order_lines"
SOURCE_LINES_TABLE = "source_lines"


def upsert_orders(
    orders: DataFrame, feed: DataFrame, store: Store, batches: int = 1
) -> DataFrame:
    """Merge the change feed into the stored order table and return the table."""
    ledger = OrderLedger(store)
    if not ledger.exists():
        with store.transaction() as txn:
            ledger.start(txn, orders)
    for batch in split_into_arrival_batches(feed, batches):
        with store.transaction() as txn:
            ledger.merge(txn, batch)
    return ledger.orders()


def _to_monthly_contributions(
    orders: DataFrame, in_starting_state: bool = False
) -> DataFrame:
    """Return each order's contribution to its month's current and, optionally, baseline totals."""
    amount = zero_if_null("net_amount")
    baseline_flag = int(in_starting_state)
    return orders.select(
        month_start("order_date").alias("month"),
        lit(baseline_flag).alias("orders_before"),
        lit(1).alias("orders_after"),
        (amount * baseline_flag).alias("revenue_before"),
        amount.alias("revenue_after"),
    )


def restate_monthly_totals(
    orders: DataFrame, feed: DataFrame, store: Store, batches: int = 1
) -> DataFrame:
    """Update the stored monthly totals and return each month's baseline and current values.

    Changed orders are subtracted from their old month and added to their new one. Unchanged orders
    are not re-aggregated.
    """
    ledger = OrderLedger(store, ["order_date", "net_amount"])
    measures = ["orders_before", "orders_after", "revenue_before", "revenue_after"]
    if not ledger.exists():
        with store.transaction() as txn:
            baseline = _to_monthly_contributions(
                ledger.start(txn, orders), in_starting_state=True
            )
            txn.replace(
                MONTHLY_TOTALS_TABLE, sum_measures_by_key(["month"], measures, baseline)
            )
    for batch in split_into_arrival_batches(feed, batches):
        with store.transaction() as txn:
            if merged := ledger.merge(txn, batch):
                added, retracted = map(
                    _to_monthly_contributions, (merged.after, merged.before)
                )
                totals = sum_measures_by_key(
                    ["month"],
                    measures,
                    store.read(MONTHLY_TOTALS_TABLE),
                    added,
                    minus=retracted,
                )
                txn.replace(
                    MONTHLY_TOTALS_TABLE,
                    totals.filter("orders_before + orders_after > 0"),
                )
    return store.read(MONTHLY_TOTALS_TABLE).select(
        year_month("month").alias("year_month"),
        "orders_before",
        "orders_after",
        as_double("revenue_before").alias("revenue_before"),
        as_double("revenue_after").alias("revenue_after"),
        as_double(col("revenue_after") - col("revenue_before")).alias("revenue_change"),
    )


def refresh_order_lines(shop: Shop, store: Store, batches: int = 1) -> DataFrame:
    """Rebuild the stored lines of changed orders and return the full dataset.

    The dataset is deduplicated to one row per order line. The ledger here tracks only changed
    orders. Source lines are clustered by order during the initial load, so each batch can look up
    its lines without a full scan.
    """
    dataset = KeyedTable(store, ORDER_LINES_TABLE, "order_id", row_id="item_id")
    source = KeyedTable(store, SOURCE_LINES_TABLE, "order_id", row_id="item_id")
    ledger = OrderLedger(store)
    if not dataset.exists():
        with store.transaction() as txn:
            source.write(txn, shop.order_items.distinct())
            tables = (
                txn.read(SOURCE_LINES_TABLE),
                shop.products,
                shop.orders,
                shop.customers,
            )
            dataset.write(txn, enrich_unique_order_lines(*tables))
    for batch in split_into_arrival_batches(shop.order_feed, batches):
        with store.transaction() as txn:
            if merged := ledger.merge(txn, batch):
                lines = txn.hold(source.read(merged.touched))
                products = build_key_range_filter(lines, "product_id")(shop.products)
                customers = build_key_range_filter(merged.after, "customer_id")(
                    shop.customers
                )
                rebuilt = enrich_unique_order_lines(
                    lines, products, merged.after, customers
                )
                dataset.write(txn, rebuilt, cleared=merged.touched)
    return dataset.read()


def run_orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge new orders, returns, corrections and deletions into the stored order table."""
    shop = open_shop(spark, data_dir)
    return upsert_orders(
        shop.orders, shop.order_feed, Store(spark, output_dir), batches
    )


def run_monthly_revenue_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Update the stored monthly totals from the change feed and report each month's restatement."""
    shop = open_shop(spark, data_dir)
    return restate_monthly_totals(
        shop.orders, shop.order_feed, Store(spark, output_dir), batches
    )


def run_order_line_dataset_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Incrementally refresh the order line dashboard dataset."""
    return refresh_order_lines(
        open_shop(spark, data_dir), Store(spark, output_dir), batches
    )
