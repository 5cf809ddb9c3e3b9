"""Publish the five core reports and the validated orders table for downstream reporting."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from tallycart.plans.quality import validate_orders
from tallycart.session import run_concurrently
from tallycart.sources.shop import Shop, validate_table_schemas, open_shop
from tallycart.sources.store import Store
from tallycart.workflows.reports import CORE_REPORTS, Report, describe_stored

PUBLISHED_ORDERS = "published_orders"
QUARANTINED_ORDERS = "quarantined_orders"


def store_core_reports(shop: Shop, store: Store, **notes) -> None:
    """Replace the five core report tables in a single commit."""
    with store.transaction(**notes) as txn:

        def write_report(report: Report) -> None:
            txn.replace(report.stored_as, report.build(shop))

        run_concurrently(
            store.spark, (partial(write_report, report) for report in CORE_REPORTS)
        )


def publish_validated_orders(
    orders: DataFrame, customers: DataFrame, store: Store
) -> None:
    """Split orders into published and quarantined tables, replacing both in a single commit."""
    with store.transaction() as txn:
        validated_df = txn.hold(validate_orders(orders, customers))
        outputs = {
            PUBLISHED_ORDERS: validated_df.filter(isnull("reason")).drop("reason"),
            QUARANTINED_ORDERS: validated_df.filter(isnotnull("reason")),
        }
        run_concurrently(
            store.spark, (partial(txn.replace, *output) for output in outputs.items())
        )


def run_core_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the source schemas, write the five core reports and return an output summary."""
    validate_table_schemas(spark, data_dir)
    store = Store(spark, output_dir)
    store_core_reports(open_shop(spark, data_dir), store)
    return describe_stored(store, CORE_REPORTS, "report")


def run_validated_orders_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid orders, quarantine invalid ones, and return each order's status and reason."""
    shop = open_shop(spark, data_dir)
    store = Store(spark, output_dir)
    publish_validated_orders(shop.orders, shop.customers, store)
    published_df = store.read(PUBLISHED_ORDERS).withColumn("status", lit("published"))
    quarantined_df = store.read(QUARANTINED_ORDERS).withColumn(
        "status", lit("quarantined")
    )
    return published_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "order_id", "copies", "status", "reason"
    )
