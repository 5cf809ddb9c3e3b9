"""Unrounded, unsorted intermediate DataFrames shared by several reports.

A reloaded order, line or campaign appears as an exact duplicate row. The core reports use the
tables as loaded, so duplicates inflate sums but not distinct counts. The advanced analyses
deduplicate first. Each report documents which approach it uses.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnotnull

from tallycart.functions.dates import month_start
from tallycart.operators.joins import join_copartitioned, lookup, summarise_by_key


def deduplicate_orders(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct ``order_id`` and ``columns``. Duplicates are dropped before the shuffle."""
    return orders.select("order_id", *columns).distinct()


def deduplicate_lines(order_items: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct ``item_id`` and ``columns``, giving one row per order line."""
    return order_items.select("item_id", *columns).distinct()


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the order rows with a non-null ``order_date``."""
    return orders.filter(isnotnull("order_date"))


def get_customer_orders(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated orders with a date and a customer ID, including unknown customers."""
    customer_orders = filter_dated_orders(orders).filter(isnotnull("customer_id"))
    return deduplicate_orders(customer_orders, "customer_id", "order_date", *columns)


def with_customer(
    orders: DataFrame, customers: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Join customer ``columns`` to the order rows, dropping unmatched orders by default."""
    return lookup(orders, customers.select("customer_id", *columns), "customer_id", how)


def with_product(
    order_items: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Join product ``columns`` to the order lines, dropping unmatched lines."""
    return lookup(order_items, products.select("product_id", *columns), "product_id")


def sold_lines(
    order_items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    *product_columns: str,
    copies_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``product_columns`` and the columns of ``orders`` to the lines of known products.

    If ``orders`` still contains duplicates, pass its source table as ``copies_from``.
    """
    lines = with_product(order_items, products, *product_columns)
    return lookup(
        lines, orders, "order_id", keys_from=order_items, copies_from=copies_from
    )


def summarise_per_order(
    lines: DataFrame,
    order_items: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``summarise`` per order to ``lines``, the ``order_items`` rows matched to an order."""
    return summarise_by_key(
        lines, "order_id", summarise, keys_from=order_items, has_nulls=False
    )


def deduplicate_sold_lines(
    lines: DataFrame, order_items: DataFrame, *columns: str
) -> DataFrame:
    """Deduplicate the ``order_items`` rows matched to an order, keeping ``order_id``."""
    return summarise_per_order(
        lines, order_items, lambda df: deduplicate_lines(df, "order_id", *columns)
    )


def deduplicate_by_order_id(order_details: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep one row per ``order_id`` in ``order_details``, which is derived from ``orders``."""
    return summarise_by_key(
        order_details,
        "order_id",
        lambda df: df.dropDuplicates(["order_id"]),
        keys_from=orders,
    )


def get_order_customer_ids(orders: DataFrame) -> DataFrame:
    """Return one ``order_id`` and ``customer_id`` pair per order with a non-null customer ID."""
    id_pairs = orders.filter(isnotnull("customer_id")).select("order_id", "customer_id")
    return deduplicate_by_order_id(id_pairs, orders)


def deduplicated_spend_by_customer(orders: DataFrame) -> DataFrame:
    """Return ``spend`` per ``customer_id`` from deduplicated orders."""
    deduplicated = deduplicate_orders(orders, "customer_id", "net_amount")
    return deduplicated.groupBy("customer_id").agg(F.sum("net_amount").alias("spend"))


def spend_by_customer(orders: DataFrame) -> DataFrame:
    """Return ``spend`` (with duplicates) and ``total_orders`` per customer; nulls are one group."""

    def aggregate_spend(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(
            F.sum("net_amount").alias("spend"),
            count_distinct("order_id").alias("total_orders"),
        )

    return summarise_by_key(orders, "customer_id", aggregate_spend)


def buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return region, acquisition channel, ``spend`` and ``total_orders`` for each known buyer.

    Orders are aggregated before the join, so a hot key is reduced to one row. An import can load
    an account twice, which doubles its spend just as a duplicate order does. The final aggregation
    merges those rows, reusing the join's partitioning.
    """
    join_inputs = [spend_by_customer(orders), customers]
    return (
        join_copartitioned(join_inputs, "customer_id", size_from=[orders, customers])
        .groupBy("customer_id", "region", "acquisition_channel")
        .agg(F.sum("spend").alias("spend"), F.max("total_orders").alias("total_orders"))
    )


def revenue_by_region_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``revenue`` per ``region`` and ``month`` (start date) from deduplicated orders."""
    orders_with_region = with_customer(filter_dated_orders(orders), customers, "region")
    return (
        deduplicate_orders(
            orders_with_region, "customer_id", "region", "order_date", "net_amount"
        )
        .groupBy("region", month_start("order_date").alias("month"))
        .agg(F.sum("net_amount").alias("revenue"))
    )
