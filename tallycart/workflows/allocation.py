"""Allocate each order's net amount to its lines so category totals reconcile with net revenue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    row_number,
    when,
)

from tallycart.errors import TotalsMismatchError
from tallycart.functions.money import zero_if_null
from tallycart.operators.joins import lookup
from tallycart.operators.ranking import with_running_totals
from tallycart.plans.frames import deduplicate_lines, deduplicate_orders
from tallycart.sources.schemas import MONEY
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import open_shop
from tallycart.sources.store import Store

ALLOCATED_REVENUE = "allocated_revenue"
# Orders with more lines than this are ranked across multiple tasks to avoid skew.
LINES_PER_TASK = 100_000

_CENTS_TYPE = "decimal(18,0)"


def _to_abs_cents(amount: Column | str) -> Column:
    return (F.abs(amount) * 100).cast(_CENTS_TYPE)


def _get_orders_with_amount(orders: DataFrame) -> DataFrame:
    return deduplicate_orders(
        orders.filter(isnotnull("net_amount")), "order_date", "net_amount"
    )


def net_revenue_allocation(
    orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each line's share of its order's net amount as ``allocated_amount``, exact to the cent.

    Lines are weighted by absolute line total, or equally if all totals are zero or null. Uses the
    largest remainder method: shares are rounded down, and leftover cents go to the lines with the
    largest remainders, with ties broken by lowest item ID. An order without lines yields one row
    with its full amount and a null ``item_id``. Orders and lines are deduplicated first.
    """
    lines = deduplicate_lines(order_items, "order_id", "product_id", "line_total")
    lines = materialize(
        lines.withColumn("weight", _to_abs_cents(zero_if_null("line_total")))
    )
    line_stats = lines.groupBy("order_id").agg(
        count("*").alias("lines"), F.sum("weight").alias("all")
    )
    order_totals = materialize(
        _get_orders_with_amount(orders).join(line_stats, "order_id", "left")
    )

    has_weight = col("all") > 0
    numerator = _to_abs_cents("net_amount") * when(has_weight, col("weight")).otherwise(
        1
    )
    denominator = when(has_weight, col("all")).otherwise(col("lines"))
    shares = lookup(lines, order_totals, "order_id", spread_by=["item_id"]).withColumns(
        {
            "share": call_function("div", numerator, denominator),
            "lost": numerator % denominator,
        }
    )
    ranked_df = _rank_by_remainder(
        shares, not order_totals.filter(col("lines") > LINES_PER_TASK).isEmpty()
    )

    gets_extra_cent = col("position") <= _to_abs_cents("net_amount") - col(
        "group_total"
    )
    abs_amount = (
        (col("share") + gets_extra_cent.cast("int")).cast(_CENTS_TYPE) / 100
    ).cast(MONEY)
    signed_amount = when(col("net_amount") < 0, -abs_amount).otherwise(abs_amount)
    categories = products.select("product_id", "category")
    enriched_df = lookup(ranked_df, categories, "product_id", "left", keys_from=lines)
    return (
        enriched_df.withColumn("net_amount", signed_amount)
        .unionByName(order_totals.filter(isnull("lines")), allowMissingColumns=True)
        .select(
            *(
                "order_id",
                "item_id",
                "order_date",
                "product_id",
                "category",
                "line_total",
            ),
            col("net_amount").alias("allocated_amount"),
        )
    )


def _rank_by_remainder(shares: DataFrame, has_large_orders: bool) -> DataFrame:
    """Add each line's remainder rank (``position``) and the sum of shares (``group_total``) per order."""
    sort_cols = [desc("lost"), "item_id"]
    order_window = Window.partitionBy("order_id")
    is_large_order = col("lines") > LINES_PER_TASK
    ranked_df = shares.filter(~is_large_order).withColumns(
        {
            "position": row_number().over(order_window.orderBy(*sort_cols)),
            "group_total": F.sum("share").over(order_window),
        }
    )
    if not has_large_orders:
        return ranked_df
    ranked_large_df = with_running_totals(
        shares.filter(is_large_order), sort_cols, "share", ["order_id"]
    )
    return ranked_df.union(ranked_large_df.select(ranked_df.columns))


def run_net_revenue_allocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the net revenue allocation, committing only if its total reconciles with the orders."""
    shop = open_shop(spark, data_dir)
    with Store(spark, output_dir).transaction() as txn:
        allocation_df = net_revenue_allocation(
            shop.orders, shop.order_items, shop.products
        )
        stored_df = txn.replace(ALLOCATED_REVENUE, allocation_df)
        (allocated_total,) = stored_df.agg(F.sum("allocated_amount")).first()
        (expected_total,) = (
            _get_orders_with_amount(shop.orders).agg(F.sum("net_amount")).first()
        )
        if allocated_total != expected_total:
            raise TotalsMismatchError(
                [f"the allocated total is {allocated_total}, expected {expected_total}"]
            )
    return stored_df
