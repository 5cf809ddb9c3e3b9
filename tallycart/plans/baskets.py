"""Market basket analysis: products that are bought together.

A basket is the set of products on one order's lines. Order and product ids need not match the
orders or products tables, and baskets of every size are included.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    size,
)

from tallycart.functions.money import as_double, percent, ratio
from tallycart.operators.components import connected_components
from tallycart.operators.distinct import count_ids
from tallycart.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import open_shop

MIN_BASKETS = 5
MAX_BUNDLE_SIZE = 4
# Minimum shared baskets to link two products, as a count and as a percentage of each one's baskets.
MIN_LINK_BASKETS = 3
MIN_LINK_SHARE_PCT = 5


def _get_basket_items(order_items: DataFrame) -> DataFrame:
    valid_items = order_items.filter(isnotnull("order_id") & isnotnull("product_id"))
    return valid_items.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )


def _count_baskets(order_items: DataFrame) -> Column:
    return count_ids(_get_basket_items(order_items), "basket").scalar()


def product_pairs(order_items: DataFrame, min_baskets: int) -> DataFrame:
    """Count orders per frequent pair (``product_a`` < ``product_b``) and per product in it."""
    pairs = find_frequent_pairs(_get_basket_items(order_items), min_baskets)
    return pairs.toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")


def product_pair_affinity(
    order_items: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Compute lift and confidence in both directions for pairs with ``min_baskets`` support."""
    lift_numerator = as_double("pair_orders") * _count_baskets(order_items)
    return product_pairs(order_items, min_baskets).withColumns(
        {
            "confidence_a_to_b": ratio("pair_orders", "orders_a"),
            "confidence_b_to_a": ratio("pair_orders", "orders_b"),
            "lift": ratio(lift_numerator, as_double("orders_a") * col("orders_b")),
        }
    )


def frequent_product_bundles(
    order_items: DataFrame,
    min_baskets: int = MIN_BASKETS,
    max_size: int = MAX_BUNDLE_SIZE,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` products in at least ``min_baskets`` baskets."""
    return find_frequent_itemsets(
        _get_basket_items(order_items), min_baskets, max_size
    ).select(
        *(
            get("items", index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ),
        size("items").alias("bundle_size"),
        col("baskets").alias("total_orders"),
        percent("baskets", _count_baskets(order_items)).alias("support_pct"),
    )


def copurchase_product_groups(
    order_items: DataFrame,
    min_baskets: int = MIN_LINK_BASKETS,
    min_share_pct: float = MIN_LINK_SHARE_PCT,
) -> DataFrame:
    """Find connected components of the co-purchase graph, labelled by their smallest product id."""
    max_product_orders = greatest("orders_a", "orders_b")
    edges = materialize(
        product_pairs(order_items, min_baskets)
        .filter(
            col("pair_orders") * 100 >= max_product_orders * Decimal(str(min_share_pct))
        )
        .select(col("product_a").alias("source"), col("product_b").alias("target"))
    )
    endpoints = edges.select(explode(array("source", "target")).alias("node"))
    return (
        connected_components(edges)
        .join(endpoints.groupBy("node").agg(count("*").alias("links")), "node")
        .select(
            col("node").alias("product_id"),
            col("component").alias("group_id"),
            col("component_size").alias("group_size"),
            "links",
        )
    )


def run_product_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Report pairs of products bought together, with confidence and lift, for cross-selling."""
    return product_pair_affinity(open_shop(spark, data_dir).order_items, min_baskets)


def run_frequent_product_bundles(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = MIN_BASKETS,
    max_size: int = MAX_BUNDLE_SIZE,
) -> DataFrame:
    """Report sets of products that are often ordered together, as candidates for bundles."""
    return frequent_product_bundles(
        open_shop(spark, data_dir).order_items, min_baskets, max_size
    )


def run_copurchase_product_groups(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = MIN_LINK_BASKETS,
    min_share_pct: float = MIN_LINK_SHARE_PCT,
) -> DataFrame:
    """Report groups of products connected by frequent co-purchases, for merchandising."""
    order_items = open_shop(spark, data_dir).order_items
    return copurchase_product_groups(order_items, min_baskets, min_share_pct)
