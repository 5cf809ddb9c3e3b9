"""Approximate aggregates from fixed-size sketches, where exact results need a large shuffle."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    month,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    year,
)

from tallycart.functions.dates import month_start, year_month
from tallycart.functions.money import as_double
from tallycart.operators.sizes import shuffle_partitions
from tallycart.plans.frames import (
    buyers,
    filter_dated_orders,
    get_order_customer_ids,
    sold_lines,
    deduplicate_orders,
    with_customer,
)
from tallycart.sources.schemas import MONEY
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import open_shop
from tallycart.sources.store import publish

# Distinct-count sketches have 2 ** 14 entries, for a standard error of about 0.8 percent.
SKETCH_BITS = 14
# The relative rank error of a spend threshold is at most 1 / SPEND_ACCURACY.
SPEND_ACCURACY = 2_500
# A KLL sketch of this size has a rank error within 0.15 percent, at 99 percent confidence.
QUANTILE_SKETCH_SIZE = 2_048
TOP_PERCENTS = (1, 5, 10, 20, 50)
# A best seller appears on at least 1 / BEST_SELLER_ONE_IN of the order lines.
BEST_SELLER_ONE_IN = 1_000


def monthly_buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of known buyers per region and month of the order date."""
    return (
        with_customer(filter_dated_orders(orders), customers, "region")
        .groupBy(
            "region",
            year("order_date").alias("order_year"),
            month("order_date").alias("order_month"),
        )
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )


def buyers_rollup(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per month, year, region and in total."""
    rollup_depth = bit_count(grouping_id())
    return (
        sketches.rollup("region", "order_year", "order_month")
        .agg(
            get(lit(["month", "year", "region", "total"]), rollup_depth).alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers_estimate"),
        )
        .select("level", "region", "order_year", "order_month", "buyers_estimate")
    )


def approx_spend_thresholds(
    orders: DataFrame, customers: DataFrame, top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Estimate the minimum spend for each top percentage of known buyers, duplicates included."""
    quantiles = [1 - top_pct / 100 for top_pct in top_percents]
    return (
        buyers(orders, customers)
        .agg(
            count("spend").alias("buyers"),
            percentile_approx(as_double("spend"), quantiles, SPEND_ACCURACY).alias(
                "cuts"
            ),
        )
        .select("buyers", posexplode("cuts").alias("place", "spend_threshold"))
        .select(
            get(lit(list(top_percents)), "place").alias("top_percent"),
            "buyers",
            "spend_threshold",
        )
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts of deduplicated orders per month and sales channel.

    The sketches store integer cents, so each estimate exactly matches an actual order amount.
    """
    valid_orders = filter_dated_orders(orders).filter(isnotnull("net_amount"))
    cents = (col("net_amount") * 100).cast("long")

    def estimate_quantile(pct: int) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(pct / 100))
        return (quantile_cents * Decimal("0.01")).cast(MONEY).alias(f"p{pct}_amount")

    return (
        deduplicate_orders(
            valid_orders,
            month_start("order_date").alias("month"),
            "channel",
            "net_amount",
        )
        .groupBy("month", "channel")
        .agg(
            count("*").alias("total_orders"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            year_month("month").alias("year_month"),
            col("channel").alias("sales_channel"),
            "total_orders",
            *map(estimate_quantile, (50, 90, 99)),
        )
    )


def approx_best_sellers(
    order_items: DataFrame, one_in: int = BEST_SELLER_ONE_IN
) -> DataFrame:
    """Find products on at least ``1 / one_in`` of the line rows, without counting every product.

    A frequent-items pass with ``2 * one_in`` counters selects candidates with no false negatives.
    A second pass counts only those candidates.
    """
    lines = order_items.filter(isnotnull("product_id"))
    # One task merges the counters of all partitions, so avoid having a partition per file block.
    candidates = (
        lines.coalesce(shuffle_partitions(lines.sparkSession))
        .freqItems(["product_id"], 1 / (2 * one_in))
        .select(explode("product_id_freqItems").alias("listed"))
    )
    # At most 2 * one_in rows, plus one row for all non-candidate products.
    counts = (
        lines.join(broadcast(candidates), col("product_id") == col("listed"), "left")
        .groupBy(col("listed").alias("product_id"))
        .agg(count("*").alias("lines_estimate"))
        .withColumn("total_lines", F.sum("lines_estimate").over(Window.partitionBy()))
    )
    return counts.filter(
        isnotnull("product_id") & (col("lines_estimate") * one_in >= col("total_lines"))
    )


def approx_category_buyer_overlap(
    order_items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of categories.

    Buyers are first aggregated into one theta sketch per category, so only sketches are joined.
    """
    categorised_products = products.filter(isnotnull("category"))
    sketches = materialize(
        sold_lines(
            order_items,
            categorised_products,
            get_order_customer_ids(orders),
            "category",
        )
        .groupBy("category")
        .agg(theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
        .withColumn("number", row_number().over(Window.orderBy("category")))
    )
    preceding_ranks = explode(sequence(lit(1), col("number") - 1))
    sketches_b = sketches.filter(col("number") > 1).select(
        "category", "sketch", preceding_ranks
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        sketches.toDF("category_a", "sketch_a", "number")
        .hint("shuffle_hash")
        .join(sketches_b.toDF("category_b", "sketch_b", "number"), "number")
        .withColumn("either_estimate", union_size)
        .select(
            "category_a",
            "category_b",
            "either_estimate",
            least(intersection_size, "either_estimate").alias("both_estimate"),
        )
    )


def run_approx_buyers_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a buyer sketch per region and month, and roll them up to estimate longer periods."""
    shop = open_shop(spark, data_dir)
    sketches = monthly_buyer_sketches(shop.orders, shop.customers)
    return buyers_rollup(publish(sketches, "monthly_buyer_sketches", output_dir))


def run_approx_spend_thresholds(
    spark: SparkSession, data_dir: str, top_percents: Sequence[int] = TOP_PERCENTS
) -> DataFrame:
    """Estimate the spend that puts a buyer in the top 1, 5, 10, 20 or 50 percent."""
    shop = open_shop(spark, data_dir)
    return approx_spend_thresholds(shop.orders, shop.customers, top_percents)


def run_approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile order values, since bulk orders skew the mean."""
    return approx_order_value_quantiles(open_shop(spark, data_dir).orders)


def run_approx_best_sellers(
    spark: SparkSession, data_dir: str, one_in: int = BEST_SELLER_ONE_IN
) -> DataFrame:
    """Find products on at least ``1 / one_in`` of the order lines (0.1 percent by default)."""
    return approx_best_sellers(open_shop(spark, data_dir).order_items, one_in)


def run_approx_category_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the buyer overlap of each pair of categories, to size cross-selling audiences."""
    shop = open_shop(spark, data_dir)
    return approx_category_buyer_overlap(shop.order_items, shop.products, shop.orders)
