"""Product recommendations based on association rules and popularity.

A product's score for a customer is the fraction of all buyers who bought it, plus the confidence
of each rule linking a product the customer owns to it. The top N is exact without scoring the
whole catalogue for every customer: products with no matching rule score on popularity alone, so
only the most popular of those need to be considered as candidates.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
)

from tallycart.functions.money import zero_if_null, ratio
from tallycart.models.outlook import CUT_OFF
from tallycart.operators.joins import lookup
from tallycart.operators.ranking import with_running_totals
from tallycart.operators.sizes import (
    estimate_partition_count,
    repartition_by_keys,
    shuffle_partitions,
)
from tallycart.plans.baskets import product_pairs
from tallycart.plans.frames import get_order_customer_ids, sold_lines
from tallycart.session import run_concurrently
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import Shop, open_shop

NUM_RECOMMENDATIONS = 10
# Minimum support count and confidence for an association rule.
MIN_SHARED_BASKETS = 3
MIN_CONFIDENCE = 0.04
# Added to the confidence denominator so that rare products do not produce overconfident rules.
PRIOR_BASKETS = 10
# Scores are stored in millionths because integer sums do not depend on summation order.
SCORE_SCALE = 1_000_000
# Long lists of popular candidates are generated in blocks of this size, spread across tasks.
CANDIDATE_BLOCK = 10_000


def _get_distinct_purchases(shop: Shop, cut_off: date) -> DataFrame:
    past_orders = get_order_customer_ids(
        shop.orders.filter(col("order_date") <= lit(cut_off))
    )
    order_lines = sold_lines(shop.order_items, shop.products, past_orders)
    return order_lines.select("customer_id", "order_id", "product_id").distinct()


def _mine_association_rules(
    purchases: DataFrame, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Return ``owned_id`` -> ``product_id`` rules, with scaled confidence as ``strength``."""
    confidence = col("pair_orders") / (col("baskets") + PRIOR_BASKETS)
    return materialize(
        product_pairs(purchases, min_baskets)
        .selectExpr(
            "pair_orders",
            "stack(2, product_a, product_b, orders_a, product_b, product_a, orders_b)"
            " AS (owned_id, product_id, baskets)",
        )
        .filter(confidence >= min_confidence)
        .select(
            "owned_id",
            "product_id",
            (confidence * SCORE_SCALE).cast("long").alias("strength"),
        )
    )


def _rank_products_by_popularity(owned: DataFrame) -> DataFrame:
    """Return each product's buyer count (``buyers``) and popularity rank (``position``)."""
    buyer_counts = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked = with_running_totals(buyer_counts, [desc("buyers"), "product_id"], "buyers")
    return materialize(ranked.select("position", "product_id", "buyers"))


def _get_popular_candidates(
    buyers: DataFrame, popularity: DataFrame, count: int, owned: DataFrame
) -> DataFrame:
    """Return enough top-ranked products per customer to include ``count`` they have not bought.

    The candidate count scales with ``owned``, so its size determines the number of partitions.
    """
    max_rank = col("products") + count
    start = col("start")
    num_partitions = estimate_partition_count(owned) or shuffle_partitions(
        buyers.sparkSession
    )
    block_positions = sequence(start, least(max_rank, start + CANDIDATE_BLOCK - 1))
    positions = (
        buyers.withColumn(
            "start", explode(sequence(lit(1), max_rank, lit(CANDIDATE_BLOCK)))
        )
        .repartition(num_partitions, "customer_id", "start")
        .select("customer_id", explode(block_positions).alias("position"))
    )
    # Join key frequency never increases with position, so only the top positions can be hot keys.
    top_positions = explode(sequence(lit(1), least(max_rank, lit(num_partitions))))
    key_counts = (
        buyers.groupBy("products")
        .count()
        .select("count", top_positions.alias("position"))
    )
    return lookup(
        positions, popularity, "position", key_counts=key_counts, size_from=owned
    ).drop("position")


def product_recommendations(
    shop: Shop,
    cut_off: date = CUT_OFF,
    count: int = NUM_RECOMMENDATIONS,
    min_baskets: int = MIN_SHARED_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the top unpurchased products for each customer with a purchase by the cut-off."""
    purchases = materialize(_get_distinct_purchases(shop, cut_off))
    owned = materialize(purchases.select("customer_id", "product_id").distinct())
    product_counts = owned.groupBy("customer_id").agg(F.count("*").alias("products"))
    mine_rules = partial(
        _mine_association_rules, purchases, min_baskets, min_confidence
    )
    tasks = (
        mine_rules,
        partial(_rank_products_by_popularity, owned),
        partial(materialize, product_counts),
    )
    rules, popularity, buyers = run_concurrently(purchases.sparkSession, tasks)
    rules = lookup(
        rules, popularity.drop("position"), "product_id", spread_by=["owned_id"]
    )
    antecedents = owned.withColumnRenamed("product_id", "owned_id")
    rule_candidates = lookup(antecedents, materialize(rules), "owned_id")

    score = (
        zero_if_null("strength") + ratio("buyers", lit(buyers.count())) * SCORE_SCALE
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    popular_candidates = _get_popular_candidates(buyers, popularity, count, owned)
    candidates = rule_candidates.unionByName(
        popular_candidates, allowMissingColumns=True
    )
    # After the union, only rows from ``owned`` have a null buyer count.
    return (
        repartition_by_keys(
            candidates.unionByName(owned, allowMissingColumns=True),
            "customer_id",
            "product_id",
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.sum("strength").alias("strength"),
            F.max("buyers").alias("buyers"),
            bool_or(isnull("buyers")).alias("is_owned"),
        )
        .filter(~col("is_owned"))
        .withColumn("score", score)
        .withColumn("recommendation_rank", row_number().over(rank_window))
        .filter(col("recommendation_rank") <= count)
        .select("customer_id", "recommendation_rank", "product_id")
    )


def run_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = CUT_OFF,
    count: int = NUM_RECOMMENDATIONS,
    min_baskets: int = MIN_SHARED_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend to each buyer the products they are most likely to want next."""
    shop = open_shop(spark, data_dir)
    return product_recommendations(shop, cut_off, count, min_baskets, min_confidence)
