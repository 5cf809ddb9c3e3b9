"""Customer segmentation using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    unix_date,
    when,
)

from tallycart.functions.money import as_double, mean, zero_if_null, sum_or_zero
from tallycart.plans.frames import get_customer_orders
from tallycart.session import run_concurrently
from tallycart.sources.scratch import materialize
from tallycart.sources.shop import open_shop

NUM_CLUSTERS = 5
# K-means can converge to a poor local optimum, so keep the best of this many random restarts.
NUM_INITIALIZATIONS = 3
# A run has converged when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02


def _standardize_features(buyers: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features."""
    moments = (
        when(F.max(c) > F.min(c), array(avg(c), stddev_pop(c))) for c in features
    )
    feature_stats = zip(features, buyers.agg(*moments).first(), strict=True)
    return [
        (feature - stats[0]) / stats[1] for feature, stats in feature_stats if stats
    ]


def customer_behaviour_clusters(
    orders: DataFrame, clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Cluster buyers by order count, spend, recency and mean discount, using deduplicated orders.

    Order count and spend are log-transformed so that a few very large accounts do not form their
    own clusters. Clusters are numbered in ascending order of purchase frequency.
    """
    buyers = materialize(
        get_customer_orders(orders, "net_amount", "discount_pct")
        .groupBy("customer_id")
        .agg(
            count("*").alias("total_orders"),
            as_double(sum_or_zero("net_amount")).alias("total_spend"),
            unix_date(F.max("order_date")).alias("last_day"),
            zero_if_null(mean("discount_pct")).alias("average_discount_pct"),
        )
    )
    features = _standardize_features(
        buyers,
        [
            log("total_orders"),
            log1p(greatest("total_spend", lit(0.0))),
            -col("last_day"),
            col("average_discount_pct"),
        ],
    )
    return buyers.select(
        "customer_id",
        "total_orders",
        "total_spend",
        (buyers.agg(F.max("last_day")).scalar() - col("last_day")).alias(
            "recency_days"
        ),
        "average_discount_pct",
        (
            _fit_and_assign_clusters(buyers, features, clusters, seed)
            if features
            else lit(0)
        ).alias("cluster"),
    )


def _fit_and_assign_clusters(
    buyers: DataFrame, features: list[Column], clusters: int, seed: int
) -> Column:
    """Fit k-means on ``features`` and return the index of each row's nearest centroid."""
    vectors = buyers.select(array_to_vector(array(*features)).alias("features"))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    kmeans = partial(
        KMeans, k=clusters, maxIter=50, tol=CONVERGENCE_TOLERANCE, solver="row"
    )
    fit_tasks = (
        partial(kmeans(seed=seed + i).fit, vectors) for i in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(buyers.sparkSession, fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    def squared_distance(centroid: list[float]) -> Column:
        return sum((x - c) * (x - c) for x, c in zip(features, centroid, strict=True))

    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    distances = array(*map(squared_distance, centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def run_customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Segment buyers by frequency, spend, recency and discount use."""
    return customer_behaviour_clusters(
        open_shop(spark, data_dir).orders, clusters, seed
    )
