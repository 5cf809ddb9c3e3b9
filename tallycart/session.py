"""Spark session setup tuned for the library's jobs. The settings do not affect results."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge when every partition of one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A workflow has several hundred generated classes in use at once; the default caches 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rows expand to several times their Parquet size in memory; this size still fits in one task.
PARQUET_BYTES_PER_PARTITION = 64 * 2**20
# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
MAX_SHUFFLE_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallycart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the Parquet input size, unless already configured."""
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        min_partitions = spark.sparkContext.defaultParallelism
        if not spark.sparkContext.master.startswith("local"):
            min_partitions = max(
                min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
        num_partitions = max(input_bytes // PARQUET_BYTES_PER_PARTITION, min_partitions)
        spark.conf.set(
            "spark.sql.shuffle.partitions", min(num_partitions, MAX_SHUFFLE_PARTITIONS)
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently to keep the cluster busy; return their results.

    If an action fails, its exception is raised after all the others have finished.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
