"""DataFrame size estimates from query plan statistics, without running a Spark job."""

from pyspark.sql import DataFrame, SparkSession

from tallycart.session import MAX_SHUFFLE_PARTITIONS

# Rows of ids and amounts take 40 to 60 times their Parquet size in memory when joined and summed.
INPUT_BYTES_PER_TASK = 4 * 2**20


def _source_sizes(df: DataFrame) -> list[int]:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(sources.apply(i).computeStats().sizeInBytes())
        for i in range(sources.size())
    ]


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files or other sources that ``df`` reads."""
    return sum(_source_sizes(df))


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the broadcast threshold."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= broadcast_limit(df.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_partition_count(*dfs: DataFrame) -> int | None:
    """Return a partition count that bounds input per task, or ``None`` if Spark's default suffices.

    Spark starts from a fixed count and coalesces partitions by compressed size, down to one per
    core. Neither step accounts for the in-memory size of the rows.
    """
    spark = dfs[0].sparkSession
    # A source without statistics, such as an RDD, reports this size and is excluded.
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    total_bytes = sum(
        size for df in dfs for size in _source_sizes(df) if size != unknown_size
    )
    required_partitions = min(
        total_bytes // INPUT_BYTES_PER_TASK, MAX_SHUFFLE_PARTITIONS
    )
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return required_partitions if required_partitions > min_partitions else None


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if needed to bound task size when processing many small groups."""
    partitions = estimate_partition_count(df)
    return df.repartition(partitions, *keys) if partitions else df
