"""Intermediate results, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives the executors that made it, cuts the lineage of what follows, and gives
the optimizer a measured size instead of an estimate.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallycart.sources.files import absolute, resolve_hadoop_path


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, or a fallback on the default file system.

    Clusters whose default file system is node-local must configure a shared directory explicitly.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if scratch_root:
        return scratch_root.rstrip("/")
    scratch_root = absolute(spark, f"/tmp/tallycart-{sc.sparkUser()}")
    if scratch_root.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return scratch_root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/tallycart-{purpose}-{uuid4().hex}"


class ScratchDirectory:
    """A temporary directory for intermediate tables. Its creator is responsible for cleanup."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame backed by the written files."""
        path = f"{self._folder}/{uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Delete the directory immediately, invalidating DataFrames returned by ``hold``."""
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        fs.deleteOnExit(hadoop_path)


def checkpoint_sorted(rows: DataFrame) -> DataFrame:
    """Checkpoint sorted ``rows``. Unlike a Parquet round trip, this preserves row order."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in scratch storage for the lifetime of the application."""
    scratch = ScratchDirectory(rows.sparkSession)
    try:
        return scratch.hold(rows)
    finally:
        scratch.remove_at_exit()
