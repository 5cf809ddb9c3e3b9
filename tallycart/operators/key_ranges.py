"""Data skipping: scan only the key ranges of a table that cover a batch of keys.

Parquet stores min/max statistics for every row group and page. If a table is written sorted by its
key, a range filter on that key lets the scan skip those that cannot match.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from tallycart.operators.sizes import fits_broadcast, estimate_partition_count

# Maximum ranges per filter. Beyond this, keys share ranges, which scans more but misses no rows.
MAX_RANGES = 256


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort ``df`` by ``keys`` so that output files cover disjoint ranges."""
    partitions = estimate_partition_count(df)
    partitioned_df = (
        df.repartitionByRange(partitions, *keys)
        if partitions
        else df.repartitionByRange(*keys)
    )
    return partitioned_df.sortWithinPartitions(*keys)


def build_key_range_filter(
    batch: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to ranges covering the batch's integer keys.

    Every row whose key is in the batch is kept. A table small enough to broadcast is returned
    unfiltered, and the ranges are computed lazily, when a larger table first needs them.
    """

    @cache
    def get_predicate() -> str:
        keys = batch.select(key).dropna()
        min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return "false"
        bucket = shiftright(key, ((max_key - min_key) // (MAX_RANGES - 1)).bit_length())
        ranges = keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        return _build_range_predicate(key, sorted(row[1:] for row in ranges))

    return lambda table: (
        table if fits_broadcast(table) else table.filter(get_predicate())
    )


def _build_range_predicate(key: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate that binary-searches the sorted ``ranges`` for a row's key."""
    if len(ranges) == 1:
        return f"({key} >= {ranges[0][0]}L AND {key} <= {ranges[0][1]}L)"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return (
        f"({key} <= {lower[-1][1]}L AND {_build_range_predicate(key, lower)}"
        f" OR {key} >= {upper[0][0]}L AND {_build_range_predicate(key, upper)})"
    )
