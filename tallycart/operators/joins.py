"""Skew-aware and null-safe joins."""

from collections.abc import Callable, Sequence
from functools import reduce
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallycart.operators.sizes import (
    broadcast_limit,
    fits_broadcast,
    input_bytes,
    estimate_partition_count,
    shuffle_partitions,
)

# A key is hot if its rows alone would fill a shuffle partition, or make up this share of all rows.
HOT_KEY_SHARE = 0.1
# Hot key detection samples a few hundred rows per partition.
SAMPLE_BYTES_PER_PARTITION = 8192
MIN_SAMPLE_FRACTION = 0.0001
# Key counts below this may be sampling noise.
MIN_SAMPLED_ROWS = 10
# Several joins in a job use these columns, so a single sample covers them all.
COMMON_JOIN_KEYS = ("order_id", "customer_id", "product_id")

# The ``xxhash64`` of a null key is the function's seed.
_NULL_HASH = 42
# Maps each live DataFrame to a lock and the hot keys detected in it so far.
_HOT_KEY_CACHE: WeakKeyDictionary[DataFrame, tuple] = WeakKeyDictionary()


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = COMMON_JOIN_KEYS,
    keys_from: DataFrame | None = None,
    key_counts: DataFrame | None = None,
    copies_from: DataFrame | None = None,
    size_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware ``facts.join(dimension, on, how)``.

    A guest account or a best seller can make up a third of a table. A dimension within the
    session's broadcast threshold is broadcast, which avoids shuffling the facts. Otherwise hot keys
    are salted: fact rows get a salt from their partition id and whichever ``spread_by`` columns
    they have, and the matching dimension rows are replicated for every salt value.

    Hot keys are detected by sampling, which affects only the partitioning, never the result. Each
    DataFrame's sample is reused across lookups. If ``facts`` is expensive to compute, pass its
    source table as ``keys_from``, or the keys with their ``count`` as ``key_counts``.

    The partition count scales with the input file sizes, which bounds per-task memory for the join
    and later steps in the same stage. If the inputs read only a small fraction of their files, pass
    a table of more representative size as ``size_from``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If the dimension of an inner
    join can also have unbounded duplicates of a key, pass its source table as ``copies_from``.
    """
    allowed_join_types = (
        ("inner", "left", "left_semi", "left_anti")
        if copies_from is None
        else ("inner",)
    )
    if how not in allowed_join_types:
        raise ValueError(f"this lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)

    estimated_partitions = (
        estimate_partition_count(facts, dimension)
        if size_from is None
        else estimate_partition_count(size_from)
    )
    partitions = estimated_partitions or shuffle_partitions(facts.sparkSession)

    def build_hot_key_predicate(df: DataFrame, counted: bool = False) -> Column | None:
        hashes = find_hot_key_hashes(df, keys, counted, partitions)
        if how in ("inner", "left_semi"):
            # These joins drop null keys before the shuffle.
            hashes = [key_hash for key_hash in hashes if key_hash != _NULL_HASH]
        return _is_hot_key(hashes, df, keys)

    source = next(df for df in (key_counts, keys_from, facts) if df is not None)
    is_hot = build_hot_key_predicate(source, counted=key_counts is not None)
    hash_cols = [name for name in spread_by if name in facts.columns]
    facts, dimension = _salt_hot_keys(
        facts, dimension, is_hot, "_fact_lane", partitions, hash_cols
    )
    if copies_from is not None:
        dimension, facts = _salt_hot_keys(
            dimension,
            facts,
            build_hot_key_predicate(copies_from),
            "_copy_lane",
            partitions,
        )
    salt_cols = [name for name in ("_fact_lane", "_copy_lane") if name in facts.columns]
    if estimated_partitions:
        facts, dimension = (
            df.repartition(estimated_partitions, *keys, *salt_cols)
            for df in (facts, dimension)
        )
    return facts.join(dimension, [*keys, *salt_cols], how).drop(*salt_cols)


def reduce_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame, Sequence[str]], DataFrame],
    keys_from: DataFrame,
    together: bool = False,
) -> DataFrame:
    """Apply ``combine(df, keys)`` with bounded partition sizes, for nearly unique keys.

    ``combine`` aggregates by the given columns and must accept its own output. Hot values of the
    first key, detected by sampling ``keys_from``, are salted and pre-aggregated. If ``together`` is
    true, all groups that share a first key go to one partition, so there should be few per value.
    """
    partitions = estimate_partition_count(df)
    if not partitions:
        return combine(df, keys)
    first_key = keys[:1]
    partition_keys = first_key if together else keys
    is_hot = _is_hot_key(
        find_hot_key_hashes(keys_from, first_key, partitions=partitions),
        keys_from,
        first_key,
    )
    if is_hot is not None:
        salted_df = df.withColumn("_lane", when(is_hot, spark_partition_id()))
        df = combine(
            salted_df.repartition(partitions, *partition_keys, "_lane"),
            [*keys, "_lane"],
        )
    return combine(df.repartition(partitions, *partition_keys), keys)


def summarise_by_key(
    df: DataFrame,
    key: str,
    summarise: Callable[[DataFrame], DataFrame],
    *,
    keys_from: DataFrame | None = None,
    has_nulls: bool = True,
) -> DataFrame:
    """Apply ``summarise(df)`` with a partition count that scales with the input size.

    The grouping columns must include ``key``. Rows are shuffled once, or not at all if they come
    from a large ``lookup`` on ``key``. Rows with hot keys are read in a second scan and use Spark's
    default plan, which partially aggregates before the shuffle. Hot keys are detected by sampling
    ``keys_from`` (default: ``df``). Null is never treated as hot if ``has_nulls`` is false, e.g.
    after an inner join.
    """
    partitions = estimate_partition_count(df)
    if not partitions:
        return summarise(df)
    source = df if keys_from is None else keys_from
    hashes = find_hot_key_hashes(source, [key], partitions=partitions)
    is_hot = _is_hot_key(
        [key_hash for key_hash in hashes if has_nulls or key_hash != _NULL_HASH],
        source,
        [key],
    )
    if is_hot is None:
        return summarise(df.repartition(partitions, key))
    non_hot_summary = summarise(df.filter(~is_hot).repartition(partitions, key))
    return non_hot_summary.unionByName(summarise(df.filter(is_hot)))


def join_copartitioned(
    dfs: Sequence[DataFrame],
    key: str,
    how: str = "inner",
    *,
    size_from: Sequence[DataFrame],
) -> DataFrame:
    """Join DataFrames with about one row per ``key``, sizing partitions from ``size_from``.

    If the ``size_from`` tables are large, a sort-merge join is forced. Spark decides what to
    broadcast from compressed file sizes, where a few megabytes can hold millions of rows.
    """
    if partitions := estimate_partition_count(*size_from):
        dfs = [df.repartition(partitions, key).hint("merge") for df in dfs]
    return reduce(lambda left, right: left.join(right, key, how), dfs)


def _is_hot_key(
    hashes: list[int], source: DataFrame, keys: Sequence[str]
) -> Column | None:
    # Equal keys must have the same hash on both sides, even if one side uses a wider type.
    dtypes = dict(source.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys))
    return key_hash.isin(hashes) if hashes else None


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    is_hot: Column | None,
    salt_col: str,
    partitions: int,
    by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Salt any hot keys in ``skewed_df`` and replicate their ``other_df`` rows for every salt."""
    if is_hot is None:
        return skewed_df, other_df
    num_salts = when(is_hot, partitions).otherwise(1)
    # The partition id spreads duplicate rows, and the hash spreads the rows within a partition.
    # Unlike a random salt, both are deterministic across task retries.
    raw_salt = spark_partition_id() + (F.hash(*by).cast("long") if by else 0)
    return (
        skewed_df.withColumn(salt_col, pmod(raw_salt, num_salts).cast("int")),
        other_df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
    )


def find_hot_key_hashes(
    df: DataFrame,
    keys: Sequence[str],
    counted: bool = False,
    partitions: int | None = None,
) -> list[int]:
    """Return the ``xxhash64`` of each hot key. If ``counted``, rows are weighted by ``count``.

    ``partitions`` is the partition count of the upcoming shuffle and defaults to the session's.
    Skew is ignored in an input that is small enough to broadcast.
    """
    partitions = partitions or shuffle_partitions(df.sparkSession)
    if counted:
        return _scan_for_hot_keys(df, [keys], col("count"), partitions)[0]
    size_bytes = input_bytes(df)
    if size_bytes <= max(broadcast_limit(df.sparkSession), 0):
        return []
    lock, cached_hashes = _HOT_KEY_CACHE.setdefault(df, (Lock(), {}))
    with lock:
        if tuple(keys) not in cached_hashes:
            common_key_sets = [
                (name,) for name in COMMON_JOIN_KEYS if name in df.columns
            ]
            key_sets = (
                common_key_sets if tuple(keys) in common_key_sets else [tuple(keys)]
            )
            fraction = max(
                SAMPLE_BYTES_PER_PARTITION * partitions / size_bytes,
                MIN_SAMPLE_FRACTION,
            )
            sample = df.sample(min(fraction, 1.0), seed=0)
            cached_hashes.update(
                zip(key_sets, _scan_for_hot_keys(sample, key_sets, lit(1), partitions))
            )
    return cached_hashes[tuple(keys)]


def _scan_for_hot_keys(
    df: DataFrame, key_sets: Sequence[Sequence[str]], weight: Column, partitions: int
) -> list[list[int]]:
    """Return the hot key hashes for each set of key columns, in a single pass over ``df``."""
    hashes = posexplode(array(*(xxhash64(*keys) for keys in key_sets))).alias(
        "set", "key"
    )
    # Each set's subtotal row (null key) holds the total row count, so it sorts first.
    counts = (
        df.select(weight.alias("rows"), hashes)
        .groupingSets([["set", "key"], ["set"]], "set", "key")
        .agg(F.sum("rows").alias("rows"))
    )
    # At most ``partitions`` keys can each fill a partition, and at most ten can hold 10% of rows.
    max_rows = len(key_sets) * (max(partitions, 10) + 1)
    top_counts = counts.orderBy(desc("rows"), "key").take(max_rows)
    total_rows = top_counts[0].rows if top_counts else 0
    threshold = max(total_rows * min(HOT_KEY_SHARE, 1 / partitions), MIN_SAMPLED_ROWS)
    hot_keys = [
        row for row in top_counts if row.key is not None and row.rows >= threshold
    ]
    return [
        [row.key for row in hot_keys if row.set == index]
        for index in range(len(key_sets))
    ]


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match each other."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
