"""A merge-on-read table that supports upserts and deletes by key without a full rewrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallycart.operators.joins import lookup
from tallycart.operators.key_ranges import cluster_by_keys, build_key_range_filter
from tallycart.operators.sizes import (
    fits_broadcast,
    input_bytes,
    estimate_partition_count,
)
from tallycart.sources.store import Store, Transaction

# Compact the patches into one once there are this many patch directories.
MAX_PATCH_FOLDERS = 12
# Compact them into the base table instead if they have reached this fraction of its size.
FOLD_AT_SHARE = 0.2


class KeyedTable:
    """A base table plus patches. The latest patch for a key contains all of that key's rows.

    Changes are scattered across the table, so copy-on-write would rewrite nearly every file,
    whereas a patch writes only the changed rows. Files are sorted by key, so reading a subset of
    keys scans only the ranges that contain them.

    If the number of rows per key is unbounded, pass a ``row_id`` column to split skewed keys.
    """

    def __init__(self, store: Store, name: str, key: str, row_id: str | None = None):
        self._store = store
        self._name = name
        self._patches = f"{name}_patches"
        self._key = key
        self._row_id = [row_id] if row_id else []

    def exists(self) -> bool:
        """Check whether the table has been committed."""
        return self._name in self._store

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the committed rows, optionally filtered to ``keys``."""
        keys = None if keys is None else keys.select(self._key)
        range_filter = None if keys is None else build_key_range_filter(keys, self._key)

        def read_filtered(table: str) -> DataFrame:
            df = self._store.read(table)
            return (
                df if keys is None else self._sift(range_filter(df), keys, "left_semi")
            )

        if self._patches not in self._store:
            return read_filtered(self._name)
        patches = read_filtered(self._patches)
        if len(self._store.paths(self._patches)) > 1:
            patches = self._latest(patches)
        return self._overlay(read_filtered(self._name), patches)

    def write(
        self, txn: Transaction, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows per key, and delete keys found only in ``cleared``."""
        if not self.exists():
            txn.replace(self._name, self._in_key_order(df))
            return
        patch = df.withColumn("_is_row", lit(True))
        if cleared is not None:
            patch = patch.unionByName(
                cleared.select(self._key), allowMissingColumns=True
            )
        patch = patch.withColumn("_version", lit(self._store.version + 1).cast("long"))

        patch_dirs = (
            self._store.paths(self._patches) if self._patches in self._store else []
        )
        if len(patch_dirs) < MAX_PATCH_FOLDERS:
            txn.append(self._patches, patch.sortWithinPartitions(self._key))
            return
        base = self._store.read(self._name)
        existing_patches = self._store.read(self._patches)
        merged = self._latest(txn.hold(existing_patches.unionByName(patch)))
        if input_bytes(existing_patches) < FOLD_AT_SHARE * input_bytes(base):
            txn.replace(self._patches, self._in_key_order(merged))
        else:
            txn.replace(self._name, self._in_key_order(self._overlay(base, merged)))
            txn.forget(self._patches)

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        return cluster_by_keys(df, self._key, *self._row_id)

    def _sift(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        if self._row_id:
            filtered = lookup(
                df, keys.distinct(), keys.columns, how, spread_by=self._row_id
            )
        else:
            if not fits_broadcast(keys) and (
                num_partitions := estimate_partition_count(df, keys)
            ):
                df, keys = [
                    side.repartition(num_partitions, *keys.columns)
                    for side in (df, keys)
                ]
            filtered = df.join(keys, keys.columns, how)
        return filtered.select(df.columns)

    def _latest(self, patches: DataFrame) -> DataFrame:
        latest_versions = patches.groupBy(self._key).agg(
            F.max("_version").alias("_version")
        )
        return self._sift(patches, latest_versions, "left_semi")

    def _overlay(self, base: DataFrame, patches: DataFrame) -> DataFrame:
        unchanged = self._sift(base, patches.select(self._key), "left_anti")
        return unchanged.union(patches.filter("_is_row").select(base.columns))
