"""A versioned output store with atomic multi-table commits.

A job writes plain Parquet or CSV under a new version directory, then creates a small commit file
listing the directories of every table. Readers use the latest commit, so they never see partial
output from a failed job, and nothing is overwritten or deleted::

    <root>/v000002-1f3a9c07/<table>/part-*.parquet
    <root>/_commits/000000000002.json

Dashboards cannot read the commit log, so each committed CSV dataset is then moved to a stable
path, after the previous version is moved aside. If a move is interrupted, the next transaction
completes it::

    <root>/datasets/<table>/part-*.csv

A store supports only one writer at a time.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallycart.sources.csv_files import read_csv, write_csv
from tallycart.sources.files import (
    create_whole,
    exists,
    move,
    list_matching_names,
    read_last_matching_file,
)
from tallycart.sources.scratch import (
    ScratchDirectory,
    checkpoint_sorted,
    new_scratch_path,
)


class Store:
    """The tables under ``root``, as of the latest commit when the store is opened.

    If ``root`` is omitted, the store uses a new directory under the session's scratch root.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        commit_json = (
            read_last_matching_file(spark, f"{self.root}/_commits/*.json")
            if root
            else None
        )
        self._commit = (
            json.loads(commit_json)
            if commit_json
            else {"version": 0, "tables": {}, "notes": {}}
        )

    def __contains__(self, table: str) -> bool:
        return table in self._commit["tables"]

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._commit["version"]

    @property
    def tables(self) -> list[str]:
        """The names of the committed tables."""
        return sorted(self._commit["tables"])

    @property
    def notes(self) -> dict:
        """Commit metadata recorded by jobs, such as the ID of the last applied micro-batch."""
        return dict(self._commit["notes"])

    def paths(self, table: str) -> list[str]:
        """Return a table's data directories, for tools that read the files directly."""
        return self._paths(self._commit["tables"][table])

    def read(self, table: str) -> DataFrame:
        """Read the committed version of a table."""
        return self._read(self._commit["tables"][table])

    def unused_paths(self) -> list[str]:
        """List directories left by replaced tables and failed runs, for cleanup while no job runs."""
        referenced_paths = {path for table in self.tables for path in self.paths(table)}
        table_dirs = list_matching_names(self.spark, f"{self.root}/v[0-9]*-*/*")
        return sorted(
            {f"{self.root}/{version}/{table}" for version, table in table_dirs}
            - referenced_paths
        )

    @contextmanager
    def transaction(self, **notes) -> Iterator["Transaction"]:
        """Commit the block's writes and ``notes``, unless it raises or changes nothing."""
        self.place_datasets()
        txn = Transaction(self, dict(self._commit["tables"]))
        try:
            yield txn
        finally:
            txn.scratch.remove()
        commit = {
            **self._commit,
            "tables": txn.entries,
            "notes": {**self.notes, **notes},
        }
        if commit != self._commit:
            commit["version"] += 1
            commit_path = f"{self.root}/_commits/{commit['version']:012d}.json"
            create_whole(self.spark, commit_path, json.dumps(commit))
            self._commit = commit
            self.place_datasets()

    def dataset_path(self, table: str) -> str:
        """Return the stable path of a CSV dataset."""
        return f"{self.root}/datasets/{table}"

    def place_datasets(self) -> None:
        """Move committed CSV datasets to their stable paths, skipping those already moved."""
        for table, entry in self._commit["tables"].items():
            target_path = self.dataset_path(table)
            if (
                entry["format"] == "csv"
                and (source_path := self._paths(entry)[0]) != target_path
            ):
                if exists(self.spark, target_path):
                    move(self.spark, target_path, f"{source_path}.replaced")
                move(self.spark, source_path, target_path)

    def _paths(self, entry: dict) -> list[str]:
        paths = [f"{self.root}/{table_dir}" for table_dir in entry["folders"]]
        if entry["format"] == "csv" and not exists(self.spark, paths[0]):
            return [self.dataset_path(paths[0].rpartition("/")[2])]
        return paths

    def _read(self, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        if entry["format"] == "csv":
            return read_csv(self.spark, self._paths(entry), schema)
        return self.spark.read.schema(schema).parquet(*self._paths(entry))


class Transaction:
    """A set of table writes that are committed atomically.

    Each table can be written once. Each write returns a DataFrame backed by the files it wrote.
    """

    def __init__(self, store: Store, entries: dict):
        self.store = store
        self.entries = entries
        self.scratch = ScratchDirectory(store.spark)
        self._folder = f"v{store.version + 1:06d}-{uuid4().hex[:8]}"

    @property
    def folder(self) -> str:
        """The version directory that this transaction writes its tables to."""
        return f"{self.store.root}/{self._folder}"

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in scratch storage for the duration of the transaction."""
        return self.scratch.hold(df)

    def read(self, table: str) -> DataFrame:
        """Read a table including uncommitted writes, so it can be validated before the commit."""
        return self.store._read(self.entries[table])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, written as Parquet."""
        df.write.parquet(self._path(table))
        return self._record(table, df, "parquet", [])

    def replace_csv(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` as CSV with headers, preserving row order.

        The files are moved on commit, so read them through the store afterwards.
        """
        write_csv(df, self._path(table))
        return self._record(table, df, "csv", [])

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a Parquet table, creating the table if it does not exist."""
        df.write.parquet(self._path(table))
        return self._record(
            table, df, "parquet", self.entries.get(table, {}).get("folders", [])
        )

    def forget(self, table: str) -> None:
        """Drop a table from the commit without deleting its files."""
        self.entries.pop(table, None)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def _record(
        self, table: str, df: DataFrame, kind: str, earlier: list[str]
    ) -> DataFrame:
        table_dir = f"{self._folder}/{table}"
        new_entry = {
            "format": kind,
            "schema": df.schema.jsonValue(),
            "folders": [table_dir],
        }
        self.entries[table] = {**new_entry, "folders": [*earlier, table_dir]}
        return self.store._read(new_entry)


def publish(
    df: DataFrame, table: str, output_dir: str | None = None, as_csv: bool = False
) -> DataFrame:
    """Replace a table in the store at ``output_dir`` and return the written rows.

    For CSV, both the files and the returned DataFrame preserve row order without a second sort.
    """
    with Store(df.sparkSession, output_dir).transaction() as txn:
        if not as_csv:
            return txn.replace(table, df)
        df = checkpoint_sorted(df)
        txn.replace_csv(table, df)
        return df
