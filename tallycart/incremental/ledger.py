"""The current state of every order, kept up to date from the change feed."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from tallycart.incremental.keyed_table import KeyedTable
from tallycart.plans.frames import deduplicate_orders
from tallycart.sources.schemas import ORDERS
from tallycart.sources.store import Store, Transaction

ORDER_COLUMNS = tuple(ORDERS.names[1:])
LEDGER_TABLE = "orders"


class MergeResult(NamedTuple):
    """The result of merging a batch of changes."""

    # The ``order_id`` of each inserted, updated or deleted order.
    touched: DataFrame
    # Those orders before the merge, excluding inserts.
    before: DataFrame
    # Those orders after the merge, excluding deletes.
    after: DataFrame


def _version() -> Column:
    """Return the ordering key for changes: ``changed_at``, with ``change_id`` as tiebreaker."""
    return struct("changed_at", "change_id")


def get_latest_changes(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest change per order. Any ``op`` other than ``delete`` is a full-row upsert."""
    change = struct(
        *columns, "changed_at", "change_id", (col("op") == "delete").alias("deleted")
    )
    latest = feed.groupBy("order_id").agg(max_by(change, _version()).alias("winner"))
    return latest.select("order_id", "winner.*")


def split_into_arrival_batches(feed: DataFrame, batches: int) -> list[DataFrame]:
    """Split the feed into ``batches`` equal intervals of ``received_at``, earliest first."""
    if batches < 1:
        raise ValueError("the feed needs at least one batch")
    if batches == 1:
        return [feed]
    arrival = col("received_at")
    min_ts, max_ts = feed.agg(
        unix_micros(F.min(arrival)), unix_micros(F.max(arrival))
    ).first()
    if min_ts is None:
        return []
    split_points = [
        min_ts + (max_ts + 1 - min_ts) * i // batches for i in range(batches + 1)
    ]
    bounds = [timestamp_micros(lit(micros)) for micros in split_points]
    return [
        feed.filter((arrival >= start) & (arrival < end))
        for start, end in pairwise(bounds)
    ]


class OrderLedger:
    """A table of current orders, storing the requested ``columns`` and the last applied change.

    Deleted orders are kept as tombstones so that a late-arriving older change cannot restore them.
    This makes merges idempotent and independent of arrival order and batch boundaries.
    """

    def __init__(self, store: Store, columns: Sequence[str] = ORDER_COLUMNS):
        self._table = KeyedTable(store, LEDGER_TABLE, "order_id")
        self._columns = list(columns)

    def exists(self) -> bool:
        """Check whether any orders or changes have been committed."""
        return self._table.exists()

    def start(self, txn: Transaction, orders: DataFrame) -> DataFrame:
        """Write and return the deduplicated initial orders. Any change supersedes these rows."""
        initial_metadata = {
            "changed_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("long"),
            "deleted": lit(False),
        }
        self._table.write(
            txn,
            deduplicate_orders(orders, *self._columns).withColumns(initial_metadata),
        )
        return self._live(txn.read(LEDGER_TABLE))

    def orders(self) -> DataFrame:
        """Return the non-deleted orders as of the last commit."""
        return self._live(self._table.read())

    def merge(self, txn: Transaction, feed: DataFrame) -> MergeResult | None:
        """Apply changes newer than the stored rows. If none are, skip the write and return None."""
        updates = txn.hold(get_latest_changes(feed, self._columns))
        existing = (
            txn.hold(self._table.read(updates)) if self.exists() else updates.limit(0)
        )
        applied = existing.select(
            col("order_id").alias("id"), _version().alias("applied")
        )
        is_stale = (col("order_id") == col("id")) & (_version() <= col("applied"))
        updates = txn.hold(updates.join(applied, is_stale, "left_anti"))
        if updates.isEmpty():
            return None
        changed_ids = updates.select("order_id")
        before = existing.join(changed_ids, "order_id", "left_semi")
        self._table.write(txn, updates)
        return MergeResult(changed_ids, self._live(before), self._live(updates))

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("deleted")).select("order_id", *self._columns)
