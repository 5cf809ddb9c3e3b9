"""Order version history with validity periods (SCD Type 2).

The store keeps each order's change log alongside its versions. Each batch rebuilds the versions of
the affected orders from their full change log, so a late-arriving change corrects the adjacent
validity periods.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from tallycart.incremental.keyed_table import KeyedTable
from tallycart.incremental.ledger import ORDER_COLUMNS, split_into_arrival_batches
from tallycart.operators.ranking import RunningAggregate, with_running_aggregates
from tallycart.plans.frames import deduplicate_orders
from tallycart.session import run_concurrently
from tallycart.sources.shop import open_shop
from tallycart.sources.store import Store, Transaction

CHANGES_TABLE = "order_changes"
VERSIONS_TABLE = "order_versions"
# Sort each order's changes in blocks of this many seconds, so no single task needs all of them.
BLOCK_SECONDS = 3600


def order_version_history(
    orders: DataFrame, feed: DataFrame, store: Store, batches: int = 1
) -> DataFrame:
    """Merge the change feed into the stored history, one batch per commit, and return the history.

    Each version is a non-deleted state of an order. Versions are numbered from 1 and are valid from
    ``valid_from`` (null for the initial row) until ``valid_to`` (null for the current version).
    For changes with the same timestamp, only the highest ``change_id`` applies. No-op changes do
    not create a version.
    """
    changes = KeyedTable(store, CHANGES_TABLE, "order_id", row_id="change_id")
    versions = KeyedTable(store, VERSIONS_TABLE, "order_id", row_id="version")
    if not versions.exists():
        with store.transaction() as txn:
            null_cols = (lit(None).cast(dtype) for dtype in ("long", "timestamp"))
            snapshot = deduplicate_orders(orders, struct(*ORDER_COLUMNS)).select(
                "*", *null_cols
            )
            changes.write(
                txn, snapshot.toDF("order_id", "state", "change_id", "changed_at")
            )
            defaults = {"earlier": lit(0), "valid_to": col("changed_at")}
            versions.write(
                txn, _periods_to_versions(txn.read(CHANGES_TABLE).withColumns(defaults))
            )

    state = when(col("op") != "delete", struct(*ORDER_COLUMNS)).alias("state")
    for batch in split_into_arrival_batches(feed, batches):
        with store.transaction() as txn:
            incoming = batch.select("order_id", state, "change_id", "changed_at")
            existing = txn.hold(changes.read(incoming))
            merged = txn.hold(existing.union(incoming).distinct())
            if merged.count() > existing.count():
                rebuilt = _periods_to_versions(_build_validity_periods(txn, merged))
                writes = (
                    partial(changes.write, txn, merged),
                    partial(
                        versions.write,
                        txn,
                        rebuilt,
                        merged.select("order_id").distinct(),
                    ),
                )
                run_concurrently(store.spark, writes)
    return versions.read()


def orders_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the orders as of ``timestamp``, including changes at that exact time."""
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    not_expired = isnull("valid_to") | (col("valid_to") > timestamp)
    return history.filter(has_started & not_expired).select("order_id", *ORDER_COLUMNS)


def _build_validity_periods(txn: Transaction, changes: DataFrame) -> DataFrame:
    """Drop no-op changes, then add the prior version count (``earlier``) and ``valid_to``."""
    block = coalesce(floor(unix_seconds("changed_at") / BLOCK_SECONDS), lit(-(2**63)))
    window_cols = ("order_id", "block", "changed_at")
    states = changes.groupBy("order_id", block.alias("block"), "changed_at").agg(
        F.max(struct("change_id", "state"))["state"].alias("state")
    )
    previous = RunningAggregate(F.max, struct("changed_at", "state"))
    state_changes = txn.hold(
        with_running_aggregates(states, *window_cols, previous=previous)
        .filter(~col("state").eqNullSafe(col("previous.state")))
        .drop("previous")
    )
    num_prior = RunningAggregate(F.sum, isnotnull("state").cast("int"))
    valid_to = RunningAggregate(F.min, col("changed_at"), later=True)
    return with_running_aggregates(
        state_changes, *window_cols, earlier=num_prior, valid_to=valid_to
    )


def _periods_to_versions(periods: DataFrame) -> DataFrame:
    return periods.filter(isnotnull("state")).select(
        "order_id",
        (col("earlier") + 1).cast("int").alias("version"),
        col("changed_at").alias("valid_from"),
        "valid_to",
        "state.*",
    )


def run_order_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
    as_of: str = "",
) -> DataFrame:
    """Maintain the full order version history so that past reports can be reproduced.

    If ``as_of`` is set (an ISO timestamp, UTC by default), return the order snapshot at that time.
    """
    shop = open_shop(spark, data_dir)
    history = order_version_history(
        shop.orders, shop.order_feed, Store(spark, output_dir), batches
    )
    if not as_of:
        return history
    timestamp = datetime.fromisoformat(as_of)
    return orders_as_of(history, timestamp.replace(tzinfo=timestamp.tzinfo or UTC))
