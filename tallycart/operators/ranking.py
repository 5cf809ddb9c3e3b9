"""Sorting, exact ranks and running totals over groups too large for one task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    greatest,
    isnull,
    least,
    row_number,
    spark_partition_id,
    struct,
)

from tallycart.functions.money import zero_if_null
from tallycart.sources.scratch import materialize


def sort_with_salt(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort ``df`` by ``order_by``, avoiding skew from duplicate sort keys.

    Spark never splits equal sort keys across partitions. Using the source partition id as a
    tiebreaker allows it to.
    """
    return df.orderBy(*order_by, spark_partition_id())


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amount_col: str,
    by: Sequence[str] = (),
    rank_filter: Column | None = None,
) -> DataFrame:
    """Add ``position``, ``running_total``, ``group_rows`` and ``group_total`` within each group.

    ``position`` is the 1-based row number under ``order_by``, which should have no ties. The totals
    sum ``amount_col``, treating null as 0. Without ``by``, all rows form one group. ``rank_filter``
    is a predicate on ``position`` and ``group_rows`` that holds up to some position. Only matching
    rows are returned, and partitions after the last match are skipped.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned
    into roughly equal parts, which splits both large groups and long runs of equal amounts. Each
    partition is ranked independently and offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to give both consumers the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    partition_keys = ["_slice", *by]

    # These windows run over one row per range partition.
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*partition_keys)
        .agg(count("*").alias("rows"), F.sum(amount_col).alias("total"))
        .select(
            *partition_keys,
            zero_if_null(F.sum("rows").over(preceding_window)).alias("_earlier_rows"),
            zero_if_null(F.sum("total").over(preceding_window)).alias("_earlier_total"),
            F.sum("rows").over(group_window).alias("group_rows"),
            zero_if_null(F.sum("total").over(group_window)).alias("group_total"),
        )
    )

    # Each range partition is one file. Repartitioning by id stops two hashing to the same task.
    num_partitions = max(len(partitioned_df.inputFiles()), 1)
    if rank_filter is not None and num_partitions > 1:
        matching_partitions = offsets.withColumn(
            "position", col("_earlier_rows") + 1
        ).filter(rank_filter)
        partitioned_df = partitioned_df.filter(
            col("_slice") <= matching_partitions.agg(F.max("_slice")).first()[0]
        )

    # Union the offsets in as the first row of each window partition to avoid a join.
    is_data_row = isnull("_earlier_rows")
    partition_window = Window.partitionBy(*partition_keys).orderBy(
        is_data_row, *order_by
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def read_offset_row(name: str) -> Column:
        return first(name).over(running_window)

    ranked_df = (
        partitioned_df.unionByName(offsets, allowMissingColumns=True)
        .repartitionById(num_partitions, "_slice")
        .withColumns(
            {
                "position": read_offset_row("_earlier_rows")
                + row_number().over(partition_window)
                - 1,
                "running_total": read_offset_row("_earlier_total")
                + zero_if_null(F.sum(amount_col).over(running_window)),
                "group_rows": read_offset_row("group_rows"),
                "group_total": read_offset_row("group_total"),
            }
        )
        .filter(is_data_row if rank_filter is None else is_data_row & rank_filter)
    )
    return ranked_df.select(
        *df.columns, "position", "running_total", "group_rows", "group_total"
    )


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a group's preceding or following rows."""

    aggregate: Callable[[Column], Column]
    value: Column
    later: bool = False


_COMBINE = {
    F.sum: lambda a, b: zero_if_null(a) + zero_if_null(b),
    F.min: least,
    F.max: greatest,
}


def with_running_aggregates(
    df: DataFrame,
    by: str,
    block_col: str,
    order_by: str,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each ``by`` group, excluding the current row.

    ``block_col`` splits a group into contiguous ranges of ``order_by``. Each block is processed
    independently and joined with a summary of the other blocks, so no task holds a whole group.
    ``df`` is read twice. A sum over an empty frame is 0.
    """

    def aggregate_exclusive(
        spec: RunningAggregate,
        value: Column,
        partition_keys: Sequence[str],
        sort_key: str,
    ) -> Column:
        # Spark updates a growing window frame incrementally but recomputes a shrinking one per row.
        window = Window.partitionBy(*partition_keys).orderBy(
            desc(sort_key) if spec.later else sort_key
        )
        return spec.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    block_aggs = (
        spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items()
    )
    cross_block_aggs = [
        aggregate_exclusive(spec, col(name), [by], block_col).alias(name)
        for name, spec in aggregates.items()
    ]
    blocks = df.groupBy(by, block_col).agg(*block_aggs)
    blocks = blocks.select(by, block_col, struct(cross_block_aggs).alias("_far"))
    within_block_df = df.withColumns(
        {
            name: aggregate_exclusive(spec, spec.value, [by, block_col], order_by)
            for name, spec in aggregates.items()
        }
    )
    combined_aggs = {
        name: _COMBINE[spec.aggregate](col(name), col("_far")[name])
        for name, spec in aggregates.items()
    }
    return (
        within_block_df.join(blocks, [by, block_col])
        .withColumns(combined_aggs)
        .drop("_far")
    )
