"""Exact distinct counts of integer ids, using bitmaps to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr, shiftright

from tallycart.functions.money import sum_or_zero


def count_ids(
    rows: DataFrame, id_column: str, by: Sequence[Column | str] = (), **totals: Column
) -> DataFrame:
    """Count the distinct non-null ids per group as ``ids``, along with the additive ``totals``.

    ``count_distinct`` shuffles one row per id. This packs each range of 64 possible ids into one
    64-bit bitmap instead. The shuffle is up to 64 times smaller for sequential ids, and no larger
    for sparse ones.
    """
    bit_mask = expr(f"shiftleft(1L, int(`{id_column}` & 63))")
    bitmaps = rows.groupBy(*by, shiftright(id_column, 6)).agg(
        bit_or(bit_mask).alias("seen"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return bitmaps.groupBy(*bitmaps.columns[: len(by)]).agg(
        *(F.sum(name).alias(name) for name in totals),
        sum_or_zero(bit_count("seen")).alias("ids"),
    )
