"""Incremental updates of stored totals from additions and retractions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def sum_measures_by_key(
    keys: Sequence[str],
    measures: Sequence[str],
    *dfs: DataFrame,
    minus: DataFrame | None = None
) -> DataFrame:
    """Sum each measure by key across ``dfs``, subtracting the values in ``minus``."""
    combined = dfs[0].select(*keys, *measures)
    for df in dfs[1:]:
        combined = combined.union(df.select(*keys, *measures))
    if minus is not None:
        combined = combined.union(
            minus.select(*keys, *(-col(name) for name in measures))
        )
    # Spark widens decimal precision on every sum, so cast to keep the stored schema stable.
    output_types = {
        n: "decimal(28,2)" if dtype.startswith("decimal") else "long"
        for n, dtype in combined.dtypes
    }
    return combined.groupBy(*keys).agg(
        *(F.sum(name).cast(output_types[name]).alias(name) for name in measures)
    )
