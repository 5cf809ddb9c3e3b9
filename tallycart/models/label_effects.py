"""Out-of-fold target encoding: each category's deviation from the global target mean.

Encodings are stored in a DataFrame and joined back, so high-cardinality columns are supported.
Each row is encoded from its category's targets in the other folds to prevent target leakage.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, log, pmod, sequence, when, xxhash64

from tallycart.functions.money import zero_if_null
from tallycart.operators.joins import lookup
from tallycart.sources.scratch import materialize

NUM_FOLDS = 5
# Prior weight, in units of exposure, for smoothing a category's rate towards the global rate.
PRIOR_EXPOSURE = 20

_LINK_FUNCTIONS = {
    "binomial": lambda p: log(p / (1 - p)),
    "poisson": log,
    "gaussian": lambda mean: mean,
}


class TargetEncoder:
    """Encode each value of ``column``, including null, as its effect on each of the ``outcomes``.

    Training rows contribute only to their non-null outcomes and are assigned to folds by hashing
    ``row_id``. An effect is the difference from the global rate on the link scale of ``family``.
    """

    def __init__(
        self,
        train_df: DataFrame,
        column: str,
        row_id: str,
        family: str,
        outcomes: Mapping[str, Column],
        exposure: Column | float = 1.0,
    ):
        self._names = list(outcomes)
        self._row_id = row_id
        self._keys = {
            "_label": xxhash64(column),
            "_fold": pmod(F.hash(row_id), lit(NUM_FOLDS)),
        }

        def build_sums(name: str, outcome: Column) -> list[Column]:
            weight = when(outcome.isNotNull(), exposure)
            return [
                F.sum(outcome.cast("double")).alias(name),
                F.sum(weight).alias(f"{name}_size"),
            ]

        fold_stats = train_df.withColumns(self._keys).groupBy(*self._keys)
        fold_stats = materialize(
            fold_stats.agg(*(c for pair in outcomes.items() for c in build_sums(*pair)))
        )
        global_stats = fold_stats.agg(
            *(zero_if_null(F.sum(c)).alias(c) for c in fold_stats.columns[2:])
        ).first()

        def sum_out_of_fold(name: str) -> Column:
            return zero_if_null(
                F.sum(name).over(Window.partitionBy("_label"))
            ) - zero_if_null(name)

        def compute_effect(name: str) -> Column:
            global_rate = lit(
                (global_stats[name] + 0.5) / (global_stats[f"{name}_size"] + 1)
            )
            total = sum_out_of_fold(name) + PRIOR_EXPOSURE * global_rate
            rate = total / (sum_out_of_fold(f"{name}_size") + PRIOR_EXPOSURE)
            return (
                _LINK_FUNCTIONS[family](rate) - _LINK_FUNCTIONS[family](global_rate)
            ).alias(name)

        all_folds = explode(sequence(lit(0), lit(NUM_FOLDS - 1)))
        grid = fold_stats.select("_label").distinct().withColumn("_fold", all_folds)
        self._effects = materialize(
            grid.join(fold_stats, [*self._keys], "left").select(
                *self._keys, *map(compute_effect, outcomes)
            )
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add an encoded column to ``df`` for each outcome. Unseen categories are encoded as 0."""
        join_keys = list(self._keys)
        keyed = df.withColumns(self._keys)
        joined = lookup(
            keyed, self._effects, join_keys, "left", spread_by=[self._row_id]
        )
        return joined.drop(*join_keys).fillna(0.0, self._names)
