"""Generalised linear models, fitted by MLlib and applied as plain column expressions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asinh, coalesce, exp, least, lit

from tallycart.functions.money import as_double
from tallycart.sources.scratch import materialize

Features = Mapping[str, Column]

# L2 penalty for binomial and Poisson fits. Added to the summed loss, so it weakens with more data.
RIDGE_PENALTY = 1.0
# Gaussian fits use a lasso penalty that zeroes out effects below this many standard errors.
LASSO_STANDARD_ERRORS = 1.5


@dataclass(frozen=True)
class LinearModel:
    """A ``binomial`` (logit link), ``poisson`` (log link) or ``gaussian`` model."""

    family: str
    intercept: float
    weights: Mapping[str, float]

    def predict(self, features: Features) -> Column:
        """Return the expected label, always finite. Null features count as 0, as in training."""
        terms = (
            _to_numeric_feature(features[name]) * weight
            for name, weight in self.weights.items()
        )
        score = sum(terms, lit(self.intercept))
        if self.family == "gaussian":
            return score
        exp_score = exp(least(score, lit(50.0)))
        return exp_score / (1 + exp_score) if self.family == "binomial" else exp_score


def _to_numeric_feature(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))


def fit(
    train_df: DataFrame,
    features: Features,
    label: Column,
    family: str,
    exposure: Column | None = None,
) -> LinearModel:
    """Fit a model of the label or, given a positive ``exposure``, of its rate per unit of exposure.

    Regularisation limits overfitting on small training sets. Falls back to an intercept-only model
    of the mean only if the data is empty, the label is constant or all features are constant.
    """
    weight = lit(1.0) if exposure is None else exposure
    feature_cols = (
        _to_numeric_feature(value).alias(name) for name, value in features.items()
    )
    prepared_df = materialize(
        train_df.select(
            *feature_cols,
            weight.alias("weight"),
            (_to_numeric_feature(label) / weight).alias("label"),
        )
    )
    stat_exprs = ("sum(weight)", "sum(weight * label)", "stddev_pop(label)")
    varies_exprs = (f"max({name}) > min({name})" for name in ("label", *features))
    weight_sum, label_sum, label_stddev, label_varies, *feature_varies = (
        prepared_df.selectExpr(*stat_exprs, *varies_exprs).first()
    )
    selected_features = [
        name for name, varies in zip(features, feature_varies, strict=True) if varies
    ]
    if not (selected_features and label_varies):
        return LinearModel(
            family,
            _smoothed_link_of_mean(family, label_sum or 0.0, weight_sum or 0.0),
            {},
        )

    if family == "gaussian":
        standard_error = label_stddev / math.sqrt(weight_sum)
        estimator = LinearRegression(
            elasticNetParam=1.0, regParam=LASSO_STANDARD_ERRORS * standard_error
        )
    else:
        estimator = GeneralizedLinearRegression(
            family=family, regParam=RIDGE_PENALTY / weight_sum, tol=1e-3
        )
    vectors = prepared_df.withColumn(
        "features", array_to_vector(array(*selected_features))
    )
    model = estimator.setWeightCol("weight").fit(vectors)
    coefficients = zip(
        selected_features, model.coefficients.toArray().tolist(), strict=True
    )
    return LinearModel(
        family, model.intercept, {name: value for name, value in coefficients if value}
    )


def _smoothed_link_of_mean(family: str, label_sum: float, weight_sum: float) -> float:
    """Return the mean on the link scale. Rates get a pseudocount of 0.5 to keep them above zero."""
    if family == "gaussian":
        return label_sum / max(weight_sum, 1)
    mean = (label_sum + 0.5) / (weight_sum + 1)
    return math.log(mean / (1 - mean) if family == "binomial" else mean)


def dampen_outliers(value: Column | str, scale: float) -> Column:
    """Apply an asinh transform that is roughly linear up to ``scale`` and logarithmic beyond it.

    This limits the influence of outliers on a fit without clipping values or changing their order.
    """
    return scale * asinh(as_double(value) / scale)
