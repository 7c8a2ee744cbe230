"""Linear models trained with Spark MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

# Minimal regularisation to keep the fit well defined with constant features or perfect separation.
_RIDGE_PENALTY = 1e-3
# Floating-point sums vary slightly with partitioning. Rounding makes fits reproducible.
_COEFFICIENT_DECIMALS = 6


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column, weight: Column
) -> Column:
    """Fit weighted least squares without an intercept in one pass and return the prediction."""
    estimator = GeneralizedLinearRegression(
        fitIntercept=False, weightCol="weight", regParam=_RIDGE_PENALTY
    )
    return _fit_linear_predictor(estimator, train_df, features, label, weight)


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression in a few passes and return the positive-class probability."""
    estimator = GeneralizedLinearRegression(family="binomial", regParam=_RIDGE_PENALTY)
    return 1 / (
        1 + exp(-_fit_linear_predictor(estimator, train_df, features, label, lit(1.0)))
    )


def _fit_linear_predictor(
    estimator: Estimator,
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
) -> Column:
    model = estimator.fit(
        train_df.select(
            array_to_vector(array(*features).cast("array<double>")).alias("features"),
            label.cast("double").alias("label"),
            weight.alias("weight"),
        )
    )
    terms = (
        round(float(coefficient), _COEFFICIENT_DECIMALS) * feature
        for coefficient, feature in zip(model.coefficients.toArray(), features)
    )
    return sum(terms, lit(round(model.intercept, _COEFFICIENT_DECIMALS)))
