"""Logistic regression whose fitted model is a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.numbers import weighted_sum
from appvitals.workspace import materialize_with_aggregates

_L2_PENALTY = 1e-3


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a model of the boolean ``label_col`` and return a probability expression over the features.

    Iteratively reweighted least squares (IRLS) converges in a few passes and is deterministic, so the same
    examples give the same probabilities regardless of partitioning. If the examples contain fewer than two
    classes, the result is a constant: the smoothed base rate.
    """
    feature_array = F.array(*(feature.cast("double") for feature in features))
    training, (row_count, positive_count) = materialize_with_aggregates(
        examples.select(
            feature_array.alias("features"),
            F.col(label_col).cast("double").alias("label"),
        ),
        F.count("*"),
        F.count_if(F.col("label") == 1),
    )
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-8
    )
    model = estimator.fit(training.withColumn("features", array_to_vector("features")))
    return 1 / (
        1 + F.exp(-model.intercept - weighted_sum(features, model.coefficients))
    )
