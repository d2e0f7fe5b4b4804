"""Ridge regression of the interest rate on standardized features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratemill.operators.moments import pairwise_moments
from ratemill.schemas import FEATURES

_COEFFICIENT_SCHEMA = "feature string, center double, spread double, weight double"


def fit_ridge(examples_df: DataFrame, l2_penalty: float = 0.01) -> DataFrame:
    """Fit a ridge regression and return its coefficients.

    The result has each feature's mean (`center`), standard deviation (`spread`) and `weight`, plus
    an `intercept` row. It is empty if no example has an interest rate.

    The weights minimize the mean squared error plus `l2_penalty` times their sum of squares. Nulls
    are mean-imputed and so add nothing to the centered cross products, which allows the full
    16 x 16 system to be built from the pairwise moments in a single pass.
    """
    spark = examples_df.sparkSession
    variables = (*FEATURES, "int_rate")
    moments = pairwise_moments(
        examples_df.dropna(subset="int_rate"), variables
    ).collect()
    if not moments:
        return spark.createDataFrame([], _COEFFICIENT_SCHEMA)

    means = np.zeros(len(variables))
    has_variance = np.zeros(len(variables), bool)
    for diagonal in (pair for pair in moments if pair.a == pair.b):
        means[diagonal.a], has_variance[diagonal.a] = diagonal.mean_a, diagonal.varies
    row_count = max(pair.rows for pair in moments)
    covariance = np.zeros((len(variables), len(variables)))
    for pair in moments:
        mean_correction = (pair.mean_a - means[pair.a]) * (pair.mean_b - means[pair.b])
        covariance[pair.a, pair.b] = (
            pair.products + pair.rows * mean_correction
        ) / row_count
    covariance = (covariance + np.triu(covariance, 1).T) * np.outer(
        has_variance, has_variance
    )

    stddevs = np.sqrt(covariance.diagonal()[:-1])
    scale = np.where(stddevs > 0, stddevs, 1)
    system = covariance[:-1, :-1] / np.outer(scale, scale) + l2_penalty * np.eye(
        len(FEATURES)
    )
    weights = np.linalg.solve(system, covariance[:-1, -1] / scale)
    coefficients = {
        "feature": [*FEATURES, "intercept"],
        "center": [*means[:-1], None],
        "spread": [*stddevs, None],
        "weight": [*weights, means[-1]],
    }
    return spark.createDataFrame(pa.table(coefficients), _COEFFICIENT_SCHEMA)
