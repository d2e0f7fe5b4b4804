"""Queries that inspect the live model and explain its predictions."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.models.insight import count_rows_per_leaf, compute_partial_dependence
from ratemill.models.resampling import shuffled_errors
from ratemill.models.shapley import explain
from ratemill.operators.features import build_features
from ratemill.schemas import COUNT_FEATURES
from ratemill.sources.datasets import DataFolder

GRIDS = {
    "loan_amnt": (5000, 10000, 20000, 40000),
    "term": (36, 60),
    "annual_inc": (25000, 50000, 100000, 200000),
    "debt_inc_ratio": (0.02, 0.05, 0.1, 0.2),
    "cc_rating": (100, 230, 330, 430, 530, 630, 730),
}


def leaf_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of loans across tree leaves with that of the training data."""
    data = DataFolder(spark, data_dir)
    return count_rows_per_leaf(build_features(data.loans()), data.model())


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each predicted rate into Shapley values for the 16 features."""
    data = DataFolder(spark, data_dir)
    return explain(build_features(data.loans()), data.model()).drop(*COUNT_FEATURES)


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean prediction with one feature at a time fixed to each of its grid values."""
    data = DataFolder(spark, data_dir)
    return compute_partial_dependence(build_features(data.loans()), data.model(), GRIDS)


def permutation_importance(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Measure the increase in error when each feature's values are permuted across loans."""
    data = DataFolder(spark, data_dir)
    loans = data.loans()
    return shuffled_errors(build_features(loans), loans, data.model(), seed)
