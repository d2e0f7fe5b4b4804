"""Drift queries that use the first source as the baseline and the second as the current data."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.jobs.training import run_adversarial_validation
from ratemill.operators.drift import (
    category_shifts,
    ks_distances,
    population_stability_index,
)
from ratemill.operators.features import build_features
from ratemill.schemas import FEATURES, NUMERIC_FEATURES
from ratemill.sources.datasets import DataFolder


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of each numeric feature over baseline deciles."""
    baseline, current = map(
        build_features, DataFolder(spark, data_dir).sources().values()
    )
    return population_stability_index(baseline, current, NUMERIC_FEATURES)


def feature_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic for each feature."""
    baseline, current = map(
        build_features, DataFolder(spark, data_dir).sources().values()
    )
    return ks_distances(baseline, current, FEATURES)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values that appeared, disappeared or shifted in frequency."""
    baseline, current = DataFolder(spark, data_dir).sources().values()
    return category_shifts(
        baseline, current, ("term", "sub_grade", "home_ownership", "purpose")
    )


def source_drift_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's probability of coming from the second source, using only its features."""
    scored = run_adversarial_validation(DataFolder(spark, data_dir).loans(), "loan_2")
    return scored.withColumnRenamed("probability", "p_source_2")
