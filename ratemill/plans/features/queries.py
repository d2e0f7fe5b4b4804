"""Queries that derive model features from the loans' string columns."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ratemill.jobs.foundation import validate_loans
from ratemill.operators.features import build_features, parse_numbers
from ratemill.schemas import PURPOSE_PATTERNS
from ratemill.sources.datasets import DataFolder
from ratemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def parse_loan_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each loan's amount, term and income as exact decimals; null if not numeric."""
    return parse_numbers(DataFolder(spark, data_dir).loans())


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 16 model features for each loan."""
    return build_features(DataFolder(spark, data_dir).loans())


def loan_features_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, matching purposes by substring so `debt_consolidation` counts as `debt`."""
    substring_patterns = {name: f"%{word}%" for name, word in PURPOSE_PATTERNS.items()}
    return build_features(
        DataFolder(spark, data_dir).loans(), purpose_patterns=substring_patterns
    )
