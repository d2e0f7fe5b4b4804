"""Queries over the prediction service's request log."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.jobs.scoring import score_logged_requests
from ratemill.operators.features import build_features
from ratemill.operators.requests import (
    score_point_in_time,
    parse_bodies,
    get_valid_requests,
)
from ratemill.operators.traffic import (
    find_inconsistent_requests,
    rate_transitions,
    skew_by_caller,
)
from ratemill.schemas import NUMERIC_FEATURES
from ratemill.sources.datasets import DataFolder
from ratemill.sources.warehouse import Warehouse


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged request into its 16 features, or report why it cannot be scored."""
    return parse_bodies(_read_request_log(spark, data_dir).select("request_id", "body"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged request with the live model and return the responses."""
    warehouse = Warehouse.scratch(spark, "replies")
    table = "service.replies"
    model_file = DataFolder(spark, data_dir).model_file()
    score_logged_requests(
        _read_request_log(spark, data_dir), model_file, warehouse, table
    )
    return warehouse.read(table)


def score_requests_as_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the model that was serving when it was received."""
    scored_df = score_point_in_time(
        _read_request_log(spark, data_dir), DataFolder(spark, data_dir).models()
    )
    return scored_df.select(
        "request_id", "model_name", "pred_int_rate", "error"
    ).distinct()


def shadow_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how quotes for logged requests would change under the candidate model."""
    data = DataFolder(spark, data_dir)
    return rate_transitions(
        get_valid_requests(_read_request_log(spark, data_dir)),
        data.model(),
        data.model("candidate"),
    )


def request_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report features outside the stored loans' range per caller, e.g. terms sent in years."""
    features = build_features(DataFolder(spark, data_dir).loans())
    return skew_by_caller(
        get_valid_requests(_read_request_log(spark, data_dir)),
        features,
        NUMERIC_FEATURES,
    )


def check_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose caller-computed features are inconsistent with the feature formulas."""
    return find_inconsistent_requests(
        parse_bodies(_read_request_log(spark, data_dir))
    ).distinct()


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir, spread=True).requests()
