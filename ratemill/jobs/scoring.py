"""Score data from outside the foundation table: CSV exports and logged requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.errors import LoadError
from ratemill.models.ensemble import Ensemble
from ratemill.models.scoring import score
from ratemill.operators.requests import score_requests
from ratemill.schemas import FEATURES, NUMERIC_FEATURES
from ratemill.sources.csv_files import infer_types, read_csv
from ratemill.sources.model_store import read_model
from ratemill.sources.warehouse import Warehouse


def read_feature_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported features, taking column names from the header and inferring types.

    Raises `LoadError` if a feature is inferred as a string. To keep the schema stable across
    exports, numeric features are always doubles and IDs are always strings, even when their values
    look like integers.
    """
    raw_df = read_csv(spark, folder)
    dtypes = infer_types(raw_df)
    if non_numeric := [name for name in FEATURES if dtypes.get(name) == "string"]:
        raise LoadError(
            f"{folder}: not all values of {', '.join(non_numeric)} are numbers"
        )
    dtypes |= dict.fromkeys(NUMERIC_FEATURES, "double") | {"uuid": "string"}
    return raw_df.select(
        *[F.col(f"`{name}`").cast(dtypes[name]) for name in raw_df.columns]
    )


def score_export(
    folder: str, model: Ensemble, warehouse: Warehouse, table: str
) -> None:
    """Overwrite `table` with the exported features in `folder` and their predictions."""
    warehouse.overwrite(
        score(read_feature_export(warehouse.spark, folder), model), table
    )


def score_logged_requests(
    requests: DataFrame, model_path: str, warehouse: Warehouse, table: str
) -> None:
    """Overwrite `table` with one response per logged request: a predicted rate or an error."""
    responses = score_requests(requests, read_model(warehouse.spark, model_path))
    warehouse.overwrite(
        responses.select("request_id", "pred_int_rate", "reply", "error"), table
    )
