"""Model persistence: JSON files and a registry table of name, JSON and serving start time."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.errors import ModelError
from ratemill.models.ensemble import Ensemble
from ratemill.sources.files import SharedPath

# Models are shipped to every scoring task, so the registry is processed in bounded groups.
MAX_GROUP_MODELS = 16
MAX_GROUP_BYTES = 32 << 20


@dataclass(frozen=True)
class RegisteredModel:
    """A registry entry with either a parsed `model` or a validation error in `problem`."""

    name: str
    serving_from_micros: int | None
    model: Ensemble | None = None
    problem: str | None = None


def iter_model_groups(registry_df: DataFrame) -> Iterator[list[RegisteredModel]]:
    """Validate all registered models and yield them in groups, ordered by serving start time.

    A group closes once it reaches `MAX_GROUP_MODELS` models or `MAX_GROUP_BYTES` of JSON, so there
    is no limit on the total number of models or the size of a single model.
    """
    sorted_df = _select_registry_columns(registry_df).orderBy("since", "model_name")
    group, group_bytes = [], 0
    for name, serving_from_micros, model_json in sorted_df.toLocalIterator():
        if len(group) == MAX_GROUP_MODELS or group_bytes >= MAX_GROUP_BYTES:
            yield group
            group, group_bytes = [], 0
        group.append(_parse_registered_model(name, serving_from_micros, model_json))
        group_bytes += len(model_json or "")
    if group:
        yield group


def load_model(registry_df: DataFrame, name: str) -> Ensemble:
    """Load a model by name, raising `ModelError` if it is missing, duplicated or invalid."""
    matching_df = _select_registry_columns(
        registry_df.filter(F.col("model_name") == name)
    )
    matches = [_parse_registered_model(*row) for row in matching_df.collect()]
    if len(matches) != 1:
        raise ModelError(f"expected one model named {name!r}, found {len(matches)}")
    if matches[0].model is None:
        raise ModelError(f"model {name!r} is unusable: {matches[0].problem}")
    return matches[0].model


def read_model(spark: SparkSession, path: str) -> Ensemble:
    """Read a model from a JSON file, raising `ModelError` if it is missing or invalid."""
    model_file = SharedPath(spark, path)
    if not model_file.exists():
        raise ModelError(f"there is no model at {path}")
    return Ensemble.from_json(model_file.read_text())


def write_model(spark: SparkSession, model: Ensemble, path: str) -> str:
    """Write `model` to a JSON file and return its path."""
    SharedPath(spark, path).write_text(model.to_json())
    return path


def _select_registry_columns(registry_df: DataFrame) -> DataFrame:
    return registry_df.select(
        "model_name", F.unix_micros("serving_from").alias("since"), "model_json"
    )


def _parse_registered_model(
    name: str, serving_from_micros: int | None, model_json: str | None
) -> RegisteredModel:
    try:
        return RegisteredModel(
            name, serving_from_micros, model=Ensemble.from_json(model_json or "")
        )
    except ModelError as exc:
        return RegisteredModel(name, serving_from_micros, problem=str(exc))
