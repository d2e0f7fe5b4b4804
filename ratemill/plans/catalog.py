"""Discovery of named queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratemill import plans

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public `(spark, data_dir) -> DataFrame` functions of all `queries` modules."""
    packages = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}.queries") for name in packages
    ]
    return dict(
        entry for module in modules for entry in inspect.getmembers(module, _is_query)
    )


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
