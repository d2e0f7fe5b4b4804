"""Score a batch or streaming DataFrame with an ensemble, without a shuffle.

An ensemble could be written as nested CASE expressions, but from about a hundred splits the
generated method is too large for the JVM to compile. Arrow UDFs are then many times faster.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.errors import LayoutError
from ratemill.models.ensemble import Ensemble
from ratemill.models.routing import LeafRouter, feature_matrix
from ratemill.schemas import FEATURES


def model_inputs(df: DataFrame) -> dict[str, Column]:
    """Return the 16 feature columns cast to 32-bit floats, in model order.

    Raises `LayoutError` if any of them is missing from `df`.
    """
    missing_cols = [name for name in FEATURES if name not in df.columns]
    if missing_cols:
        raise LayoutError(
            f"the input lacks the feature columns {', '.join(missing_cols)}"
        )
    # Cast to double first: the JVM converts decimal to float via a string, but to double directly.
    return {name: F.expr(f"CAST(CAST({name} AS DOUBLE) AS FLOAT)") for name in FEATURES}


def make_rate_predictor(model: Ensemble) -> Callable[[Mapping[str, Column]], Column]:
    """Return a function that maps `model_inputs`, with any overrides, to the predicted rate."""
    router = LeafRouter(model)

    @F.arrow_udf("float")
    def predict_rate(*features: pa.Array) -> pa.Array:
        return pa.array(router.predict(feature_matrix(features)))

    return lambda inputs: predict_rate(*[inputs[name] for name in FEATURES])


def make_multi_model_predictor(
    models: Sequence[Ensemble],
) -> Callable[[Column, Mapping[str, Column]], Column]:
    """Like `make_rate_predictor`, but select each row's model by its index in `models`.

    The prediction is null if the index matches no model.
    """
    routers = [LeafRouter(model) for model in models]

    @F.arrow_udf("float")
    def predict_rate(model_indices: pa.Array, *features: pa.Array) -> pa.Array:
        rows = feature_matrix(features)
        rates = np.full(len(model_indices), np.nan, np.float32)
        for model_idx, router in enumerate(routers):
            row_mask = model_indices.to_numpy(zero_copy_only=False) == model_idx
            rates[row_mask] = router.predict(rows[row_mask])
        return pa.array(rates, mask=np.isnan(rates))

    return lambda model_idx, inputs: predict_rate(
        model_idx, *[inputs[name] for name in FEATURES]
    )


def score(
    features_df: DataFrame, model: Ensemble, output_col: str = "pred_int_rate"
) -> DataFrame:
    """Add the model's prediction as `output_col`. Null and NaN are treated as missing values."""
    return score_with_models(features_df, {output_col: model})


def score_with_models(
    features_df: DataFrame, models: Mapping[str, Ensemble]
) -> DataFrame:
    """Add one prediction column per model, serializing the features to Python only once."""
    inputs = model_inputs(features_df)
    return features_df.withColumns(
        {
            output_col: make_rate_predictor(model)(inputs)
            for output_col, model in models.items()
        }
    )
