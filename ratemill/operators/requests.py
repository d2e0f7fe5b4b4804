"""Parse, validate and score JSON requests to the prediction service.

All transformations are row-wise, so they run unchanged on batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.models.ensemble import Ensemble
from ratemill.models.scoring import model_inputs, score, make_multi_model_predictor
from ratemill.operators.frames import with_optimizer_barrier, union_all
from ratemill.schemas import FEATURES
from ratemill.sources.model_store import RegisteredModel, iter_model_groups

REQUEST_ERRORS = ("not_object", "missing_feature", "bad_value")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Replace `body` with the 16 features and an `error` column. Features are null on error.

    Nearly all bodies need only one typed parse. The rest are reparsed to distinguish a missing
    key from a null, and a type mismatch from malformed JSON.
    """
    body, payload = F.col("body"), F.col("sent")
    schema = ", ".join(f"{name} double" for name in FEATURES) + ", misfit string"
    values = F.array(*[f"sent.{name}" for name in FEATURES])
    # Spark's parser stops after the first JSON value, so it cannot detect trailing content.
    ends_at_first_brace = body.rlike(r"\A[^}]*+}\z")
    is_fast_path = (
        payload["misfit"].isNull() & ends_at_first_brace & ~F.exists(values, F.isnull)
    )
    error = F.when(
        ~is_fast_path, _classify_body_error(body, payload["misfit"].isNotNull())
    )

    parsed = with_optimizer_barrier(
        requests, "sent", F.from_json(body, schema, _STRICT_JSON)
    )
    keep_cols = [name for name in requests.columns if name != "body"]
    features = [f"if(error IS NULL, sent.{name}, NULL) AS {name}" for name in FEATURES]
    return with_optimizer_barrier(parsed, "error", error).selectExpr(
        *keep_cols, *features, "error"
    )


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid parsed requests, deduplicated by `request_id`."""
    parsed = parse_bodies(requests).filter(F.col("error").isNull()).drop("error")
    return parsed.dropDuplicates(["request_id"])


def score_requests(requests: DataFrame, model: Ensemble) -> DataFrame:
    """Parse requests and add `pred_int_rate` and its string form `reply`, both null on error."""
    scored = score(parse_bodies(requests), model)
    rate = F.when(F.col("error").isNull(), F.col("pred_int_rate"))
    return scored.withColumns({"pred_int_rate": rate, "reply": rate.cast("string")})


def score_point_in_time(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Score each request with the latest usable model that was serving when it was received.

    Each model group reads only the requests from its own serving period.
    """
    parts, pending, schedule = [], requests, []
    for group in iter_model_groups(registry.dropna(subset="serving_from")):
        next_schedule = [entry for entry in group if entry.model]
        if schedule and next_schedule:
            cutover = F.timestamp_micros(F.lit(next_schedule[0].serving_from_micros))
            parts.append(
                _score_with_schedule(
                    pending.filter(F.col("received_at") < cutover), schedule
                )
            )
            pending = pending.filter(F.col("received_at") >= cutover)
        schedule = next_schedule or schedule
    return union_all([*parts, _score_with_schedule(pending, schedule)])


def _score_with_schedule(
    requests: DataFrame, schedule: Sequence[RegisteredModel]
) -> DataFrame:
    received = F.unix_micros("received_at")
    n_started = sum(
        ((received >= e.serving_from_micros).cast("int") for e in schedule), F.lit(0)
    )
    model_name = F.array(
        F.lit(None).cast("string"), *[F.lit(e.name) for e in schedule]
    )[n_started]
    error = F.coalesce("error", F.when(n_started == 0, "no_model"))

    parsed = parse_bodies(requests)
    predict = make_multi_model_predictor([entry.model for entry in schedule])
    rate = predict(F.when(error.isNull(), n_started - 1), model_inputs(parsed))
    return parsed.withColumns(
        {"model_name": model_name, "pred_int_rate": rate, "error": error}
    )


def _classify_body_error(body: Column, is_corrupt: Column) -> Column:
    """Return the first validation error for a request body, or null if it is valid."""
    # The body is a single JSON object iff it parses as an array element followed by a sentinel.
    # The sentinel holds the body's own hash, so a body cannot close the array early and spoof it.
    body_hash = F.xxhash64(body).cast("string")
    wrapped_body = F.concat(
        F.lit("["), body, F.lit(',{"seal":'), body_hash, F.lit("}]")
    )
    objects = F.from_json(wrapped_body, "array<map<string,string>>", _STRICT_JSON)

    def classify_error(parsed: Column) -> Column:
        payload = F.get(parsed, 0)
        sentinel = F.get(parsed, 1)
        is_object = payload.isNotNull() & (sentinel["seal"] == body_hash)
        missing_features = F.array_except(F.lit(list(FEATURES)), F.map_keys(payload))
        return (
            F.when(~is_object.eqNullSafe(True), "not_object")
            .when(F.size(missing_features) > 0, "missing_feature")
            .when(is_corrupt & _has_bad_value(body), "bad_value")
        )

    return F.transform(F.array(objects), classify_error)[0]


def _has_bad_value(body: Column) -> Column:
    """Check whether any feature in a well-formed body is neither a number nor null.

    Only the last value of a duplicate key counts, so the values are reparsed as strings. Every
    JSON string is first prefixed with an underscore to distinguish `"36"` from `36`.
    """
    prefixed_body = F.regexp_replace(body, r'"((?:[^"\\]++|\\.)*+)"', '"_$1"')
    payload = F.from_json(
        prefixed_body, ", ".join(f"_{name} string" for name in FEATURES)
    )

    def has_non_numeric_value(fields: Column) -> Column:
        values = F.array_compact(F.array(*[fields[f"_{name}"] for name in FEATURES]))
        return F.exists(values, lambda value: ~value.rlike("^[-0-9]"))

    return F.exists(F.array(payload), has_non_numeric_value)
