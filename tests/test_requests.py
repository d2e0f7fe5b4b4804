"""Tests comparing request parsing with Python's JSON parser. All malformed bodies are synthetic."""

import json
import random

import numpy as np

from ratemill.operators.requests import parse_bodies
from ratemill.plans.requests.queries import score_requests
from ratemill.schemas import FEATURES
from tests.helpers import (
    DEFAULT_FEATURES,
    assert_same_rows,
    run_reference_sql,
    to_dicts,
)

BODY = json.dumps(DEFAULT_FEATURES)


def reference_parse_body(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        error = "not_object"
    elif not parsed.keys() >= set(FEATURES):
        error = "missing_feature"
    elif any(type(parsed[name]) not in (int, float, type(None)) for name in FEATURES):
        error = "bad_value"
    else:
        return (
            *[
                None if parsed[name] is None else float(parsed[name])
                for name in FEATURES
            ],
            None,
        )
    return (*[None] * len(FEATURES), error)


def assert_matches_reference_parser(spark, bodies):
    parsed_df = parse_bodies(
        spark.createDataFrame([(body,) for body in bodies], "body string")
    )
    for body, row in zip(bodies, parsed_df.collect(), strict=True):
        assert tuple(row) == reference_parse_body(body), body


def test_json_structure_edge_cases_match_reference(spark):
    bodies = [None, "", " ", "null", "5", '"text"', "{}", "[]"]
    bodies += [BODY[:-1], f"[{BODY}]", f"\n{BODY}\t"]
    bodies += [
        BODY + suffix
        for suffix in ["x", "}", ",", " {}", ",{}", "]", ',{"seal":1}]', "\x00"]
    ]
    bodies += [
        BODY.upper(),
        BODY.replace('"', "'"),
        f'{{"wrapped": {BODY}}}',
        f"\ufeff{BODY}",
    ]
    bodies += [
        json.dumps(DEFAULT_FEATURES, indent=2, sort_keys=True),
        f"{BODY[:-1]},}}",
    ]
    bodies += [
        BODY.replace("term", "\\u0074erm"),
        BODY.replace('"term"', "term"),
        f"/**/{BODY}",
    ]
    assert_matches_reference_parser(spark, bodies)


def test_edge_case_values_in_duplicate_and_unknown_keys_match_reference(spark):
    values = [
        "null",
        "-0",
        "1e2",
        "1.5E-3",
        "0.1234567890123456789",
        "1" + "0" * 30,
        '"36"',
        '""',
    ]
    values += [
        "true",
        "[1]",
        "{}",
        '{"term": 1, "term": 2}',
        '"NaN"',
        "NaN",
        "-Infinity",
    ]
    values += ["01", "+1", ".5", "5."]
    values += ['"}"', '"a\nb"', '"\\x"', '"\\ud800"', '"' + "x" * 100_000 + '"']
    members = [
        f'"{key}": {value}' for key in ("term", "other", "misfit") for value in values
    ]
    bodies = [f"{{{member}, {BODY[1:]}" for member in members]
    assert_matches_reference_parser(
        spark, bodies + [f"{BODY[:-1]}, {member}}}" for member in members]
    )


def test_fuzzed_bodies_match_reference(spark):
    rng, bodies = random.Random(5), []
    for _ in range(3000):
        start = rng.randrange(len(BODY) + 1)
        replacement = "".join(rng.choices('{}[]",: 0.e-\\n', k=rng.randrange(3)))
        bodies.append(BODY[:start] + replacement + BODY[start + rng.randrange(3) :])
    assert_matches_reference_parser(spark, bodies)


def test_responses_round_trip_predicted_rates(spark, data_dir):
    responses = score_requests(spark, data_dir)
    expected = run_reference_sql(
        "score_request_stream", data_dir, select="request_id, pred_int_rate, error"
    )
    assert_same_rows(responses.drop("reply"), expected)
    for row in to_dicts(responses):
        assert (row["reply"] and float(np.float32(row["reply"]))) == row[
            "pred_int_rate"
        ]
