import copy
import json
import random

import pytest
from pyspark.sql import functions as F

from ratemill.errors import LayoutError, ModelError
from ratemill.models.ensemble import Ensemble
from ratemill.models.scoring import model_inputs, score, make_multi_model_predictor
from ratemill.schemas import FEATURES, MODEL_SCHEMA
from ratemill.sources import model_store
from ratemill.sources.datasets import DataFolder
from tests.helpers import (
    DEFAULT_FEATURES,
    SMALL_MODEL,
    SMALL_MODEL_JSON,
    at,
    to_dicts,
    predict,
    make_tree,
)


def features_frame(spark, rows):
    values = [
        [None if row[name] is None else float(row[name]) for name in FEATURES]
        for row in rows
    ]
    return spark.createDataFrame(
        values, ", ".join(f"{name} double" for name in FEATURES)
    )


def test_score_handles_split_thresholds_nulls_and_nan(spark):
    columns = "cc_rating", "term", "home_rent", "debt_inc_ratio", "purpose_car"
    nan = float("nan")
    expected = {
        (220, 60, 1, 0.18, 0): 26.75,
        (510, 60, 0, 0.13, 0): 13.5,
        (710, 36, 0, 0.12, 1): 6.25,
        (None, None, 0, None, 0): 18.5,
        (nan, nan, 0, nan, 0): 18.5,
        (0, 0, 0, 0, 0): 24.25,
    }
    df = features_frame(
        spark, [DEFAULT_FEATURES | dict(zip(columns, row)) for row in expected]
    )
    scored = score(df.select(*reversed(FEATURES)), SMALL_MODEL)
    assert [row.pred_int_rate for row in scored.collect()] == list(expected.values())


@pytest.mark.parametrize(
    ("trees", "depth"), [(0, 0), (3, 0), (20, 3), (9, 5), (4, 9), (300, 2)]
)
def test_random_ensembles_match_reference_tree_traversal(spark, trees, depth):
    rng = random.Random(trees)
    thresholds = [-1e30, -0.0, 0.0, 0.1, 0.7, 1, 16777217, 1e30]

    def make_tree_spec(height):
        if height == 0 or rng.random() < 0.05:
            return rng.uniform(-3, 3)
        split = rng.choice(FEATURES), rng.choice(thresholds), rng.choice(["yes", "no"])
        return (*split, make_tree_spec(height - 1), make_tree_spec(height - 1))

    model = {
        "base_score": 0.1,
        "trees": [make_tree(make_tree_spec(depth)) for _ in range(trees)],
    }
    values = [*thresholds, None, float("inf"), float("-inf")]
    rows = [{name: rng.choice(values) for name in FEATURES} for _ in range(200)]
    scored = score(features_frame(spark, rows), Ensemble.from_json(json.dumps(model)))
    assert [row["pred_int_rate"] for row in to_dicts(scored)] == [
        predict(model, row) for row in rows
    ]


def test_multi_model_predictor_selects_model_per_row(spark):
    loan = features_frame(spark, [DEFAULT_FEATURES])
    df = loan.selectExpr("*", "explode(array(1, 0, 2, NULL))")
    predict_rate = make_multi_model_predictor([SMALL_MODEL, Ensemble(4.0, ())])
    rates = df.select(predict_rate(F.col("col"), model_inputs(df)))
    assert [row[0] for row in rates.collect()] == [4.0, 26.75, None, None]


def test_missing_feature_column_is_rejected(spark):
    with pytest.raises(LayoutError, match="cc_rating"):
        score(features_frame(spark, []).drop("cc_rating"), SMALL_MODEL)


@pytest.mark.parametrize(
    ("damage", "reason"),
    [
        ({"split": "int_rate"}, "unknown feature"),
        ({"yes": 2}, "do not name its two children"),
        ({"missing": 9}, "do not name its two children"),
        ({"children": []}, "do not name its two children"),
        ({"nodeid": 1}, "occurs twice"),
        ({"split_condition": "510"}, "wrong type"),
        ({"split_condition": True}, "wrong type"),
        ({"split_condition": float("nan")}, "not complete JSON"),
    ],
)
def test_malformed_model_is_rejected_with_reason(damage, reason):
    model = copy.deepcopy(SMALL_MODEL_JSON)
    model["trees"][0] |= damage
    with pytest.raises(ModelError, match=reason):
        Ensemble.from_json(json.dumps(model))


@pytest.mark.parametrize(
    "text", ["", "[]", "null", '{"trees": []}', '{"base_score": 1, "trees": [1]}']
)
def test_non_model_json_is_rejected(text):
    with pytest.raises(ModelError):
        Ensemble.from_json(text)


@pytest.mark.parametrize("name", ["prototype", "upload", "absent"])
def test_invalid_or_missing_registry_model_fails_to_load(spark, sample_dir, name):
    with pytest.raises(ModelError, match=name):
        DataFolder(spark, sample_dir).model(name)


def test_model_store_round_trips_and_reads_large_files(spark, tmp_path):
    model_path = str(tmp_path / "model.json")
    with pytest.raises(ModelError, match="no model"):
        model_store.read_model(spark, model_path)
    model_store.write_model(spark, SMALL_MODEL, model_path)
    assert model_store.read_model(spark, model_path) == SMALL_MODEL
    (tmp_path / "large.json").write_text(SMALL_MODEL.to_json() + " " * (33 << 20))
    assert model_store.read_model(spark, str(tmp_path / "large.json")) == SMALL_MODEL
