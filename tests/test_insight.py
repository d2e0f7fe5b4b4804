"""Tests comparing what-if scoring and model explanations with brute-force references."""

import functools
import itertools
import json
import math
from decimal import Decimal

import numpy as np
import pytest

from ratemill.models.ensemble import Ensemble
from ratemill.models.shapley import explain
from ratemill.plans.features.queries import loan_features
from ratemill.plans.insight.queries import (
    GRIDS,
    explain_predictions,
    partial_dependence,
)
from ratemill.plans.scoring.queries import quote_both_terms
from ratemill.schemas import FEATURE_KEY, FEATURES
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    to_dicts,
    exact_ratio,
    select_child,
    predict,
    load_model_json,
    make_tree,
)


def split_features(node):
    node_features = {node["split"]} if "split" in node else set()
    return node_features.union(*map(split_features, node.get("children", ())))


def worth(node, row, known):
    if "leaf" in node:
        return node["leaf"]
    if node["split"] in known:
        return worth(select_child(node, row), row, known)
    covers = [child["cover"] for child in node["children"]]
    values = [worth(child, row, known) for child in node["children"]]
    return sum(cover * value for cover, value in zip(covers, values)) / sum(covers)


def shapley_values(model, row):
    """Compute exact Shapley values by enumerating the feature subsets of each tree."""
    values = dict.fromkeys(FEATURES, 0.0)
    for root in model["trees"]:
        tree_features = split_features(root)
        value_fn = functools.cache(functools.partial(worth, root, row))
        for name, size in itertools.product(tree_features, range(len(tree_features))):
            for subset in map(
                frozenset, itertools.combinations(tree_features - {name}, size)
            ):
                normalizer = len(tree_features) * math.comb(
                    len(tree_features) - 1, size
                )
                values[name] += (
                    value_fn(subset | {name}) - value_fn(subset)
                ) / normalizer
    return list(values.values())


def feature_key(row):
    return tuple(row[name] for name in FEATURE_KEY)


def test_contributions_are_shapley_values(spark, awkward_dir):
    model = load_model_json(awkward_dir)
    features = to_dicts(run_reference_sql("loan_features", awkward_dir))
    explanations = {
        feature_key(row): row
        for row in to_dicts(explain_predictions(spark, awkward_dir))
    }
    assert len(explanations) == len(features)
    for index, loan in enumerate(features):
        row = explanations[feature_key(loan)]
        contribs = [row[f"from_{name}"] for name in FEATURES]
        assert row["pred_int_rate"] == predict(model, loan)
        assert row["base_value"] + sum(contribs) == pytest.approx(
            row["pred_int_rate"], abs=1e-4
        )
        if index < 40:
            assert contribs == pytest.approx(shapley_values(model, loan), abs=1e-10)


def test_contributions_with_single_leaf_trees_and_zero_cover_branches(
    spark, awkward_dir
):
    unbalanced = make_tree(
        ("term", 50, "no", ("term", 10, "yes", 1, ("home_own", 1, "no", 2, 7)), -3)
    )
    unbalanced["children"][0]["cover"] = 0
    model = {"base_score": 1, "trees": [make_tree(2.5), unbalanced]}
    features = loan_features(spark, awkward_dir)
    for row in to_dicts(explain(features, Ensemble.from_json(json.dumps(model)))):
        contribs = [row[f"from_{name}"] for name in FEATURES]
        assert contribs == pytest.approx(shapley_values(model, row))


def test_partial_dependence(spark, awkward_dir):
    model = load_model_json(awkward_dir)
    features = to_dicts(run_reference_sql("loan_features", awkward_dir))
    baseline = np.array([predict(model, loan) for loan in features])
    expected = []
    for name, grid in GRIDS.items():
        for value in grid:
            rates = np.array(
                [predict(model, loan | {name: value}) for loan in features]
            )
            change_counts = int((rates > baseline).sum()), int((rates < baseline).sum())
            expected.append(
                (
                    name,
                    Decimal(f"{value:.9f}"),
                    len(baseline),
                    float(rates.mean()),
                    *change_counts,
                )
            )
    assert_same_rows(partial_dependence(spark, awkward_dir), expected)


def test_quotes_for_both_terms(spark, awkward_dir):
    model = load_model_json(awkward_dir)
    features = to_dicts(run_reference_sql("loan_features", awkward_dir))
    quotes = {
        feature_key(row): row for row in to_dicts(quote_both_terms(spark, awkward_dir))
    }
    assert len(quotes) == len(features)
    for loan, months in itertools.product(features, (36, 60)):
        amount = loan["loan_amnt"]
        income = loan["annual_inc"]
        quote = quotes[feature_key(loan)]
        ratio = None if income is None else exact_ratio(amount, Decimal(months), income)
        rate = predict(model, loan | {"term": months, "debt_inc_ratio": ratio})
        assert (quote[f"ratio_{months}"], quote[f"rate_{months}"]) == (ratio, rate)
