from decimal import Decimal

import pytest

from ratemill.operators.features import build_features, compute_row_features
from ratemill.operators.summary import MEASURES, summarize
from ratemill.schemas import FEATURES
from tests.helpers import DEFAULT_FEATURES, loans_frame, to_sorted_tuples


def test_builds_expected_features_for_default_loan(spark):
    (row,) = build_features(loans_frame(spark, {})).collect()
    assert {name: float(row[name]) for name in FEATURES} == DEFAULT_FEATURES


def test_rows_with_equal_numeric_features_are_aggregated(spark):
    loans = loans_frame(
        spark, {}, {"annual_inc": "2e4"}, {"home_ownership": "OWN"}, {"term": "36"}
    )
    features = build_features(loans).select("term", "home_rent", "home_own")
    assert to_sorted_tuples(features) == [(36, 1, 0), (60, 2, 1)]
    assert to_sorted_tuples(compute_row_features(loans).select("home_rent")) == [
        (0,),
        (1,),
        (1,),
        (1,),
    ]


def test_purpose_counts_use_configured_patterns(spark):
    loans = loans_frame(
        spark, {"purpose": "credit_card"}, {"purpose": None}, {"purpose": "CAR"}
    )
    assert build_features(loans).select("purpose_cc", "purpose_car").first() == (0, 0)
    wildcard_df = build_features(
        loans, purpose_patterns={"credit": "credit%", "car": "%car%"}
    )
    assert wildcard_df.select("credit", "car").first() == (1, 1)


@pytest.mark.parametrize(("own_blanks", "rate"), [(False, 3 / 5), (True, 2 / 5)])
def test_summary_checks_term_for_blanks_unless_own_blanks_is_set(
    spark, own_blanks, rate
):
    overrides = (
        {"term": "\xa0"},
        {"term": ""},
        {"term": None},
        {"purpose": " "},
        {"purpose": None},
    )
    summary = summarize(loans_frame(spark, *overrides), own_blanks=own_blanks).first()
    assert (summary.term_missing_rate, summary.purpose_missing_rate) == (3 / 5, rate)


def test_averages_are_rounded_only_once(spark):
    zeros = loans_frame(spark, {"annual_inc": "0"}).selectExpr(
        "*", "explode(sequence(1, 30000))"
    )
    loans = zeros.drop("col").union(loans_frame(spark, {"annual_inc": "0.000015"}))
    assert summarize(loans).first().annual_inc_average == 0
    tie_df = loans_frame(
        spark, {"annual_inc": "0"}, {"annual_inc": "-1e-9"}, {"annual_inc": "n/a"}
    )
    assert summarize(tie_df).first().annual_inc_average == Decimal("-1e-9")


def test_summary_of_empty_input_is_null(spark):
    assert summarize(loans_frame(spark)).select(*MEASURES).collect() == [(None,) * 6]
