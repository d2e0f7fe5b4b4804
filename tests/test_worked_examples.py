"""End-to-end query tests on small datasets with hand-calculated expected results."""

import datetime
import json
import math
from decimal import Decimal

import pytest

from ratemill.plans.catalog import named_queries
from ratemill.schemas import MODEL_SCHEMA, RAW_HEADER, RECORD_SCHEMA, REQUEST_SCHEMA
from tests.helpers import (
    HEADER,
    DEFAULT_FEATURES,
    SMALL_MODEL,
    assert_same_rows,
    at,
    changes_frame,
    make_data_folder,
    loans_frame,
)


@pytest.fixture(scope="module")
def query(spark, empty_dir, tmp_path_factory):
    def make_loan(member_id, amount, **overrides):
        return {
            "member_id": member_id,
            "loan_amnt": amount,
            "zip_code": "1",
            **overrides,
        }

    baseline = [
        make_loan("a", "20000", annual_inc="10", issue_d="Jan-2020"),
        make_loan("b", "30000", annual_inc="20", issue_d="Jan-2020", purpose=" "),
        make_loan("c", "40000", annual_inc="30", issue_d="Jan-2020"),
        make_loan(None, "50000", annual_inc="99", issue_d="Feb-2020", purpose=None),
    ]
    current = [
        make_loan("c", "60000", zip_code=None),
        make_loan("d", "n/a", zip_code=None, purpose="car"),
    ]
    changes = [
        {
            "member_id": "a",
            "loan_amnt": "20000",
            "annual_inc": "10",
            "int_rate": Decimal("28.75"),
        },
        {"member_id": "b", "is_deleted": True},
        {"member_id": "e"},
    ]
    bad_header = [RAW_HEADER[1], " ID", "amount", *RAW_HEADER[3:-1]]
    files = {
        "odd.csv": ["", ",".join(bad_header), "1", "1"],
        "wide.csv": [f"{HEADER},"],
        "x.txt": ["x"],
    }
    stub_model = json.dumps({"base_score": 7, "trees": []})
    models = [("live", SMALL_MODEL.to_json(), at(20)), ("cut", "{", at(30))]
    models += [
        ("early", stub_model, at(10)),
        ("beaten", stub_model, at(20)),
        ("never", stub_model, None),
    ]
    body = json.dumps(DEFAULT_FEATURES)
    requests = [
        (1, body, 9),
        (2, "{}", 9),
        (3, body, 10),
        (4, body, 20),
        (4, body, 20),
        (5, body, 31),
    ]
    datasets = {
        "loan_1": loans_frame(spark, *baseline),
        "loan_2": loans_frame(spark, *current),
        "loan_changes": changes_frame(spark, *changes),
        "loan_csv_records": spark.createDataFrame(
            [
                (path, n, text, at(0))
                for path in files
                for n, text in enumerate(files[path], 1)
            ],
            RECORD_SCHEMA,
        ),
        "rate_models": spark.createDataFrame(models, MODEL_SCHEMA),
        "rate_requests": spark.createDataFrame(
            [
                (request_id, 1, payload, at(second), at(99))
                for request_id, payload, second in requests
            ],
            REQUEST_SCHEMA,
        ),
    }
    tables = {name: df.toArrow() for name, df in datasets.items()}
    data_dir = make_data_folder(empty_dir, tmp_path_factory.mktemp("worked"), **tables)
    return lambda name: named_queries()[name](spark, data_dir)


def test_population_stability_index(query):
    # Each of the four baseline amounts has its own bin. Of the two current amounts, one exceeds
    # the baseline maximum and the other is null.
    psi = 4 * (0.25 - 1e-4) * math.log(2500) + 2 * (0.5 - 1e-4) * math.log(5000)
    bins = [(-1, 0, 1), (0, 1, 0), (1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 0, 1)]
    expected = [
        *[("loan_amnt", *counts, psi) for counts in bins],
        ("term", 0, 4, 2, 0.0),
    ]
    assert_same_rows(
        query("feature_drift_psi").filter("feature IN ('loan_amnt', 'term')"), expected
    )


def test_kolmogorov_smirnov_statistic(query):
    ks_df = query("feature_drift_ks").filter(
        "feature IN ('loan_amnt', 'term', 'purpose_car')"
    )
    expected = [("loan_amnt", 4, 1, 1.0, 50000), ("purpose_car", 4, 2, 0.5, 0)]
    assert sorted(ks_df.collect()) == [*expected, ("term", 4, 2, 0, 60)]


def test_category_drift(query):
    expected = [
        ("other", 2, 1, 0.5, 0.5, "both"),
        (" ", 1, 0, 0.25, 0.0, "gone"),
        (None, 1, 0, 0.25, 0.0, "gone"),
        ("car", 0, 1, 0.0, 0.5, "new"),
    ]
    purpose_drift_df = query("category_drift").filter("column_name = 'purpose'")
    assert_same_rows(purpose_drift_df.drop("column_name"), expected)


def test_header_differences(query):
    expected = [
        ("odd.csv", 1, "id", "member_id", "moved", 2),
        ("odd.csv", 2, "member_id", "id", "moved", 2),
        ("odd.csv", 3, "loan_amnt", "amount", "renamed", 2),
        ("odd.csv", 145, "settlement_term", None, "missing", 2),
        ("wide.csv", 146, None, "", "extra", 0),
    ]
    assert_same_rows(query("check_csv_headers"), expected)


def test_snapshot_differences(query):
    expected = [("a", "changed", "int_rate", 1, 1), ("b", "removed", None, 1, 0)]
    assert_same_rows(
        query("diff_input_snapshots"), [*expected, ("e", "added", None, 0, 1)]
    )


def test_prediction_coverage(query):
    # Every loan is predicted at 26.75. Loan a now has a rate of 28.75, and all others 25.
    expected = [
        ("one_to_one", 2, 2, 2, 2, (2**2 + 1.75**2) / 2),
        ("multiplied", 1, 2, 2, 4, 1.75**2),
        ("no_actual", 1, 1, 0, 0, None),
        ("no_prediction", 1, 0, 1, 0, None),
        ("null_id", 0, 1, 1, 0, None),
    ]
    assert_same_rows(query("prediction_coverage"), expected)


def test_scoring_uses_model_active_at_request_time(query):
    expected = [
        (1, None, None, "no_model"),
        (2, None, None, "missing_feature"),
        (3, "early", 7.0, None),
        (4, "live", 26.75, None),
        (5, "live", 26.75, None),
    ]
    assert_same_rows(query("score_requests_as_served"), expected)


def test_duplicate_id_audit(query):
    conflicting_columns = "loan_amnt,annual_inc,issue_d,zip_code"
    assert_same_rows(query("audit_repeated_ids"), [("c", 1, 1, 2, conflicting_columns)])


def test_missing_rates_by_month(query):
    monthly_df = query("missing_rates_by_issue_month").filter("column_name = 'purpose'")
    expected = [
        (datetime.date(2020, 1, 1), 3, 1, 1 / 3, None, False),
        (datetime.date(2020, 2, 1), 1, 1, 1.0, 1 / 3, True),
        (None, 2, 0, 0.0, None, False),
    ]
    assert_same_rows(monthly_df.drop("column_name"), expected)
