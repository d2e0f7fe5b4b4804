"""Tests comparing sketch and resampling estimates with exact results."""

import functools

import numpy as np
import pytest

from ratemill.models.resampling import (
    error_intervals,
    estimate_error_from_sample,
    shuffled_errors,
)
from ratemill.models.routing import LeafRouter
from ratemill.operators.features import build_features
from ratemill.plans.accuracy.queries import (
    bootstrap_error_intervals,
    sampled_model_error,
)
from ratemill.plans.insight.queries import permutation_importance
from ratemill.plans.quality.queries import (
    approx_column_cardinality,
    approx_input_quantiles,
)
from ratemill.schemas import FEATURES
from ratemill.sources.datasets import DataFolder
from tests.helpers import (
    SMALL_MODEL,
    assert_same_rows,
    run_reference_sql,
    to_dicts,
    loans_frame,
)


def non_null_values(loans, source, column):
    return loans[column][(loans.source == source) | (source == "all")].dropna()


@functools.cache
def pairs_of(data_dir):
    """Return each rated pair's features and actual rate, cached to keep row order consistent."""
    pairs = run_reference_sql("rated_pairs", data_dir, select="x, actual")
    return np.array(pairs["x"].to_pylist(), np.float32), pairs["actual"].to_numpy()


def squared_errors(spark, data_dir, name):
    features, actual = pairs_of(data_dir)
    return (
        actual - LeafRouter(DataFolder(spark, data_dir).model(name)).predict(features)
    ) ** 2


def test_approx_cardinality_is_within_tolerance(spark, data_dir):
    loans = run_reference_sql("foundation_rows", data_dir).to_pandas()
    estimates = approx_column_cardinality(spark, data_dir).collect()
    assert (
        len({(row.source, row.column_name) for row in estimates})
        == len(estimates)
        == 3 * 144
    )
    for source, column, non_null_count, estimate in estimates:
        values = non_null_values(loans, source, column)
        assert non_null_count == len(values)
        assert estimate == pytest.approx(values.nunique(), rel=0.03, abs=0)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    loans = run_reference_sql("foundation_rows", data_dir).to_pandas()
    estimates = approx_input_quantiles(spark, data_dir).toPandas()
    assert set(estimates.source) == {"loan_1", "loan_2", "all"}
    for (source, column), rows in estimates.groupby(["source", "column_name"]):
        raw = non_null_values(loans, source, column).astype(str)
        values = np.sort(
            raw[raw.str.fullmatch(r" *-?[0-9.]+([eE]-?[0-9]+)? *")].astype(float)
        )
        assert sorted(rows.percentile) == [1, 5, 25, 50, 75, 95, 99]
        assert rows.sort_values("percentile").estimate.is_monotonic_increasing
        for row in rows.itertuples():
            ranks = np.flatnonzero(values == row.estimate) + 1
            assert row.value_count == len(values)
            assert (
                abs(ranks - row.percentile * len(values) / 100).min()
                <= len(values) / 1000 + 1
            )


def test_sampled_error_approximates_exact_mse(spark, data_dir):
    errors = squared_errors(spark, data_dir, "candidate")
    ((_, pair_count, sample_size, estimate),) = sampled_model_error(
        spark, data_dir
    ).collect()
    assert pair_count == len(errors)
    assert abs(sample_size - pair_count / 10) <= 1.5 * pair_count**0.5
    assert abs(estimate - errors.mean()) <= 6 * errors.std() / sample_size**0.5
    full_sample_df = sampled_model_error(spark, data_dir, fraction=1.0)
    assert_same_rows(
        full_sample_df, [("candidate", pair_count, pair_count, float(errors.mean()))]
    )


def test_bootstrap_intervals_match_normal_approximation(spark, data_dir):
    errors = {
        name: squared_errors(spark, data_dir, name) for name in ("live", "candidate")
    }
    errors["difference"] = errors["candidate"] - errors["live"]
    intervals = bootstrap_error_intervals(spark, data_dir).collect()
    assert {row.measure for row in intervals} == set(errors)
    for measure, pair_count, mean, lower, upper in intervals:
        standard_error = errors[measure].std() / pair_count**0.5
        assert (pair_count, mean) == (
            len(errors[measure]),
            pytest.approx(errors[measure].mean()),
        )
        assert (mean - lower) / standard_error == pytest.approx(1.96, abs=0.6)
        assert (upper - mean) / standard_error == pytest.approx(1.96, abs=0.6)


def test_permutation_importance_matches_reference(spark, data_dir, live_model):
    (features, actual), router = pairs_of(data_dir), LeafRouter(live_model)
    rows = {
        row["feature"]: row for row in to_dicts(permutation_importance(spark, data_dir))
    }
    rng = np.random.default_rng(0)
    for feature_index, name in enumerate(FEATURES):
        permuted = np.tile(features, (10, 1))
        permuted[:, feature_index] = rng.permutation(permuted[:, feature_index])
        errors = (np.tile(actual, 10) - router.predict(permuted)) ** 2
        assert rows[name]["pairs"] == len(actual)
        standard_error = errors.std() / len(actual) ** 0.5
        assert abs(rows[name]["shuffled_mse"] - errors.mean()) <= 6 * standard_error
    unused = rows["purpose_purchase"]
    assert unused["shuffled_mse"] == unused["baseline_mse"]
    assert unused["baseline_mse"] == pytest.approx(
        squared_errors(spark, data_dir, "live").mean()
    )


@pytest.mark.parametrize(
    "estimate",
    [
        lambda df, loans, model, seed: estimate_error_from_sample(
            df, loans, model, 0.1, seed
        ),
        lambda df, loans, model, seed: error_intervals(
            df, loans, model, model, 50, seed
        ),
        shuffled_errors,
    ],
    ids=["sample", "bootstrap", "permutation"],
)
def test_results_depend_on_seed_but_not_partitioning(
    spark, awkward_dir, live_model, estimate
):
    def run_estimator(loans, seed):
        return estimate(build_features(loans), loans, live_model, seed).toArrow()

    loans = DataFolder(spark, awkward_dir).loans()
    baseline = run_estimator(loans, 1)
    assert_same_rows(run_estimator(loans.repartition(5), 1), baseline)
    with pytest.raises(AssertionError):
        assert_same_rows(run_estimator(loans, 2), baseline)


def test_duplicate_rows_are_sampled_independently(spark, live_model):
    loans = loans_frame(spark, {}).selectExpr("*", "explode(sequence(1, 10000))")
    estimate = estimate_error_from_sample(
        build_features(loans), loans, live_model, 0.1, seed=0
    ).first()
    assert (estimate.pairs, estimate.sampled_pairs) == (
        10000,
        pytest.approx(1000, abs=150),
    )


def make_hot_key_data(spark, num_predictions, num_actuals):
    """Build distinct feature rows and actuals (cycling through ten rates) for one join key."""
    loan = loans_frame(spark, {}).drop("loan_amnt")
    amounts = loan.selectExpr("*", f"explode(sequence(1, {num_predictions})) AS amount")
    features = build_features(amounts.selectExpr("*", "string(amount) AS loan_amnt"))
    return features, spark.range(num_actuals).selectExpr(
        "'a' AS member_id", "20 + id % 10 AS int_rate"
    )


@pytest.mark.parametrize("fraction", [1e-7, 6e-7, 0.123457])
def test_hot_key_is_sampled_at_requested_fraction(spark, fraction):
    estimate = estimate_error_from_sample(
        *make_hot_key_data(spark, 2000, 5_000_000), SMALL_MODEL, fraction, seed=0
    ).first()
    assert estimate.pairs == 10**10
    assert (
        abs(estimate.sampled_pairs - 10**10 * fraction)
        <= 4 * (10**10 * fraction) ** 0.5
    )


@pytest.mark.parametrize("actuals", [64, 65, 100_000])
def test_bootstrap_resamples_within_groups_of_any_size(spark, actuals):
    features, rates = make_hot_key_data(spark, 1, actuals)
    rates = (
        rates.limit(1)
        .selectExpr("member_id", "126 AS int_rate")
        .union(rates.limit(actuals - 1).selectExpr("member_id", "26"))
    )
    live = error_intervals(features, rates, SMALL_MODEL, SMALL_MODEL).first()
    # The model predicts 26, so one outlier causes all the error. About 1/3 of resamples omit it.
    assert (live.mean_value, live.lower_bound) == (pytest.approx(100**2 / actuals), 0)
    assert 2.4 * live.mean_value < live.upper_bound < 4.6 * live.mean_value
