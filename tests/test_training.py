"""Model training tests: brute-force references for exact results, holdout accuracy otherwise."""

import json
import logging
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratemill.jobs.training import train_and_test, tune_and_train
from ratemill.models.calibration import apply_calibration
from ratemill.models.forest import (
    ForestSettings,
    fit_forest,
    aggregate_training_examples,
)
from ratemill.models.refit import refit_leaves
from ratemill.models.scoring import score
from ratemill.models.training import RATE_FOREST, area_under_curve, assign_fold
from ratemill.operators.features import compute_row_features
from ratemill.plans.drift.queries import source_drift_classifier
from ratemill.plans.training import queries
from ratemill.schemas import FEATURES
from ratemill.sources.datasets import DataFolder
from ratemill.sources.model_store import read_model
from tests.helpers import (
    SMALL_MODEL,
    assert_same_rows,
    run_reference_sql,
    to_dicts,
    find_leaf,
    loans_frame,
    predict,
    load_model_json,
    to_sorted_tuples,
)


def rated_examples(data_dir):
    examples = [
        row
        for row in to_dicts(run_reference_sql("examples", data_dir))
        if row["int_rate"] is not None
    ]
    return examples, np.array([float(row["int_rate"]) for row in examples])


def get_source_rates(data_dir, source):
    loans = run_reference_sql(
        "foundation_rows", data_dir, select="source, int_rate::DOUBLE AS rate"
    )
    return loans.to_pandas().groupby("source").get_group(source).rate


def pairwise_auc(scores, labels):
    margins = np.subtract.outer(np.array(scores[labels]), np.array(scores[~labels]))
    return (np.sign(margins).mean() + 1) / 2


def test_forest_fits_step_function_and_missing_values_exactly(spark):
    rates = {"A1": 6, "B1": 10, "C1": 14, "A": 20}
    loans = [
        {"sub_grade": grade, "int_rate": Decimal(rate)} for grade, rate in rates.items()
    ]
    examples = compute_row_features(
        loans_frame(spark, *loans * 10, {"int_rate": None}), "int_rate"
    )
    settings = ForestSettings(trees=4, features_per_split=16)
    forest = fit_forest(aggregate_training_examples(examples, "int_rate"), settings)
    scored = score(examples.dropna(subset="int_rate"), forest.ensemble())
    assert scored.where("pred_int_rate != int_rate").isEmpty()
    assert list(forest.gains()) == ["cc_rating"]
    stumps = forest.ensemble(trees=2, max_depth=1)
    assert [leaf.cover for _, leaf, _ in stumps.paths()] == [20] * 4


def test_rate_model_beats_mean_baseline_on_holdout_source(spark, sample_dir):
    scored = queries.train_rate_model(spark, sample_dir).toPandas()
    actual = scored.int_rate.astype(float)
    assert (
        len(scored)
        == len(get_source_rates(sample_dir, "loan_2"))
        == scored.pred_int_rate.count()
    )
    baseline_mae = (actual - get_source_rates(sample_dir, "loan_1").mean()).abs().mean()
    assert (actual - scored.pred_int_rate).abs().mean() <= 0.4 * baseline_mae


def test_saved_model_reproduces_predictions_without_test_leakage(
    spark, awkward_dir, tmp_path
):
    train_loans, test_loans = DataFolder(spark, awkward_dir).sources().values()
    scored = train_and_test(train_loans, test_loans, str(tmp_path / "a.json"))
    train_and_test(train_loans, train_loans, str(tmp_path / "b.json"))
    model = json.loads((tmp_path / "a.json").read_text())
    assert model == json.loads((tmp_path / "b.json").read_text())
    examples = to_dicts(compute_row_features(test_loans, "member_id", "int_rate"))
    assert_same_rows(
        scored, [(e["member_id"], e["int_rate"], predict(model, e)) for e in examples]
    )


def test_training_without_examples_does_not_overwrite_saved_model(spark, model_file):
    train_and_test(
        loans_frame(spark, {"int_rate": None}), loans_frame(spark, {}), model_file
    )
    assert read_model(spark, model_file) == SMALL_MODEL


def test_tuning_selects_lowest_cv_mse(spark, sample_dir):
    cv_results = queries.tune_rate_model(spark, sample_dir).collect()
    _, rates = rated_examples(sample_dir)
    assert sorted(row[:2] for row in cv_results) == [
        (d, t) for d in (2, 4, 6) for t in (10, 30)
    ]
    (best,) = (row for row in cv_results if row.chosen)
    assert (best.examples, best.rate_variance) == (
        len(rates),
        pytest.approx(rates.var()),
    )
    assert best.cv_mse == min(row.cv_mse for row in cv_results) <= 0.3 * rates.var()


def test_tuning_on_noise_finds_no_signal_and_saves_best_model(
    spark, awkward_dir, tmp_path
):
    model_path = str(tmp_path / "model.json")
    cv_results = tune_and_train(
        DataFolder(spark, awkward_dir).loans(), (1, 6), (3,), model_path
    )
    (best,) = cv_results.where("chosen").collect()
    assert best.max_depth == 1
    assert best.cv_mse > 0.97 * best.rate_variance
    assert [len(splits) for _, _, splits in read_model(spark, model_path).paths()] == [
        1
    ] * 6


def test_folds_are_grouped_by_member_id_and_balanced(spark, sample_dir):
    examples = compute_row_features(DataFolder(spark, sample_dir).loans(), "member_id")
    folds = examples.select("member_id", assign_fold(3).alias("fold")).toPandas()
    assert folds.groupby("member_id").fold.nunique().max() == 1
    assert list(folds.fold.value_counts(normalize=True)) == pytest.approx(
        [1 / 3] * 3, abs=0.03
    )


def test_backtest_trains_on_prior_years_and_beats_baseline(spark, sample_dir):
    loans = run_reference_sql(
        "foundation_rows", sample_dir, select="issue_d, int_rate::DOUBLE AS rate"
    )
    months = run_reference_sql(
        "issue_months", sample_dir, select="issue_d, year(issue_month) AS year"
    )
    joined = loans.to_pandas().merge(months.to_pandas()).dropna()
    report = queries.backtest_yearly_retraining(spark, sample_dir).collect()
    assert sorted(row.test_year for row in report) == list(range(2020, 2025))
    for year, train_rows, test_rows, baseline_mae, model_mae in report:
        train_rates = joined.rate[joined.year < year]
        test_rates = joined.rate[joined.year == year]
        assert (train_rows, test_rows) == (len(train_rates), len(test_rates))
        assert baseline_mae == pytest.approx(
            (test_rates - train_rates.mean()).abs().mean()
        )
        assert model_mae <= baseline_mae / 2


def test_prediction_intervals_have_about_90_percent_coverage(spark, sample_dir):
    intervals = queries.predict_rate_intervals(spark, sample_dir).toPandas()
    assert (intervals.rate_low <= intervals.rate_high).all()
    intervals = intervals.dropna(subset="int_rate")
    is_covered = intervals.int_rate.astype(float).between(
        intervals.rate_low, intervals.rate_high
    )
    assert 0.82 <= is_covered.mean() <= 0.96
    low, high = get_source_rates(sample_dir, "loan_1").quantile([0.05, 0.95])
    assert (intervals.rate_high - intervals.rate_low).mean() <= (high - low) / 2


def test_charge_off_risk_ranks_holdout_loans(spark, sample_dir):
    risks = queries.predict_charge_off(spark, sample_dir).toPandas()
    assert risks.p_charge_off.between(0, 1).sum() == len(
        get_source_rates(sample_dir, "loan_2")
    )
    labeled = risks.dropna(subset="charged_off")
    assert pairwise_auc(labeled.p_charge_off, labeled.charged_off.astype(bool)) >= 0.62
    assert abs(labeled.p_charge_off.mean() - labeled.charged_off.mean()) <= 0.08


def test_drift_classifier_separates_only_drifted_sources(
    spark, sample_dir, awkward_dir, caplog
):
    caplog.set_level(logging.INFO, "ratemill")
    for data_dir, min_auc, max_auc in ((sample_dir, 0.59, 1), (awkward_dir, 0, 0.58)):
        scored = source_drift_classifier(spark, data_dir).toPandas()
        assert (
            min_auc
            <= pairwise_auc(scored.p_source_2, scored.source == "loan_2")
            <= max_auc
        )
        assert (
            abs(scored.p_source_2.mean() - (scored.source == "loan_2").mean()) <= 0.05
        )
    assert "most separating features: loan_amnt" in caplog.text


def test_auc_gives_ties_half_credit(spark):
    scored = spark.range(200).selectExpr(
        "id % 7 / 7 AS p", "id % 3 = 0 OR id % 7 = 6 AS outcome"
    )
    scored_pdf = scored.toPandas()
    expected = pairwise_auc(scored_pdf.p, scored_pdf.outcome)
    assert area_under_curve(scored, "p", F.col("outcome")) == pytest.approx(expected)
    assert area_under_curve(scored, "p", F.lit(True)) is None


def test_ridge_weights_match_numpy_reference(spark, data_dir):
    examples, rates = rated_examples(data_dir)
    feature_matrix = np.array(
        [[row[name] for name in FEATURES] for row in examples], float
    )
    means = np.nanmean(feature_matrix, axis=0)
    centered = np.nan_to_num(feature_matrix - means)
    stddevs = centered.std(axis=0)
    standardized = centered / np.where(stddevs > 0, stddevs, 1)
    augmented = np.vstack([standardized, np.sqrt(0.01 * len(rates)) * np.eye(16)])
    weights = np.linalg.lstsq(augmented, np.r_[rates - rates.mean(), np.zeros(16)])[0]
    expected = [
        *zip(FEATURES, means, stddevs, weights),
        ("intercept", None, None, rates.mean()),
    ]
    assert_same_rows(queries.fit_linear_baseline(spark, data_dir), expected)


def test_leaf_refit_matches_sequential_boosting(spark, awkward_dir, live_model):
    model, (examples, rates) = load_model_json(awkward_dir), rated_examples(awkward_dir)
    predictions = np.full(len(rates), model["base_score"])
    expected = {}
    for tree_no, root in enumerate(model["trees"]):
        leaf_ids = np.array(
            [find_leaf(root, example)["nodeid"] for example in examples]
        )
        for nodeid in set(leaf_ids):
            leaf_mask = leaf_ids == nodeid
            value = 0.3 * (rates - predictions)[leaf_mask].sum() / (leaf_mask.sum() + 1)
            expected[tree_no, nodeid] = leaf_mask.sum(), pytest.approx(value, abs=1e-10)
            predictions[leaf_mask] += value

    leaves = queries.refresh_model_leaves(spark, awkward_dir).collect()
    assert [leaf.old_value for leaf in leaves] == [
        leaf.value for _, leaf, _ in live_model.paths()
    ]
    for leaf in leaves:
        assert (leaf.examples, leaf.new_value) == expected.get(
            (leaf.tree_no, leaf.nodeid), (0, 0)
        )

    features = compute_row_features(DataFolder(spark, awkward_dir).loans(), "int_rate")
    multi_pass_model = refit_leaves(features, live_model, leaves_per_pass=200).model
    values = [leaf.value for _, leaf, _ in multi_pass_model.paths()]
    assert values == pytest.approx([leaf.new_value for leaf in leaves], abs=1e-10)


def test_recalibration_matches_isotonic_regression(spark, data_dir):
    columns = "floor(pred_int_rate::DOUBLE * 100)::BIGINT AS points, actual"
    pairs = run_reference_sql("rated_pairs", data_dir, select=columns).to_pandas()
    bins = pairs.groupby("points").actual.agg(["size", "mean", "sum"]).reset_index()
    cum_count, cum_sum = (np.r_[0, bins[name].cumsum()] for name in ("size", "sum"))
    # Max-min formula: for each start, take the minimum mean over ranges that contain the bin.
    # The bin's fitted value is the maximum of those minima.
    fit = np.full(len(bins), -np.inf)
    for start in range(len(bins)):
        means = (cum_sum[start + 1 :] - cum_sum[start]) / (
            cum_count[start + 1 :] - cum_count[start]
        )
        fit[start:] = np.maximum(fit[start:], np.minimum.accumulate(means[::-1])[::-1])
    expected = list(bins.drop(columns="sum").assign(fit=fit).itertuples(index=False))
    assert_same_rows(
        to_sorted_tuples(queries.recalibrate_predictions(spark, data_dir)), expected
    )


def test_calibration_interpolates_and_clamps_new_predictions(spark):
    knots = [(500, 6.0), (700, 9.0)]
    calibration = spark.createDataFrame(knots, ["basis_points", "calibrated_rate"])
    expected = {1.0: 6.0, 5.0: 6.0, 6.0: 7.5, 30.0: 9.0, None: None}
    predictions = spark.createDataFrame(
        [(rate,) for rate in expected], "pred_int_rate float"
    )
    assert dict(apply_calibration(predictions, calibration).collect()) == expected


def test_forest_separates_close_amounts_and_preserves_label_precision(spark):
    rates = {"9600": Decimal("6.0001"), "10300": Decimal(20)}
    loans = loans_frame(
        spark, *[{"loan_amnt": a, "int_rate": rate} for a, rate in rates.items()]
    )
    examples = compute_row_features(
        loans.selectExpr("*", "explode(sequence(1, 1000))"), "int_rate"
    )
    forest = fit_forest(aggregate_training_examples(examples, "int_rate"), RATE_FOREST)
    abs_error = F.abs(F.col("int_rate") - F.col("pred_int_rate"))
    assert (
        score(examples, forest.ensemble()).agg(F.avg(abs_error)).first()[0] <= 0.4 * 7
    )
    min_leaf_value = min(leaf.value for _, leaf, _ in forest.ensemble().paths())
    assert min_leaf_value * len(forest.trees) == pytest.approx(6.0001, abs=1e-9)
