"""Jobs that train, save and evaluate models on loan data."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.models.calibration import fit_intervals
from ratemill.models.ensemble import Ensemble
from ratemill.models.forest import (
    ForestSettings,
    fit_forest,
    aggregate_training_examples,
)
from ratemill.models.scoring import model_inputs, score, make_multi_model_predictor
from ratemill.models.training import (
    PROBABILITY_FOREST,
    RATE_FOREST,
    area_under_curve,
    backtest_report,
    cross_validate,
    fit_fold_models,
    assign_fold,
    predict_walk_forward,
    prepare_examples,
    with_issue_year,
)
from ratemill.operators.features import compute_row_features
from ratemill.sources.model_store import read_model, write_model
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import materialize

log = logging.getLogger(__name__)


def train_and_test(
    training_loans: DataFrame,
    test_loans: DataFrame,
    model_path: str,
    settings: ForestSettings = RATE_FOREST,
) -> DataFrame:
    """Train and save a rate model, then return its predictions for the test loans."""
    examples = prepare_examples(
        compute_row_features(training_loans, "int_rate"), "int_rate"
    )
    model = _fit_and_store(
        aggregate_training_examples(examples, "int_rate"), settings, model_path
    )
    predictions = score(
        compute_row_features(test_loans, "member_id", "int_rate"), model
    )
    predictions = materialize(
        predictions.select("member_id", "int_rate", "pred_int_rate")
    )
    mae = F.avg(F.abs(F.col("int_rate") - F.col("pred_int_rate")))
    errors = [
        scored.agg(mae).first()[0] for scored in (score(examples, model), predictions)
    ]
    log.info(
        "mean absolute error of %s: %s in training, %s in the test", model_path, *errors
    )
    return predictions


def tune_and_train(
    loans: DataFrame,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    model_path: str,
    num_folds: int = 3,
) -> DataFrame:
    """Run a cross-validated grid search and return the scores.

    The best model is refit on all labeled loans and saved to `model_path`.
    """
    labeled = compute_row_features(
        loans.dropna(subset="int_rate"), "member_id", "int_rate"
    )
    examples = prepare_examples(
        labeled, F.col("int_rate").cast("double"), assign_fold(num_folds).alias("fold")
    )
    training_data = aggregate_training_examples(examples, "int_rate", "fold")
    scores = materialize(
        cross_validate(examples, training_data, num_folds, depths, tree_counts)
    )
    best = scores.filter("chosen").first()
    settings = replace(RATE_FOREST, max_depth=best.max_depth, trees=best.trees)
    _fit_and_store(training_data, settings, model_path)
    log.info("stored %s with %s", model_path, settings)
    return scores


def backtest(
    loans: DataFrame, years: Sequence[int], warehouse: Warehouse, table: str
) -> DataFrame:
    """Run a walk-forward backtest over `years`, save the predictions and return error metrics."""
    features = with_issue_year(
        compute_row_features(loans, "member_id", "int_rate", "issue_d")
    )
    warehouse.overwrite(predict_walk_forward(features, years), table)
    return backtest_report(features, warehouse.read(table), years)


def quote_intervals(
    training_loans: DataFrame, loans: DataFrame, coverage: float = 0.9
) -> DataFrame:
    """Return a prediction interval for each loan's rate at the target `coverage`."""
    interval_model = fit_intervals(
        compute_row_features(training_loans, "member_id", "int_rate"), coverage
    )
    intervals = interval_model.quote(
        compute_row_features(loans, "member_id", "int_rate")
    )
    intervals = materialize(
        intervals.select("member_id", "int_rate", "rate_low", "rate_high")
    )
    low, high = F.col("rate_low"), F.col("rate_high")
    is_covered = F.col("int_rate").between(low, high).cast("int")
    empirical_coverage, mean_width = intervals.agg(
        F.avg(is_covered), F.avg(high - low)
    ).first()
    log.info("coverage %s at a mean width of %s", empirical_coverage, mean_width)
    return intervals


def train_charge_off_model(
    training_loans: DataFrame, loans: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a model on closed loans, then return charge-off probabilities for `loans`."""
    status = F.col("loan_status")
    label = F.when(status == "Charged Off", True).when(status == "Fully Paid", False)

    def build_examples(df: DataFrame) -> DataFrame:
        return compute_row_features(
            df.withColumn("charged_off", label), "member_id", "charged_off"
        )

    training_data = aggregate_training_examples(
        build_examples(training_loans), "charged_off"
    )
    model = _fit_and_store(training_data, PROBABILITY_FOREST, model_path)
    return score(build_examples(loans), model, "risk").select(
        "member_id",
        "charged_off",
        _clip_probability(F.col("risk")).alias("p_charge_off"),
    )


def run_adversarial_validation(
    loans: DataFrame, source: str, num_folds: int = 3
) -> DataFrame:
    """Return each loan's out-of-fold `probability` of coming from `source`, with folds split by ID.

    An AUC well above 0.5 indicates multivariate drift, even if no individual feature shows it.
    The AUC and the most discriminative features are logged.
    """
    is_source = F.col("source") == source
    examples = prepare_examples(
        compute_row_features(loans, "source", "member_id"),
        "source",
        "member_id",
        is_source.alias("is_source"),
        assign_fold(num_folds).alias("fold"),
    )
    training_data = aggregate_training_examples(examples, "is_source", "fold")
    forests = fit_fold_models(training_data, PROBABILITY_FOREST, num_folds)
    predict = make_multi_model_predictor([forest.ensemble() for forest in forests])
    probability = _clip_probability(predict(F.col("fold"), model_inputs(examples)))
    scored = materialize(
        examples.select("source", "member_id", probability.alias("probability"))
    )
    gains = sum((forest.gains() for forest in forests), Counter())
    log.info(
        "area under the curve %s; most separating features: %s",
        area_under_curve(scored, "probability", is_source),
        ", ".join(name for name, _ in gains.most_common(5)),
    )
    return scored


def _fit_and_store(
    training_data: DataFrame, settings: ForestSettings, model_path: str
) -> Ensemble:
    """Fit, save and reload a model so that evaluation uses the same artifact as serving.

    A model with no training examples is not saved, so it never overwrites a valid one.
    """
    spark = training_data.sparkSession
    model = fit_forest(training_data, settings).ensemble()
    return (
        read_model(spark, write_model(spark, model, model_path))
        if model.trees
        else model
    )


def _clip_probability(prediction: Column) -> Column:
    """Cap the prediction at 1, since a sum of rounded leaf values can slightly exceed it."""
    return F.least(prediction.cast("double"), F.lit(1.0))
