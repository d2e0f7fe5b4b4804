"""Daily model monitoring and champion/challenger retraining."""

import datetime
import logging
import math
from dataclasses import asdict, dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ratemill.functions.numbers import psi_term
from ratemill.jobs.backfill import days_between
from ratemill.jobs.tables import DEFAULT_TABLES
from ratemill.models.ensemble import Ensemble
from ratemill.models.forest import fit_forest, aggregate_training_examples
from ratemill.models.scoring import score, score_with_models
from ratemill.models.training import RATE_FOREST, assign_fold, prepare_examples
from ratemill.operators.changes import build_daily_snapshots
from ratemill.operators.features import build_features, compute_row_features
from ratemill.operators.pairs import squared_error
from ratemill.sources.model_store import read_model, write_model
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import materialize

log = logging.getLogger(__name__)

DECISIONS_TABLE = "model_monitoring.retraining_decisions"
INITIAL_MODEL = "initial"

_HOLDOUT_FOLDS = 5
_DECISION_SCHEMA = """
    run_date date, new_loans bigint, psi double, psi_limit double, earlier_mse double,
    new_mse double, mse_limit double, alarm string, serving_model string, learned_from date,
    retrained boolean, champion_mse double, challenger_mse double, promoted boolean,
    rescored_loans bigint
"""


@dataclass(frozen=True)
class RetrainingPolicy:
    """Thresholds for triggering retraining and promoting a challenger.

    Each alert threshold includes a sampling noise margin for the day's loan count, set at
    `standard_errors` above the mean noise. Every day can therefore be checked, but a low-volume
    day needs a larger change to trigger an alert.
    """

    max_psi: float = 0.2
    max_error_growth: float = 0.1
    standard_errors: float = 3.0
    days_between_retrainings: int = 3
    min_error_cut: float = 0.01

    def judge(self, day: datetime.date, metrics: Row, serving_model: str) -> "Decision":
        """Check a day's metrics against the drift and error thresholds.

        A threshold is None only when the baseline or new sample has no loans to compare.
        """
        psi_limit = mse_limit = alert = None
        if metrics.psi is not None:
            # Without drift, PSI follows a scaled chi-squared distribution (Yurdakul, 2018).
            dof = metrics.bands - 1
            scale = 1 / metrics.new_loans + 1 / metrics.earlier_loans
            noise_margin = scale * (dof + self.standard_errors * math.sqrt(2 * dof))
            psi_limit = self.max_psi + noise_margin
            alert = "drift" if metrics.psi > psi_limit else None
        if metrics.mse_noise is not None:
            base_mse_limit = (1 + self.max_error_growth) * metrics.earlier_mse
            mse_limit = base_mse_limit + self.standard_errors * metrics.mse_noise
            alert = "error" if metrics.new_mse > mse_limit else alert
        psi_stats = (metrics.psi, psi_limit)
        mse_stats = (metrics.earlier_mse, metrics.new_mse, mse_limit)
        return Decision(
            day, metrics.new_loans, *psi_stats, *mse_stats, alert, serving_model
        )


@dataclass
class Decision:
    """Monitoring metrics and retraining outcome for one day.

    `serving_model` is the model in use at the end of the day. If it is a retrained model,
    `learned_from` is the start date of its training window.
    """

    run_date: datetime.date
    new_loans: int
    psi: float | None
    psi_limit: float | None
    earlier_mse: float | None
    new_mse: float | None
    mse_limit: float | None
    alarm: str | None
    serving_model: str
    learned_from: datetime.date | None = None
    retrained: bool = False
    champion_mse: float | None = None
    challenger_mse: float | None = None
    promoted: bool = False
    rescored_loans: int = 0


def run_retraining(
    loans: DataFrame,
    changes: DataFrame,
    initial_model: Ensemble,
    start_date: datetime.date,
    end_date: datetime.date,
    warehouse: Warehouse,
    model_folder: str,
    policy: RetrainingPolicy = RetrainingPolicy(),
) -> DataFrame:
    """Run the retraining check for each unprocessed day and return the full decision history.

    Each day, new and updated loans are compared with the model's baseline loans on prediction
    drift and error. On an alert, a challenger is trained only on loans since the alerts began, as
    older data would dilute the shift. Both models are evaluated on a 20% holdout of those IDs that
    no challenger is ever trained on. A promoted challenger is saved to `model_folder`. Loans are
    rescored after a promotion and on `end_date`.
    """
    spark = warehouse.spark
    history = _load_decisions(warehouse)
    serving_model = history[-1].serving_model if history else INITIAL_MODEL
    train_start = history[-1].learned_from if history else None
    champion = initial_model
    if serving_model != INITIAL_MODEL:
        champion = read_model(spark, f"{model_folder}/{serving_model}.json")

    baseline_date = min(
        start_date,
        train_start or start_date,
        _get_alert_start_date(history, start_date),
    ) - datetime.timedelta(1)
    snapshots = materialize(
        build_daily_snapshots(loans, changes, baseline_date, end_date)
    )
    keep_cols = ("int_rate", "first_day", "last_day")
    is_holdout = (assign_fold(_HOLDOUT_FOLDS) == 0).alias("held_out")
    examples = prepare_examples(
        compute_row_features(snapshots, "member_id", *keep_cols), *keep_cols, is_holdout
    )
    prediction_stats = _aggregate_prediction_stats(examples, champion)

    for day in days_between(start_date, end_date):
        if history and day <= history[-1].run_date:
            continue
        is_current = F.lit(day).between(F.col("first_day"), F.col("last_day"))
        in_window = F.col("first_day").between(train_start or baseline_date, day)
        metrics = _compute_health_metrics(
            prediction_stats.filter(in_window), is_new=F.col("first_day") == day
        )
        decision = policy.judge(day, metrics, serving_model)
        days_since_retrains = [
            (day - past.run_date).days for past in history if past.retrained
        ]

        if decision.alarm and all(
            days >= policy.days_between_retrainings for days in days_since_retrains
        ):
            alert_start = _get_alert_start_date(history, day)
            is_recent = is_current & (F.col("first_day") >= alert_start)
            challenger = _train_and_evaluate_challenger(
                examples.filter(is_recent), champion, policy, decision
            )
            if decision.promoted:
                champion = challenger
                serving_model = f"retrained_{day:%Y%m%d}"
                write_model(spark, champion, f"{model_folder}/{serving_model}.json")
                train_start = alert_start
                prediction_stats = _aggregate_prediction_stats(examples, champion)
        decision.serving_model, decision.learned_from = serving_model, train_start
        if decision.promoted or day == end_date:
            predictions = score(build_features(snapshots.filter(is_current)), champion)
            warehouse.write_snapshot(predictions, DEFAULT_TABLES.predictions, day)
            saved_predictions = warehouse.read_snapshot(DEFAULT_TABLES.predictions, day)
            decision.rescored_loans = saved_predictions.count()

        decision_df = spark.createDataFrame(
            pa.Table.from_pylist([asdict(decision)]), _DECISION_SCHEMA
        )
        warehouse.append(decision_df, DECISIONS_TABLE)
        history.append(decision)
        log.info("%s", decision)
    return warehouse.read(DECISIONS_TABLE)


def _load_decisions(warehouse: Warehouse) -> list[Decision]:
    """Load the daily decisions, sorted by run date."""
    rows = (
        warehouse.read(DECISIONS_TABLE).collect()
        if warehouse.exists(DECISIONS_TABLE)
        else []
    )
    return sorted(
        (Decision(*row) for row in rows), key=lambda decision: decision.run_date
    )


def _get_alert_start_date(history: list[Decision], day: datetime.date) -> datetime.date:
    """Return the start date of the consecutive alerts preceding `day`, or `day` if none."""
    consecutive_alerts = takewhile(lambda decision: decision.alarm, reversed(history))
    return min((decision.run_date for decision in consecutive_alerts), default=day)


def _aggregate_prediction_stats(examples: DataFrame, model: Ensemble) -> DataFrame:
    """Aggregate row counts and errors by validity period and one-percent prediction bin.

    Health metrics for any day can be computed from these aggregates.
    """
    return materialize(
        score(examples, model)
        .groupBy("first_day", "last_day", F.floor("pred_int_rate").alias("band"))
        .agg(
            F.count("*").alias("rows"),
            F.count("int_rate").alias("rated"),
            F.sum(squared_error("int_rate", "pred_int_rate")).alias("squares"),
            F.sum(squared_error("int_rate", "pred_int_rate") ** 2).alias("fourths"),
        )
    )


def _compute_health_metrics(prediction_stats: DataFrame, is_new: Column) -> Row:
    """Compute prediction drift (PSI) between baseline and new loans, and the MSE of each cohort.

    `mse_noise` is the standard error of the MSE difference, assuming no distribution shift.
    """
    cohorts = {"earlier": ~is_new, "new": is_new}
    bin_stats = prediction_stats.groupBy("band").agg(
        *[
            F.sum(F.when(in_cohort, F.col(stat)).otherwise(0)).alias(f"{cohort}_{stat}")
            for cohort, in_cohort in cohorts.items()
            for stat in ("rows", "rated", "squares", "fourths")
        ]
    )
    # The unpartitioned window is small: one row per one-percent bin.
    global_window = Window.partitionBy()
    # Additive smoothing of 0.5 per bin limits the impact of bins that are empty by chance.
    counts = [F.col(f"{cohort}_rows") + 0.5 for cohort in cohorts]
    proportions = [count / F.sum(count).over(global_window) for count in counts]
    has_both_cohorts = (F.sum("earlier_rows") > 0) & (F.sum("new_rows") > 0)

    def mean(cohort: str, stat: str) -> Column:
        return F.try_divide(F.sum(f"{cohort}_{stat}"), F.sum(f"{cohort}_rated"))

    variance = F.abs(mean("earlier", "fourths") - mean("earlier", "squares") ** 2)
    std_error = F.sqrt(
        sum(F.try_divide(variance, F.sum(f"{cohort}_rated")) for cohort in cohorts)
    )
    return (
        bin_stats.withColumn("psi", psi_term(*proportions))
        .agg(
            F.count("*").alias("bands"),
            F.when(has_both_cohorts, F.sum("psi")).alias("psi"),
            std_error.alias("mse_noise"),
            *[
                F.zeroifnull(F.sum(f"{cohort}_rows")).alias(f"{cohort}_loans")
                for cohort in cohorts
            ],
            *[mean(cohort, "squares").alias(f"{cohort}_mse") for cohort in cohorts],
        )
        .first()
    )


def _train_and_evaluate_challenger(
    examples: DataFrame,
    champion: Ensemble,
    policy: RetrainingPolicy,
    decision: Decision,
) -> Ensemble:
    """Train a challenger and record its holdout comparison with the champion in `decision`."""
    training_data = aggregate_training_examples(
        examples.filter("NOT held_out"), "int_rate"
    )
    challenger = fit_forest(training_data, RATE_FOREST).ensemble()
    models = {"champion": champion, "challenger": challenger}
    champion_mse, challenger_mse = (
        score_with_models(examples.filter("held_out"), models)
        .agg(*[F.avg(squared_error("int_rate", name)) for name in models])
        .first()
    )
    decision.retrained, decision.champion_mse, decision.challenger_mse = (
        True,
        champion_mse,
        challenger_mse,
    )
    decision.promoted = (
        challenger_mse is not None
        and challenger_mse < (1 - policy.min_error_cut) * champion_mse
    )
    return challenger
