"""Streaming jobs that consume the loan change data capture (CDC) feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions.dates import utc_date
from ratemill.models.ensemble import Ensemble
from ratemill.models.scoring import score
from ratemill.operators.changes import get_latest_changes
from ratemill.operators.features import compute_row_features
from ratemill.operators.summary import summarize
from ratemill.streaming.job import TableJob


class CurrentPredictions(TableJob):
    """Maintains the prediction for each loan's latest change.

    State holds the latest change per loan, including tombstones, so an older change that arrives
    late cannot overwrite a newer one or restore a deleted loan.
    """

    schema = """
        member_id string, change_id bigint, debt_inc_ratio decimal(38,9), cc_rating decimal(38,9),
        pred_int_rate float
    """
    key = ("member_id",)

    def start(self, changes: DataFrame, model: Ensemble, **trigger) -> StreamingQuery:
        features_df = compute_row_features(
            get_latest_changes(changes), "member_id", "change_id", "is_deleted"
        )
        return self._absorb_all(score(features_df, model), "update", trigger)


class DailySummary(TableJob):
    """Computes summary statistics for loan inserts and updates per UTC day."""

    schema = """
        change_date date, changes bigint, term_missing_rate double,
        annual_inc_average decimal(38,9), loan_amnt_average decimal(38,9),
        sub_grade_missing_rate double, home_ownership_missing_rate double,
        purpose_missing_rate double
    """
    key = ("change_date",)

    def start(self, changes: DataFrame, **trigger) -> StreamingQuery:
        upserts_df = self._once_each(changes.filter(~F.col("is_deleted")), "change_id")
        dated_df = upserts_df.withColumn("change_date", utc_date(F.col("changed_at")))
        summary_df = summarize(dated_df, "change_date").withColumnRenamed(
            "loan_rows", "changes"
        )
        return self._absorb_all(summary_df, "update", trigger)
