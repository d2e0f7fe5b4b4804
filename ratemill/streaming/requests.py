"""Streaming jobs that score rate requests and monitor service health and prediction drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions.dates import HOUR, MINUTE, time_bucket
from ratemill.functions.numbers import psi_term
from ratemill.models.ensemble import Ensemble
from ratemill.operators.requests import REQUEST_ERRORS, score_requests
from ratemill.schemas import FEATURES
from ratemill.streaming.job import StreamJob, TableJob
from ratemill.streaming.neighbours import PartitionedEventStore
from ratemill.streaming.upsert_table import UpsertTable
from ratemill.workspace import cached

_LATENESS_THRESHOLD = 10 * MINUTE


def get_request_outcomes(requests: DataFrame, model: Ensemble) -> DataFrame:
    """Score requests, replacing each body with `error` and `pred_int_rate` before any shuffle."""
    return score_requests(requests, model).drop(*FEATURES, "reply")


class Replies(StreamJob):
    """Write one reply per input row. Stateless; Spark's file sink gives exactly-once output."""

    schema = (
        "request_id bigint, received_at timestamp, pred_int_rate float, error string"
    )

    def start(self, requests: DataFrame, model: Ensemble, **trigger) -> StreamingQuery:
        outcomes = get_request_outcomes(requests, model)
        replies = outcomes.select("request_id", "received_at", "pred_int_rate", "error")
        writer = replies.writeStream.format("parquet").option(
            "path", f"{self.folder}/replies"
        )
        return self._start(writer, trigger)

    def results(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/replies")


class HourlyHealth(TableJob):
    """Aggregate request, error and late-arrival counts and the mean quoted rate per UTC hour."""

    schema = """
        hour_start timestamp, requests bigint, not_object bigint, missing_feature bigint,
        bad_value bigint, late_requests bigint, mean_predicted double
    """
    key = ("hour_start",)

    def start(self, requests: DataFrame, model: Ensemble, **trigger) -> StreamingQuery:
        hour = F.timestamp_micros(time_bucket(F.col("received_at"), HOUR) * HOUR)
        delay = F.unix_micros("logged_at") - F.unix_micros("received_at")
        hourly_metrics = (
            self._once_each(get_request_outcomes(requests, model), "request_id")
            .groupBy(hour.alias("hour_start"))
            .agg(
                F.count("*").alias("requests"),
                *[
                    F.count_if(F.col("error") == error).alias(error)
                    for error in REQUEST_ERRORS
                ],
                F.count_if(delay > _LATENESS_THRESHOLD).alias("late_requests"),
                F.avg("pred_int_rate").alias("mean_predicted"),
            )
        )
        return self._absorb_all(hourly_metrics, "update", trigger)


class QuoteDrift(TableJob):
    """Track the population stability index (PSI) of quoted rates against `baseline` rates.

    Windows span 24 hours and slide every 6 hours. Rates are binned into whole-percent bands. The
    state holds one count per window and band, and the baseline one value per band, so neither
    grows with traffic or with the number of loans.
    """

    schema = "window_start timestamp, requests bigint, psi double"
    key = ("window_start",)

    def __init__(
        self, spark: SparkSession, folder: str, baseline: DataFrame, **options
    ):
        super().__init__(spark, folder, **options)
        self._counts = UpsertTable(
            spark,
            f"{folder}/counts",
            "window_start timestamp, band bigint, count bigint",
            key=("window_start", "band"),
            shelves=PartitionedEventStore(("window_start",), "window_start", buckets=1),
        )
        counts = dict(baseline.groupBy(F.floor("pred_int_rate")).count().collect())
        self._baseline = {
            band: count / sum(counts.values()) for band, count in counts.items()
        }

    def start(self, requests: DataFrame, model: Ensemble, **trigger) -> StreamingQuery:
        window = F.window("received_at", "24 hours", "6 hours")
        quotes = self._once_each(
            get_request_outcomes(requests, model).filter("error IS NULL"), "request_id"
        )
        counts = quotes.groupBy(window, F.floor("pred_int_rate").alias("band")).count()
        updates = counts.select(
            F.col("window.start").alias("window_start"), "band", "count"
        )
        return self._absorb_all(updates, "update", trigger)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the changed counts and recompute PSI for the affected windows only."""
        with cached(batch) as updates:
            self._counts.upsert(updates, batch_id)
            window_filter = self._counts.shelves.near(
                updates, "window_start", before=0, after=0
            )
            super().absorb(
                self._indices(self._counts.read(batch_id + 1, window_filter)), batch_id
            )

    def _indices(self, counts: DataFrame) -> DataFrame:
        baseline = F.map_from_arrays(
            F.lit(list(self._baseline)).cast("array<bigint>"),
            F.lit(list(self._baseline.values())).cast("array<double>"),
        )
        requests = F.col("requests")
        terms = F.map_zip_with(
            baseline,
            "counts",
            lambda _, share, count: psi_term(share, count / requests),
        )
        psi = F.aggregate(F.map_values(terms), F.lit(0.0), lambda acc, term: acc + term)
        windows = counts.groupBy("window_start").agg(
            F.sum("count").alias("requests"),
            F.map_from_entries(F.collect_list(F.struct("band", "count"))).alias(
                "counts"
            ),
        )
        return windows.withColumn("psi", F.when(F.size(baseline) > 0, psi))
