"""Streaming error metrics that compare quoted rates with the rates booked later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions.dates import HOUR, utc_date
from ratemill.models.ensemble import Ensemble
from ratemill.operators.accuracy import weighted_mean_aggregates
from ratemill.operators.joins import skew_safe_join
from ratemill.operators.pairs import squared_error
from ratemill.operators.requests import score_requests
from ratemill.streaming.job import TableJob
from ratemill.streaming.neighbours import PartitionedEventStore
from ratemill.streaming.upsert_table import UpsertTable
from ratemill.workspace import cached

BOOKING_PERIOD = 168 * HOUR
_MEANS = ("mean_actual", "mean_predicted", "mse")


class BookedError(TableJob):
    """Computes prediction error per UTC booking date for quotes booked within a week.

    Either side can arrive first and arbitrarily late, so a stream-stream join could never evict
    state, and it would send all bookings for a request to one task. Instead, quotes and bookings
    are stored in a Parquet ledger, and each micro-batch adds its newly matched pairs.
    """

    schema = """
        booked_date date, pairs bigint, mean_actual double, mean_predicted double, mse double
    """
    key = ("booked_date",)

    def __init__(self, spark: SparkSession, folder: str, **options):
        super().__init__(spark, folder, **options)
        self._ledger = UpsertTable(
            spark,
            f"{folder}/ledger",
            "request_id bigint, booking_id bigint, at timestamp, rate double",
            key=("request_id", "booking_id", "at"),
            shelves=PartitionedEventStore(("request_id",), "at", self._buckets),
        )

    def start(
        self, requests: DataFrame, bookings: DataFrame, model: Ensemble, **trigger
    ) -> StreamingQuery:
        booked_df = bookings.dropna(subset=["request_id", "int_rate"]).select(
            "request_id",
            "booking_id",
            F.col("booked_at").alias("at"),
            F.col("int_rate").cast("double").alias("rate"),
        )
        scored_df = score_requests(requests, model).filter(F.col("error").isNull())
        quotes_df = scored_df.select(
            "request_id", F.lit(None), "received_at", "pred_int_rate"
        )
        return self._absorb_all(booked_df.union(quotes_df), "append", trigger)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as incoming_df:
            lookup_filter = self._ledger.shelves.near(
                incoming_df, "at", BOOKING_PERIOD, BOOKING_PERIOD
            )
            existing_df = self._ledger.read(batch_id, lookup_filter).withColumn(
                "is_new", F.lit(False)
            )
            combined_df = existing_df.union(
                incoming_df.withColumn("is_new", F.lit(True))
            )
            deduplicated_df = combined_df.groupBy(*batch_df.columns).agg(
                F.bool_and("is_new").alias("is_new")
            )
            with cached(deduplicated_df) as events_df:
                self._ledger.upsert(events_df.filter("is_new"), batch_id)
                metrics_df = self.table.read(batch_id).union(_new_pairs(events_df))
                self.table.upsert(
                    metrics_df.groupBy("booked_date").agg(
                        *weighted_mean_aggregates(*_MEANS)
                    ),
                    batch_id,
                )


def _new_pairs(events_df: DataFrame) -> DataFrame:
    """Return a daily metrics row for each quote-booking pair with at least one new side."""
    join_sides = {}
    for name, predicate in (("quote", F.isnull), ("booking", F.isnotnull)):
        side_df = events_df.filter(predicate("booking_id"))
        join_sides[name] = side_df.select(
            "request_id", F.struct("at", "rate", "is_new").alias(name)
        )
    delay = F.unix_micros("booking.at") - F.unix_micros("quote.at")
    return (
        skew_safe_join(join_sides["booking"], join_sides["quote"], "request_id")
        .filter(
            delay.between(0, BOOKING_PERIOD)
            & (F.col("quote.is_new") | F.col("booking.is_new"))
        )
        .select(
            utc_date(F.col("booking.at")),
            F.lit(1),
            "booking.rate",
            "quote.rate",
            squared_error("booking.rate", "quote.rate"),
        )
    )
