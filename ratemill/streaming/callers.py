"""Per-caller sessionization and retry detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions.dates import MINUTE, time_bucket
from ratemill.models.ensemble import Ensemble
from ratemill.operators.bursts import with_burst_start
from ratemill.operators.joins import shuffle_join
from ratemill.streaming.job import TableJob
from ratemill.streaming.requests import get_request_outcomes
from ratemill.workspace import cached

SESSION_GAP = 30 * MINUTE
RETRY_GAP = MINUTE


class CallerSessions(TableJob):
    """Sessionizes each caller's requests, tracking error counts and the range of quoted rates.

    Spark's session windows require a watermark and drop late data. This job instead merges each
    micro-batch with nearby stored sessions, so arbitrarily late requests can extend or merge them.
    """

    schema = """
        caller_id bigint, first_at timestamp, last_at timestamp, requests bigint, errors bigint,
        min_predicted float, max_predicted float
    """
    key = ("caller_id", "first_at", "last_at")
    looked_up_by = ("caller_id", "last_at")

    def start(self, requests: DataFrame, model: Ensemble, **trigger) -> StreamingQuery:
        outcomes_df = get_request_outcomes(requests.dropna(subset="caller_id"), model)
        single_request_sessions_df = self._once_each(outcomes_df, "request_id").select(
            "caller_id",
            F.col("received_at").alias("first_at"),
            F.col("received_at").alias("last_at"),
            F.lit(1).alias("requests"),
            F.col("error").isNotNull().cast("int").alias("errors"),
            F.col("pred_int_rate").alias("min_predicted"),
            F.col("pred_int_rate").alias("max_predicted"),
        )
        return self._absorb_all(single_request_sessions_df, "append", trigger)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        slot = time_bucket(F.col("first_at"), SESSION_GAP).alias("slot")
        with cached(
            batch_df.groupBy("caller_id", slot)
            .agg(*_session_merge_aggregates())
            .drop("slot")
        ) as partial_sessions_df:
            lookup_filter = self.table.shelves.near(
                partial_sessions_df, "first_at", SESSION_GAP
            )
            existing_df = self.table.read(batch_id, lookup_filter)
            sessions_df = (
                with_burst_start(
                    existing_df.union(partial_sessions_df), ["caller_id"], SESSION_GAP
                )
                .groupBy("caller_id", "burst_start")
                .agg(*_session_merge_aggregates())
                .drop("burst_start")
            )
            self.table.replace(existing_df, sessions_df, batch_id)


class Retries(TableJob):
    """Detects requests that repeat a body sent by the same caller within the previous minute.

    The table stores each request's position in its retry chain. A micro-batch cannot affect
    requests received before its earliest one, so chains are only renumbered from that point on.
    """

    schema = """
        caller_id bigint, digest binary, received_at timestamp, request_id bigint,
        first_request_id bigint, attempt bigint
    """
    key = ("caller_id", "digest", "received_at", "request_id")
    looked_up_by = ("caller_id", "digest", "received_at")

    def start(self, requests: DataFrame, **trigger) -> StreamingQuery:
        valid_df = requests.dropna(subset=["caller_id", "body"])
        keys_df = valid_df.withColumn("digest", F.unhex(F.sha2("body", 256))).select(
            *self.key
        )
        return self._absorb_all(keys_df, "append", trigger)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as incoming_df:
            lookup_filter = self.table.shelves.near(
                incoming_df, "received_at", RETRY_GAP
            )
            stored_attempt = F.max(F.struct("attempt", "first_request_id")).alias(
                "known"
            )
            requests = (
                self.table.read(batch_id, lookup_filter)
                .unionByName(incoming_df, allowMissingColumns=True)
                .groupBy(*self.key)
                .agg(stored_attempt)
            )
            attempts_df = _number_retry_attempts(requests)
            has_changed = F.col("known") != F.struct("attempt", "first_request_id")
            self.table.upsert(attempts_df.filter(has_changed), batch_id)

    def results(self) -> DataFrame:
        retries_df = self.table.read().filter(F.col("attempt") > 1)
        return retries_df.select(
            "request_id", "caller_id", "first_request_id", "attempt"
        )


def _session_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial sessions."""
    agg_funcs = {
        "first_at": F.min,
        "last_at": F.max,
        "requests": F.sum,
        "errors": F.sum,
        "min_predicted": F.min,
        "max_predicted": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _number_retry_attempts(requests: DataFrame) -> DataFrame:
    """Add `first_request_id` and `attempt`, resuming from `known` on each chain's first row."""
    retry_keys = ["caller_id", "digest"]
    order_cols = ["received_at", "request_id"]
    bucketed_df = requests.withColumn(
        "slot", time_bucket(F.col("received_at"), RETRY_GAP)
    )
    slot_stats_df = bucketed_df.groupBy(*retry_keys, "slot").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("requests"),
        F.min(F.struct(*order_cols, "known")).alias("head"),
    )
    chain_window = Window.partitionBy(*retry_keys, "burst_start").orderBy("slot")
    slot_offsets_df = with_burst_start(slot_stats_df, retry_keys, RETRY_GAP).select(
        *retry_keys,
        "slot",
        F.first("head").over(chain_window).alias("head"),
        (F.sum("requests").over(chain_window) - F.col("requests")).alias("earlier"),
    )
    slot_row_number = F.row_number().over(
        Window.partitionBy(*retry_keys, "slot").orderBy(*order_cols)
    )
    prior_attempts = F.zeroifnull(F.col("head.known.attempt") - 1)
    return shuffle_join(
        bucketed_df, slot_offsets_df, [*retry_keys, "slot"]
    ).withColumns(
        {
            "first_request_id": F.coalesce(
                "head.known.first_request_id", "head.request_id"
            ),
            "attempt": prior_attempts + F.col("earlier") + slot_row_number,
        }
    )
