"""Backfill summary statistics and model error for past run dates."""

import datetime

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ratemill.models.ensemble import Ensemble
from ratemill.models.scoring import score
from ratemill.operators.accuracy import mean_squared_error, weighted_mean_aggregates
from ratemill.operators.changes import build_daily_snapshots
from ratemill.operators.features import build_features
from ratemill.operators.summary import summary_measures, summary_totals
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import materialize


def days_between(start: datetime.date, end: datetime.date) -> list[datetime.date]:
    return [
        start + datetime.timedelta(offset) for offset in range((end - start).days + 1)
    ]


def backfill(
    loans: DataFrame,
    changes: DataFrame,
    model: Ensemble,
    start: datetime.date,
    end: datetime.date,
    warehouse: Warehouse,
    table: str,
) -> list[datetime.date]:
    """Append a `daily_metrics` row for each date missing from `table` and return those dates."""
    missing_dates = days_between(start, end)
    if warehouse.exists(table):
        in_range = warehouse.read(table).filter(F.col("run_date").between(start, end))
        existing_dates = {
            row.run_date for row in in_range.select("run_date").distinct().collect()
        }
        missing_dates = [day for day in missing_dates if day not in existing_dates]
    if missing_dates:
        metrics = daily_metrics(
            loans, changes, model, missing_dates[0], missing_dates[-1]
        )
        warehouse.append(metrics.filter(F.col("run_date").isin(missing_dates)), table)
    return missing_dates


def daily_metrics(
    loans: DataFrame,
    changes: DataFrame,
    model: Ensemble,
    start: datetime.date,
    end: datetime.date,
) -> DataFrame:
    """Compute loan summary statistics and model error as of the end of each `run_date`.

    Each loan version is parsed and scored once, however long it was valid. Versions are
    pre-aggregated by validity period, and only those aggregates are exploded into daily rows.
    """
    versions = materialize(build_daily_snapshots(loans, changes, start, end))
    period_cols = ("first_day", "last_day")

    def group_by_day(df: DataFrame) -> GroupedData:
        return df.withColumn("run_date", F.explode(F.sequence(*period_cols))).groupBy(
            "run_date"
        )

    period_totals = summary_totals(versions, *period_cols)
    total_cols = period_totals.columns[len(period_cols) :]
    summaries = group_by_day(period_totals).agg(
        *[F.sum(name).alias(name) for name in total_cols]
    )

    # Add the start date to the join key so predictions only match actuals of the same version.
    keyed = versions.withColumn(
        "member_id", F.concat(F.col("first_day").cast("string"), "member_id")
    )
    errors = mean_squared_error(
        score(build_features(keyed), model), keyed, *period_cols
    )

    date_spine = loans.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date")
    )
    return (
        date_spine.join(summaries, "run_date", "left")
        .join(
            group_by_day(errors).agg(*weighted_mean_aggregates("mse")),
            "run_date",
            "left",
        )
        .select("run_date", "loan_rows", *summary_measures(), "pairs", "mse")
        .fillna(0, subset=["loan_rows", "pairs"])
    )
