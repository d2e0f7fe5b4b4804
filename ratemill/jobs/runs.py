"""Jobs for a single run date: score the foundation table and later evaluate the predictions."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.dates import utc_date
from ratemill.jobs.tables import DEFAULT_TABLES, RunTables
from ratemill.models.ensemble import Ensemble
from ratemill.models.scoring import score
from ratemill.operators.accuracy import mean_squared_error
from ratemill.operators.features import build_features
from ratemill.operators.summary import MEASURES, summarize
from ratemill.schemas import MODEL_INPUTS
from ratemill.sources.csv_files import write_csv
from ratemill.sources.model_store import read_model
from ratemill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DatedRun:
    """Scoring and monitoring steps for one run date.

    Steps that write a partitioned table overwrite only this date's partition, so they are safe to
    retry. Steps that append to a history table add a row on every call, stamped with `today` (the
    current UTC date by default).
    """

    warehouse: Warehouse
    run_date: datetime.date
    today: datetime.date | None = None
    tables: RunTables = DEFAULT_TABLES

    def scoring(
        self, loans: DataFrame, model_path: str, export_to: str | None = None
    ) -> None:
        """Snapshot, profile, featurize and score the loans with the model at `model_path`."""
        model = read_model(self.warehouse.spark, model_path)
        self.snapshot_inputs(loans)
        self.append_summary(self.read(self.tables.inputs))
        self.store_features(export_to)
        self.store_predictions(model)

    def monitoring(self, loans: DataFrame) -> None:
        """Snapshot the actual rates and append the MSE of this run date's predictions."""
        self.snapshot_actuals(loans)
        self.append_error()

    def snapshot_inputs(self, loans: DataFrame) -> None:
        self._write(loans.select("member_id", *MODEL_INPUTS), self.tables.inputs)

    def append_summary(self, inputs: DataFrame) -> None:
        run_date = F.lit(self.run_date).alias("run_date")
        summary = summarize(inputs).select(self._stamp(), *MEASURES, run_date)
        self.warehouse.append(summary, self.tables.summary_history)

    def store_features(self, export_to: str | None = None) -> None:
        """Write features built from the input snapshot, so they match the summarized rows."""
        self._write(build_features(self.read(self.tables.inputs)), self.tables.features)
        if export_to:
            write_csv(self.read(self.tables.features), export_to, overwrite=True)

    def store_predictions(self, model: Ensemble) -> None:
        self._write(
            score(self.read(self.tables.features), model), self.tables.predictions
        )

    def snapshot_actuals(self, loans: DataFrame) -> None:
        self._write(loans.select("member_id", "int_rate"), self.tables.actuals)

    def append_error(self) -> None:
        predictions_table = self.tables.predictions
        actuals_table = self.tables.actuals
        # Downstream reports depend on these exact column names, including the misspellings.
        mse_df = mean_squared_error(
            self.read(predictions_table), self.read(actuals_table)
        ).select(
            self._stamp(),
            F.lit(self._label(predictions_table)).alias("predict"),
            F.lit(self._label(actuals_table)).alias("actural"),
            F.lit("MSE").alias("indicater"),
            F.col("mse").alias("value"),
        )
        self.warehouse.append(mse_df, self.tables.performance_history)

    def read(self, table: str) -> DataFrame:
        """Read this run date's partition of `table`."""
        return self.warehouse.read_snapshot(table, self.run_date)

    def summaries(self) -> DataFrame:
        """Return this run date's summary history, regardless of when rows were appended."""
        history = self.warehouse.read(self.tables.summary_history)
        return history.filter(F.col("run_date") == self.run_date)

    def errors(self) -> DataFrame:
        """Return this run date's performance history, regardless of when rows were appended."""
        history = self.warehouse.read(self.tables.performance_history)
        return history.filter(F.col("predict") == self._label(self.tables.predictions))

    def _label(self, table: str) -> str:
        return f"{table}_{self.run_date:%Y%m%d}"

    def _write(self, df: DataFrame, table: str) -> None:
        self.warehouse.write_snapshot(df, table, self.run_date)

    def _stamp(self) -> Column:
        today = F.lit(self.today) if self.today else utc_date(F.current_timestamp())
        return today.alias("running_date")
