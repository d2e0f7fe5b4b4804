"""Readers for the lender's input tables, each stored as a Parquet dataset in one data folder."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemill import schemas
from ratemill.models.ensemble import Ensemble
from ratemill.sources.files import SharedPath
from ratemill.sources.model_store import load_model, write_model
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import scratch_folder

LOAN_SOURCES = ("loan_1", "loan_2")

# Roughly one Parquet row group, the smallest unit of a file that a task can scan.
_BYTES_PER_SCAN_TASK = 64 << 20


@dataclass(frozen=True)
class DataFolder:
    """Typed readers for the datasets in `folder`.

    Jobs with expensive per-row work pass `spread=True`. Datasets too small to give each core a
    scan task are then repartitioned across all cores; larger datasets are not repartitioned.
    """

    spark: SparkSession
    folder: str
    spread: bool = False

    def source(self, name: str) -> DataFrame:
        """Read the stored loans for one source."""
        return self._read(name, schemas.LOAN_SCHEMA)

    def sources(self) -> dict[str, DataFrame]:
        return {name: self.source(name) for name in LOAN_SOURCES}

    def loans(self) -> DataFrame:
        """Union the loans from all sources, appending a `source` column with each row's origin."""
        source_dfs = [
            df.withColumn("source", F.lit(name)) for name, df in self.sources().items()
        ]
        return reduce(DataFrame.union, source_dfs)

    def csv_records(self) -> DataFrame:
        """Read the archive of delivered files, one row per record."""
        return self._read("loan_csv_records", schemas.RECORD_SCHEMA)

    def changes(self) -> DataFrame:
        return self._read("loan_changes", schemas.CHANGE_SCHEMA)

    def requests(self) -> DataFrame:
        return self._read("rate_requests", schemas.REQUEST_SCHEMA)

    def bookings(self) -> DataFrame:
        return self._read("booked_rates", schemas.BOOKING_SCHEMA)

    def models(self) -> DataFrame:
        return self.spark.read.schema(schemas.MODEL_SCHEMA).parquet(
            self.path("rate_models")
        )

    def model(self, name: str = "live") -> Ensemble:
        """Load and validate the named model."""
        return load_model(self.models(), name)

    def model_file(self, name: str = "live") -> str:
        """Publish a registered model as a JSON file in the shared folder, and return its path."""
        path = f"{scratch_folder(self.spark, 'model')}/model.json"
        return write_model(self.spark, self.model(name), path)

    def attach_sources(self, warehouse: Warehouse) -> list[str]:
        """Register each loan source as a table in its own namespace and return the table names."""
        for name in LOAN_SOURCES:
            warehouse.attach(f"{name}.loan", self.path(name), schemas.LOAN_SCHEMA)
        return [f"{name}.loan" for name in LOAN_SOURCES]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path(name))
        if not self.spread:
            return df
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            SharedPath(self.spark, self.path(name)).size()
            < parallelism * _BYTES_PER_SCAN_TASK
        )
        return df.repartition(parallelism) if is_small else df
