"""Read and write Parquet tables in the Spark catalog."""

import datetime
import secrets
from contextlib import AbstractContextManager
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemill.errors import LayoutError, TargetError
from ratemill.sources.files import SharedPath
from ratemill.sources.versions import TableVersions, location_clause
from ratemill.workspace import default_settings, scratch_folder, unique_name


class WriteMode(StrEnum):
    """How to write to an existing table. Every mode creates the table if it is missing."""

    APPEND = "append"
    OVERWRITE = "overwrite"
    IF_EMPTY = "if_empty"


@dataclass(frozen=True)
class Warehouse:
    """The tables of one environment, addressed as `namespace.table`.

    `prefix` (e.g. `dev_`) is prepended to every name to isolate environments. New namespaces are
    created under `location`, which defaults to Spark's warehouse directory. Later sessions
    rediscover tables there, even if they start with an empty catalog.
    """

    spark: SparkSession
    prefix: str = ""
    location: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty environment in the shared scratch directory."""
        return cls(spark, f"{unique_name(label)}_", scratch_folder(spark, label))

    def qualified(self, table: str) -> str:
        """Return the prefixed table name used in Spark SQL."""
        return self.prefix + table

    def exists(self, table: str) -> bool:
        versions = self._versions(table)
        if current_versions := versions.current():
            self._create_namespace_of(table)
            versions.publish(current_versions)
        return self.spark.catalog.tableExists(self.qualified(table)) or self._adopt(
            table
        )

    def read(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise TargetError(f"there is no table {self.qualified(table)}")
        return self.spark.table(self.qualified(table))

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table and its namespace. An existing table is left untouched."""
        if not self.exists(table):
            self.overwrite(self.spark.createDataFrame([], schema).limit(0), table)

    def attach(self, table: str, path: str, schema: StructType | None = None) -> None:
        """Register existing Parquet files as an external table without moving or modifying them."""
        self._create_namespace_of(table)
        catalog = self.spark.catalog
        name = self.qualified(table)
        data_path = SharedPath(self.spark, path)
        catalog.createTable(name, data_path.qualified(), "parquet", schema)
        if data_path.count_matches("*=*"):
            catalog.recoverPartitions(name)

    def write(self, df: DataFrame, table: str, mode: WriteMode | str) -> None:
        """Write `df` to `table`. `mode` has no default because overwriting is destructive."""
        writers = {
            WriteMode.APPEND: self.append,
            WriteMode.OVERWRITE: self.overwrite,
            WriteMode.IF_EMPTY: self.fill_if_empty,
        }
        writers[WriteMode(mode)](df, table)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows. Column names and types must match the table schema, in any order."""
        if self.run_dates(table):
            raise TargetError(
                f"{self.qualified(table)} is dated and takes whole snapshots only"
            )
        if not self.exists(table):
            self.overwrite(df, table)
            return
        with self._own_attempt():
            self._in_table_order(df, table).write.insertInto(self.qualified(table))

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Atomically replace the table's data and schema.

        A failed query leaves the old rows intact, and a query may read the table it overwrites.
        """
        self._create_namespace_of(table)
        self._versions(table).store(df)

    def fill_if_empty(self, df: DataFrame, table: str) -> None:
        """Write to a missing or empty table, raising `TargetError` if it already has rows."""
        if self.exists(table) and not self.read(table).isEmpty():
            raise TargetError(
                f"{self.qualified(table)} already holds rows and was left as it is"
            )
        self.append(df, table)

    def write_snapshot(
        self, df: DataFrame, table: str, run_date: datetime.date
    ) -> None:
        """Atomically overwrite one `run_date` partition, leaving the others unchanged."""
        snapshot_df = df.withColumn("run_date", F.lit(run_date))
        if self.exists(table):
            snapshot_df = self._in_table_order(snapshot_df, table)
        if any(version.run_date is None for version in self._versions(table).current()):
            raise TargetError(f"{self.qualified(table)} is no dated table")
        self._create_namespace_of(table)
        self._versions(table).store(snapshot_df.drop("run_date"), run_date)

    def read_snapshot(self, table: str, run_date: datetime.date) -> DataFrame:
        """Read one `run_date` partition. All other partitions are pruned."""
        return self.read(table).filter(F.col("run_date") == run_date).drop("run_date")

    def run_dates(self, table: str) -> list[datetime.date]:
        """Return the sorted dates of all snapshots, including empty ones."""
        return sorted(
            filter(
                None, (version.run_date for version in self._versions(table).current())
            )
        )

    def leftovers(self, table: str) -> list[str]:
        """Complete any interrupted overwrite and return the remaining orphaned directories."""
        versions = self._versions(table)
        if self.exists(table):
            versions.drop_replaced()
        return versions.leftovers()

    def _own_attempt(self) -> AbstractContextManager:
        """Use a random attempt ID to give an insert its own staging directory.

        Otherwise all inserts into a table share one, and the next commit also publishes any files
        left there by a killed job, which duplicates rows on retry.
        """
        attempt_conf = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        return default_settings(self.spark, attempt_conf)

    def _in_table_order(self, df: DataFrame, table: str) -> DataFrame:
        table_dtypes = self.spark.table(self.qualified(table)).dtypes
        if sorted(table_dtypes) != sorted(df.dtypes):
            mismatches = sorted(set(table_dtypes) ^ set(df.dtypes))
            raise LayoutError(
                f"columns do not fit {self.qualified(table)}: {mismatches}"
            )
        return df.selectExpr(*[f"`{name}`" for name, _ in table_dtypes])

    def _adopt(self, table: str) -> bool:
        """Register an unversioned Parquet directory named after the table; return True if found."""
        folder = self._folder(table) / self._parts(table)[1]
        if is_committed := (folder / "_SUCCESS").exists():
            self.attach(table, folder.location)
        return is_committed

    def _versions(self, table: str) -> TableVersions:
        namespace, name = self._parts(table)
        folder = self._folder(table) / f"{name}.versions"
        return TableVersions(self.spark, f"{namespace}.{name}", folder)

    def _create_namespace_of(self, table: str) -> None:
        namespace, _ = self._parts(table)
        if not self.spark.catalog.databaseExists(namespace):
            location = location_clause(self._folder(table))
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location}")

    def _folder(self, table: str) -> SharedPath:
        """Return the directory of the table's namespace."""
        spark, (namespace, _) = self.spark, self._parts(table)
        if self.location:
            return SharedPath(spark, f"{self.location}/{namespace}")
        if spark.catalog.databaseExists(namespace):
            return SharedPath(spark, spark.catalog.getDatabase(namespace).locationUri)
        return SharedPath(
            spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{namespace}.db"
        )

    def _parts(self, table: str) -> tuple[str, str]:
        if "." not in table:
            raise TargetError(f"{table!r} must be written as namespace.table")
        namespace, _, name = self.qualified(table).lower().rpartition(".")
        return namespace, name
