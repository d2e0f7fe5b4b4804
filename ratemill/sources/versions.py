"""Atomic overwrites of a table or date partition, without renaming or copying files.

Each write goes to a new directory and is committed once Spark writes its `_SUCCESS` marker. The
catalog entry only points to the latest directories and is synced with them on every access. If an
overwrite is interrupted at any point, every session sees either the old rows or the new rows.
"""

import datetime
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratemill.sources.files import SharedPath
from ratemill.workspace import unique_name

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)_(all|\d{8})_\w+\Z")
_VERSION_PROPERTY = "ratemill.version"


@dataclass(frozen=True)
class Version:
    """A committed directory containing the full table or a single `run_date` partition."""

    number: int
    run_date: datetime.date | None
    name: str


class TableVersions:
    """Manages the versions of `table` under `folder`. Concurrent writers are not supported.

    Each version is written as a managed table in a dedicated namespace, so Spark deletes its files
    when it is dropped. A catalog cannot drop versions it never registered; see `leftovers`.
    """

    def __init__(self, spark: SparkSession, table: str, folder: SharedPath):
        self._spark = spark
        self._table = table
        self._folder = folder
        self._namespace = "__".join(table.rsplit(".", 1))

    def store(self, df: DataFrame, run_date: datetime.date | None = None) -> None:
        """Write and publish the next version, then drop the versions it supersedes."""
        next_number = (
            max((version.number for version in self._complete()), default=0) + 1
        )
        name = unique_name(
            f"v{next_number:06}_{f'{run_date:%Y%m%d}' if run_date else 'all'}"
        )
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace} {location_clause(self._folder)}"
        )
        df.write.saveAsTable(f"{self._namespace}.{name}", format="parquet")
        self.drop_replaced()

    def drop_replaced(self) -> None:
        """Publish the current versions, then drop superseded ones registered in this catalog."""
        current_versions = self.current()
        self.publish(current_versions)
        for version in set(self._complete()) - set(current_versions):
            self._spark.sql(f"DROP TABLE IF EXISTS {self._namespace}.{version.name}")

    def current(self) -> list[Version]:
        """Return the latest full-table version, or the latest version of each date partition."""
        latest: dict[datetime.date | None, Version] = {}
        for version in self._complete():
            latest = (
                latest | {version.run_date: version}
                if version.run_date
                else {None: version}
            )
        return list(latest.values())

    def leftovers(self) -> list[str]:
        """List non-empty orphaned directories from other sessions' superseded or aborted writes."""
        current_names = {version.name for version in self.current()}
        unused_dirs = (
            self._folder / name
            for name in self._folder.entries()
            if name not in current_names
        )
        return [folder.qualified() for folder in unused_dirs if folder.size()]

    def publish(self, current_versions: list[Version]) -> None:
        """Point the catalog entry at `current_versions` if it is stale."""
        table_exists = self._spark.catalog.tableExists(self._table)
        published_number = 0
        if table_exists:
            properties = dict(
                self._spark.sql(f"SHOW TBLPROPERTIES {self._table}").collect()
            )
            published_number = int(properties.get(_VERSION_PROPERTY, 0))
        for version in sorted(current_versions, key=lambda version: version.number):
            if version.number > published_number:
                (self._switch_date if version.run_date else self._switch_table)(
                    version, table_exists
                )
                self._alter(
                    f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version.number}')"
                )
                table_exists = True

    def _switch_table(self, version: Version, table_exists: bool) -> None:
        schema = self._schema(version)
        location = location_clause(self._folder / version.name)
        if table_exists and self._can_be_repointed(schema):
            self._alter(f"SET {location}")
            return
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")
        self._spark.sql(
            f"CREATE TABLE {self._table} ({schema.toDDL()}) USING parquet {location}"
        )

    def _switch_date(self, version: Version, table_exists: bool) -> None:
        if not table_exists:
            self._spark.sql(
                f"CREATE TABLE {self._table} ({self._schema(version).toDDL()}, run_date date) "
                f"USING parquet PARTITIONED BY (run_date) {location_clause(self._folder)}"
            )
        partition = f"PARTITION (run_date = '{version.run_date}')"
        location = location_clause(self._folder / version.name)
        self._alter(f"ADD IF NOT EXISTS {partition} {location}")
        self._alter(f"{partition} SET {location}")

    def _can_be_repointed(self, schema: StructType) -> bool:
        if self._spark.table(self._table).schema != schema:
            return False
        metadata = dict(
            row[:2] for row in self._spark.sql(f"DESC EXTENDED {self._table}").collect()
        )
        return (
            metadata["Type"] == "EXTERNAL" and "# Partition Information" not in metadata
        )

    def _schema(self, version: Version) -> StructType:
        version_table = f"{self._namespace}.{version.name}"
        if self._spark.catalog.tableExists(version_table):
            return self._spark.table(version_table).schema
        return self._spark.read.parquet((self._folder / version.name).location).schema

    def _complete(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.search, self._folder.committed_folders())
        )
        return [
            Version(
                int(number),
                None if day == "all" else datetime.date.fromisoformat(day),
                name,
            )
            for name, number, day in (match.group(0, 1, 2) for match in matches)
        ]

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self._table} {clause}")


def location_clause(folder: SharedPath) -> str:
    """Build the SQL `LOCATION` clause for a table or namespace stored in `folder`."""
    return "LOCATION '{}'".format(folder.qualified().replace("'", r"\'"))
