"""Run a Spark SQL query and write the result to a table."""

from collections.abc import Mapping

from ratemill.sources.csv_files import check_export_target, write_csv
from ratemill.sources.warehouse import Warehouse, WriteMode


def run_sql(
    warehouse: Warehouse,
    sql: str,
    target_table: str,
    mode: WriteMode | str,
    *,
    parameters: Mapping[str, object] | None = None,
    export_to: str | None = None,
    replace_export: bool = False,
) -> None:
    """Write the result of `sql` to `target_table` and optionally export the whole table as CSV.

    `parameters` are bound to the query's `:name` markers. The export path is checked for conflicts
    before the table is modified, so a rejected call is safe to retry.
    """
    if export_to:
        check_export_target(warehouse.spark, export_to, replace_export)
    warehouse.write(
        warehouse.spark.sql(sql, dict(parameters or {})), target_table, mode
    )
    if export_to:
        write_csv(warehouse.read(target_table), export_to, overwrite=replace_export)
