"""Erase loans from date-partitioned tables so that no daily snapshot retains their data."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.operators.joins import lookup_join
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("rows_before", "erased_rows", "erased_ids", "rows_after", "kept_ids")
_REPORT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "run_date": pa.date32(),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
    }
)


def erase_loans(
    warehouse: Warehouse, tables: Sequence[str], ids: DataFrame
) -> DataFrame:
    """Delete rows matching the `member_id`s in `ids` from every date partition of `tables`.

    Only affected partitions are rewritten, each atomically, so a failed erasure loses no data and
    is safe to retry. Returns erased and remaining counts per table and date. Orphaned folders that
    the catalog cannot delete are logged as warnings and must be removed by their owner.
    """
    ids_to_erase = materialize(ids.select("member_id").dropna().distinct())
    reports = run_concurrently(
        warehouse.spark,
        lambda table: _erase_from_table(warehouse, table, ids_to_erase),
        tables,
    )
    rows = [
        dict(zip(_REPORT_SCHEMA.names, row)) for report in reports for row in report
    ]
    return warehouse.spark.createDataFrame(pa.Table.from_pylist(rows, _REPORT_SCHEMA))


def _erase_from_table(
    warehouse: Warehouse, table: str, ids_to_erase: DataFrame
) -> list[tuple]:
    join_key = "uuid" if "uuid" in warehouse.read(table).columns else "member_id"
    ids_to_erase = ids_to_erase.toDF(join_key)

    def count_by_date(df: DataFrame) -> dict:
        counts = df.groupBy("run_date").agg(F.count("*"), F.count_distinct(join_key))
        return {run_date: date_counts for run_date, *date_counts in counts.collect()}

    erased_counts = count_by_date(
        lookup_join(warehouse.read(table), ids_to_erase, join_key, "left_semi")
    )
    for run_date in sorted(erased_counts):
        remaining = lookup_join(
            warehouse.read_snapshot(table, run_date),
            ids_to_erase,
            join_key,
            "left_anti",
        )
        warehouse.write_snapshot(remaining, table, run_date)
    for folder in warehouse.leftovers(table):
        log.warning(
            "%s may still hold erased rows; remove it to complete the erasure", folder
        )

    remaining_counts = count_by_date(warehouse.read(table))
    report = []
    for run_date in warehouse.run_dates(table):
        (erased_rows, erased_ids), counts_after = erased_counts.get(
            run_date, (0, 0)
        ), remaining_counts.get(run_date, (0, 0))
        report.append(
            (
                table,
                run_date,
                erased_rows + counts_after[0],
                erased_rows,
                erased_ids,
                *counts_after,
            )
        )
    return report
