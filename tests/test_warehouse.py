import contextlib
import datetime
import itertools
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratemill.errors import LayoutError, TargetError
from ratemill.jobs.foundation import consolidate
from ratemill.jobs.sql_runner import run_sql
from ratemill.sources.csv_files import read_export
from ratemill.sources.warehouse import Warehouse
from ratemill.workspace import unique_name
from tests.helpers import to_sorted_tuples

MONDAY = datetime.date(2024, 3, 4)
TUESDAY = datetime.date(2024, 3, 5)


def test_append_creates_table_and_matches_columns_by_name(warehouse):
    run_sql(warehouse, "SELECT 'a' AS x, 'b' AS y", "n.t", "append")
    run_sql(
        warehouse, "SELECT :y AS y, 'c' AS x", "n.t", "append", parameters={"y": "d"}
    )
    assert to_sorted_tuples(warehouse.read("n.t")) == [("a", "b"), ("c", "d")]


@pytest.mark.parametrize(
    "misfit", ["SELECT 'a' AS x", "SELECT 1 AS y", "SELECT 1 AS x, 2 AS y"]
)
def test_append_rejects_schema_mismatch(warehouse, misfit):
    run_sql(warehouse, "SELECT 1 AS x", "n.t", "append")
    with pytest.raises(LayoutError):
        run_sql(warehouse, misfit, "n.t", "append")
    assert to_sorted_tuples(warehouse.read("n.t")) == [(1,)]


def test_overwrite_replaces_schema_and_can_read_from_target(spark, warehouse):
    run_sql(warehouse, "SELECT 1 AS x", "n.t", "overwrite")
    warehouse.overwrite(warehouse.read("n.t").selectExpr("string(x + 1) AS y"), "n.t")
    assert warehouse.read("n.t").first().asDict() == {"y": "2"}
    assert [
        table.name for table in spark.catalog.listTables(warehouse.qualified("n"))
    ] == ["t"]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_failed_query_preserves_existing_rows(warehouse, mode):
    run_sql(warehouse, "SELECT 7L AS x", "n.t", mode)
    failing_query = "SELECT if(id = 9, raise_error('boom'), id) AS x FROM range(10)"
    with pytest.raises(Exception, match="boom"):
        run_sql(warehouse, failing_query, "n.t", mode)
    assert to_sorted_tuples(warehouse.read("n.t")) == [(7,)]


def test_failed_initial_write_can_be_retried(warehouse):
    with pytest.raises(Exception, match="boom"):
        run_sql(
            warehouse,
            "SELECT int(raise_error('boom')) x FROM range(9)",
            "n.t",
            "overwrite",
        )
    run_sql(warehouse, "SELECT 1 AS x", "n.t", "overwrite")
    assert to_sorted_tuples(warehouse.read("n.t")) == [(1,)]


def clear_catalog(warehouse):
    """Simulate a new session by copying the files to a warehouse with no catalog entries."""
    root = Path(warehouse.location.removeprefix("file:"))
    new_warehouse = replace(
        warehouse, prefix=f"{unique_name('later')}_", location=str(root)
    )
    shutil.copytree(
        root / warehouse.qualified("n"), root / new_warehouse.qualified("n")
    )
    return new_warehouse


@pytest.mark.parametrize("change", ["rows", "layout", "date"])
def test_overwrite_is_atomic_when_interrupted_at_any_statement(
    spark, monkeypatch, change
):
    def write(warehouse, row_count, column_name="id"):
        if change == "date":
            warehouse.write_snapshot(spark.range(row_count), "n.t", MONDAY)
        else:
            warehouse.overwrite(spark.range(row_count).toDF(column_name), "n.t")

    def failing_sql(*args, original_sql=spark.sql):
        if next(sql_counter) == fail_at:
            raise OSError("lost the cluster")
        return original_sql(*args)

    row_counts = []
    for fail_at in itertools.count():
        warehouse, sql_counter = Warehouse.scratch(spark, "stops"), itertools.count()
        write(warehouse, 2)
        with monkeypatch.context() as patch, contextlib.suppress(OSError):
            patch.setattr(spark, "sql", failing_sql)
            write(warehouse, 5, "other" if change == "layout" else "id")
            break
        row_counts.append(clear_catalog(warehouse).read("n.t").count())
        assert warehouse.read("n.t").count() == row_counts[-1]
    assert set(row_counts) == {2, 5} and row_counts == sorted(row_counts)
    assert warehouse.read("n.t").count() == 5 and warehouse.leftovers("n.t") == []


@pytest.mark.parametrize("dated", [False, True])
def test_failed_rerun_in_new_session_preserves_existing_rows(spark, warehouse, dated):
    def write(target, df):
        if dated:
            target.write_snapshot(df, "n.t", MONDAY)
        else:
            target.overwrite(df, "n.t")

    write(warehouse, spark.range(5))
    reopened = clear_catalog(warehouse)
    with pytest.raises(Exception, match="boom"):
        write(
            reopened,
            spark.range(10).selectExpr("if(id = 9, raise_error('boom'), id) AS id"),
        )
    assert reopened.read("n.t").count() == 5
    write(reopened, spark.range(3))
    assert reopened.read("n.t").count() == 3
    assert spark.read.parquet(reopened.leftovers("n.t")[0]).count() == 5


@pytest.mark.parametrize("dated", [False, True])
@pytest.mark.parametrize("is_registered", [False, True])
def test_uncommitted_files_are_excluded_from_table(
    spark, tmp_path, dated, is_registered
):
    warehouse = Warehouse(spark, f"{unique_name('killed')}_", str(tmp_path))
    versions_dir = tmp_path / warehouse.qualified("n") / "t.versions"

    def write(df):
        if dated:
            warehouse.write_snapshot(df, "n.t", MONDAY)
        else:
            warehouse.append(df, "n.t")

    if is_registered:
        write(spark.range(0))
    # Simulate orphan files left by jobs that were killed after one of their tasks finished.
    orphan_dir = versions_dir / f"v000009_{'20240304' if dated else 'all'}_killed"
    task_dirs = [
        path / "_temporary/0/task_0_0000_m_000000" for path in versions_dir.glob("v*")
    ]
    for path in (orphan_dir, *task_dirs):
        path.mkdir(parents=True)
        pq.write_table(pa.table({"id": [7]}), path / "part-0.parquet")
    write(spark.range(2))
    assert to_sorted_tuples(warehouse.read("n.t").select("id")) == [(0,), (1,)]


def test_externally_created_tables_can_be_read_and_overwritten(spark, tmp_path):
    warehouse = Warehouse(spark, f"{unique_name('others')}_", str(tmp_path))
    spark.range(2).write.parquet(f"{tmp_path}/{warehouse.qualified('n')}/plain")
    assert warehouse.read("n.plain").count() == 2
    spark.range(2).write.saveAsTable(warehouse.qualified("n.managed"))
    for table in ("n.plain", "n.managed"):
        warehouse.overwrite(spark.range(3), table)
        assert warehouse.read(table).count() == 3


def test_if_empty_writes_only_to_empty_or_missing_table(spark, warehouse):
    warehouse.create("n.empty", spark.range(1).schema)
    for table in ("n.empty", "n.missing"):
        warehouse.write(spark.range(2), table, "if_empty")
        with pytest.raises(TargetError, match="already holds rows"):
            warehouse.write(spark.range(5), table, "if_empty")
        assert warehouse.read(table).count() == 2


def test_create_is_noop_for_existing_table(spark, warehouse):
    warehouse.overwrite(spark.range(2), "n.t")
    warehouse.create("n.t", spark.sql("SELECT 'a' AS other").schema)
    assert to_sorted_tuples(warehouse.read("n.t")) == [(0,), (1,)]


def test_snapshot_overwrites_only_its_partition_even_when_empty(spark, warehouse):
    warehouse.write_snapshot(spark.range(2), "n.t", MONDAY)
    warehouse.write_snapshot(spark.range(3), "n.t", TUESDAY)
    warehouse.write_snapshot(spark.range(0), "n.t", TUESDAY)
    assert to_sorted_tuples(warehouse.read("n.t")) == [(0, MONDAY), (1, MONDAY)]
    with pytest.raises(LayoutError):
        warehouse.write_snapshot(spark.sql("SELECT 'a' AS id"), "n.t", MONDAY)
    with pytest.raises(TargetError, match="whole snapshots"):
        warehouse.append(warehouse.read("n.t"), "n.t")
    assert to_sorted_tuples(warehouse.read_snapshot("n.t", MONDAY)) == [(0,), (1,)]
    assert warehouse.run_dates("n.t") == [MONDAY, TUESDAY]


def test_overwriting_export_requires_replace_export(spark, warehouse, tmp_path):
    export_dir = str(tmp_path / "export")
    run_sql(warehouse, "SELECT 1 AS x", "n.t", "append", export_to=export_dir)
    with pytest.raises(TargetError):
        run_sql(warehouse, "SELECT 2 AS x", "n.t", "append", export_to=export_dir)
    run_sql(
        warehouse,
        "SELECT 3 AS x",
        "n.t",
        "append",
        export_to=export_dir,
        replace_export=True,
    )
    assert to_sorted_tuples(
        read_export(spark, export_dir, warehouse.read("n.t").schema)
    ) == [(1,), (3,)]


def test_consolidate_unions_by_position_and_replaces_target_schema(spark, warehouse):
    warehouse.overwrite(spark.range(2), "a.t")
    warehouse.overwrite(spark.range(1).toDF("other_name"), "b.t")
    warehouse.overwrite(spark.sql("SELECT 'old' AS x, 1 AS y"), "c.t")
    assert consolidate(
        warehouse, ["a.t", "b.t"], "c.t", "overwrite"
    ) == warehouse.qualified("c.t")
    assert warehouse.read("c.t").columns == ["id"]
    assert to_sorted_tuples(warehouse.read("c.t")) == [(0,), (0,), (1,)]


def test_consolidate_rejects_source_as_target_and_type_mismatch(spark, warehouse):
    warehouse.overwrite(spark.range(2), "a.t")
    warehouse.overwrite(spark.range(1).select(F.col("id").cast("string")), "b.t")
    with pytest.raises(TargetError):
        consolidate(warehouse, ["a.t"], "A.T", "overwrite")
    with pytest.raises(LayoutError):
        consolidate(warehouse, ["a.t", "b.t"], "c.t", "overwrite")
    assert not warehouse.exists("c.t")
