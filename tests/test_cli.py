import os
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from ratemill import cli
from ratemill.jobs.tables import DEFAULT_TABLES
from ratemill.sources.datasets import DataFolder
from tests.helpers import HEADER, csv_record, to_sorted_tuples, write_files


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_command(command, status=0):
        global_args = ["--prefix", warehouse.prefix, "--location", warehouse.location]
        assert cli.main(global_args + shlex.split(command)) == status

    return run_command


@pytest.fixture
def drop(tmp_path):
    return write_files(
        tmp_path / "drop", {"loans.csv": [HEADER, csv_record(int_rate="24.75")]}
    )


def test_individual_commands_run_from_ingestion_to_error_metric(
    run, warehouse, drop, model_file, tmp_path
):
    run(f"ingest --folder {drop} --table a.loan")
    run(f"ingest-records --folder {drop} --table b.loan --aside b.quarantine")
    run(
        "consolidate --sources a.loan b.loan --table data_foundation.loan --mode if_empty"
    )
    run(
        f"score --model {model_file} --run-date 2024-03-01 --export {tmp_path}/features"
    )
    run("monitor --run-date 2024-03-01 --today 2024-03-02")
    run(
        f"score-export --folder {tmp_path}/features --model {model_file} --table c.scored"
    )
    assert to_sorted_tuples(
        warehouse.read(DEFAULT_TABLES.performance_history).select("value")
    ) == [(4.0,)]
    assert (
        to_sorted_tuples(warehouse.read("c.scored").select("pred_int_rate"))
        == [(26.75,)] * 2
    )


def test_alternative_ingestion_commands(
    run, warehouse, drop, model_file, tmp_path, capsys
):
    run(f"append-raw --folder {drop} --table a.raw")
    run(
        f"merge-deliveries --folder {drop} --table a.merged --aside a.without_id --compact"
    )
    assert warehouse.read("a.raw").count() == warehouse.read("a.merged").count() == 1
    run(f"watch-deliveries --folder {drop} --output {tmp_path}/watch --once")
    scoring_args = f"--model {model_file} --run-date 2024-03-01"
    run(f"chain --deliveries a.loan={drop} {scoring_args} --output {tmp_path}/chain")
    assert "|MSE      |4.0  |" in capsys.readouterr().out


def test_scoring_runs_are_isolated_per_loan_table(
    run, warehouse, drop, model_file, capsys
):
    for name in ("north", "south"):
        run(f"ingest --folder {drop} --table a.{name}")
        run(
            f"score --loans a.{name} --model {model_file} --run-date 2024-03-01 --summary b.{name}"
        )
    output_tables = ["model_monitoring.north_data"]
    output_tables += ["feature_lib_ml.fl_ml_north", "feature_lib_ml.fl_ml_south"]
    run(f"erase --tables {' '.join(output_tables)} --ids a.north")
    assert [warehouse.read(table).count() for table in (*output_tables, "b.north")] == [
        0,
        0,
        1,
        1,
    ]
    capsys.readouterr()
    run(f"leftovers --tables {' '.join(output_tables)}")
    assert capsys.readouterr().out == ""


def test_rejected_write_exits_with_status_one(run, warehouse, tmp_path):
    run(f"sql --sql 'SELECT 1 AS x' --table a.t --mode append --export {tmp_path}/t")
    run("sql --sql 'SELECT 2 AS x' --table a.t --mode if_empty", status=1)
    run("sql --sql 'SELECT 3 AS x' --table a.t --mode overwrite")
    run(f"load-csv --folder {tmp_path}/t --table a.t")
    assert to_sorted_tuples(warehouse.read("a.t")) == [(1,)]


def test_change_log_and_request_log_commands(
    run, spark, warehouse, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    model_arg = f"--model {tmp_path}/model.json"
    loans_arg = f"--loans {data.path('loan_1')}"
    changes_arg = f"--changes {data.path('loan_changes')}"
    date_range_args = "--first 2024-03-01 --last 2024-03-02"
    run(f"train {loans_arg} --test-loans {data.path('loan_2')} {model_arg}")
    run(
        f"backfill {loans_arg} {changes_arg} {model_arg} {date_range_args} --table a.metrics"
    )
    run(
        f"retrain {loans_arg} {changes_arg} {model_arg} {date_range_args} --output {tmp_path}/models"
    )
    assert warehouse.read("a.metrics").count() == 2

    run(
        """sql --sql "SELECT 'gone' AS member_id, '' AS term" --table a.loans --mode append"""
    )
    run(f"merge-changes {changes_arg} --table a.loans")
    assert warehouse.read("a.loans").count() > 1

    data.requests().write.parquet(f"{tmp_path}/in")
    run(f"score-requests --requests {tmp_path}/in {model_arg} --table a.replies")
    run(
        f"watch-requests --folder {tmp_path}/in {model_arg} --output {tmp_path}/out --once"
    )
    run(f"query --name parse_requests --data {awkward_dir} --save-to {tmp_path}/parsed")
    output_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("out/replies", "parsed")
    ]
    counts = {df.count() for df in [*output_dfs, warehouse.read("a.replies")]}
    assert counts == {data.requests().count()}


def test_new_process_reuses_existing_tables(run, warehouse, drop, model_file, tmp_path):
    chain_command = f"chain --deliveries a.loan={drop} --model {model_file} --output {tmp_path}/chain"
    run(f"{chain_command} --run-date 2024-03-01")
    write_files(drop, {"loans.csv": [HEADER, csv_record(int_rate="23.75")]})

    global_args = f"--prefix {warehouse.prefix} --location {warehouse.location}"
    next_day_args = shlex.split(
        f"-m ratemill {global_args} {chain_command} --run-date 2024-03-02"
    )
    env_vars = {
        "PYTHONPATH": str(Path(cli.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
    }
    command = [sys.executable, *next_day_args]
    subprocess.run(
        command, cwd=tmp_path, env=os.environ | env_vars, check=True, timeout=300
    )

    for table in (DEFAULT_TABLES.performance_history, "a.loan"):
        warehouse.spark.catalog.refreshTable(warehouse.qualified(table))
    history_df = warehouse.read(DEFAULT_TABLES.performance_history)
    assert to_sorted_tuples(history_df.select("value")) == [(4.0,), (9.0,)]
    assert warehouse.read("a.loan").count() == 1
