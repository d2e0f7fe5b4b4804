"""Tests for reruns, interruptions and failure recovery of date-partitioned jobs."""

import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ratemill.errors import ModelError
from ratemill.jobs.backfill import backfill, daily_metrics
from ratemill.jobs.chain import run_chain
from ratemill.jobs.changes import merge_changes, rescore_changes, store_predictions
from ratemill.jobs.erasure import erase_loans
from ratemill.jobs.foundation import consolidate_and_deduplicate, validate_loans
from ratemill.jobs.retraining import run_retraining
from ratemill.jobs.runs import DatedRun
from ratemill.jobs.tables import DEFAULT_TABLES as TABLES
from ratemill.operators.changes import (
    to_merge_target,
    build_version_history,
    versions_as_of,
    get_latest_changes,
)
from ratemill.operators.summary import MEASURES
from ratemill.plans.accuracy.queries import catch_up_missed_run, score_portfolios
from ratemill.schemas import LOAN_VALUES
from ratemill.sources.csv_files import read_csv
from ratemill.sources.datasets import DataFolder
from ratemill.sources.model_store import read_model
from tests.helpers import (
    HEADER,
    SMALL_MODEL,
    assert_same_rows,
    at,
    run_reference_sql,
    changes_frame,
    csv_record,
    make_data_folder,
    loans_frame,
    to_sorted_tuples,
    write_files,
)

DAY = [datetime.date(2024, 3, 1) + datetime.timedelta(offset) for offset in range(7)]


def test_scoring_rerun_overwrites_only_its_run_date(
    spark, warehouse, model_file, tmp_path
):
    export_path = str(tmp_path / "export")
    for day, member_ids in ((0, "ab"), (1, "cde"), (1, "f")):
        loans = loans_frame(
            spark, *[{"member_id": member_id} for member_id in member_ids]
        )
        DatedRun(warehouse, DAY[day]).scoring(loans, model_file, export_path)
    for table in (TABLES.inputs, TABLES.features, TABLES.predictions):
        stored = warehouse.read(table)
        assert to_sorted_tuples(stored.select(stored[0], "run_date")) == list(
            zip("abf", [DAY[0], *DAY])
        )
    assert to_sorted_tuples(read_csv(spark, export_path).select("uuid")) == [("f",)]
    assert warehouse.read(TABLES.summary_history).count() == 3


def test_invalid_model_fails_run_before_any_write(spark, warehouse, tmp_path):
    (tmp_path / "cut.json").write_text(SMALL_MODEL.to_json()[:-3])
    with pytest.raises(ModelError):
        DatedRun(warehouse, DAY[0]).scoring(
            loans_frame(spark, {}), str(tmp_path / "cut.json")
        )
    assert not warehouse.exists(TABLES.inputs)


def test_monitoring_reads_one_date_and_appends_even_without_matches(spark, warehouse):
    prediction_rows = [("a", 10.0), ("b", 12.0), ("c", 9.0), ("d", 7.0), (None, 1.0)]
    predictions = spark.createDataFrame(
        prediction_rows, "uuid string, pred_int_rate float"
    )
    warehouse.write_snapshot(predictions, TABLES.predictions, DAY[0])
    rates = {
        "a": Decimal(11),
        "b": Decimal(15),
        "c": None,
        "e": Decimal(5),
        None: Decimal(9),
    }
    loans = loans_frame(
        spark, *[{"member_id": m, "int_rate": rate} for m, rate in rates.items()]
    )
    for day in (1, 0):
        DatedRun(warehouse, DAY[day], today=DAY[day + 2]).monitoring(loans)
    history = warehouse.read(TABLES.performance_history).select("running_date", "value")
    assert dict(history.collect()) == {DAY[2]: 5.0, DAY[3]: None}


def test_chain_resumes_after_failure(warehouse, model_file, tmp_path, monkeypatch):
    files = {
        f"{name}/loans.csv": [HEADER, csv_record(int_rate="27.75")] for name in "ab"
    }
    source_dirs = {
        f"{name}.loan": f"{write_files(tmp_path, files)}/{name}" for name in "ab"
    }

    def run():
        return run_chain(
            warehouse, source_dirs, model_file, DAY[0], str(tmp_path / "work")
        )

    def append_then_fail(self, inputs, original_append=DatedRun.append_summary):
        original_append(self, inputs)
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(DatedRun, "append_summary", append_then_fail)
        run()
    assert not warehouse.exists(TABLES.predictions)
    member_ids = to_sorted_tuples(warehouse.read(TABLES.foundation).select("member_id"))

    assert run() == ["summarize", "featurize", "score", "measure"]
    assert run() == []
    assert (
        to_sorted_tuples(warehouse.read(TABLES.predictions).select("uuid"))
        == member_ids
    )
    assert warehouse.read(TABLES.summary_history).count() == 1
    assert to_sorted_tuples(
        warehouse.read(TABLES.performance_history).select("value")
    ) == [(1.0,)]


@pytest.mark.parametrize("stop_after", ["ingest_a.loan", "consolidate", "score"])
def test_interleaved_chains_are_isolated_by_run_date(
    warehouse, model_file, tmp_path, stop_after
):
    def run(day, **options):
        files = {"loans.csv": [HEADER, csv_record(int_rate=f"{27.75 + day}")]}
        source_dirs = {"a.loan": write_files(tmp_path / str(day), files)}
        run_chain(
            warehouse, source_dirs, model_file, DAY[day], f"{tmp_path}/work", **options
        )

    run(0, today=DAY[1], stop_after=stop_after)
    run(1, today=DAY[1])
    run(0, today=DAY[1])
    for day, mse in enumerate([1.0, 4.0]):
        assert to_sorted_tuples(
            DatedRun(warehouse, DAY[day]).errors().select("value")
        ) == [(mse,)]
        assert DatedRun(warehouse, DAY[day]).summaries().count() == 1


def test_history_running_date_defaults_to_current_utc_date(spark, warehouse):
    start_date = datetime.datetime.now(datetime.UTC).date()
    DatedRun(warehouse, DAY[0]).append_summary(loans_frame(spark, {}))
    row = warehouse.read(TABLES.summary_history).first()
    assert start_date <= row.running_date <= datetime.datetime.now(datetime.UTC).date()
    assert row.run_date == DAY[0]


def test_catch_up_run_matches_standalone_run(spark, sample_dir, tmp_path):
    records = pq.read_table(f"{sample_dir}/loan_csv_records.parquet")
    early_records = records.filter(pc.field("landed_at") < at(4 * 86400))
    dirs_by_date = {
        DAY[3]: make_data_folder(sample_dir, tmp_path, loan_csv_records=early_records),
        DAY[6]: sample_dir,
    }
    report = catch_up_missed_run(spark, sample_dir)
    metric_cols = ["predictions", *MEASURES, "mse"]
    for run_date, input_dir in dirs_by_date.items():
        expected = run_reference_sql(
            "files_to_model_error", input_dir, ", ".join(metric_cols)
        )
        assert_same_rows(
            report.filter(report.run_date == run_date).select(metric_cols), expected
        )
    dates = to_sorted_tuples(report.select("run_date", "profiled_on", "measured_on"))
    assert dates == [
        (DAY[3], DAY[6], DAY[6]),
        (DAY[6], DAY[6], datetime.date(2024, 3, 8)),
    ]


def test_portfolios_are_scored_independently(spark, awkward_dir, tmp_path):
    empty_loans = pq.read_schema(f"{awkward_dir}/loan_1.parquet").empty_table()
    expected = []
    for name, other_name in (("loan_1", "loan_2"), ("loan_2", "loan_1")):
        input_dir = make_data_folder(
            awkward_dir, tmp_path / name, **{other_name: empty_loans}
        )
        n_loans = len(run_reference_sql("foundation_rows", input_dir))
        n_featurized = len(run_reference_sql("loan_features", input_dir))
        (measures,) = to_sorted_tuples(
            run_reference_sql("data_summary_history", input_dir).sort_by(
                "running_date"
            )[1:]
        )
        (mse_row,) = to_sorted_tuples(
            run_reference_sql("model_performance_run", input_dir, "any_value(value)")
        )
        history_tables = f"{name}_data_summary", f"model_performance_{name}"
        expected.append(
            (
                name,
                *history_tables,
                n_loans,
                n_featurized,
                n_featurized,
                n_loans,
                *measures[1:],
                *mse_row,
            )
        )
    assert_same_rows(score_portfolios(spark, awkward_dir), expected)


def test_erasure_purges_loans_from_disk_and_skips_unaffected_partitions(
    spark, warehouse
):
    for day, member_ids in enumerate(
        [["gone", "gone", "GONE", None, None], ["stays"], []]
    ):
        loans = loans_frame(
            spark, *[{"member_id": member_id} for member_id in member_ids]
        )
        DatedRun(warehouse, DAY[day]).snapshot_actuals(loans)
    warehouse_dir = Path(warehouse.location.removeprefix("file:"))
    unaffected_files = set(warehouse_dir.rglob("*_20240302_*/*.parquet"))
    ids = spark.createDataFrame([("gone",), ("unknown",), (None,)], ["member_id"])
    reports = [
        erase_loans(warehouse, [TABLES.actuals], ids).drop("table_name")
        for _ in range(2)
    ]

    unaffected_rows = [(DAY[1], 1, 0, 0, 1, 1), (DAY[2], 0, 0, 0, 0, 0)]
    assert to_sorted_tuples(reports[0]) == [(DAY[0], 5, 2, 1, 3, 1), *unaffected_rows]
    assert to_sorted_tuples(reports[1]) == [(DAY[0], 3, 0, 0, 3, 1), *unaffected_rows]
    files = set(warehouse_dir.rglob("*.parquet"))
    ids_on_disk = {
        member_id for file in files for member_id in pq.read_table(file)[0].to_pylist()
    }
    assert ids_on_disk == {"GONE", "stays", None} and set() < unaffected_files < files


def test_merge_reports_action_counts_and_is_idempotent(spark, warehouse):
    loans = loans_frame(
        spark, *[{"member_id": member_id} for member_id in ("a", "a", "b", "c", None)]
    )
    warehouse.overwrite(to_merge_target(loans), "n.t")
    deletes = [
        {"member_id": member_id, "is_deleted": True} for member_id in ("b", "unknown")
    ]
    changes = changes_frame(spark, {"member_id": "a"}, {"member_id": "new"}, *deletes)
    report = merge_changes(changes, warehouse, "n.t")
    assert report == {"replaced": 1, "inserted": 1, "deleted": 1, "ignored": 1}
    merge_changes(changes, warehouse, "n.t")
    merged = warehouse.read("n.t").select("member_id", "change_id")
    assert_same_rows(merged, [("a", 0), ("new", 1), ("c", None), (None, None)])


def test_rescoring_updates_only_changed_loans(spark, warehouse, live_model):
    store_predictions(
        loans_frame(spark, {}, {"member_id": "b"}), live_model, warehouse, "n.t"
    )
    original_rate = warehouse.read("n.t").first().pred_int_rate
    for _ in range(2):
        rescore_changes(
            changes_frame(spark, {"member_id": "b"}), SMALL_MODEL, warehouse, "n.t"
        )
    stored = warehouse.read("n.t").select("uuid", "pred_int_rate", "rescored")
    assert to_sorted_tuples(stored) == [("a", original_rate, False), ("b", 26.75, True)]


@pytest.mark.parametrize("seconds", [-(10**6), 0, 450, 86400 * 5])
def test_versions_as_of_returns_point_in_time_snapshot(spark, awkward_dir, seconds):
    changes = DataFolder(spark, awkward_dir).changes()
    latest_changes = get_latest_changes(
        changes.filter(changes.changed_at <= at(seconds))
    )
    assert_same_rows(
        versions_as_of(build_version_history(changes), at(seconds)).select(
            "member_id", *LOAN_VALUES
        ),
        latest_changes.filter("NOT is_deleted").select("member_id", *LOAN_VALUES),
    )


def test_backfill_adds_only_missing_dates(spark, warehouse, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    inputs = data.loans(), data.changes(), SMALL_MODEL
    assert backfill(*inputs, DAY[4], DAY[4], warehouse, "n.t") == [DAY[4]]
    assert backfill(*inputs, DAY[0], DAY[6], warehouse, "n.t") == DAY[:4] + DAY[5:]
    assert backfill(*inputs, DAY[0], DAY[6], warehouse, "n.t") == []
    assert_same_rows(warehouse.read("n.t"), daily_metrics(*inputs, DAY[0], DAY[6]))


def test_quarantined_and_valid_rows_reconcile_with_input(spark, warehouse, awkward_dir):
    loans = DataFolder(spark, awkward_dir).loans()
    report = validate_loans(loans, warehouse, "n.passed", "n.failed")
    failed = warehouse.read("n.failed")
    assert_same_rows(
        warehouse.read("n.passed").union(failed.drop("broken_rules")), loans
    )
    n_violations = sum(len(row.broken_rules.split(",")) for row in failed.collect())
    assert sum(count for _, _, count in report) == n_violations

    consolidate_and_deduplicate(loans, warehouse, "n.unique", "n.without_id")
    deduplicated = warehouse.read("n.unique")
    assert deduplicated.drop("copies").exceptAll(loans).isEmpty()
    n_rows_with_id = deduplicated.groupBy().sum("copies").first()[0]
    assert n_rows_with_id + warehouse.read("n.without_id").count() == loans.count()


def test_rate_increase_triggers_one_model_promotion(spark, warehouse, tmp_path):
    def make_loan_rows(rate, day=0):
        values = {"int_rate": Decimal(rate), "changed_at": at(86400 * day)}
        return [values | {"member_id": str(i)} for i in range(50 if day else 60)]

    loans = loans_frame(spark, *make_loan_rows("27"))
    changes = changes_frame(
        spark,
        *make_loan_rows("27", 1),
        *make_loan_rows("31", 2),
        *make_loan_rows("35", 3),
    )
    for end_date in (DAY[2], DAY[3], DAY[3]):
        inputs = loans, changes, SMALL_MODEL, DAY[0], end_date
        decisions = run_retraining(*inputs, warehouse, str(tmp_path))

    actual = decisions.select(
        "run_date", "alarm", "promoted", "serving_model", "rescored_loans"
    )
    assert to_sorted_tuples(actual) == [
        (DAY[0], None, False, "initial", 0),
        (DAY[1], None, False, "initial", 0),
        (DAY[2], "error", True, "retrained_20240303", 60),
        (DAY[3], "error", False, "retrained_20240303", 60),
    ]
    assert read_model(spark, str(tmp_path / "retrained_20240303.json")).trees
    rates = (
        warehouse.read_snapshot(TABLES.predictions, DAY[3])
        .select("pred_int_rate")
        .distinct()
    )
    assert to_sorted_tuples(rates) == [(31.0,)]


def test_drift_triggers_retraining_without_promoting_worse_model(
    spark, warehouse, tmp_path
):
    loans = loans_frame(spark, {"int_rate": Decimal("26.75")})
    prime_loan = {"sub_grade": "A1", "int_rate": Decimal("9.25")}
    changes = changes_frame(
        spark, *[prime_loan | {"member_id": str(i)} for i in range(500)]
    )
    inputs = loans, changes, SMALL_MODEL, DAY[0], DAY[0]
    decisions = run_retraining(*inputs, warehouse, str(tmp_path))
    actual = decisions.select("alarm", "retrained", "promoted", "serving_model")
    assert to_sorted_tuples(actual) == [("drift", True, False, "initial")]


def test_error_threshold_applies_to_single_new_loan(spark, warehouse, tmp_path):
    loan_rows = [
        {"member_id": str(i), "int_rate": Decimal(25 + i % 4)} for i in range(40)
    ]
    changes = changes_frame(
        spark,
        {"int_rate": Decimal(25)},
        {"int_rate": Decimal(40), "changed_at": at(86400)},
    )
    inputs = loans_frame(spark, *loan_rows), changes, SMALL_MODEL, DAY[0], DAY[2]
    decisions = run_retraining(*inputs, warehouse, str(tmp_path))
    actual = decisions.selectExpr(
        "run_date", "new_loans", "mse_limit IS NOT NULL", "alarm"
    )
    expected = [(1, True, None), (1, True, "error"), (0, False, None)]
    assert [row[1:] for row in to_sorted_tuples(actual)] == expected


def test_market_shift_triggers_promotion_without_earlier_false_alarms(
    spark, warehouse, sample_dir, live_model, tmp_path
):
    data = DataFolder(spark, sample_dir)
    changes = data.changes().union(spark.read.parquet(data.path("later_loan_changes")))
    inputs = data.loans(), changes, live_model, DAY[0], datetime.date(2024, 3, 14)
    decisions = sorted(run_retraining(*inputs, warehouse, str(tmp_path)).collect())
    assert not any(decision.alarm for decision in decisions[:8])
    assert any(decision.promoted for decision in decisions[8:])
