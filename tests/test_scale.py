"""Tests for physical plan properties that affect performance on large tables."""

import contextlib
import datetime
import io
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ratemill.errors import SetupError
from ratemill.jobs.ingest import validate_and_clean_deliveries
from ratemill.operators import accuracy, joins
from ratemill.operators.pairs import prediction_pairs
from ratemill.operators.requests import score_requests
from ratemill.plans.insight.queries import partial_dependence
from ratemill.plans.scoring.queries import score_loans
from ratemill.sources.datasets import DataFolder
from ratemill.sources.deliveries import RawLoanFiles
from ratemill.workspace import shared_folder
from tests.helpers import HEADER, csv_record, write_files


def executed_plan(df):
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture
def as_if_large(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


pytestmark = pytest.mark.usefixtures("as_if_large")


def test_scoring_reads_seven_columns_and_shuffles_once(spark, sample_dir):
    plan = executed_plan(score_loans(spark, sample_dir))
    assert [schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan)] == [
        7,
        7,
    ]
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (1, 1)
    assert "BatchEvalPython" not in plan


def test_partial_dependence_uses_single_arrow_udf_pass(spark, sample_dir):
    assert (
        executed_plan(partial_dependence(spark, sample_dir)).count("ArrowEvalPython")
        == 1
    )


def test_requests_are_parsed_once_and_never_shuffled(spark, sample_dir, live_model):
    responses = score_requests(DataFolder(spark, sample_dir).requests(), live_model)
    plan = executed_plan(
        responses.filter("error IS NULL AND term > 40 AND loan_amnt > 0")
    )
    assert "Exchange" not in plan
    assert plan.count("from_json(StructField(loan_amnt") == 1


@pytest.mark.parametrize("block_bytes", [5000, 10**9])
def test_ingestion_does_not_shuffle_rows(spark, tmp_path, block_bytes):
    files = {
        "a.csv": [HEADER, *[csv_record()] * 200],
        "b.csv": [HEADER, csv_record(int_rate="x")],
    }
    raw_files = RawLoanFiles(
        spark, write_files(tmp_path, files), block_bytes=block_bytes
    )
    loans, _ = validate_and_clean_deliveries(raw_files)
    downstream_plan, _, upstream_plan = executed_plan(loans).partition("MapInArrow")
    assert "Exchange" not in downstream_plan
    assert not re.search("Exchange hash|Python", downstream_plan + upstream_plan)
    n_partitions = loans.select(F.spark_partition_id()).distinct().count()
    assert (n_partitions > 1) == (block_bytes == 5000)


def test_hot_key_pairs_are_distributed_across_partitions(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, 'hot', string(id)) AS uuid", "id")
    pairs = prediction_pairs(
        df.toDF("uuid", "pred_int_rate"), df.toDF("member_id", "int_rate")
    )
    partition_stats = pairs.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum("squared_error")
    )
    _, counts, errors = zip(*partition_stats.collect())
    assert sum(counts) == 9_006_000 and max(counts) < sum(counts) / 3
    assert sum(errors) == pytest.approx(9 * 3000**2 * (3000**2 - 1) / 6, rel=1e-12)


def test_read_snapshot_uses_partition_pruning(spark, warehouse):
    run_date = datetime.date(2024, 3, 1)
    warehouse.write_snapshot(spark.range(3), "n.t", run_date)
    plan = executed_plan(warehouse.read_snapshot("n.t", run_date))
    assert re.search(r"PartitionFilters: \[[^]]*run_date#\d+ = 2024-03-01", plan)


def test_skew_safe_join_splits_hot_key_between_aggregations(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "id"
    )
    totals = df.groupBy("key").agg(F.sum("id").alias("total"))

    def get_aggregation_plan(joined):
        return executed_plan(
            joined.groupBy("key").agg(F.max(F.col("id") - F.col("total")))
        )

    assert "skew=true" not in get_aggregation_plan(df.join(totals, "key"))
    assert "skew=true" in get_aggregation_plan(joins.skew_safe_join(df, totals, "key"))


@pytest.mark.parametrize(("rows", "broadcast"), [(10, True), (11, False)])
def test_broadcast_depends_on_row_count_not_size_estimate(
    spark, monkeypatch, rows, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1g")
    joined = joins.lookup_join(spark.range(99), spark.range(rows), "id", "left_anti")
    assert ("BroadcastHashJoin" in executed_plan(joined)) == broadcast
    assert joined.count() == 99 - rows


def test_lookup_over_byte_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    wide_rows = spark.range(2).selectExpr("id", "struct(repeat('x', 500)) AS note")
    assert "Broadcast" not in executed_plan(
        joins.lookup_join(spark.range(99), wide_rows, "id")
    )


def test_error_metrics_do_not_materialize_ten_billion_hot_key_pairs(spark):
    size = 100_000
    rates = spark.range(size).selectExpr(
        "'hot' AS uuid", "id / 4096 AS rate", "'x' AS grade"
    )
    predictions = rates.selectExpr("uuid", "float(rate) AS pred_int_rate")
    actuals = rates.selectExpr("uuid AS member_id", "rate AS int_rate", "grade")
    mse = (size**2 - 1) / 6 / 4096**2
    mae = (size**2 - 1) / (3 * size) / 4096

    assert accuracy.mean_squared_error(predictions, actuals).first() == pytest.approx(
        (10**10, mse)
    )
    segment = accuracy.error_by_segments(predictions, actuals, ["grade"]).first()
    assert (segment.pairs, segment.mse, segment.mae) == pytest.approx(
        (10**10, mse, mae)
    )
    deciles = accuracy.calibration_deciles(predictions, actuals)
    assert [row.pairs for row in deciles.collect()] == [10**9] * 10
    top_errors = accuracy.largest_errors(predictions, actuals, "grade", top=7).orderBy(
        "position"
    )
    assert [size - row.abs_error * 4096 for row in top_errors.collect()] == [
        1,
        1,
        2,
        2,
        2,
        2,
        3,
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
