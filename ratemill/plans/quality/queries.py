"""Data profiling and data quality queries for the stored loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.functions.numbers import to_number
from ratemill.jobs.runs import DatedRun
from ratemill.jobs.tables import DEFAULT_TABLES
from ratemill.operators import profiling
from ratemill.operators.features import compute_row_features
from ratemill.operators.frames import with_optimizer_barrier
from ratemill.operators.moments import correlations
from ratemill.operators.summary import missing_rates_by_month, summarize
from ratemill.plans.scoring.queries import NEXT_DATE, RUN_DATE
from ratemill.schemas import FEATURES, LOAN_COLUMNS
from ratemill.sources.datasets import LOAN_SOURCES, DataFolder
from ratemill.sources.warehouse import Warehouse


def data_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality history after one run on the first source and one on both."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "summary")
    for run_date, loans in (
        (RUN_DATE, data.source("loan_1")),
        (NEXT_DATE, data.loans()),
    ):
        DatedRun(warehouse, run_date=run_date, today=run_date).append_summary(loans)
    return warehouse.read(DEFAULT_TABLES.summary_history).drop("run_date")


def data_summary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source, basing each column's missing rate on its own blank values."""
    return summarize(DataFolder(spark, data_dir).loans(), "source", own_blanks=True)


def profile_loan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, blank and numeric values in all 144 loan columns, per source."""
    return profiling.profile_columns(DataFolder(spark, data_dir).loans(), LOAN_COLUMNS)


def missing_rates_by_issue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model input's missing rate by issue month and flag spikes."""
    return missing_rates_by_month(DataFolder(spark, data_dir).loans())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the actual interest rate."""
    examples = compute_row_features(DataFolder(spark, data_dir).loans(), "int_rate")
    return correlations(examples, [*FEATURES, "int_rate"])


def approx_input_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the main numeric columns, per source and overall."""
    return profiling.estimate_quantiles(
        DataFolder(spark, data_dir, spread=True).loans(),
        columns=(
            "loan_amnt",
            "annual_inc",
            "installment",
            "dti",
            "revol_bal",
            "int_rate",
        ),
        percentiles=(1, 5, 25, 50, 75, 95, 99),
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's approximate distinct count, per source and overall."""
    loans = DataFolder(spark, data_dir).loans()
    return profiling.estimate_cardinality(loans, LOAN_COLUMNS, LOAN_SOURCES)


def frequent_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in high-cardinality columns, e.g. default incomes or top ZIP codes."""
    columns = ("emp_title", "title", "zip_code", "annual_inc", "loan_amnt")
    frequent_df = profiling.frequent_values(
        DataFolder(spark, data_dir).loans(), columns
    )
    return frequent_df.withColumnRenamed("rows", "rows_estimate")
