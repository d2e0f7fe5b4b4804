"""Model diagnostics: leaf occupancy, partial dependence and what-if predictions by loan term."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.functions.credit import debt_income_ratio
from ratemill.functions.numbers import weighted_mean
from ratemill.models.batches import sum_batches
from ratemill.models.ensemble import Ensemble
from ratemill.models.routing import LeafBoxes, LeafRouter, feature_matrix
from ratemill.models.scoring import model_inputs, make_rate_predictor
from ratemill.schemas import NUMERIC

_LEAF_SCHEMA = pa.schema(
    [
        ("leaf_no", pa.int64()),
        ("tree_no", pa.int32()),
        ("nodeid", pa.int32()),
        ("value", pa.float64()),
        ("cover", pa.float64()),
        ("root_cover", pa.float64()),
    ]
)


def build_leaf_table(model: Ensemble) -> pa.Table:
    """Return an Arrow table with one row per leaf of the model, ordered by leaf index."""
    rows = [
        (
            leaf_no,
            tree_no,
            leaf.nodeid,
            leaf.value,
            leaf.cover,
            model.trees[tree_no].cover,
        )
        for leaf_no, (tree_no, leaf, _) in enumerate(model.paths())
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_LEAF_SCHEMA)))


def count_rows_per_leaf(features_df: DataFrame, model: Ensemble) -> DataFrame:
    """Count the rows routed to each leaf, along with its share of input rows and training cover.

    `via_missing` counts the rows with a null in any feature tested on the path to the leaf.
    """
    router = LeafRouter(model)
    tested = LeafBoxes.of(model).tested
    feature_bits = 1 << np.arange(tested.shape[1])
    tested_bits = tested @ feature_bits

    def count_batch_rows(batch: pa.RecordBatch) -> np.ndarray:
        rows = feature_matrix(batch.columns)
        leaf_ids = router.leaves(rows)
        null_bits = np.isnan(rows) @ feature_bits
        has_null = null_bits > 0
        via_missing = (tested_bits[leaf_ids[has_null]] & null_bits[has_null, None]) > 0
        leaf_hits = leaf_ids.ravel(), leaf_ids[has_null][via_missing]
        return np.column_stack(
            [np.bincount(ids, minlength=len(tested_bits)) for ids in leaf_hits]
        )

    count_cols = ("feature_rows", "via_missing")
    inputs_df = features_df.select(*model_inputs(features_df).values())
    counts_df = sum_batches(inputs_df, count_batch_rows, "leaf_no", *count_cols)
    total_rows = F.sum("feature_rows").over(Window.partitionBy("tree_no"))
    return (
        features_df.sparkSession.createDataFrame(build_leaf_table(model))
        .join(counts_df, "leaf_no", "left")
        .withColumns({name: F.zeroifnull(name).cast("bigint") for name in count_cols})
        .select(
            "tree_no",
            "nodeid",
            *count_cols,
            F.try_divide("feature_rows", total_rows).alias("loan_share"),
            F.try_divide("cover", "root_cover").alias("training_share"),
        )
    )


def compute_partial_dependence(
    features_df: DataFrame, model: Ensemble, grids: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute the mean prediction with one feature at a time fixed to each of its grid values.

    The result also counts the rows whose prediction increases or decreases.

    Every row is scored once per grid value, so rows with identical features are deduplicated
    first. The remaining data is small but CPU-intensive, so it is repartitioned across all cores.
    """
    predict = make_rate_predictor(model)
    inputs = model_inputs(features_df)
    grid_points = [
        (name, F.lit(value).cast(NUMERIC)) for name in grids for value in grids[name]
    ]
    grid_rates = {
        f"rate_{index}": predict(inputs | {name: value.cast("float")})
        for index, (name, value) in enumerate(grid_points)
    }
    rate = F.col("rate")
    baseline = F.col("unchanged")
    row_count = F.col("count")
    responses_df = (
        features_df.select(*inputs.values())
        .groupBy(*inputs)
        .count()
        .repartition(features_df.sparkSession.sparkContext.defaultParallelism)
        .withColumns({"unchanged": predict(inputs), **grid_rates})
        .select(
            row_count,
            baseline,
            F.posexplode(F.array(*grid_rates)).alias("setting", "rate"),
        )
        .groupBy("setting")
        .agg(
            F.sum(row_count).alias("feature_rows"),
            weighted_mean(rate, row_count).alias("mean_predicted"),
            F.sum(F.when(rate > baseline, row_count)).alias("raised_rows"),
            F.sum(F.when(rate < baseline, row_count)).alias("lowered_rows"),
        )
    )
    labels = [
        F.struct(F.lit(name).alias("feature"), value.alias("grid_value"))
        for name, value in grid_points
    ]
    return (
        features_df.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(F.array(*labels)).alias("setting", "label"))
        .join(responses_df, "setting", "left")
        .select("label.*", *responses_df.columns[1:])
        .fillna(0, subset=["feature_rows", "raised_rows", "lowered_rows"])
    )


def predict_rates_by_term(
    df: DataFrame, model: Ensemble, terms: Sequence[int]
) -> DataFrame:
    """Add the debt-to-income `ratio_<term>` and predicted `rate_<term>` for each term in months."""
    predict = make_rate_predictor(model)
    inputs = model_inputs(df)
    amount = F.col("loan_amnt")
    income = F.col("annual_inc")
    ratios, rates = {}, {}
    for months in terms:
        term, ratio_col = F.lit(months), f"ratio_{months}"
        ratios[ratio_col] = debt_income_ratio(amount, term, income)
        overrides = {
            "term": term.cast("float"),
            "debt_inc_ratio": F.col(ratio_col).cast("float"),
        }
        rates[f"rate_{months}"] = predict(inputs | overrides)
    return df.withColumns(ratios).withColumns(rates)
