"""Resampling-based evaluation: sampled error, bootstrap intervals and permutation importance.

A pair is a feature row joined on id to a non-null actual rate. All randomness comes from hashing
the seed with a row's values, so results do not depend on partitioning, row order or task retries.
Duplicate pairs are aggregated into one row with a count, and the distinct pairs of a skewed join
key are distributed across many tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.numbers import weighted_mean
from ratemill.models.batches import collect_sums, sum_batches
from ratemill.models.ensemble import Ensemble
from ratemill.models.routing import LeafBoxes, LeafRouter, feature_matrix
from ratemill.models.scoring import model_inputs, score, score_with_models
from ratemill.operators.joins import tiled_join
from ratemill.operators.pairs import rated, squared_error, with_match_stats
from ratemill.schemas import FEATURE_KEY, FEATURES
from ratemill.workspace import materialize

_MODEL_NAMES = ("live", "candidate")
_ROWS_PER_WEIGHT_MATRIX = 256


def estimate_error_from_sample(
    features: DataFrame, actuals: DataFrame, model: Ensemble, fraction: float, seed: int
) -> DataFrame:
    """Estimate the MSE from a sample, as one row of `pairs`, `sampled_pairs` and `mse_estimate`.

    From n duplicate pairs, n * `fraction` are sampled, using stochastic rounding. Each pair is
    therefore included with probability exactly `fraction`, and the variance is no higher than
    with independent draws.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    df = features.select(
        "uuid", _random_int64(seed).alias("draw"), *model_inputs(features).values()
    )
    pairs_df = _join_actual_counts(df, actuals)
    expected = F.col("pairs") * float(fraction)
    sampled = F.col("sampled")
    round_up = F.shiftrightunsigned("draw", 11) / 2**53 < expected - F.floor(expected)
    sampled_df = pairs_df.withColumn(
        "sampled", F.floor(expected) + round_up.cast("int")
    )
    return score(sampled_df.filter(sampled > 0), model).agg(
        pairs_df.agg(F.zeroifnull(F.sum("pairs"))).scalar().alias("pairs"),
        F.zeroifnull(F.sum(sampled)).alias("sampled_pairs"),
        weighted_mean(squared_error("int_rate", "pred_int_rate"), sampled).alias(
            "mse_estimate"
        ),
    )


def error_intervals(
    features: DataFrame,
    actuals: DataFrame,
    live_model: Ensemble,
    candidate_model: Ensemble,
    resamples: int = 400,
    seed: int = 0,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each model's MSE and for their difference.

    Uses the Poisson bootstrap (Chamandy et al., "Estimating Uncertainty for Massive Data Streams",
    2012): in each resample a pair gets a Poisson(1) weight, so n duplicate pairs get a Poisson(n)
    weight. All resamples are computed in a single pass.
    """

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        """Sum pair counts and errors: row 0 for the observed data, then one row per resample."""
        seeds = batch["draw"].to_numpy().view(np.uint64)
        counts = batch["pairs"].to_numpy()
        values = np.column_stack(
            [np.ones(len(batch)), feature_matrix(batch.columns[2:])]
        )
        sums = np.zeros((resamples, values.shape[1]))
        for count in np.unique(counts):
            quantiles = _poisson_quantiles(count)
            row_idx = np.flatnonzero(counts == count)
            for chunk in np.array_split(
                row_idx, len(row_idx) // _ROWS_PER_WEIGHT_MATRIX + 1
            ):
                sums += (
                    quantiles.take(_random_uint16(seeds[chunk], resamples)).T
                    @ values[chunk]
                )
        return np.vstack([counts @ values, sums])

    scored_df = score_with_models(
        features, dict(zip(_MODEL_NAMES, (live_model, candidate_model)))
    )
    df = _join_actual_counts(
        scored_df.select("uuid", _random_int64(seed).alias("draw"), *_MODEL_NAMES),
        actuals,
    )
    errors = [squared_error("int_rate", name).alias(name) for name in _MODEL_NAMES]
    sums = collect_sums(
        df.select("draw", "pairs", *errors), aggregate_batch, (1 + resamples, 3)
    )

    pair_count = int(sums[0, 0])
    nonempty = sums[sums[:, 0] > 0]
    means = (
        np.column_stack([nonempty[:, 1:], nonempty[:, 2] - nonempty[:, 1]])
        / nonempty[:, :1]
    )
    nulls = pa.nulls(3, pa.float64())
    report = {
        "measure": [*_MODEL_NAMES, "difference"],
        "pairs": [pair_count] * 3,
        "mean_value": means[0] if pair_count else nulls,
        "lower_bound": np.percentile(means[1:], 2.5, axis=0) if pair_count else nulls,
        "upper_bound": np.percentile(means[1:], 97.5, axis=0) if pair_count else nulls,
    }
    return features.sparkSession.createDataFrame(pa.table(report))


def shuffled_errors(
    features: DataFrame, actuals: DataFrame, model: Ensemble, seed: int = 0
) -> DataFrame:
    """Compute permutation importance as the MSE before and after randomizing each feature.

    Each pair takes the feature's value from a random pair. Predictions depend only on which bin
    between split thresholds a value falls in, so the first pass builds a histogram of pairs per
    bin and the second samples from it. No feature values are shuffled between tasks.
    """
    df = features.select(
        "uuid", _random_int64(seed).alias("draw"), *model_inputs(features).values()
    )
    uniform = F.shiftrightunsigned("draw", 40) / 2**24
    matched_df = materialize(
        with_match_stats(df, rated(actuals), "int_rate").select(
            "pairs", "mean", "variance", uniform.alias("uniform"), *FEATURES
        )
    )
    router = LeafRouter(model)
    boxes = LeafBoxes.of(model)
    bin_edges = [boxes.interval_starts(column) for column in range(len(FEATURES))]
    max_bins = max(map(len, bin_edges))

    def assign_bins(values: np.ndarray) -> Iterator[np.ndarray]:
        return (
            edges[1:].searchsorted(x, "right") for edges, x in zip(bin_edges, values.T)
        )

    def count_pairs_per_bin(batch: pa.RecordBatch) -> np.ndarray:
        counts = batch["pairs"].to_numpy()
        values = feature_matrix(batch.columns[4:])
        return np.stack(
            [np.bincount(bins, counts, max_bins) for bins in assign_bins(values)]
        )

    histograms = collect_sums(
        matched_df, count_pairs_per_bin, (len(FEATURES), max_bins)
    )
    total_pairs = int(histograms[0].sum())
    cdf = histograms.cumsum(axis=1) / max(total_pairs, 1)

    def sum_squared_errors(batch: pa.RecordBatch) -> np.ndarray:
        counts, mean, variance, uniform = feature_matrix(batch.columns[:4]).T
        values = feature_matrix(batch.columns[4:])
        base_errors = (router.predict(values) - mean) ** 2
        sums = np.full((len(FEATURES), 2), counts @ (base_errors + variance))
        for column, original_bins in enumerate(assign_bins(values)):
            # Systematic sampling: space each row's pairs evenly over the CDF from a random offset.
            cumulative = (
                np.outer(counts, cdf[column, : len(bin_edges[column])])
                + uniform[:, None]
            )
            bin_counts = np.diff(np.floor(cumulative), prepend=0)
            bin_counts[np.arange(len(original_bins)), original_bins] = 0
            row_idx, bin_idx = bin_counts.nonzero()
            permuted = values[row_idx]
            permuted[:, column] = bin_edges[column][bin_idx]
            new_errors = (router.predict(permuted) - mean[row_idx]) ** 2
            sums[column, 1] += bin_counts[row_idx, bin_idx] @ (
                new_errors - base_errors[row_idx]
            )
        return sums

    sums_df = sum_batches(matched_df, sum_squared_errors, "id", "baseline", "shuffled")
    feature_ids_df = features.sparkSession.range(len(FEATURES), numPartitions=1)
    return feature_ids_df.join(sums_df, "id", "left").select(
        F.lit(list(FEATURES))[F.col("id")].alias("feature"),
        F.lit(total_pairs).cast("bigint").alias("pairs"),
        F.try_divide(F.zeroifnull("baseline"), F.lit(total_pairs)).alias(
            "baseline_mse"
        ),
        F.try_divide(F.zeroifnull("shuffled"), F.lit(total_pairs)).alias(
            "shuffled_mse"
        ),
    )


def _random_int64(seed: int) -> Column:
    """Hash the seed and feature key into a deterministic pseudorandom 64-bit integer per row."""
    return F.xxhash64(F.lit(seed), *FEATURE_KEY)


def _join_actual_counts(df: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join each row to its id's distinct actual rates and their `pairs` count; rehash `draw`."""
    counts_df = (
        rated(actuals).groupBy("uuid", "int_rate").agg(F.count("*").alias("pairs"))
    )
    return tiled_join(df, counts_df, "uuid").withColumn(
        "draw", F.xxhash64("draw", "int_rate")
    )


def _poisson_quantiles(mean: int) -> np.ndarray:
    """Build an inverse CDF lookup table mapping uniform 16-bit integers to Poisson values."""
    half_width = 6 * math.isqrt(mean) + 12
    support = np.arange(max(0, mean - half_width), mean + half_width, dtype=float)
    # Build an unnormalized CDF from the recurrence P(k) = P(k - 1) * mean / k.
    cdf = np.exp(np.cumsum(np.log(mean / np.maximum(support, 1)))).cumsum()
    return support[cdf.searchsorted((np.arange(2**16) + 0.5) / 2**16 * cdf[-1])]


def _random_uint16(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate `count` uniform 16-bit integers per seed using SplitMix64."""
    steps = np.arange(1, math.ceil(count / 4) + 1, dtype=np.uint64)
    state = seeds[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> 31)).view(np.uint16)[:, :count]
