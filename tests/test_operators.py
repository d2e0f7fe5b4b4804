"""Tests comparing the generic DataFrame operators with brute-force references."""

import random

import numpy as np
import pandas as pd
import pytest

from ratemill.operators.components import connected_components
from ratemill.operators.frames import deduplicate_within_batches
from ratemill.operators.moments import correlations
from ratemill.operators.running import running_totals
from tests.helpers import assert_same_rows, to_sorted_tuples


def test_running_totals_across_signs_and_magnitudes(spark):
    rng = random.Random(3)
    values = {sign * 10 ** rng.uniform(-9, 12) for sign in (-1, 1) for _ in range(100)}
    values |= {0.0, *[50 + step / 100 for step in range(100)]}
    rows = [
        (key, value, rng.randrange(4))
        for value in values
        for key in rng.sample("abc", 2)
    ]
    expected = [
        (
            *(key, value, n),
            sum(m for k, v, m in rows if k == key and v <= value),
            sum(m for k, _, m in rows if k == key),
        )
        for key, value, n in rows
    ]
    df = spark.createDataFrame(rows, "key string, value double, n bigint")
    assert_same_rows(running_totals(df, ["key"], "value", ["n"]), expected)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(4).sample(range(900), 900)
    path = nodes[:600]
    star = nodes[600:880]
    cycle = nodes[880:]
    edges = [
        *zip(path, path[1:]),
        *zip(cycle, cycle[1:] + cycle),
        *[(star[0], n) for n in star],
    ]
    actual = connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    assert_same_rows(
        actual, [(node, min(group)) for group in (path, star, cycle) for node in group]
    )


def test_batch_deduplication_preserves_keys_and_reduces_duplicates(spark):
    df = spark.range(30_000, numPartitions=3).selectExpr("if(id % 3 = 0, 0, id) AS key")
    deduplicated_df = deduplicate_within_batches(df, "key")
    assert deduplicated_df.distinct().count() == 20_001
    assert deduplicated_df.where("key = 0").count() == 3


def test_correlations_with_large_offset_and_constant_subsets(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"a": 1e9 + rng.normal(size=500), "c": 0.1, "d": np.nan})
    pdf["b"] = pdf.a - 1e9 + rng.normal(size=500)
    pdf.loc[:9, ["b", "c"]] = np.nan, 0.2
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    actual = {
        row[:2]: row[2:] for row in correlations(df, ["a", "b", "c", "d"]).collect()
    }
    assert actual["a", "b"] == (490, pytest.approx((pdf.a - 1e9).corr(pdf.b), abs=1e-7))
    assert actual["a", "c"] == (500, pytest.approx((pdf.a - 1e9).corr(pdf.c), abs=1e-7))
    assert (actual["b", "c"], actual["a", "d"]) == ((490, None), (0, None))
