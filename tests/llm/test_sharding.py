from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratemill.llm.sharding import (
    Shard,
    assign_slots,
    assign_shards,
    build_uniform_layout,
    add_shard,
    write_shards,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns

LAYOUT = build_uniform_layout(regions=3, racks_per_region=2, shards_per_rack=2)
ROWS = 60_000


def count_shard_moves(spark, old_layout, new_layout):
    """Count the rows that change shard between two layouts, keyed by (old, new) shard."""
    assigned_df = assign_shards(
        assign_shards(spark.range(ROWS), old_layout, "id", "old"),
        new_layout,
        "id",
        "new",
    )
    counts = assigned_df.filter("old != new").groupBy("old", "new").count().collect()
    return {(old, new): count for old, new, count in counts}


def test_shards_get_rows_in_proportion_to_their_weights(spark):
    north_shards = [
        Shard(7, "north", "a", 1),
        Shard(3, "north", "a", 3),
        Shard(5, "north", "b", 2),
    ]
    layout = [*north_shards, Shard(0, "south", "a", 4), Shard(1, "south", "a", 0)]
    counts = dict(
        assign_shards(spark.range(ROWS), layout, "id")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert counts == pytest.approx({7: 6000, 3: 18_000, 5: 12_000, 0: 24_000}, rel=0.04)
    assert count_shard_moves(spark, layout, layout[::-1]) == {}


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    layout = LAYOUT
    for num_shards in (13, 14, 15):
        moves = count_shard_moves(spark, layout, layout := add_shard(layout))
        assert {new for _, new in moves} == {num_shards - 1}
        assert sum(moves.values()) == pytest.approx(ROWS / num_shards, rel=0.06)


def test_rows_move_only_into_subtrees_with_increased_weight(spark):
    moves = count_shard_moves(
        spark, LAYOUT, [replace(LAYOUT[0], weight=3), *LAYOUT[1:]]
    )
    rack, region = {0, 1}, {0, 1, 2, 3}
    assert moves
    for old, new in moves:
        assert any(
            new in subtree and old not in subtree for subtree in ({0}, rack, region)
        )


def test_edge_case_rows_get_contiguous_slots_and_are_written_in_slot_order(
    spark, tmp_path
):
    ids = [*range(200), *[7] * 100, *[None] * 50]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS * 50, ids))
    stale_df = docs.withColumns({"shard": F.lit("old"), "slot": F.lit("old")})
    assigned_df = assign_slots(assign_shards(stale_df, LAYOUT))
    assert assigned_df.columns == stale_df.columns
    assert_same_rows(assigned_df.drop("shard", "slot"), docs)
    assert assigned_df.select("doc_id", "shard").distinct().count() == 201

    write_shards(assigned_df, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(ids)
    for partition_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(partition_dir.glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "n", "a", 0)], [Shard(0, "n", "a")] * 2]
)
def test_rejects_layout_with_zero_total_weight_or_duplicate_shard_number(spark, layout):
    with pytest.raises(ValueError, match="layout"):
        assign_shards(spark.range(1), layout, "id")
