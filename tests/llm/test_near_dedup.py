import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ratemill.llm.hamming_join import MultiIndex, hamming_components
from ratemill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from ratemill.llm.shingles import sketch
from ratemill.llm.tiles import build_covering_tiles
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    prose,
    with_clashing_columns,
)


def shingle_set(text, width):
    words = re.findall("[^ \t-\r]+", ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def component_roots(num_nodes, has_edge):
    roots = list(range(num_nodes))
    for left, right in combinations(range(num_nodes), 2):
        if roots[left] != roots[right] and has_edge(left, right):
            low, high = sorted([roots[left], roots[right]])
            roots = [low if root == high else root for root in roots]
    return roots


def brute_force_near_dedup(texts, width):
    shingles = [shingle_set(text, width) for text in texts]
    roots = component_roots(
        len(shingles),
        lambda a, b: shingles[a]
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]),
    )
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "tile_size"), [(2, 512), (2, 6), (5, 20)])
def test_matches_brute_force_on_dense_clusters_chains_and_edge_cases(
    spark, width, tile_size
):
    rng = random.Random(width)
    edit_chain = [prose(1, 150)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 14 // width, rng))
    dense_cluster = [
        apply_random_edits(prose(2, 100), rng.randrange(16 // width), rng)
        for _ in range(150)
    ]
    shared_prefix_texts = [f"{prose(3, 60)} {prose(100 + n, n)}" for n in range(60)]
    long_text = prose(4, 30_000)
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        apply_random_edits(long_text, 300, rng),
        long_text[: len(long_text) // 2],
    ]
    texts = edit_chain + dense_cluster + shared_prefix_texts + edge_cases
    rng.shuffle(texts)
    docs = with_clashing_columns(documents(spark, texts))
    result_df = find_near_duplicates(docs, width, tile_size=tile_size)
    assert_same_rows(result_df.drop("row_key"), brute_force_near_dedup(texts, width))


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for pair in range(200):
        words = [f"p{pair}w{n}" for n in range(101)]
        texts += [" ".join(words), " ".join(words[: 81 - pair % 2])]
    duplicates_df = find_near_duplicates(documents(spark, texts), 2).filter("NOT kept")
    assert sorted(row.doc_id for row in duplicates_df.collect()) == list(
        range(1, 400, 4)
    )


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = prose(0, 200)
    texts = [text, text, text + " more", text, None, None, "other"]
    docs = with_clashing_columns(documents(spark, texts, [1, 1, 2, None, 3, 4, 1]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(1, text), (None, text), (3, None), (4, None), (1, "other")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    "index", [MultiIndex(3, 4, 1), MultiIndex(2, 6, 2), MultiIndex(6, 2, 0)]
)
def test_hamming_join_connects_exactly_the_signatures_within_radius(spark, index):
    signatures = np.random.default_rng(0).integers(0, 6, (400, index.symbols), np.uint8)
    roots = component_roots(
        400, lambda a, b: (signatures[a] != signatures[b]).sum() <= 5
    )
    signatures_df = spark.createDataFrame(
        enumerate(map(bytes, signatures)), "node long, payload binary"
    )
    root_by_node = dict(hamming_components(signatures_df, index, tile_size=2).collect())
    assert index.radius == 5 and 100 < len(set(roots)) < 380
    assert [root_by_node.get(node, node) for node in range(400)] == roots


def test_signature_distances_follow_binomial_distribution():
    texts = [f"{prose(n // 2, 81)} {prose(1000 + n, 10)}".encode() for n in range(1000)]
    index = MultiIndex.for_similarity(0.8)
    signatures = index.matrix(
        sketch(texts, 2, index.symbols).field("signature").to_pylist()
    )
    distances = (signatures[0::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.symbols, rel=0.03)
    assert distances.var() == pytest.approx(0.16 * index.symbols, rel=0.2)
    assert index.miss_chance(0.8) < 1e-4


def test_tiles_are_bounded_cover_cross_component_pairs_and_stay_linear_in_large_component(
    spark,
):
    members_df = spark.range(3000).selectExpr(
        "0 group", "id node", "least(id, 30) label", "1 weight"
    )
    tiles_by_node = defaultdict(set)
    for row in build_covering_tiles(members_df, capacity=20).collect():
        tiles_by_node[row.node].add(row.tile)
    tile_sizes = Counter(tile for tiles in tiles_by_node.values() for tile in tiles)
    assert max(tile_sizes.values()) <= 70 and tile_sizes.total() <= 4 * 3000
    assert all(
        tiles_by_node[singleton] & tiles_by_node[node]
        for singleton in range(30)
        for node in range(3000)
    )
