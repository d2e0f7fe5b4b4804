"""Connected components of a graph represented as an edge list DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.operators.joins import skew_safe_join
from ratemill.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` that has an edge to another node to its component's minimum node, `root`.

    Alternates large-star and small-star steps until every component is a star around its root
    (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014). A path graph takes
    a logarithmic number of iterations, and a node's adjacency list is never collected in one place.
    """
    src, dst = map(F.col, edge_list.columns)
    oriented = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(_distinct_edges(oriented))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    nodes = edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("root")
    )
    return nodes.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_safe_join(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_edges = skew_safe_join(edges, _min_neighbours(edges), "high").select(
        F.explode(F.array("high", "low")).alias("high"), F.col("smallest").alias("low")
    )
    return _distinct_edges(new_edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("high") != F.col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
        .groupBy("node")
        .agg(F.min("end").alias("first_end"), F.count("*").alias("degree"))
    )
    return degrees.filter((F.col("first_end") == 0) & (F.col("degree") > 1)).isEmpty()
