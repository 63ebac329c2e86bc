"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from openbell.operators.joins import with_group_aggregate


def find_connected_components(
    raw_edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node id in its component.

    The iteration count grows logarithmically with component size. A node's neighbours are never
    collected in one place, so the algorithm tolerates skew from high-degree nodes.

    Args:
        raw_edges: Two columns of node ids. Direction, duplicates and self-loops are ignored.
        checkpoint: Materializes an iteration's DataFrame and returns it with truncated lineage.
    """
    pairs = raw_edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = checkpoint(
        pairs.selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    by_centre = _symmetrize_edges(edges).groupBy("centre")
    not_converged = (F.min("neighbour") < col("centre")) & (count("*") > 1)
    return (
        by_centre.agg(not_converged.alias("unsettled")).filter("unsettled").count() == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregate(
        _symmetrize_edges(edges), "low", F.min, "neighbour", ["centre"], "neighbour"
    )
    larger = edges_with_min.filter(col("neighbour") > col("centre"))
    return larger.selectExpr(
        "neighbour AS node", "least(low, centre) AS root"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_aggregate(edges, "low", F.min, "root", ["node"], "root")
    return edges_with_min.selectExpr(
        "if(root = low, node, root) AS node", "low AS root"
    ).distinct()
