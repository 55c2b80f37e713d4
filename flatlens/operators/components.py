"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with the longest path, and no step increases the edge count. Neighbours are
only ever aggregated to their minimum, so no single task has to hold a large component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.operators.joins import lookup_join
from flatlens.sources.storage import materialize, replace_table


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component.

    ``edges`` has two columns of node ids. Root nodes are excluded from the result.
    """
    edges = materialize(_orient_edges(edges))
    while not _is_star_forest(edges):
        edges = replace_table(edges, _small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct edges from the larger id to the smaller, dropping self-loops and duplicates."""
    id_cols = edges.columns
    oriented = edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("neighbour")
    )
    return oriented.filter(F.col("node") != F.col("neighbour")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its destination, if there is one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = lookup_join(edges, min_neighbours, ["neighbour"], spread_by="node")
    return joined.select("node", F.coalesce("smallest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges), ["node"], spread_by="neighbour"
    )
    return _orient_edges(
        joined.select(F.explode(F.array("node", "neighbour")), "smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("end", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("degree") > 1)).isEmpty()
