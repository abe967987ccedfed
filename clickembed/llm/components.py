"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickembed.llm.groups import with_group_aggregates
from clickembed.sources.staging import materialise, stage

EDGES_PER_TASK = 1_000_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the ``root`` of its connected component.

    The root is the smallest node in the component and has no row of its own. Self-loops, duplicate edges and edges
    with a null endpoint are ignored. The number of iterations is logarithmic in the component size. Each iteration
    is checkpointed, and none collects all neighbours of a node in a single task.
    """
    pairs = edge_list.toDF("one", "other").filter("one != other")
    edges = pairs.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    # The edge count never grows and is usually far below the row count that the session is sized for.
    staged = stage(edges.distinct())
    n_tasks = max(
        edge_list.sparkSession.sparkContext.defaultParallelism,
        staged.rows // EDGES_PER_TASK,
    )
    edges = staged.frame.coalesce(n_tasks)
    while not _is_star_forest(edges):
        edges = materialise(
            _small_star(_large_star(edges).coalesce(n_tasks))
            .distinct()
            .coalesce(n_tasks)
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.toDF("centre", "neighbour").union(
        edges.select("root", "node")
    )
    with_min = with_group_aggregates(
        symmetric_edges, ["centre"], "neighbour", lowest=F.min("neighbour")
    )
    larger_neighbours = with_min.filter("neighbour > centre")
    return larger_neighbours.select(
        F.col("neighbour").alias("node"), F.least("centre", "lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    with_min = with_group_aggregates(edges, ["node"], "root", lowest=F.min("root"))
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min.select(new_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("root", F.lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("degree")
    )
    return nodes.filter("points AND degree > 1").count() == 0
