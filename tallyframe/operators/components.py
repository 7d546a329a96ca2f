"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    nullif,
    when,
)

from tallyframe.operators.skew import skew_aware_join
from tallyframe.workspace import materialize, stored


@stored
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the two-column `edges` to `root`, the minimum node of its component. Roots get no row.

    Each iteration points every node at its minimum neighbour's minimum neighbour and moves its other edges to that
    neighbour, following Kiveris et al., Connected Components in MapReduce and Beyond (2014). The edge count never
    grows, a path converges in a logarithmic number of iterations, and the edges of a high-degree node are never
    shuffled into a single task.
    """
    oriented_edges = materialize(_orient_edges(edges))
    while True:
        node_stats = materialize(_compute_node_stats(oriented_edges))
        if node_stats.where(col("lowest").isNotNull() & (col("n_links") > 1)).isEmpty():
            return oriented_edges
        oriented_edges = materialize(
            _orient_edges(_compress_paths(oriented_edges, node_stats))
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger endpoint (`node`) to the smaller (`root`), dropping self-loops and duplicates."""
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    return oriented_edges.where(col("node") != col("root")).distinct()


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each node's degree (`n_links`) and minimum neighbour (`lowest`, null if no neighbour is smaller)."""
    endpoints = edges.select(explode(array("node", "root")).alias("end"), "root")
    return endpoints.groupBy("end").agg(
        count("*").alias("n_links"), F.min(nullif("root", "end")).alias("lowest")
    )


def _compress_paths(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    for endpoint in ("node", "root"):
        edges = skew_aware_join(
            edges,
            node_stats.toDF(endpoint, "n_links", f"below_{endpoint}"),
            [endpoint],
            "n_links",
        ).drop("n_links")
    new_source = when(col("root") == col("below_node"), col("node")).otherwise(
        col("below_node")
    )
    return edges.select(
        new_source.alias("node"), coalesce("below_root", "root").alias("root")
    )
