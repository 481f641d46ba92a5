"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from leadlens.runtime import cut_lineage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``smallest`` node in its component, given edges between ``node`` and ``other``.

    The smallest node itself gets no row. Each step is a per-node minimum and a join, so no task has to collect a
    whole component, and the number of steps is logarithmic in the component size.
    """
    oriented = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    current_edges = cut_lineage(oriented.filter(col("node") != col("other")).distinct())
    while True:
        symmetric = current_edges.union(current_edges.select("other", "node"))
        num_smaller_neighbours = count_if(col("other") < col("node"))
        # At convergence the graph is a star forest: a node with a smaller neighbour has no other neighbours.
        unconverged = ((num_smaller_neighbours > 0) & (count("*") > 1)).alias(
            "unsettled"
        )
        min_ids = cut_lineage(
            symmetric.groupBy("node").agg(
                least("node", F.min("other")).alias("lowest"), unconverged
            )
        )
        if min_ids.filter("unsettled").isEmpty():
            return current_edges.withColumnRenamed("other", "smallest")
        large_star_edges = current_edges.join(
            min_ids.withColumnRenamed("node", "other"), "other"
        )
        current_edges = _small_star(
            cut_lineage(large_star_edges.select("node", col("lowest").alias("other")))
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_ids = cut_lineage(edges.groupBy("node").agg(F.min("other").alias("lowest")))
    neighbour_edges = (
        edges.join(min_ids, "node")
        .filter(col("other") != col("lowest"))
        .select("other", "lowest")
    )
    return cut_lineage(min_ids.union(neighbour_edges).toDF("node", "other").distinct())
