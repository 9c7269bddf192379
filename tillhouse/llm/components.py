"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import CheckpointFunction
from tillhouse.operators.joins import join_dimension


def connected_components(edges: DataFrame, checkpoint: CheckpointFunction) -> DataFrame:
    """Map each document to its component's minimum id, given edges from `doc_id` to a smaller `linked_id`.

    The minimum id itself has no output row. Adjacency lists are never collected, so nodes can have any degree.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("linked_id", "doc_id")).alias("outgoing", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("outgoing").alias("outgoing"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("outgoing") == 1) & (F.col("links") > 1)).count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("doc_id").agg(F.min("linked_id").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("doc_id", "linked_id")
    target = F.coalesce("lowest", "linked_id").alias("linked_id")
    return join_dimension(edges, min_neighbours, "linked_id", "left").select(
        "doc_id", target
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("linked_id") == F.col("lowest"), F.col("doc_id")).otherwise(
        F.col("linked_id")
    )
    joined_df = join_dimension(edges, _min_neighbours(edges), "doc_id")
    return joined_df.select(
        node.alias("doc_id"), F.col("lowest").alias("linked_id")
    ).distinct()
