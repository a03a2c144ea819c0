"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of edges
never grows, and a path of length n converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.llm.memory import materialize_and_release
from rimcast.llm.skew import salted_join


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(edges, _min_neighbours(edges, "low"), "low")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    stats = nodes.groupBy("node").agg(
        F.max("is_high").alias("points"), F.count("*").alias("edges")
    )
    return stats.where("points = 1 AND edges > 1").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Roots themselves are omitted, and edges with a null endpoint are ignored. Each step is
    materialized to shared storage, so losing an executor recomputes at most one step.
    """
    pairs = edge_list.toDF("a", "b").where(F.col("a") != F.col("b"))
    edges = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while not _is_star_forest(edges := materialize_and_release(edges.distinct())):
        edges = _small_star(materialize_and_release(_large_star(edges)))
    return edges.toDF("node", "root")


def with_component_id(df: DataFrame, roots: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum row id in the component of each row's ``node``.

    A row with a null node forms a singleton component.
    """
    with_roots = materialize_and_release(
        salted_join(df.where(F.col("node").isNotNull()), roots, "node").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    singletons = df.where(F.col("node").isNull()).withColumn(
        "component_id", F.col(id_column)
    )
    return (
        salted_join(with_roots, component_ids, "root")
        .drop("root")
        .unionByName(singletons)
    )
