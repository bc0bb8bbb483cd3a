"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration labels every node with its minimum neighbour and merges nodes that share a label.
With a random ordering, this shrinks any graph by a constant factor, so long chains converge in a
logarithmic number of iterations. Every step is an aggregation or a join, so no task has to hold an
entire component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshelf.operators.joins import join_lookup
from inkshelf.sources.scratch import materialize, materialize_and_clean_up


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another node by an edge ``(a, b)``.

    Each component is identified by one of its nodes.
    """
    return materialize_and_clean_up(
        edges.sparkSession, lambda: _contract_graph(_normalize_edges(edges), step=0)
    )


def _contract_graph(edges: DataFrame, step: int) -> DataFrame:
    node_mapping = materialize(_find_min_neighbours(edges, step))
    for endpoint in ("a", "b"):
        mapped_edges = join_lookup(
            edges, node_mapping.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = mapped_edges.withColumn(endpoint, F.col("merged_into")).drop(
            "merged_into"
        )
    edges = _normalize_edges(edges)
    if edges.count() == 0:
        return node_mapping.withColumnRenamed("merged_into", "component")

    contracted_components = _contract_graph(edges, step + 1).withColumnRenamed(
        "node", "merged_into"
    )
    labelled_nodes = join_lookup(
        node_mapping, contracted_components, ["merged_into"], "left"
    )
    return labelled_nodes.select(
        "node", F.coalesce("component", "merged_into").alias("component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter("a != b").distinct())


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to its representative for this iteration, ``merged_into``.

    The first iteration uses the natural node order, which resolves components whose nodes already
    link to their minimum node. Odd iterations exclude the node itself as a candidate, which merges
    all leaves of a star. Even iterations include it, which guarantees progress.
    """

    def build_rank_key(node_col: str) -> Column:
        priority = F.xxhash64(F.lit(step), node_col) if step else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(node_col).alias("node"))

    def build_candidate(node_col: str, neighbour_col: str) -> Column:
        min_key = (
            build_rank_key(neighbour_col)
            if step % 2
            else F.least(build_rank_key(node_col), build_rank_key(neighbour_col))
        )
        return F.struct(F.col(node_col).alias("node"), min_key.alias("offer"))

    candidates = edges.select(
        F.inline(F.array(build_candidate("a", "b"), build_candidate("b", "a")))
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("merged_into"))
