"""Connected components for graphs of any size, using only DataFrame operations.

Large-star and small-star steps alternate until every component is a star around its smallest node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count never grows,
and even a long chain converges in a logarithmic number of steps. Each step is materialized to
shared storage, so losing an executor requires recomputing at most one step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.joins import lookup_join
from txrisk.storage.scratch import materialize, scratch_scope


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    by_node = edges.groupBy(F.col("high").alias("node"))
    return materialize(
        by_node.agg(F.min("low").alias("lowest"), F.count("*").alias("degree"))
    )


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``raw_edges`` has two integer or string columns. Edge direction, duplicates, self-loops and
    edges with a null endpoint are ignored.
    """
    edges = raw_edges.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    with scratch_scope(raw_edges.sparkSession) as persist_result:
        edges = materialize(edges.distinct())
        while not edges.isEmpty():
            # Large-star: connect each node's larger neighbours to its smallest neighbour.
            min_neighbours = _find_min_neighbours(edges)
            large_star_edges = materialize(
                lookup_join(
                    edges.toDF("high", "node"), min_neighbours, "node"
                ).selectExpr(
                    "high",
                    "coalesce(lowest, node) AS low",
                    "lowest IS NOT NULL AS moved",
                )
            )
            if (
                large_star_edges.filter("moved").isEmpty()
                and min_neighbours.filter("degree > 1").isEmpty()
            ):
                break
            # Small-star: connect each node and its smaller neighbours to the smallest of them.
            edges = materialize(
                lookup_join(
                    large_star_edges.selectExpr("high AS node", "low"),
                    _find_min_neighbours(large_star_edges),
                    "node",
                )
                .selectExpr("if(low = lowest, node, low) AS high", "lowest AS low")
                .distinct()
            )
        return persist_result(edges.toDF("node", "root"))


def with_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root``. An isolated node is its own root."""
    joined_df = lookup_join(nodes, connected_components(edges), "node")
    return joined_df.withColumn("root", F.coalesce("root", "node"))


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``component_id`` for nodes representing sets of duplicate rows.

    ``nodes`` has one row per ``node`` with the ``first_id`` of the rows it represents. The
    component id is the smallest non-null ``first_id`` in the component.
    """
    with scratch_scope(nodes.sparkSession) as persist_result:
        node_roots = materialize(with_roots(nodes.select("node", "first_id"), edges))
        component_ids = materialize(
            node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        return persist_result(
            lookup_join(node_roots.select("node", "root"), component_ids, "root")
        )
