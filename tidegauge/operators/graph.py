"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the lowest hash. That removes a constant
fraction of the nodes for any graph topology, so even a long chain takes O(log n) iterations. The
first iteration compares raw ids, so a star centred on its lowest id is contracted in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.frames import empty_frame
from tidegauge.operators.skew import with_group_totals, with_lookup
from tidegauge.runtime import TempTables, materialise

_ITERATIONS_PER_CHECKPOINT = 4


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return both directions of every edge, with the source node's representative as `host`."""
    directed = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    node_rank, neighbour_rank = (
        F.xxhash64(F.lit(seed), name) if seed else F.col(name)
        for name in ("node", "neighbour")
    )
    candidate = F.when(neighbour_rank < node_rank, F.col("neighbour")).otherwise(
        F.col("node")
    )
    representative = F.min_by(candidate, F.least(node_rank, neighbour_rank))
    return with_group_totals(
        directed, "node", {"host": representative}, spread_by="neighbour"
    )


def _contract_edges(assignments: DataFrame) -> DataFrame:
    by_edge = assignments.groupBy(
        F.least("node", "neighbour"), F.greatest("node", "neighbour")
    )
    return by_edge.agg(F.min("host").alias("a"), F.max("host").alias("b"))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return ordered.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with BIGINT edges (`a`, `b`).

    Returns `node` and `component` for each node that has a neighbour other than itself. The
    component label is the id of one of its nodes.
    """
    with TempTables(edges.sparkSession, "components") as temp_tables:
        iterations, edges = [], temp_tables.write(_normalise_edges(edges))
        while not edges.isEmpty():
            iterations.append(
                temp_tables.write(_choose_representatives(edges, seed=len(iterations)))
            )
            temp_tables.release(edges)
            edges = temp_tables.write(_normalise_edges(_contract_edges(iterations[-1])))

        labels = empty_frame(edges.sparkSession, "node BIGINT, component BIGINT")
        for step, assignments in enumerate(reversed(iterations), 1):
            mapping, label_lookup = assignments.select(
                "node", "host"
            ).distinct(), labels.toDF("host", "label")
            labelled = with_lookup(mapping, label_lookup, "host", spread_by="node")
            labels = labelled.select(
                "node", F.coalesce("label", "host").alias("component")
            )
            if step % _ITERATIONS_PER_CHECKPOINT == 0:
                labels = temp_tables.write(labels)
        return materialise(labels, "labels") if iterations else labels
