"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame

from txrisk.frames import aggregate
from txrisk.operators.joins import Lookup
from txrisk.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the minimum id reachable via `edges` (`low`, `high`; no self-loops).

    The number of iterations is logarithmic in practice, even for chains. Neighbourhoods are only aggregated, never
    collected, and the joins salt high-degree nodes, so a single component may contain any fraction of the nodes.
    """
    while True:
        edges = materialize(edges)
        adjacency = edges.selectExpr(
            "stack(2, low, high, high, low) AS (node, neighbour)"
        )
        bounds = materialize(
            aggregate(
                adjacency, ["node"], nearest="min(neighbour)", farthest="max(neighbour)"
            )
        )
        labels = bounds.selectExpr("node", "least(node, nearest) AS component")
        # Converged once the graph is a star forest: a node with a smaller neighbour has no other neighbours.
        if not bounds.filter("nearest < node AND nearest < farthest").count():
            return labels

        keyed_by_low = edges.withColumnRenamed("low", "node")
        large_star = (
            Lookup.measured(labels)
            .join_to(keyed_by_low, "node")
            .selectExpr("component AS low", "high")
        )
        min_low = Lookup.of(aggregate(large_star, ["high"], lowest="min(low)"))
        edges = min_low.join_to(large_star, "high").selectExpr(
            "lowest AS low", "IF(low = lowest, high, low) AS high"
        )
        edges = edges.distinct()
