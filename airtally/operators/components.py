"""Connected components of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtally.functions.totals import named_columns
from airtally.operators.skew import LookupTable
from airtally.sources.scratch import materialize


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node",
            f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS candidate",
        )
        .groupBy("node")
        .agg(*named_columns(leader=f"min_by(candidate, xxhash64({seed}, candidate))"))
    )


def connected_components(edges: DataFrame) -> LookupTable:
    """Return a lookup from each ``node`` in the ``a``-``b`` edge list to its ``component``, labelled by one member.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): every node is merged into its representative, which shrinks the graph by a constant factor on
    average. Even a long chain therefore takes a logarithmic number of progressively smaller iterations,
    and a node's neighbours are never collected in one place. Each iteration is materialized to shared storage.
    """
    contractions: list[LookupTable] = []
    edges = materialize(_simplify_edges(edges))
    while edge_count := edges.count():
        representatives = LookupTable(
            _choose_representatives(edges, seed=len(contractions)),
            "node",
            2 * edge_count,
        )
        contractions.append(representatives)
        partially_mapped = representatives.attach(
            edges.selectExpr("a AS node", "b"), spread_by="b"
        )
        mapped_edges = representatives.attach(
            partially_mapped.selectExpr("b AS node", "node AS other", "leader AS a"),
            "other",
        )
        edges = materialize(
            _simplify_edges(mapped_edges.selectExpr("a", "leader AS b"))
        )

    components = LookupTable(
        edges.limit(0).selectExpr("a AS node", "b AS component"), "node", 0
    )
    for representatives in reversed(contractions):
        joined = components.attach(
            representatives.table.selectExpr("node AS member", "leader AS node"),
            "member",
        )
        labels = joined.selectExpr(
            "member AS node", "coalesce(component, node) AS component"
        )
        components = LookupTable(labels, "node", representatives.size)
    return components
