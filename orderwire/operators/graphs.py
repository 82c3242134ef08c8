"""Graph algorithms that traverse paths of any length in a logarithmic number of joins."""

from pyspark.sql import DataFrame

from orderwire.operators.keyed import aggregate, lookup
from orderwire.sources.scratch import iterate_until_converged, materialize


def trace_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root, depth) for every node that reaches a root, given one (node, parent) edge per node.

    A root is a parent with no outgoing edge. Nodes that lead into a cycle are excluded.
    Uses pointer jumping: each iteration doubles the distance covered and always resolves the unresolved node
    nearest to a root, so once an iteration resolves nothing, only cycles remain.
    """

    def jump_pointers(paths: DataFrame) -> DataFrame:
        next_hops = paths.selectExpr(
            "node AS ancestor", "struct(ancestor, depth, settled) AS next"
        )
        extended_paths = lookup(
            paths.filter("NOT settled"), next_hops, ["ancestor"]
        ).selectExpr(
            "node",
            "coalesce(next.ancestor, ancestor) AS ancestor",
            "depth + coalesce(next.depth, 0) AS depth",
            "coalesce(next.settled, true) AS settled",
            "true AS jumped",
        )
        resolved_paths = paths.filter("settled").selectExpr(
            "node", "ancestor", "depth", "settled", "false AS jumped"
        )
        return resolved_paths.union(extended_paths)

    initial_paths = edges.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS settled"
    )
    return (
        iterate_until_converged(initial_paths, jump_pointers, "settled AND jumped")
        .filter("settled")
        .selectExpr("node", "ancestor AS root", "depth")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected ``edges`` (a, b), labelling each component with its smallest node.

    The smallest nodes themselves are excluded. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """

    def contract_edges(current_edges: DataFrame) -> DataFrame:
        grandparents = aggregate(
            current_edges, ["node"], "min(parent) AS above"
        ).selectExpr("node AS parent", "above")
        large_star = lookup(current_edges, grandparents, ["parent"]).selectExpr(
            "node", "coalesce(above, parent) AS parent", "above IS NOT NULL AS moved"
        )
        small_star = lookup(
            large_star,
            aggregate(large_star, ["node"], "min(parent) AS lowest"),
            ["node"],
            "inner",
        ).selectExpr(
            "IF(parent = lowest, node, parent) AS node",
            "lowest AS parent",
            "moved OR parent != lowest AS moved",
        )
        return aggregate(small_star, ["node", "parent"], "bool_or(moved) AS moved")

    initial_edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    return iterate_until_converged(initial_edges, contract_edges, "moved").selectExpr(
        "node", "parent AS component"
    )
