"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmill.operators.relational import aggregate, lookup_join
from jobmill.storage.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `(node, root)` for each non-root node in the edges `(a, b)`. A component's root is its smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until each component is a star, which takes a
    logarithmic number of iterations even for a long chain. The edge count never grows and adjacency lists are never
    collected into a single row, so components can be arbitrarily large.
    """
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        edges = workspace.stage(edges.distinct())
        symmetric_edges = edges.selectExpr(
            "inline(array((node AS end, root AS other), (root AS end, node AS other)))"
        )
        neighbour_stats = aggregate(
            symmetric_edges,
            ["end"],
            least="min(other)",
            smaller="count_if(other < end)",
            degree="count(*)",
        )
        if neighbour_stats.filter("smaller > 0 AND degree > 1").count() == 0:
            return edges

        min_neighbours = neighbour_stats.filter("smaller > 0").selectExpr(
            "end AS root", "least"
        )
        large_star = lookup_join(edges, min_neighbours, ["root"]).select(
            "node", F.coalesce("least", "root").alias("root")
        )
        large_star = workspace.stage(large_star)
        small_star = lookup_join(
            large_star,
            aggregate(large_star, ["node"], least="min(root)"),
            ["node"],
            "inner",
        )
        edges = small_star.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge index pairs in place in a task-local union-find structure.

    On entry and on return, `roots` maps each index to the smallest index in its set.
    """
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
