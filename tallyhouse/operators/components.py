"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import heavy_key_rows, join_salted
from tallyhouse.runtime import materialize

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another by an edge (``a``, ``b``).

    A component is identified by one of its nodes. Each iteration merges nodes into representatives
    chosen by hash and keeps only edges between different representatives. The graph shrinks by a
    constant factor regardless of topology, so a chain of n nodes takes about log n iterations, and
    the total cost is little more than that of the first iteration.
    """
    contractions: list[tuple[DataFrame, Join]] = []
    for seed in count():
        edges = materialize(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edge_count = edges.count()
        if not edge_count:
            break
        join_fn = (
            join_salted
            if edge_count >= heavy_key_rows(edges.sparkSession)
            else DataFrame.join
        )
        representatives = materialize(_choose_representatives(edges, seed, join_fn))
        contractions.append((representatives, join_fn))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives, join_fn),
            "b",
            representatives,
            join_fn,
        )

    if not contractions:
        return edges.selectExpr("a AS node", "b AS component")
    components, _ = contractions.pop()
    for representatives, join_fn in reversed(contractions):
        components = _relabel_nodes(representatives, "leader", components, join_fn)
    return components.selectExpr("node", "leader AS component")


def _choose_representatives(edges: DataFrame, seed: int, join_fn: Join) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours, then apply one pointer jump."""
    candidates = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)"
    ).selectExpr(
        "node",
        f"if(xxhash64({seed}, neighbour) < xxhash64({seed}, node), neighbour, node) AS leader",
    )
    min_hash_node = F.expr(f"min_by(leader, xxhash64({seed}, leader))")
    representatives = candidates.groupBy("node").agg(min_hash_node.alias("leader"))
    return _relabel_nodes(representatives, "leader", representatives, join_fn)


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives: DataFrame, join_fn: Join
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their representatives, leaving unmatched nodes unchanged."""
    lookup_df = representatives.selectExpr(f"node AS {node_col}", "leader AS _renamed")
    joined_df = join_fn(df, lookup_df, [node_col], "left")
    return joined_df.withColumn(node_col, F.coalesce("_renamed", node_col)).drop(
        "_renamed"
    )
