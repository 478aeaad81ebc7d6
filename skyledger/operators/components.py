"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from skyledger.operators.skew import HotKeys
from skyledger.session import materialize, staged


def _select_leaders(edges: DataFrame, hot_keys: HotKeys, iteration: int) -> DataFrame:
    """Set each node's ``component`` to the highest-ranked node among itself and its neighbours.

    Ranking by degree contracts a star graph in one iteration. Every third iteration ranks by hash alone, so
    expected progress does not depend on the graph's structure.
    """
    node_hash = f"shiftrightunsigned(xxhash64(node, {iteration}), 8)"
    rank = (
        node_hash
        if iteration % 3 == 2
        else f"shiftleft(floor(log2(count)), 56) + {node_hash}"
    )
    ranked = hot_keys.join(
        edges,
        edges.groupBy("node").count().selectExpr("node", f"{rank} AS rank"),
        ["other"],
    )
    candidates = ranked.selectExpr(
        "explode(array(node, other)) AS voter", "node AS candidate", "rank"
    )
    return candidates.groupBy(col("voter").alias("node")).agg(
        max_by("candidate", "rank").alias("component")
    )


def _contract_edges(
    edges: DataFrame, hot_keys: HotKeys, leaders: DataFrame
) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, dropping self-loops and duplicates."""
    reversed_edges = hot_keys.join(edges, leaders, ["other"]).selectExpr(
        "other AS node", "node AS former", "component AS other"
    )
    contracted = hot_keys.join(reversed_edges, leaders, ["former"]).selectExpr(
        "component AS node", "other"
    )
    return contracted.where("node != other").distinct()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in an edge list with bigint columns ``a`` and ``b``.

    Each iteration merges every node into its leader. This shrinks any graph, including long chains, by a constant
    factor, so the iteration count is logarithmic in the largest component's size and no task has to collect a whole
    component. Edges of high-degree nodes are salted. A component's ID is the ID of one of its nodes.

    Iterations are staged to tables to truncate lineage. A checkpoint would retain the planner's size estimate,
    which these joins cube on each iteration, until planning takes longer than execution.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(
            staged(input_edges.selectExpr("stack(2, a, b, b, a) AS (node, other)"))
        )
        leader_mappings = []
        while not edges.isEmpty():
            hot_keys = HotKeys(edges, ["node"])
            leader_mappings.append(
                stack.enter_context(
                    staged(_select_leaders(edges, hot_keys, len(leader_mappings)))
                )
            )
            edges = stack.enter_context(
                staged(_contract_edges(edges, hot_keys, leader_mappings[-1]))
            )

        components = (
            leader_mappings.pop()
            if leader_mappings
            else edges.toDF("node", "component")
        )
        for leaders in reversed(leader_mappings):
            root_mapping = components.toDF("component", "merged_into")
            joined = HotKeys(leaders, ["component"]).join(
                leaders, root_mapping, ["node"], "left"
            )
            components = joined.selectExpr(
                "node", "coalesce(merged_into, component) AS component"
            )
        return materialize(components)
