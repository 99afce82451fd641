"""Graph algorithms that traverse to any depth in a logarithmic number of iterations.

Each iteration is materialized to the shared workspace, which keeps the query plan short and limits
the cost of a lost executor to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from caretally.operators.rows import union_all
from caretally.workspace import keeps_only_result, materialize


@keeps_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (a, b) to another node with its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration relabels every node with
    the lowest-hashing ID among itself and its neighbours, which shrinks the graph by a constant factor.
    """
    edges = materialize(links.select("a", "b").filter(col("a") != col("b")), "edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        representative = least(
            F.min(_random_priority("neighbour", len(mappings))),
            _random_priority("node", len(mappings)),
        )
        neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        mapping = materialize(
            neighbours.groupBy("node").agg(representative["name"].alias("component")),
            "contraction",
        )
        mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        remaining = relabelled.filter(col("new_a") != col("new_b")).select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        edges = materialize(remaining.distinct(), "edges")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _random_priority(column: str, seed: int) -> Column:
    return struct(xxhash64(lit(seed), column).alias("hash"), col(column).alias("name"))


@keeps_only_result
def trace_roots(nodes: DataFrame) -> DataFrame:
    """Return the `root`, `depth` and `status` of each `node` that has a `parent`.

    The status is 'ok' if the root has no parent, 'dangling' if the root's parent does not exist, and
    'cycle' if the path leads into a cycle, in which case root and depth are null. Uses pointer jumping:
    each iteration doubles the distance covered, and once one resolves no nodes, only 'cycle' nodes remain.
    """
    parents = nodes.select(
        col("node").alias("parent"), col("parent").isNull().alias("parent_is_root")
    )
    is_dangling = col("parent_is_root").isNull()
    first_hop = (
        nodes.filter(col("parent").isNotNull())
        .join(parents, "parent", "left")
        .select(
            "node",
            when(is_dangling, col("node")).otherwise(col("parent")).alias("root"),
            when(is_dangling, 0).otherwise(1).cast("bigint").alias("depth"),
            when(is_dangling, "dangling")
            .when(col("parent_is_root"), "ok")
            .alias("status"),
        )
    )
    is_resolved = col("status").isNotNull()
    current = materialize(first_hop, "links")
    resolved_dfs = []
    previous_count = None
    while (unresolved_count := current.filter(~is_resolved).count()) not in (
        0,
        previous_count,
    ):
        ancestors = union_all([*resolved_dfs, current]).withColumnRenamed(
            "node", "reached"
        )
        unresolved = current.filter(~is_resolved).selectExpr(
            "node", "root AS reached", "depth AS steps"
        )
        next_hop = unresolved.join(ancestors, "reached").select(
            "node", "root", (col("steps") + col("depth")).alias("depth"), "status"
        )
        resolved_dfs.append(current.filter(is_resolved))
        current = materialize(next_hop, "links")
        previous_count = unresolved_count
    return union_all([*resolved_dfs, current]).select(
        "node",
        *[when(is_resolved, col(name)).alias(name) for name in ("root", "depth")],
        coalesce("status", lit("cycle")).alias("status"),
    )
