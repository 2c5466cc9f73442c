"""Graph algorithms that traverse paths of any length in a logarithmic number of Spark iterations.

Each iteration is materialized to the shared checkpoint directory, which truncates the query plan and limits
recomputation after an executor failure to one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from groundtime.operators.joins import lookup_join
from groundtime.runtime.scratch import materialize

# Hops per iteration. More hops mean fewer iterations, but more joins in each.
_CONTRACTION_HOPS = 3
_ANCESTOR_HOPS = 3


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader`` by moving to its lowest-hash neighbor (itself included) for a few hops."""
    both_directions = array(
        struct("a", "b"), struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    min_endpoint = least(
        *(struct(xxhash64(col, lit(seed)), F.col(col).alias("node")) for col in "ab")
    )
    pointers = (
        edges.select(inline(both_directions))
        .groupBy("a")
        .agg(F.min(min_endpoint)["node"])
    )
    pointers = materialize(pointers.toDF("node", "leader"))
    leaders = pointers
    for _ in range(_CONTRACTION_HOPS - 1):
        leaders = leaders.join(pointers.toDF("leader", "next"), "leader").select(
            "node", F.col("next").alias("leader")
        )
    return materialize(leaders)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): nodes merge into a nearby leader, which
    shrinks the graph by a constant factor per iteration regardless of topology. The neighbors of a
    high-degree node are only ever aggregated.
    """
    edges = materialize(edges)
    levels = []
    for seed in count():
        leaders = _assign_leaders(edges, seed)
        levels.append(leaders)
        relabeled = edges.join(leaders.toDF("a", "one"), "a").join(
            leaders.toDF("b", "other"), "b"
        )
        contracted = relabeled.select(
            least("one", "other").alias("a"), greatest("one", "other").alias("b")
        )
        edges = materialize(contracted.filter(F.col("a") != F.col("b")).distinct())
        if edges.isEmpty():
            break

    components = levels.pop().toDF("node", "component")
    for leaders in reversed(levels):
        joined = leaders.join(components.toDF("leader", "component"), "leader", "left")
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Return each node's root (``origin``) and distance from it (``depth``) for acyclic ``(node, previous)`` edges.

    Uses pointer jumping: each iteration multiplies the distance covered and advances only unresolved nodes.
    """
    current = edges.select(
        "node",
        F.col("previous").alias("origin"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("done"),
    )
    resolved = []
    while not (unresolved := current.filter(~F.col("done"))).isEmpty():
        pointers = reduce(DataFrame.unionByName, [*resolved, current]).toDF(
            "origin", "next", "steps", "arrives"
        )
        resolved.append(current.filter(F.col("done")))
        for _ in range(_ANCESTOR_HOPS):
            unresolved = lookup_join(unresolved, pointers, ["origin"]).select(
                "node",
                coalesce("next", "origin").alias("origin"),
                (F.col("depth") + coalesce("steps", lit(0))).alias("depth"),
                coalesce("arrives", lit(True)).alias("done"),
            )
        current = materialize(unresolved)
    return reduce(DataFrame.unionByName, [*resolved, current]).drop("done")
