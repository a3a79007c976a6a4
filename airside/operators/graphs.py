"""Graph algorithms as iterative joins. Each runs to convergence and materializes every iteration to truncate lineage."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import any_of, is_distinct_from
from airside.operators.keyed import union_all
from airside.sources.scratch import IterationCheckpointer, materialize

# Few walks are still reaching lower hashes after this many jumps, so more jumps would not save iterations.
_EXTRA_POINTER_JUMPS = 3


def find_min_costs(
    initial: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    costs: Sequence[str],
) -> DataFrame:
    """Return the minimum of each cost for every key reachable in any number of steps.

    Args:
        initial: The ``key`` and ``costs`` columns of the first steps.
        expand: Maps the frontier (keys whose costs just improved) to the keys and costs one step further.
        costs: Cost columns, each minimized independently. A step must never decrease a cost.
    """
    min_costs = [F.min(cost).alias(cost) for cost in costs]
    has_improved = any_of(
        is_distinct_from(F.min(cost), F.min(F.when(F.col("_known"), F.col(cost))))
        for cost in costs
    )
    checkpointer = IterationCheckpointer()
    best = frontier = checkpointer.store(initial.groupBy(*key).agg(*min_costs))
    while not frontier.isEmpty():
        candidates = union_all(
            [
                best.withColumn("_known", F.lit(True)),
                expand(frontier).select(*key, *costs),
            ]
        )
        updated = checkpointer.store(
            candidates.groupBy(*key).agg(has_improved.alias("_fell"), *min_costs)
        )
        best = updated.drop("_fell")
        frontier = updated.filter("_fell").drop("_fell")
    return best


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of an undirected graph, given as ``node`` and ``neighbour`` columns.

    Uses randomised contraction (see Boegeholz, Brand and Todor, 2020): every node is merged into a
    nearby node with a low hash. The graph shrinks by a constant factor per iteration, even for a long
    chain or a large star, and no node's adjacency list is ever collected in one place.

    Returns:
        ``node`` and ``component`` for each node that has a neighbour other than itself. The label
        is one of the component's nodes.
    """
    contractions = []
    edges = materialize(_symmetrize_edges(edges))
    labels = edges.select("node", F.col("neighbour").alias("component")).limit(0)
    while not edges.isEmpty():
        leaders = _find_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        edges = materialize(
            _symmetrize_edges(
                _relabel_endpoint(
                    _relabel_endpoint(edges, leaders, "node"), leaders, "neighbour"
                )
            )
        )
    for leaders in reversed(contractions):
        labelled = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labelled.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's ``leader`` by following pointers to the lowest-hash neighbour a fixed number of times.

    Such a walk soon enters a two-node cycle, and the node with the lower hash becomes the leader.
    """

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    pointers = materialize(
        edges.groupBy("node").agg(
            F.min_by("neighbour", hash_node("neighbour")).alias("here")
        )
    )
    walks = pointers
    for _ in range(_EXTRA_POINTER_JUMPS):
        walks = walks.select("node", F.col("here").alias("before")).join(
            pointers.toDF("before", "here"), "before"
        )
    leader = F.when(hash_node("before") < hash_node("here"), F.col("before")).otherwise(
        F.col("here")
    )
    return materialize(walks.select("node", leader.alias("leader")))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "neighbour")
    reverse = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return (
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(F.inline(F.array(forward, reverse)))
        .distinct()
    )


def _relabel_endpoint(edges: DataFrame, leaders: DataFrame, endpoint: str) -> DataFrame:
    """Replace the node in each edge's ``endpoint`` column with its leader."""
    return (
        edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        .drop(endpoint)
        .withColumnRenamed("leader", endpoint)
    )
