"""Batch least-loaded assignment, equivalent to assigning requests one at a time.

A resource with load 3 would accept one request at load 3, another at load 4, and so on. These are its
slots. Sequential assignment consumes a pool's slots in (load, resource id) order, so the n-th
request gets the n-th slot. Two rankings and an equi-join therefore replace the loop.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.exact import truncating_div
from airside.operators import running
from airside.operators.timeline import scan
from airside.sources.scratch import materialize

# The maximum number of slots that a single row is exploded into.
SLOTS_PER_RUN = 65_536


def assign_least_loaded(
    requests: DataFrame,
    resources: DataFrame,
    pool_cols: Sequence[str],
    order: Sequence[str],
    resource_col: str,
) -> DataFrame:
    """Assign each request, in ``order``, to the least-loaded resource in its pool and increment that load by 1.

    Ties go to the lowest resource id. Requests whose pool has no resources get nulls.

    Args:
        requests: Rows with the ``pool_cols`` and ``order`` columns. Scanned more than once.
        resources: Rows with ``pool_cols``, the id column ``resource_col`` and the initial ``load``.

    Returns:
        The requests with the assigned resource in ``resource_col`` and its ``load`` just before the assignment.
    """
    demand = requests.groupBy(*pool_cols).agg(F.count("*").alias("_demand"))
    candidates = resources.select(*pool_cols, resource_col, "load").join(
        _compute_fill_level(resources, demand, pool_cols), list(pool_cols)
    )
    slots = materialize(_generate_slots(candidates, resource_col))
    ranked_requests = scan(requests, pool_cols, order, _turn=running.position())
    ranked_slots = scan(
        slots, pool_cols, ["load", resource_col], _turn=running.position()
    )
    return ranked_requests.join(ranked_slots, [*pool_cols, "_turn"], "left").drop(
        "_turn"
    )


def _compute_fill_level(
    resources: DataFrame, demand: DataFrame, pool_cols: Sequence[str]
) -> DataFrame:
    """Compute each pool's water-filling level: the lowest ``_level`` with enough slots below it for all requests.

    Spreading the demand over the j least-loaded resources raises them to (total load + demand) / j,
    and the level is the minimum over j. The window stays small because it has one row per distinct
    load, and reaching n distinct loads takes about n^2 / 2 assignments.
    """
    load_window = Window.partitionBy(*pool_cols).orderBy("load")
    running_totals = (
        resources.groupBy(*pool_cols, "load")
        .count()
        .select(
            *pool_cols,
            F.sum("count").over(load_window).alias("_resources"),
            F.sum(F.col("count") * F.col("load")).over(load_window).alias("_held"),
        )
    )
    level = (
        truncating_div(F.col("_held") + F.col("_demand") - 1, F.col("_resources")) + 1
    )
    return (
        running_totals.join(demand, list(pool_cols))
        .groupBy(*pool_cols)
        .agg(F.min(level).alias("_level"))
    )


def _generate_slots(candidates: DataFrame, resource_col: str) -> DataFrame:
    """Generate one row per resource and load below the fill level. The total is less than requests plus resources.

    A single resource may get most of the slots, so they are repartitioned in chunks before being exploded.
    """
    max_load = F.col("_level") - 1
    chunks = candidates.filter(F.col("load") <= max_load).withColumn(
        "_run", F.explode(F.sequence("load", max_load, F.lit(SLOTS_PER_RUN)))
    )
    loads = F.sequence("_run", F.least(F.col("_run") + (SLOTS_PER_RUN - 1), max_load))
    return (
        chunks.repartition(
            candidates.sparkSession.sparkContext.defaultParallelism,
            resource_col,
            "_run",
        )
        .withColumn("load", F.explode(loads))
        .drop("_run", "_level")
    )


def compute_updated_loads(
    assignments: DataFrame, pool_cols: Sequence[str], resource_col: str
) -> DataFrame:
    """Return the new ``load`` of each resource that received a request from ``assign_least_loaded``."""
    return assignments.groupBy(*pool_cols, resource_col).agg(
        (F.max("load") + 1).alias("load")
    )
