"""Exact k-nearest-neighbour search without a cross join of points and sites.

Points are grouped into one bounding box per grid cell. A site can be among a point's k nearest only if
its minimum distance to the box does not exceed the k-th smallest maximum distance from a site to that box.
Pruning on progressively finer cells leaves a few candidates per cell, which the points get by an equi-join.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airside.functions.columns import null_as_false
from airside.functions.exact import truncating_div
from airside.functions.geo import clamp, is_finite, latitude_longitude
from airside.operators.keyed import union_all
from airside.operators.ranking import top_n_per_key
from airside.sources.scratch import materialize

Embedding = Callable[[str], Sequence[Column]]

# Cells start 16 degrees wide and are refined to 1 degree, then to 1/16 and 1/256 where sites are dense.
_STEPS_PER_DEGREE = 256
_REFINEMENT_FACTOR = 16
_COARSEST_CELL_WIDTH = _REFINEMENT_FACTOR * _STEPS_PER_DEGREE
_FINER_CELL_WIDTHS = (256, 16, 1)
_CELLS_PER_ROW = 360 * _STEPS_PER_DEGREE
_SPARE_CANDIDATES = 16
# Keep sites within this tolerance of the bound so that floating-point error never drops a tie.
_TOLERANCE = 1e-9


def with_nearest_candidates(
    points: DataFrame, sites: DataFrame, site_id: str, k: int, embed: Embedding
) -> DataFrame:
    """Add ``candidates``, an array of site rows that includes the point's ``k`` nearest, with ties broken by lowest id.

    Both inputs must have a ``coordinates`` column. Sites with non-finite coordinates are never candidates.
    The array is null if the point's coordinates are not finite or if there are no sites.

    Args:
        embed: Maps a point column to coordinates in which Euclidean distance ranks the same as the target metric.
    """
    eligible_sites = top_n_per_key(
        sites.filter(is_finite("coordinates")), ["coordinates"], [site_id], k, "_rank"
    )
    site_cell_pairs = eligible_sites.select(
        F.struct(*sites.columns).alias("_site"),
        F.explode(_get_coarsest_cells()).alias("_cell"),
    )
    remaining = points.withColumns(_get_grid_position())
    boxes = _aggregate_bounding_boxes(
        _points_to_bounding_boxes(remaining, embed), _FINER_CELL_WIDTHS[0]
    )
    candidates = _refine_candidates(
        site_cell_pairs,
        _aggregate_bounding_boxes(boxes, _COARSEST_CELL_WIDTH),
        _COARSEST_CELL_WIDTH,
        k,
        embed,
    )

    resolved_dfs = []
    needs_refinement = null_as_false(F.array_size("candidates") > k + _SPARE_CANDIDATES)
    for width in _FINER_CELL_WIDTHS:
        refined_df = _refine_candidates(
            candidates,
            _aggregate_bounding_boxes(
                _points_to_bounding_boxes(remaining, embed), width
            ),
            width,
            k,
            embed,
        )
        # Materialize so that Spark knows the actual size and can join without shuffling the points.
        cell_candidates = materialize(
            refined_df.groupBy("_cell").agg(F.collect_list("_site").alias("candidates"))
        )
        joined_df = remaining.withColumn("_cell", _cell(width)).join(
            cell_candidates, "_cell", "left"
        )
        if (
            width == _FINER_CELL_WIDTHS[-1]
            or cell_candidates.filter(needs_refinement).isEmpty()
        ):
            break
        resolved_dfs.append(joined_df.filter(~needs_refinement))
        remaining = joined_df.filter(needs_refinement).drop("candidates")
        candidates = cell_candidates.filter(needs_refinement).select(
            "_cell", F.explode("candidates").alias("_site")
        )
    return union_all([*resolved_dfs, joined_df]).select(*points.columns, "candidates")


def _get_grid_position() -> dict[str, Column]:
    """Return grid offsets from the south-west corner, or nulls. Out-of-range points are clamped to edge cells."""
    latitude, longitude = latitude_longitude("coordinates")
    degrees = {
        "_north": clamp(latitude + 90, 0.0, 179.999),
        "_east": clamp(longitude + 180, 0.0, 359.999),
    }
    finite = is_finite("coordinates")
    return {
        name: F.when(finite, F.floor(value * _STEPS_PER_DEGREE))
        for name, value in degrees.items()
    }


def _cell(width: int) -> Column:
    return truncating_div("_north", width) * _CELLS_PER_ROW + truncating_div(
        "_east", width
    )


def _get_coarsest_cells() -> Column:
    rows, columns = (
        F.sequence(F.lit(0), F.lit(degrees * _STEPS_PER_DEGREE // _COARSEST_CELL_WIDTH))
        for degrees in (179, 359)
    )
    return F.flatten(
        F.transform(
            rows,
            lambda row: F.transform(
                columns, lambda column: row * _CELLS_PER_ROW + column
            ),
        )
    )


def _points_to_bounding_boxes(points: DataFrame, embed: Embedding) -> DataFrame:
    """Convert each finite point to a zero-size bounding box."""
    position = embed("coordinates")
    bounds = [
        value.alias(f"{prefix}{axis}")
        for prefix in ("_low", "_high")
        for axis, value in enumerate(position)
    ]
    return points.filter(is_finite("coordinates")).select("_north", "_east", *bounds)


def _aggregate_bounding_boxes(boxes: DataFrame, width: int) -> DataFrame:
    """Merge the boxes in each non-empty cell into one bounding box. One-degree cells yield at most 64,800 rows."""
    agg_exprs = [
        (F.max if name.startswith("_high") else F.min)(name).alias(name)
        for name in boxes.columns
    ]
    return boxes.groupBy(_cell(width)).agg(*agg_exprs).select(*boxes.columns)


def _refine_candidates(
    candidates: DataFrame, boxes: DataFrame, width: int, k: int, embed: Embedding
) -> DataFrame:
    """Derive the candidates for cells of the given width by pruning those of their parent cells."""
    cells = boxes.withColumns(
        {
            "_parent": _cell(min(width * _REFINEMENT_FACTOR, _COARSEST_CELL_WIDTH)),
            "_cell": _cell(width),
        }
    )
    return _prune_candidates(
        cells.join(candidates.withColumnRenamed("_cell", "_parent"), "_parent"),
        k,
        embed,
    )


def _prune_candidates(pairs: DataFrame, k: int, embed: Embedding) -> DataFrame:
    """Keep the (box, site) pairs where the site may be among the k nearest to some point in the box."""
    min_dist_sq, max_dist_sq = F.lit(0.0), F.lit(0.0)
    for axis, value in enumerate(embed("_site.coordinates")):
        below = F.col(f"_low{axis}") - value
        above = value - F.col(f"_high{axis}")
        min_dist_sq += F.pow(F.greatest(below, above, F.lit(0.0)), 2)
        max_dist_sq += F.pow(F.least(below, above), 2)
    window = Window.partitionBy("_cell").orderBy("_furthest")
    upper_bound = F.nth_value("_furthest", k).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        pairs.select(
            "_cell",
            "_site",
            min_dist_sq.alias("_nearest"),
            max_dist_sq.alias("_furthest"),
        )
        .withColumn("_reach", F.coalesce(upper_bound, F.lit(math.inf)))
        .filter(F.col("_nearest") <= F.col("_reach") * (1 + _TOLERANCE) + _TOLERANCE)
        .select("_cell", "_site")
    )
