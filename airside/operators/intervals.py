"""Operations on overlapping intervals that use a sweep line over the endpoints instead of a self-join."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import null_as_false
from airside.functions.times import micros_between
from airside.operators import running
from airside.operators.timeline import Timeline, join_salted


def get_time_bounds(
    df: DataFrame, time_col: str, before: int = 0, after: int = 0
) -> tuple[Column, Column]:
    """Return the padded minimum and maximum time as literals, which table scans can use for file skipping."""
    earliest, latest = df.agg(
        F.min(F.unix_micros(time_col)) - before, F.max(F.unix_micros(time_col)) + after
    ).first()
    return F.timestamp_micros(F.lit(earliest).cast("long")), F.timestamp_micros(
        F.lit(latest).cast("long")
    )


def with_merged_interval_start(
    intervals: DataFrame,
    timeline: Timeline,
    start: str,
    end: str,
    max_gap_micros: int = 0,
) -> DataFrame:
    """Add ``spell_start``, which is shared by intervals that overlap or are adjacent, directly or transitively.

    ``timeline`` must be ordered by ``start`` first. Intervals up to ``max_gap_micros`` apart count as adjacent.
    """
    with_max_end = timeline.scan(intervals, _reached=running.maximum_before(end))
    is_continuation = null_as_false(micros_between("_reached", start) <= max_gap_micros)
    labelled_df = timeline.scan(
        with_max_end, spell_start=running.latest(F.when(~is_continuation, F.col(start)))
    )
    return timeline.tidy(labelled_df).drop("_reached")


def explode_interval_endpoints(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each interval into two rows, replacing its bounds with ``time`` and ``step`` (1 at start, -1 at end).

    An interval with a null end produces only the start row.
    """
    endpoints = F.array(
        F.struct(F.col(start).alias("time"), F.lit(1).alias("step")),
        F.struct(F.col(end).alias("time"), F.lit(-1).alias("step")),
    )
    return (
        intervals.select("*", F.inline(endpoints))
        .drop(start, end)
        .filter(F.isnotnull("time"))
    )


def with_overlap_contribution(
    endpoints: DataFrame, timeline: Timeline, output_col: str
) -> DataFrame:
    """Add a column whose sum over an interval's two endpoint rows is the number of intervals it overlaps.

    ``endpoints`` is the output of ``explode_interval_endpoints``. An interval overlaps every interval
    that starts before it ends, except those that have ended by the time it starts. The count includes
    the interval itself. ``timeline`` must be ordered by time and then step.
    """
    is_start = F.col("step") > 0
    counts_df = timeline.scan(
        endpoints, _started=running.count(is_start), _ended=running.count(~is_start)
    )
    contribution = F.when(is_start, -F.col("_ended")).otherwise(F.col("_started"))
    return (
        timeline.tidy(counts_df)
        .withColumn(output_col, contribution)
        .drop("_started", "_ended")
    )


def aggregate_ranges(
    items: DataFrame,
    ranges: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each range, aggregate the key's items whose ``place`` is between ``first_place`` and ``last_place``.

    Both bounds are inclusive. Items are pre-aggregated into aligned segments of 1, 2, 4, ... positions, and
    each range reads at most two segments of each size, as in a segment tree. This keeps the cost near-linear
    no matter how much the ranges overlap. Both inputs are read more than once.

    Args:
        items: The ``by`` columns, a non-negative ``place`` and the measures.
        ranges: The ``by`` columns, the two bounds, and any other columns that identify a range.
        measures: For each measure, an aggregate function that can merge its own partial results, like sum or max.

    Returns:
        One row per non-empty range, with its identifying columns and the measures.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    id_cols = [
        name for name in ranges.columns if name not in ("first_place", "last_place")
    ]
    length = F.col("last_place") - F.col("first_place") + 1
    ranges = ranges.filter(length > 0).withColumn("_top", F.length(F.bin(length)) - 1)
    levels = F.explode(F.sequence(F.lit(0), "_top"))

    segments = (
        join_salted(
            items, ranges.groupBy(*by).agg(F.max("_top").alias("_top")), by, "place"
        )
        .withColumn("_level", levels)
        .groupBy(*by, "_level", _get_segment_index(F.col("place")).alias("_group"))
        .agg(*agg_exprs)
    )

    # Segments in [low, high) are fully contained in the range. Only an edge segment whose sibling
    # is outside the range is needed at this level; the rest are covered by the next level up.
    low = _get_segment_index(F.col("first_place") - 1) + 1
    high = _get_segment_index(F.col("last_place") + 1)
    edge_segments = F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    subranges = (
        ranges.withColumn("_level", levels)
        .filter(low < high)
        .withColumn("_group", F.explode(edge_segments))
    )
    return (
        subranges.join(segments, [*by, "_level", "_group"])
        .groupBy(*id_cols)
        .agg(*agg_exprs)
    )


def _get_segment_index(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("_level"))
