"""Backward and forward as-of joins: match each row to the previous or next event with the same key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import ColumnOrName, as_column, known
from airside.operators import running
from airside.operators.keyed import union_all
from airside.operators.timeline import Timeline

TimeAndId = tuple[ColumnOrName, ColumnOrName]

_EVENT_SIDE = 0


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    *,
    by: Sequence[str],
    row_order: TimeAndId,
    event_order: TimeAndId,
    name: str,
    strict: bool = False,
    copies_by: str | None = None,
) -> DataFrame:
    """Add a struct column ``name`` with the key's latest event at or before each row's time, or null if there is none.

    Both sides are unioned and sorted per key, so the cost is that of a sort rather than a cross
    product of rows and events. Null keys never match.

    Args:
        row_order: The row's non-null time, and an id that lets rows with the same time be split across partitions.
        event_order: The event's non-null time, and a tie-breaking id (highest wins).
        strict: Exclude events at exactly the row's time.
        copies_by: The id column to deduplicate by, if rows may appear more than once.
    """

    def build_sort_columns(order: TimeAndId, side: int) -> list[Column]:
        time, identifier = map(as_column, order)
        return [
            time.alias("_time"),
            F.lit(side).alias("_side"),
            identifier.alias("_id"),
        ]

    event_struct = F.struct(*(column for column in events.columns if column not in by))
    merged = union_all(
        [
            df.select(
                "*",
                *build_sort_columns(
                    row_order, _EVENT_SIDE - 1 if strict else _EVENT_SIDE + 1
                ),
            ),
            events.filter(known(*by)).select(
                *by,
                *build_sort_columns(event_order, _EVENT_SIDE),
                event_struct.alias("_event"),
            ),
        ]
    )
    timeline = Timeline.of(merged, by, ["_time", "_side", "_id"], copies_by)
    matched = timeline.drop_copies(
        timeline.scan(merged, **{name: running.latest("_event")})
    )
    return matched.filter(F.col("_side") != _EVENT_SIDE).select(*df.columns, name)


def join_next(
    df: DataFrame,
    events: DataFrame,
    *,
    by: Sequence[str],
    row_order: TimeAndId,
    event_order: TimeAndId,
    name: str,
    strict: bool = False,
) -> DataFrame:
    """Like ``join_as_of``, but match the first event at or after the row's timestamp. Ties go to the lowest id."""
    row_order, event_order = (
        (-F.unix_micros(time), F.bitwise_not(id_))
        for time, id_ in (row_order, event_order)
    )
    return join_as_of(
        df,
        events,
        by=by,
        row_order=row_order,
        event_order=event_order,
        name=name,
        strict=strict,
    )
