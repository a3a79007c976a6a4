"""Views of the raw feeds shared by several jobs.

Feeds have at-least-once delivery: rows with the same key are exact duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import known
from airside.functions.geo import is_valid_coordinate
from airside.vocabulary import AIRBORNE_THRESHOLD_M

# Sort keys for event-time order, as opposed to arrival order.
REQUEST_ORDER = ("requested_at", "request_id")
REPORT_ORDER = ("event_time", "seq")


def get_distinct_requests(
    ops_request: DataFrame, kind: str, *columns: str
) -> DataFrame:
    """Return deduplicated requests of the given kind, with their id, timestamp and ``columns``."""
    return (
        ops_request.filter(F.col("kind") == kind)
        .select("request_id", "requested_at", *columns)
        .distinct()
    )


def is_position_fix() -> Column:
    """Check whether a plane update has valid coordinates and a plane id, which need not exist in ``plane``."""
    return known("plane_id") & is_valid_coordinate("coordinates")


def is_airborne() -> Column:
    """Check whether the altitude exceeds the airborne threshold; null if the altitude is null."""
    return F.col("altitude") > AIRBORNE_THRESHOLD_M


def get_position_fixes(plane_update: DataFrame, *columns: str) -> DataFrame:
    """Return position fixes, including duplicates, with ``seq``, plane id, event time, coordinates and ``columns``."""
    return plane_update.filter(is_position_fix()).select(
        "seq", "plane_id", "event_time", "coordinates", *columns
    )
