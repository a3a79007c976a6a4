"""Sessionize each plane's reports with a one-hour inactivity gap.

Spark's session windows require a watermark and drop data that arrives behind it. Here any late report may still
extend a session or merge two, so sessions are stored in a table and each batch merges only the affected ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airside.functions.columns import known
from airside.functions.times import HOUR, time_bucket_index, add_micros
from airside.operators.intervals import get_time_bounds, with_merged_interval_start
from airside.operators.keyed import DELETED, union_all
from airside.operators.timeline import Timeline
from airside.sources.journal import filter_unprocessed_rows
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse
from airside.streaming.replay import DEFAULT_BATCHES, replay_feeds
from airside.streaming.wiring import Wiring

SESSIONS_TABLE = "track_session"
REPORTS_TABLE = "track_session_report"
SESSION_GAP = HOUR


def compute_session_upserts(sessions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return upserts that merge new reports into stored sessions, deleting sessions superseded by an earlier start."""
    # Reports in the same SESSION_GAP-sized time bucket always belong to the same session. Pre-aggregating
    # them caps each plane at 24 rows per day, so no hot-key splitting is needed below.
    partial_sessions = reports.groupBy(
        "plane_id", time_bucket_index("event_time", SESSION_GAP).alias("period")
    ).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("reports"),
        F.max("altitude").alias("max_altitude"),
    )
    time_bounds = reports.groupBy("plane_id").agg(
        add_micros(F.min("event_time"), -SESSION_GAP).alias("reach_start"),
        add_micros(F.max("event_time"), SESSION_GAP).alias("reach_end"),
    )
    overlaps_bounds = (F.col("session_end") >= F.col("reach_start")) & (
        F.col("session_start") <= F.col("reach_end")
    )
    affected_sessions = (
        sessions.join(time_bounds, "plane_id")
        .filter(overlaps_bounds)
        .select(*sessions.columns, F.lit(True).alias("stored"))
    )

    intervals = union_all([affected_sessions, partial_sessions.drop("period")])
    timeline = Timeline(["plane_id"], ["session_start"])
    sessionized = materialize(
        with_merged_interval_start(
            intervals, timeline, "session_start", "session_end", SESSION_GAP
        )
    )
    merged = sessionized.groupBy(
        "plane_id", F.col("spell_start").alias("session_start")
    ).agg(
        F.max("session_end").alias("session_end"),
        F.sum("reports").alias("reports"),
        F.max("max_altitude").alias("max_altitude"),
    )
    superseded = sessionized.filter(
        F.col("stored") & (F.col("session_start") != F.col("spell_start"))
    )
    return union_all(
        [
            merged,
            superseded.select("plane_id", "session_start", F.lit(True).alias(DELETED)),
        ]
    )


def _upsert_sessions(warehouse: Warehouse, reports: DataFrame) -> None:
    warehouse.append(
        REPORTS_TABLE,
        filter_unprocessed_rows(warehouse, REPORTS_TABLE, reports, "seq").distinct(),
    )
    new_reports = warehouse.last_appended(REPORTS_TABLE)
    lower_bound, _ = get_time_bounds(new_reports, "event_time", before=SESSION_GAP)
    recent_sessions = warehouse.read(SESSIONS_TABLE).filter(
        F.col("session_end") >= lower_bound
    )
    warehouse.upsert(
        SESSIONS_TABLE, compute_session_upserts(recent_sessions, new_reports)
    )


def track_session_stream(wiring: Wiring) -> DataStreamWriter:
    """Build the stream that maintains ``track_session``, counting each report with a plane id exactly once."""
    reports = (
        wiring.feed("plane_update")
        .filter(known("plane_id"))
        .select("seq", "plane_id", "event_time", "altitude")
    )
    return wiring.sink(SESSIONS_TABLE, reports, _upsert_sessions)


def run_stream_track_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the plane updates as a stream and return each plane's tracking sessions."""
    return replay_feeds(
        spark, track_session_stream, ["plane_update"], data_dir, output_dir, batches
    ).read(SESSIONS_TABLE)
