"""Match each take-off request to the next climb-out in the position feed.

Spark's stream-stream outer join requires a watermark and emits every pair in range. Here either side may
arrive late and only the first climb-out should match. So each request is written as soon as it
arrives, unconfirmed until it has a match, and each micro-batch rematches only the requests it can affect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airside.functions.columns import known
from airside.functions.times import HOUR, MINUTE, micros_between
from airside.operators.asof import join_next
from airside.operators.intervals import get_time_bounds
from airside.operators.keyed import union_all
from airside.plans.feeds import REPORT_ORDER, REQUEST_ORDER, is_airborne
from airside.plans.flights import is_takeoff
from airside.sources.journal import filter_unprocessed_rows
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse
from airside.streaming.replay import DEFAULT_BATCHES, replay_feeds
from airside.streaming.wiring import Wiring
from airside.vocabulary import IN_FLIGHT, RUNWAY_REQUEST

CONFIRMATIONS_TABLE = "takeoff_confirmation"
CLIMB_OUTS_TABLE = "climb_out"
CONFIRMATION_WINDOW = HOUR

_REQUEST_COLUMNS = ("request_id", "plane_id", "requested_at")
_CLIMB_OUT_COLUMNS = ("seq", "plane_id", "event_time")


def confirm_takeoffs(requests_df: DataFrame, climb_outs_df: DataFrame) -> DataFrame:
    """As-of join each request to its plane's first climb-out in the following hour, with nulls if there is none."""
    joined_df = join_next(
        requests_df,
        climb_outs_df,
        by=["plane_id"],
        row_order=REQUEST_ORDER,
        event_order=REPORT_ORDER,
        name="next",
    )
    wait_micros = micros_between("requested_at", "next.event_time")
    match_exprs = {
        "seq": F.col("next.seq"),
        "confirmed_at": F.col("next.event_time"),
        "wait_minutes": wait_micros / MINUTE,
    }
    confirmation_cols = [
        F.when(wait_micros <= CONFIRMATION_WINDOW, expr).alias(name)
        for name, expr in match_exprs.items()
    ]
    return joined_df.select(*_REQUEST_COLUMNS, *confirmation_cols)


def _match_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    new_climb_outs_df = filter_unprocessed_rows(
        warehouse,
        CLIMB_OUTS_TABLE,
        batch.filter(known("seq")).select(*_CLIMB_OUT_COLUMNS),
        "seq",
    )
    warehouse.append(CLIMB_OUTS_TABLE, new_climb_outs_df.distinct())
    new_climb_outs_df = warehouse.last_appended(CLIMB_OUTS_TABLE)

    affected_df = (
        warehouse.read(CONFIRMATIONS_TABLE)
        .filter(
            F.col("requested_at").between(
                *get_time_bounds(
                    new_climb_outs_df, "event_time", before=CONFIRMATION_WINDOW
                )
            )
        )
        .join(new_climb_outs_df.select("plane_id").distinct(), "plane_id", "left_semi")
    )
    candidates_df = union_all(
        df.select(*_REQUEST_COLUMNS)
        for df in (affected_df, batch.filter(known("request_id")))
    )
    requests_df = materialize(candidates_df.distinct())
    in_window = F.col("event_time").between(
        *get_time_bounds(requests_df, "requested_at", after=CONFIRMATION_WINDOW)
    )
    warehouse.upsert(
        CONFIRMATIONS_TABLE,
        confirm_takeoffs(
            requests_df, warehouse.read(CLIMB_OUTS_TABLE).filter(in_window)
        ),
    )


def takeoff_confirmation_stream(wiring: Wiring) -> DataStreamWriter:
    """Maintain ``takeoff_confirmation`` from both feeds. A climb-out is an airborne update that sets "in flight"."""
    requests_df = wiring.feed("ops_request").filter(
        (F.col("kind") == RUNWAY_REQUEST) & is_takeoff()
    )
    climb_outs_df = wiring.feed("plane_update").filter(
        (F.col("set_state") == IN_FLIGHT) & is_airborne()
    )
    events_df = union_all(
        [
            requests_df.select(*_REQUEST_COLUMNS),
            climb_outs_df.select(*_CLIMB_OUT_COLUMNS),
        ]
    )
    return wiring.sink(CONFIRMATIONS_TABLE, events_df, _match_batch)


def run_stream_takeoff_confirmations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream requests and plane updates, and return each take-off request with the climb-out that confirmed it."""
    feeds = ["ops_request", "plane_update"]
    return replay_feeds(
        spark, takeoff_confirmation_stream, feeds, data_dir, output_dir, num_batches
    ).read(CONFIRMATIONS_TABLE)
