"""Streaming aggregations. The state store holds one row per group, and each micro-batch upserts the changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airside.plans.feeds import REPORT_ORDER, is_position_fix
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse
from airside.streaming.replay import DEFAULT_BATCHES, replay_feeds
from airside.streaming.wiring import Wiring


def _build_upsert_sink(
    wiring: Wiring, table_name: str, aggregated_df: DataFrame
) -> DataStreamWriter:
    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        # Materialize first so that the state store is read and updated exactly once.
        warehouse.upsert(table_name, materialize(batch_df))

    return wiring.sink(table_name, aggregated_df, process_batch, mode="update")


def latest_position_stream(wiring: Wiring) -> DataStreamWriter:
    """Upsert each plane's latest fix into ``latest_position``. Late or duplicate fixes never overwrite newer ones."""
    fix_struct = F.struct(
        *REPORT_ORDER,
        "coordinates.latitude",
        "coordinates.longitude",
        "altitude",
        "direction",
        "speed"
    )
    latest_df = (
        wiring.feed("plane_update")
        .filter(is_position_fix())
        .groupBy("plane_id")
        .agg(F.max(fix_struct).alias("fix"))
    )
    return _build_upsert_sink(
        wiring, "latest_position", latest_df.select("plane_id", "fix.*")
    )


def run_stream_latest_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the plane updates and return each plane's latest valid position."""
    warehouse = replay_feeds(
        spark,
        latest_position_stream,
        ["plane_update"],
        data_dir,
        output_dir,
        num_batches,
    )
    return warehouse.read("latest_position")
