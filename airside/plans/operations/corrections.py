"""Process the position feed in batches (deliveries), with a changelog of the decisions each one adds or withdraws.

Downstream consumers of arrivals and runway releases, such as the mechanics' roster, can read this changelog
instead of diffing tables. The final set of decisions does not depend on the batch boundaries.
"""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.times import as_utc, timestamp_literal
from airside.operators.keyed import union_all
from airside.plans.operations.plane_updates import (
    ARRIVALS,
    merge_updates,
    get_last_merge_number,
)
from airside.plans.operations.runway_release import release_pending_runways
from airside.sources.decisions import compute_net_entries
from airside.sources.warehouse import Warehouse, publishing, read_table
from airside.vocabulary import ARRIVAL_RADIUS_KM

CORRECTIONS_TABLE = "delivery_decision"
DEFAULT_DELIVERY_CUTOFFS = tuple(
    datetime(2027, 1, day, tzinfo=UTC) for day in (2, 3, 4)
)


def split_into_deliveries(
    plane_update: DataFrame, cuts: Sequence[datetime]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the 1-based number and the rows of each non-empty delivery.

    A new delivery starts at the first row, in ingestion order, whose event time is at or after a cutoff.
    Late rows ingested after that row belong to the new delivery, regardless of their event time.
    """
    cutoff_seqs = (
        F.min(F.when(F.col("event_time") >= timestamp_literal(cutoff), F.col("seq")))
        for cutoff in cuts
    )
    start_seqs = sorted(
        seq
        for seq in plane_update.agg(F.min("seq"), *cutoff_seqs).first()
        if seq is not None
    )
    for number, (start, end) in enumerate(pairwise([*start_seqs, None]), start=1):
        updates = plane_update.filter(F.col("seq") >= start)
        if start != end:
            yield number, updates if end is None else updates.filter(F.col("seq") < end)


def take_delivery(
    warehouse: Warehouse,
    number: int,
    updates: DataFrame,
    radius_km: float = ARRIVAL_RADIUS_KM,
) -> None:
    """Apply one delivery to the stored tables and log its decisions. Already processed rows are ignored."""
    previous_merge = get_last_merge_number(warehouse)
    merge_updates(warehouse, updates, radius_km)
    if get_last_merge_number(warehouse) > previous_merge:
        arrivals = warehouse.last_appended(ARRIVALS.table).withColumnRenamed(
            "change_time", "event_time"
        )
        releases = release_pending_runways(warehouse).withColumnRenamed(
            "reason", "decision"
        )
        entries = union_all(
            [arrivals.withColumn("decision", F.lit("arrival")), releases]
        )
        warehouse.append(
            CORRECTIONS_TABLE, entries.withColumn("delivery", F.lit(number))
        )


def run_correct_late_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = DEFAULT_DELIVERY_CUTOFFS,
    radius_km: float = ARRIVAL_RADIUS_KM,
) -> DataFrame:
    """Apply the update feed in deliveries, and return the arrivals and releases that each one adds or withdraws.

    Each delivery is published separately, so an interrupted run resumes at the next one. A later run may append
    cutoffs but must not change existing ones. If a delivery gains rows between runs, its net changes are returned.
    """
    cuts = sorted(map(as_utc, cuts))
    with publishing(spark, data_dir, output_dir) as warehouse:
        warehouse.pin(
            **{
                f"cut_{number}": cutoff.isoformat()
                for number, cutoff in enumerate(cuts, start=1)
            }
        )
    for number, updates in split_into_deliveries(
        read_table(spark, data_dir, "plane_update"), cuts
    ):
        with publishing(spark, data_dir, warehouse.root) as warehouse:
            take_delivery(warehouse, number, updates, radius_km)
    return compute_net_entries(
        warehouse.read(CORRECTIONS_TABLE), ("delivery", "seq", "decision")
    ).drop("merge")
