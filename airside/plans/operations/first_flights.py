"""Incrementally maintained views of each plane's earliest flight, so applying updates need not scan the flights.

Arrival detection and runway release each need one flight per plane. Finding it requires a full scan, because
flights are laid out by code and month rather than by plane. The result is therefore materialized by plane, along
with the list of ``flight`` folders already processed, and the next run reads only the flights in newer folders.

A changed flight replaces its plane's stored flight if it is at least as early. A plane is recomputed from all
of its flights only if its stored flight was postponed, reassigned to another plane or deleted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.columns import null_as_false, known, nulls_last
from airside.operators.keyed import (
    DELETED,
    filter_by_batch_keys,
    build_key_filter,
    union_all,
)
from airside.plans.flights import get_earliest_flights
from airside.sources import layouts
from airside.sources.scratch import materialize
from airside.sources.warehouse import Warehouse


@dataclass(frozen=True)
class EarliestFlightView:
    """Materialized view of each plane's earliest flight by ``time``. Nulls sort last; ties are broken by lowest code.

    Attributes:
        table: Name of the table that stores the view.
        columns: Flight columns to keep in addition to the plane id, flight code and time.
        required: Flights with a null in any of these columns are excluded.
    """

    table: str
    time: str
    columns: tuple[str, ...]
    required: tuple[str, ...] = ()

    def among(self, flight: DataFrame) -> DataFrame:
        """Compute the view from scratch for the given flights."""
        eligible_flights = flight.filter(known("plane_id", *self.required))
        return get_earliest_flights(
            eligible_flights, ["plane_id"], self.time, self.time, *self.columns
        )

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Refresh the stored view from the warehouse's flights and return it.

        The view is fully rebuilt if ``flight`` folders were compacted or replaced. Nothing is stored if
        ``flight`` is a plain copy, because changes to it cannot be detected.
        """
        flight = warehouse.read("flight")
        if warehouse.is_plain_copy("flight"):
            return self.among(flight)

        metadata_key = f"{self.table}_reflects"
        folders = warehouse.folders("flight")
        processed_folders = (
            set(warehouse.notes[metadata_key]) if self.table in warehouse else None
        )
        if processed_folders is None or not processed_folders.issubset(folders):
            warehouse.replace(self.table, self.among(flight))
        elif new_folders := [
            folder for folder in folders if folder not in processed_folders
        ]:
            changes = layouts.scan(warehouse.spark, flight.schema, new_folders)
            warehouse.upsert(
                self.table,
                self.corrections(warehouse.read(self.table), flight, changes),
            )
        warehouse.notes[metadata_key] = folders
        return warehouse.read(self.table)

    def corrections(
        self, stored: DataFrame, flight: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Compute the upserts that refresh the stored view. Planes with no remaining flight are flagged ``DELETED``.

        Args:
            flight: The current flights.
            changes: Flights inserted, updated or deleted since the last refresh. Only ``code_flight`` is required.
        """
        filter_changed = build_key_filter(changes, "code_flight")
        candidates = materialize(self.among(filter_changed(flight)))
        stored_ranks = filter_by_batch_keys(stored, candidates, "plane_id").select(
            "plane_id", self._rank.alias("to_beat")
        )
        joined = candidates.join(stored_ranks, "plane_id", "left")
        new_earliest = joined.filter(
            ~null_as_false(self._rank > F.col("to_beat"))
        ).drop("to_beat")

        stale_planes = materialize(
            filter_changed(stored)
            .join(new_earliest, "plane_id", "left_anti")
            .select("plane_id")
        )
        recomputed = stale_planes.join(
            self.among(filter_by_batch_keys(flight, stale_planes, "plane_id")),
            "plane_id",
            "left",
        )
        return union_all(
            [new_earliest, recomputed.withColumn(DELETED, F.isnull("code_flight"))]
        )

    @property
    def _rank(self) -> Column:
        return F.struct(nulls_last(self.time).alias("time"), "code_flight")


# The flight that determines the plane's destination airport.
FIRST_LANDINGS = EarliestFlightView(
    "first_landing",
    "planed_landing_time",
    ("landing_airport_id",),
    ("landing_airport_id",),
)
# The flight that determines which runways the plane holds.
FIRST_TAKEOFFS = EarliestFlightView(
    "first_takeoff", "planed_take_off_time", ("strip_take_off_id", "strip_landing_id")
)
