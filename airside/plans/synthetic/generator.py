"""Generate random rows for each table that satisfy all declared constraints.

Ranges are inclusive and sampled uniformly. Foreign keys are sampled independently, so a flight's
runway may not belong to its airport, and a check's plane may differ from that of its log entry.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.draws import SeededRandom
from airside.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    as_utc,
    timestamp_literal,
    add_micros,
)
from airside.plans.synthetic.keys import KeyPool, generate_child_rows, generate_id_rows
from airside.plans.synthetic.text import (
    random_word,
    random_office_code,
    random_person_name,
    random_town_name,
)
from airside.sources.tables import conform_schema
from airside.vocabulary import PLANE_STATES, POSITIONS, RUNWAY_STATUSES

SEED = 42
NOW = datetime(2027, 1, 5, 12, tzinfo=UTC)

# Value ranges for the generated data.
COUNTRY = "Russia"
LATITUDES = (40, 70)
LONGITUDES = (30, 180)
NUMERIC_RANGES = {
    "airport": {"altitude": (50, 500), "radius": (1000, 5000)},
    "plane": {
        "altitude": (0, 12000),
        "width": (9, 88),
        "plane_length": (7, 85),
        "height": (2, 20),
    },
    "employee": {"age": (20, 65)},
    "hangar": {"height": (10, 30), "width": (20, 60), "hangar_length": (30, 100)},
    "plane_position": {"direction": (0, 359), "pitch": (-10, 30), "speed": (0, 900)},
    "passenger": {"age": (1, 90)},
    "strip_log": {"planes_number": (0, 10)},
}
FLIGHT_HOURS = (1, 12)
ANNOUNCED_TIME_OFFSET_MINUTES = (-30, 30)
CHECK_WINDOW_HOURS = (1, 12)
SAMPLE_INTERVAL_MINUTES = (5, 60)
HOLD_MINUTES = (10, 120)
MISSING_ACTUAL_TIME_PROBABILITY = 0.3
RECENT_DAYS = 30
ASSIGNMENT_WINDOW_DAYS = 5
TEN_YEARS_IN_DAYS = 3650
MIN_SAMPLES = 2
MIN_TICKETS = 5

_FIRST_PASSPORT_NUMBER = 1_000_000_000


def _random_point(rng: SeededRandom) -> Column:
    return F.struct(
        rng.six_places("latitude", *LATITUDES).alias("latitude"),
        rng.six_places("longitude", *LONGITUDES).alias("longitude"),
    )


def _numbers(table_name: str, rng: SeededRandom) -> dict[str, Column]:
    ranges = NUMERIC_RANGES.get(table_name, {})
    return {
        column: rng.integer(column, *bounds).cast("int")
        for column, bounds in ranges.items()
    }


def _populate_columns(
    df: DataFrame, table_name: str, rng: SeededRandom, **columns: Column
) -> DataFrame:
    """Add the table's random numeric columns and the given columns, then conform to its declared schema."""
    return conform_schema(
        df.withColumns({**_numbers(table_name, rng), **columns}), table_name
    )


@dataclass(frozen=True)
class SyntheticDataGenerator:
    """Generates tables from a seed, with timestamps relative to ``now``.

    Methods for referenced tables with a random row count also return the table's ``KeyPool``.
    """

    spark: SparkSession
    seed: int = SEED
    now: datetime = NOW

    def airports(self, size: int) -> DataFrame:
        """Generate airports with ids 1 to ``size``."""
        df, rng = self._numbered("airport", "airport_id", size)
        return _populate_columns(
            df,
            "airport",
            rng,
            air_name=F.concat(random_town_name(rng, "air_name"), F.lit(" Airport")),
            coordinates=_random_point(rng),
            city=random_town_name(rng, "city"),
            country=F.lit(COUNTRY),
        )

    def runways(
        self, airport: DataFrame, max_per_airport: int
    ) -> tuple[DataFrame, KeyPool]:
        """Generate 1 to ``max_per_airport`` runways per airport."""
        df, keys, rng = self._children(
            "runway", "strip_id", airport.select("airport_id"), 1, max_per_airport
        )
        status = rng.choice("status", RUNWAY_STATUSES)
        return (
            _populate_columns(
                df, "runway", rng, coordinates=_random_point(rng), status=status
            ),
            keys,
        )

    def hangars(self, airport: DataFrame, max_per_airport: int) -> DataFrame:
        """Generate 1 to ``max_per_airport`` hangars per airport."""
        df, _, rng = self._children(
            "hangar", "hangar_id", airport.select("airport_id"), 1, max_per_airport
        )
        return _populate_columns(df, "hangar", rng, coordinates=_random_point(rng))

    def planes(self, size: int, airport_keys: KeyPool) -> DataFrame:
        """Generate planes with ids 1 to ``size``."""
        df, rng = self._numbered("plane", "plane_id", size)
        with_base_airport = airport_keys.draw(df, rng, "base_airport_id")
        state = rng.choice("plane_state", PLANE_STATES)
        return _populate_columns(
            with_base_airport,
            "plane",
            rng,
            coordinates=_random_point(rng),
            plane_state=state,
        )

    def employees(self, size: int, airport_keys: KeyPool) -> DataFrame:
        """Generate employees with ids 1 to ``size``, hired in the last ten years."""
        df, rng = self._numbered("employee", "employee_id", size)
        return _populate_columns(
            airport_keys.draw(df, rng, "airport_id"),
            "employee",
            rng,
            employee_name=random_person_name(rng),
            getting_started=rng.date_before(
                "getting_started", as_utc(self.now).date(), TEN_YEARS_IN_DAYS
            ),
            position_id=rng.choice("position_id", list(POSITIONS)),
        )

    def status_entries(
        self, plane: DataFrame, employee_keys: KeyPool, max_per_plane: int
    ) -> tuple[DataFrame, KeyPool]:
        """Generate 1 to ``max_per_plane`` recent status log entries per plane."""
        df, keys, rng = self._children(
            "status_log", "note_id", plane.select("plane_id"), 1, max_per_plane
        )
        with_employee = employee_keys.draw(df, rng, "employee_id")
        status = rng.choice("status", PLANE_STATES)
        return (
            _populate_columns(
                with_employee,
                "status_log",
                rng,
                change_time=self._change_time(),
                status=status,
            ),
            keys,
        )

    def checks(self, size: int, entry_keys: KeyPool, plane_keys: KeyPool) -> DataFrame:
        """Generate mechanical checks, each spanning the timestamp of an entry from ``status_entries``.

        Entries are sampled with replacement, and ``size`` is capped at the number of entries.
        """
        df, rng = self._numbered(
            "mechanical_check", "check_id", min(size, entry_keys.size)
        )
        micros_before, micros_after = (
            rng.integer(label, *CHECK_WINDOW_HOURS) * HOUR
            for label in ("before", "after")
        )
        return _populate_columns(
            plane_keys.draw(entry_keys.draw(df, rng, "note_id"), rng, "plane_id"),
            "mechanical_check",
            rng,
            checking_start=add_micros(self._change_time(), -micros_before),
            checking_end=add_micros(self._change_time(), micros_after),
        )

    def positions(self, plane: DataFrame, max_per_plane: int) -> DataFrame:
        """Generate 2 to ``max_per_plane`` recent position samples per plane, with a zero-based ``sample_no``.

        Sample n is offset from the first by n times an interval that is redrawn for each sample, so
        timestamps are not necessarily monotonic.
        """
        plane_rng = SeededRandom(self.seed, "plane_position", "plane_id")
        sample_rng = SeededRandom(self.seed, "plane_position", "plane_id", "sample_no")
        last_sample_no = (
            plane_rng.integer("samples", MIN_SAMPLES, max_per_plane) - 1
        ).cast("int")
        df = plane.select(
            "plane_id",
            F.explode(F.sequence(F.lit(0), last_sample_no)).alias("sample_no"),
        )
        offset_micros = (
            F.col("sample_no")
            * sample_rng.integer("spacing", *SAMPLE_INTERVAL_MINUTES)
            * MINUTE
        )
        sample_time = add_micros(
            plane_rng.time_around("start", self.now, RECENT_DAYS), offset_micros
        )
        return df.withColumns(
            {
                "ttime": sample_time,
                "coordinates": _random_point(sample_rng),
                **_numbers("plane_position", sample_rng),
            }
        )

    def flights(
        self,
        size: int,
        plane_keys: KeyPool,
        employee_keys: KeyPool,
        runway_keys: KeyPool,
        airport_keys: KeyPool,
    ) -> DataFrame:
        """Generate flights with codes 1 to ``size``, scheduled to depart in the previous calendar year.

        Each actual time either equals the planned time or is null.
        """
        df, rng = self._numbered("flight", "code_flight", size)
        df = employee_keys.draw(
            plane_keys.draw(df, rng, "plane_id"), rng, "employee_id"
        )
        df = runway_keys.draw(df, rng, "strip_take_off_id", "strip_landing_id")
        df = airport_keys.draw(df, rng, "take_off_airport_id", "landing_airport_id")

        year_start, year_end = (
            datetime(as_utc(self.now).year - years_ago, 1, 1, tzinfo=UTC)
            for years_ago in (1, 0)
        )
        offset_seconds = rng.integer(
            "planned", 0, int((year_end - year_start).total_seconds()) - 1
        )
        departure = add_micros(timestamp_literal(year_start), offset_seconds * SECOND)
        arrival = add_micros(departure, rng.integer("hours", *FLIGHT_HOURS) * HOUR)
        time_columns = {}
        for column, planned_time in (
            ("take_off_time", departure),
            ("landing_time", arrival),
        ):
            time_columns[f"planed_{column}"] = planned_time
            time_columns[column] = add_micros(
                planned_time,
                rng.integer(column, *ANNOUNCED_TIME_OFFSET_MINUTES) * MINUTE,
            )
            time_columns[f"actual_{column}"] = F.when(
                ~rng.chance(f"actual_{column}", MISSING_ACTUAL_TIME_PROBABILITY),
                planned_time,
            )
        return _populate_columns(df, "flight", rng, **time_columns)

    def tickets(
        self, flight: DataFrame, max_per_flight: int
    ) -> tuple[DataFrame, KeyPool]:
        """Generate 5 to ``max_per_flight`` tickets per flight."""
        flight_codes = flight.select("code_flight")
        df, keys, _ = self._children(
            "flight_ticket", "ticket_code", flight_codes, MIN_TICKETS, max_per_flight
        )
        return df, keys

    def passengers(self, size: int, ticket_keys: KeyPool) -> DataFrame:
        """Generate passengers with tickets sampled with replacement. ``size`` is capped at the number of tickets."""
        df, rng = self._numbered(
            "passenger", "passenger_id", min(size, ticket_keys.size)
        )
        return _populate_columns(
            ticket_keys.draw(df, rng, "ticket_code"),
            "passenger",
            rng,
            passenger_name=random_person_name(rng),
            passport=_FIRST_PASSPORT_NUMBER
            + 10 * F.col("passenger_id")
            + rng.integer("passport", 0, 9),
            citizenship_country=F.lit(COUNTRY),
            time_issuance=rng.date_before(
                "time_issuance", as_utc(self.now).date(), TEN_YEARS_IN_DAYS
            ),
            department_code=random_office_code(rng),
            issued_by=F.concat(random_word(rng, "issued_by"), F.lit(" Department")),
        )

    def runway_assignments(
        self,
        size: int,
        plane_keys: KeyPool,
        runway_keys: KeyPool,
        airport_keys: KeyPool,
    ) -> DataFrame:
        """Generate ``strip_log`` rows assigned within ``ASSIGNMENT_WINDOW_DAYS`` of ``now``."""
        df, rng = self._numbered("strip_log", "note_number", size)
        df = airport_keys.draw(
            runway_keys.draw(plane_keys.draw(df, rng, "plane_id"), rng, "strip_id"),
            rng,
            "airport_id",
        )
        assigned_at = rng.time_around(
            "assigned", self.now, ASSIGNMENT_WINDOW_DAYS, ASSIGNMENT_WINDOW_DAYS
        )
        released_at = add_micros(
            assigned_at, rng.integer("held", *HOLD_MINUTES) * MINUTE
        )
        return _populate_columns(
            df, "strip_log", rng, destination_time=assigned_at, let_go_time=released_at
        )

    def _numbered(
        self, table_name: str, id_column: str, size: int
    ) -> tuple[DataFrame, SeededRandom]:
        return generate_id_rows(self.spark, size, id_column), SeededRandom(
            self.seed, table_name, id_column
        )

    def _children(
        self,
        table_name: str,
        id_column: str,
        parents: DataFrame,
        min_children: int,
        max_children: int,
    ) -> tuple[DataFrame, KeyPool, SeededRandom]:
        (parent_key,) = parents.columns
        child_count = SeededRandom(self.seed, table_name, parent_key).integer(
            "how_many", min_children, max_children
        )
        return *generate_child_rows(
            parents, parent_key, child_count, id_column
        ), SeededRandom(self.seed, table_name, id_column)

    def _change_time(self) -> Column:
        """Derive a log entry's timestamp from ``note_id``. Checks recompute it to avoid joining ``status_log``."""
        return SeededRandom(self.seed, "status_log", "note_id").time_around(
            "change_time", self.now, RECENT_DAYS
        )
