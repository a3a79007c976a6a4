"""Generate synthetic flights, positions, maintenance and bookings that reference an existing database."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airside.plans.synthetic.database import Sizes
from airside.plans.synthetic.generator import NOW, SEED, SyntheticDataGenerator
from airside.plans.synthetic.keys import KeyPool
from airside.schema import TABLES
from airside.sources.warehouse import Warehouse, publishing, read_table


def _load_key_pool(source: Warehouse, table_name: str) -> KeyPool:
    return KeyPool.of(source.read(table_name), TABLES[table_name].key[0])


def run_generate_flights(
    spark: SparkSession,
    data_dir: str,
    size: int | None = None,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Generate flights that reference existing planes, employees, runways and airports.

    ``size`` defaults to the row count of the existing ``flight`` table.
    """
    source = Warehouse.existing(spark, data_dir)
    key_pools = [
        _load_key_pool(source, name)
        for name in ("plane", "employee", "runway", "airport")
    ]
    return SyntheticDataGenerator(spark, seed, now).flights(
        source.read("flight").count() if size is None else size, *key_pools
    )


def run_generate_plane_positions(
    spark: SparkSession,
    data_dir: str,
    samples_per_plane: int = Sizes.samples_per_plane,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Generate a short position history for every plane."""
    samples = SyntheticDataGenerator(spark, seed, now).positions(
        read_table(spark, data_dir, "plane"), samples_per_plane
    )
    return samples.select(
        "plane_id", "sample_no", "ttime", "coordinates.*", "direction", "pitch", "speed"
    )


def run_generate_maintenance_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    entries_per_plane: int = Sizes.entries_per_plane,
    checks: int | None = None,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Generate the ``status_log`` and ``mechanical_check`` tables for the existing planes.

    Defaults to one check per two planes. Returns the log entries left-joined to their checks.
    """
    source = Warehouse.existing(spark, data_dir)
    generator = SyntheticDataGenerator(spark, seed, now)
    with publishing(spark, data_dir, output_dir) as warehouse:
        plane_keys = _load_key_pool(source, "plane")
        status_log, entry_keys = generator.status_entries(
            source.read("plane"), _load_key_pool(source, "employee"), entries_per_plane
        )
        num_checks = plane_keys.size // 2 if checks is None else checks
        warehouse.replace("status_log", status_log)
        warehouse.replace(
            "mechanical_check", generator.checks(num_checks, entry_keys, plane_keys)
        )
    stored_checks = warehouse.read("mechanical_check").withColumnRenamed(
        "plane_id", "check_plane_id"
    )
    return warehouse.read("status_log").join(stored_checks, "note_id", "left")


def run_generate_tickets_and_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tickets_per_flight: int = Sizes.tickets_per_flight,
    passengers: int | None = None,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Generate the ``flight_ticket`` and ``passenger`` tables for the existing flights.

    Defaults to two passengers per flight. Returns the tickets left-joined to their passengers.
    """
    flight = read_table(spark, data_dir, "flight")
    generator = SyntheticDataGenerator(spark, seed, now)
    with publishing(spark, data_dir, output_dir) as warehouse:
        flight_ticket, ticket_keys = generator.tickets(flight, tickets_per_flight)
        num_passengers = 2 * flight.count() if passengers is None else passengers
        warehouse.replace("flight_ticket", flight_ticket)
        warehouse.replace(
            "passenger", generator.passengers(num_passengers, ticket_keys)
        )
    stored_passengers = warehouse.read("passenger").drop(
        "citizenship_country", "issued_by"
    )
    return warehouse.read("flight_ticket").join(
        stored_passengers, "ticket_code", "left"
    )
