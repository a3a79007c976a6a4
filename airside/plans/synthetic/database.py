"""Generate and validate a complete synthetic database."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import all_of, null_as_false
from airside.functions.times import minutes_between
from airside.operators.keyed import union_all
from airside.plans.integrity.constraints import with_constraint_violations
from airside.plans.loading.lookups import build_lookup_tables
from airside.plans.synthetic.generator import (
    HOLD_MINUTES,
    LATITUDES,
    LONGITUDES,
    NOW,
    NUMERIC_RANGES,
    SEED,
    SyntheticDataGenerator,
)
from airside.plans.synthetic.keys import KeyPool
from airside.sources.tables import conform_schema
from airside.sources.warehouse import Warehouse, publishing

AUDIT_TABLE = "generation_audit"

# Position-to-duty mapping for test databases. Unlike in the standard mapping, positions share duties.
TEST_LINKS = (
    ("pilot", "D001"),
    ("pilot", "D003"),
    ("mechanic", "D002"),
    ("dispatcher", "D001"),
    ("dispatcher", "D004"),
)


@dataclass(frozen=True)
class Sizes:
    """Row counts to generate. The ``*_per_*`` fields set the maximum number of child rows per parent."""

    airports: int = 3
    planes: int = 10
    employees: int = 15
    flights: int = 20
    checks: int = 5
    passengers: int = 40
    runway_assignments: int = 25
    runways_per_airport: int = 2
    hangars_per_airport: int = 2
    entries_per_plane: int = 3
    samples_per_plane: int = 5
    tickets_per_flight: int = 20

    @staticmethod
    def parse(text: str) -> "Sizes":
        """Parse a string such as ``planes=500,flights=20000``. Omitted fields keep their defaults."""
        return Sizes(
            **{
                name: int(size)
                for name, size in (pair.split("=") for pair in text.split(","))
            }
        )

    @staticmethod
    def like(source: Warehouse) -> "Sizes":
        """Derive sizes from an existing database, with one check per four flights and two passengers per flight."""
        num_flights = source.read("flight").count()
        return Sizes(
            airports=source.read("airport").count(),
            planes=source.read("plane").count(),
            employees=source.read("employee").count(),
            flights=num_flights,
            checks=num_flights // 4,
            passengers=2 * num_flights,
            runway_assignments=source.read("strip_log").count(),
        )


def generate_tables(
    spark: SparkSession, sizes: Sizes, seed: int = SEED, now: datetime = NOW
) -> dict[str, DataFrame]:
    """Generate fifteen tables with referential integrity, keyed by table name."""
    generator = SyntheticDataGenerator(spark, seed, now)
    airport_keys = KeyPool(sizes.airports)
    plane_keys = KeyPool(sizes.planes)
    employee_keys = KeyPool(sizes.employees)
    airport = generator.airports(sizes.airports)
    plane = generator.planes(sizes.planes, airport_keys)
    runway, runway_keys = generator.runways(airport, sizes.runways_per_airport)
    status_log, entry_keys = generator.status_entries(
        plane, employee_keys, sizes.entries_per_plane
    )
    flight = generator.flights(
        sizes.flights, plane_keys, employee_keys, runway_keys, airport_keys
    )
    flight_ticket, ticket_keys = generator.tickets(flight, sizes.tickets_per_flight)
    return {
        **build_lookup_tables(spark, TEST_LINKS),
        "airport": airport,
        "runway": runway,
        "hangar": generator.hangars(airport, sizes.hangars_per_airport),
        "plane": plane,
        "employee": generator.employees(sizes.employees, airport_keys),
        "status_log": status_log,
        "plane_position": conform_schema(
            generator.positions(plane, sizes.samples_per_plane), "plane_position"
        ),
        "flight": flight,
        "mechanical_check": generator.checks(sizes.checks, entry_keys, plane_keys),
        "flight_ticket": flight_ticket,
        "passenger": generator.passengers(sizes.passengers, ticket_keys),
        "strip_log": generator.runway_assignments(
            sizes.runway_assignments, plane_keys, runway_keys, airport_keys
        ),
    }


def _is_in_range(table_name: str, df: DataFrame) -> Column:
    ranges = [
        (F.col(column), bounds)
        for column, bounds in NUMERIC_RANGES.get(table_name, {}).items()
    ]
    if "coordinates" in df.columns:
        ranges += [
            (F.col("coordinates.latitude"), LATITUDES),
            (F.col("coordinates.longitude"), LONGITUDES),
        ]
    if table_name == "strip_log":
        ranges.append(
            (minutes_between("destination_time", "let_go_time"), HOLD_MINUTES)
        )
    return null_as_false(all_of(value.between(*bounds) for value, bounds in ranges))


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the number of rows that fail a declared constraint or range check."""
    return union_all(
        with_constraint_violations(df, table_name, tables).select(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(
                (F.array_size("faults") > 0) | ~_is_in_range(table_name, df)
            ).alias("violations"),
        )
        for table_name, df in tables.items()
    )


def run_generate_test_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sizes: Sizes | None = None,
    seed: int = SEED,
    now: datetime = NOW,
) -> DataFrame:
    """Generate a valid test database from a seed, and return the audit of the written tables.

    If ``sizes`` is omitted, it is derived from the database in ``data_dir``. Existing tables in the output
    directory are dropped. If the sizes cannot produce a valid database (e.g. flights without employees),
    ``ValueError`` is raised and nothing is published.
    """
    sizes = sizes or Sizes.like(Warehouse.existing(spark, data_dir))
    with publishing(spark, None, output_dir) as warehouse:
        warehouse.drop_all()
        tables = generate_tables(spark, sizes, seed, now)
        for table_name, df in tables.items():
            warehouse.replace(table_name, df)
        warehouse.replace(AUDIT_TABLE, audit_tables(warehouse.read_all(*tables)))
        if (
            failed_audit := warehouse.read(AUDIT_TABLE)
            .filter(F.col("violations") > 0)
            .first()
        ):
            raise ValueError(
                f"{sizes} gives {failed_audit.violations} invalid rows in {failed_audit.table_name}"
            )
    return warehouse.read(AUDIT_TABLE)
