"""Build and seed the lookup tables for staff positions, duties and the links between them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airside.operators.keyed import resolve_keys
from airside.plans.staff import build_standard_positions
from airside.sources.changes import insert_if_absent
from airside.sources.tables import create_literal_df, create_literal_table
from airside.sources.warehouse import Warehouse, publishing
from airside.vocabulary import DUTY_CODES

# Names for duty codes D001 to D004, in order.
DUTY_NAMES = (
    "Fly the aircraft",
    "Keep aircraft airworthy",
    "Guide air traffic",
    "Prepare flight plans",
)

# Default (position name, duty code) pairs.
STANDARD_LINKS = (
    ("pilot", "D001"),
    ("mechanic", "D002"),
    ("dispatcher", "D003"),
    ("dispatcher", "D004"),
)


def build_standard_duties(spark: SparkSession) -> DataFrame:
    """Build the seed rows for the ``duty`` table."""
    return create_literal_table(spark, "duty", zip(DUTY_CODES, DUTY_NAMES, strict=True))


def build_duty_links(
    employee_position: DataFrame, links: Iterable[tuple[str, str]] = STANDARD_LINKS
) -> DataFrame:
    """Build ``position_duty`` rows from (position name, duty code) pairs, dropping unknown position names."""
    links_df = create_literal_df(
        employee_position.sparkSession, "name string, duty_code string", links
    )
    resolved_df = resolve_keys(
        links_df, employee_position, by="name", key="position_id", how="inner"
    )
    return resolved_df.select("position_id", "duty_code")


def build_lookup_tables(
    spark: SparkSession, links: Iterable[tuple[str, str]] = STANDARD_LINKS
) -> dict[str, DataFrame]:
    """Build the three lookup tables for a new database, keyed by table name."""
    positions = build_standard_positions(spark)
    duties = build_standard_duties(spark)
    return {
        "employee_position": positions,
        "duty": duties,
        "position_duty": build_duty_links(positions, links),
    }


def seed_lookups(warehouse: Warehouse) -> None:
    """Insert any missing standard positions, duties and links."""
    insert_if_absent(
        warehouse, "employee_position", build_standard_positions(warehouse.spark)
    )
    insert_if_absent(warehouse, "duty", build_standard_duties(warehouse.spark))
    insert_if_absent(
        warehouse,
        "position_duty",
        build_duty_links(warehouse.read("employee_position")),
    )


def get_staff_duties(
    employee: DataFrame, employee_position: DataFrame, position_duty: DataFrame
) -> DataFrame:
    """Return one row per employee and duty linked to their position."""
    return (
        employee.join(employee_position, "position_id")
        .join(position_duty, "position_id")
        .select("employee_id", F.col("name").alias("position_name"), "duty_code")
    )


def run_seed_staff_duties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Seed the position and duty lookup tables and return every employee's duties.

    Seeding runs ``loads`` times. It is idempotent: after the first load the keys exist and nothing is inserted.
    """
    with publishing(spark, data_dir, output_dir) as warehouse:
        for _ in range(loads):
            seed_lookups(warehouse)
    return get_staff_duties(
        **warehouse.read_all("employee", "employee_position", "position_duty")
    )
