"""A small hand-written sample database for trying out the jobs. All names, places and documents are fictional."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airside import vocabulary as V
from airside.functions.times import as_utc
from airside.plans.loading.lookups import build_lookup_tables
from airside.sources.tables import create_literal_table

_MAINLAND, _ISLAND = (48.0, 140.0), (47.0, 143.0)


def build_starter_tables(spark: SparkSession, now: datetime) -> dict[str, DataFrame]:
    """Build sample tables for one day of an island shuttle service, with timestamps relative to ``now``.

    Plane 1 has completed a round trip with a delayed return leg, and is awaiting a runway for its
    evening flight. Plane 2 failed its morning check and has not flown.
    """

    def hours_from_now(*offsets: float) -> list[datetime]:
        return [as_utc(now) + timedelta(hours=offset) for offset in offsets]

    rows_by_table = {
        "airport": [
            (1, "Mainland Field", _MAINLAND, 60, 4000, "Port Sample", "Exampleland"),
            (2, "Island Strip", _ISLAND, 15, 1500, "Gull Bay", "Exampleland"),
        ],
        "runway": [
            (1, 1, _MAINLAND, V.FREE),
            (2, 1, _MAINLAND, V.BUSY),
            (3, 2, _ISLAND, V.FREE),
        ],
        "hangar": [(1, 1, 12, 40, 45, _MAINLAND)],
        "employee": [
            (1, "Alex Aileron", 1, 38, date(2016, 4, 1), V.PILOT),
            (2, "Sam Spanner", 1, 47, date(2011, 2, 1), V.MECHANIC),
            (3, "Robin Radar", 1, 31, date(2019, 10, 1), V.DISPATCHER),
            (4, "Toni Tower", 2, 56, date(2002, 6, 1), V.DISPATCHER),
        ],
        "plane": [
            (1, _MAINLAND, 0, 27, 27, 8, V.READY_FOR_TAKE_OFF, 1),
            (2, _MAINLAND, 0, 20, 16, 6, V.MALFUNCTIONING, None),
        ],
        "status_log": [
            (1, 2, 2, *hours_from_now(-7), V.MALFUNCTIONING),
            (2, 1, 2, *hours_from_now(-1), V.READY_FOR_TAKE_OFF),
        ],
        "mechanical_check": [
            (1, 2, 1, *hours_from_now(-9, -7)),
            (2, 1, 2, *hours_from_now(-1.5, -1)),
        ],
        # The (take-off, landing) timestamp pairs are ordered: announced, planned, actual.
        "flight": [
            (
                11,
                1,
                3,
                1,
                3,
                1,
                2,
                *hours_from_now(-6, -5),
                *hours_from_now(-6, -5),
                *hours_from_now(-6, -5.25),
            ),
            (
                12,
                1,
                4,
                3,
                1,
                2,
                1,
                *hours_from_now(-3, -2),
                *hours_from_now(-3.5, -2.5),
                *hours_from_now(-3, -2),
            ),
            (
                13,
                1,
                1,
                None,
                None,
                1,
                2,
                *hours_from_now(2, 3),
                *hours_from_now(2, 3),
                None,
                None,
            ),
        ],
        "strip_log": [
            (1, 1, 1, 1, 0, *hours_from_now(-6.25, -6)),
            (2, 1, 3, 2, 0, *hours_from_now(-3.5, -3)),
        ],
        "flight_ticket": [(1, 11), (2, 13)],
        "passenger": [
            (
                1,
                1,
                "Kim Window",
                28,
                1,
                "Exampleland",
                date(2021, 5, 3),
                "EX000001",
                "Gull Bay Office",
            )
        ],
    }
    return {
        **build_lookup_tables(spark),
        **{
            name: create_literal_table(spark, name, rows)
            for name, rows in rows_by_table.items()
        },
    }
