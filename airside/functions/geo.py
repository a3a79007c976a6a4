"""Geospatial distance functions. A point is a struct of latitude and longitude in degrees."""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from airside.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

# Format with ("-", "sin") for the haversine of the central angle from a to b, or ("+", "cos") for a to b's antipode.
_SQL_HAVERSINE_TERM = """greatest(0D, least(1D, pow(sin(radians(b.latitude {} a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow({}(radians(b.longitude - a.longitude) / 2), 2)))"""

_SQL_DISTANCE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION great_circle_km(
    a STRUCT<latitude: DOUBLE, longitude: DOUBLE>,
    b STRUCT<latitude: DOUBLE, longitude: DOUBLE>
) RETURNS DOUBLE
RETURN CASE WHEN NOT isnan(sin(a.latitude + a.longitude + b.latitude + b.longitude))
             AND a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL
    THEN {2 * EARTH_RADIUS_KM}D * if(
        abs(b.latitude - a.latitude) + abs(b.longitude - a.longitude) > 179 AND {_SQL_HAVERSINE_TERM.format("-", "sin")} > 0.5,
        pi() / 2 - asin(sqrt({_SQL_HAVERSINE_TERM.format("+", "cos")})),
        asin(sqrt({_SQL_HAVERSINE_TERM.format("-", "sin")})))
END
"""


def latitude_longitude(point: ColumnOrName) -> tuple[Column, Column]:
    """Return the latitude and longitude fields of a point."""
    column = as_column(point)
    return column["latitude"], column["longitude"]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def is_finite(point: ColumnOrName) -> Column:
    """Return true if both coordinates are finite, and false or null if either is null, NaN or infinite."""
    latitude, longitude = latitude_longitude(point)
    return (F.abs(latitude) < math.inf) & (F.abs(longitude) < math.inf)


def is_valid_coordinate(point: ColumnOrName) -> Column:
    """Return true if latitude and longitude are within their valid ranges."""
    latitude, longitude = latitude_longitude(point)
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def great_circle_km(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the great-circle distance in kilometres. Null unless both points are finite; never NaN."""
    (a_latitude, a_longitude), (b_latitude, b_longitude) = latitude_longitude(
        a
    ), latitude_longitude(b)
    cos_product = F.cos(F.radians(a_latitude)) * F.cos(F.radians(b_latitude))
    hav = _haversine(b_latitude - a_latitude) + cos_product * _haversine(
        b_longitude - a_longitude
    )
    # asin loses half its precision near 1, so distant points are measured from the antipode instead.
    antipode_hav = _haversine(b_latitude + a_latitude) + cos_product * F.pow(
        F.cos(F.radians(b_longitude - a_longitude) / 2), 2
    )
    direct_half_angle, antipode_half_angle = (
        F.asin(F.sqrt(clamp(value, 0.0, 1.0))) for value in (hav, antipode_hav)
    )
    may_be_antipodal = (
        F.abs(b_latitude - a_latitude) + F.abs(b_longitude - a_longitude) > 179
    )
    half_angle = F.when(
        may_be_antipodal & (hav > 0.5), math.pi / 2 - antipode_half_angle
    ).otherwise(direct_half_angle)
    return F.when(is_finite(a) & is_finite(b), 2 * EARTH_RADIUS_KM * half_angle)


def squared_planar_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the squared Euclidean distance between coordinates in degrees. Does not wrap at the antimeridian."""
    (a_latitude, a_longitude), (b_latitude, b_longitude) = latitude_longitude(
        a
    ), latitude_longitude(b)
    return F.pow(a_latitude - b_latitude, 2) + F.pow(a_longitude - b_longitude, 2)


def unit_vector(point: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert a point to a 3D unit vector. Euclidean distances between these rank like great-circle distances."""
    latitude, longitude = map(F.radians, latitude_longitude(point))
    return (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )


def initial_bearing(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the initial great-circle bearing from ``start`` to ``end``, in radians clockwise from north."""
    start_latitude, start_longitude = map(F.radians, latitude_longitude(start))
    end_latitude, end_longitude = map(F.radians, latitude_longitude(end))
    delta_longitude = end_longitude - start_longitude
    east = F.sin(delta_longitude) * F.cos(end_latitude)
    north = F.cos(start_latitude) * F.sin(end_latitude)
    south = F.sin(start_latitude) * F.cos(end_latitude) * F.cos(delta_longitude)
    return F.atan2(east, north - south)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``great_circle_km(point, point)`` as an inlined SQL function in this session."""
    spark.sql(_SQL_DISTANCE_FUNCTION)
