"""A global spatial grid that turns a radius search into an equi-join on ``cell``.

Latitude bands have fewer cells towards the poles, so that all cells are about 55 km across.
Circles may cross the antimeridian or contain a pole.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions.geo import (
    EARTH_RADIUS_KM,
    clamp,
    great_circle_km,
    is_finite,
    latitude_longitude,
)
from airside.sources.scratch import materialize

_NUM_LATITUDE_BANDS = 360
_BAND_DEGREES = 180 / _NUM_LATITUDE_BANDS
_CELLS_AT_EQUATOR = 2 * _NUM_LATITUDE_BANDS
# Pad each radius by this margin so that floating-point error never drops a point on the boundary.
_MARGIN_DEGREES = 1e-6


def _band(latitude: Column) -> Column:
    return F.floor(
        clamp((latitude + 90) / _BAND_DEGREES, 0.0, _NUM_LATITUDE_BANDS - 1.0)
    )


def _count_cells_in_band(band: Column) -> Column:
    return F.ceil(_CELLS_AT_EQUATOR * F.sin(F.radians((band + 0.5) * _BAND_DEGREES)))


def _cell(band: Column, num_cells: Column, lon_index: Column) -> Column:
    return (band * _CELLS_AT_EQUATOR + F.pmod(lon_index, num_cells)).cast("int")


def with_grid_cell(df: DataFrame, point_col: str) -> DataFrame:
    """Add the ``cell`` that contains the point, which must have a valid latitude and longitude."""
    latitude, longitude = latitude_longitude(point_col)
    band = _band(latitude)
    num_cells = _count_cells_in_band(band)
    return df.withColumn(
        "cell", _cell(band, num_cells, F.floor(longitude / 360 * num_cells))
    )


def explode_covering_cells(
    df: DataFrame, point_col: str, radius_km: Column
) -> DataFrame:
    """Explode each row into one row per ``cell`` that the circle around its point may intersect.

    Rows with a non-finite point or a negative radius do not define a circle and are dropped.
    """
    latitude, longitude = latitude_longitude(point_col)
    # A latitude beyond a pole wraps around to the opposite side of the globe.
    meridian_angle = F.pmod(latitude + 90, F.lit(360.0))
    circles = df.filter(is_finite(point_col) & (radius_km >= 0)).withColumns(
        {
            "_latitude": 90 - F.abs(meridian_angle - 180),
            "_longitude": F.pmod(
                longitude + F.when(meridian_angle > 180, 180).otherwise(0), F.lit(360.0)
            ),
            "_radius": F.degrees(radius_km / EARTH_RADIUS_KM) + _MARGIN_DEGREES,
        }
    )

    centre_lat = F.col("_latitude")
    centre_lon = F.col("_longitude")
    radius = F.col("_radius")
    max_lon_delta = F.degrees(
        F.asin(
            F.least(F.sin(F.radians(radius)) / F.cos(F.radians(centre_lat)), F.lit(1.0))
        )
    )
    bands_df = (
        circles.withColumn(
            "_half_width",
            F.when(F.abs(centre_lat) + radius < 90, max_lon_delta).otherwise(180.0),
        )
        .withColumn(
            "_band",
            F.explode(
                F.sequence(_band(centre_lat - radius), _band(centre_lat + radius))
            ),
        )
        .withColumn("_cells", _count_cells_in_band(F.col("_band")))
    )

    num_cells = F.col("_cells")
    half_width = F.col("_half_width")
    west_index = F.floor((centre_lon - half_width) / 360 * num_cells)
    east_index = F.least(
        F.floor((centre_lon + half_width) / 360 * num_cells), west_index + num_cells - 1
    )
    cells_df = bands_df.withColumn(
        "_step", F.explode(F.sequence(west_index, east_index))
    )
    return cells_df.select(
        *df.columns, _cell(F.col("_band"), num_cells, F.col("_step")).alias("cell")
    )


def join_within_radius(
    points: DataFrame,
    point_col: str,
    zones: DataFrame,
    centre_col: str,
    radius_km: Column,
) -> DataFrame:
    """Join each valid point to every zone that contains it, boundary included, and add ``distance_km``."""
    # Materialize so that Spark bases its broadcast decision on the size of the exploded zones.
    zone_cells = materialize(explode_covering_cells(zones, centre_col, radius_km))
    return (
        with_grid_cell(points, point_col)
        .join(zone_cells, "cell")
        .drop("cell")
        .withColumn("distance_km", great_circle_km(point_col, centre_col))
        .filter(F.col("distance_km") <= radius_km)
    )
