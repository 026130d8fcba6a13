"""Coordinate validation, grid cells and distances. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipekit.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6_371.0


def is_valid_position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that coordinates are in range and not (0, 0), which devices report when they have no GPS fix."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    is_in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return is_in_range & ((latitude != 0) | (longitude != 0))


def grid_cell(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the grid row or column index for a coordinate."""
    return F.floor(as_column(degrees) * cells_per_degree).cast("int")


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Compute the great-circle distance in km using the haversine formula, assuming a spherical Earth."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    half_chord = F.sqrt(
        haversine(to_lat - from_lat) + cos_lat_product * haversine(to_lon - from_lon)
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
