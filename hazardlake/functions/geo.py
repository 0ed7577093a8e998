"""Geospatial functions using a spherical Earth model. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.functions.columns import ColumnLike, as_column, is_true

EARTH_RADIUS_KM = 6371.0088


def has_valid_coordinates(lat: ColumnLike = "lat", lon: ColumnLike = "lon") -> Column:
    """Return whether both coordinates are in range; false for null and NaN."""
    return is_true(as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180))


def distance_km(
    lat_a: ColumnLike, lon_a: ColumnLike, lat_b: ColumnLike, lon_b: ColumnLike
) -> Column:
    """Compute the great-circle distance with the haversine formula; null if any coordinate is null."""
    lat_a, lon_a, lat_b, lon_b = map(as_column, (lat_a, lon_a, lat_b, lon_b))
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    half_angle = F.asin(
        F.sqrt(lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term)
    )
    # For antipodal points, floating-point error can push the sum just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(half_angle, F.pi() / 2)


def unit_vector(
    lat: ColumnLike = "lat", lon: ColumnLike = "lon"
) -> tuple[Column, Column, Column]:
    """Convert coordinates to (x, y, z) on the unit sphere, avoiding edge cases at the antimeridian and poles."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def grid_cell(lat: ColumnLike = "lat", lon: ColumnLike = "lon") -> Column:
    """Compute the spatial key shared by all sources: a 1-degree cell id, in row-major order from the south-west."""
    return F.least(F.floor(lat) + 90, F.lit(179)) * 360 + (F.floor(lon) + 180) % 360


def cell_corner(cell_id: ColumnLike) -> tuple[Column, Column]:
    """Return the latitude and longitude of a grid cell's south-west corner."""
    cell_id = as_column(cell_id)
    return (F.floor(cell_id / 360) - 90).cast("int"), (cell_id % 360 - 180).cast("int")
