"""Spatial joins between points and the monitored regions that contain them.

A region is a bounding box that is inclusive on its south and west edges only. It crosses the
antimeridian when `min_lon` exceeds `max_lon`. Boxes are indexed by map tile, which turns the range
join into an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import finite_or_null
from hazardlake.operators.lookups import broadcast_if_small, choose_join_hint

_TILE_DEGREES = 5
_TILE_COLUMNS = 360 // _TILE_DEGREES + 1
_BOUNDS = ("min_lat", "max_lat", "min_lon", "max_lon")


def join_regions(
    points: DataFrame, regions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row per point (`lat`, `lon`) and containing region, with its `region_id`.

    With `how="left"`, points outside all regions are kept with a null `region_id`.
    """
    is_inside = (F.col("_tile") == point_tile()) & box_contains_point(F.col("_box"))
    return points.join(
        broadcast_if_small(_boxes_by_tile(regions)), is_inside, how
    ).select(*points.columns, "_box.region_id")


def with_region_ids(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Add `region_ids`, a possibly empty array of the regions containing each point, in ascending order."""
    tiles = _boxes_by_tile(regions)
    tile_lookup = tiles.groupBy("_tile").agg(
        F.sort_array(F.collect_list("_box")).alias("_boxes")
    )
    region_ids = F.coalesce(
        F.filter("_boxes", box_contains_point)["region_id"],
        F.array().cast("array<bigint>"),
    )
    joined = points.join(
        tile_lookup.hint(choose_join_hint(tiles.count())),
        F.col("_tile") == point_tile(),
        "left",
    )
    return joined.select(*points.columns, region_ids.alias("region_ids"))


def region_boxes(regions: DataFrame) -> DataFrame:
    """Return `region_id` and `box` for active regions with a non-null ID, finite bounds and `min_lat < max_lat`."""
    bounds = regions.filter("active").select(
        "region_id", *(finite_or_null(name).alias(name) for name in _BOUNDS)
    )
    return (
        bounds.dropna()
        .filter("min_lat < max_lat")
        .select("region_id", F.struct("*").alias("box"))
    )


def box_contains_point(box: Column) -> Column:
    lat, lon = F.col("lat"), F.col("lon")
    south, north, west, east = (box[name] for name in _BOUNDS)
    within_west, within_east = lon >= west, lon < east
    in_lon_range = F.when(west > east, within_west | within_east).otherwise(
        within_west & within_east
    )
    return (lat >= south) & (lat < north) & in_lon_range


def point_tile() -> Column:
    """Return the non-negative tile ID for a row's `lat` and `lon`."""
    return _tile_index(F.col("lat"), 90) * _TILE_COLUMNS + _tile_index(
        F.col("lon"), 180
    )


def box_tiles(box: Column) -> Column:
    """Return the distinct IDs of the tiles that a bounding box intersects."""
    west = _tile_index(box["min_lon"], 180)
    east = _tile_index(box["max_lon"], 180)
    wrapped_columns = F.array_union(
        F.sequence(west, F.lit(_TILE_COLUMNS - 1)), F.sequence(F.lit(0), east)
    )
    columns = F.when(box["min_lon"] > box["max_lon"], wrapped_columns).otherwise(
        F.sequence(west, east)
    )
    rows = F.sequence(_tile_index(box["min_lat"], 90), _tile_index(box["max_lat"], 90))
    return F.flatten(
        F.transform(
            rows,
            lambda row: F.transform(
                columns, lambda column: row * _TILE_COLUMNS + column
            ),
        )
    )


def _tile_index(degrees: Column, max_degrees: int) -> Column:
    return F.floor(
        F.least(F.greatest(degrees + max_degrees, F.lit(0)), F.lit(2 * max_degrees))
        / _TILE_DEGREES
    )


def _boxes_by_tile(regions: DataFrame) -> DataFrame:
    return region_boxes(regions).select(
        F.explode(box_tiles(F.col("box"))).alias("_tile"), F.col("box").alias("_box")
    )
