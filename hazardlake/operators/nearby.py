"""Aggregation of the points within range of each anchor, without enumerating every anchor-point pair.

Where anchors are dense, points are pre-aggregated into a tree of spatiotemporal bounding boxes. A box fully within
an anchor's range is counted as a whole, one fully outside is pruned, and only boundary boxes are expanded. The
result is exact, and the cost per anchor scales with the boundary rather than the point count. Each tree level costs a
shuffle, so the tree is only used for large groups of points with identical attributes in buckets with many anchors.
All other points are compared pairwise.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import union_all
from hazardlake.functions.geo import EARTH_RADIUS_KM, distance_km
from hazardlake.functions.times import SECOND, floor_divide, to_micros
from hazardlake.operators.lookups import broadcast_if_small, skew_safe
from hazardlake.operators.proximity import BUCKET_COLUMNS, SearchRadius, ProximitySearch
from hazardlake.sources.scratch import materialize

# With at most this many anchors per bucket, pairwise comparison is already linear in the point count. With at most
# this many points per attribute group, it is linear in the number of summary rows.
FEW_ANCHORS = 128

# Each box is split into this many time slices and the same number of spatial cells.
_BRANCHING_FACTOR = 9
_TOLERANCE_KM = 1e-6


def summarise_nearby(
    anchors: DataFrame, points: DataFrame, reach: SearchRadius
) -> DataFrame:
    """Return rows that each summarise `point_count` points within `reach` of an anchor, counting every pair once.

    Both inputs need `lat`, `lon` and `at`, and must share no other column names. The result has the anchor columns
    and the remaining point columns, whose values are the same for all points in a row. `nearest_gap_s` is their minimum
    absolute time gap to the anchor. `distance_km` is measured to their centre, so it is exact for a single point.
    """
    search = ProximitySearch(anchors, reach)
    attribute_cols = [
        name for name in points.columns if name not in ("lat", "lon", "at")
    ]
    anchor_cols = [F.col(f"anchor.{name}") for name in anchors.columns]
    output_cols = [
        *anchors.columns,
        *attribute_cols,
        "point_count",
        "nearest_gap_s",
        "distance_km",
    ]

    def to_summary_rows(pairs: DataFrame) -> DataFrame:
        return pairs.select(
            *anchor_cols,
            *attribute_cols,
            F.lit(1).cast("bigint"),
            F.abs("gap_s"),
            "distance_km",
        ).toDF(*output_cols)

    if search.fullest_bucket <= FEW_ANCHORS:
        return to_summary_rows(search.pairs(points))

    root_key = F.struct(*BUCKET_COLUMNS, *attribute_cols).alias("_root")
    group_sizes = (
        search.in_buckets(points, more_than=FEW_ANCHORS)
        .groupBy(*BUCKET_COLUMNS, *attribute_cols)
        .agg(F.count("*").alias("_size"))
    )
    large_groups = materialize(
        group_sizes.filter(F.col("_size") > FEW_ANCHORS).select(root_key, "_size")
    )
    if not (max_group_size := large_groups.agg(F.max("_size")).first()[0]):
        return to_summary_rows(search.pairs(points))

    bucketed_points = search.placed(points).select("*", root_key)
    large_groups = broadcast_if_small(large_groups.select("_root"))
    pairwise_summaries = to_summary_rows(
        search.pairs(
            bucketed_points.join(large_groups, "_root", "anti").select(points.columns)
        )
    )
    points = materialize(bucketed_points.join(large_groups, "_root", "semi"))
    depth = max(1, math.ceil(math.log(max_group_size, _BRANCHING_FACTOR)))
    path = [F.col("_root")]
    roots = _summaries(points, F.struct(path)).select(
        "*", *(f"_path._root.{name}" for name in BUCKET_COLUMNS)
    )
    levels = [materialize(_judge(search.meet(roots), anchor_cols, reach))]
    for level in range(1, depth + 1):
        # The leaf level groups by exact location and timestamp, so no leaf box straddles the boundary.
        path.append(
            (
                _box(reach, level) if level < depth else F.struct("lat", "lon", "at")
            ).alias(f"box{level}")
        )
        child_boxes = _summaries(points, F.struct(path)).withColumn(
            "_parent", F.col("_path").dropFields(f"box{level}")
        )
        boundary_boxes = (
            levels[-1]
            .filter(~F.col("_is_inside"))
            .select(*anchors.columns, F.col("_path").alias("_parent"))
        )
        levels.append(
            materialize(
                _judge(
                    boundary_boxes.alias("anchor").join(
                        skew_safe(child_boxes), "_parent"
                    ),
                    anchor_cols,
                    reach,
                )
            )
        )
    tree_summaries = (
        boxes.filter("_is_inside").select("*", "_path._root.*").select(output_cols)
        for boxes in levels
    )
    return union_all([*tree_summaries, pairwise_summaries])


def _box(reach: SearchRadius, level: int) -> Column:
    side_degrees = (
        max(math.degrees(reach.angle), 1e-9) / math.sqrt(_BRANCHING_FACTOR) ** level
    )
    time_slice = floor_divide(
        F.unix_micros("at"),
        max(2 * to_micros(reach.window) // _BRANCHING_FACTOR**level, 1),
    )
    return F.array(
        F.floor(F.col("lat") / side_degrees),
        F.floor(F.col("lon") / side_degrees),
        time_slice,
    )


def _summaries(points: DataFrame, path: Column) -> DataFrame:
    """Compute each box's point count, time range, centre and bounding radius."""
    centre_lat, centre_lon = (
        (F.min(name) + F.max(name)) / 2 for name in ("lat", "lon")
    )
    # The distance along the centre's parallel and then a meridian is an upper bound on the great-circle distance.
    radius_degrees = (F.max("lon") - centre_lon) * F.cos(F.radians(centre_lat)) + (
        F.max("lat") - centre_lat
    )
    return points.groupBy(path.alias("_path")).agg(
        F.count("*").alias("point_count"),
        F.unix_micros(F.min("at")).alias("_first"),
        F.unix_micros(F.max("at")).alias("_last"),
        centre_lat.alias("_lat"),
        centre_lon.alias("_lon"),
        F.when(
            radius_degrees > 0,
            F.radians(radius_degrees) * EARTH_RADIUS_KM + _TOLERANCE_KM,
        )
        .otherwise(0)
        .alias("_spread_km"),
    )


def _judge(meetings: DataFrame, own: list[Column], reach: SearchRadius) -> DataFrame:
    """Prune boxes outside an anchor's range and flag fully contained ones with `_is_inside`.

    A box that straddles the anchor's timestamp is left unflagged so that it is expanded to find the nearest time gap.
    """
    anchor_micros = F.unix_micros("anchor.at")
    window_micros = to_micros(reach.window)
    min_gap = F.greatest(
        F.col("_first") - anchor_micros, anchor_micros - F.col("_last")
    )
    max_gap = F.greatest(
        F.col("_last") - anchor_micros, anchor_micros - F.col("_first")
    )
    distance = F.col("distance_km")
    box_radius = F.col("_spread_km")
    is_inside = (
        (min_gap >= 0)
        & (max_gap <= window_micros)
        & (distance + box_radius <= reach.radius_km)
    )
    return (
        meetings.filter(min_gap <= window_micros)
        .withColumn(
            "distance_km", distance_km("anchor.lat", "anchor.lon", "_lat", "_lon")
        )
        .filter(distance - box_radius <= reach.radius_km)
        .withColumns(
            {"nearest_gap_s": min_gap / to_micros(SECOND), "_is_inside": is_inside}
        )
        .select(
            *own, "_path", "point_count", "nearest_gap_s", "distance_km", "_is_inside"
        )
    )
