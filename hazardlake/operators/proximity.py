"""Spatiotemporal proximity joins."""

import math
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import as_column, union_all
from hazardlake.functions.geo import EARTH_RADIUS_KM, distance_km
from hazardlake.functions.times import (
    DAY,
    EVENT_DAY,
    SECOND,
    floor_divide,
    to_micros,
    micros_between,
    seconds_between,
    utc_day,
)
from hazardlake.operators.lookups import broadcast_if_small, choose_join_hint
from hazardlake.sources.scratch import checkpoint, materialize

ANCHORS_PER_SHARE = 256
BUCKET_COLUMNS = ["_cell", "_period"]

_EXPANSION_FACTOR = 16
_MAX_TIME_RANGES = 8
# Pads the search bounds so rounding errors never drop a pair before the exact distance check.
_TOLERANCE_DEGREES = 1e-7
_MIN_CELL_DEGREES = 1e-4


@dataclass(frozen=True)
class SearchRadius:
    """Maximum distance and time gap for a proximity match. Both limits are inclusive."""

    radius_km: float
    window: timedelta

    def __post_init__(self) -> None:
        if self.radius_km < 0 or self.window < timedelta(0):
            raise ValueError("A reach cannot be negative")

    @property
    def angle(self) -> float:
        """The radius as a central angle, in radians."""
        return min(self.radius_km / EARTH_RADIUS_KM, math.pi)

    def covers(self, left: str, right: str) -> Column:
        """Return whether two aliased rows or structs, each with `lat`, `lon` and `at`, are within both limits."""
        gap = F.abs(micros_between(f"{left}.at", f"{right}.at"))
        return (gap <= to_micros(self.window)) & (
            _pair_distance_km(left, right) <= self.radius_km
        )


@dataclass(frozen=True)
class BandGrid:
    """A grid of latitude bands, each split into just enough columns that no cell is wider than it is tall.

    Bands near the poles have fewer columns, so a circle intersects only a few cells at any latitude.
    """

    side_degrees: float

    @property
    def cell_count(self) -> int:
        """An upper bound on cell IDs."""
        return (math.floor(180 / self.side_degrees) + 1) * self._most_columns

    def cell(self, lat: Column, lon: Column) -> Column:
        band = self._band(lat)
        num_columns = self._columns(band)
        return self._number(band, self._column(lon, num_columns), num_columns)

    def with_cells_around(
        self, df: DataFrame, radius_degrees: float, name: str
    ) -> DataFrame:
        """Explode each row into one row per cell that a circle around its `lat` and `lon` may intersect."""
        lat = F.col("lat")
        lon = F.col("lon")
        band = F.col("_band")
        num_columns = F.col("_columns")
        south = F.greatest(lat - radius_degrees, F.lit(-90))
        north = F.least(lat + radius_degrees, F.lit(90))
        half_width = _half_width(lat, radius_degrees)
        west = self._column(lon - half_width, num_columns)
        east = F.least(
            self._column(lon + half_width, num_columns), west + num_columns - 1
        )
        return (
            df.withColumn(
                "_band", F.explode(F.sequence(self._band(south), self._band(north)))
            )
            .withColumn("_columns", self._columns(band))
            .withColumn("_column", F.explode(F.sequence(west, east)))
            .select(
                *df.columns,
                self._number(band, F.col("_column"), num_columns).alias(name),
            )
        )

    @property
    def _most_columns(self) -> int:
        return math.ceil(360 / self.side_degrees) + 1

    def _band(self, lat: Column) -> Column:
        return F.floor((lat + 90) / self.side_degrees)

    def _columns(self, band: Column) -> Column:
        south = band * self.side_degrees - 90
        min_abs_lat = F.greatest(south, -south - self.side_degrees, F.lit(0))
        return F.floor(F.cos(F.radians(min_abs_lat)) * (360 / self.side_degrees)) + 1

    def _column(self, lon: Column, num_columns: Column) -> Column:
        return F.floor((lon + 180) / 360 * num_columns)

    def _number(
        self, band: Column, column_index: Column, num_columns: Column
    ) -> Column:
        return band * self._most_columns + F.pmod(column_index, num_columns)


class ProximitySearch:
    """A bucket index over checkpointed anchors, with the statistics and methods for joining points to them.

    Each point maps to one space-time bucket, and each anchor is replicated to the roughly eight buckets its
    range overlaps. Small anchor sets are broadcast to avoid shuffling the points. The anchors' time ranges
    become a filter on the points, which Spark pushes down to the scan, even through a deduplication whose
    key includes the timestamp. If the points have `EVENT_DAY`, partition pruning also applies.
    """

    def __init__(self, anchors: DataFrame, reach: SearchRadius):
        self._reach = reach
        self._probes = _probes(checkpoint(anchors), reach)
        anchor_micros = F.unix_micros("at")
        bucket_stats = self._probes.groupBy(BUCKET_COLUMNS).agg(
            F.count("*").alias("probes"),
            F.min(anchor_micros).alias("first"),
            F.max(anchor_micros).alias("last"),
        )
        # Collect only one row per calendar day, regardless of the number of anchors.
        by_day = bucket_stats.groupBy(floor_divide(F.col("first"), to_micros(DAY)))
        daily_stats = sorted(
            by_day.agg(
                F.min("first"), F.max("last"), F.sum("probes"), F.max("probes")
            ).collect()
        )
        self._ranges = _coalesce_ranges(
            [(first, last) for _, first, last, _, _ in daily_stats]
        )
        self._strategy = choose_join_hint(
            sum(probe_count for *_, probe_count, _ in daily_stats)
        )
        self.fullest_bucket = max(
            (max_bucket_size for *_, max_bucket_size in daily_stats), default=0
        )

    def pairs(self, points: DataFrame) -> DataFrame:
        """Return all anchor-point pairs within range; see `proximity_join`."""
        is_in_range = _is_in_bounding_box(self._reach) & self._reach.covers(
            "anchor", "point"
        )
        pairs = self.meet(self.placed(points)).filter(is_in_range).drop("_half_width")
        gap = seconds_between("anchor.at", "point.at")
        return pairs.select(
            "*",
            _pair_distance_km("anchor", "point").alias("distance_km"),
            gap.alias("gap_s"),
        )

    def in_buckets(self, points: DataFrame, more_than: int = 0) -> DataFrame:
        """Return points in buckets whose anchor count exceeds `more_than`, with `BUCKET_COLUMNS` added."""
        buckets = (
            self._probes.groupBy(BUCKET_COLUMNS)
            .count()
            .filter(F.col("count") > more_than)
            .select(BUCKET_COLUMNS)
        )
        return self.placed(points).join(
            buckets.hint(self._strategy), BUCKET_COLUMNS, "semi"
        )

    def meet(self, bucketed_points: DataFrame) -> DataFrame:
        """Join the anchors (alias `anchor`) by bucket to any rows that have `BUCKET_COLUMNS` (alias `point`)."""
        probes, join_keys = self._probes, BUCKET_COLUMNS
        if self._strategy != "broadcast" and self.fullest_bucket > ANCHORS_PER_SHARE:
            (probes, bucketed_points), join_keys = _salt_skewed_buckets(
                probes, bucketed_points
            ), [*BUCKET_COLUMNS, "_share"]
        same_bucket = [
            F.col(f"anchor.{name}") == F.col(f"point.{name}") for name in join_keys
        ]
        return (
            probes.hint(self._strategy)
            .alias("anchor")
            .join(bucketed_points.alias("point"), same_bucket)
        )

    def placed(self, points: DataFrame) -> DataFrame:
        """Filter points to the anchors' time ranges, padded by the search window, and add `BUCKET_COLUMNS`."""
        (grid, period_micros), window_micros = _bucket_spec(self._reach), to_micros(
            self._reach.window
        )
        time_ranges = [
            (
                F.timestamp_micros(F.lit(first - window_micros)),
                F.timestamp_micros(F.lit(last + window_micros)),
            )
            for first, last in self._ranges
        ]
        for name, to_bound in (("at", as_column), (EVENT_DAY, utc_day)):
            if name in points.columns:
                range_filters = (
                    F.col(name).between(to_bound(start), to_bound(end))
                    for start, end in time_ranges
                )
                points = points.filter(reduce(or_, range_filters, F.lit(False)))
        cell = grid.cell(F.col("lat"), F.col("lon"))
        return points.withColumns(
            {"_cell": cell, "_period": floor_divide(F.unix_micros("at"), period_micros)}
        )


def proximity_join(
    anchors: DataFrame, points: DataFrame, reach: SearchRadius
) -> DataFrame:
    """Return each anchor-point pair within `reach` exactly once, including across the antimeridian and the poles.

    Both inputs need `lat`, `lon` and the timestamp `at`; pass the smaller one as `anchors`. The result exposes
    their columns as `anchor.<name>` and `point.<name>`, and adds `distance_km` and `gap_s` (point time
    minus anchor time).
    """
    return ProximitySearch(anchors, reach).pairs(points)


def nearest_in_time(
    anchors: DataFrame,
    points: DataFrame,
    reach: SearchRadius,
    anchor_id: str,
    point_id: str,
) -> DataFrame:
    """Return the ID, `at`, `gap_s` and `distance_km` of the point closest in time to each anchor within `reach`.

    Unmatched anchors are omitted. Ties are broken by earliest timestamp, then lowest ID. Where anchors are
    dense, joining each to every nearby point would be quadratic, so the search starts with a narrow time
    window and widens it only for anchors that are still unmatched.
    """

    def select_nearest(pairs: DataFrame) -> DataFrame:
        nearest = F.min(
            F.struct(
                F.abs("gap_s"), "point.at", f"point.{point_id}", "gap_s", "distance_km"
            )
        )
        return pairs.groupBy(f"anchor.{anchor_id}").agg(
            *(
                nearest[name].alias(name)
                for name in (point_id, "at", "gap_s", "distance_km")
            )
        )

    matches = []
    search = ProximitySearch(anchors, reach)
    if search.fullest_bucket > ANCHORS_PER_SHARE:
        points = materialize(search.in_buckets(points).select(points.columns))
        for exponent in range(
            math.ceil(
                math.log(search.fullest_bucket / ANCHORS_PER_SHARE, _EXPANSION_FACTOR)
            ),
            0,
            -1,
        ):
            narrowed_reach = SearchRadius(
                reach.radius_km, reach.window / _EXPANSION_FACTOR**exponent
            )
            matches.append(
                materialize(
                    select_nearest(proximity_join(anchors, points, narrowed_reach))
                )
            )
            anchors = materialize(anchors.join(matches[-1], anchor_id, "anti"))
        search = ProximitySearch(anchors, reach)
    return union_all([*matches, select_nearest(search.pairs(points))])


def _bucket_spec(reach: SearchRadius) -> tuple[BandGrid, int]:
    """Return the grid and the period length in microseconds for buckets twice the size of `reach`."""
    side = max(2 * (math.degrees(reach.angle) + _TOLERANCE_DEGREES), _MIN_CELL_DEGREES)
    return BandGrid(side), to_micros(max(2 * reach.window, SECOND))


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ranges, already sorted by start, into at most `_MAX_TIME_RANGES` ranges split at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_indices = (
        [0, *sorted(indices_by_gap[: _MAX_TIME_RANGES - 1]), len(ranges)]
        if ranges
        else []
    )
    return [
        (ranges[start][0], max(last for _, last in ranges[start:end]))
        for start, end in pairwise(split_indices)
    ]


def _probes(anchors: DataFrame, reach: SearchRadius) -> DataFrame:
    """Explode each anchor into one row per bucket that its search range overlaps."""
    grid, period_micros = _bucket_spec(reach)
    anchor_micros = F.unix_micros("at")
    window_micros = to_micros(reach.window)
    periods = F.sequence(
        floor_divide(anchor_micros - window_micros, period_micros),
        floor_divide(anchor_micros + window_micros, period_micros),
    )
    radius = math.degrees(reach.angle) + _TOLERANCE_DEGREES
    anchors_with_width = anchors.withColumn(
        "_half_width", _half_width(F.col("lat"), radius)
    )
    return grid.with_cells_around(anchors_with_width, radius, "_cell").withColumn(
        "_period", F.explode(periods)
    )


def _half_width(lat: Column, radius_degrees: float) -> Column:
    """Return the half-width, in degrees of longitude, of a circle centred at `lat`."""
    half_width_radians = F.asin(
        F.least(
            math.sin(math.radians(radius_degrees)) / F.cos(F.radians(lat)), F.lit(1)
        )
    )
    return F.when(
        F.abs(lat) + radius_degrees < 90, F.degrees(half_width_radians)
    ).otherwise(180)


def _is_in_bounding_box(reach: SearchRadius) -> Column:
    """Return whether the point is in the anchor's bounding box. This prefilter avoids trigonometry for most pairs."""
    lat_diff, lon_diff = (
        F.abs(F.col(f"point.{name}") - F.col(f"anchor.{name}"))
        for name in ("lat", "lon")
    )
    is_in_band = lat_diff <= math.degrees(reach.angle) + _TOLERANCE_DEGREES
    return is_in_band & (
        F.least(lon_diff, 360 - lon_diff) <= F.col("anchor._half_width")
    )


def _salt_skewed_buckets(
    probes: DataFrame, bucketed_points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt a shuffle join so each point is compared with at most a few hundred anchors per task.

    Adaptive query execution splits buckets with many points, but it detects skew by byte size and misses
    the join fan-out when a bucket also has many anchors.
    """
    salt_counts = probes.groupBy(BUCKET_COLUMNS).agg(
        F.ceil(F.count("*") / ANCHORS_PER_SHARE).alias("_shares")
    )
    skewed_buckets = broadcast_if_small(
        checkpoint(salt_counts.filter(F.col("_shares") > 1))
    )
    num_salts = F.coalesce("_shares", F.lit(1))
    return (
        _with_salt(probes.join(skewed_buckets, BUCKET_COLUMNS, "left"), num_salts),
        _replicate_per_salt(
            bucketed_points.join(skewed_buckets, BUCKET_COLUMNS, "left"), num_salts
        ),
    )


def _with_salt(df: DataFrame, shares: Column) -> DataFrame:
    return df.withColumn("_share", F.pmod(F.xxhash64(*df.columns), shares).cast("int"))


def _replicate_per_salt(df: DataFrame, shares: Column) -> DataFrame:
    return df.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), (shares - 1).cast("int")))
    )


def _pair_distance_km(left: str, right: str) -> Column:
    return distance_km(f"{left}.lat", f"{left}.lon", f"{right}.lat", f"{right}.lon")
