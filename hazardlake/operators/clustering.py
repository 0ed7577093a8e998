"""Exact spatiotemporal single-linkage clustering that avoids all-pairs comparison in dense areas.

1. Space and time are divided into grid cells small enough that any two points in a cell are linked.
   Each cell becomes one graph node, regardless of its point count.
2. A sample of each cell's points is compared with the samples of other cells. This covers every point
   in sparse cells and finds nearly all edges for dense cells.
3. If a dense cell is still disconnected from a neighbour, both are subdivided until their bounding boxes
   rule out an edge, an edge is found, or one side is small enough for brute-force comparison.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import union_all
from hazardlake.functions.geo import unit_vector
from hazardlake.functions.times import (
    floor_divide,
    timestamp_literal,
    to_micros,
    micros_between,
)
from hazardlake.operators.components import connected_components
from hazardlake.operators.dedup import top_n_per_key
from hazardlake.operators.proximity import BandGrid, SearchRadius, proximity_join
from hazardlake.sources.scratch import checkpoint, materialize

BRUTE_FORCE_THRESHOLD = 32

_AXES = ("x", "y", "z")
_POINT_COLUMNS = ("lat", "lon", "at")
# After 40 splits, a subcell reaches the precision limit of its coordinates.
_MAX_SPLIT_DEPTH = 40
_EPSILON = 1e-9


def with_clusters(
    df: DataFrame, reach: SearchRadius, few: int = BRUTE_FORCE_THRESHOLD
) -> DataFrame:
    """Add a `cluster` ID shared by rows that are transitively connected within `reach`.

    Requires `lat`, `lon` and the timestamp `at`. `few` is the brute-force threshold and only affects performance.
    """
    rows = materialize(df.withColumn("node", _cell_id(reach)))
    points = rows.select("node", *_POINT_COLUMNS)
    samples = checkpoint(
        top_n_per_key(points, ["node"], [F.xxhash64(*_POINT_COLUMNS)], few + 1, "rank")
    )
    sample_pairs = proximity_join(samples, samples, reach).filter(
        F.col("anchor.node") < F.col("point.node")
    )
    labels = connected_components(
        sample_pairs.select(
            F.col("anchor.node").alias("a"), F.col("point.node").alias("b")
        )
    )

    if not samples.filter(F.col("rank") > few).isEmpty():
        edges = _find_cell_edges(
            _candidate_cell_pairs(points, labels, reach, few), points, reach, few
        )
        if edges:
            labels = connected_components(union_all([labels.toDF("a", "b"), *edges]))

    cluster = F.coalesce("component", "node").alias("cluster")
    return rows.join(labels, "node", "left").select(*df.columns, cluster)


def _cell_id(reach: SearchRadius) -> Column:
    """Return the row's cell ID in a grid whose cell diagonal and duration are both within `reach`."""
    side = math.degrees(math.sqrt(2) * math.sin(reach.angle / 2)) * (1 - _EPSILON)
    duration = to_micros(reach.window) + 1
    num_periods = to_micros(datetime.max - datetime.min) // duration + 1
    if side <= 0 or BandGrid(side).cell_count * num_periods >= 2**63:
        raise ValueError(f"{reach} is too short to number its cells")
    period = floor_divide(
        micros_between(timestamp_literal(datetime.min), "at"), duration
    )
    return BandGrid(side).cell(F.col("lat"), F.col("lon")) * num_periods + period


def _coordinates() -> dict[str, Column]:
    return {**dict(zip(_AXES, unit_vector(), strict=True)), "t": F.unix_micros("at")}


def _subcell_key(reach: SearchRadius, depth: int) -> Column:
    """Return the point's subcell key at `depth`. Each subcell is nested in one subcell of the previous depth."""
    if depth == 0:
        return F.array("node")
    sizes = {**dict.fromkeys(_AXES, reach.angle), "t": to_micros(reach.window) + 1}
    indices = [
        F.floor(value / sizes[axis] * 2.0**depth)
        for axis, value in _coordinates().items()
    ]
    return F.array("node", *indices)


def _summary_aggregates() -> list[Column]:
    """Return aggregates for a group's point count, sample point and bounding box."""
    bounds = [
        agg_func(value).alias(f"{axis}_{suffix}")
        for axis, value in _coordinates().items()
        for suffix, agg_func in (("low", F.min), ("high", F.max))
    ]
    sample = F.min(F.struct(*_POINT_COLUMNS))
    return [
        F.count("*").alias("size"),
        *(sample[name].alias(name) for name in _POINT_COLUMNS),
        *bounds,
    ]


def _boxes_within_range(reach: SearchRadius, left: str, right: str) -> Column:
    def axis_gap(axis: str) -> Column:
        gap_after = F.col(f"{right}.{axis}_low") - F.col(f"{left}.{axis}_high")
        gap_before = F.col(f"{left}.{axis}_low") - F.col(f"{right}.{axis}_high")
        return F.greatest(gap_after, gap_before, F.lit(0))

    chord = 2 * math.sin(reach.angle / 2) + _EPSILON
    return (axis_gap("t") <= to_micros(reach.window)) & (
        sum(axis_gap(axis) ** 2 for axis in _AXES) <= chord**2
    )


def _pair_columns(left: str, right: str) -> list[Column]:
    return [
        F.col(f"{left}.node").alias("a"),
        F.col(f"{right}.node").alias("b"),
        F.col(f"{left}.part").alias("part_a"),
        F.col(f"{right}.part").alias("part_b"),
        F.least(f"{left}.size", f"{right}.size").alias("smaller_size"),
    ]


def _candidate_cell_pairs(
    points: DataFrame, labels: DataFrame, reach: SearchRadius, few: int
) -> DataFrame:
    """Pair each dense cell with cells in other components whose bounding boxes are within `reach`."""
    cells = checkpoint(
        points.groupBy("node", _subcell_key(reach, 0).alias("part"))
        .agg(*_summary_aggregates())
        .join(labels, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    # Triple the radius: each cell's sample may be up to `reach` away from the point that forms the edge.
    sample_radius = SearchRadius(3 * reach.radius_km, 3 * reach.window)
    return (
        proximity_join(cells.filter(F.col("size") > few), cells, sample_radius)
        .filter(F.col("anchor.component") != F.col("point.component"))
        .filter(_boxes_within_range(reach, "anchor", "point"))
        .select(*_pair_columns("anchor", "point"))
    )


def _join_pair_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Join each pair to the members of its first subcell (alias `one`) and its second (alias `other`)."""
    return pairs.join(
        members.alias("one"), F.col("part_a") == F.col("one.parent")
    ).join(members.alias("other"), F.col("part_b") == F.col("other.parent"))


def _find_cell_edges(
    pairs: DataFrame, points: DataFrame, reach: SearchRadius, few: int
) -> list[DataFrame]:
    """Return the exact edges among the candidate cell pairs, as one DataFrame per split depth."""
    edges = []
    points = points.distinct()
    for depth in range(_MAX_SPLIT_DEPTH + 1):
        pairs = materialize(pairs)
        if pairs.isEmpty():
            break
        pending_keys = pairs.select(
            F.explode(F.array("part_a", "part_b")).alias("parent")
        )
        points = materialize(
            points.withColumn("parent", _subcell_key(reach, depth)).join(
                pending_keys, "parent", "semi"
            )
        )
        subcells = points.groupBy(
            "node", "parent", _subcell_key(reach, depth + 1).alias("part")
        ).agg(*_summary_aggregates())

        use_brute_force = (F.col("smaller_size") <= few) | F.lit(
            depth == _MAX_SPLIT_DEPTH
        )
        point_pairs = _join_pair_members(pairs.filter(use_brute_force), points)
        subcell_pairs = _join_pair_members(
            pairs.filter(~use_brute_force), subcells
        ).filter(_boxes_within_range(reach, "one", "other"))
        matches = [
            df.filter(reach.covers("one", "other")).select("a", "b")
            for df in (point_pairs, subcell_pairs)
        ]
        edges.append(materialize(union_all(matches).distinct()))
        pairs = subcell_pairs.select(*_pair_columns("one", "other")).join(
            edges[-1], ["a", "b"], "anti"
        )
    return edges
