"""Compare the spatial operators with brute-force reference implementations."""

from collections import defaultdict
from datetime import timedelta
from functools import partial
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from hazardlake.operators import lookups, nearby, proximity
from hazardlake.operators.clustering import with_clusters
from hazardlake.operators.components import connected_components
from hazardlake.operators.proximity import SearchRadius, nearest_in_time, proximity_join
from hazardlake.operators.regions import join_regions, with_region_ids
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    great_circle_km,
    random_point_near,
    collect_sorted_tuples,
)

POINT_SCHEMA = "id int, lat double, lon double, at timestamp"
EDGE_CASE_COORDINATES = [(0, 0), (55, 180), (-30, -180), (90, 0), (-89.5, 40)]


def generate_nearby_points(rng, count, degrees, minutes):
    locations = (
        random_point_near(rng, *rng.choice(EDGE_CASE_COORDINATES), degrees)
        for _ in range(count)
    )
    return [
        (i, *coords, at(minutes=10 * rng.randrange(minutes // 10)))
        for i, coords in enumerate(locations)
    ]


def is_within(reach, one, other):
    return (
        abs(one[3] - other[3]) <= reach.window
        and great_circle_km(*one[1:3], *other[1:3]) <= reach.radius_km
    )


def group_by_label(member_labels):
    members = defaultdict(list)
    for member, label in member_labels:
        members[label].append(member)
    return sorted(map(sorted, members.values()))


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        old_label, new_label = labels[src], labels[dst]
        if old_label != new_label:
            labels = {
                node: new_label if label == old_label else label
                for node, label in labels.items()
            }
    return group_by_label(labels.items())


def assert_clusters_are_exact(spark, points, reach, **options):
    edges = [
        (left[0], right[0])
        for left, right in combinations(points, 2)
        if is_within(reach, left, right)
    ]
    expected = brute_force_components([point[0] for point in points], edges)
    clustered_df = with_clusters(
        create_df(spark, POINT_SCHEMA, points), reach, **options
    )
    assert (
        group_by_label(collect_sorted_tuples(clustered_df.select("id", "cluster")))
        == expected
    )
    return expected


@pytest.mark.parametrize("strategy", ["broadcast", "shuffled", "split"])
@pytest.mark.parametrize(
    "reach",
    [
        SearchRadius(100, timedelta(hours=1)),
        SearchRadius(40, timedelta(0)),
        SearchRadius(9_000, timedelta(minutes=10)),
        SearchRadius(30_000, timedelta(minutes=10)),
    ],
)
def test_proximity_join_finds_each_pair_once(spark, monkeypatch, reach, strategy):
    if strategy != "broadcast":
        monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    if strategy == "split":
        monkeypatch.setattr(proximity, "ANCHORS_PER_SHARE", 2)
    rng = Random(3)
    anchors = generate_nearby_points(rng, 150, 1.5, 300)
    points = generate_nearby_points(rng, 500, 1.5, 300)
    expected = [
        (
            anchor[0],
            point[0],
            great_circle_km(*anchor[1:3], *point[1:3]),
            (point[3] - anchor[3]).total_seconds(),
        )
        for anchor in anchors
        for point in points
        if is_within(reach, anchor, point)
    ]
    pairs_df = proximity_join(
        create_df(spark, POINT_SCHEMA, anchors),
        create_df(spark, POINT_SCHEMA, points),
        reach,
    )
    assert len(expected) > 50
    assert_same_rows(
        pairs_df.select("anchor.id", "point.id", "distance_km", "gap_s").toDF(*"abcd"),
        expected,
    )


@pytest.mark.parametrize("anchors_per_share", [proximity.ANCHORS_PER_SHARE, 1])
def test_nearest_point_is_found_regardless_of_initial_search_window(
    spark, monkeypatch, anchors_per_share
):
    monkeypatch.setattr(proximity, "ANCHORS_PER_SHARE", anchors_per_share)
    rng = Random(10)
    reach = SearchRadius(25, timedelta(hours=3))
    anchors = generate_nearby_points(rng, 600, 0.4, 600)
    points = generate_nearby_points(rng, 120, 0.4, 600)
    expected = []
    for anchor in anchors:
        candidates = [
            (abs(point[3] - anchor[3]), point[3], point[0])
            for point in points
            if is_within(reach, anchor, point)
        ]
        expected += [(anchor[0], *min(candidates)[1:])] if candidates else []
    points_df = create_df(spark, POINT_SCHEMA, points).withColumnRenamed("id", "other")
    nearest_df = nearest_in_time(
        create_df(spark, POINT_SCHEMA, anchors), points_df, reach, "id", "other"
    )
    assert 100 < len(expected) < len(anchors)
    assert_same_rows(nearest_df.select("id", "at", "other"), expected)


def test_negative_search_radius_is_rejected():
    with pytest.raises(ValueError):
        SearchRadius(-1, timedelta(0))


def test_connected_components_of_graph_spanning_multiple_tasks(spark):
    rng = Random(4)
    nodes = rng.sample(range(-(10**15), 10**15), 400)
    chain_edges = list(zip(nodes[:150], nodes[1:150]))
    star_edges = [(nodes[150], leaf) for leaf in nodes[151:300]]
    edges = (
        chain_edges
        + star_edges
        + [tuple(rng.choices(nodes[300:], k=2)) for _ in range(60)]
    )
    node_labels = collect_sorted_tuples(
        connected_components(
            create_df(spark, "a bigint, b bigint", edges * 2), edges_per_task=80
        )
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert group_by_label(node_labels) == expected
    assert {label for _, label in node_labels} == {
        component[0] for component in expected
    }


def test_clusters_across_antimeridian_and_poles(spark):
    clusters = assert_clusters_are_exact(
        spark,
        generate_nearby_points(Random(7), 500, 1.2, 600),
        SearchRadius(50, timedelta(hours=1)),
    )
    assert 20 < len(clusters) < 400


def test_dense_cells_merge_only_when_connected_by_an_edge(spark):
    rng = Random(8)
    reach = SearchRadius(2, timedelta(hours=48))
    # Three dense groups, each just outside the search radius of the next, plus one point connecting the first two.
    locations = [
        random_point_near(rng, 10.0 + 0.0195 * group, 20.0, 0.0006)
        for group in range(3)
        for _ in range(120)
    ]
    points = [
        (i, *coords, at(minutes=i % 7))
        for i, coords in enumerate([*locations, (10.001, 20.0)])
    ]
    clusters = assert_clusters_are_exact(spark, points, reach, few=3)
    assert sorted(map(len, clusters)) == [120, 241]


def test_dense_cells_stay_separate_when_only_bounding_boxes_are_within_radius(spark):
    reach = SearchRadius(2, timedelta(hours=48))
    # Two parallel diagonal lines of points just over 2 km apart.
    locations = [
        (0.00005 * step + offset, 0.00005 * step - offset)
        for offset in (0, 0.0129)
        for step in range(100)
    ]
    points = [(i, *coords, at()) for i, coords in enumerate(locations)]
    assert len(assert_clusters_are_exact(spark, points, reach, few=20)) == 2


@pytest.mark.parametrize("limit", [lookups.MAX_BROADCAST_ROWS, 0])
def test_regions_are_broadcast_only_up_to_the_limit(spark, monkeypatch, capsys, limit):
    def contains(box, lat, lon):
        south, north, west, east = box[2:6]
        return south <= lat < north and (
            (lon >= west or lon < east) if west > east else west <= lon < east
        )

    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", limit)
    rng = Random(9)
    lats = [-90.0, -5.0, 0.0, 2.5, 5.0, 47.0, 90.0]
    lons = [-180.0, -175.0, 0.0, 1.0, 2.0, 177.0, 180.0]
    boxes = [
        (region_id, "", *rng.choices(lats, k=2), *rng.choices(lons, k=2), True)
        for region_id in range(40)
    ]
    locations = [(lat, lon) for lat in lats for lon in lons]
    expected = [
        (*coords, [box[0] for box in boxes if contains(box, *coords)])
        for coords in locations
    ]

    points_df = create_df(spark, "lat double, lon double", locations)
    regions_df = create_df(spark, "watch_region", boxes)
    assert_same_rows(with_region_ids(points_df, regions_df), expected)
    joined_df = join_regions(points_df, regions_df, "left")
    assert_same_rows(
        joined_df,
        [
            (lat, lon, region_id)
            for lat, lon, region_ids in expected
            for region_id in region_ids or [None]
        ],
    )
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit > 0)


@pytest.mark.parametrize(
    ("reach", "few_anchors", "broadcast_rows"),
    [
        (SearchRadius(100, timedelta(hours=1)), 1000, 10**6),
        (SearchRadius(100, timedelta(hours=1)), 0, 10**6),
        (SearchRadius(100, timedelta(hours=1)), 0, 0),
        (SearchRadius(60, timedelta(0)), 0, 10**6),
        (SearchRadius(9_000, timedelta(minutes=30)), 0, 10**6),
    ],
)
def test_nearby_summaries_match_brute_force(
    spark, monkeypatch, reach, few_anchors, broadcast_rows
):
    monkeypatch.setattr(nearby, "FEW_ANCHORS", few_anchors)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(proximity, "ANCHORS_PER_SHARE", 4)
    rng = Random(5)
    anchors = generate_nearby_points(rng, 60, 1.5, 300)
    points = [
        (point_id % 3 or None, *rest)
        for point_id, *rest in generate_nearby_points(rng, 4000, 1.5, 300) + anchors * 2
    ]
    gaps_by_key = defaultdict(list)
    for anchor in anchors:
        for point in filter(partial(is_within, reach, anchor), points):
            gaps_by_key[anchor[0], point[0]].append(
                abs(point[3] - anchor[3]).total_seconds()
            )
    fleets_df = create_df(spark, POINT_SCHEMA, points).withColumnRenamed("id", "fleet")
    grouped = nearby.summarise_nearby(
        create_df(spark, POINT_SCHEMA, anchors), fleets_df, reach
    ).groupBy("id", "fleet")
    expected = [(*key, len(gaps), min(gaps)) for key, gaps in gaps_by_key.items()]
    assert_same_rows(
        grouped.agg(F.sum("point_count"), F.min("nearest_gap_s")), expected
    )
