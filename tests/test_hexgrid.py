from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardlake import jobs
from hazardlake.functions.columns import union_all
from hazardlake.functions.hexgrid import MAX_RESOLUTION, hexagon, hexagon_centre
from hazardlake.plans.gold.observations import KINDS
from tests.support import (
    collect_dicts,
    create_df,
    great_circle_km,
    run_reference_sql,
    collect_sorted_tuples,
)

RESOLUTION = 3


@pytest.fixture(scope="module")
def cells(spark):
    """Return all cells at RESOLUTION with their point counts from a Fibonacci lattice that covers the globe evenly."""
    num_points = 400_000
    points_df = spark.range(num_points).select(
        F.degrees(F.asin((2 * F.col("id") + 1) / num_points - 1)).alias("lat"),
        (F.col("id") * 137.50776405003785 % 360 - 180).alias("lon"),
    )
    counts_df = (
        points_df.select(hexagon(RESOLUTION).alias("cell")).groupBy("cell").count()
    )
    cells_df = counts_df.select("*", hexagon_centre("cell").alias("centre"))
    cell_of_centre = hexagon(RESOLUTION, "centre.centre_lat", "centre.centre_lon")
    return collect_dicts(
        cells_df.select(
            "cell", "count", "centre.*", cell_of_centre.alias("cell_of_centre")
        )
    )


def test_grid_has_expected_cell_count(cells):
    assert len(cells) == 10 * 4**RESOLUTION + 2


def test_hexagons_are_nearly_equal_in_area(cells):
    hexagon_counts = sorted(cell["count"] for cell in cells)[12:]
    assert hexagon_counts[-1] / hexagon_counts[0] < 1.3


def test_all_but_twelve_cells_have_six_neighbours(cells):
    centres = [(cell["centre_lat"], cell["centre_lon"]) for cell in cells]
    distances = np.sort(
        [
            [great_circle_km(*centre_a, *centre_b) for centre_b in centres]
            for centre_a in centres
        ]
    )[:, 1:]
    neighbour_counts = (distances < 1.4 * distances[:, :1]).sum(axis=1)
    assert Counter(neighbour_counts.tolist()) == {5: 12, 6: len(cells) - 12}


def test_cell_centre_maps_to_same_cell(cells):
    assert all(cell["cell_of_centre"] == cell["cell"] for cell in cells)


def test_every_coarser_cell_shares_centre_with_finer_cell(spark, cells):
    centres_df = create_df(
        spark,
        "lat double, lon double",
        [(cell["centre_lat"], cell["centre_lon"]) for cell in cells],
    )
    centre_pairs = collect_sorted_tuples(
        centres_df.select(
            "*", F.inline(F.array(hexagon_centre(hexagon(RESOLUTION - 1))))
        )
    )
    assert (
        sum(great_circle_km(*pair) < 1e-6 for pair in centre_pairs)
        == 10 * 4 ** (RESOLUTION - 1) + 2
    )


@pytest.mark.parametrize("resolution", [1, MAX_RESOLUTION])
def test_equivalent_coordinates_map_to_same_cell(spark, resolution):
    points = [
        ("pole", 90.0, 0.0),
        ("pole", 90.0, 133.0),
        ("date line", 12.3, 180.0),
        ("date line", 12.3, -180.0),
    ]
    keyed_df = create_df(spark, "name string, lat double, lon double", points).select(
        "name", hexagon(resolution)
    )
    assert keyed_df.distinct().count() == 2


def test_rejects_resolution_above_maximum():
    with pytest.raises(ValueError):
        hexagon(MAX_RESOLUTION + 1)


def test_every_observation_is_near_its_hexagon_centre(spark, awkward_dir):
    keyed_rows = collect_dicts(jobs.hexagon_spatial_key(spark, awkward_dir))
    assert (
        len(keyed_rows) == run_reference_sql(awkward_dir, "all_observations").num_rows
    )
    assert (
        max(
            great_circle_km(
                row["lat"], row["lon"], row["centre_lat"], row["centre_lon"]
            )
            for row in keyed_rows
        )
        < 20
    )


def test_coverage_counts_observations_in_containing_hexagon_at_every_resolution(
    spark, awkward_dir
):
    coverage_rows = collect_dicts(jobs.hexagon_coverage(spark, awkward_dir))
    coverage_counts = Counter(
        {
            (cell["hexagon"], kind): cell[f"{kind}s"]
            for cell in coverage_rows
            for kind in KINDS
        }
    )
    keyed_rows = collect_dicts(
        union_all(
            jobs.hexagon_spatial_key(spark, awkward_dir, resolution=resolution)
            for resolution in range(4, 9)
        )
    )
    assert coverage_counts == Counter(
        (row["hexagon"], row["kind"]) for row in keyed_rows
    )
    parent_counts = Counter(
        (row["parent_hexagon"], row["kind"])
        for row in keyed_rows
        if row["resolution"] > 4
    )
    assert parent_counts == Counter(
        (row["hexagon"], row["kind"]) for row in keyed_rows if row["resolution"] < 8
    )
