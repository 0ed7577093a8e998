"""A hierarchical global grid of approximately equal-area hexagons.

Each edge of an icosahedron is subdivided into 2**resolution steps, forming a triangular lattice on its
faces. A cell is the Voronoi region of a lattice point: a hexagon, or a pentagon at the twelve
vertices. Positions on a face are barycentric coordinates based on spherical area, which keeps cell sizes even.

A cell centre is also a centre at every finer resolution, but hexagons do not nest: most finer cells
cross a coarser cell's boundary. Compute a point's coarser cell from its coordinates, not from its finer cell.

A cell id encodes the resolution and the steps towards up to three vertices. Vertices with zero
steps are omitted, so a cell on an edge gets the same id from both adjacent faces.

The geometry runs in Arrow UDFs. The equivalent built-in expressions generate methods too large for
the JVM to JIT-compile, and are many times slower.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.functions.columns import ColumnLike

MAX_RESOLUTION = 14

_STEP_BITS = MAX_RESOLUTION + 1
_CODE_BITS = _STEP_BITS + 4
_CODE_SHIFTS = np.arange(3) * _CODE_BITS

_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2
_VERTICES = np.array(
    [
        np.roll([0, short, long], shift)
        for short in (-1, 1)
        for long in (-_GOLDEN_RATIO, _GOLDEN_RATIO)
        for shift in range(3)
    ]
) / math.hypot(1, _GOLDEN_RATIO)
# For one face on the unit sphere: the cosine between two vertices, the triple product of all three, and the area.
_COSINE = 1 / math.sqrt(5)
_VOLUME = math.sqrt(1 - 3 * _COSINE**2 + 2 * _COSINE**3)
_FACE_AREA = math.pi / 5

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def hexagon(
    resolution: int, lat: ColumnLike = "lat", lon: ColumnLike = "lon"
) -> Column:
    """Map valid coordinates to a cell id. There are 10 * 4**resolution + 2 cells, ~7,700 km / 2**resolution apart."""
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(f"The resolution must be between 0 and {MAX_RESOLUTION}")

    @F.arrow_udf("bigint")
    def compute_cell_ids(lats: pa.Array, lons: pa.Array) -> pa.Array:
        return pa.array(
            _coordinates_to_cells(np.radians(lats), np.radians(lons), resolution)
        )

    return compute_cell_ids(lat, lon)


def hexagon_centre(cell_id: ColumnLike) -> Column:
    """Return the cell's centre as a struct of `centre_lat` and `centre_lon`."""

    @F.arrow_udf("centre_lat double, centre_lon double")
    def compute_centres(cell_ids: pa.Array) -> pa.Array:
        resolutions, vertex_ids, steps = _unpack_cell_ids(cell_ids.to_numpy())
        tangents = np.tan(steps / 2.0 ** resolutions[:, None] * _FACE_AREA / 2)
        x, y, z = np.einsum(
            "nc,nca->an",
            tangents / (_VOLUME + tangents * (1 - _COSINE)),
            _VERTICES[vertex_ids],
        )
        angles = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
        return pa.StructArray.from_arrays(
            list(angles), names=["centre_lat", "centre_lon"]
        )

    return compute_centres(cell_id)


def _coordinates_to_cells(
    lat_rad: np.ndarray, lon_rad: np.ndarray, resolution: int
) -> np.ndarray:
    points = np.stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ],
        axis=1,
    )
    dot_products = np.einsum("na,ca->nc", points, _VERTICES)
    # The three nearest vertices define the face that contains the point.
    vertex_ids = np.argsort(-dot_products, axis=1, kind="stable")[:, :3]
    cosines = np.take_along_axis(dot_products, vertex_ids, axis=1)
    cosine_sum = cosines.sum(axis=1, keepdims=True)
    # A vertex's barycentric weight is the area fraction of the triangle formed by the point and the opposite edge.
    volumes = (
        _VOLUME * (cosines - cosine_sum * _COSINE / (1 + 2 * _COSINE)) / (1 - _COSINE)
    )
    exact_steps = (
        2
        * np.arctan2(volumes, 1 + _COSINE + cosine_sum - cosines)
        / _FACE_AREA
        * 2**resolution
    )
    steps = np.rint(exact_steps).astype(np.int64)
    # Rounded steps must still sum to 2**resolution, so adjust the coordinate with the largest rounding error.
    steps[
        np.arange(len(steps)), np.abs(steps - exact_steps).argmax(axis=1)
    ] += 2**resolution - steps.sum(axis=1)
    return _pack_cell_ids(np.int64(resolution), vertex_ids, steps)


def _pack_cell_ids(
    resolutions: np.ndarray, vertex_ids: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    codes = np.sort(np.where(steps > 0, (vertex_ids << _STEP_BITS) + steps, 0), axis=1)
    return (resolutions << 3 * _CODE_BITS) + (codes << _CODE_SHIFTS).sum(axis=1)


def _unpack_cell_ids(cell_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = (cell_ids[:, None] >> _CODE_SHIFTS) % (1 << _CODE_BITS)
    return cell_ids >> 3 * _CODE_BITS, codes >> _STEP_BITS, codes % (1 << _STEP_BITS)
