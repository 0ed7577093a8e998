"""Test helpers for building small tables and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazardlake import crosscheck
from hazardlake.sources.inputs import FIRE_COLUMNS, SCHEMAS

START = datetime(2024, 3, 1, tzinfo=UTC)
HEADER = ",".join(FIRE_COLUMNS)
DETECTION = "10.5,20.5,330.1,0.4,0.5,2024-03-07,7,N20,VIIRS,n,2.0NRT,290.2,5.5,D"


def at(**offset):
    return START + timedelta(**offset)


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples, or dicts that may omit nulls. `schema` is an input table name or DDL string."""
    fields = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_inputs(data_dir, **rows_by_table):
    """Write the input tables and return their directory. Tables default to empty; pass None to skip one."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        if (rows := rows_by_table.get(name, [])) is not None:
            pq.write_table(create_arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)


def make_json_message(number, hours, source, **fields):
    """Build a JSON stream message that arrives `hours` hours after START."""
    payload = json.dumps(
        {"lat": 1.0, "lon": 179.9} | fields, default=datetime.isoformat
    )
    return number, at(hours=hours), source, payload


def make_xml_alert_message(number, hours, **fields):
    """Build an XML disaster alert message that arrives `hours` hours after START."""
    serialized = {
        name: value.isoformat() if isinstance(value, datetime) else value
        for name, value in fields.items()
    }
    children = "".join(
        f"<{name}>{text}</{name}>"
        for name, text in ({"lat": 0, "lon": 0} | serialized).items()
    )
    return number, at(hours=hours), "disaster_alerts", f"<item>{children}</item>"


def collect_dicts(result):
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def collect_sorted_tuples(result):
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(tuple(row.values()) for row in collect_dicts(result))


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate an expression over a `value` column holding `values` and return the results in input order."""
    df = create_df(spark, f"place int, value {data_type}", enumerate(values)).select(
        "place", expression.alias("result")
    )
    return [
        row["result"] for row in sorted(collect_dicts(df), key=lambda row: row["place"])
    ]


def run_reference_sql(data_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(crosscheck.build_query(name)).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a float tolerance for differences in summation order."""
    actual, expected = (
        _sort_rows(rows) if isinstance(rows, list) else collect_sorted_tuples(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def great_circle_km(lat_a, lon_a, lat_b, lon_b):
    """Compute the great-circle distance from the chord length, independently of the library's formula."""

    def to_unit_vector(lat, lon):
        lat_rad = math.radians(lat)
        lon_rad = math.radians(lon)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371.0088
        * math.asin(
            min(
                1,
                math.dist(to_unit_vector(lat_a, lon_a), to_unit_vector(lat_b, lon_b))
                / 2,
            )
        )
    )


def random_point_near(rng, lat, lon, degrees):
    """Return a random point near (lat, lon), with latitude clamped and longitude wrapped."""
    new_lat = min(90.0, max(-90.0, lat + rng.uniform(-degrees, degrees)))
    new_lon = lon + rng.uniform(-degrees, degrees) / max(
        math.cos(math.radians(new_lat)), 1e-4
    )
    return new_lat, (new_lon + 180) % 360 - 180


def stored_files(lake):
    """Return the contents of each file in the raw store by object key."""
    root = Path(lake.path, "raw")
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def _sort_rows(rows):
    def normalize(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(normalize, row)) for row in rows), key=sort_key)


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-8)
    return one == other
