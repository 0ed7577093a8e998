"""Generate small input tables by sampling from pools of edge-case values.

The pools are deliberately small to produce duplicate keys, tied timestamps and gaps exactly on thresholds.
All data is synthetic, including the API key and the corrupted payloads.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from random import Random
from xml.sax.saxutils import escape

from hazardlake.defaults import AS_OF, SAMPLE_API_KEY
from hazardlake.sources.inputs import FIRE_COLUMNS
from tests.support import HEADER

NAN, INFINITY = float("nan"), float("inf")
COORDINATES = [
    *[
        (10.0, 20.0),
        (10.01, 20.01),
        (10.3, 20.3),
        (10.5, 21.0),
        (15.0, 25.0),
        (-0.5, -0.5),
        (0.0, 0.0),
    ]
    * 2,
    *[
        (-17.0, 180.0),
        (-17.0, -180.0),
        (-17.005, 179.995),
        (-17.2, -179.8),
        (90.0, 0.0),
        (89.9, 170.0),
        (-90.0, 5.0),
    ],
    *[(91.0, 0.0), (None, 20.0), (NAN, 20.0), (10.0, INFINITY)],
]
FEEDS = ["FEED_A", "feed a.", "FEED_B", "x_feed_b", " \t", "F" * 300]
BATCH_IDS = ["run-1", "run-2", "run-3", "run 4/é", "..", ""]
DATES = ["2024-03-07", "2024-03-08", "2024-03-09", "2024-03-10"]
EDGE_CASE_DATES = [
    "2024-02-30",
    "2024-3-9",
    " 2024-03-09",
    "",
    "0001-02-01",
    "1582-10-10",
    "9999-12-01",
]
COMMON_METRICS = ["gauge_height", "discharge", "pressure"]


class RandomDataGenerator(Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def spelling(self, text):
        return self.mostly(text, text.swapcase(), f" {text}  ", f"\t{text}", " ", None)

    def moment(self, days=9, step_hours=1):
        steps = self.randrange(-2, days * 24 // step_hours)
        jitter = self.mostly(
            timedelta(0),
            timedelta(microseconds=1),
            timedelta(seconds=60),
            timedelta(seconds=-30),
        )
        return AS_OF - timedelta(hours=steps * step_hours) + jitter


def generate_edge_case_tables(seed=1):
    draw = RandomDataGenerator(seed)
    return {
        "ingest_runs": _generate_ingest_runs(draw),
        "fire_responses": _generate_fire_responses(draw),
        "raw_objects": _generate_object_listing(draw),
        "fire_bronze": _generate_bronze_rows(draw),
        "json_pages": _generate_json_pages(draw),
        "vessel_positions": _generate_landed_rows(
            draw, 900, _generate_position, "observed_at", days=4
        ),
        "quake_reports": _generate_landed_rows(
            draw, 150, _generate_quake, "event_ts", days=4, step_hours=24
        ),
        "station_readings": _generate_landed_rows(
            draw, 1500, _generate_reading, "observed_at", days=12, step_hours=3
        ),
        "disaster_updates": _generate_landed_rows(
            draw, 250, _generate_alert_update, "updated_at", days=3, step_hours=12
        ),
        "stream_messages": _generate_stream_messages(draw),
        "watch_region": _generate_regions(),
        "alert_rule_log": _generate_rules(draw),
        "landed_files": _generate_uploads(draw),
    }


def _generate_position(draw, moment):
    lat, lon = draw.choice(COORDINATES)
    return {
        "vessel_id": draw.spelling(
            draw.choice(["V1", "V1", "V1", "V2", "V3", "Vé", f"V{draw.randrange(40)}"])
        ),
        "vessel_name": draw.mostly(None, " Alba ", "alba", " "),
        "observed_at": moment,
        "lat": lat,
        "lon": lon,
        "speed_knots": draw.mostly(float(draw.randrange(20)), None, NAN, -INFINITY),
    }


def _generate_quake(draw, moment):
    lat, lon = draw.choice(COORDINATES)
    return {
        "event_id": draw.spelling(f"Q{draw.randrange(70)}"),
        "event_ts": moment,
        "lat": lat,
        "lon": lon,
        "magnitude": draw.mostly(
            draw.choice([3.9, 4.4, 4.9, 5.0, 5.4]), None, NAN, -1.0
        ),
        "depth_km": draw.mostly(10.0, None, INFINITY),
    }


def _generate_reading(draw, moment):
    station = draw.randrange(4)
    lat, lon = draw.mostly(COORDINATES[station * 5], *COORDINATES)
    value = "2.5" if station == 3 else draw.choice(["1.8", "2", "2.7", "3.0", "3.5"])
    return {
        "station_id": draw.spelling(f"S{station}"),
        "station_name": draw.spelling("Old Bridge"),
        "metric": draw.spelling(
            draw.mostly(draw.choice(COMMON_METRICS), "wave_height", "x")
        ),
        "observed_at": moment,
        "value_text": draw.mostly(
            value,
            "-999999",
            "-999999.0",
            ".",
            "NaN",
            "1e3",
            " 40 ",
            "0",
            "-1",
            "2\n",
            None,
        ),
        "lat": lat,
        "lon": lon,
    }


def _generate_alert_update(draw, moment):
    quake = _generate_quake(draw, draw.mostly(draw.moment(days=4, step_hours=24), None))
    return {
        **{
            name: quake[name]
            for name in ("event_id", "event_ts", "lat", "lon", "magnitude")
        },
        "event_type": draw.spelling(draw.choice(["earthquake", "earthquake", "flood"])),
        "alert_level": draw.spelling(
            draw.mostly(draw.choice(["Green", "Orange", "Red"]), "Amber")
        ),
        "updated_at": moment,
        "country": draw.spelling("Ruritania"),
        "is_active": draw.mostly(True, False, None),
        "summary": draw.spelling("Wind & rain <ü>\nahead"),
    }


def _generate_landed_rows(draw, count, row_factory, time_column, **time_kwargs):
    rows = []
    for message_id in range(count):
        row = row_factory(draw, draw.moment(**time_kwargs))
        delay = timedelta(hours=draw.mostly(draw.choice([0, 1, 24, 25]), -1))
        row |= {"message_id": message_id, "arrived_at": row[time_column] + delay}
        rows += [row | draw.mostly({}, {}, {}, {time_column: None})] * draw.mostly(
            1, 2, 3
        )
    draw.shuffle(rows)
    return rows


def _generate_stream_messages(draw):
    def serialize_value(value):
        if isinstance(value, datetime):
            offset_timestamp = value.astimezone(
                timezone(timedelta(hours=-3, minutes=-30))
            ).isoformat()
            return draw.mostly(
                value.isoformat().replace("+00:00", "Z"),
                offset_timestamp,
                offset_timestamp,
                "2024-03-11 01:00:00",
                5,
            )
        return "north" if value in (INFINITY, -INFINITY) or value != value else value

    row_factories = {
        "vessel_positions": _generate_position,
        "earthquakes": _generate_quake,
        "water_gauges": _generate_reading,
        "ocean_buoys": _generate_reading,
        "disaster_alerts": _generate_alert_update,
    }
    rows = []
    for message_id in range(5000, 5700):
        source = draw.choice(list(row_factories))
        arrived_at = AS_OF + timedelta(
            minutes=15 * draw.randrange(96), microseconds=draw.mostly(0, 1)
        )
        event_time = arrived_at.replace(minute=0, microsecond=0) - timedelta(
            hours=draw.mostly(draw.randrange(3), -1, 24, 60)
        )
        fields = {
            name: serialize_value(value)
            for name, value in row_factories[source](draw, event_time).items()
        }
        if source == "disaster_alerts":
            fields["event_id"] = draw.spelling(f"D{draw.randrange(4)}")
            texts = {
                name: value if isinstance(value, str) else json.dumps(value)
                for name, value in fields.items()
            }
            children = (
                f"<{name}>{escape(text)}</{name}>"
                for name, text in texts.items()
                if text != "null"
            )
            payload = f"<item>{''.join(children)}</item>"
        else:
            payload = json.dumps(
                fields
                | draw.mostly(
                    {}, {"lat": "10.0"}, {"value_text": 2}, {"relay": {"lat": 1}}
                )
            )
        payload = draw.mostly(
            payload,
            payload[:-3],
            payload + "x",
            f" {payload}\n",
            "",
            " ",
            None,
            "[1]",
            "{}",
        )
        row = (
            message_id,
            arrived_at,
            draw.mostly(source, source, source.title(), "unknown", None),
            payload,
        )
        rows += [row] * draw.mostly(1, 2)
    draw.shuffle(rows)
    return rows


def _generate_detection(draw):
    lat, lon = draw.choice(COORDINATES)
    return [
        draw.mostly(str(lat), f"{lat}0", f" {lat} ", "-0.0"),
        str(lon),
        draw.mostly(str(draw.randrange(300, 360)), "1d", "9" * 400),
        *("0.4", "0.5"),
        draw.mostly(
            draw.choice([*DATES, "2024-03-03", "2024-03-11"]), *EDGE_CASE_DATES
        ),
        draw.mostly(
            draw.choice(["0", "7", "0007", "2359"]), "2400", "60", "12345", "-1", " 7"
        ),
        draw.spelling(draw.mostly(draw.choice(["N", "N20", "N21"]), "T")),
        draw.mostly("VIIRS", " ", 'a, "b"\r\nc'),
        draw.spelling(draw.choice("lnh")),
        *("2.0NRT", "290.2"),
        draw.mostly(draw.choice(["1.5", "1.50", "12"]), ".", "NaN", "-0.1", "-0", None),
        draw.spelling(draw.choice("DN")),
    ]


def _generate_file_key(draw):
    name = f"{draw.choice(['feed_a', 'x_feed_b', 'FEED_B', ''])}_{draw.mostly(DATES[0], DATES[1], '2024-02-30')}"
    return f"api/active_fires/ingest_date=2024-03-10/old-{draw.randrange(5)}/{name}.{draw.mostly('csv', 'csv.tmp')}"


def _generate_bronze_rows(draw):
    rows = []
    for _ in range(600):
        batch_index = draw.randrange(6)
        loaded_at = datetime(2024, 3, 2 + 2 * batch_index, tzinfo=UTC)
        lineage = (
            draw.choice(["FEED_A", "FEED_B"]),
            f"old-{batch_index}",
            loaded_at,
            _generate_file_key(draw),
            "active_fires",
        )
        rows += [
            (*_generate_detection(draw), *lineage, loaded_at.date())
        ] * draw.mostly(1, 2)
    return rows


def _generate_object_listing(draw):
    quarantine_prefix = "quarantine/stream/active_fires/ingest_date=2024-03-10"
    keys = {_generate_file_key(draw) for _ in range(30)} | {
        f"{quarantine_prefix}/{suffix}" for suffix in ("old-1/a", "lost/a", "b/c/d")
    }
    metadata_options = [
        None,
        [],
        *([("row_count", count)] for count in ("28", "29", "0", "-1", " 3", "1" * 19)),
    ]
    return [
        (
            key,
            draw.randrange(99),
            "etag",
            draw.moment(1, 12),
            draw.choice(metadata_options),
        )
        for key in sorted(keys)
    ]


def _generate_ingest_runs(draw):
    def generate_feed_result():
        errors = draw.choice(
            [
                None,
                [],
                [None, f"{SAMPLE_API_KEY}{SAMPLE_API_KEY} refused", "fakexkey+42"],
            ]
        )
        counts = (
            draw.choice([0, 1, 200, None]),
            draw.mostly(0, 1, None),
            draw.mostly(0, 2),
        )
        field_names = (
            "data_id",
            "written_count",
            "quarantined_count",
            "error_count",
            "errors",
        )
        return draw.mostly(
            dict(
                zip(
                    field_names,
                    (draw.choice([*FEEDS[:3], None]), *counts, errors),
                    strict=True,
                )
            ),
            None,
        )

    def generate_past_run(index):
        started_at = draw.moment(1, 12)
        finished_at = draw.mostly(draw.moment(), None)
        return (
            f"old-{index}",
            started_at,
            finished_at,
            0,
            [generate_feed_result() for _ in range(index % 4)],
        )

    backfill_days = [None, 7, 99, 3, 2, -1, 1]
    return [generate_past_run(index) for index in range(1, 25)] + [
        (batch_id, AS_OF + timedelta(hours=draw.choice([0, 24])), None, days, None)
        for batch_id, days in zip([*BATCH_IDS, "no-feeds"], backfill_days, strict=True)
    ]


def _generate_csv_body(draw):
    def quote_field(field):
        field = field or ""
        needs_quotes = any(char in field for char in ',"\n') or draw.random() < 0.05
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    header = draw.mostly(
        HEADER,
        HEADER.replace("scan", '"scan"'),
        HEADER + ",x",
        ",".join(FIRE_COLUMNS[::-1]),
        "",
    )
    lines = [
        header,
        *(
            ",".join(map(quote_field, _generate_detection(draw)))
            for _ in range(draw.randrange(4))
        ),
    ]
    newline = draw.choice(["\n", "\r\n", "\r"])
    text = (
        draw.mostly("", "\ufeff")
        + newline.join(lines)
        + draw.mostly(draw.choice(["", newline]), newline * 2, f'{newline}1,"2')
    )
    invalid_bodies = [
        None,
        b"",
        b"\xef\xbb\xbf",
        text.encode("utf-16"),
        f"Bad {SAMPLE_API_KEY}".encode(),
    ]
    return draw.mostly(text.encode(), *invalid_bodies)


def _generate_fire_responses(draw):
    calls = []
    for batch_id in [*BATCH_IDS, "old-1", "unlogged"]:
        for feed in FEEDS:
            for _ in range(draw.mostly(1, 0, 2)):
                window = f"{feed},{draw.choice(['2024-01-01', '2024-01-01', *DATES])},{draw.choice(DATES[2:])}"
                line = draw.mostly(
                    window, window + "\n\n", "x" + window, window[:-1], ""
                )
                text = f"data_id,min_date,max_date\n{line}"
                calls.append(
                    (
                        batch_id,
                        "availability",
                        feed,
                        None,
                        None,
                        draw.mostly(text, text.upper()).encode(),
                    )
                )
            for day in [*DATES, draw.choice([*DATES, "20240309", "", None])]:
                calls.append(
                    (
                        batch_id,
                        "area",
                        feed,
                        day,
                        draw.mostly(1, 0, 5, 6, None),
                        _generate_csv_body(draw),
                    )
                )
    draw.shuffle(calls)
    return [
        (index, *call[:-1], *_generate_response_metadata(draw), call[-1])
        for index, call in enumerate(calls)
    ]


def _generate_uploads(draw):
    def generate_key():
        ingest_date, file_date = (
            draw.mostly(DATES[-1], *EDGE_CASE_DATES) for _ in range(2)
        )
        batch_id = draw.choice([*BATCH_IDS, "a+b %20", "_hidden", "12:30"])
        feed = draw.mostly("feed_a", "_x_", "Feed", "")
        key = f"api/active_fires/ingest_date={ingest_date}/{batch_id}/{feed}_{file_date}.csv"
        return draw.mostly(
            key,
            _generate_file_key(draw),
            _generate_file_key(draw),
            f"{key}.tmp",
            "/elsewhere/",
            "",
        )

    return [
        (upload_id, generate_key(), draw.moment(), _generate_csv_body(draw), None)
        for upload_id in draw.sample(range(120), 120)
    ]


def _generate_response_metadata(draw):
    url = f"https://source.example/{draw.mostly(SAMPLE_API_KEY, 'open')}"
    return (
        url,
        draw.moment(days=2, step_hours=12),
        draw.mostly(200, 500, None),
        draw.mostly(draw.randrange(9), None),
    )


def _generate_json_pages(draw):
    def generate_record():
        return {
            "date": draw.mostly(draw.choice(DATES), "2024-13-01", "0000-01-01"),
            "country_id": draw.choice(["X1", "x1", ""]),
            "year": draw.mostly(draw.choice(["2020", "2021"]), "0000", "20x0", "20200"),
            **draw.choice([{}, {"note": 'é "q"\n'}, {"note": None}]),
            **draw.mostly(
                {
                    "value": draw.choice(
                        ["1.5", " 2", ".", "n/a", 3, 2.25, True, None, [1]]
                    )
                },
                {},
            ),
        }

    metadata_options = [
        None,
        [],
        [("Page", "x"), ("a-b", "1"), ("A", "2"), ("a", None), (None, "3"), ("a", "4")],
    ]
    pages = []
    for index in range(90):
        records = [generate_record() for _ in range(draw.randrange(4))] + draw.mostly(
            [], [7], [{"date": 1, "year": "2020"}]
        )
        body = json.dumps(
            {"records": records} | draw.mostly({}, {"error": None}, {"records": {}})
        )
        call = (
            index,
            draw.mostly(
                draw.choice(["economic_series", "country_indicators"]), "other"
            ),
            draw.mostly("pages-1", "pages-2", " "),
            draw.mostly(draw.choice(["GDP", "gdp", "._GDP"]), "a b/año", "\n"),
            draw.mostly(draw.randrange(3), None, -1, 12345),
        )
        pages.append(
            (
                *call,
                *_generate_response_metadata(draw),
                draw.mostly(body, body[:-1], body + "]", None, "[]"),
                draw.choice(metadata_options),
            )
        )
    return pages


def _generate_regions():
    return [
        (1, "Delta", 10.0, 15.0, 20.0, 25.0, True),
        (2, "Delta", 0.0, 10.5, 0.0, 21.0, True),
        (3, None, -20.0, -10.0, 179.0, -179.9, True),
        (4, "Arctic", 80.0, 91.0, -180.0, 180.0, True),
        (5, "Nearly all the way", -30.0, 12.0, 20.2, 20.1, True),
        (6, "Paused", -90.0, 90.0, -180.0, 180.0, False),
        (7, "Upside down", 20.0, 0.0, 0.0, 30.0, True),
        (8, "Open", None, 90.0, -180.0, 180.0, True),
        (9, "Endless", -90.0, INFINITY, NAN, 180.0, True),
        (10, "unassigned", -17.1, -16.0, 170.0, 180.0, True),
    ]


def _generate_rules(draw):
    metrics = [
        "gauge_height",
        "gauge_height",
        "discharge",
        "pressure",
        "gauge_rise",
        "buoy_z",
    ]
    rows = []
    for version in range(120):
        row = (
            draw.randrange(50),
            version,
            draw.moment(days=12, step_hours=24),
            draw.choice([None, 1, 2, 3, 5, 6, 99]),
            draw.choice([None, None, " ", "s0", "S1 ", "S3", "S9"]),
            draw.spelling(draw.choice(metrics)),
            draw.mostly(draw.choice([1.2, 2.7, 3.0, 3.5]), None, NAN, 0.1),
            draw.spelling(
                draw.mostly(draw.choice(["above", "above", "below"]), "sideways")
            ),
            draw.mostly(True, False, None),
            draw.mostly(False, True),
        )
        rows += [row] * draw.mostly(1, 2)
    return rows
