"""Test the business jobs on small inputs with hand-computed results, covering boundaries, ties and revisions.

Hours are offsets from 1 March, so the reports' as-of time is hour 240. On the equator 0.899 degrees is 99.96 km and
0.9 is 100.08 km; 2.248 degrees is 249.97 km and 2.249 is 250.08 km.
"""

from datetime import date
from itertools import count

import pytest

from hazardlake import jobs
from tests.support import assert_same_rows, at, write_inputs

ONE_SECOND_IN_HOURS = 1 / 3600
ID_COUNTER = count()
REGION_BOUNDING_BOXES = [
    (1, "Delta", 0.0, 10.0, 0.0, 10.0, True),
    (2, "Delta", 5.0, 20.0, 170.0, 5.0, True),
]


def timestamp_at_hour(hours):
    return None if hours is None else at(hours=hours)


def make_landed_row(*fields):
    """Build a landed row with an increasing message ID, so rows created later count as newer."""
    return next(ID_COUNTER), timestamp_at_hour(999), *fields


def make_position(vessel_id, hours, lon, lat=0.0, name=None):
    return make_landed_row(vessel_id, name, timestamp_at_hour(hours), lat, lon, None)


def make_quake(event_id, hours, lon, magnitude):
    return make_landed_row(
        event_id, timestamp_at_hour(hours), 0.0, lon, magnitude, None
    )


def make_reading(station_id, metric, hours, value, lon=0.0, name=None):
    return make_landed_row(
        station_id, name, metric, timestamp_at_hour(hours), str(value), 0.0, lon
    )


def update(
    event_id,
    level,
    hours,
    onset=None,
    lon=0.0,
    magnitude=None,
    kind="earthquake",
    active=True,
    lat=0.0,
):
    return make_landed_row(
        event_id,
        kind,
        level,
        timestamp_at_hour(onset),
        timestamp_at_hour(hours),
        lat,
        lon,
        None,
        magnitude,
        active,
        None,
    )


def make_detection(
    lat, lon, day, acq_time="0", power="1", satellite="N", confidence="n", loaded=0
):
    fields = (
        lat,
        lon,
        330,
        0.4,
        0.5,
        f"2024-03-{day:02d}",
        acq_time,
        satellite,
        "VIIRS",
        confidence,
        2,
        290,
        power,
        "D",
    )
    return (
        *map(str, fields),
        "FEED",
        "batch",
        timestamp_at_hour(loaded),
        "file",
        "active_fires",
        date(2024, 3, 1),
    )


def make_rule(
    rule_id,
    metric,
    threshold,
    station_id=None,
    region=None,
    hours=0,
    direction="above",
    active=True,
    deleted=False,
):
    return (
        rule_id,
        next(ID_COUNTER),
        timestamp_at_hour(hours),
        region,
        station_id,
        metric,
        threshold,
        direction,
        active,
        deleted,
    )


@pytest.fixture
def expect(spark, tmp_path):
    def assert_job_output(job, columns, expected, **tables):
        assert_same_rows(
            job(spark, write_inputs(tmp_path, **tables)).select(columns.split()),
            expected,
        )

    return assert_job_output


def test_quake_vessel_exposure(expect):
    quakes = [
        make_quake("A", 240, 0.0, 5.0),
        make_quake("OLD", 168, 180.0, 6.0),
        make_quake("ALONE", 168 + ONE_SECOND_IN_HOURS, 90.0, 6.0),
    ]
    excluded_quakes = [
        make_quake("REVISED", 200, 0.0, 7.0),
        make_quake("REVISED", 200, 0.0, 4.99),
        make_quake("UNKNOWN", 200, 0.0, None),
    ]
    nearby_positions = [
        make_position("V", 239, 0.899),
        make_position("V", 240.5, 0.0),
        make_position("W", 241, 0.0),
        make_position("X", 168, -179.5),
    ]
    out_of_range_positions = [
        make_position("Y", 240, 0.9),
        make_position("Y", 241 + ONE_SECOND_IN_HOURS, 0.0),
    ]
    revised_positions = [make_position("Z", 240, 0.0), make_position("Z", 240, 50.0)]
    expect(
        jobs.quake_vessel_exposure,
        "event_id is_recent position_count vessel_count nearest_gap_s",
        [
            ("A", True, 3, 2, 1800.0),
            ("OLD", False, 1, 1, 0.0),
            ("ALONE", True, 0, 0, None),
        ],
        quake_reports=quakes + excluded_quakes,
        vessel_positions=nearby_positions * 2
        + out_of_range_positions
        + revised_positions,
    )


def test_buoy_anomalies(expect):
    def make_series(
        station_id, last_value, start_hour=0, baseline_values=(9, 9, 10, 11, 11)
    ):
        """Build a series whose default baseline (mean 10, stddev 1) starts exactly a week before the last value."""
        baseline_readings = (
            make_reading(station_id, "pressure", start_hour + offset, value)
            for offset, value in enumerate(baseline_values)
        )
        return [
            *baseline_readings,
            make_reading(station_id, "pressure", 168, last_value),
        ]

    unflagged_readings = [
        *make_series("SHORT", 99, start_hour=-ONE_SECOND_IN_HOURS),
        *make_series("FLAT", 99, baseline_values=[10] * 5),
        *make_series("MILD", 12.99),
    ]
    z_score_rules = [
        make_rule(1, "buoy_z", 2.0, "strict"),
        make_rule(2, "buoy_z", 9.0, "STRICT"),
        make_rule(3, "buoy_z", 5.0, "LAX"),
    ]
    expect(
        jobs.buoy_anomalies,
        "station_id baseline_mean z_score z_limit vessel_ids",
        [("AT", 10.0, -3.0, 3.0, ["V", "W"]), ("STRICT", 10.0, 2.0, 2.0, ["V", "W"])],
        station_readings=[
            *make_series("AT", 7),
            *make_series("STRICT", 12),
            *make_series("LAX", 14),
            *unflagged_readings,
        ],
        alert_rule_log=z_score_rules,
        vessel_positions=[
            make_position("W", 167, 0.899),
            make_position("V", 169, 0.0),
            make_position("X", 168, 0.9),
        ],
    )


def test_gauge_flood_status(expect):
    heights = {"ABOVE": 10, "NEAR": 9, "RISING": 8, "CALM": 7.9, "OUTSIDE": 50}
    readings = [
        make_reading(
            station_id,
            "gauge_height",
            hours,
            value,
            lon=10.0 if station_id == "OUTSIDE" else 0.0,
        )
        for station_id, height in heights.items()
        for hours, value in (
            (234 - ONE_SECOND_IN_HOURS, 0),
            (234, 5),
            (240, height),
            (240 + ONE_SECOND_IN_HOURS, 99),
        )
    ]
    rules = [
        make_rule(1, "gauge_height", 10.0, region=1),
        make_rule(2, "gauge_height", 12.0, "ABOVE"),
    ]
    ignored_rules = [
        make_rule(4, "gauge_height", 1.0, direction="below"),
        make_rule(5, "gauge_height", 1.0, active=False),
    ]
    expect(
        jobs.gauge_flood_status,
        "station_id discharge margin flood_status",
        [
            ("ABOVE", 70.0, 0.0, "above"),
            ("NEAR", None, -1.0, "near"),
            ("RISING", None, -2.0, "rising_fast"),
            ("CALM", None, -2.1, "normal"),
            ("OUTSIDE", None, None, "no_rule"),
        ],
        station_readings=[
            *readings,
            make_reading("ABOVE", "discharge", 1, 70),
            make_reading("ABOVE", "discharge", 2, -999999),
        ],
        alert_rule_log=[*rules, make_rule(3, "gauge_rise", 0.5), *ignored_rules],
        watch_region=REGION_BOUNDING_BOXES,
    )


FIRE_DETECTIONS = [
    make_detection(5, 0, 7, power="2"),
    make_detection(0, 0, 8, power="9"),
    make_detection(0, 0, 8, power="4", loaded=1),
    make_detection(1, 1, 8, power=".", satellite="N20", confidence="h"),
    make_detection(10, 10, 10, "2359"),
    make_detection(1, 1, 11, power="."),
]


def test_fire_activity(expect):
    expect(
        jobs.fire_activity,
        "region_id activity_date detections high_confidence satellite_count frp_mean"
        " change_from_previous_day is_active",
        [
            (1, date(2024, 3, 7), 1, 0, 1, 2.0, 1, False),
            (2, date(2024, 3, 7), 1, 0, 1, 2.0, 1, False),
            (1, date(2024, 3, 8), 2, 1, 2, 4.0, 1, True),
            (None, date(2024, 3, 10), 1, 0, 1, 1.0, 1, True),
            (1, date(2024, 3, 11), 1, 0, 1, None, 1, False),
        ],
        fire_bronze=FIRE_DETECTIONS,
        watch_region=REGION_BOUNDING_BOXES,
    )


def test_fire_star_schema(expect):
    expect(
        jobs.fire_star_schema,
        "region_id region_name satellite fact_rows frp_sum frp_max",
        [
            (1, "Delta", "N", 2, 6.0, 4.0),
            (1, "Delta", "N20", 1, None, None),
            (2, "Delta", "N", 1, 2.0, 2.0),
            (None, "unassigned", "N", 1, 1.0, 1.0),
        ],
        fire_bronze=FIRE_DETECTIONS[:-1],
        watch_region=REGION_BOUNDING_BOXES,
    )


def test_disaster_corroboration(expect):
    serious_updates = [
        update("D", "orange", 238, 24, magnitude=4.4),
        update("D", "green", 240 + ONE_SECOND_IN_HOURS),
    ]
    resolved_updates = [
        update("EASED", "red", 1),
        update("EASED", "green", 2),
        update("OVER", "red", 1, active=False),
    ]
    unmatched_quakes = [
        make_quake("FAR", 24, 0.9, 4.4),
        make_quake("LATE", 24 + 61 * ONE_SECOND_IN_HOURS, 0.0, 4.4),
        make_quake("VAGUE", 24, 0.0, None),
    ]
    gauge_readings = [
        make_reading("G", "discharge", 48, 1),
        make_reading("G", "discharge", 9, "."),
    ]
    expect(
        jobs.disaster_corroboration,
        "event_id hours_since_update same_quake_count quake_count fire_count gauge_count buoy_count vessel_count",
        [("D", 2.0, 1, 3, 1, 1, 0, 1), ("E", 0.0, 0, 0, 0, 0, 1, 0)],
        disaster_updates=[*serious_updates, update("E", "red", 240), *resolved_updates],
        quake_reports=[
            make_quake("SAME", 24 + 60 * ONE_SECOND_IN_HOURS, 0.899, 3.9),
            *unmatched_quakes,
        ],
        fire_bronze=[
            make_detection(0, 2.248, 1),
            make_detection(0, 2.249, 2),
            make_detection(0, 0, 3, "1"),
        ],
        station_readings=[*gauge_readings, make_reading("B", "pressure", 216, 1)],
        vessel_positions=[
            make_position("V", 0, 0.0),
            make_position("V", 1, 0.0),
            make_position("W", 1, 0.0),
            make_position("W", 1, 3.0),
        ],
    )


def test_event_reconciliation_merges_only_mutual_best_matches(expect):
    # Q1 and Q2 are equally close to D1, and Q1 wins the tie-break on ID. Q2 stays unmatched as it ranks D1 above D2.
    expect(
        jobs.event_reconciliation,
        "quake_id disaster_id origin magnitude",
        [
            ("Q1", "D1", "both", 5.0),
            ("Q2", None, "catalogue", 5.0),
            (None, "D2", "alerts", 5.0),
            (None, "D3", "alerts", None),
        ],
        quake_reports=[
            make_quake("Q1", 0, 0.0, 5.0),
            make_quake("Q2", 20 * ONE_SECOND_IN_HOURS, 0.0, 5.0),
        ],
        disaster_updates=[
            update(
                "D1", "red", 1, 10 * ONE_SECOND_IN_HOURS, magnitude=5.5, active=False
            ),
            update("D2", "red", 1, 70 * ONE_SECOND_IN_HOURS, magnitude=5.0),
            update("D3", "red", 1, 0),
            update("FLOOD", "red", 1, 0, magnitude=5.0, kind="flood"),
        ],
    )


def test_snapshot_as_of_applies_rules_effective_at_observation_time(expect):
    rule_versions = [
        make_rule(1, "pressure", 5.0, hours=1),
        make_rule(1, "pressure", 4.0, hours=2, active=False),
        make_rule(1, "pressure", 3.0, hours=4),
        make_rule(1, "pressure", 2.0, hours=3),
        make_rule(1, "pressure", 1.0, hours=5, deleted=True),
    ]
    expect(
        jobs.snapshot_as_of,
        "observed_at threshold",
        [
            (timestamp_at_hour(1), 5.0),
            (timestamp_at_hour(3), 2.0),
            (timestamp_at_hour(4), 2.0),
        ],
        station_readings=[
            make_reading("S", "pressure", hours, 5) for hours in range(7)
        ],
        alert_rule_log=rule_versions * 2,
    )


def test_vessel_star_schema(expect):
    positions = [
        make_position("V", 1, 180.0, name="Old"),
        make_position("v", 2, -180.0, name=" New "),
    ]
    expect(
        jobs.vessel_star_schema,
        "vessel_id vessel_name first_seen_at last_seen_at last_lon fact_rows cell_count",
        [("V", "New", timestamp_at_hour(1), timestamp_at_hour(3), 7.0, 3, 2)],
        vessel_positions=[
            *positions,
            *positions,
            make_position("V", 3, 7.0, name=" "),
            make_position("V", 4, 181.0),
        ],
    )


def test_station_star_schema(expect):
    expect(
        jobs.station_star_schema,
        "station_kind observed_at gauge_height discharge pressure station_name station_lon",
        [
            ("gauge", timestamp_at_hour(1), None, None, None, "Newer", 2.0),
            ("gauge", timestamp_at_hour(2), 3.0, 4.0, None, "Newer", 2.0),
            ("buoy", timestamp_at_hour(2), None, None, 5.0, None, 0.0),
        ],
        station_readings=[
            make_reading("S", "gauge_height", 2, 3, 1.0, "Older"),
            make_reading("S", "discharge", 2, 4, 2.0, "Newer"),
            make_reading("S", "discharge", 1, -999999, 3.0, "Earlier"),
            make_reading("S", "pressure", 2, 5),
        ],
    )


def test_disaster_star_schema(expect):
    level_updates = [
        update("D", "orange", 1, onset=0),
        update("D", "red", 2),
        update("D", "red", 3),
    ]
    expect(
        jobs.disaster_star_schema,
        "event_ts alert_level region_ids peak_level peak_reached_at update_count",
        [(None, "green", [1, 2], "red", timestamp_at_hour(2), 4)],
        disaster_updates=[
            *level_updates,
            *level_updates,
            update("D", "green", 4, lat=5.0),
            update("D", "amber", 5),
        ],
        watch_region=REGION_BOUNDING_BOXES,
    )


def test_stuck_sensor_run_ends_on_gap_or_value_change(expect):
    hours_by_station = {
        "STUCK": (0, 2, 4, 12, 24),
        "SILENT": (0, 2, 4, 6, 240),
        "FEW": (0, 8, 16, 24),
        "BRIEF": (0, 1, 2, 12, 23),
    }
    readings = [
        make_reading(station_id, "pressure", hour, 1)
        for station_id, hours in hours_by_station.items()
        for hour in hours
    ]
    expect(
        jobs.stuck_sensors,
        "station_id stuck_from next_reading_at reading_count stuck_hours",
        [("STUCK", timestamp_at_hour(0), timestamp_at_hour(25), 5, 24.0)],
        station_readings=[*readings, make_reading("STUCK", "pressure", 25, 2)],
    )


def test_discharge_check_imputes_missing_values_without_dropping_rows(expect):
    # The gauge's rating curve is discharge = 2 * height ** 2.
    pairs = [(height, 2 * height**2) for height in range(1, 11)] + [
        (20, "."),
        (0, 7),
        (".", 8),
        (3, -1),
    ]
    readings = [
        make_reading("G", metric, hours, value)
        for hours, pair in enumerate(pairs)
        for metric, value in zip(("gauge_height", "discharge"), pair, strict=True)
    ]
    expected_on_curve = [
        (timestamp_at_hour(hours), float(discharge), float(discharge), False)
        for hours, (_, discharge) in enumerate(pairs[:10])
    ]
    expected_unrated = [
        (timestamp_at_hour(11), None, 7.0, None),
        (timestamp_at_hour(12), None, 8.0, None),
    ]
    expect(
        jobs.gauge_discharge_check,
        "observed_at rated_discharge filled_discharge is_suspect",
        [
            *expected_on_curve,
            (timestamp_at_hour(10), 800.0, 800.0, None),
            *expected_unrated,
            (timestamp_at_hour(13), 18.0, -1.0, True),
        ],
        station_readings=readings,
    )


def test_business_dashboard_metrics(expect):
    expect(
        jobs.business_dashboard,
        "tile figure",
        [
            ("recent_significant_quakes", 1),
            ("recently_anomalous_buoys", 0),
            ("gauges_in_flood", 1),
            ("regions_with_active_fire", 1),
            ("serious_active_disasters", 2),
        ],
        quake_reports=[
            make_quake("NEW", 240, 0.0, 5.0),
            make_quake("OLD", 168, 0.0, 5.0),
        ],
        station_readings=[
            make_reading("G", "gauge_height", 1, 10),
            make_reading("H", "gauge_height", 1, 9.9),
        ],
        alert_rule_log=[make_rule(1, "gauge_height", 10.0)],
        fire_bronze=FIRE_DETECTIONS,
        watch_region=REGION_BOUNDING_BOXES,
        disaster_updates=[
            update("D", "orange", 1),
            update("E", "red", 1),
            update("F", "green", 1),
        ],
    )
