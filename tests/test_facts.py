"""Tests for incrementally refreshing fact tables from their Silver tables."""

import pytest

from hazardlake.plans.gold.alerts import publish_alert_star
from hazardlake.plans.gold.facts import publish_fact
from hazardlake.plans.silver import feed_tables
from hazardlake.plans.silver.feed_tables import merge_feed, publish_feed
from hazardlake.plans.silver.feeds import POSITIONS, READINGS
from tests.support import at, create_df, collect_sorted_tuples


def positions(spark, *reports):
    """Build one vessel's position reports from (hour, speed) pairs. A higher speed means a newer message."""
    rows = [
        (int(speed), at(days=9), "V", None, at(hours=hours), 0.0, 0.0, speed)
        for hours, speed in reports
    ]
    return create_df(spark, "vessel_positions", rows)


def refresh_fact(lake):
    """Refresh a fact table of positions slower than 50 knots and return its speeds and data files."""
    silver_table = lake.table("silver", POSITIONS.silver_name)
    fact_df = publish_fact(
        lake, "slow", silver_table, lambda df: df.filter("speed_knots < 50")
    )
    return [
        speed for (speed,) in collect_sorted_tuples(fact_df.select("speed_knots"))
    ], set(fact_df.inputFiles())


@pytest.mark.parametrize("most_by_day", [2, 100])
def test_appends_new_rows_and_rewrites_only_corrected_partitions(
    spark, lake, monkeypatch, most_by_day
):
    monkeypatch.setattr(feed_tables, "MOST_MESSAGES_BY_DAY", most_by_day)
    merge_feed(
        lake, positions(spark, (0, 1.0), (1, 2.0), (24, 3.0), (48, 4.0)), POSITIONS
    )
    _, initial_files = refresh_fact(lake)

    merge_feed(lake, positions(spark, (2, 5.0), (72, 6.0)), POSITIONS)
    speeds, files_after_append = refresh_fact(lake)
    assert speeds == [1, 2, 3, 4, 5, 6] and initial_files < files_after_append

    merge_feed(lake, positions(spark, (0, 7.0), (25, 8.0)), POSITIONS)
    merge_feed(lake, positions(spark, (48, 99.0)), POSITIONS)
    speeds, files_after_update = refresh_fact(lake)
    assert speeds == [2, 3, 5, 6, 7, 8]
    assert {
        path.split("/")[-2] for path in files_after_append - files_after_update
    } == {"event_day=2024-03-01", "event_day=2024-03-03"}
    assert (
        refresh_fact(lake) == (speeds, files_after_update)
        and lake.table("gold", "slow").version() == 3
    )


def test_fact_stays_in_sync_when_silver_is_empty_or_rebuilt(spark, lake):
    for reports, expected in (
        ([], []),
        ([(0, 1.0), (24, 2.0)], [1, 2]),
        ([(24, 3.0)], [3]),
        ([], []),
    ):
        publish_feed(lake, positions(spark, *reports), POSITIONS)
        assert refresh_fact(lake)[0] == expected


def test_rule_change_reevaluates_earlier_days(spark, lake):
    reading = (1, at(days=1), "G", None, "gauge_height", at(), "5", 0.0, 0.0)
    merge_feed(lake, create_df(spark, "station_readings", [reading]), READINGS)
    rule = {
        "alert_rule_id": 1,
        "metric": "gauge_height",
        "direction": "above",
        "active": True,
        "is_deleted": False,
    }
    regions_df = create_df(spark, "watch_region", [])

    def publish_with_threshold(threshold):
        rules_df = create_df(spark, "alert_rule_log", [rule | {"threshold": threshold}])
        fact_df = publish_alert_star(
            lake, lake.table("silver", READINGS.silver_name), rules_df, regions_df
        )
        return (
            collect_sorted_tuples(fact_df.select("margin")),
            lake.table("gold", "fact_alert_evaluation").version(),
        )

    assert [publish_with_threshold(threshold) for threshold in (4.0, 4.0, 7.0)] == [
        ([(1,)], 1),
        ([(1,)], 1),
        ([(-2,)], 2),
    ]
