"""Tests for stateful jobs: idempotent reruns, different input batching, and recovery after failure."""

import json
from datetime import date

import pytest

from hazardlake import jobs
from hazardlake.operators.checks import DataQualityError, validate_dimension_keys
from hazardlake.plans import daily
from hazardlake.plans.ingestion.configuration import get_rule_cursor, sync_rules
from hazardlake.plans.silver import feed_tables
from hazardlake.plans.silver.feed_tables import merge_feed, publish_feed
from hazardlake.plans.silver.feeds import FEEDS, POSITIONS
from hazardlake.plans.silver.fires import publish_detections
from hazardlake.sources.inputs import read_input
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    create_df,
    make_json_message,
    run_reference_sql,
    stored_files,
    collect_sorted_tuples,
    write_inputs,
)


def test_rules_are_inserted_updated_deleted_and_restored(spark, lake):
    changes = [(1, False), (2, False), (1, True), (2, False), (1, False)]
    log = [
        {
            "alert_rule_id": rule_id,
            "row_version": version,
            "changed_at": at(),
            "is_deleted": is_deleted,
        }
        for version, (rule_id, is_deleted) in enumerate(changes, start=1)
    ]

    def sync(log_rows):
        return collect_sorted_tuples(
            sync_rules(lake, create_df(spark, "alert_rule_log", log_rows)).select(
                "alert_rule_id", "row_version"
            )
        )

    assert (sync([]), get_rule_cursor(lake)) == ([], None)
    assert sync(log[:2] * 2) == [(1, 1), (2, 2)]
    assert (sync(log[:3]), get_rule_cursor(lake)) == ([(2, 2)], 3)
    assert sync(log) == [(1, 5), (2, 4)]
    table_version = lake.table("config", "alert_rule").version()
    assert (
        sync(log) == [(1, 5), (2, 4)]
        and lake.table("config", "alert_rule").version() == table_version
    )


def test_disaster_history_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, lake
):
    expected = run_reference_sql(awkward_dir, "disaster_scd2_snapshot")
    assert_same_rows(
        jobs.disaster_scd2_snapshot(spark, awkward_dir, lake.path, steps=3), expected
    )
    assert_same_rows(
        jobs.disaster_scd2_snapshot(spark, awkward_dir, lake.path, steps=1), expected
    )


def test_pages_are_written_as_ndjson_and_loaded_once(spark, lake, tmp_path):
    # Dummy API key for this test.
    secret = "not-a-real-key"
    records = [
        {"date": "2024-01-01", "value": ".", "note": "año\n✓"},
        {"date": "x", "n": None},
    ]
    page = {
        "source_system": "economic_series",
        "batch_id": "run",
        "series_id": "a/b",
        "page_no": 0,
    }
    page |= {
        "url": f"https://source.example/?key={secret}",
        "requested_at": at(),
        "http_status": 200,
    }
    bodies = [json.dumps({"records": records})] * 2 + [
        '{"records": []}',
        f'{{"error": "bad key {secret}"}}',
    ]
    pages = [
        page | {"response_id": response_id, "body": body}
        for response_id, body in enumerate(bodies)
    ]
    data_dir = write_inputs(tmp_path / "inputs", json_pages=pages)

    for _ in range(2):
        bronze_df = jobs.series_bronze_load(spark, data_dir, lake.path, secret=secret)
        assert collect_sorted_tuples(
            bronze_df.select("response_id", "record_no", "value")
        ) == [
            (0, 1, "."),
            (0, 2, None),
            (1, 1, "."),
            (1, 2, None),
        ]
    first_page, _, empty_page, rejection = (
        content.decode() for _, content in sorted(stored_files(lake).items())
    )
    assert [
        json.loads(line) for line in first_page.split("\n")
    ] == records and "año" in first_page
    assert empty_page == ""
    assert (
        json.loads(rejection)["error_message"] == "The body reports an error"
        and secret not in rejection
    )


def test_raw_store_preserves_original_record_text(spark, lake, tmp_path):
    edge_case_json = rf'{{"date":"x", "huge": 1e400, "long": {"1234567890" * 4}123, "half": "\ud83d", "text": "\\u00e9 ]\n"}}'
    escaped_json = '{"date":\r\n  "a\\u00f1o \\ud83d\\ude42"}'
    body = f' {{"records": [1], "more": {{"records": []}}, "rec\\u006frds" : [ {edge_case_json} ,\n{escaped_json}]}}'
    page = {
        "response_id": 1,
        "source_system": "economic_series",
        "batch_id": "run",
        "series_id": "s",
        "body": body,
    }
    data_dir = write_inputs(
        tmp_path / "inputs",
        json_pages=[page | {"requested_at": at(), "http_status": 200}],
    )
    assert collect_sorted_tuples(
        jobs.ndjson_page_sink(spark, data_dir, lake.path).select("record_count")
    ) == [(2,)]
    assert list(stored_files(lake).values()) == [
        f'{edge_case_json}\n{{"date":"año 🙂"}}'.encode()
    ]


def test_valid_and_rejected_fire_rows_reconcile_with_bronze(spark, awkward_dir, lake):
    jobs.fire_semantic_quarantine(spark, awkward_dir, lake.path)
    bronze_df = spark.read.parquet(f"{awkward_dir}/fire_bronze.parquet")
    valid_df, rejected_df = (
        lake.read(layer, "fire_rows") for layer in ("silver", "quarantine")
    )
    assert_same_rows(
        valid_df.select(bronze_df.columns).union(rejected_df.select(bronze_df.columns)),
        bronze_df,
    )
    assert rejected_df.filter("rejection_timestamp IS NULL").isEmpty()


def test_quality_test_failures_are_stored_with_failing_rows(spark, awkward_dir, lake):
    results = collect_dicts(jobs.quality_tests(spark, awkward_dir, lake.path))
    failures = collect_dicts(lake.read("audit", "input_test_failures"))
    assert len(failures) == sum(result["failed_rows"] for result in results)
    frp_values = {
        json.loads(row["failing_row"])["frp"]
        for row in failures
        if row["test_name"] == "power_not_negative"
    }
    assert frp_values == {"-0.1"}


@pytest.mark.parametrize("members", [[], [(1,), (1,)]])
def test_fact_requires_exactly_one_dimension_row(spark, members):
    with pytest.raises(DataQualityError):
        validate_dimension_keys(
            create_df(spark, "key int", [(1,)]),
            create_df(spark, "key int", members),
            "key",
        )


def test_daily_run_resumes_after_failed_stage(spark, awkward_dir, lake, monkeypatch):
    def failing_stage(*_):
        raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily, "build_gold", failing_stage)
        jobs.daily_lakehouse_run(spark, awkward_dir, lake.path, sync=False)
    row_counts_df = jobs.daily_lakehouse_run(spark, awkward_dir, lake.path, sync=False)

    assert_same_rows(
        row_counts_df, run_reference_sql(awkward_dir, "daily_lakehouse_run")
    )
    assert lake.table_names("config") == []
    assert {
        row["status"] for row in collect_dicts(lake.read("audit", "mart_test_results"))
    } == {"pass"}
    join_count_df = spark.sql(
        "SELECT count(*) FROM fact_vessel_position JOIN dim_vessel USING (vessel_key)"
    )
    assert join_count_df.first()[0] == lake.read("silver", "vessel_positions").count()

    lake.publish("gold", "dim_alert_rule", lake.read("gold", "dim_alert_rule").limit(0))
    with pytest.raises(
        DataQualityError, match="fact_alert_evaluation.in_dim_alert_rule"
    ):
        daily.check_gold(lake)


def test_daily_run_with_new_input_rows_matches_full_rebuild(
    spark, awkward_dir, lake, tmp_path
):
    tables = generate_edge_case_tables()
    incremental_tables = ["fire_bronze", *(feed.table_name for feed in FEEDS)]
    for inputs in (
        tables | {name: tables[name][::2] for name in incremental_tables},
        tables,
    ):
        row_counts_df = jobs.daily_lakehouse_run(
            spark, write_inputs(tmp_path / "inputs", **inputs), lake.path, sync=False
        )
    assert_same_rows(
        row_counts_df, run_reference_sql(awkward_dir, "daily_lakehouse_run")
    )
    expected_quakes = run_reference_sql(awkward_dir, "silver_earthquakes")
    assert_same_rows(
        lake.read("silver", "earthquakes").select(expected_quakes.column_names),
        expected_quakes,
    )


def test_incremental_run_reports_changes_on_sample_tables(spark, sample_dir):
    report_df = jobs.incremental_lakehouse_run(spark, sample_dir)
    assert_same_rows(
        report_df.drop("batch_id"), run_reference_sql(sample_dir, "silver_changes")
    )


def test_incremental_run_matches_rebuild_and_rerun_is_noop(spark, awkward_dir, lake):
    def get_table_versions():
        tables = [
            (layer, name)
            for layer in ("bronze", "silver", "quarantine")
            for name in lake.table_names(layer)
        ]
        return {table: lake.table(*table).version() for table in tables}

    alarms = []
    report = jobs.incremental_lakehouse_run(
        spark, awkward_dir, lake.path, alarm=alarms.append
    ).toArrow()
    assert_same_rows(
        report.drop_columns("batch_id"),
        run_reference_sql(awkward_dir, "silver_changes"),
    )
    assert report["batch_id"].null_count == 0 and "FEED_A" in alarms[0]
    assert (
        lake.read("gold", "fact_vessel_position").count()
        == lake.read("silver", "vessel_positions").count()
    )
    readings_table = lake.table("silver", "station_readings")
    initial_files = set(readings_table.changes(0, 1)[0].inputFiles())
    assert (
        len(initial_files & set(readings_table.read().inputFiles()))
        > len(initial_files) / 2
    )

    versions_before = get_table_versions()
    assert_same_rows(
        jobs.incremental_lakehouse_run(spark, awkward_dir, lake.path), report
    )
    assert get_table_versions() == versions_before

    assert_same_rows(
        lake.read("silver", "fires"),
        publish_detections(lake, lake.read("bronze", "fires")),
    )
    for feed in FEEDS:
        merged_df = lake.read("silver", feed.silver_name)
        assert_same_rows(
            merged_df,
            publish_feed(lake, read_input(spark, awkward_dir, feed.table_name), feed),
        )


def test_large_feed_is_partitioned_hourly_and_correction_rewrites_one_partition(
    spark, lake, monkeypatch
):
    def merge_and_list_files(*reports):
        rows = [
            (int(speed), at(days=1), "V", None, at(hours=hours), 0.0, 0.0, speed)
            for hours, speed in reports
        ]
        merge_feed(lake, create_df(spark, "vessel_positions", rows), POSITIONS)
        return set(lake.read("silver", "vessel_positions").inputFiles())

    monkeypatch.setattr(feed_tables, "MOST_MESSAGES_BY_DAY", 2)
    files_before = merge_and_list_files((0, 1.0), (1, 2.0), (2, 3.0))
    files_after = merge_and_list_files((1, 4.0))
    assert (
        len(files_before) == len(files_after) == 3
        and len(files_before & files_after) == 2
    )
    assert collect_sorted_tuples(
        lake.read("silver", "vessel_positions").select("speed_knots")
    ) == [(1.0,), (3.0,), (4.0,)]


def test_quality_dashboard_counts_stream_messages_and_reports_unknown_feeds_separately(
    spark, lake, tmp_path
):
    valid = make_json_message(
        1, 10, "vessel_positions", vessel_id="v", observed_at=at(hours=9)
    )
    malformed = (2, at(hours=11), "vessel_positions", "{")
    unknown = (3, at(hours=12), "stranger", "{}")
    data_dir = write_inputs(
        tmp_path / "inputs",
        stream_messages=[valid, valid, malformed, unknown],
        vessel_positions=[(1, at(), "W", None, at(), 91.0, 0.0, None)],
        fire_responses=[
            {"requested_at": at(), "http_status": 200, "latency_ms": 30},
            {"requested_at": at()},
        ],
    )
    overview_df = jobs.quality_dashboard(
        spark,
        data_dir,
        lake.path,
        as_of=at(hours=12),
        sla_hours={"vessel_positions": 3},
    )
    metrics = {row[0]: row[1:] for row in collect_sorted_tuples(overview_df)}
    assert metrics["vessel_positions"] == (
        3,
        1,
        1,
        ["located", "unique_key"],
        3.0,
        True,
        at(hours=11),
        *[None] * 4,
    )
    assert metrics["fire_bronze"] == (
        0,
        0,
        0,
        [],
        None,
        False,
        None,
        None,
        None,
        0.5,
        30.0,
    )
    assert len(metrics) == 5
    batches_df = lake.read("audit", "stream_batches").drop("batch_id")
    assert collect_sorted_tuples(batches_df) == [
        ("unknown", 0, 1),
        ("vessel_positions", 2, 1),
    ]
    assert collect_sorted_tuples(
        lake.read("audit", "source_health").select("request_date", "error_count")
    ) == [(date(2024, 3, 1), 1)]
