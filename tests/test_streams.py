"""Tests for streaming-specific behaviour: restarts, retries, late files and state across micro-batches."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hazardlake import jobs
from hazardlake.plans.silver.feed_tables import merge_feed, publish_feed
from hazardlake.plans.silver.feeds import POSITIONS
from hazardlake.sources.lake import Lake
from hazardlake.sources.tables import Table
from hazardlake.streaming import hazards
from hazardlake.streaming.disasters import LEVEL_CHANGE_CONSUMER
from hazardlake.streaming.health import HEARTBEAT_CONSUMER, detect_outages
from hazardlake.streaming.landing import BRONZE_CONSUMER
from hazardlake.streaming.messages import decode
from hazardlake.streaming.runner import run_consumer, read_message_files, start
from hazardlake.streaming.silver import silver_consumer
from hazardlake.streaming.stations import DEDUP_READINGS_CONSUMER
from hazardlake.streaming.vessels import (
    LATEST_POSITIONS_CONSUMER,
    quake_proximity_consumer,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    make_xml_alert_message,
    create_arrow_table,
    assert_same_rows,
    at,
    create_df,
    make_json_message,
    run_reference_sql,
    collect_sorted_tuples,
    write_inputs,
)

STREAM_JOBS = [job.__name__ for job in jobs.JOBS_BY_AREA["streaming"]]


def write_message_file(directory, messages):
    Path(directory).mkdir(parents=True, exist_ok=True)
    path = f"{directory}/{len(os.listdir(directory))}.parquet"
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    pq.write_table(
        create_arrow_table("stream_messages", messages), f"{directory}/.draft"
    )
    os.replace(f"{directory}/.draft", path)
    return path


def publish_messages(lake, messages):
    write_message_file(f"{lake.path}/deliveries", messages)
    return read_message_files(lake.spark, f"{lake.path}/deliveries")


def publish_and_consume(lake, consumer, *batches):
    for messages in batches:
        run_consumer(lake, publish_messages(lake, messages), consumer)


@pytest.fixture(scope="module")
def after_late_files(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently on unordered messages: one file per micro-batch, the last after a restart."""
    tables = generate_edge_case_tables()
    messages = tables["stream_messages"]

    def run_job(job_name, work_dir):
        data_dir = write_inputs(
            work_dir / "inputs", **tables | {"stream_messages": None}
        )
        for shard in (0, 1):
            write_message_file(
                f"{data_dir}/stream_messages.parquet", messages[shard::3]
            )
        jobs.JOBS[job_name](spark, data_dir, str(work_dir / "lake"), batch_bytes=1)
        os.utime(
            write_message_file(f"{data_dir}/stream_messages.parquet", messages[2::3]),
            (1e9, 1e9),
        )
        return (
            jobs.JOBS[job_name](
                spark, data_dir, str(work_dir / "lake"), batch_bytes=1
            ).toArrow(),
            work_dir / "lake",
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "after_late_files" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_result_is_independent_of_batching_and_arrival_order(
    after_late_files, awkward_dir, name
):
    result, lake_dir = after_late_files[name].result()
    assert_same_rows(result, run_reference_sql(awkward_dir, name))
    assert (
        len(list(lake_dir.glob("checkpoints/*/commits/[0-9]"))) == 3
        and not (lake_dir / "inbox").exists()
    )


@pytest.mark.parametrize(
    ("name", "table_name", "crashes_after_commit"),
    [
        ("stream_to_bronze", "bronze/earthquakes", False),
        ("stream_dedup_readings", "silver/live_readings", False),
        ("stream_dedup_readings", "silver/live_readings", True),
        ("stream_freshness", "audit/stream_freshness", True),
        ("stream_vessel_upsert", "quarantine/live_vessel_positions", False),
        ("stream_disaster_level_changes", "gold/disaster_level_changes", False),
    ],
)
def test_micro_batch_crash_does_not_lose_or_duplicate_rows(
    spark,
    awkward_dir,
    lake,
    tmp_path,
    monkeypatch,
    name,
    table_name,
    crashes_after_commit,
):
    original_commit = Table.commit
    tables = generate_edge_case_tables()
    data_dir = write_inputs(tmp_path / "inputs", **tables | {"stream_messages": None})
    for shard in (0, 1):
        write_message_file(
            f"{data_dir}/stream_messages.parquet", tables["stream_messages"][shard::2]
        )

    def failing_commit(table, draft, mark=None, retired=()):
        is_target = table.path.endswith(table_name) and mark and mark.number == 1
        if crashes_after_commit or not is_target:
            original_commit(table, draft, mark, retired)
        if is_target:
            raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Table, "commit", failing_commit)
        jobs.JOBS[name](spark, data_dir, lake.path, batch_bytes=1)
    assert_same_rows(
        jobs.JOBS[name](spark, data_dir, lake.path),
        run_reference_sql(awkward_dir, name),
    )


def test_rewritten_input_ingests_only_new_rows_regardless_of_arrival_time(
    spark, lake, tmp_path
):
    def make_position(message_id, arrival_hour):
        return make_json_message(
            message_id,
            arrival_hour,
            "vessel_positions",
            vessel_id=f"v{message_id}",
            observed_at=at(),
        )

    initial_messages = [
        make_position(1, 5),
        make_position(2, 6),
        (3, at(hours=7), "stranger", ""),
    ]
    all_messages = [
        *initial_messages,
        make_position(2, 6),
        make_position(4, 7),
        make_position(5, 1),
        (6, at(), "stranger", ""),
    ]
    landed_rows = [
        (message_id, at(), f"L{message_id}", None, at(), 0.0, 0.0, 1.0)
        for message_id in (1, 2)
    ]
    for messages, positions in (
        (initial_messages, landed_rows[:1]),
        (all_messages, landed_rows),
        (all_messages, landed_rows),
    ):
        data_dir = write_inputs(
            tmp_path / "inputs", stream_messages=messages, vessel_positions=positions
        )
        bronze_df = jobs.stream_to_bronze(spark, data_dir, lake.path)
        silver_df = jobs.stream_vessel_upsert(spark, data_dir, lake.path)
    assert collect_sorted_tuples(bronze_df.select("message_id")) == [
        (1,),
        (2,),
        (2,),
        (4,),
        (5,),
    ]
    assert collect_sorted_tuples(
        lake.read("quarantine", "bronze_messages").select("message_id")
    ) == [(3,), (6,)]
    assert [
        vessel_id
        for (vessel_id,) in collect_sorted_tuples(silver_df.select("vessel_id"))
    ] == ["L1", "L2", "V1", "V2", "V4", "V5"]


def test_empty_input_directory_produces_empty_tables(spark, tmp_path):
    (tmp_path / "stream_messages.parquet").mkdir()
    assert jobs.stream_freshness(spark, str(tmp_path)).isEmpty()


def test_new_checkpoint_raises_instead_of_skipping_batches(lake, monkeypatch):
    publish_and_consume(
        lake, HEARTBEAT_CONSUMER, [make_json_message(1, 0, "earthquakes")]
    )
    monkeypatch.setattr(
        Lake, "checkpoint_path", lambda _, name: f"{lake.path}/elsewhere/{name}"
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        publish_and_consume(
            lake, HEARTBEAT_CONSUMER, [make_json_message(2, 1, "earthquakes")]
        )


def test_late_file_clears_false_outage(lake):
    messages = [
        make_json_message(message_id, message_id / 4, "earthquakes")
        for message_id in range(37)
    ]
    publish_and_consume(lake, HEARTBEAT_CONSUMER, messages[:4] + messages[16:])
    assert collect_sorted_tuples(
        detect_outages(lake.read("audit", "stream_heartbeats")).select("silence_s")
    ) == [(13 * 900.0,)]
    publish_and_consume(lake, HEARTBEAT_CONSUMER, messages[4:16])
    assert detect_outages(lake.read("audit", "stream_heartbeats")).isEmpty()


def test_decode_rejects_trailing_content_after_json_object(spark):
    # The payloads are corrupted on purpose.
    valid_payload = json.dumps({"event_id": "q", "event_ts": "2024-03-01T00:00:00Z"})
    suffixes = [
        "",
        ',"end of the document"',
        ',"end of the document"]',
        "]",
        f",{valid_payload}",
    ]
    messages = [
        (message_id, at(), "earthquakes", valid_payload + suffix)
        for message_id, suffix in enumerate(suffixes)
    ]
    reasons = collect_sorted_tuples(
        decode(create_df(spark, "stream_messages", messages)).select(
            "message_id", "rejection_reason"
        )
    )
    assert [reason for _, reason in reasons] == [None, *["malformed"] * 4]


def test_dedup_keeps_first_on_time_reading_and_quarantines_late_or_future_readings(
    lake,
):
    def make_reading(message_id, arrival_hour, observed_hour, value):
        fields = {
            "station_id": "s",
            "metric": "pressure",
            "observed_at": at(hours=observed_hour),
            "value_text": value,
        }
        return make_json_message(message_id, arrival_hour, "ocean_buoys", **fields)

    publish_and_consume(
        lake,
        DEDUP_READINGS_CONSUMER,
        [
            make_reading(1, 9, 10, "1"),
            make_reading(3, 11, 10, "3"),
            make_reading(2, 11, 10, "2"),
            make_reading(4, 34, 34, "4"),
        ],
        [
            make_reading(5, 34, 10, "5"),
            make_reading(6, 35, 11, "6"),
            make_reading(7, 35, 9, "7"),
        ],
    )
    assert collect_sorted_tuples(
        lake.read("silver", "live_readings").select("message_id", "value")
    ) == [(2, 2.0), (4, 4.0), (6, 6.0)]
    quarantined_df = lake.read("quarantine", "live_readings").select(
        "message_id", "rejection_reason"
    )
    assert collect_sorted_tuples(quarantined_df) == [(1, "future_time"), (7, "late")]


def test_quakes_join_positions_regardless_of_arrival_order_or_delay(lake):
    def make_quake(message_id, arrival_hour, event_hour):
        return make_json_message(
            message_id,
            arrival_hour,
            "earthquakes",
            event_id="q",
            event_ts=at(hours=event_hour),
            magnitude=5.0,
        )

    def make_position(message_id, arrival_hour, observed_hour):
        return make_json_message(
            message_id,
            arrival_hour,
            "vessel_positions",
            vessel_id="v",
            observed_at=at(hours=observed_hour),
            lon=-179.9,
        )

    publish_and_consume(
        lake,
        quake_proximity_consumer(),
        [
            make_position(1, 0, 0),
            make_quake(2, 5, 5),
            make_quake(3, 25, 25),
            make_position(4, 25, 25),
        ],
        [make_position(4, 25, 25), make_quake(5, 25, 1), make_position(6, 30, 6)],
    )
    pairs_df = lake.read("gold", "live_quake_vessels").select(
        "quake_message_id", "position_message_id", "gap_s"
    )
    assert collect_sorted_tuples(pairs_df) == [
        (2, 6, 3600.0),
        (3, 4, 0.0),
        (5, 1, -3600.0),
    ]


def test_alert_level_state_persists_across_restart(lake):
    def make_alert(message_id, updated_hour, level):
        return make_xml_alert_message(
            message_id,
            10 + message_id,
            event_id="d",
            alert_level=level,
            updated_at=at(hours=updated_hour),
        )

    duplicate = make_alert(1, 2, "green")
    stale = make_alert(3, 1, "green")
    same_level = make_alert(4, 2, "RED")
    correction = make_alert(5, 2, "orange")
    publish_and_consume(
        lake,
        LEVEL_CHANGE_CONSUMER,
        [duplicate, make_alert(2, 2, "red")],
        [duplicate, stale, same_level, correction],
    )
    changes_df = lake.read("gold", "disaster_level_changes").select(
        "message_id", "previous_level", "change_kind"
    )
    assert collect_sorted_tuples(changes_df) == [
        (1, None, "new"),
        (2, "green", "raised"),
        (5, "red", "lowered"),
    ]


def test_live_position_wins_tie_with_landed_position_even_with_null_speed(spark, lake):
    landed_df = create_df(
        spark, "vessel_positions", [(1, at(hours=90), "V", None, at(), 0.0, 0.0, 9.0)]
    )
    merge_feed(lake, landed_df, POSITIONS)
    publish_and_consume(
        lake,
        silver_consumer(POSITIONS),
        [make_json_message(1, 90, "vessel_positions", vessel_id="v", observed_at=at())],
    )
    merge_feed(lake, landed_df, POSITIONS)
    assert collect_sorted_tuples(
        lake.read("silver", "vessel_positions").select("lat", "speed_knots")
    ) == [(1.0, None)]


def test_silver_rebuild_preserves_streamed_rows(spark, lake):
    publish_and_consume(
        lake,
        BRONZE_CONSUMER,
        [
            make_json_message(
                2, 1, "vessel_positions", vessel_id="live", observed_at=at()
            )
        ],
    )
    landed_df = create_df(
        spark, "vessel_positions", [(1, at(), "LANDED", None, at(), 0.0, 0.0, 9.0)]
    )
    assert collect_sorted_tuples(
        publish_feed(lake, landed_df, POSITIONS).select("vessel_id")
    ) == [("LANDED",), ("LIVE",)]


def test_revisions_retract_hazards_and_vessels_and_recompute_only_affected_counts(
    spark, lake, tmp_path, monkeypatch
):
    def make_quake(event_id, lat):
        return 0, at(), event_id, at(), lat, 0.0, 5.0, None

    data_dir = write_inputs(
        tmp_path / "inputs",
        quake_reports=[
            make_quake("LEFT", 1.0),
            make_quake("QUIET", 40.0),
            make_quake("WEAK", 60.0),
        ],
        vessel_positions=[
            (0, at(), vessel_id, None, at(), lat, 0.0, None)
            for vessel_id, lat in (("A", 1.0), ("B", 40.0))
        ],
        disaster_updates=[
            (
                0,
                at(),
                "OVER",
                "flood",
                "red",
                None,
                at(),
                70.0,
                0.0,
                None,
                None,
                True,
                None,
            )
        ],
        stream_messages=[
            make_json_message(
                1,
                9,
                "vessel_positions",
                vessel_id="a",
                observed_at=at(),
                lat=-2.2,
                lon=0.0,
            ),
            make_json_message(
                2, 9, "earthquakes", event_id="weak", event_ts=at(), magnitude=4.9
            ),
            make_json_message(
                3,
                9,
                "earthquakes",
                event_id="quiet",
                event_ts=at(),
                magnitude=1.0,
                lat=91,
            ),
            make_xml_alert_message(
                4,
                30,
                event_id="over",
                alert_level="red",
                updated_at=at(hours=1),
                is_active="false",
            ),
            make_xml_alert_message(
                5,
                30,
                event_id="new",
                alert_level="orange",
                updated_at=at(hours=24),
                is_active="true",
            ),
        ],
    )
    searched_ids = []
    original_summarise_nearby = hazards.summarise_nearby

    def summarise_nearby_spy(anchors, *args):
        searched_ids.extend(collect_sorted_tuples(anchors.select("event_id")))
        return original_summarise_nearby(anchors, *args)

    monkeypatch.setattr(hazards, "summarise_nearby", summarise_nearby_spy)
    gold_df = jobs.stream_to_gold(spark, data_dir, lake.path)
    assert collect_sorted_tuples(gold_df.select("event_id", "vessel_count")) == [
        ("LEFT", 0),
        ("NEW", 1),
        ("QUIET", 1),
    ]
    # Both hazards are counted initially and then checked against the changed positions; only LEFT is recomputed.
    assert (searched_ids.count(("QUIET",)), searched_ids.count(("LEFT",))) == (2, 3)
    rejected_df = lake.read("quarantine", "earthquakes").select(
        "message_id", "source_system", "batch_id"
    )
    assert collect_sorted_tuples(rejected_df) == [
        (3, "earthquakes", "bronze_0000000000")
    ]


def test_running_consumer_updates_table_as_messages_arrive(lake):
    def make_position(message_id, observed_hour, vessel_name):
        return make_json_message(
            message_id,
            9,
            "vessel_positions",
            vessel_id="v",
            observed_at=at(hours=observed_hour),
            vessel_name=vessel_name,
        )

    def read_latest_state():
        query.processAllAvailable()
        return collect_sorted_tuples(
            lake.read("gold", "live_vessels").select(
                "sighting.observed_at", "naming.vessel_name"
            )
        )

    query = start(
        lake,
        publish_messages(lake, [make_position(1, 5, None)]),
        LATEST_POSITIONS_CONSUMER,
        every=timedelta(seconds=0.2),
    )
    try:
        assert read_latest_state() == [(at(hours=5), None)]
        publish_messages(lake, [make_position(2, 3, "Alba")])
        assert read_latest_state() == [(at(hours=5), "Alba")]
    finally:
        query.stop()
