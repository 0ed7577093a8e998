"""Tests for fire ingestion using mock API responses. All payloads, valid or malformed, and the API key are synthetic."""

import json
import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hazardlake import jobs
from hazardlake.operators.checks import DataQualityError
from hazardlake.plans.ingestion.fire_landing import store_fire_files
from hazardlake.plans.ingestion.fire_loading import fire_loader
from hazardlake.plans.ingestion.fire_payloads import (
    MAX_BODY_BYTES,
    judge_areas,
    validate_availability,
)
from hazardlake.plans.ingestion.fire_planning import target_dates
from hazardlake.plans.ingestion.fire_runs import fetch_fires, ingest_fires
from hazardlake.plans.ingestion.fire_verdicts import with_verification_result
from hazardlake.plans.ingestion.landed_files import load_landed_files
from hazardlake.plans.ingestion.object_keys import (
    new_batch_id,
    paged_name,
    quarantine_key,
)
from hazardlake.sources.tables import Table
from tests.support import (
    DETECTION,
    HEADER,
    at,
    collect_dicts,
    create_df,
    run_reference_sql,
    stored_files,
    collect_sorted_tuples,
    write_inputs,
)

SECRET = "not-a-real-key"
DAY = "2024-03-07"
ONE_ROW_CSV = f"{HEADER}\n{DETECTION}".encode()
TWO_ROW_CSV = f"\ufeff{HEADER}\r\n{DETECTION}\r\n{DETECTION}\r\n".encode()
COUNT_COLUMNS = ("written_count", "quarantined_count", "error_count")


def make_api_call(endpoint, feed, body, run="run", status=200):
    return {
        "batch_id": run,
        "endpoint": endpoint,
        "data_id": feed,
        "data_date": DAY if endpoint == "area" else None,
        "url": f"https://source.example/{SECRET}/{feed}",
        "requested_at": at(days=10),
        "http_status": status,
        "body": body,
    }


def make_feed_calls(feed, body, run="run", status=200):
    availability_csv = f"data_id,min_date,max_date\n{feed},2024-01-01,{DAY}".encode()
    return [
        make_api_call("availability", feed, availability_csv, run),
        make_api_call("area", feed, body, run, status),
    ]


def create_responses_df(spark, calls):
    return create_df(
        spark,
        "fire_responses",
        [call | {"response_id": response_id} for response_id, call in enumerate(calls)],
    )


def make_ingest_inputs(spark, calls, stored=()):
    batch_ids = sorted({call["batch_id"] for call in calls})
    runs_df = create_df(
        spark,
        "ingest_runs",
        [{"batch_id": batch_id, "started_at": at(days=10)} for batch_id in batch_ids],
    )
    listing_df = create_df(
        spark, "raw_objects", [{"object_key": key} for key in stored]
    )
    return runs_df, create_responses_df(spark, calls), listing_df, SECRET


def make_object_key(name, run="run"):
    return f"api/active_fires/ingest_date=2024-03-11/{run}/{name}_{DAY}.csv"


def test_area_payload_is_accepted_or_rejected_as_a_whole(spark):
    cases = {
        ONE_ROW_CSV: (None, 1, None, None),
        TWO_ROW_CSV: (None, 2, None, None),
        HEADER.encode(): (None, 0, None, None),
        ONE_ROW_CSV.replace(b"scan", b'"scan"').replace(b"VIIRS", b'"a,\n""b"""'): (
            None,
            1,
            None,
            None,
        ),
        ONE_ROW_CSV + b"\n1,2,3\n4": ("row_width", None, 3, 3),
        ONE_ROW_CSV + b"\n\n": ("row_width", None, 3, 0),
        b"wrong,header": ("header", None, None, None),
        b"\n" + ONE_ROW_CSV: ("header", None, None, None),
        ONE_ROW_CSV + b"\xff": ("encoding", None, None, None),
        b"\xef\xbb\xbf": ("empty", None, None, None),
        None: ("empty", None, None, None),
    }
    validated_df = judge_areas(
        create_responses_df(spark, [make_api_call("area", "A", body) for body in cases])
    )
    results = collect_sorted_tuples(
        validated_df.select("body", "reason", "row_count", "bad_row", "bad_field_count")
    )
    assert {row[0]: row[1:] for row in results} == cases


def test_payload_size_limit_is_inclusive(spark):
    sizes = F.explode(F.lit([MAX_BODY_BYTES, MAX_BODY_BYTES + 1]))
    padded_df = create_responses_df(
        spark, [make_api_call("area", "A", ONE_ROW_CSV)]
    ).withColumn("size", sizes)
    padded_df = padded_df.withColumn("body", F.expr("rpad(body, size, X'44')"))
    assert dict(
        collect_sorted_tuples(judge_areas(padded_df).select("size", "reason"))
    ) == {20971520: None, 20971521: "too_large"}


def test_availability_validation_reports_first_failed_check(spark):
    header = b"data_id,min_date,max_date\n"
    cases = {
        b"\xef\xbb\xbf" + header + b'"A",2024-03-09,2024-03-01\r\n': None,
        header + b"\xff": "encoding",
        b"": "header",
        header: "missing_row",
        header + b"A,2024-03-01\nx": "missing_row",
        header + b"B,x,y\n\n": "extra_row",
        header + b"a,x,y": "id_mismatch",
        header + b"A,2024-03-01,2024-3-9": "bad_date",
    }
    validated_df = validate_availability(
        create_responses_df(
            spark, [make_api_call("availability", "A", body) for body in cases]
        )
    )
    assert dict(collect_sorted_tuples(validated_df.select("body", "reason"))) == cases


def test_target_dates_count_back_from_latest_date(spark):
    cases = {
        (1, 7, 0): [7],
        (9, 7, None): [7],
        (9, 7, -3): [7],
        (9, 7, 1): [],
        (5, 7, 5): [7, 6, 5],
        (1, 2, 7): [2, 1],
        (1, 20, 99): [20, 19, 18, 17, 16, 15, 14],
    }
    date_ranges = [
        (date(2026, 11, min_day), date(2026, 11, max_day), days)
        for min_day, max_day, days in cases
    ]
    planned_df = create_df(spark, "a date, b date, days int", date_ranges).withColumn(
        "dates", target_dates("a", "b", "days")
    )
    assert {
        (start.day, end.day, days): [target.day for target in dates]
        for start, end, days, dates in collect_sorted_tuples(planned_df)
    } == cases


def test_verification_result_reflects_batch_counts(spark):
    cases = {
        (3, 0, 0, 10): ("passed", None),
        (0, 0, 0, 0): ("skipped", None),
        (1, 0, 1, 5): ("failed", "not_clean"),
        (1, 1, 0, 5): ("failed", "not_clean"),
        (3, 0, 0, 0): ("failed", "no_rows"),
        (3, 0, 0, 1): ("failed", "too_few_rows"),
    }
    schema = "batch_id string, " + ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    reports_df = create_df(spark, schema, [(str(case), *case[:3]) for case in cases])
    loaded_rows = [(str(case), "A") for case in cases for _ in range(case[3])]
    bronze_df = create_df(spark, "_batch_id string, data_id string", loaded_rows)
    results = collect_sorted_tuples(
        with_verification_result(reports_df, bronze_df).select(
            *COUNT_COLUMNS, "row_count", "verdict", "reason"
        )
    )
    assert {row[:4]: row[4:] for row in results} == cases


def test_batch_id_and_quarantine_key_formats(spark):
    assert re.fullmatch(
        r"active_fires_20240301T060000Z_[0-9a-f]{12}",
        new_batch_id("active_fires", at(hours=6)),
    )
    batch_df = create_df(
        spark,
        "source_system string, ingest_date date, batch_id string",
        [("s", date(2024, 3, 1), "b")],
    )
    key = quarantine_key(paged_name(F.lit("chunk"), F.lit(12)), F.lit("E" * 100))
    expected = (
        f"quarantine/stream/s/ingest_date=2024-03-01/b/chunk_page_0012_{'e' * 64}.json"
    )
    assert batch_df.select(key).first()[0] == expected


def test_feed_outcomes_are_independent_and_rerun_is_idempotent(spark, lake, caplog):
    calls = [
        *make_feed_calls("GOOD", TWO_ROW_CSV),
        *make_feed_calls("QUIET", HEADER.encode()),
        *make_feed_calls("STORED", ONE_ROW_CSV),
        *make_feed_calls("BROKEN", f"Invalid key {SECRET}".encode()),
        *make_feed_calls("REFUSED", b"", status=400),
        make_api_call("availability", "DOWN", None, status=None),
    ]
    ingest_args = make_ingest_inputs(
        spark, calls, stored=[make_object_key("stored", "earlier")]
    )
    summary_columns = (*COUNT_COLUMNS, "feed_count", "row_count", "verdict")
    assert collect_sorted_tuples(
        ingest_fires(lake, *ingest_args).select(*summary_columns)
    ) == [(1, 1, 2, 6, 2, "failed")]

    outcomes = {
        row["data_id"]: row
        for row in collect_dicts(lake.read("audit", "fire_feed_outcomes"))
    }
    assert {
        feed: (row["status"], *map(row.get, COUNT_COLUMNS))
        for feed, row in outcomes.items()
    } == {
        "GOOD": ("ok", 1, 0, 0),
        "QUIET": ("ok", 0, 0, 0),
        "STORED": ("ok", 0, 0, 0),
        "BROKEN": ("ok", 0, 1, 0),
        "REFUSED": ("error", 0, 0, 1),
        "DOWN": ("error", 0, 0, 1),
    }
    assert outcomes["STORED"]["skipped_dates"] == [date(2024, 3, 7)]
    assert outcomes["REFUSED"]["errors"] == [
        f"{DAY}: HTTP 400 from https://source.example/***/REFUSED"
    ]
    assert outcomes["GOOD"]["is_late"] and "4 days behind" in caplog.text

    files = stored_files(lake)
    record_key = f"quarantine/stream/active_fires/ingest_date=2024-03-11/run/broken_{DAY}_payload_error.json"
    assert (
        set(files) == {make_object_key("good"), record_key}
        and files[make_object_key("good")] == TWO_ROW_CSV
    )
    assert json.loads(files[record_key])["raw_data"] == {"sample": "Invalid key ***"}
    assert SECRET.encode() not in files[record_key]

    assert collect_sorted_tuples(
        ingest_fires(lake, *ingest_args).select(*summary_columns)
    ) == [(1, 1, 2, 6, 2, "failed")]
    assert stored_files(lake) == files and lake.read("bronze", "fires").count() == 2

    next_run_df = ingest_fires(
        lake,
        *make_ingest_inputs(spark, make_feed_calls("GOOD", ONE_ROW_CSV, run="later")),
    )
    assert collect_sorted_tuples(next_run_df.select("batch_id", "verdict")) == [
        ("later", "skipped")
    ]


def test_write_failure_is_isolated_to_feed_and_date_is_retried(spark, lake):
    Path(lake.path, "raw", make_object_key("a", "run-1")).mkdir(parents=True)
    calls = [
        *make_feed_calls("A", ONE_ROW_CSV, "run-1"),
        *make_feed_calls("B", ONE_ROW_CSV, "run-1"),
        *make_feed_calls("A", ONE_ROW_CSV, "run-2"),
    ]
    outcomes_df = fetch_fires(lake, *make_ingest_inputs(spark, calls)).select(
        "batch_id", "data_id", *COUNT_COLUMNS
    )
    assert collect_sorted_tuples(outcomes_df) == [
        ("run-1", "A", 0, 0, 1),
        ("run-1", "B", 1, 0, 0),
        ("run-2", "A", 1, 0, 0),
    ]
    assert set(stored_files(lake)) == {
        make_object_key("b", "run-1"),
        make_object_key("a", "run-2"),
    }


@pytest.mark.parametrize(
    "table_name", ["manifest/active_fires", "audit/fire_feed_outcomes", "bronze/fires"]
)
def test_rerun_recovers_from_crash_before_commit(spark, lake, monkeypatch, table_name):
    ingest_args = make_ingest_inputs(
        spark, [*make_feed_calls("A", TWO_ROW_CSV), *make_feed_calls("B", b"junk")]
    )
    original_commit = Table.commit

    def failing_commit(table, *args):
        if table.path.endswith(table_name):
            raise ConnectionError("lost")
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "commit", failing_commit)
        ingest_fires(lake, *ingest_args)
    assert collect_sorted_tuples(
        ingest_fires(lake, *ingest_args).select(*COUNT_COLUMNS, "row_count")
    ) == [(1, 1, 0, 2)]
    assert len(stored_files(lake)) == 2


@pytest.mark.parametrize(
    ("damage", "failure"),
    [
        (ONE_ROW_CSV, DataQualityError),
        (TWO_ROW_CSV.replace(b"frp", b"power"), PySparkException),
    ],
)
def test_file_modified_after_landing_is_not_loaded(spark, lake, damage, failure):
    files_df = store_fire_files(
        lake, create_responses_df(spark, [make_api_call("area", "A", TWO_ROW_CSV)])
    )
    Path(lake.path, "raw", make_object_key("a")).write_bytes(damage)
    with pytest.raises(failure, match=f"a_{DAY}.csv"):
        fire_loader(lake).load(files_df)
    assert not lake.table("bronze", "fires").exists()


@pytest.mark.parametrize(("min_rows", "kept"), [(0, HEADER.encode()), (1, TWO_ROW_CSV)])
def test_stores_first_eligible_payload_per_object_key(spark, lake, min_rows, kept):
    calls = [
        make_api_call("area", "A", body)
        for body in (b"junk", HEADER.encode(), TWO_ROW_CSV, ONE_ROW_CSV)
    ]
    store_fire_files(lake, create_responses_df(spark, calls), min_rows)
    assert stored_files(lake) == {make_object_key("a"): kept}


def test_externally_landed_files_load_with_lineage_from_paths(lake):
    landed_files = {
        make_object_key("feed_a", "old"): TWO_ROW_CSV,
        make_object_key("bad"): b"junk",
        make_object_key("Odd Name"): ONE_ROW_CSV,
    }
    landed_files[make_object_key("empty", "_hidden")] = b""
    for key, body in landed_files.items():
        Path(lake.path, "raw", key).parent.mkdir(parents=True, exist_ok=True)
        Path(lake.path, "raw", key).write_bytes(body)
    for _ in range(2):
        outcomes_df = load_landed_files(lake, SECRET).select("object_key", "outcome")
        assert dict(collect_sorted_tuples(outcomes_df)) == dict(
            zip(landed_files, ("loaded", "unsound", "misnamed", "unsound"), strict=True)
        )
    assert {
        key
        for key, *_ in collect_sorted_tuples(lake.read("quarantine", "landed_files"))
    } == set(list(landed_files)[1:])
    bronze_df = lake.read("bronze", "fires")
    lineage = ("FEED_A", "old", make_object_key("feed_a", "old"), date(2024, 3, 11))
    assert (
        collect_sorted_tuples(
            bronze_df.select("data_id", "_batch_id", "_source_file", "_batch_date")
        )
        == [lineage] * 2
    )
    assert stored_files(lake) == landed_files


def test_uploads_preserve_metadata_and_rerun_loads_only_new_files(
    spark, lake, tmp_path
):
    extra_metadata = [
        ("Row_Count", "9"),
        ("batch_id", None),
        ("owner", "a"),
        ("OWNER", "b"),
    ]
    uploads = [
        (2, make_object_key("a"), at(), ONE_ROW_CSV, None),
        (1, make_object_key("a"), at(), TWO_ROW_CSV, extra_metadata),
    ]
    uploads.append(
        (3, make_object_key("b", SECRET), at(), f"Invalid key {SECRET}".encode(), None)
    )
    new_uploads = [
        (4, make_object_key("a", "a b+c:d"), at(), ONE_ROW_CSV, None),
        (5, make_object_key("A"), at(), ONE_ROW_CSV, None),
    ]
    for rows in (uploads, uploads + new_uploads):
        data_dir = write_inputs(tmp_path / "inputs", landed_files=rows)
        result_df = jobs.landed_file_load(spark, data_dir, lake.path, secret=SECRET)
    assert collect_sorted_tuples(result_df.select("outcome", "_batch_id")) == [
        ("loaded", "a b+c:d"),
        *[("loaded", "run")] * 2,
        ("misnamed", None),
        ("unsound", None),
    ]
    quarantined = collect_sorted_tuples(
        lake.read("quarantine", "landed_files").select("object_key", "sample")
    )
    assert quarantined == [
        (make_object_key("b", "***"), "Invalid key ***"),
        (make_object_key("A"), None),
    ]
    metadata = (
        lake.read("manifest", "active_fires")
        .filter("record_count = 2")
        .first()["metadata"]
    )
    assert metadata == {
        **{
            "source": "active_fires",
            "data_id": "A",
            "data_date": DAY,
            "batch_id": "run",
        },
        **{"ingest_date": "2024-03-11", "row_count": "9", "owner": "b"},
    }


def test_caller_can_add_metadata_to_fetched_files(spark, lake):
    extra_metadata = F.expr(
        "array(named_struct('meta_name', 'Operator', 'meta_text', 'night shift'))"
    )
    responses_df = create_responses_df(
        spark, [make_api_call("area", "A", ONE_ROW_CSV)]
    ).withColumn("extra_metadata", extra_metadata)
    assert (
        store_fire_files(lake, responses_df).first()["metadata"]["operator"]
        == "night shift"
    )


def test_quarantine_write_failure_is_isolated_to_feed(spark, lake):
    record_key = f"quarantine/stream/active_fires/ingest_date=2024-03-11/run/a_{DAY}_payload_error.json"
    Path(lake.path, "raw", record_key).mkdir(parents=True)
    outcomes_df = fetch_fires(
        lake,
        *make_ingest_inputs(
            spark, [*make_feed_calls("A", b"junk"), *make_feed_calls("B", ONE_ROW_CSV)]
        ),
    )
    assert collect_sorted_tuples(
        outcomes_df.select("data_id", "status", *COUNT_COLUMNS)
    ) == [("A", "error", 0, 0, 1), ("B", "ok", 1, 0, 0)]
    assert "write failed" in outcomes_df.filter("data_id = 'A'").first()["errors"][0]


def test_unreadable_listing_fails_all_feeds_and_leaves_run_pending(
    spark, lake, tmp_path
):
    calls = [
        call | {"response_id": response_id}
        for response_id, call in enumerate(
            [*make_feed_calls("A", ONE_ROW_CSV), *make_feed_calls("B", ONE_ROW_CSV)]
        )
    ]
    tables = {
        "ingest_runs": [{"batch_id": "run", "started_at": at(days=10)}],
        "fire_responses": calls,
    }
    alarms = []

    def ingest():
        summary_df = jobs.fire_ingest_batch(
            spark,
            str(tmp_path / "inputs"),
            lake.path,
            secret=SECRET,
            alarm=alarms.append,
        )
        return collect_sorted_tuples(
            summary_df.select(*COUNT_COLUMNS, "row_count", "verdict")
        )

    write_inputs(tmp_path / "inputs", **tables, raw_objects=None)
    assert ingest() == [(0, 0, 2, 0, "failed")]
    (tmp_path / "inputs/raw_objects.parquet").write_bytes(b"not a Parquet file")
    assert ingest() == [(0, 0, 2, 0, "failed")]
    assert (
        stored_files(lake) == {}
        and lake.read("audit", "fire_listing_errors").count() == 4
    )

    write_inputs(tmp_path / "inputs", **tables)
    assert ingest() == [(2, 0, 0, 2, "passed")]
    assert [alarm.rpartition(": ")[2] for alarm in alarms] == ["A, B"] * 2


def test_adopt_skips_already_loaded_files(spark, lake):
    loader = fire_loader(lake)
    loaded_df = loader.load(
        store_fire_files(
            lake, create_responses_df(spark, [make_api_call("area", "A", ONE_ROW_CSV)])
        )
    )
    external_df = loaded_df.withColumn("_ingested_at", F.lit(at()))
    loader.adopt(
        external_df.union(external_df.withColumn("_source_file", F.lit("another")))
    )
    assert collect_sorted_tuples(loader.table.read().select("_source_file")) == [
        ("another",),
        (make_object_key("a"),),
    ]


def test_bronze_rejects_rows_without_lineage(spark, lake):
    row = (
        *DETECTION.split(","),
        "A",
        "run",
        at(),
        None,
        "active_fires",
        date(2024, 3, 1),
    )
    with pytest.raises(PySparkException, match="_source_file must not be null"):
        fire_loader(lake).adopt(create_df(spark, "fire_bronze", [row]))


def test_quarantine_records_match_rejected_responses(spark, awkward_dir):
    validated_rows = collect_dicts(run_reference_sql(awkward_dir, "judged_areas"))
    rejected = {
        row["response_id"]: row
        for row in validated_rows
        if row["is_last"] and row["answered"] and row["reason"]
    }
    rejected = {
        response_id: row for response_id, row in rejected.items() if row["iso_date"]
    }
    records = collect_dicts(jobs.quarantine_sink(spark, awkward_dir))
    assert sorted(record["response_id"] for record in records) == sorted(rejected)
    stem_counts = Counter()
    for record in sorted(records, key=lambda record: record["response_id"]):
        row = rejected[record["response_id"]]
        name = f"{row['feed_token']}_{row['data_date']}"
        stem = f"quarantine/stream/active_fires/ingest_date={row['ingest_date']}/{row['batch_id']}/{name}_payload_error"
        stem_counts[stem] += 1
        assert record.pop("error_message")
        assert record == {
            "response_id": row["response_id"],
            "object_key": (
                f"{stem}.json"
                if stem_counts[stem] == 1
                else f"{stem}_{row['response_id']}.json"
            ),
            "source": "active_fires",
            "name": name,
            "batch_id": row["batch_id"],
            "ingest_date": row["ingest_date"],
            "error_type": "payload_error",
            "url": row["url"].replace("fake.key+42", "***"),
            "sample": row["body"]
            .replace(b"fake.key+42", b"***")[:2000]
            .decode(errors="replace")
            or None,
        }


def test_case_colliding_feed_names_get_distinct_quarantine_keys(spark, lake, tmp_path):
    calls = [
        make_api_call("area", feed, b"junk") | {"response_id": response_id}
        for response_id, feed in ((7, "a"), (8, "A"))
    ]
    records_df = jobs.quarantine_sink(
        spark, write_inputs(tmp_path / "inputs", fire_responses=calls), lake.path
    )
    stem = f"quarantine/stream/active_fires/ingest_date=2024-03-11/run/a_{DAY}_payload_error"
    assert collect_sorted_tuples(records_df.select("response_id", "object_key")) == [
        (7, f"{stem}.json"),
        (8, f"{stem}_8.json"),
    ]
    assert set(stored_files(lake)) == {f"{stem}.json", f"{stem}_8.json"}
