"""Tests for production-size fire response bodies: read batch size, selective parsing, and shuffle avoidance."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hazardlake import jobs
from hazardlake.plans.ingestion import fire_planning
from hazardlake.sources.inputs import read_input
from tests.support import (
    DETECTION,
    HEADER,
    create_arrow_table,
    at,
    collect_sorted_tuples,
    write_inputs,
)

BASE_API_CALL = {
    "batch_id": "run",
    "endpoint": "area",
    "url": "",
    "requested_at": at(),
    "http_status": 200,
}


def test_reads_row_group_with_over_2gb_of_bodies(spark, tmp_path):
    body = f"{HEADER}\n{DETECTION}{'D' * 4_200_000}".encode()
    calls = create_arrow_table(
        "fire_responses", [BASE_API_CALL | {"response_id": i} for i in range(520)]
    )
    bodies = pa.DictionaryArray.from_arrays(
        pa.array([0] * len(calls), pa.int32()), [body]
    )
    path = tmp_path / "fire_responses.parquet"
    pq.write_table(
        calls.drop_columns("body").append_column("body", bodies),
        path,
        dictionary_pagesize_limit=8 << 20,
    )
    assert pq.read_metadata(path).num_row_groups == 1

    responses_df = read_input(spark, str(tmp_path), "fire_responses")
    assert (
        responses_df.agg(F.sum(F.octet_length("body"))).first()[0]
        == 520 * len(body)
        > 2**31
    )
    assert (
        responses_df.sparkSession is spark
        and spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "4096"
    )


def test_validates_only_bodies_that_determine_an_outcome(spark, tmp_path, monkeypatch):
    availability = BASE_API_CALL | {"endpoint": "availability", "data_id": "A"}
    availability["body"] = b"data_id,min_date,max_date\nA,2024-01-01,2024-03-02"
    area = BASE_API_CALL | {
        "data_id": "A",
        "data_date": "2024-03-02",
        "body": f"{HEADER}\n{DETECTION}".encode(),
    }
    stored = {"data_date": "2024-03-01"}
    no_target = {"data_date": "2024-02-01"}
    closed = {"batch_id": "closed"}
    calls = [
        availability,
        area,
        area,
        area | stored,
        area | no_target,
        availability | closed,
        area | closed,
    ]
    data_dir = write_inputs(
        tmp_path,
        fire_responses=[call | {"response_id": i} for i, call in enumerate(calls)],
        ingest_runs=[("run", at(), None, 2, None), ("closed", at(), at(), 2, [])],
        raw_objects=[
            {
                "object_key": "api/active_fires/ingest_date=2024-03-01/old/a_2024-03-01.csv"
            }
        ],
    )
    validated_ids = []
    original_validate = fire_planning.judge_areas

    def validate_spy(responses_df):
        validated_ids.extend(collect_sorted_tuples(responses_df.select("response_id")))
        return original_validate(responses_df)

    monkeypatch.setattr(fire_planning, "judge_areas", validate_spy)
    assert collect_sorted_tuples(
        jobs.payload_routing(spark, data_dir).select("outcome")
    ) == [("skipped",), ("written",)]
    assert validated_ids == [(2,)]


def test_raw_ingestion_does_not_shuffle_bodies(spark, awkward_dir):
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext.setJobDescription("landing bodies")
    try:
        for job in (
            jobs.raw_payload_sink,
            jobs.ndjson_page_sink,
            jobs.fire_fetch_and_validate,
            jobs.payload_scan,
        ):
            job(spark, awkward_dir)
    finally:
        spark.sparkContext.setJobDescription(None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        status_store.executionsList().takeRight(100)
    )
    plans = [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == "landing bodies"
    ]
    shuffle_inputs = [
        columns
        for plan in plans
        for columns in re.findall(r"\) Exchange\nInput .*", plan)
    ]
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if re.search("body#|content#", columns)
    ]
