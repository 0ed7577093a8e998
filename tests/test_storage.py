import json
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hazardlake.operators.dedup import greatest_per_key
from hazardlake.operators.merge import upsert
from hazardlake.operators.portions import split_by_range
from hazardlake.sources import tables
from hazardlake.sources.lake import Lake
from hazardlake.sources.objects import KEY_CONFLICT_ERROR
from hazardlake.sources.scratch import shared_folder
from hazardlake.sources.tables import (
    WriterOffset,
    SchemaMismatchError,
    WriterResetError,
)
from tests.support import collect_dicts, create_df, stored_files, collect_sorted_tuples

ROW_SCHEMA = "key int, day string, version int"
OBJECT_SCHEMA = "object_key string, content binary"

get_latest_per_key = partial(greatest_per_key, keys=["key"], order=["version"])


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_is_read_from_session_config():
    assert (
        shared_folder(make_stub_session("yarn", "hdfs://nodes/shared/"))
        == "hdfs://nodes/shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session(master, None))


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_append_with_writer_offset_is_idempotent(spark, lake, partition_by):
    table = lake.table("bronze", "rows", partition_by)
    for offset in (0, 0, 1, 0):
        table.append(
            create_df(spark, ROW_SCHEMA, [(1, "mon", 1)]),
            WriterOffset("some/writer", offset),
        )
    assert collect_sorted_tuples(lake.read("bronze", "rows")) == [(1, "mon", 1)] * 2
    assert (table.progress("some/writer"), table.progress("another")) == (1, None)
    with pytest.raises(WriterResetError):
        table.append(
            create_df(spark, ROW_SCHEMA, []),
            WriterOffset("some/writer", 0, origin="anew"),
        )


def test_commit_metadata_stays_bounded_and_downstream_table_gets_each_row_once(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_AT", 3)
    table = lake.table("bronze", "rows", "day")
    downstream = lake.table("silver", "rows")
    for offset in range(10):
        table.append(
            create_df(spark, ROW_SCHEMA, [(offset, "mon", 1)]),
            WriterOffset("stream", offset),
        )
        if offset in (1, 9):
            downstream.append(*table.news_for(downstream))
    latest_commit = json.loads(
        max(Path(table.path, "_commits").glob("*.json")).read_text()
    )
    assert len(latest_commit["folders"]) == 2 and len(latest_commit["marks"]) == 1
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(downstream.read())
        == [(offset, "mon", 1) for offset in range(10)]
    )


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_empty_table_preserves_columns(spark, lake, partition_by):
    written_df = lake.publish(
        "silver", "rows", create_df(spark, ROW_SCHEMA, []), partition_by
    )
    assert (written_df.columns, written_df.count()) == (["key", "day", "version"], 0)


def test_replaced_and_uncommitted_writes_are_reported_but_not_deleted(spark, lake):
    df = create_df(spark, ROW_SCHEMA, [(1, "mon", 1)])
    table = lake.table("silver", "rows").replace(df).replace(df)
    table.draft(df)
    unused = table.unused_folders()
    assert len(unused) == 2 and all(Path(folder).is_dir() for folder in unused)
    assert not any(
        folder in file for folder in unused for file in table.read().inputFiles()
    )


def test_append_rejects_schema_mismatch(spark, lake):
    table = lake.table("bronze", "rows").append(
        create_df(spark, ROW_SCHEMA, [(1, "mon", 1)])
    )
    with pytest.raises(SchemaMismatchError):
        table.append(create_df(spark, ROW_SCHEMA + ", extra int", [(2, "mon", 1, 0)]))
    assert table.read().count() == 1


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    table = lake.table("silver", "rows", "day")
    upsert(
        table,
        create_df(spark, ROW_SCHEMA, [(1, "mon", 5), (2, "tue", 5), (3, "tue", 5)]),
        ["key"],
        get_latest_per_key,
    )
    monday_files = [file for file in table.read().inputFiles() if "day=mon" in file]
    upsert(
        table,
        create_df(spark, ROW_SCHEMA, [(2, "tue", 6), (3, "tue", 4), (4, "wed", 1)]),
        ["key"],
        get_latest_per_key,
    )
    assert collect_sorted_tuples(table.read()) == [
        (1, "mon", 5),
        (2, "tue", 6),
        (3, "tue", 5),
        (4, "wed", 1),
    ]
    assert [
        file for file in table.read().inputFiles() if "day=mon" in file
    ] == monday_files


def test_upsert_appends_new_keys_and_rewrites_only_changed_folders(spark, tmp_path):
    table = Lake(spark, str(tmp_path / "a %20+b")).table("silver", "rows", "day")

    def upsert_and_list_files(*rows):
        upsert(
            table,
            create_df(
                spark, ROW_SCHEMA, [(key, "a b:c/+", version) for key, version in rows]
            ),
            ["key"],
            get_latest_per_key,
        )
        return set(table.read().inputFiles())

    v1_files = upsert_and_list_files((1, 5))
    v2_files = upsert_and_list_files((1, 4), (2, 5))
    assert (
        v1_files < v2_files == upsert_and_list_files((1, 5), (2, 5))
        and table.version() == 2
    )
    assert upsert_and_list_files((2, 6)) & v2_files == v1_files
    assert collect_sorted_tuples(table.read().select("key", "version")) == [
        (1, 5),
        (2, 6),
    ]


def test_failed_upsert_leaves_table_readable(spark, lake):
    def fail_on_existing_rows(df):
        version = F.when(F.col("version") == 5, F.raise_error("stopped")).otherwise(
            F.col("version")
        )
        return get_latest_per_key(df.withColumn("version", version))

    table = lake.table("silver", "rows", "day").replace(
        create_df(spark, ROW_SCHEMA, [(1, "mon", 5), (2, "mon", 5)])
    )
    with pytest.raises(PySparkException, match="stopped"):
        upsert(
            table,
            create_df(spark, ROW_SCHEMA, [(1, "mon", 6)]),
            ["key"],
            fail_on_existing_rows,
        )
    assert collect_sorted_tuples(table.read()) == [(1, "mon", 5), (2, "mon", 5)]


def test_lake_path_supports_special_characters(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "my lake é"))
    lake.raw.put(create_df(spark, OBJECT_SCHEMA, [("a/b", b"x")])).collect()
    assert (
        lake.publish(
            "gold", "rows", create_df(spark, ROW_SCHEMA, [(1, "a b:c", 1)]), "day"
        ).count()
        == 1
    )
    assert stored_files(lake) == {"a/b": b"x"}


def test_objects_round_trip_byte_for_byte_without_path_traversal(spark, lake, tmp_path):
    keys = [
        "a/b.csv",
        "a/b.csv.gz",
        "a//b.csv",
        "../../b.csv",
        "a/./b.csv",
        "a/" + "x" * 400,
        "a/\0",
        "é %20/b",
    ]
    objects = {key: bytes(range(256)) * i for i, key in enumerate(keys)}
    write_results = collect_dicts(
        lake.raw.put(create_df(spark, OBJECT_SCHEMA, objects.items()))
    )
    assert {row["write_error"] for row in write_results} == {None}
    assert stored_files(lake) == {
        row["stored_path"]: objects[row["object_key"]] for row in write_results
    }
    sizes = {
        path: len(content)
        for path, content in stored_files(lake).items()
        if path.startswith("a/")
    }
    assert dict(collect_sorted_tuples(lake.raw.list("a"))) == sizes
    retrieved_df = lake.raw.get(
        create_df(spark, "object_key string", [(key,) for key in [*keys, "absent"]])
    )
    assert dict(collect_sorted_tuples(retrieved_df)) == objects | {"absent": None}
    assert all(
        Path(lake.path, "raw") in path.parents
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


def test_task_retry_after_writing_files_is_idempotent(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    objects = {f"batch/{i}": bytes([i]) for i in range(20)}
    write_results_df = lake.raw.put(create_df(spark, OBJECT_SCHEMA, objects.items()))
    manifest_df = lake.publish(
        "manifest",
        "files",
        write_results_df.mapInArrow(fail_first_attempt, write_results_df.schema),
    )
    assert collect_sorted_tuples(manifest_df.select("object_key", "write_error")) == [
        (key, None) for key in sorted(objects)
    ]
    assert stored_files(lake) == objects


def test_existing_object_is_never_overwritten(spark, lake):
    write_results = [
        collect_dicts(lake.raw.put(create_df(spark, OBJECT_SCHEMA, [("key", body)])))[0]
        for body in (b"one", b"one", b"two")
    ]
    assert [row["write_error"] for row in write_results] == [
        None,
        None,
        KEY_CONFLICT_ERROR,
    ]
    assert stored_files(lake) == {"key": b"one"}


@pytest.mark.parametrize("values", [[], [4], [1, 1, 1, 2], list(range(30))])
def test_split_by_range_returns_each_row_once_in_order(spark, values):
    batches = split_by_range(
        create_df(spark, "value int", [(value,) for value in values]), F.col("value"), 3
    )
    assert [
        value
        for batch_df in batches
        for (value,) in sorted(collect_sorted_tuples(batch_df))
    ] == values
