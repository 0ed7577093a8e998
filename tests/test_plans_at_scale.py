"""Tests for scaling behavior that small tables would hide: skew handling, predicate pushdown and column pruning."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hazardlake import jobs
from hazardlake.operators import lookups, merge, nearby
from hazardlake.operators.lookups import skew_safe
from hazardlake.operators.proximity import SearchRadius, proximity_join
from hazardlake.operators.rules import with_min_thresholds
from hazardlake.operators.timelines import find_runs, with_lag, with_row_number
from hazardlake.operators.trailing import with_baseline, with_rate_of_change
from hazardlake.plans.gold.stars import publish_vessel_star
from hazardlake.plans.gold.stations import read_rules_and_regions
from hazardlake.plans.silver.feed_tables import merge_feed
from hazardlake.plans.silver.feeds import POSITIONS, read_clean
from hazardlake.plans.silver.fires import merge_detections, read_detections
from hazardlake.sources.inputs import read_input
from hazardlake.sources.lake import Lake
from hazardlake.streaming.messages import get_on_time_rows
from tests.support import create_df, collect_sorted_tuples

ROW_COUNT = 120_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with scaled-down size thresholds, so small inputs get cluster-scale query plans."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def one_hot_key(cluster):
    """Return a DataFrame with a single key and one row every 15 seconds for three weeks."""
    return cluster.range(ROW_COUNT, numPartitions=8).select(
        (F.col("id") < 0).alias("key"),
        F.timestamp_seconds(F.col("id") * 15).alias("at"),
        F.sin("id").alias("value"),
    )


def count_rows_per_task(df):
    """Return the number of rows produced by each task in the final stage."""
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    return partition_ids.value_counts().field("counts").to_pylist()


def get_final_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_lag(df, ["key"], ["at"], ["value"]),
        lambda df: with_row_number(df, ["key"], ["at"], "number"),
        lambda df: with_baseline(df, ["key"], "at", "value", timedelta(days=7)),
        lambda df: with_rate_of_change(df, ["key"], "at", "value", timedelta(hours=6)),
    ],
    ids=["previous", "row number", "baseline", "rate of change"],
)
def test_hot_key_is_distributed_across_tasks(one_hot_key, operator):
    row_counts = count_rows_per_task(operator(one_hot_key))
    assert sum(row_counts) == ROW_COUNT and max(row_counts) < 0.15 * ROW_COUNT


def test_skew_safe_aggregate_join_splits_hot_key(one_hot_key):
    totals_df = one_hot_key.groupBy("key").count()
    assert "skew=true" not in get_final_plan(one_hot_key.join(totals_df, "key"))
    assert "skew=true" in get_final_plan(one_hot_key.join(skew_safe(totals_df), "key"))


def run_skewed_proximity_join(cluster, anchor_count, point_count):
    def create_dense_points(count):
        coords = (0.5 + F.sin("id") / 100).alias("lat"), (
            0.5 + F.cos("id") / 100
        ).alias("lon")
        return cluster.range(count, numPartitions=8).select(
            *coords, F.timestamp_micros("id").alias("at")
        )

    return proximity_join(
        create_dense_points(anchor_count),
        create_dense_points(point_count),
        SearchRadius(100, timedelta(hours=1)),
    )


def test_proximity_join_with_few_anchors_does_not_shuffle_points(cluster):
    assert "hashpartitioning" not in get_final_plan(
        run_skewed_proximity_join(cluster, 3, 100).select("distance_km")
    )


def test_proximity_join_splits_skewed_points(cluster, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    assert "skew=true" in get_final_plan(
        run_skewed_proximity_join(cluster, 1, ROW_COUNT).select("distance_km")
    )


def test_proximity_join_splits_skewed_anchors(cluster, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 100)
    row_counts = count_rows_per_task(run_skewed_proximity_join(cluster, 12_000, 10))
    assert sum(row_counts) == ROW_COUNT and max(row_counts) < 0.15 * ROW_COUNT


def test_nearby_summary_avoids_all_pairs_comparison_in_dense_area(spark, monkeypatch):
    def create_points_within_hour(count):
        coords = (0.5 + F.sin("id") / 100).alias("lat"), (
            0.5 + F.cos("id") / 100
        ).alias("lon")
        timestamp = F.timestamp_micros(F.col("id") * (3_600_000_000 // count))
        return spark.range(count).select("id", *coords, timestamp.alias("at"))

    comparison_counts = []
    original_evaluate = nearby._judge

    def evaluate_spy(candidates_df, *args):
        comparison_counts.append(candidates_df.count())
        return original_evaluate(candidates_df, *args)

    monkeypatch.setattr(nearby, "_judge", evaluate_spy)
    positions_df = (
        create_points_within_hour(ROW_COUNT)
        .withColumn("vessel", F.col("id") % 10)
        .drop("id")
    )
    summary_df = nearby.summarise_nearby(
        create_points_within_hour(1000),
        positions_df,
        SearchRadius(100, timedelta(hours=1)),
    )
    assert summary_df.agg(F.sum("point_count")).first()[0] == 1000 * ROW_COUNT
    assert sum(comparison_counts) < 0.01 * 1000 * ROW_COUNT


@pytest.mark.parametrize(
    "name", ["quake_vessel_exposure", "buoy_anomalies", "disaster_corroboration"]
)
def test_anchor_time_ranges_are_pushed_down_to_positions_scan(
    spark, awkward_dir, capsys, name
):
    jobs.JOBS[name](spark, awkward_dir).explain("formatted")
    (pushed_filters,) = re.findall(
        r"vessel_positions.parquet\]\nPushedFilters: .*", capsys.readouterr().out
    )
    assert (
        "GreaterThanOrEqual(observed_at" in pushed_filters
        and "LessThanOrEqual(observed_at" in pushed_filters
    )


def test_threshold_lookup_does_not_explode_or_shuffle_readings(spark, awkward_dir):
    readings_df = read_input(spark, awkward_dir, "station_readings").filter(
        "abs(lat + lon) < 999"
    )
    result_df = with_min_thresholds(
        readings_df, *read_rules_and_regions(spark, awkward_dir), {"limit": "buoy_z"}
    )
    plan = get_final_plan(result_df)
    assert "Generate" not in plan and set(
        re.findall(r"hashpartitioning\((\w+)", plan)
    ) == {"_scope"}


def test_staging_partially_deduplicates_before_its_only_shuffle(spark, awkward_dir):
    for clean_df in (
        read_detections(spark, awkward_dir),
        read_clean(spark, awkward_dir, POSITIONS),
    ):
        plan = get_final_plan(clean_df)
        assert plan.count("Exchange ") == 1
        assert re.search(r"WindowGroupLimit .*Partial", plan.partition("Exchange ")[2])


def test_payload_is_parsed_once_despite_downstream_filters(spark, awkward_dir):
    on_time_df = get_on_time_rows(
        read_input(spark, awkward_dir, "stream_messages"), POSITIONS
    )
    assert get_final_plan(on_time_df).count("parseJson") == 1


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("source_health", "body"),
        ("request_validation", "body"),
        ("fire_load_verdict", "latitude"),
        ("spatial_key_coverage", "summary"),
        ("quake_vessel_exposure", "vessel_name"),
    ],
)
def test_unused_wide_columns_are_pruned(spark, awkward_dir, capsys, name, unread):
    jobs.JOBS[name](spark, awkward_dir).explain("formatted")
    schemas = re.findall("ReadSchema: .*", capsys.readouterr().out)
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of the latest write to each table."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans["/".join(path.split("/")[-3:-1])] = get_final_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


def test_silver_writes_shuffle_once_and_fact_write_does_not_shuffle(
    spark, awkward_dir, lake, written_plans
):
    merge_detections(lake, read_input(spark, awkward_dir, "fire_bronze"))
    merge_feed(lake, read_input(spark, awkward_dir, "vessel_positions"), POSITIONS)
    publish_vessel_star(lake, lake.table("silver", "vessel_positions"))
    expected = {
        "silver/fires": 1,
        "silver/vessel_positions": 1,
        "gold/fact_vessel_position": 0,
    }
    assert {
        name: written_plans[name].count("Exchange ") for name in expected
    } == expected


def test_large_partition_is_sharded_unless_hot_key_exceeds_shard_size(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "ROWS_PER_SHARE", 100)
    df = cluster.range(1000).select(
        (F.col("id") % 500).alias("key"), F.lit("mon").alias("day")
    )
    assert (
        merge.estimate_shard_count(df.withColumn("key", F.lit(1)), "day", "key") is None
    )

    def count_per_key(input_df):
        return input_df.groupBy(
            *merge.keys_with_shard(input_df, ["key"]), "day"
        ).count()

    table = Lake(cluster, str(tmp_path)).table("silver", "rows", "day")
    merge.rebuild_table(
        table,
        df,
        ["key"],
        count_per_key,
        shares=merge.estimate_shard_count(df, "day", "key"),
    )
    assert sorted(collect_sorted_tuples(table.read())) == [
        (key, "mon", 2) for key in range(500)
    ]
    assert 5 < len(table.read().inputFiles()) <= 10


def test_large_upsert_with_few_updates_does_not_shuffle_existing_rows(
    cluster, tmp_path, monkeypatch
):
    def create_batch(start_id, version):
        return cluster.range(start_id, start_id + 1000).withColumn(
            "version", F.lit(version)
        )

    join_strategies = []
    original_revise = merge.revise

    def revise_spy(table, existing_df, *args):
        join_strategies.append(re.search(r"\w+Join", get_final_plan(existing_df))[0])
        original_revise(table, existing_df, *args)

    monkeypatch.setattr(merge, "revise", revise_spy)
    table = (
        Lake(cluster, str(tmp_path)).table("silver", "rows").replace(create_batch(0, 1))
    )
    merge.upsert(
        table,
        create_batch(990, 2),
        ["id"],
        lambda df: df.groupBy("id").agg(F.max("version").alias("version")),
    )
    assert sorted(collect_sorted_tuples(table.read())) == [
        (key, 1 if key < 990 else 2) for key in range(1990)
    ]
    assert join_strategies == ["BroadcastHashJoin"]


def test_tree_search_is_used_only_for_large_point_groups_near_many_anchors(
    spark, monkeypatch
):
    def create_colocated_points(count, lat):
        coords = F.lit(lat).alias("lat"), F.lit(0.5).alias("lon")
        return spark.range(count, numPartitions=1).select(
            "id", *coords, F.timestamp_seconds("id").alias("at")
        )

    point_counts = set()
    original_summaries = nearby._summaries

    def summaries_spy(points_df, path):
        point_counts.add(points_df.count())
        return original_summaries(points_df, path)

    monkeypatch.setattr(nearby, "_summaries", summaries_spy)
    near_vessel_df, distant_vessel_df = (
        create_colocated_points(200, lat).withColumn("id", F.lit(-1))
        for lat in (0.5, 40.5)
    )
    points_df = (
        near_vessel_df.union(distant_vessel_df)
        .union(create_colocated_points(50, 0.5))
        .withColumnRenamed("id", "vessel")
    )
    summary_df = nearby.summarise_nearby(
        create_colocated_points(150, 0.5).union(create_colocated_points(1, 40.5)),
        points_df,
        SearchRadius(100, timedelta(hours=1)),
    )
    assert summary_df.agg(F.sum("point_count")).first()[0] == 150 * 250 + 200
    assert point_counts == {200}


def test_version_diff_ignores_unselected_columns(spark, lake):
    table = lake.table("silver", "rows")
    for rows in (
        [(1, 1.0, "a"), (2, 2.0, "b"), (3, 3.0, "c")],
        [(1, 1.0, "renamed"), (2, 2.5, "b"), (4, None, "d")],
    ):
        table.replace(create_df(spark, "key int, lat double, name string", rows))
    assert collect_sorted_tuples(table.differences(1, 2, ["key", "lat"])) == [
        (2, 2.0),
        (2, 2.5),
        (3, 3.0),
        (4, None),
    ]
    assert table.differences(2, 2, ["key", "lat"]).isEmpty()


def test_z_score_filter_keeps_baseline_codegen_within_jit_limit(one_hot_key, capsys):
    scored_df = with_baseline(
        one_hot_key.filter("value > 0.99"), ["key"], "at", "value", timedelta(days=7)
    )
    outliers_df = scored_df.filter(F.round(F.abs("z_score"), 6) >= 1)
    assert outliers_df.toArrow().num_rows > 0
    outliers_df.explain("codegen")
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_find_runs_buffers_rows_at_most_twice_per_task(one_hot_key):
    runs_df = find_runs(one_hot_key, ["key"], "at", F.array(F.lit(1)))
    stages = get_final_plan(runs_df).split("Exchange ")
    assert max(len(re.findall(r"Sort \[|Aggregate\(", stage)) for stage in stages) == 2
    assert runs_df.toArrow()["row_count"].to_pylist() == [ROW_COUNT]
