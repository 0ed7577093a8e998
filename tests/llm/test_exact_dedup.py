import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazardlake.llm import exact_dedup, queries
from hazardlake.llm.exact_dedup import (
    build_directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from hazardlake.operators import lookups
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    prose,
    write_corpus,
)
from tests.support import collect_dicts, create_df, collect_sorted_tuples


def groups(result_df):
    return collect_sorted_tuples(
        result_df.select("doc_id", "keep_id", "group_size", "kept")
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    for data_dir in (sample_dir, write_corpus(tmp_path, documents=edge_case_docs)):
        assert_matches_sql(spark, queries.exact_copy_groups, data_dir)


def test_keeps_longest_original_text_and_breaks_ties_by_lowest_id(spark):
    result_df = find_exact_duplicates(
        create_documents_df(
            spark, ["ab", "a b", "a\tb", "A b", "a\u00a0b", None, "", "\n"]
        )
    )
    assert groups(result_df) == [
        *[(0, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False)],
        *[(3, 3, 1, True), (4, 4, 1, True)],
        *[(5, 7, 3, False), (6, 7, 3, False), (7, 7, 3, True)],
    ]
    assert (
        result_df.where("doc_id = 2").first()["text_sha256"]
        == hashlib.sha256(b"ab").hexdigest()
    )


@pytest.mark.parametrize("hashes", [1, 3])
def test_resolves_hash_collisions_by_comparing_bytes_across_pages(spark, hashes):
    texts = [f"text {doc_id % 20:02d}" for doc_id in range(200)]
    result_df = find_exact_duplicates(
        create_documents_df(spark, texts),
        bucket_bytes=1000,
        hash_of=lambda key: F.xxhash64(key) % hashes,
    )
    assert sorted(groups(result_df)) == [
        (doc_id, doc_id % 20, 10, doc_id < 20) for doc_id in range(200)
    ]


def test_directory_doubling_splits_only_overflowing_buckets(spark):
    # Each key takes 1,000 bytes including overhead. Fifteen fall in the first 1/16 of the hash space, one in the last.
    entries_df = create_df(
        spark,
        "key binary, hash bigint",
        [(b"k" * 936, prefix << 56) for prefix in [*range(15), -1]],
    )
    directory = build_directory(entries_df, bucket_bytes=4000)
    slots = sorted(collect_dicts(directory.slots), key=lambda slot: slot["slot"])
    assert [slot["slot"] for slot in slots] == list(range(2**directory.depth))
    slots_per_bucket = Counter((slot["bucket"], slot["local_depth"]) for slot in slots)
    assert slots_per_bucket == {
        (0, 6): 1,
        (1, 6): 1,
        (2, 6): 1,
        (3, 6): 1,
        (4, 4): 4,
        (8, 3): 8,
    } | {(first_slot, 2): 16 for first_slot in (16, 32, 48)}


def test_distributes_skewed_key_across_pages_without_python_udfs(spark, monkeypatch):
    materialized_dfs = []
    plans = []
    original_materialize = exact_dedup.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    text_col = F.when(F.col("id") % 3 == 0, "the same").otherwise(
        F.col("id").cast("string")
    )
    result_df = find_exact_duplicates(
        spark.range(30_000).select(F.col("id").alias("doc_id"), text_col.alias("text")),
        50_000,
    )
    counts = collect_sorted_tuples(result_df.groupBy("group_size", "kept").count())
    assert counts == [(1, True, 20_000), (10_000, False, 9999), (10_000, True, 1)]
    assert (
        materialized_dfs[-1]
        .groupBy("bucket", "page")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1500
    )
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def test_keeps_long_texts_that_differ_only_in_last_character(spark):
    long_text = prose(0, 300_000)
    assert groups(
        find_exact_duplicates(
            create_documents_df(
                spark, [long_text + "a", long_text + "b", long_text + " a"]
            )
        )
    ) == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_handles_duplicate_rows_null_ids_and_conflicting_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (None, None),
    ]
    conflicting_columns = dict.fromkeys(
        ["kept", "key", "hash", "text_hash", "rows", "page"], F.lit("mine")
    )
    docs_df = create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(conflicting_columns)
    assert find_exact_duplicates(docs_df).where("kept").count() == 4
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df) == [
        (*row, *["mine"] * 6) for row in [(1, "a"), (1, "b"), (None, "c"), (None, None)]
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
