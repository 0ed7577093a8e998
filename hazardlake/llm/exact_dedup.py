"""Exact deduplication with an extendible hash index in shared storage, using only DataFrame operations.

The directory maps the prefix of a key's hash to a bucket, so each bucket covers a hash range. While any bucket
exceeds its capacity, the directory doubles and those buckets split. Each bucket is then processed by one task,
which resolves hash collisions by chaining and comparing key bytes; equal hashes alone never imply a duplicate.

Splitting cannot separate duplicates of the same text. When they overflow a bucket, it gets overflow pages that
are partitioned independently, and only one entry per page and key goes through a second comparison.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlake.llm.corpus import apply_dedup_decisions, text_hash
from hazardlake.operators.lookups import skew_safe
from hazardlake.sources.scratch import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
BUCKET_BYTES = 64 << 20

# The directory is broadcast, so it is capped at 2**MAX_DEPTH slots. Beyond that, buckets use overflow pages.
MAX_DEPTH = 21

_ENTRY_BYTES = 64
_MIN_BUCKET_BYTES = 32 << 10
_BUCKETS_PER_PARTITION = 4
_CHAIN_ENTRY_COLUMNS = ["hash", "page", "link"]


@dataclass(frozen=True)
class HashDirectory:
    """Extendible hash directory with global depth `depth`, whose buckets are spread over `owners` partitions.

    `slots` has 2**`depth` rows: `slot`, its bucket's `local_depth`, the `bucket` and its number of `pages`.
    """

    slots: DataFrame
    depth: int
    owners: int


def find_exact_duplicates(
    documents: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    hash_of: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group documents whose `text` is identical after removing ASCII whitespace.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the text without
    whitespace) and `text_hash`. The row with the most code points is kept, with ties broken by lowest `doc_id`.

    Null text is treated as empty, and texts of any length are compared in full. A null `doc_id` sorts last in ties.
    Duplicate rows each count towards `group_size`, and exactly one row per group is `kept`. Other columns are
    ignored, and empty input returns no rows. `hash_of` (returning a bigint) and `bucket_bytes` never affect the result.
    """
    text = F.coalesce(documents["text"], F.lit(""))
    entries = documents.select(
        "doc_id",
        text_hash(documents).alias("text_hash"),
        F.length(text).alias("length"),
        F.regexp_replace(text, WHITESPACE_PATTERN, "").cast("binary").alias("key"),
    ).withColumn("hash", hash_of(F.col("key")))
    index = materialize(
        _assign_to_buckets(entries, build_directory(entries, bucket_bytes))
    )

    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash"]
    overflow_entries = _merge_pages(index.filter(F.col("pages") > 1))
    return (
        index.filter(F.col("pages") == 1)
        .select(columns)
        .union(overflow_entries.select(columns))
    )


def drop_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the row kept from each `find_exact_duplicates` group, preserving all columns."""
    return apply_dedup_decisions(
        documents, find_exact_duplicates(documents, bucket_bytes)
    )


def build_directory(
    entries: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> HashDirectory:
    """Build the hash directory, doubling it until no splittable bucket holds more than `bucket_bytes` of keys."""
    spark = entries.sparkSession
    size = F.sum(F.octet_length("key") + _ENTRY_BYTES).alias("bytes")
    prefix_sizes = materialize(
        entries.groupBy(_hash_prefix(MAX_DEPTH).alias("cell")).agg(size)
    )
    total = prefix_sizes.agg(F.sum("bytes")).first()[0] or 0

    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        total // (bucket_bytes * _BUCKETS_PER_PARTITION),
    )
    capacity = min(
        bucket_bytes,
        max(total // (num_partitions * _BUCKETS_PER_PARTITION), _MIN_BUCKET_BYTES),
    )
    # Start at this depth: with fewer slots, even the average bucket would exceed its capacity.
    depth = min(int(math.log2(max(total / capacity, 1))), MAX_DEPTH)
    slots = spark.range(1 << depth).select(
        F.col("id").alias("slot"), F.lit(depth).alias("local_depth")
    )
    slots = _assign_page_counts(
        slots.withColumn("pages", F.lit(None).cast("bigint")),
        prefix_sizes,
        depth,
        capacity,
    )
    while not slots.filter(F.isnull("pages")).isEmpty():
        depth += 1
        slots = _assign_page_counts(
            _double_directory(slots), prefix_sizes, depth, capacity
        )

    first_slot = F.col("slot") - F.col("slot") % F.pow(
        2, depth - F.col("local_depth")
    ).cast("bigint")
    return HashDirectory(slots.withColumn("bucket", first_slot), depth, num_partitions)


def _hash_prefix(count: int) -> Column:
    return F.shiftright(F.shiftrightunsigned("hash", 64 - MAX_DEPTH), MAX_DEPTH - count)


def _assign_page_counts(
    slots: DataFrame, prefix_sizes: DataFrame, depth: int, capacity: int
) -> DataFrame:
    """Assign a page count to each new bucket, leaving it null if the bucket must be split."""
    slot_sizes = prefix_sizes.groupBy(
        F.shiftright("cell", MAX_DEPTH - depth).alias("slot")
    ).agg(F.sum("bytes").alias("load"), F.max("bytes").alias("indivisible"))
    needs_split = F.col("load") - F.col("indivisible") > capacity
    page_count = F.when(needs_split, None).otherwise(
        F.greatest(F.floor(F.col("load") / capacity), F.lit(1))
    )
    sized_slots = slots.join(slot_sizes, "slot", "left")
    return materialize(
        sized_slots.select(
            "slot", "local_depth", F.coalesce("pages", page_count).alias("pages")
        )
    )


def _double_directory(slots: DataFrame) -> DataFrame:
    """Replace each slot with two. Buckets over capacity are split; other buckets are shared by both new slots."""
    return slots.select(
        F.explode(F.array(F.col("slot") * 2, F.col("slot") * 2 + 1)).alias("slot"),
        (F.col("local_depth") + F.isnull("pages").cast("int")).alias("local_depth"),
        "pages",
    )


def _assign_to_buckets(entries: DataFrame, directory: HashDirectory) -> DataFrame:
    """Repartition by bucket and page, mark duplicates per page, and number each hash's distinct keys as `link`."""
    partitioned = (
        entries.withColumn("slot", _hash_prefix(directory.depth))
        .join(F.broadcast(directory.slots), "slot")
        .withColumn("page", F.pmod(F.xxhash64("doc_id", "text_hash"), "pages"))
        .repartition(directory.owners, "bucket", "page")
    )
    chain_window = Window.partitionBy("hash", "bucket", "page").orderBy("key")
    dedup_window = Window.partitionBy("hash", "bucket", "page", "key").orderBy(
        _dedup_sort_key()
    )
    group_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partitioned.withColumns(
        {
            "keep_id": F.first("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "kept": F.row_number().over(dedup_window) == 1,
        }
    ).withColumn("link", F.dense_rank().over(chain_window))
    needs_page_merge = F.col("kept") & (F.col("pages") > 1)
    return ranked.withColumns(
        {
            "text_sha256": F.sha2("key", 256),
            "key": F.when(needs_page_merge, F.col("key")),
        }
    )


def _merge_pages(entries: DataFrame) -> DataFrame:
    """Deduplicate the kept entries across a bucket's pages by key bytes, then join the results to all entries."""
    candidates = entries.filter("kept").select(
        *_CHAIN_ENTRY_COLUMNS, "key", "group_size", _dedup_sort_key().alias("rank")
    )
    groups = candidates.groupBy("hash", "key").agg(
        F.min("rank").alias("best"), F.sum("group_size").alias("group_size")
    )
    ranked = candidates.drop("group_size").join(skew_safe(groups), ["hash", "key"])
    is_best = F.col("rank") == F.col("best")
    decisions = ranked.select(
        *_CHAIN_ENTRY_COLUMNS,
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        is_best.alias("won")
    )
    resolved = entries.drop("keep_id", "group_size").join(
        decisions, _CHAIN_ENTRY_COLUMNS
    )
    return resolved.withColumn("kept", F.col("kept") & F.col("won"))


def _dedup_sort_key() -> Column:
    """Return the sort key for a duplicate group; the row with the smallest key is kept."""
    return F.struct(
        (-F.col("length")).alias("shortness"),
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        "text_hash",
    )
