"""Merging incremental data into a stored table."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import ColumnLike, as_column
from hazardlake.operators.lookups import broadcast_if_small
from hazardlake.sources.scratch import cached
from hazardlake.sources.tables import FILE_COLUMN, WriterOffset, Table, collect_folders

# Partition column for tables whose keys have no time component.
KEY_BUCKET = "key_bucket"

# Target rows per shard. Each shard of a partition is built by a single task.
ROWS_PER_SHARE = 250_000

_SHARD_COLUMN = "_share"
_NUM_HASH_BUCKETS = 512


def key_bucket(key: str, num_buckets: int = 16) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).alias(KEY_BUCKET)


def estimate_shard_count(
    df: DataFrame, partition_col: ColumnLike, key_col: str
) -> int | None:
    """Return the shard count for the largest partition, or None if `df` is empty or a hot key could overflow a shard.

    The estimate only affects `rebuild_table` performance, so rows may be counted before parsing or validation.
    """
    bucket_counts = df.groupBy(
        as_column(partition_col).alias("partition"),
        F.pmod(F.xxhash64(key_col), F.lit(_NUM_HASH_BUCKETS)),
    ).count()
    partition_stats = bucket_counts.groupBy("partition").agg(
        F.sum("count").alias("whole"), F.max("count").alias("lot")
    )
    max_partition_rows, max_bucket_rows = partition_stats.agg(
        F.max("whole"), F.max("lot")
    ).first()
    return (
        math.ceil(max_partition_rows / ROWS_PER_SHARE)
        if max_partition_rows and max_bucket_rows <= ROWS_PER_SHARE
        else None
    )


def keys_with_shard(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the keys, plus the shard column if `rebuild_table` added it. Grouping by both avoids another shuffle."""
    return [*keys, _SHARD_COLUMN] if _SHARD_COLUMN in df.columns else list(keys)


def rebuild_table(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    mark: WriterOffset | None = None,
    shares: int | None = None,
) -> None:
    """Overwrite the table with the deduplicated rows; see `upsert`.

    If `shares` is set, each partition is hashed by key into that many shards, each deduplicated and written by one task.
    Otherwise rows are shuffled twice, by key and by partition, but duplicates are combined on the map side first.
    """
    if shares:
        shard_id = F.xxhash64(
            table.partition_by, F.pmod(F.xxhash64(*keys), F.lit(shares))
        )
        df = df.withColumn(_SHARD_COLUMN, shard_id).repartition(_SHARD_COLUMN)
    table.replace(deduplicate(df).drop(_SHARD_COLUMN), mark, rebalance=not shares)


def upsert(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    mark: WriterOffset | None = None,
    shares: Callable[[], int | None] = lambda: None,
) -> None:
    """Insert new keys and update existing ones in a single commit.

    `deduplicate` returns one row per key and may add columns to those of `updates`. If its result is
    unaffected by row order and duplicates, upserts are order-independent and idempotent; otherwise
    pass a writer offset as `mark`.

    Keys must be non-null. If the table is partitioned (e.g. by day), `updates` must include the partition
    column and the keys must determine its value. Only affected partitions are read. `shares` is called
    only if the table does not exist yet; see `rebuild_table`.
    """
    if table.has(mark):
        return
    if not table.exists():
        rebuild_table(table, updates, keys, deduplicate, mark, shares())
        return
    # Even a large batch matches few existing keys. Finding them first avoids shuffling the stored rows.
    with cached(updates):
        stored = table.locate(near=updates)
        matched_keys = stored.select(*keys).join(
            updates.select(*keys).distinct(), list(keys), "semi"
        )
        with cached(matched_keys), cached(
            stored.join(broadcast_if_small(matched_keys), list(keys), "semi")
        ) as matched_rows:
            revise(
                table,
                matched_rows,
                deduplicate(updates.union(matched_rows.select(updates.columns))),
                keys,
                mark,
            )


def revise(
    table: Table,
    stored: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    mark: WriterOffset | None = None,
) -> None:
    """Replace the `stored` rows (from `table.locate`) with the `wanted` rows in a single commit.

    New keys are appended. A folder is rewritten only if one of its rows actually changes or is deleted.
    """
    row_struct = F.struct(*stored.drop(FILE_COLUMN).columns)
    keys = list(keys)
    joined = stored.select(*keys, FILE_COLUMN, row_struct.alias("old")).join(
        wanted.select(*keys, row_struct.alias("new")), keys, "full"
    )
    with cached(
        joined.filter(~F.col("old").eqNullSafe(F.col("new"))).drop("old")
    ) as changes:
        stale_folders = collect_folders(changes)
        if not stale_folders and not mark and changes.isEmpty():
            return
        existing_rows = table.read_folders(stale_folders)
        output_rows = (
            changes.filter(F.isnotnull("new"))
            .select("new.*")
            .hint("rebalance", *filter(None, [table.partition_by]))
        )
        if stale_folders:
            changed_keys = broadcast_if_small(
                changes.filter(F.isnotnull(FILE_COLUMN)).select(keys)
            )
            output_rows = output_rows.unionByName(
                existing_rows.join(changed_keys, keys, "anti")
            )
        table.append(
            output_rows.select(existing_rows.columns),
            mark,
            rebalance=False,
            retired=stale_folders,
        )
