"""Incremental writes for large fact tables partitioned by day, where each run changes only a few partitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.times import EVENT_DAY
from hazardlake.operators.checks import row_as_json
from hazardlake.sources.lake import Lake
from hazardlake.sources.tables import WriterOffset, Table, collect_folders

# A cleaned DataFrame for a full rebuild, or a stored Silver table for incremental updates.
Source = DataFrame | Table


def publish_fact(
    lake: Lake,
    name: str,
    source: Source,
    transform: Callable[[DataFrame], DataFrame],
    *lookups: DataFrame,
) -> DataFrame:
    """Update `gold/<name>` in one commit to match `transform` applied to the whole source, and return its contents.

    `transform` must process each row independently and preserve its event day; `lookups` are the tables it uses.
    When the source is a table, facts for new rows are appended and only the day partitions that Silver rewrote
    are recomputed. If the lookups changed since the last run, all partitions are rebuilt. Each file of a source
    table holds a single day, so its facts can be written without a shuffle.
    """
    fact_table = lake.table("gold", name, EVENT_DAY)
    if isinstance(source, DataFrame):
        return fact_table.replace(transform(source)).read()

    offset = WriterOffset(
        " ".join([source.name, *map(_checksum, lookups)]), source.version()
    )
    if (processed_version := fact_table.progress(offset.writer)) is None:
        fact_table.replace(transform(source.read()), offset, rebalance=False)
    elif processed_version < offset.number:
        added, removed = map(
            source.read_folders, source.turnover(processed_version, offset.number)
        )
        # The number of days is bounded by the folders in the table's manifest. As literals, they push down to the scans.
        stale_days = removed.agg(F.collect_set(F.unix_date(EVENT_DAY))).first()[0]
        is_stale = F.col(EVENT_DAY).isin(
            [F.date_from_unix_date(F.lit(day)) for day in stale_days]
        )
        rows = source.read().filter(is_stale).union(added.filter(~is_stale))
        fact_table.append(
            transform(rows),
            offset,
            rebalance=False,
            retired=collect_folders(fact_table.locate().filter(is_stale)),
        )
    return fact_table.read()


def _checksum(rows: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    return str(
        rows.agg(
            F.sum(F.xxhash64(row_as_json(rows.columns)).cast("decimal(38, 0)"))
        ).first()[0]
    )
