"""Exactly-once loading of raw files into a Bronze table, with lineage columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hazardlake.operators.checks import DataQualityError
from hazardlake.operators.lookups import broadcast_if_small
from hazardlake.plans.ingestion.landing import read_cost_bytes, with_contents
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import checkpoint
from hazardlake.sources.tables import StagedWrite, WriterOffset, Table

LINEAGE_COLUMNS = (
    "_batch_id",
    "_ingested_at",
    "_source_file",
    "_source_system",
    "_batch_date",
)

_LOADER = "loader"


@dataclass(frozen=True)
class StagedLoad:
    """A load whose rows are written but not yet committed."""

    mark: WriterOffset
    files: DataFrame
    rows: StagedWrite


@dataclass(frozen=True)
class BronzeLoader:
    """Loads files listed by a manifest into `bronze/<name>`.

    `parse` receives one row per file, with `content`, `subject`, `response_id` and the lineage columns,
    and returns the table's rows.

    Before reading its files, a load records them in a ledger table under the next load number. They are
    considered loaded only once Bronze has a commit with that number. This keeps Bronze and the ledger
    consistent if a load fails at any point, and avoids scanning Bronze to find pending files.
    """

    lake: Lake
    name: str
    parse: Callable[[DataFrame], DataFrame]
    not_null: Sequence[str] = LINEAGE_COLUMNS

    @property
    def table(self) -> Table:
        return self.lake.table("bronze", self.name, partition_by="_batch_date")

    @property
    def _ledger(self) -> Table:
        return self.lake.table("audit", f"{self.name}_loads")

    def load(self, files: DataFrame) -> DataFrame:
        """Load the pending entries of `files`, from any batch, and return the full table."""
        if not self.table.exists() or not self.pending(files).isEmpty():
            self.finish(self.begin(files))
        return self.table.read()

    def pending(self, files: DataFrame) -> DataFrame:
        """Return the files that are not part of any committed load."""
        return (
            files.join(self._loaded(), "object_key", "anti")
            if self._ledger.exists()
            else files
        )

    def begin(self, files: DataFrame) -> StagedLoad:
        """Stage the pending files' rows, invisible to readers. Ledger entries from an abandoned load are dropped."""
        offset = WriterOffset(_LOADER, self._finished_loads() + 1)
        new_entries = (
            self.pending(files)
            .drop("metadata")
            .withColumn("load_no", F.lit(offset.number))
        )
        ledger = (
            new_entries.unionByName(self._loaded())
            if self._ledger.exists()
            else new_entries
        )
        is_current_load = F.col("load_no") == offset.number
        metrics = Observation()
        self._ledger.replace(
            ledger.observe(
                metrics, F.sum(F.when(is_current_load, read_cost_bytes())).alias("work")
            )
        )
        files = self._ledger.read().filter(is_current_load)
        lineage = {
            "_batch_id": F.col("batch_id"),
            "_ingested_at": F.current_timestamp(),
            "_source_file": F.col("object_key"),
            "_source_system": F.col("source_system"),
            "_batch_date": F.col("ingest_date"),
        }
        contents = with_contents(
            self.lake, files, metrics.get["work"] or 0
        ).withColumns(lineage)
        parsed = require_not_null(self.parse(contents), self.not_null)
        return StagedLoad(offset, files, self.table.draft(parsed, rebalance=False))

    def finish(self, staged: StagedLoad) -> None:
        """Validate each file's row count against its manifest entry, then commit the staged rows."""
        staged_counts = (
            self.table.read_draft(staged.rows)
            .groupBy(F.col("_source_file").alias("object_key"))
            .count()
        )
        counts = staged.files.join(staged_counts, "object_key", "left").fillna(
            {"count": 0}
        )
        mismatch = counts.filter(F.col("count") != F.col("record_count")).first()
        if mismatch:
            raise DataQualityError(
                f"{mismatch['object_key']} gave {mismatch['count']} rows, not {mismatch['record_count']}"
            )
        self.table.commit(staged.rows, staged.mark)

    def adopt(self, df: DataFrame) -> None:
        """Append externally loaded rows, skipping existing rows and rows from files this loader has already loaded.

        Row counts are compared per file and load. A row-level comparison runs only where the counts differ.
        """
        df = require_not_null(df, self.not_null)
        if self.table.exists():
            target = self.table.read()
            load_key = list(LINEAGE_COLUMNS)
            mismatched_counts = (
                df.groupBy(load_key).count().subtract(target.groupBy(load_key).count())
            )
            changed_loads = checkpoint(
                self.pending(
                    mismatched_counts.withColumn("object_key", F.col("_source_file"))
                )
            )
            if changed_loads.isEmpty():
                return
            incoming, existing = (
                side.join(broadcast_if_small(changed_loads), load_key, "semi")
                for side in (df, target)
            )
            df = incoming.exceptAll(existing).select(target.columns)
        self.table.append(df)

    def _finished_loads(self) -> int:
        return self.table.progress(_LOADER) or 0

    def _loaded(self) -> DataFrame:
        return self._ledger.read().filter(F.col("load_no") <= self._finished_loads())


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add checks that fail the write if any of `columns` is null, since Parquet does not enforce NOT NULL."""
    checked_columns = {
        name: F.when(
            F.isnull(name), F.raise_error(f"{name} must not be null")
        ).otherwise(F.col(name))
        for name in columns
    }
    return df.withColumns(checked_columns)
