"""Parquet tables with atomic commits.

Each write goes to a new folder and becomes visible only once a commit file in `_commits` references
it. Partial writes are therefore never read, earlier snapshots stay readable, and nothing is deleted
or overwritten. A commit may record its writer's offset; a second append with that offset is skipped,
which makes retries idempotent. Concurrent writers are not supported.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardlake.sources.folders import Folder

# Column added by `Table.locate` that holds each row's file path.
FILE_COLUMN = "_file"

# Compact a partition's writes once this many share a compaction level, which keeps commit files small.
FOLD_AT = 32


class SchemaMismatchError(ValueError):
    """The schema or partitioning of the new rows does not match the target table."""


class WriterResetError(RuntimeError):
    """A writer's offsets were reset, so they no longer identify which writes are committed."""


class WriterOffset(NamedTuple):
    """A writer's progress. `number` increases monotonically for a given `origin`, such as a streaming query ID."""

    writer: str
    number: int
    origin: str = ""

    def __str__(self) -> str:
        return f"{self.writer}_{self.number:010d}"


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are written but not committed."""

    folder: str
    schema: StructType


@dataclass(frozen=True)
class _CommitMetadata:
    """Contents of a commit file: schema as JSON, partition column, active folders and each writer's latest offset."""

    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    marks: dict[str, tuple[int, str]] = field(default_factory=dict)


class Table:
    """A versioned Parquet table stored in a folder. `partition_by` is only needed for writes."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.name = "/".join(path.split("/")[-2:])
        self.partition_by = partition_by
        self._commits = Folder(spark, f"{path}/_commits")

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return self._commits.count("*.json")

    def exists(self) -> bool:
        return self.version() > 0

    def as_stored(self) -> "Table":
        """Return a handle to this table that writes with its existing partitioning."""
        return Table(self.spark, self.path, self._state().partition_by)

    def progress(self, writer: str) -> int | None:
        """Return the writer's latest offset number since the table was last replaced, if any."""
        return self._state().marks.get(writer, (None,))[0]

    def has(self, offset: WriterOffset | None) -> bool:
        """Return whether the write with this offset is already committed."""
        if (
            offset is None
            or (last_offset := self._state().marks.get(offset.writer)) is None
        ):
            return False
        number, origin = last_offset
        if origin != offset.origin:
            raise WriterResetError(
                f"{offset.writer} wrote {self.path} from another checkpoint; restore that one"
            )
        return offset.number <= number

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        metadata = self._state()
        if metadata.schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return self._scan(StructType.fromJson(metadata.schema), metadata.folders)

    def locate(self, near: DataFrame | None = None) -> DataFrame:
        """Read the committed rows with `FILE_COLUMN`, limited to the partitions present in `near` if given."""
        df = self.read().withColumn(FILE_COLUMN, F.col("_metadata.file_path"))
        partition_by = self._state().partition_by
        if near is None or not partition_by:
            return df
        # Compare as strings because some dates don't round-trip through Python.
        partition_values = near.agg(
            F.collect_set(partition_by).cast("array<string>")
        ).first()[0]
        return df.filter(F.col(partition_by).cast("string").isin(partition_values))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        return self._scan(StructType.fromJson(self._state().schema), folders)

    def turnover(self, from_version: int, to_version: int) -> tuple[set[str], set[str]]:
        """Return the folders added and removed between two versions."""
        before, after = (
            set(self._state(version).folders) for version in (from_version, to_version)
        )
        return after - before, before - after

    def changes(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows added and removed between two versions, without reading unchanged folders."""
        added_folders, removed_folders = self.turnover(from_version, to_version)
        added = self.read_folders(added_folders)
        removed = self.read_folders(removed_folders)
        return (
            (added.exceptAll(removed), removed.exceptAll(added))
            if removed_folders
            else (added, removed)
        )

    def differences(
        self, from_version: int, to_version: int, columns: Sequence[str]
    ) -> DataFrame:
        """Return the distinct values of `columns` whose row count changed between versions. Reads no other columns."""
        added, removed = (
            self.read_folders(folders).select(*columns)
            for folders in self.turnover(from_version, to_version)
        )
        deltas = added.withColumn("_sign", F.lit(1)).union(
            removed.withColumn("_sign", F.lit(-1))
        )
        return (
            deltas.groupBy(*columns)
            .agg(F.sum("_sign").alias("_sign"))
            .filter(F.col("_sign") != 0)
            .drop("_sign")
        )

    def news_for(self, target: "Table") -> tuple[DataFrame, WriterOffset]:
        """Return the rows added since `target` last loaded from this table, and the offset to commit with them."""
        offset = WriterOffset(self.name, self.version())
        return (
            self.changes(target.progress(offset.writer) or 0, offset.number)[0],
            offset,
        )

    def append(
        self,
        df: DataFrame,
        offset: WriterOffset | None = None,
        rebalance: bool = True,
        retired: Collection[str] = (),
    ) -> "Table":
        """Append rows, replacing any `retired` folders. No-op if `offset` is already committed."""
        if not self.has(offset):
            self.commit(self.draft(df, rebalance), offset, retired)
        return self

    def log(self, df: DataFrame) -> DataFrame:
        """Append rows and return only those rows, read back from storage."""
        staged = self.draft(df)
        self.commit(staged)
        return self.read_draft(staged)

    def replace(
        self, df: DataFrame, offset: WriterOffset | None = None, rebalance: bool = True
    ) -> "Table":
        """Replace the table's contents and discard all previous writer offsets."""
        self.commit(self.draft(df, rebalance), offset, None)
        return self

    def draft(
        self, df: DataFrame, rebalance: bool = True, compaction_level: int = 0
    ) -> StagedWrite:
        """Stage rows without making them visible to readers.

        `rebalance` shuffles each partition's rows into evenly sized files, splitting large partitions.
        Disable it when the rows are already clustered by partition.
        """
        # Use a partition-style folder name so partition discovery treats multiple writes as one table.
        staged = StagedWrite(f"_write=id{compaction_level}-{uuid4().hex}", df.schema)
        writer = df.write
        if self.partition_by:
            clustered = df.hint("rebalance", self.partition_by) if rebalance else df
            writer = clustered.write.partitionBy(self.partition_by)
        writer.parquet(f"{self.path}/{staged.folder}")
        return staged

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        return self._scan(staged.schema, [staged.folder])

    def commit(
        self,
        staged: StagedWrite,
        offset: WriterOffset | None = None,
        retired: Collection[str] | None = (),
    ) -> None:
        """Commit a staged write, replacing the `retired` folders. None replaces all and allows a schema change."""
        version = self.version()
        metadata = _CommitMetadata() if retired is None else self._state(version)
        if metadata.schema:
            expected = StructType.fromJson(metadata.schema).simpleString()
            actual = staged.schema.simpleString()
            if (expected, metadata.partition_by) != (actual, self.partition_by):
                raise SchemaMismatchError(
                    f"{self.path} has {expected} by {metadata.partition_by}, not {actual}"
                )
        added = [staged.folder]
        if self.partition_by:
            names = Folder(self.spark, f"{self.path}/{staged.folder}").names()
            added = [
                f"{staged.folder}/{name}"
                for name in names
                if name.startswith(f"{self.partition_by}=")
            ]
        folders = [
            folder for folder in metadata.folders if folder not in retired
        ] + added
        offsets = metadata.marks | (
            {offset.writer: (offset.number, offset.origin)} if offset else {}
        )
        metadata = _CommitMetadata(
            staged.schema.jsonValue(), self.partition_by, folders, offsets
        )
        self._commits.add_note(
            _commit_file_name(version + 1), json.dumps(asdict(metadata))
        )
        self._fold(folders)

    def unused_folders(self) -> list[str]:
        """List uncommitted and fully superseded write folders. Safe to delete once all downstream jobs have run."""
        referenced = {folder.partition("/")[0] for folder in self._state().folders}
        write_folders = (
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("_write=")
        )
        return [
            f"{self.path}/{name}" for name in write_folders if name not in referenced
        ]

    def _fold(self, folders: list[str]) -> None:
        """Compact the first group with at least `FOLD_AT` folders, if any. Its commit triggers the next compaction."""
        groups = defaultdict(set)
        for folder in folders:
            compaction_level = int(folder.removeprefix("_write=id").partition("-")[0])
            groups[compaction_level, folder.partition("/")[2]].add(folder)
        for (compaction_level, _), group in groups.items():
            if len(group) >= FOLD_AT:
                self.commit(
                    self.draft(self.read_folders(group), False, compaction_level + 1),
                    None,
                    group,
                )
                return

    def _state(self, version: int | None = None) -> _CommitMetadata:
        version = self.version() if version is None else version
        return (
            _CommitMetadata(
                **json.loads(self._commits.read_note(_commit_file_name(version)))
            )
            if version
            else _CommitMetadata()
        )

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in sorted(folders))
        ).select(*schema.names)


def collect_folders(located: DataFrame) -> set[str]:
    """Collect the folders containing rows from `Table.locate`. The result is bounded by the commit's folder list."""
    folders = located.agg(
        F.collect_set(F.regexp_extract(FILE_COLUMN, ".*/(_write=.*)/", 1))
    ).first()[0]
    return set(map(unquote, folders))


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
