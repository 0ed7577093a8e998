"""Raw object store: immutable files with caller-defined keys, written and read on the executors.

Spark's built-in writers generate their own file names, and its binary reader lists every path on
one machine and skips empty files. Here, a DataFrame of keys determines which files are accessed,
and any listing is distributed across tasks.
"""

import hashlib
import re
import sys
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from hazardlake.sources.folders import Folder

KEY_CONFLICT_ERROR = "the key already holds other bytes"

_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "stored_path": pa.string(),
        "size_bytes": pa.int64(),
        "etag": pa.string(),
        "write_error": pa.string(),
    }
)
_LISTING_ENTRY_SCHEMA = pa.schema(
    {"stored_path": pa.string(), "size_bytes": pa.int64()}
)
_MAX_NAME_BYTES = 240
_BYTES_PER_BATCH = 32 << 20

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ObjectStore:
    """Files under a root directory, addressed by key."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._spark = path, spark
        # Hadoop and Arrow use different URI schemes for S3.
        self.uri = re.sub("^s3[an]:", "s3:", Folder(spark, path).uri())

    def put(self, objects: DataFrame, may_displace: bool = False) -> DataFrame:
        """Write each row's `content` under its `object_key` when the returned DataFrame is evaluated.

        The result replaces `content` with the stored object's `stored_path`, `size_bytes` and `etag` (MD5),
        plus a `write_error` if the write failed or the key already has different content. Existing objects
        are never overwritten, so task retries are idempotent. Keys must be unique.

        The keys `a` and `a/b` cannot coexist on a file system. With `may_displace`, an object whose path cannot
        be written is stored under the hash of its full key instead.
        """
        schema = StructType(
            [*objects.drop("content").schema, *from_arrow_schema(_WRITE_RESULT_SCHEMA)]
        )
        return objects.mapInArrow(partial(_put_all, self.uri, may_displace), schema)

    def get(self, keys: DataFrame) -> DataFrame:
        """Add the `content` stored under each `object_key`, or null if the object does not exist.

        If `keys` has a `stored_path` column, objects are read from that path instead.
        """
        schema = StructType([*keys.schema.fields, StructField("content", BinaryType())])
        return keys.mapInArrow(partial(_get_all, self.uri), schema)

    def list(self, folder: str) -> DataFrame:
        """Return `stored_path` and `size_bytes` for all files under a folder, listing subfolders in parallel."""
        schema = from_arrow_schema(_LISTING_ENTRY_SCHEMA)
        root_entry = self._spark.createDataFrame(
            pa.Table.from_pylist([{"stored_path": folder}], _LISTING_ENTRY_SCHEMA)
        )
        children = root_entry.mapInArrow(partial(_list_all, self.uri, False), schema)
        repartitioned = children.repartition(
            self._spark.sparkContext.defaultParallelism, "stored_path"
        )
        return repartitioned.mapInArrow(
            partial(_list_all, self.uri, True), schema
        ).dropna()


def relative_path(key: str) -> str:
    """Return the path of a key relative to the store root.

    The path matches the key, except that any segment that could allow path traversal or is not a
    valid file name is replaced by its hash.
    """
    parts = []
    for part in key.split("/"):
        is_safe = (
            re.fullmatch(r"(?![.~])[^\x00-\x1f\\:]+", part)
            and len(part.encode()) <= _MAX_NAME_BYTES
        )
        parts.append(
            part if is_safe else "~" + hashlib.sha256(part.encode()).hexdigest()
        )
    return "/".join(parts)


def _read(filesystem: fs.FileSystem, path: str) -> bytes | None:
    if not filesystem.get_file_info(path).is_file:
        return None
    with filesystem.open_input_file(path) as file:
        return file.read()


def _write(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    # Write to a temp file first so an executor failure can't leave a partial file at the final path.
    temp_path = f"{folder}/.draft-{uuid4().hex}"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        filesystem.move(temp_path, path)
    except OSError:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def _write_once(
    filesystem: fs.FileSystem, root: str, stored_path: str, content: bytes
) -> dict:
    path = f"{root}/{stored_path}"
    try:
        stored_content = _read(filesystem, path)
        if stored_content is None:
            _write(filesystem, path, content)
            stored_content = content
    except OSError as error:
        return {"write_error": str(error)}
    return {
        "stored_path": stored_path,
        "size_bytes": len(stored_content),
        "etag": hashlib.md5(stored_content, usedforsecurity=False).hexdigest(),
        "write_error": None if stored_content == content else KEY_CONFLICT_ERROR,
    }


def _put_all(
    uri: str, may_displace: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)

    def put_object(key: str, content: bytes) -> dict:
        result = _write_once(filesystem, root, relative_path(key), content)
        if may_displace and "stored_path" not in result:
            return _write_once(
                filesystem,
                root,
                f"~/{hashlib.sha256(key.encode()).hexdigest()}",
                content,
            )
        return result

    for batch in batches:
        objects = zip(batch["object_key"], batch["content"], strict=True)
        results = [put_object(key.as_py(), content.as_py()) for key, content in objects]
        output = batch.drop_columns("content")
        for field in _WRITE_RESULT_SCHEMA:
            output = output.append_column(
                field,
                pa.array([result.get(field.name) for result in results], field.type),
            )
        yield output


def _get_all(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        has_paths = "stored_path" in batch.schema.names
        paths = (
            batch["stored_path"].to_pylist()
            if has_paths
            else map(relative_path, batch["object_key"].to_pylist())
        )
        for rows_read, path in enumerate(paths, start=1):
            contents.append(_read(filesystem, f"{root}/{path}"))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or rows_read == len(batch):
                chunk = batch.slice(rows_read - len(contents), len(contents))
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _list_all(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder (an entry with a null size) into its contents."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    root = root.rstrip("/") + "/"
    for batch in batches:
        for entry in batch.to_pylist():
            entries = [entry]
            if entry["size_bytes"] is None:
                selector = fs.FileSelector(
                    root + entry["stored_path"],
                    allow_not_found=True,
                    recursive=recursive,
                )
                listing = filesystem.get_file_info(selector)
                entries = [
                    {
                        "stored_path": info.path.removeprefix(root),
                        "size_bytes": info.size,
                    }
                    for info in listing
                ]
            yield pa.RecordBatch.from_pylist(entries, _LISTING_ENTRY_SCHEMA)
