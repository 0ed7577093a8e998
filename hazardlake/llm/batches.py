"""Wrap Python text functions as Arrow UDFs with bounded memory usage."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_SIZE = 1 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunk_by_size(
    values: Iterable, size_func: Callable[[Any], int] = len, limit: int = CHUNK_SIZE
) -> Iterator[list]:
    """Yield consecutive chunks of values, ending each chunk once its total size reaches or exceeds `limit`."""
    chunk, size = [], 0
    for value in values:
        chunk.append(value)
        size += size_func(value)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def iter_texts(column: pa.Array) -> Iterator[str]:
    """Yield the strings in a column. Nulls become empty strings, and invalid UTF-8 bytes become U+FFFD."""
    for value in column.cast(pa.large_binary()):
        yield (value.as_py() or b"").decode(errors="replace")


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF with a bounded batch size.

    Spark's default batches hold up to 64 MB of text, and both the JVM and each Python worker retain several times that
    without releasing it. This lowers the session's limit to `BATCH_BYTES`, unless the caller has already set one.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    return F.arrow_udf(func, return_type)


def arrow_type(spark_type: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(spark_type))


def map_text_chunks(
    func: Callable[[list[str]], list], text: Column, return_type: str
) -> Column:
    """Apply a function that maps a list of texts to a list of results, in chunks of about a million characters."""
    arrow_return_type = arrow_type(return_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_return_type)
            for chunk in chunk_by_size(iter_texts(texts))
        ]
        return pa.chunked_array(results, arrow_return_type).combine_chunks()

    return make_arrow_udf(process_batch, return_type)(text.cast("string"))


def map_texts(func: Callable[[str], Any], text: Column, return_type: str) -> Column:
    """Apply a function to each value in a text column."""
    return map_text_chunks(
        lambda texts: [func(value) for value in texts], text, return_type
    )


def broadcast_model(model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each Python worker deserializes it once."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles as the model itself; a plain broadcast would pickle the model's class by reference."""

    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
