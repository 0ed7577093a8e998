"""Run a consumer on a message stream, such as the files of the input table."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazardlake.functions.times import MINUTE
from hazardlake.sources.arrivals import InputFiles
from hazardlake.sources.folders import Folder
from hazardlake.sources.inputs import SCHEMAS, input_path, read_input
from hazardlake.sources.lake import Lake
from hazardlake.sources.scratch import cached
from hazardlake.sources.tables import WriterOffset, Table

# Maximum input size per micro-batch. A single larger file can exceed it.
MAX_BYTES_PER_BATCH = 1 << 30

SOURCE_FILE_COLUMN = "_source_file"


@dataclass(frozen=True)
class Consumer:
    """A stream consumer whose `name` also identifies its checkpoint.

    `handle` receives each micro-batch with a writer offset that is stable across retries.
    """

    name: str
    handle: Callable[[Lake, DataFrame, WriterOffset], object]


def read_message_files(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream messages from the Parquet files that producers add to a directory, or from a single file."""
    # The file source only accepts a single file if it is given as a glob pattern.
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS["stream_messages"]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The default maxFileAge would skip files modified more than a week before the newest one.
    return (
        reader.option("maxFileAge", "36500d")
        .parquet(pattern)
        .withColumn(SOURCE_FILE_COLUMN, F.col("_metadata.file_path"))
    )


def start(
    lake: Lake, messages: DataFrame, consumer: Consumer, every: timedelta = MINUTE
) -> StreamingQuery:
    """Start a long-running consumer with a processing-time trigger."""
    writer = _build_stream_writer(lake, messages, consumer, consumer.name)
    return writer.trigger(processingTime=f"{every.total_seconds()} seconds").start()


def run_consumer(
    lake: Lake,
    messages: DataFrame,
    consumer: Consumer,
    checkpoint_name: str | None = None,
) -> None:
    """Resume from the consumer's checkpoint (or `checkpoint_name`), process all available messages, and stop."""
    query = (
        _build_stream_writer(lake, messages, consumer, checkpoint_name or consumer.name)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_processed_messages_table(lake: Lake, consumer: Consumer) -> Table:
    """Return the consumer's audit table: `message_id`, `source_system` and `arrived_at` per processed message."""
    return lake.table("audit", f"{consumer.name}_messages")


def consume_input(
    lake: Lake,
    data_dir: str,
    consumer: Consumer,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
    restart_once: bool = False,
) -> Lake:
    """Consume the input message table in place, using the consumer's checkpoint to identify new files.

    The file source does not detect rewritten files. If a file is rewritten or the table moves, the consumer
    permanently switches to backfilling the messages it has not processed yet.

    `restart_once` verifies recovery: it injects a failure at the worst point, after the first micro-batch
    is written but before it is checkpointed, and then restarts the consumer.
    """
    spark = lake.spark
    inbox_path = f"{lake.path}/inbox/{consumer.name}"
    files = InputFiles(lake, consumer.name, data_dir, "stream_messages")
    if Folder(spark, inbox_path).names() or files.were_replaced():
        _backfill_from_archive(
            lake,
            read_input(spark, data_dir, "stream_messages"),
            inbox_path,
            consumer,
            batch_bytes,
        )
        return lake

    files.note()
    messages = read_message_files(
        spark, input_path(data_dir, "stream_messages"), batch_bytes
    )
    if files.count() < spark.sparkContext.defaultParallelism:
        # Decoding is expensive, so repartition to use every core even for a single file.
        messages = messages.repartition(spark.sparkContext.defaultParallelism)
    if restart_once:
        _stop_after_one_batch(lake, messages, consumer)
    run_consumer(lake, messages, consumer)
    if not get_processed_messages_table(lake, consumer).exists():
        # There were no input files. Process an empty batch to create the tables that readers expect.
        _process_batch(
            lake,
            read_input(spark, data_dir, "stream_messages").limit(0),
            consumer,
            WriterOffset("nothing", 0),
        )
    return lake


def _build_stream_writer(
    lake: Lake, messages: DataFrame, consumer: Consumer, checkpoint_name: str
) -> DataStreamWriter:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        _process_batch(
            lake, batch_df, consumer, WriterOffset(checkpoint_name, batch_id, query_id)
        )

    return messages.writeStream.option(
        "checkpointLocation", lake.checkpoint_path(checkpoint_name)
    ).foreachBatch(write_batch)


def _process_batch(
    lake: Lake, messages: DataFrame, consumer: Consumer, batch: WriterOffset
) -> None:
    processed_table = get_processed_messages_table(lake, consumer)
    if processed_table.has(batch):
        return
    if SOURCE_FILE_COLUMN not in messages.columns:
        messages = messages.withColumn(SOURCE_FILE_COLUMN, F.lit("stream"))
    with cached(messages):
        consumer.handle(lake, messages, batch)
        processed_table.append(
            messages.select("message_id", "source_system", "arrived_at"), batch
        )


def _stop_after_one_batch(lake: Lake, messages: DataFrame, consumer: Consumer) -> None:
    def handle_and_stop(*args) -> None:
        consumer.handle(*args)
        raise InterruptedError(
            "Stopped on purpose, to be restarted from the checkpoint"
        )

    # Safe to suppress: any failure other than the injected one will recur on restart.
    with suppress(StreamingQueryException):
        run_consumer(lake, messages, replace(consumer, handle=handle_and_stop))


def _backfill_from_archive(
    lake: Lake,
    archive: DataFrame,
    inbox_path: str,
    consumer: Consumer,
    batch_bytes: int,
) -> None:
    """Stage and consume the archive's unprocessed messages.

    Rows with the same `message_id` are exact duplicates, so comparing IDs is sufficient.
    """
    spark = lake.spark
    checkpoint_path = lake.checkpoint_path(consumer.name)
    if (
        Folder(spark, f"{checkpoint_path}/offsets").names()
        != Folder(spark, f"{checkpoint_path}/commits").names()
    ):
        raise RuntimeError(
            f"The input was replaced while {consumer.name} had a micro-batch to finish; put it back"
        )

    def drain_inbox() -> None:
        run_consumer(
            lake,
            read_message_files(spark, inbox_path, batch_bytes),
            consumer,
            f"{consumer.name}_catch_up",
        )

    if Folder(spark, inbox_path).names():
        drain_inbox()
    processed_table = get_processed_messages_table(lake, consumer)
    archive_ids = archive.select("message_id")
    missing_ids = (
        archive_ids.exceptAll(processed_table.read().select("message_id"))
        if processed_table.exists()
        else archive_ids
    )
    missing_messages = (
        archive.join(missing_ids, "message_id", "semi")
        .distinct()
        .join(missing_ids, "message_id")
    )
    missing_messages.write.mode("append").parquet(inbox_path)
    drain_inbox()
