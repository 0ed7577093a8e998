"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hazardlake.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazardlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/hazardlake-{purpose}-{uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame as Parquet, enabling column pruning and accurate size estimates for joins.

    The files are deleted when the application exits.
    """
    spark = frame.sparkSession
    scratch_path = new_scratch_path(spark, "scratch")
    frame.write.parquet(scratch_path)
    Folder(spark, scratch_path).remove_at_exit()
    return spark.read.schema(frame.schema).parquet(scratch_path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
