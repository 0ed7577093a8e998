"""Lakehouse directory layout."""

from pyspark.sql import DataFrame, SparkSession

from hazardlake.sources.folders import Folder
from hazardlake.sources.objects import ObjectStore
from hazardlake.sources.scratch import new_scratch_path
from hazardlake.sources.tables import Table

LAYERS = (
    "manifest",
    "bronze",
    "config",
    "silver",
    "snapshots",
    "gold",
    "quarantine",
    "audit",
)


class Lake:
    """A lakehouse with a raw object store, streaming checkpoints and one directory of tables per layer.

    If no path is given, the lake starts empty in a new scratch directory on the cluster's shared storage.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "lake")

    @property
    def raw(self) -> ObjectStore:
        return ObjectStore(self.spark, f"{self.path}/raw")

    def table(self, layer: str, name: str, partition_by: str | None = None) -> Table:
        if layer not in LAYERS:
            raise ValueError(
                f"Unknown layer {layer!r}; choose from {', '.join(LAYERS)}"
            )
        return Table(self.spark, f"{self.path}/{layer}/{name}", partition_by)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def publish(
        self, layer: str, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with `df` and return the written table."""
        return self.table(layer, name, partition_by).replace(df).read()

    def checkpoint_path(self, stream_name: str) -> str:
        return f"{self.path}/checkpoints/{stream_name}"

    def table_names(self, layer: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/{layer}").names()
        return [name for name in names if self.table(layer, name).exists()]

    def register_views(self, layer: str = "gold", prefix: str = "") -> list[str]:
        """Register a layer's tables as temporary views for `spark.sql` and return the view names."""
        names = self.table_names(layer)
        for name in names:
            self.read(layer, name).createOrReplaceTempView(prefix + name)
        return [prefix + name for name in names]
