"""Track processed input files for incremental loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.sources.inputs import input_path
from hazardlake.sources.lake import Lake


class InputFiles:
    """Compare an input table's current files with the listing last recorded in `audit/<consumer>_files`."""

    def __init__(self, lake: Lake, consumer: str, data_dir: str, table_name: str):
        self._noted = lake.table("audit", f"{consumer}_files")
        listing = lake.spark.read.format("binaryFile").load(
            input_path(data_dir, table_name)
        )
        self._present = listing.select(
            "path", "length", F.col("modificationTime").alias("modified_at")
        )

    def count(self) -> int:
        return len(self._present.inputFiles())

    def new_paths(self) -> list[str]:
        """Return the paths of new or modified files. Collecting is safe: the driver already holds the full listing."""
        return [
            row["path"] for row in self._present.subtract(self._earlier()).collect()
        ]

    def were_replaced(self) -> bool:
        """Return whether any previously recorded file has been modified or deleted."""
        return (
            self._noted.exists()
            and not self._earlier().subtract(self._present).isEmpty()
        )

    def note(self) -> None:
        self._noted.replace(self._present)

    def _earlier(self) -> DataFrame:
        return self._noted.read() if self._noted.exists() else self._present.limit(0)
