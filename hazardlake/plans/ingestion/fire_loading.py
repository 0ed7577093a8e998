"""Load fire CSV files into Bronze, keeping all fields as strings so malformed values cannot fail a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.functions import csv_text
from hazardlake.functions.columns import with_columns_evaluated_once
from hazardlake.plans.ingestion.bronze import LINEAGE_COLUMNS, BronzeLoader
from hazardlake.plans.ingestion.fire_landing import store_fire_files
from hazardlake.sources.inputs import FIRE_COLUMNS, read_input
from hazardlake.sources.lake import Lake

FIRE_LINEAGE_COLUMNS = ("data_id", *LINEAGE_COLUMNS)


def fire_loader(lake: Lake) -> BronzeLoader:
    return BronzeLoader(lake, "fires", parse_fire_files, not_null=FIRE_LINEAGE_COLUMNS)


def parse_fire_files(files: DataFrame) -> DataFrame:
    """Parse each CSV data record into a Bronze row. A header mismatch raises an error instead of merging schemas."""
    text = csv_text.decode_body("content")
    has_expected_header = csv_text.fields(csv_text.first_record(text)) == F.lit(
        list(FIRE_COLUMNS)
    )
    header_error = F.raise_error(
        F.concat("_source_file", F.lit(" is absent or lacks the Bronze header"))
    )
    records = F.when(has_expected_header, csv_text.split_records(text)).otherwise(
        header_error
    )
    data_records = (
        files.withColumnRenamed("subject", "data_id")
        .select(*FIRE_LINEAGE_COLUMNS, F.posexplode(records).alias("_place", "_record"))
        .filter(F.col("_place") > 0)
    )
    values = [
        F.nullif(F.get("_fields", index), F.lit("")).alias(name)
        for index, name in enumerate(FIRE_COLUMNS)
    ]
    return with_columns_evaluated_once(
        data_records, _fields=csv_text.fields("_record")
    ).select(*values, *FIRE_LINEAGE_COLUMNS)


def fire_bronze_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land every valid fire CSV and load it into Bronze with lineage. The load is idempotent."""
    lake = Lake(spark, lake_dir)
    files = store_fire_files(
        lake, read_input(spark, data_dir, "fire_responses"), min_rows=0
    )
    return fire_loader(lake).load(files).drop("_ingested_at")


def fire_load_recovery(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Simulate a crash partway through a Bronze load, rerun the load twice, and count the rows per file."""
    lake = Lake(spark, lake_dir)
    loader = fire_loader(lake)
    files = store_fire_files(lake, read_input(spark, data_dir, "fire_responses"))

    first_ingest_date = files.agg(F.min("ingest_date")).scalar()
    loader.begin(files.filter(F.col("ingest_date") == first_ingest_date))

    loader.load(files)
    bronze = loader.load(files)
    return bronze.groupBy("_source_file", "_batch_id", "data_id").agg(
        F.count("*").alias("row_count")
    )
