"""Corpus table schemas, and helpers for reading the tables and applying deduplication decisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.operators.lookups import broadcast_if_small
from hazardlake.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with its stored schema; `SCHEMAS` lists the typical columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it differs from every lower-cased column name in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_hash(documents: DataFrame) -> Column:
    """Hash `text` to distinguish rows with a null or duplicate `doc_id`."""
    return F.xxhash64(documents["text"])


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked `kept`, with all columns, deduplicated on `doc_id` and `text`.

    `decisions` has `doc_id`, `text_hash` and `kept` for each row. Only keys with rows to drop are joined, which
    avoids shuffling the texts as long as those keys are few enough to broadcast.
    """
    per_document = decisions.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("rows"), F.max("kept").alias("kept")
    )
    affected_keys = materialize(
        per_document.filter((F.col("rows") > 1) | ~F.col("kept"))
    )

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        condition = documents["doc_id"].eqNullSafe(keys["doc_id"]) & (
            text_hash(documents) == keys["text_hash"]
        )
        return documents.join(broadcast_if_small(keys), condition, how)

    unaffected_rows = join_documents(affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected_rows
    return unaffected_rows.union(
        join_documents(duplicate_keys, "left_semi").dropDuplicates(["doc_id", "text"])
    )
