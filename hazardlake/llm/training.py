"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hazardlake.sources.scratch import materialize

NUM_FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Flag one document in five as held out from training, by the CRC-32 of its id as a string. False for a null id."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(0)


def sample_training_examples(
    documents: DataFrame, labels: DataFrame, label_column: str, per_label: int
) -> DataFrame:
    """Return `text` and `label` for up to `per_label` documents per label (0 and 1), sampled by a hash of the id.

    Held-out documents, null labels and empty texts are excluded. Sampling runs on the labels alone and bounds
    the size of the broadcast, so no text is shuffled.
    """
    train_labels = labels.filter(~is_held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    )
    negatives, positives = (
        train_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_label)
        for label in (0, 1)
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    return materialize(examples.filter(F.col("text") != "").select("text", "label"))


def collect_within_budget(examples: DataFrame, chars_per_label: int) -> list[Row]:
    """Collect distinct examples totalling at most `chars_per_label` characters per label, in deterministic order.

    Examples are never truncated; any longer than a quarter of the budget are skipped.
    """
    hashed = examples.withColumn("draw", F.xxhash64("text"))
    sizes = hashed.select("label", "draw", F.length("text").alias("chars")).filter(
        F.col("chars") <= chars_per_label / 4
    )
    cumulative_chars = F.sum("chars").over(Window.partitionBy("label").orderBy("draw"))
    selected = (
        sizes.distinct()
        .withColumn("spent", cumulative_chars)
        .filter(F.col("spent") <= chars_per_label)
    )
    sample = hashed.join(
        F.broadcast(selected), ["label", "draw"], "left_semi"
    ).dropDuplicates(["label", "draw"])
    return sorted(sample.collect(), key=lambda row: (row["draw"], row["label"]))
