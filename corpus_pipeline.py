"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Every stage takes `(spark, docs, sf_dir)` and processes all of `docs`; `sf_dir` contains the labelled documents and
the benchmark. All stages but the last are filters that return the retained rows unchanged, with all their columns.
Null text is treated as empty, which is neither toxic nor contaminated. Deduplication keeps one copy of identical
rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hazardlake.llm.corpus import read_corpus
from hazardlake.llm.decontamination import build_benchmark_ngrams, drop_contaminated
from hazardlake.llm.exact_dedup import drop_exact_duplicates
from hazardlake.llm.near_dedup import drop_near_duplicates
from hazardlake.llm.queries import TOXICITY_THRESHOLD, round_trip
from hazardlake.llm.toxicity import fit_toxicity_model
from hazardlake.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop the documents it classifies as toxic."""
    model = fit_toxicity_model(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return docs.filter(model.assess(docs["text"])["score"] < TOXICITY_THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the longest document and breaking ties by lowest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near duplicates, linked by 80% five-word shingle similarity."""
    return drop_near_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, build_benchmark_ngrams(read_corpus(spark, sf_dir, "benchmark"))
    )


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and hashes of the ids and of the decoded text."""
    return round_trip(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_leaks),
    ("tokenization", as_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
