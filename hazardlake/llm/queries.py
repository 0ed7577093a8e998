"""Queries that apply the operators to full input tables. Each takes a SparkSession and the input data directory."""

import hashlib
import os
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm.batches import arrow_type, make_arrow_udf
from hazardlake.llm.corpus import read_corpus
from hazardlake.llm.decontamination import build_benchmark_ngrams, mark_contamination
from hazardlake.llm.exact_dedup import find_exact_duplicates
from hazardlake.llm.licenses import find_license_matches, load_templates
from hazardlake.llm.main_text import extract_main_text
from hazardlake.llm.near_dedup import SimilarityConfig, find_near_duplicates
from hazardlake.llm.quality import fit_quality_model
from hazardlake.llm.tokenization import Tokenizer, iter_id_arrays
from hazardlake.llm.toxicity import fit_toxicity_model
from hazardlake.llm.training import is_held_out
from hazardlake.llm.url_filter import UrlRule, classify_url

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_ROUND_TRIP_SCHEMA = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string, token_ids: array<int>>"


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, after normalizing whitespace."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def near_copy_groups(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate component (5-word shingle Jaccard >= `percent`)."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(percent)
    ).drop("text_hash")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and spans of each document's words that are covered by benchmark 10-grams."""
    ngrams = build_benchmark_ngrams(read_corpus(spark, data_dir, "benchmark"))
    marked = mark_contamination(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), ngrams
    )
    return marked.select("doc_id", "findings.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.to_json("spans").alias("spans_json"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score every document for quality with a model trained on the labels that are not held out."""
    documents = read_corpus(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_corpus(spark, data_dir, "labels"))
    return _format_predictions(
        documents, model.assess(documents["text"]), threshold, "bad_lines"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels that are not held out."""
    documents = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity_model(documents, read_corpus(spark, data_dir, "labels"))
    return _format_predictions(
        documents, model.assess(documents["text"]), threshold, "spans"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes, with their coverage and spans."""
    matches = find_license_matches(F.col("text"), load_templates()).alias("matches")
    scanned = read_corpus(spark, data_dir, "documents").select("doc_id", matches)
    return scanned.select(
        "doc_id",
        F.size("matches").cast("bigint").alias("n_matches"),
        F.array_join(F.array_sort(F.array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        F.array_max("matches.coverage").alias("best_coverage"),
        F.to_json("matches").alias("matches_json"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to keywords in the URL."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return pages.withColumns(classify_url(F.col("url"), URL_RULES)).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_join("hits.strict", ",").alias("strict_terms"),
        F.array_join("hits.soft", ",").alias("soft_terms"),
        "hits.soft_weight",
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = read_corpus(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text(F.col("html")).alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return round_trip(read_corpus(spark, data_dir, "documents"), tokenizer_path).drop(
        "token_ids"
    )


def round_trip(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every text. `tokenizer_path` defaults to `TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    tokenizer = Tokenizer(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    decode = tokenizer.batch_decoder()
    result_type = arrow_type(_ROUND_TRIP_SCHEMA)

    def summarize_tokens(token_ids: pa.Array) -> pa.Array:
        decoded_texts = (text.as_buffer() for text in decode(token_ids))
        columns = [
            token_ids.value_lengths().cast(pa.int64()),
            _sha256_digests(iter_id_arrays(token_ids)),
            _sha256_digests(decoded_texts),
            token_ids,
        ]
        return pa.StructArray.from_arrays(columns, fields=list(result_type))

    return tokenizer.encode(
        documents, then=make_arrow_udf(summarize_tokens, _ROUND_TRIP_SCHEMA)
    ).select("doc_id", "token_ids.*")


def _sha256_digests(buffers: Iterable) -> pa.Array:
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )


def _format_predictions(
    documents: DataFrame, assessment: Column, threshold: float, spans_col: str
) -> DataFrame:
    scored = documents.select("doc_id", assessment.alias("assessment")).select(
        "doc_id", "assessment.*"
    )
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.to_json(spans_col).alias(f"{spans_col}_json"),
    )
