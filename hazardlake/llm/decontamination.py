"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are normalised to words: runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
Spark splits the benchmark's questions and answers into word n-grams. One automaton holds all n-grams, so
each document is scanned once, without a shuffle, and matches are mapped back to offsets in the original text.
"""

import math
import re
import string
from collections.abc import Iterable, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.batches import (
    arrow_type,
    make_arrow_udf,
    broadcast_model,
    iter_texts,
)
from hazardlake.llm.corpus import unique_column_name
from hazardlake.sources.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_SIZE = 10

# An automaton uses about 80 bytes per character in every Python worker.
MAX_AUTOMATON_CHARS = 8_000_000

CONTAMINATION_SCHEMA = """struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,
    spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"""

_WORD = re.compile(WORD_PATTERN)
_NORMALISE_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def build_benchmark_ngrams(
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Return distinct pairs of `window` (a space-joined word n-gram) and `item_id` (a string; empty if null).

    Each text column, such as a question or its answer, is split separately. A value with fewer than `ngram_size`
    words produces a single n-gram; one that is null or has no words produces none.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    passages = benchmark.select(
        item_id, F.explode(F.array(*text_columns)).alias("passage")
    )
    lowercased = F.translate("passage", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = passages.select(
        "item_id",
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, ngram_size), " ")
    )
    return (
        tokenized.select(F.explode(ngrams).alias("window"), "item_id")
        .filter(F.col("window") != "")
        .distinct()
    )


def mark_contamination(
    documents: DataFrame,
    ngrams: DataFrame,
    output_col: str = "findings",
    automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Add or replace the struct column `output_col`, describing the benchmark n-grams found in each `text`.

    The struct holds the word count, the number of words covered by a match, the matched item ids sorted as
    strings, and the maximal `spans` of matched words, by word index and character offset. A null text has no words.
    Each row is scanned independently and in full, regardless of its id. If `ngrams` is empty, nothing matches.

    The n-grams' total size is checked before broadcasting. If it exceeds `automaton_chars`, they are sharded
    across several automata and each scan adds to the previous one's findings. Sharding does not change the result.
    """
    total_chars = (
        ngrams.agg(F.sum(F.length("window") + F.length("item_id"))).first()[0] or 1
    )
    num_shards = math.ceil(total_chars / automaton_chars)
    marked = documents.withColumn(output_col, F.lit(None).cast(CONTAMINATION_SCHEMA))
    for shard_id in range(num_shards):
        shard = ngrams.filter(
            F.pmod(F.xxhash64("window", "item_id"), F.lit(num_shards)) == shard_id
        )
        # Materialize between scans so that an executor does not hold several automata in memory at once.
        marked = materialize(marked) if shard_id else marked
        marked = marked.withColumn(
            output_col, _scan(shard, marked["text"], marked[output_col])
        )
    return marked


def drop_contaminated(documents: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving all columns."""
    findings = unique_column_name(documents, "findings")
    return (
        mark_contamination(documents, ngrams, findings)
        .filter(F.col(findings)["n_hit"] == 0)
        .drop(findings)
    )


def _scan(ngrams: DataFrame, text: Column, previous_findings: Column) -> Column:
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in (
        ngrams.groupBy("window").agg(F.collect_list("item_id")).collect()
    ):
        automaton.add_word(f" {ngram} ", (ngram.count(" ") + 1, item_ids))
    automaton.make_automaton()
    broadcast_automaton = broadcast_model(automaton if len(automaton) else None)
    findings_type = arrow_type(CONTAMINATION_SCHEMA)

    def find_ngrams(texts: pa.Array, previous: pa.Array) -> pa.Array:
        pairs = zip(iter_texts(texts), previous.to_pylist(), strict=True)
        return pa.array(
            [_find_contamination(broadcast_automaton.value, *pair) for pair in pairs],
            findings_type,
        )

    return make_arrow_udf(find_ngrams, CONTAMINATION_SCHEMA)(
        text.cast("string"), previous_findings
    )


def _find_contamination(
    automaton: ahocorasick.Automaton | None, text: str, previous: dict | None
) -> tuple:
    words = text.encode().translate(_NORMALISE_TABLE).split()
    normalised = f" {b' '.join(words).decode()} "
    item_ids = set(previous["item_ids"]) if previous else set()
    ranges = (
        [(span["first_word"], span["end_word"]) for span in previous["spans"]]
        if previous
        else []
    )

    words_seen = last_offset = 0
    for end, (ngram_size, matched_ids) in (
        automaton.iter(normalised) if automaton else ()
    ):
        words_seen += normalised.count(" ", last_offset, end)
        last_offset = end
        ranges.append((words_seen - ngram_size, words_seen))
        item_ids.update(matched_ids)

    ranges = _merge_ranges(ranges)
    word_offsets = [word.span() for word in _WORD.finditer(text)] if ranges else []
    spans = [
        (start, end, word_offsets[start][0], word_offsets[end - 1][1])
        for start, end in ranges
    ]
    return (
        len(words),
        sum(end - start for start, end in ranges),
        sorted(item_ids),
        spans,
    )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
