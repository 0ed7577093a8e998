"""Detect toxic spans and score documents with a word-level conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, Spark first builds a lexicon of words
associated with toxicity, and their occurrences in toxic documents serve as weak token labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.batches import map_text_chunks, broadcast_model
from hazardlake.llm.crf import LinearChainCRF, fit_crf, sum_per_sequence
from hazardlake.llm.training import collect_within_budget, sample_training_examples
from hazardlake.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
STEM_LENGTHS = (4, 5, 6)

DOCUMENTS_PER_LABEL = 20_000
CHARS_PER_LABEL = 2_000_000
MAX_TOXIC_WORDS = 100_000

TOXICITY_SCHEMA = """struct<score: double, n_words: bigint,
    spans: array<struct<start: bigint, end: bigint, probability: double>>>"""

# Minimum toxic-to-clean frequency ratios for a stem and for each word selected through that stem.
_STEM_RATIO, _WORD_RATIO = 12, 5

_WORD = regex.compile(WORD_PATTERN)


@dataclass(frozen=True)
class ToxicityModel:
    """`tagger` labels words using the features in `traits`. `verdict` scores a text from its marginals and length."""

    traits: tuple[pa.Array, ...]
    tagger: LinearChainCRF
    verdict: LinearChainCRF

    def assess(self, text: Column) -> Column:
        """Return a struct of `score` (0 to 1), `n_words` and toxic `spans`, computed over the whole text.

        A span is a run of words with marginal probability above 0.5, reported with its highest marginal.
        Text that is null or has no words scores 0. The training limits also bound the broadcast model's size.
        Rows are scored independently: duplicates get equal results, empty input returns no rows, and other columns
        are ignored.
        """
        model_broadcast = broadcast_model(self)
        return map_text_chunks(
            lambda texts: model_broadcast.value.assess_texts(texts),
            text,
            TOXICITY_SCHEMA,
        )

    def assess_texts(self, texts: Sequence[str]) -> list[tuple]:
        features = _WordFeatures(texts, self.traits)
        marginals = self.tagger.marginals(features, features.counts)
        scores = self.verdict.marginals(
            _document_features(marginals, features.counts),
            np.ones_like(features.counts),
        )
        marginals_per_text = np.split(marginals, np.cumsum(features.counts)[:-1])
        return [
            (
                score if len(text_marginals) else 0.0,
                len(text_marginals),
                _extract_toxic_spans(text, text_marginals),
            )
            for text, score, text_marginals in zip(
                texts, scores.tolist(), marginals_per_text, strict=True
            )
        ]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_label: int = DOCUMENTS_PER_LABEL,
    chars_per_label: int = CHARS_PER_LABEL,
    max_toxic_words: int = MAX_TOXIC_WORDS,
) -> ToxicityModel:
    """Fit a model on `labels.toxic`, excluding held-out documents.

    Builds a lexicon of up to `max_toxic_words` from up to `documents_per_label` documents per label. The CRF is
    fitted on as many of those documents as fit in `chars_per_label`. Without toxic examples, nothing is flagged.
    """
    examples = sample_training_examples(documents, labels, "toxic", documents_per_label)
    top_words = (
        find_toxic_words(examples)
        .orderBy(F.desc("toxic"), "word")
        .limit(max_toxic_words)
    )
    lexicon = {row["word"] for row in top_words.collect()}
    sample = collect_within_budget(examples, chars_per_label)
    spans = [
        (
            [
                word.span()
                for word in _WORD.finditer(row["text"])
                if word[0].lower() in lexicon
            ]
            if row["label"]
            else []
        )
        for row in sample
    ]
    return fit_span_model([row["text"] for row in sample], spans)


def fit_span_model(
    texts: Sequence[str],
    spans: Sequence[Sequence[tuple[int, int]]],
    penalty: float = 0.1,
) -> ToxicityModel:
    """Fit a model on texts and their toxic span offsets. A word is labelled toxic if it starts inside a span."""
    features = _WordFeatures(texts)
    labels = np.fromiter(chain.from_iterable(map(_word_labels, texts, spans)), bool)
    tagger = fit_crf(features, features.counts, labels, penalty)

    # Add an empty clean text so that a model with no training examples is biased towards clean.
    word_counts = np.append(features.counts, 0)
    doc_features = _document_features(
        tagger.marginals(features, word_counts), word_counts
    )
    doc_classifier = fit_crf(
        doc_features,
        np.ones_like(word_counts),
        sum_per_sequence(labels, word_counts) > 0,
        penalty,
    )
    return ToxicityModel(features.known, tagger, doc_classifier)


def find_toxic_words(examples: DataFrame) -> DataFrame:
    """Return lower-case words associated with `label` 1, directly or through a stem, with their `toxic` counts.

    Occurrences in toxic texts are deduplicated by their neighbouring words, so copies of a toxic document do not
    inflate the counts of its harmless words. Stems must pass a significance test corrected for multiple comparisons.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    toxic_texts = examples.filter("label = 1").select("label", words.alias("words"))
    words_with_context = F.transform(
        "words",
        lambda word, i: F.struct(
            word.alias("word"),
            F.hash(F.get("words", i - 1), F.get("words", i + 1)).alias("neighbours"),
        ),
    )
    toxic_occurrences = (
        toxic_texts.select(F.inline(words_with_context), "label")
        .distinct()
        .drop("neighbours")
    )
    # Exploding a named column would make Spark infer a filter that tokenizes each text two more times.
    occurrences = toxic_occurrences.union(
        examples.filter("label = 0").select(F.explode(words), "label")
    )
    counts = materialize(
        occurrences.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("total")
        )
    )
    toxic_total, total, vocab_size = counts.agg(
        F.sum("toxic"), F.sum("total"), F.count("*")
    ).first()
    if not toxic_total or toxic_total == total:
        return counts.limit(0).select("word", "toxic")

    toxic_count = F.col("toxic")
    clean_count = F.col("total") - F.col("toxic")
    base_rate = toxic_total / total

    def meets_frequency_ratio(min_ratio: float) -> Column:
        return toxic_count * (1 - base_rate) >= clean_count * base_rate * min_ratio

    def log_likelihood_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (F.col("total") * expected_rate))
        ).otherwise(0)

    stems = F.array(
        F.concat("word", F.lit(" ")),
        *(F.rpad("word", length, " ") for length in STEM_LENGTHS),
    )
    word_stems = counts.withColumn("stem", F.explode(F.array_distinct(stems)))
    stem_counts = word_stems.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    is_significant = log_likelihood_term(toxic_count, base_rate) + log_likelihood_term(
        clean_count, 1 - base_rate
    ) >= F.log(F.lit(vocab_size))
    toxic_stems = stem_counts.filter(
        meets_frequency_ratio(_STEM_RATIO) & is_significant
    )
    return (
        word_stems.filter(meets_frequency_ratio(_WORD_RATIO))
        .join(toxic_stems, "stem", "left_semi")
        .select("word", "toxic")
        .distinct()
    )


class _WordFeatures:
    """A sparse feature matrix for the words in a batch of texts, stored as feature ids per distinct word.

    The weights are a bias, one per feature, and two more per whole word: as the previous and as the next word.
    `known` holds the vocabularies of whole words and then of stems of each length, built from `texts` by default.
    Feature ids start at 1 in that order. Id 0 is for out-of-vocabulary features, and its own weight stays 0.
    """

    # Make NumPy defer `vector @ features` to `__rmatmul__`.
    __array_ufunc__ = None

    def __init__(self, texts: Sequence[str], known: tuple[pa.Array, ...] = ()):
        words_per_text = [pa.array(_WORD.findall(text), pa.string()) for text in texts]
        encoded = (
            pa.chunked_array(words_per_text, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        words = pc.utf8_lower(encoded.dictionary)
        features = [
            words,
            *(pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS),
        ]
        self.known = known or tuple(map(pc.unique, features))
        self.counts = np.array(
            [len(text_words) for text_words in words_per_text], np.int64
        )
        *id_offsets, self._trait_count = np.cumsum([1, *map(len, self.known)])
        feature_ids = map(pc.add, map(pc.index_in, features, self.known), id_offsets)
        self._traits = np.array(
            [ids.fill_null(0).to_numpy() for ids in feature_ids], np.int64
        )
        self._spelling = encoded.indices.to_numpy().astype(np.int64)

        word_ids = self._traits[0, self._spelling]
        text_ends = np.cumsum(self.counts)[self.counts > 0]
        self._before = np.roll(word_ids, 1)
        self._after = np.roll(word_ids, -1)
        self._before[text_ends - len(word_ids)] = self._after[text_ends - 1] = 0
        self.shape = (
            len(word_ids),
            1 + self._trait_count + 2 * (len(self.known[0]) + 1),
        )

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        bias, feature_weights, context_weights = np.split(
            weights, [1, 1 + self._trait_count]
        )
        prev_weights, next_weights = np.split(context_weights, 2)
        return (
            (bias + feature_weights[self._traits].sum(axis=0))[self._spelling]
            + prev_weights[self._before]
            + next_weights[self._after]
        )

    def __rmatmul__(self, values: np.ndarray) -> np.ndarray:
        tiled_word_sums = np.tile(
            np.bincount(self._spelling, values), len(self._traits)
        )
        feature_sums = np.bincount(
            self._traits.ravel(), tiled_word_sums, self._trait_count
        )
        vocab_size = len(self.known[0]) + 1
        context_sums = (
            np.bincount(neighbours, values, vocab_size)
            for neighbours in (self._before, self._after)
        )
        return np.concatenate([[values.sum()], feature_sums, *context_sums])


def _word_labels(text: str, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    span_mask = np.zeros(len(text), bool)
    for start, end in spans:
        span_mask[start:end] = True
    return span_mask[[word.start() for word in _WORD.finditer(text)]]


def _document_features(marginals: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return an intercept and the log-scaled count and density of toxic words for each text.

    Marginals are squared so that the small probabilities of many harmless words do not add up in a long text.
    """
    soft_counts = sum_per_sequence(marginals**2, word_counts)
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            np.log1p(soft_counts),
            np.log1p(100 * soft_counts / np.maximum(word_counts, 1)),
        ]
    )


def _extract_toxic_spans(
    text: str, marginals: np.ndarray
) -> list[tuple[int, int, float]]:
    toxic_indices = np.flatnonzero(marginals > 0.5).tolist()
    words = list(_WORD.finditer(text)) if toxic_indices else []
    runs = (
        [i for _, i in run]
        for _, run in groupby(enumerate(toxic_indices), lambda pair: pair[1] - pair[0])
    )
    return [
        (words[run[0]].start(), words[run[-1]].end(), float(marginals[run].max()))
        for run in runs
    ]
