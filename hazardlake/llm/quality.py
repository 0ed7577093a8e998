"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Each line is described by its own character and word statistics and those of the adjacent lines. No feature depends
on specific words, so one model works across many languages. A document's `good_share` is the length-weighted mean of
its line marginals. Its score is that share calibrated to the probability that the document is labelled good.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame

from hazardlake.llm.batches import map_text_chunks
from hazardlake.llm.crf import LinearChainCRF, fit_crf, sum_per_sequence
from hazardlake.llm.training import collect_within_budget, sample_training_examples

DOCUMENTS_PER_LABEL = 3_000
CHARS_PER_LABEL = 6_000_000

QUALITY_SCHEMA = """struct<score: double, good_share: double, n_lines: bigint,
    bad_lines: array<struct<start: bigint, end: bigint>>>"""

_SENTENCE_PUNCTUATION = ".,;:'\""
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_PUNCTUATION,
    "!?",
    string.punctuation,
)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_NUM_LINE_FEATURES = len(_CHAR_CLASSES) + 9


@dataclass(frozen=True)
class QualityModel:
    """Document quality model: `chain` labels the lines, and `scale` calibrates `good_share` into a score."""

    chain: LinearChainCRF
    scale: LinearChainCRF

    def assess(self, text: Column) -> Column:
        """Score the full text, returning a struct of `score` and `good_share` (0 to 1), `n_lines` and `bad_lines`.

        Blank lines are not counted. Null or blank texts score 0.
        Rows are scored independently of other rows and columns: duplicates get equal results, empty input gives none.
        """
        return map_text_chunks(self.assess_texts, text, QUALITY_SCHEMA)

    def assess_texts(self, texts: Sequence[str]) -> list[tuple]:
        lines = _LineFeatures(texts)
        good_probs = self.chain.marginals(lines.features, lines.counts)
        good_shares = lines.mean_by_length(good_probs)
        scores = self.scale.marginals(
            _calibration_features(good_shares), np.ones_like(lines.counts)
        ) * (lines.counts > 0)
        bad_lines = [[] for _ in texts]
        for doc_idx, span in zip(
            lines.owners[good_probs < 0.5],
            lines.spans[good_probs < 0.5].tolist(),
            strict=True,
        ):
            bad_lines[doc_idx].append(tuple(span))
        return list(
            zip(
                scores.tolist(),
                good_shares.tolist(),
                lines.counts.tolist(),
                bad_lines,
                strict=True,
            )
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_label: int = DOCUMENTS_PER_LABEL,
    chars_per_label: int = CHARS_PER_LABEL,
    penalty: float = 0.1,
) -> QualityModel:
    """Train on `labels.quality` using a sample within both per-label limits. Held-out documents are never read.

    All lines of a good document are labelled good. A bad document can contain good lines too, such as boilerplate,
    so its lines are labelled good if a first-pass model, which scores each line independently, attributes them to
    a good document. With no usable labels, every score is 0.5.
    """
    sample = collect_within_budget(
        sample_training_examples(documents, labels, "quality", documents_per_label),
        chars_per_label,
    )
    lines = _LineFeatures([row["text"] for row in sample])
    is_good = np.array([row["label"] for row in sample], bool)
    line_features = lines.own_features
    unit_lengths = np.ones_like(lines.owners)
    predicted_good = (
        fit_crf(line_features, unit_lengths, is_good[lines.owners], penalty).marginals(
            line_features, unit_lengths
        )
        > 0.5
    )
    line_crf = fit_crf(
        lines.features, lines.counts, is_good[lines.owners] | predicted_good, penalty
    )
    good_shares = lines.mean_by_length(line_crf.marginals(lines.features, lines.counts))
    return QualityModel(
        line_crf,
        fit_crf(
            _calibration_features(good_shares),
            np.ones_like(lines.counts),
            is_good,
            penalty,
        ),
    )


def _calibration_features(good_shares: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(good_shares)), np.sqrt(1 - good_shares)])


class _LineFeatures:
    """Features, offsets and document index (`owners`) of each non-blank line in a batch, plus line counts per text."""

    def __init__(self, texts: Sequence[str]):
        doc_indices, spans, feature_rows = [], [], []
        for doc_idx, text in enumerate(texts):
            lines, start = text.split("\n"), 0
            occurrences = Counter(lines)
            for line in lines:
                if line and not line.isspace():
                    doc_indices.append(doc_idx)
                    spans.append((start, start + len(line)))
                    feature_rows.append(
                        _extract_line_features(line.strip(), occurrences[line])
                    )
                start += len(line) + 1
        self.owners = np.array(doc_indices, np.int64)
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.spans = np.array(spans, np.int64).reshape(-1, 2)

        # The square root spreads out ratios near zero, where small differences are informative.
        raw_features = np.array(feature_rows, float).reshape(-1, _NUM_LINE_FEATURES)
        sqrt_features = np.sqrt(raw_features)
        has_prev = (np.diff(self.owners, prepend=-1) == 0)[:, None]
        prev_features = np.where(
            has_prev, np.roll(sqrt_features, 1, axis=0), sqrt_features
        )
        next_features = np.where(
            np.roll(has_prev, -1), np.roll(sqrt_features, -1, axis=0), sqrt_features
        )
        # Scale by log length because ratios are more reliable on longer lines.
        self.own_features = np.hstack(
            [sqrt_features, raw_features * np.log10(np.diff(self.spans))]
        )
        self.features = np.hstack([self.own_features, prev_features, next_features])

    def mean_by_length(self, marginals: np.ndarray) -> np.ndarray:
        lengths = self.spans[:, 1] - self.spans[:, 0]
        return sum_per_sequence(marginals * lengths, self.counts) / np.maximum(
            sum_per_sequence(lengths, self.counts), 1
        )


def _extract_line_features(line: str, occurrences: int) -> tuple[float, ...]:
    encoded = line.encode()
    char_classes = encoded.translate(_BYTE_TO_CHAR_CLASS)
    words = encoded.split()
    return (
        1,
        *(
            char_classes.count(class_id) / len(char_classes)
            for class_id in range(len(_CHAR_CLASSES))
        ),
        1 / len(words),
        math.log(len(line) / len(words)),
        sum(len(word) <= 3 and word.isalpha() for word in words) / len(words),
        1 - len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        1 - 1 / occurrences,
        line[0].isupper(),
        line[-1] in _SENTENCE_PUNCTUATION,
    )
