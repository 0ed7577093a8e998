"""Detect licence notices and licence texts in documents.

Templates and documents are reduced to winnowed fingerprints (Schleimer, Wilkerson and Aiken, "Winnowing: Local
Algorithms for Document Fingerprinting"). An inverted index of template fingerprints identifies candidate templates
and positions. Word alignment runs only on those candidates, within a band around the fingerprints' diagonals.
"""

import re
import tomllib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from hazardlake.llm.batches import map_texts, broadcast_model

# Any shared run of KGRAM_SIZE + WINNOW_WINDOW_SIZE - 1 alphanumeric characters yields a shared fingerprint.
KGRAM_SIZE = 10
WINNOW_WINDOW_SIZE = 5
BAND_WORDS = 16
MIN_COVERAGE = 0.8

# The index is broadcast, so total template size is capped. This is several times the size of the SPDX licence list.
MAX_TEMPLATE_CHARS = 20_000_000

MATCHES_SCHEMA = "array<struct<start: bigint, end: bigint, license: string, template: string, coverage: double>>"

# Changing one word alters every overlapping k-gram, so far fewer fingerprints than words still match after an edit.
_FINGERPRINTS_PER_COVERAGE = 0.25
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_FILTER_BITS = 22

_WORD = re.compile(r"[A-Za-z0-9]+(?:(?<=[0-9])\.[0-9]+)*")
_IGNORED_BYTES = bytes(byte for byte in range(256) if not bytes([byte]).isalnum())


@dataclass(frozen=True)
class LicenseTemplate:
    """One wording of a licence. A match must include every word in `marks`, such as the version number."""

    license: str
    name: str
    text: str
    marks: str = ""


class Alignment(NamedTuple):
    """A scored local alignment. `pairs` holds the (template, document) indices of matching words."""

    score: int
    pairs: list[tuple[int, int]]


def load_templates(
    path: str | Path = Path(__file__).with_name("license_templates.toml"),
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(**entry)
        for entry in tomllib.loads(Path(path).read_text(encoding="utf-8"))["templates"]
    ]


def find_license_matches(
    text: Column,
    templates: Sequence[LicenseTemplate],
    min_coverage: float = MIN_COVERAGE,
) -> Column:
    """Return all matches in `text`, in order: span, licence, template and the fraction of its words matched.

    Case, punctuation and non-ASCII characters are ignored. Overlapping matches are resolved by highest alignment
    score, then highest coverage, then earliest template. Null or empty text has no matches.
    Rows are independent: duplicates get the same result, empty input returns no rows, and other columns are ignored.
    """
    index = broadcast_model(TemplateIndex(templates))
    return map_texts(
        lambda document: index.value.scan(document, min_coverage), text, MATCHES_SCHEMA
    )


class TemplateIndex:
    """Inverted index from each fingerprint to the templates containing it and the word indices where it starts."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"The templates exceed {MAX_TEMPLATE_CHARS} characters; scan for them in parts"
            )
        self._templates = list(templates)
        self._words = [_TokenizedText(template.text) for template in templates]
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._fingerprint_counts = []
        for template_id, (template, words) in enumerate(
            zip(templates, self._words, strict=True)
        ):
            fingerprints, positions = winnow(template.text)
            if not len(fingerprints):
                raise ValueError(
                    f"The {template.name} of {template.license} is too short to have a fingerprint"
                )
            self._fingerprint_counts.append(len(fingerprints))
            for fingerprint, word_idx in zip(
                fingerprints.tolist(), words.at(positions), strict=True
            ):
                self._postings.setdefault(fingerprint, []).append(
                    (template_id, word_idx)
                )
        self._maybe_known = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe_known[
            [fingerprint % len(self._maybe_known) for fingerprint in self._postings]
        ] = True

    def scan(self, text: str, min_coverage: float = MIN_COVERAGE) -> list[tuple]:
        seeds = self._seeds(text, min_coverage)
        words = _TokenizedText(text if seeds else "")
        candidates = []
        for template_id, (positions, word_indices) in seeds.items():
            template, template_words = (
                self._templates[template_id],
                self._words[template_id].spellings,
            )
            required_words = set(_TokenizedText(template.marks).spellings)
            for low, high in self._bands(
                template_id,
                np.subtract(words.at(positions), word_indices),
                min_coverage,
            ):
                for score, pairs in _iter_alignments(
                    template_words, words.spellings, low, high, min_coverage
                ):
                    if required_words <= {template_words[i] for i, _ in pairs}:
                        span = words.spans[pairs[0][1]][0], words.spans[pairs[-1][1]][1]
                        candidates.append(
                            (
                                score,
                                len(pairs) / len(template_words),
                                -template_id,
                                span,
                            )
                        )

        matches = []
        covered = np.zeros(len(text) if candidates else 0, bool)
        for _, coverage, negated_id, (start, end) in sorted(candidates, reverse=True):
            if not covered[start:end].any():
                covered[start:end] = True
                template = self._templates[-negated_id]
                matches.append((start, end, template.license, template.name, coverage))
        return sorted(matches)

    def _seeds(self, text: str, min_coverage: float) -> dict[int, np.ndarray]:
        """Return the text positions and template word indices of shared fingerprints, per candidate template."""
        fingerprints, positions = winnow(text)
        passes_filter = self._maybe_known[fingerprints & (len(self._maybe_known) - 1)]
        seeds = defaultdict(list)
        for fingerprint, pos in zip(
            fingerprints[passes_filter].tolist(),
            positions[passes_filter].tolist(),
            strict=True,
        ):
            for template_id, word_idx in self._postings.get(fingerprint, ()):
                seeds[template_id].append((pos, word_idx))
        return {
            i: np.transpose(hits)
            for i, hits in seeds.items()
            if self._enough(i, hits, min_coverage)
        }

    def _bands(
        self, template_id: int, diagonals: np.ndarray, min_coverage: float
    ) -> Iterator[tuple[int, int]]:
        """Yield ranges of nearby diagonals (document word index minus template word index) with enough seeds.

        A long run of seeds, such as from a repeated notice, is split into overlapping bands.
        """
        diagonals = np.sort(diagonals)
        stride = len(self._words[template_id].spellings) + BAND_WORDS
        for cluster in np.split(
            diagonals, np.flatnonzero(np.diff(diagonals) > BAND_WORDS) + 1
        ):
            if self._enough(template_id, cluster, min_coverage):
                for low in range(cluster[0], cluster[-1] + 1, stride):
                    yield low - BAND_WORDS, min(
                        low + 2 * stride, int(cluster[-1])
                    ) + BAND_WORDS

    def _enough(self, template_id: int, seeds: Sequence, min_coverage: float) -> bool:
        return (
            len(seeds)
            >= _FINGERPRINTS_PER_COVERAGE
            * min_coverage
            * self._fingerprint_counts[template_id]
        )


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum k-gram hashes of the sliding windows and their positions in the alphanumeric-only text."""
    chars = np.frombuffer(
        text.encode().translate(None, _IGNORED_BYTES).lower(), np.uint8
    ).astype(np.uint32)
    num_kgrams = len(chars) - KGRAM_SIZE + 1
    num_windows = num_kgrams - WINNOW_WINDOW_SIZE + 1
    if num_windows < 1:
        return chars[:0], np.arange(0)
    hashes = np.zeros(num_kgrams, np.uint32)
    for offset in range(KGRAM_SIZE):
        hashes += chars[offset : offset + num_kgrams]
        hashes *= 0x9E3779B1
    min_hashes = hashes[:num_windows]
    for offset in range(1, WINNOW_WINDOW_SIZE):
        min_hashes = np.minimum(min_hashes, hashes[offset : offset + num_windows])
    selected = np.zeros(num_kgrams, bool)
    for offset in range(WINNOW_WINDOW_SIZE):
        selected[offset : offset + num_windows] |= (
            hashes[offset : offset + num_windows] == min_hashes
        )
    positions = np.flatnonzero(selected)
    return hashes[positions], positions


def align(
    template: Sequence[str], words: Sequence[str | None], low: int, high: int
) -> Alignment:
    """Return the best Smith-Waterman local alignment within the band of diagonals from `low` to `high`."""
    scores: dict[tuple[int, int], int] = {}
    for i, template_word in enumerate(template):
        for j in range(max(i + low, 0), min(i + high + 1, len(words))):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                _MATCH if words[j] == template_word else _MISMATCH
            )
            score = max(
                diagonal_score,
                scores.get((i - 1, j), 0) + _GAP,
                scores.get((i, j - 1), 0) + _GAP,
            )
            if score > 0:
                scores[i, j] = score

    cell = max(scores, key=scores.get, default=None)
    best_score, pairs = scores.get(cell, 0), []
    while cell in scores:
        i, j = cell
        diagonal = (i - 1, j - 1)
        is_match = template[i] == words[j]
        if scores[cell] == scores.get(diagonal, 0) + (
            _MATCH if is_match else _MISMATCH
        ):
            pairs += [cell] if is_match else []
            cell = diagonal
        else:
            cell = (
                (i - 1, j)
                if scores[cell] == scores.get((i - 1, j), 0) + _GAP
                else (i, j - 1)
            )
    return Alignment(best_score, pairs[::-1])


def _iter_alignments(
    template: list[str], words: list[str], low: int, high: int, min_coverage: float
) -> Iterator[Alignment]:
    """Yield the disjoint alignments in a band that meet `min_coverage`, highest score first."""
    start = max(low, 0)
    unmatched_words: list[str | None] = words[start : high + len(template)]
    while True:
        score, pairs = align(template, unmatched_words, low - start, high - start)
        if not pairs or len(pairs) < min_coverage * len(template):
            return
        yield Alignment(score, [(i, start + j) for i, j in pairs])
        for j in range(pairs[0][1], pairs[-1][1] + 1):
            unmatched_words[j] = None


class _TokenizedText:
    """The lower-cased words of a text and their character offsets. A version number counts as one word."""

    def __init__(self, text: str):
        matches = list(_WORD.finditer(text))
        self.spellings = [match[0].lower() for match in matches]
        self.spans = [match.span() for match in matches]
        self._ends = np.cumsum([len(word) - word.count(".") for word in self.spellings])

    def at(self, positions: np.ndarray) -> list[int]:
        """Map positions in the alphanumeric-only text to word indices."""
        return np.searchsorted(self._ends, positions, side="right").tolist()
