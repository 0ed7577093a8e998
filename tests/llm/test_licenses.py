from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardlake.llm import licenses, queries
from hazardlake.llm.corpus import read_corpus
from hazardlake.llm.licenses import (
    LicenseTemplate,
    TemplateIndex,
    align,
    find_license_matches,
    load_templates,
    winnow,
)
from tests.llm.support import EDGE_CASE_TEXTS, replace_random_words, prose, write_corpus
from tests.support import collect_dicts, evaluate_expression

TEMPLATES = load_templates()
MIT = next(
    template.text
    for template in TEMPLATES
    if (template.license, template.name) == ("MIT", "full text")
)


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(TEMPLATES)


def test_detects_all_sample_license_notices_without_false_positives(spark, sample_dir):
    license_by_notice = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "the MIT License": "MIT",
    }
    rows = collect_dicts(
        queries.license_report(spark, sample_dir).join(
            read_corpus(spark, sample_dir, "documents"), "doc_id"
        )
    )
    for row in rows:
        text = " ".join(row["text"].split())
        assert row["licenses"] == ",".join(
            license_id
            for notice, license_id in license_by_notice.items()
            if notice in text
        )
    assert {row["licenses"] for row in rows} >= {"", *license_by_notice.values()}


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=lambda template: f"{template.license} {template.name}"
)
def test_distinguishes_similar_templates_regardless_of_formatting(index, template):
    comment_text = (
        template.text.strip(" \n./").upper().replace("\n", "\n * ").replace(" ", "  ")
    )
    text = f"🙂 {prose(0, 50)}\n/* {comment_text} */ {prose(1, 50)}"
    ((start, end, *match_details),) = index.scan(text)
    assert (text[start:end], *match_details) == (
        comment_text,
        template.license,
        template.name,
        1.0,
    )


def test_coverage_is_fraction_of_template_matched(index):
    words = MIT.split()
    modified_text = replace_random_words(
        " ".join([*words[:60], prose(0, 8), *words[60:100], *words[105:]]),
        Random(0),
        12,
    )
    ((*_, coverage),) = index.scan(modified_text)
    assert coverage == pytest.approx(1 - 17 / len(words), abs=0.02)

    first_half = " ".join(words[: len(words) // 2])
    assert not index.scan(first_half)
    assert [match[-1] for match in index.scan(first_half, min_coverage=0.4)] == [
        pytest.approx(0.5, abs=0.02)
    ]


def test_notice_with_wrong_version_does_not_match(index):
    assert not index.scan(
        "GNU General Public License, version 1, or the Apache License, Version 1.1."
    )


@pytest.mark.parametrize(
    ("notice", "count"), [("All rights reserved. ", 300), (MIT + "\n", 3)]
)
def test_matches_every_occurrence(index, notice, count):
    assert len(index.scan(notice * count)) == count


def test_common_substring_at_guarantee_threshold_shares_fingerprint():
    rng = Random(0)
    for _ in range(300):
        substring = "".join(
            rng.choices(
                "abcdef", k=licenses.KGRAM_SIZE + licenses.WINNOW_WINDOW_SIZE - 1
            )
        )
        fingerprints, _ = winnow(
            prose(rng.random(), 9) + substring + prose(rng.random(), 9)
        )
        assert set(winnow(substring)[0]) <= set(fingerprints) and len(fingerprints) < 60


def test_wide_band_alignment_matches_full_smith_waterman_score():
    rng = Random(0)
    for _ in range(100):
        template, words = rng.choices("abc", k=12), rng.choices("abc", k=20)
        scores = np.zeros((13, 21), int)
        for i, j in np.ndindex(12, 20):
            diagonal_score = scores[i, j] + (2 if template[i] == words[j] else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
        score, pairs = align(template, words, -12, 20)
        assert score == scores.max() and all(template[i] == words[j] for i, j in pairs)
        assert all(2 <= j - i <= 4 for i, j in align(template, words, 2, 4).pairs)


def test_handles_edge_case_texts_and_empty_input(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a" * 100_000, *[f"{prose(0, 200_000)} {MIT}"] * 2]
    detected_licenses = evaluate_expression(
        spark, find_license_matches(F.col("value"), TEMPLATES)["license"], texts
    )
    assert detected_licenses == [[]] * (len(EDGE_CASE_TEXTS) + 1) + [["MIT"]] * 2
    assert queries.license_report(spark, write_corpus(tmp_path)).isEmpty()
    assert TemplateIndex([]).scan(MIT) == []


def test_rejects_template_too_short_to_match():
    with pytest.raises(ValueError, match="too short"):
        TemplateIndex([LicenseTemplate("MIT", "name", "MIT")])
