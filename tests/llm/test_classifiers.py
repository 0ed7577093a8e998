"""Tests for the quality and toxicity classifiers. The low-quality text and toxic words are synthetic."""

import zlib
from random import Random

import pytest
from pyspark.sql import functions as F

from hazardlake.llm import queries
from hazardlake.llm.corpus import SCHEMAS, read_corpus
from hazardlake.llm.quality import fit_quality_model
from hazardlake.llm.toxicity import fit_span_model, fit_toxicity_model, find_toxic_words
from hazardlake.llm.training import collect_within_budget, sample_training_examples
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose, write_corpus
from tests.support import (
    collect_dicts,
    evaluate_expression,
    create_df,
    collect_sorted_tuples,
)

TOXIC_WORDS = ["grunk", "snerdly", "snerdish", "snerdoid"]
SCORERS = {"quality": queries.quality_scores, "toxic": queries.toxicity_scores}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def junk(seed, words):
    return "\n".join(
        " ".join(f"{word}$$$" for word in line.split())
        for line in prose(seed, words).split("\n")
    )


def insulting(seed, words):
    rng = Random(seed)
    tokens = prose(seed, words).split(" ")
    for _ in range(2 + words // 60):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def labelled():
    """Return texts and labels: 20% are low quality, some with a clean headline, and another 20% are toxic."""
    texts, labels = [], []
    for doc_id in range(400):
        text = {0: junk, 1: insulting}.get(doc_id % 5, prose)(doc_id, 60 + doc_id)
        texts.append(f"{prose(doc_id % 3, 12)}\n{text}" if doc_id % 2 else text)
        labels.append((doc_id, int(doc_id % 5 != 0), int(doc_id % 5 == 1)))
    return texts, labels


@pytest.fixture(scope="module")
def tables(spark, labelled):
    texts, labels = labelled
    return create_documents_df(spark, texts), create_df(
        spark, SCHEMAS["labels"], labels
    )


@pytest.mark.parametrize(("target", "threshold"), [("quality", 0.3), ("toxic", 0.5)])
def test_held_out_recall_is_high_for_both_classes(spark, sample_dir, target, threshold):
    rows = collect_dicts(
        SCORERS[target](spark, sample_dir).join(
            read_corpus(spark, sample_dir, "labels"), "doc_id", "left"
        )
    )
    assert len(rows) == read_corpus(spark, sample_dir, "documents").count()
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
        for row in rows
    )
    for label in (0, 1):
        correct = [
            row["predicted"] == label
            for row in rows
            if row["held_out"] and row[target] == label
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


@pytest.mark.parametrize("target", SCORERS)
def test_scores_depend_only_on_texts_and_training_labels(
    spark, labelled, tmp_path, target
):
    texts, labels = labelled

    def compute_scores(name, labels, step):
        rows = [
            (doc_id, text, name, name, None)
            for doc_id, text in enumerate([*texts, *EDGE_CASE_TEXTS, texts[1]])
        ]
        data_dir = write_corpus(
            tmp_path / name, documents=rows[::step], labels=labels[::step]
        )
        return [
            score
            for _, score in sorted(
                collect_sorted_tuples(
                    SCORERS[target](spark, data_dir).select("doc_id", "score")
                )
            )
        ]

    flipped_labels = [
        (doc_id, *(1 - label if is_held_out(doc_id) else label for label in doc_labels))
        for doc_id, *doc_labels in labels
    ]
    baseline = compute_scores("plain", labels, 1)
    assert baseline == pytest.approx(
        compute_scores("flipped", [*flipped_labels, (400, None, None), (999, 1, 1)], -1)
    )
    assert baseline[-1] == pytest.approx(baseline[1]) and baseline[400:403] == [0, 0, 0]


@pytest.mark.parametrize("target", SCORERS)
@pytest.mark.parametrize("labels", [[], [(0, 1, 0), (1, 1, 0)]])
def test_handles_insufficient_labels_and_empty_tables(spark, tmp_path, target, labels):
    rows = [{"doc_id": doc_id, "text": prose(doc_id, 50)} for doc_id in (0, 1, 1, None)]
    result = SCORERS[target](
        spark, write_corpus(tmp_path / "few", documents=rows, labels=labels)
    )
    assert (
        collect_sorted_tuples(result.select("predicted"))
        == [(int(target == "quality"),)] * 4
    )
    assert SCORERS[target](
        spark, write_corpus(tmp_path / "none", labels=labels)
    ).isEmpty()


def test_training_sample_respects_row_and_character_limits(tables):
    examples = sample_training_examples(*tables, "toxic", per_label=30)
    assert collect_sorted_tuples(examples.groupBy("label").count()) == [
        (0, 30),
        (1, 30),
    ]
    sample = collect_within_budget(examples, chars_per_label=20_000)
    assert all(
        15_000
        < sum(len(row["text"]) for row in sample if row["label"] == label)
        <= 20_000
        for label in (0, 1)
    )


def test_lines_are_labelled_individually_and_weighted_by_length(spark, tables):
    good, bad = prose("good", 200), junk("bad", 200)
    texts = [
        f"{good}\n\n{bad}",
        f"{good}\n{prose('more', 600)}\n{bad}",
        f"{good}\n{junk('long', 200_000)}",
    ]
    half_good, mostly_good, mostly_bad = evaluate_expression(
        spark, fit_quality_model(*tables).assess(F.col("value")), texts
    )
    assert [
        texts[0][line["start"] : line["end"]] for line in half_good["bad_lines"]
    ] == bad.split("\n")
    assert half_good["n_lines"] == 10 and half_good["good_share"] == pytest.approx(
        len(good) / len(texts[0]), abs=0.08
    )
    assert mostly_good["good_share"] == pytest.approx(
        1 - len(bad) / len(texts[1]), abs=0.08
    )
    assert (
        mostly_bad["score"] < half_good["score"] < mostly_good["score"]
        and mostly_bad["score"] < 0.05
    )


def test_toxic_span_offsets_match_original_text(spark, tables):
    texts = [
        f"İ 🙂 {prose(1, 30)} GRUNK, snerdly {prose(2, 30)} snerdful.",
        prose(3, 200_000),
    ]
    toxic, clean = evaluate_expression(
        spark, fit_toxicity_model(*tables).assess(F.col("value")), texts
    )
    assert [texts[0][span["start"] : span["end"]] for span in toxic["spans"]] == [
        "GRUNK, snerdly",
        "snerdful",
    ]
    assert toxic["score"] > 0.5
    assert clean["score"] < 0.1 and (clean["n_words"], clean["spans"]) == (200_000, [])


def test_detects_toxic_passage_at_end_of_long_text(spark, tables):
    text = f"{prose(1, 20_000)} {insulting(2, 200)}"
    assert (
        evaluate_expression(
            spark, fit_toxicity_model(*tables).assess(F.col("value")), [text]
        )[0]["score"]
        > 0.5
    )


def test_benign_words_in_near_duplicate_toxic_documents_are_not_flagged(
    spark, labelled
):
    texts, labels = labelled
    examples = [(text, toxic) for text, (*_, toxic) in zip(texts, labels, strict=True)]
    examples += [
        (f"{texts[1]} harmless rarity {prose(0, 5)} {index}", 1) for index in range(200)
    ]
    toxic_words = find_toxic_words(create_df(spark, "text string, label int", examples))
    assert {row["word"] for row in collect_dicts(toxic_words)} == set(TOXIC_WORDS)


def test_span_model_learns_context_dependent_toxicity():
    toxic_text = "you silly goose"
    clean_text = "the silly hat on a goose"
    model = fit_span_model(
        [
            f"{prose(seed, 8)} {text}"
            for seed in range(40)
            for text in (toxic_text, clean_text)
        ],
        [
            spans
            for seed in range(40)
            for spans in ([(len(prose(seed, 8)) + 5, 999)], [])
        ],
    )
    (_, _, toxic_text_spans), (_, _, clean_text_spans) = model.assess_texts(
        [toxic_text, clean_text]
    )
    assert [toxic_text[start:end] for start, end, _ in toxic_text_spans] == [
        "silly goose"
    ] and not clean_text_spans
