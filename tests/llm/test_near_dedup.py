from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardlake.llm import near_dedup, queries
from hazardlake.llm.minmax import MinMaxHasher, hash_shingles
from hazardlake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from hazardlake.operators import lookups
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    replace_random_words,
    prose,
    write_corpus,
)
from tests.support import create_df, collect_sorted_tuples


def brute_force_components(texts, threshold_percent):
    """Return the lowest index in each text's connected component, using all-pairs Jaccard similarity."""
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in tokenized_texts
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def compute_components(spark, texts, config):
    components_df = find_near_duplicates(
        create_documents_df(spark, texts), config
    ).select("doc_id", "component_id")
    return [
        component_id for _, component_id in sorted(collect_sorted_tuples(components_df))
    ]


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS * 2, "a\nB", "É", "é"])
    ]
    for data_dir in (sample_dir, write_corpus(tmp_path, documents=edge_case_docs)):
        assert_matches_sql(spark, queries.near_copy_groups, data_dir)


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    left, right = (
        hash_shingles(" ".join(map(str, numbers)), 1)
        for numbers in (range(0, 3), range(1, 4))
    )
    hashers = [MinMaxHasher(0.8, seed=seed) for seed in range(400)]
    signature_matches = np.array(
        [hasher.signature(left) == hasher.signature(right) for hasher in hashers]
    )
    assert signature_matches.shape[1] == 2 * hashers[0].permutations
    assert [half.mean() for half in np.hsplit(signature_matches, 2)] == pytest.approx(
        [0.5, 0.5], abs=0.02
    )
    assert signature_matches.mean(axis=1).var() < 0.85 * (
        0.5 * 0.5 / signature_matches.shape[1]
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    text_specs = [("a", 100), ("a", 85), ("a", 73), ("b", 100), ("b", 84)]
    assert compute_components(
        spark, [make_text(*spec) for spec in text_specs], SimilarityConfig(85)
    ) == [0, 0, 0, 3, 4]


@pytest.mark.parametrize(
    ("percent", "block", "broadcast_rows"),
    [(85, 256, 10**6), (85, 7, 10**6), (80, 3, 0)],
)
def test_large_candidate_groups_match_brute_force(
    spark, monkeypatch, percent, block, broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng, passage = Random(block), prose("passage", 90)
    variants = [prose("founder", 150)]
    for _ in range(150):
        variants.append(
            replace_random_words(rng.choice(variants[:25]), rng, rng.randrange(5))
        )
    shared_prefix_texts = [
        f"{passage} {prose(seed, rng.randrange(2, 40))}" for seed in range(100)
    ]
    trimmed_texts = [
        " ".join(passage.split()[rng.randrange(30) : -rng.randrange(1, 30)])
        for _ in range(40)
    ]
    texts = [
        *variants,
        *shared_prefix_texts,
        *(replace_random_words(text, rng, 1) for text in shared_prefix_texts[:40]),
        *trimmed_texts,
    ]
    rng.shuffle(texts)
    expected = brute_force_components(texts, percent)
    assert 30 < len(set(expected)) < 250
    assert (
        compute_components(
            spark, texts, SimilarityConfig(percent, block_documents=block)
        )
        == expected
    )


def test_scales_linearly_with_many_near_duplicates_and_shared_passage(
    spark, monkeypatch
):
    calls, original_check = [], near_dedup._check

    def check_spy(candidates_df, *args, exhaustive):
        calls.append((candidates_df.count(), exhaustive))
        return original_check(candidates_df, *args, exhaustive=exhaustive)

    monkeypatch.setattr(near_dedup, "_check", check_spy)
    base_text = prose("original", 120)
    passage = prose("passage", 80)
    texts = [f"{base_text} {i}" for i in range(3000)]
    texts += [f"{passage} {prose(i, 30)}" for i in range(3000)]
    assert compute_components(
        spark, texts, SimilarityConfig(85, block_documents=32)
    ) == [0] * 3000 + list(range(3000, 6000))
    # Many texts also share a short word after the passage, so separating them takes an extra pass.
    candidate_counts, exhaustive_flags = zip(*calls, strict=True)
    assert sum(candidate_counts) < 1.5 * len(texts) and not any(exhaustive_flags)


def test_compares_long_texts_without_truncation(spark):
    prefix = prose(0, 100_000)
    texts = [
        f"{prefix} {prose(1, 30_000)}",
        f"{prefix} {prose(2, 30_000)}",
        f"{prefix} {prose(1, 29_000)}",
    ]
    assert compute_components(
        spark, texts, SimilarityConfig(85, block_shingles=50_000)
    ) == [0, 1, 0]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = prose(0, 200)
    rows = [
        (5, text),
        (5, text),
        (5, ""),
        (7, text + " more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    conflicting_columns = dict.fromkeys(
        ["kept", "node", "label", "sketch", "keys"], F.lit("mine")
    )
    deduplicated_df = drop_near_duplicates(
        create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(conflicting_columns)
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        (*row, *["mine"] * 5)
        for row in [(5, ""), (5, text), (8, None), (9, None), (None, text)]
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
