"""End-to-end pipeline tests on synthetic documents. A made-up word is used as a placeholder for toxic language."""

import os
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hazardlake.llm.corpus import SCHEMAS, read_corpus
from hazardlake.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, replace_random_words, prose, write_corpus
from tests.support import create_df, collect_sorted_tuples

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="The last stage needs a vocabulary"
)

BENCHMARK_ITEM = prose("item", 30)
BAD_DOCS = {
    "toxicity": {
        doc_id: f"{prose(doc_id, 60)} grunk {prose(-doc_id, 60)} grunk"
        for doc_id in range(100, 130)
    },
    "exact_dedup": {200: prose(0, 150), 201: prose(1, 150).replace(" ", "")},
    "near_dedup": {
        300: replace_random_words(prose(2, 150), Random(0), 3),
        301: prose(3, 150).upper(),
    },
    "decontamination": {400: f"{prose(400, 80)} {BENCHMARK_ITEM.upper()}"},
}
CLEAN_DOCS = {doc_id: prose(doc_id, 150) for doc_id in range(100)} | {
    500: prose(500, 50_000)
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = CLEAN_DOCS | {
        doc_id: text
        for stage_docs in BAD_DOCS.values()
        for doc_id, text in stage_docs.items()
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "en", "test", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id >= 100)) for doc_id in range(120)],
        benchmark=[(0, BENCHMARK_ITEM)],
    )


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    docs_df = read_corpus(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        expected = [
            row
            for row in collect_sorted_tuples(docs_df)
            if row[0] not in BAD_DOCS[name]
        ]
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert collect_sorted_tuples(docs_df) == expected


def test_pipeline_tokenizes_documents_that_pass_all_stages(spark, data_dir):
    result_df = corpus_pipeline.run_pipeline(spark, data_dir).join(
        read_corpus(spark, data_dir, "documents"), "doc_id"
    )
    is_lossless = (F.sha2("text", 256) == F.col("decoded_sha256")) & (
        F.size("token_ids") == F.col("n_tokens")
    )
    assert dict(
        collect_sorted_tuples(result_df.select("doc_id", is_lossless))
    ) == dict.fromkeys(CLEAN_DOCS, True)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, data_dir, name, stage
):
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [{"text": "no id"}]
    extra_columns = [
        "score",
        "kept",
        "findings",
        "token_ids",
        "text_hash",
        "n_tokens",
        "component_id",
        "a.b",
    ]
    docs_df = create_df(spark, SCHEMAS["documents"], rows).select(
        "*", *(F.lit("mine").alias(column) for column in extra_columns)
    )
    result_df = stage(spark, docs_df, data_dir)
    # Three of the edge-case texts are blank, so exact deduplication keeps only one of them.
    expected_count = {
        "exact_dedup": len(EDGE_CASE_TEXTS) - 2 + 1,
        "near_dedup": len(EDGE_CASE_TEXTS) + 1,
    }.get(name, len(rows))
    assert len(collect_sorted_tuples(result_df)) == expected_count
    assert name == "tokenization" or result_df.schema == docs_df.schema
    assert stage(spark, docs_df.limit(0), data_dir).isEmpty()
