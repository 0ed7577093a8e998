from random import Random

from pyspark.sql import functions as F

from hazardlake.llm import queries
from hazardlake.llm.decontamination import (
    build_benchmark_ngrams,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    prose,
    write_corpus,
)
from tests.support import collect_dicts, create_df, collect_sorted_tuples

# All questions and answers are synthetic test data.
QUESTION = "Which river runs through the old town of Zenda before it turns north?"
ITEM_SCHEMA = "item_id bigint, text string"


def collect_findings(marked_df):
    return [row["findings"] for row in collect_dicts(marked_df.orderBy("doc_id"))]


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    def generate_text(rng, num_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice(" _\n,`{")
            for _ in range(num_words)
        )

    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(60)) for _ in range(100)),
    ]
    items = [
        None,
        "",
        "?!",
        "É",
        "\u00a0",
        *(generate_text(rng, num_words) for num_words in (7, 9, 10, 11, 14, 14, 25)),
    ]
    high_overlap_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
        benchmark=[*enumerate(items), (10, items[-1]), (10, items[-1])],
    )
    for data_dir in (sample_dir, high_overlap_dir):
        assert_matches_sql(spark, queries.benchmark_overlap, data_dir)


def test_span_offsets_refer_to_original_text(spark):
    leaked_text = "WHICH river -- runs\nthrough the old town of Zenda, before"
    text = f"🙂 Größe: {leaked_text} lunch. It is the Blue   Elph; not the blue elphin."
    rows = [(10, QUESTION, None), (9, None, "The Blue Elph")]
    items_df = create_df(spark, "item_id bigint, question string, answer string", rows)
    (findings,) = collect_findings(
        mark_contamination(
            create_documents_df(spark, [text]),
            build_benchmark_ngrams(items_df, ["question", "answer"]),
        )
    )
    assert [text[span["start"] : span["end"]] for span in findings["spans"]] == [
        leaked_text,
        "the Blue   Elph",
    ]
    assert (findings["n_words"], findings["n_hit"], findings["item_ids"]) == (
        22,
        13,
        ["10", "9"],
    )


def test_ignores_nine_word_overlap_and_detects_leak_at_end_of_long_text(spark):
    texts = [" ".join(QUESTION.split()[:9]), f"{prose(0, 300_000)} {QUESTION}"]
    marked_df = mark_contamination(
        create_documents_df(spark, texts),
        build_benchmark_ngrams(create_df(spark, ITEM_SCHEMA, [(None, QUESTION)])),
    )
    assert [
        (findings["n_hit"], findings["item_ids"])
        for findings in collect_findings(marked_df)
    ] == [(0, []), (13, [""])]


def test_sharding_benchmark_across_automata_preserves_findings(spark):
    items = [prose(seed, 30) for seed in range(12)]
    docs_df = create_documents_df(
        spark, [f"{item[20:]} {items[i // 2][:150]}" for i, item in enumerate(items)]
    )
    ngrams_df = build_benchmark_ngrams(create_df(spark, ITEM_SCHEMA, enumerate(items)))
    expected = collect_findings(mark_contamination(docs_df, ngrams_df))
    assert all(findings["n_hit"] for findings in expected)
    assert (
        collect_findings(mark_contamination(docs_df, ngrams_df, automaton_chars=5000))
        == expected
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_inputs(spark):
    rows = [(1, QUESTION), (1, "clean"), (1, "clean"), (None, QUESTION), (None, None)]
    docs_df = create_df(spark, DOCUMENT_SCHEMA, rows).withColumn("Findings", F.lit(0))
    ngrams_df = build_benchmark_ngrams(create_df(spark, ITEM_SCHEMA, [(0, QUESTION)]))
    assert collect_sorted_tuples(drop_contaminated(docs_df, ngrams_df)) == [
        (1, "clean", 0),
        (1, "clean", 0),
        (None, None, 0),
    ]
    assert drop_contaminated(docs_df, ngrams_df.limit(0)).count() == len(rows)
    assert drop_contaminated(docs_df.limit(0), ngrams_df).isEmpty()
