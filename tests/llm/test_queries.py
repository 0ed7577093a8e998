"""What holds for all queries alike. The rows are made up for the test."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq

from hazardlake.llm import queries
from hazardlake.llm.corpus import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, prose, write_corpus
from tests.support import assert_same_rows

CONFLICTING_COLUMNS = """assessment component_id depth draw findings hash hits host kept key keys label length matches n_tokens
    node path place predicted rule score sketch text text_hash token_ids verdict window words""".split()
QUERIES = [
    queries.exact_copy_groups,
    queries.near_copy_groups,
    queries.benchmark_overlap,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.license_report,
    queries.url_verdicts,
    queries.article_texts,
    *([queries.token_digests] if "TOKENIZER_DIR" in os.environ else []),
]


def test_nulls_repeated_rows_and_clashing_columns_leave_one_unchanged_result_per_row(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(prose(number % 5, 60) for number in range(8))]
    numbered = [*enumerate(texts), (None, texts[-1]), (None, None)] * 2
    tables = {
        "documents": [{"doc_id": number, "text": text} for number, text in numbered],
        "pages": [(number, text, text) for number, text in numbered],
        "benchmark": numbered[-4:] * 2,
        "labels": [
            (None, 1, 1),
            (1, None, None),
            *((number, number % 2, number % 2) for number in range(2, 17)),
        ]
        * 2,
    }
    plain, extended = (
        write_corpus(tmp_path / name, **tables) for name in ("plain", "extended")
    )
    for name in SCHEMAS:
        table = pq.read_table(f"{plain}/{name}.parquet")
        for extra in sorted(set(CONFLICTING_COLUMNS) - set(table.column_names)):
            table = table.append_column(extra, pa.repeat("mine", len(table)))
        pq.write_table(table, f"{extended}/{name}.parquet")

    def compare(query):
        expected = query(spark, plain).toArrow()
        assert expected.num_rows == len(numbered), query.__name__
        assert_same_rows(query(spark, extended), expected)

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(compare, QUERIES))
