"""Helpers for building small test corpora. All texts are synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq

from hazardlake import crosscheck
from hazardlake.llm.corpus import SCHEMAS
from tests.support import create_arrow_table, assert_same_rows, create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\x00",
    "\u00a0",
    "a",
    "A b",
    "İß ǅ é\u0301 漢字 🙂",
    "x\x1cy\u2028z\x85w",
]

_SYLLABLES = "ba be do fi ga ko lu ma ne pi ro sa te vu wi zo".split()
_STOP_WORDS = "a an of to in is it the and".split()


def prose(seed, words, line_words=40):
    """Generate text from pseudo-words, with one sentence per line."""
    rng, lines = Random(seed), []
    for start in range(0, words, line_words):
        line = [
            (
                rng.choice(_STOP_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for _ in range(min(line_words, words - start))
        ]
        lines.append(" ".join(line).capitalize() + ".")
    return "\n".join(lines)


def replace_random_words(text, rng, num_replacements):
    """Replace `num_replacements` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def write_corpus(data_dir, **rows_by_table):
    """Write all corpus tables and return their directory. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def assert_matches_sql(spark, query, data_dir):
    """Assert that the query's leading columns match the DuckDB result of the SQL file with the same name."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(crosscheck.build_query(query.__name__)).to_arrow_table()
    actual = query(spark, data_dir)
    assert actual.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(actual.select(expected.column_names), expected)
