import hashlib
import os
from random import Random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from hazardlake.llm import queries
from hazardlake.llm.bpe import BytePairEncoding
from hazardlake.llm.corpus import read_corpus
from hazardlake.llm.tokenization import Tokenizer
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    evaluate_expression,
    create_df,
    collect_sorted_tuples,
)

FRAGMENTS = [
    *"aet '\n.=0é漢🙂",
    "'ll",
    "'s",
    "  ",
    " the",
    "ing",
    "<|endoftext|>",
    "<|",
    "\u00a0",
    "\x1c",
    "\u0558",
]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return tokenizers.Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoding(path):
    return BytePairEncoding(path)


@pytest.fixture(scope="module")
def tokenizer(spark, path):
    return Tokenizer(path)


def expected_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_edge_case_text(rng):
    return "".join(
        rng.choice(FRAGMENTS) * rng.choice([1, 1, 1, 1, 2, 3, 150]) for _ in range(120)
    )


def test_query_matches_tokenizers_library(spark, sample_dir, library):
    def build_expected_row(row):
        token_ids = expected_ids(library, row["text"])
        packed_ids = np.array(token_ids, "<u4").tobytes()
        decoded_bytes = library.decode(token_ids, skip_special_tokens=False).encode()
        return (
            row["doc_id"],
            len(token_ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(decoded_bytes).hexdigest(),
        )

    expected = list(
        map(
            build_expected_row,
            collect_dicts(read_corpus(spark, sample_dir, "documents")),
        )
    )
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)


def test_encoding_matches_library_across_unicode_range(library, encoding):
    code_points = [*range(0xD800), *range(0xE000, 0x110000, 37)]
    text = "".join(f"a{chr(code_point)}'s " for code_point in code_points)
    assert encoding.encode(text).tolist() == expected_ids(library, text)


def test_concatenate_matches_full_encoding_at_any_split_offset(library, encoding):
    rng = Random(0)
    for _ in range(60):
        text = generate_edge_case_text(rng)
        expected = expected_ids(library, text)
        for offset in [0, len(text), *rng.sample(range(len(text)), 10)]:
            assert (
                encoding.concatenate(
                    encoding.encode(text[:offset]), encoding.encode(text[offset:])
                ).tolist()
                == expected
            )


@pytest.mark.parametrize("unit", ["a", "ab", "=", "0", "\n", " ", "🙂"])
def test_boundary_window_expands_to_cover_tokens_shifted_by_split(
    library, encoding, unit
):
    text = "x" + unit * 20_000
    for offset in (9_999, 10_002):
        merged_ids = encoding.concatenate(
            encoding.encode(text[:offset]), encoding.encode(text[offset:])
        )
        assert merged_ids.tolist() == expected_ids(library, text)


def test_chunked_encoding_matches_library_and_round_trips_at_any_tree_depth(
    spark, library, tokenizer
):
    rng = Random(1)
    long_word = "".join(rng.choices("etaoin", k=3000))
    texts = [
        *EDGE_CASE_TEXTS,
        *("x" * length for length in (100, 101, 201)),
        long_word,
        generate_edge_case_text(rng),
        prose(0, 300),
    ]
    encoded_df = tokenizer.encode(create_documents_df(spark, texts), leaf_chars=100)
    expected = [
        (doc_id, expected_ids(library, text), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        encoded_df.withColumn("text", tokenizer.decode(F.col("token_ids"))), expected
    )


def test_encodes_chunks_of_long_text_independently(spark, library, tokenizer):
    text = prose(0, 40_000) + "a🙂" * 40_000
    encoded_df = tokenizer.encode(create_documents_df(spark, [text]))
    assert collect_sorted_tuples(encoded_df) == [(0, expected_ids(library, text))]
    assert (
        "hashpartitioning(tree"
        in encoded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_encodes_text_once_when_multiple_expressions_use_token_ids(spark, path):
    digests_df = queries.round_trip(create_documents_df(spark, ["short"]), path)
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("over_texts(")
        == 1
    )


def test_decoding_invalid_token_sequences_matches_library(spark, library, tokenizer):
    token_sequences = [expected_ids(library, "漢🙂")[1:-1], [50256, 60_000, 64], []]
    decoded = evaluate_expression(
        spark,
        tokenizer.decode(F.col("value")),
        [*token_sequences, None, [None, -1]],
        "array<int>",
    )
    assert decoded == [
        *(
            library.decode(token_ids, skip_special_tokens=False)
            for token_ids in token_sequences
        ),
        "",
        "",
    ]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(
    spark, library, tokenizer
):
    rows = [
        (1, prose(0, 30)),
        (1, prose(0, 30)),
        (1, prose(1, 30)),
        (None, prose(2, 30)),
        (None, prose(3, 30)),
    ]
    docs_df = create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        dict.fromkeys(["tree", "place", "token_ids"], F.lit(0))
    )
    assert_same_rows(
        tokenizer.encode(docs_df, 100),
        [(doc_id, expected_ids(library, text)) for doc_id, text in rows],
    )
    assert tokenizer.encode(docs_df.limit(0)).isEmpty()


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoding(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))
