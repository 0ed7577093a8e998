"""Encode documents into token ids with a tree reduction, and decode ids back to text.

Short texts are encoded without a shuffle. Long texts are split, regardless of token boundaries, into the leaves
of a binary tree. The leaves are repartitioned and encoded independently. Each tree level then takes one shuffle to
concatenate siblings and repair the tokens at their boundary, so only the root merge holds a whole document.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import (
    as_column,
    union_all,
    with_columns_evaluated_once,
)
from hazardlake.llm.batches import map_text_chunks, make_arrow_udf, broadcast_model
from hazardlake.llm.bpe import ID_TYPE, BytePairEncoding
from hazardlake.sources.scratch import materialize

LEAF_CHARS = 32_768

_TOKEN_IDS_TYPE = "array<int>"
_NODE_COLUMNS = ("tree", "doc_id", "place")


class Tokenizer:
    """A byte-level BPE tokenizer. The vocabulary is broadcast, so executors do not need access to its file."""

    def __init__(self, path: str):
        self._encoding = broadcast_model(BytePairEncoding(path))

    def encode(
        self,
        documents: DataFrame,
        leaf_chars: int = LEAF_CHARS,
        then: Callable[[Column], Column] = as_column,
    ) -> DataFrame:
        """Return `doc_id` and `token_ids` for each row, matching a single-pass encoding of its `text`.

        Null text is treated as empty and yields no ids. Rows are encoded independently even if their `doc_id` is
        null or duplicated. Other columns are ignored, and empty input returns no rows.

        `then` post-processes the ids to produce `token_ids`. An Arrow UDF passed here runs in the same Python worker
        as the encoder; applying it to the returned DataFrame would need a second worker per task.
        """
        texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        is_long = (F.octet_length("text") > leaf_chars) & (
            F.length("text") > leaf_chars
        )
        encoding = self._encoding
        encoded_ids = map_text_chunks(
            lambda chunk: encoding.value.encode_all(chunk),
            F.col("text"),
            _TOKEN_IDS_TYPE,
        )
        merged_ids = make_arrow_udf(
            lambda *siblings: _concatenate_ids(encoding.value, *siblings),
            _TOKEN_IDS_TYPE,
        )("left", "right")
        short_docs = with_columns_evaluated_once(
            texts.filter(~is_long), token_ids=then(encoded_ids)
        ).drop("text")

        leaves, nodes = (
            materialize(_split_into_leaves(texts.filter(is_long), leaf_chars)),
            [],
        )
        for level in range(leaves.agg(F.max("depth")).first()[0] or 0, 0, -1):
            level_leaves = leaves.filter(F.col("depth") == level).repartition(
                "tree", "place"
            )
            children = union_all(
                [
                    *nodes,
                    level_leaves.select(*_NODE_COLUMNS, encoded_ids.alias("token_ids")),
                ]
            )
            parents = with_columns_evaluated_once(
                _pair_siblings(children),
                token_ids=merged_ids if level > 1 else then(merged_ids),
            )
            nodes = [parents.select(*_NODE_COLUMNS, "token_ids")]
        return union_all(
            df.select("doc_id", "token_ids") for df in (short_docs, *nodes)
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to text, including special tokens.

        Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return make_arrow_udf(self.batch_decoder(), "string")(token_ids)

    def batch_decoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return the batch function behind `decode`, for use inside another Arrow UDF."""
        encoding = self._encoding

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            token_bytes = pa.array(encoding.value.token_bytes, pa.large_binary())
            return pa.array(
                [_decode_ids(token_bytes, ids) for ids in iter_id_arrays(id_lists)],
                pa.string(),
            )

        return decode_ids


def iter_id_arrays(id_lists: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over a list column as little-endian 32-bit arrays. Null lists become empty and null ids become -1."""
    ids = id_lists.flatten().fill_null(-1).to_numpy().astype(ID_TYPE, copy=False)
    offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()).tolist()
    return (ids[start:end] for start, end in pairwise([0, *offsets]))


def _split_into_leaves(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Split each text into leaves, with a tree `depth` per text. `tree` is nondeterministic until materialized."""
    trees = texts.select(
        F.monotonically_increasing_id().alias("tree"),
        "doc_id",
        "text",
        F.ceil(F.log2(F.length("text") / leaf_chars)).alias("depth"),
    )
    # Use a possessive quantifier; otherwise Java recurses at every switch between BMP and non-BMP characters.
    leaf_pattern = F.format_string(
        "(?s).{1,%d}+", F.ceil(F.length("text") / F.pow(2, "depth"))
    )
    exploded_leaves = F.posexplode(F.regexp_extract_all("text", leaf_pattern, 0))
    return trees.select(
        "tree", "doc_id", "depth", exploded_leaves.alias("place", "text")
    )


def _pair_siblings(nodes: DataFrame) -> DataFrame:
    """Group nodes by parent into `left` and `right` token ids. `right` may be null for a tree's last parent."""
    left, right = (
        F.first(F.when(F.col("side") == side, F.col("token_ids")), ignorenulls=True)
        for side in (0, 1)
    )
    children = nodes.withColumns(
        {"side": F.col("place") % 2, "place": F.shiftright("place", 1)}
    )
    return children.groupBy(*_NODE_COLUMNS).agg(
        left.alias("left"), right.alias("right")
    )


def _concatenate_ids(
    encoding: BytePairEncoding, left_ids: pa.Array, right_ids: pa.Array
) -> pa.Array:
    return pa.array(
        list(
            map(
                encoding.concatenate,
                iter_id_arrays(left_ids),
                iter_id_arrays(right_ids),
            )
        ),
        pa.list_(pa.int32()),
    )


def _decode_ids(token_bytes: pa.Array, ids: np.ndarray) -> str:
    tokens = token_bytes.take(ids[(ids >= 0) & (ids < len(token_bytes))])
    return str(tokens.buffers()[2][: tokens.total_values_length], "utf-8", "replace")
