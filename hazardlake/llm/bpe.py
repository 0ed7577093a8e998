"""Byte-level byte-pair encoding (BPE) of text chunks, and exact concatenation of two encoded chunks."""

import json
import re
import sys
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

ID_TYPE = np.dtype("<i4")

# Vocabulary files map these bytes to themselves, and the remaining bytes to consecutive characters from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Whether the pattern splits between two characters depends on at most four characters (16 bytes) on either side.
_SPLIT_CONTEXT_BYTES = 16

_NO_MERGE = np.iinfo(np.uint32).max


class BytePairEncoding:
    """BPE encoder loaded from a `tokenizer.json` that uses the byte-level pre-tokenizer and no normaliser."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec, path)
        vocabulary = spec["model"]["vocab"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE))
        char_to_byte = {chr(b): b for b in _PRINTABLE} | {
            chr(256 + i): b for i, b in enumerate(unprintable)
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        lefts, rights, merged = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        ).T
        if (np.diff(merged) <= 0).any() or (np.maximum(lefts, rights) > merged).any():
            raise ValueError(
                f"Each merge of {path} must make a new token of earlier ones"
            )

        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            ID_TYPE,
        )
        self._pairs_by_rank = pd.Index(lefts << 32 | rights)
        self._merged_ids = merged
        self._pieces = _build_split_pattern()
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._margin = (
            _SPLIT_CONTEXT_BYTES
            + max((len(token.encode()) for token in self._specials), default=0)
            + 2
        )

        id_to_bytes = {
            token_id: bytes(map(char_to_byte.__getitem__, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        self.token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's token ids. Special tokens map to their ids; other distinct pieces are encoded once."""
        per_text = [
            pa.array(pieces, pa.string())
            for pieces in (list(self._specials), *map(self._split, texts))
        ]
        dict_array = pa.concat_arrays(per_text).dictionary_encode()
        special_ids = pa.array(
            [[token_id] for token_id in self._specials.values()], pa.list_(pa.int32())
        )
        per_piece = pa.concat_arrays(
            [special_ids, self._merge(dict_array.dictionary[len(special_ids) :])]
        )
        encoded = per_piece.take(dict_array.indices)
        text_offsets = encoded.offsets.to_numpy()[
            np.cumsum([len(pieces) for pieces in per_text])
        ]
        return np.split(encoded.values.to_numpy(), text_offsets)[1:-1]

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the token ids of two concatenated texts, given the token ids of each.

        A window around the boundary is re-encoded, and doubled until the new ids match the old ones over a margin
        at both ends. The result is exact: a sequence is a text's encoding if every adjacent pair re-encodes to
        itself, and the margin is wider than both the split pattern's context and the longest special token.
        """
        margin, width = self._margin, 2 * self._margin
        while True:
            start = self._character_edge(left, max(len(left) - width, 0), -1)
            end = self._character_edge(right, min(width, len(right)), 1)
            old_ids = np.concatenate([left[start:], right[:end]])
            new_ids = self.encode(
                b"".join(map(self.token_bytes.__getitem__, old_ids.tolist())).decode()
            )
            left_matches = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[:margin]
            )
            right_matches = end == len(right) or np.array_equal(
                new_ids[-margin:], old_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[end:]])
            width *= 2

    def _character_edge(self, ids: np.ndarray, index: int, step: int) -> int:
        """Advance `index` by `step` until its token starts on a UTF-8 character boundary."""
        while 0 < index < len(ids) and self.token_bytes[ids[index]][0] & 0xC0 == 0x80:
            index += step
        return index

    def _split(self, text: str) -> list[str]:
        pieces = []
        for segment in self._around_specials.split(text):
            pieces += (
                [segment]
                if segment in self._specials
                else self._pieces.findall(segment)
            )
        return pieces

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Encode all pieces in one batch. Each iteration merges all occurrences of each piece's lowest-rank pair."""
        lengths = pc.binary_length(pieces).to_numpy()
        ids = self._byte_ids[
            np.frombuffer(
                "".join(pieces.to_numpy(zero_copy_only=False)).encode(), np.uint8
            )
        ]
        piece_idx = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        pos = np.arange(len(ids), dtype=np.int32)
        ranks = np.empty(len(ids), np.uint32)
        unranked = pos
        token_at_byte = np.full(len(ids), -1, ID_TYPE)
        while len(ids):
            next_idx = np.minimum(unranked + 1, len(ids) - 1)
            pair_ranks = self._pairs_by_rank.get_indexer(
                ids[unranked].astype(np.int64) << 32 | ids[next_idx]
            )
            can_merge = (
                (pair_ranks >= 0)
                & (next_idx > unranked)
                & (piece_idx[next_idx] == piece_idx[unranked])
            )
            ranks[unranked] = np.where(can_merge, pair_ranks, _NO_MERGE)

            piece_starts = np.flatnonzero(
                np.append(True, piece_idx[1:] != piece_idx[:-1])
            )
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, piece_starts),
                np.diff(piece_starts, append=len(ids)),
            )
            active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~active)
            token_at_byte[pos[finished]] = ids[finished]

            merge_idx = np.flatnonzero(active & (ranks == min_ranks))
            # Pairs overlap within a run of identical tokens, so merge only every other pair.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) % 2 == 0]
            ids[merge_idx], active[merge_idx + 1] = (
                self._merged_ids[ranks[merge_idx]],
                False,
            )
            changed = np.zeros(len(ids), bool)
            changed[merge_idx] = changed[merge_idx - 1] = True

            remaining = np.flatnonzero(active)
            ids = ids[remaining]
            piece_idx = piece_idx[remaining]
            pos = pos[remaining]
            ranks = ranks[remaining]
            unranked = np.flatnonzero(changed[remaining])
        token_starts = np.flatnonzero(token_at_byte >= 0)
        offsets = np.searchsorted(token_starts, np.append(0, np.cumsum(lengths)))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), token_at_byte[token_starts]
        )


def _validate_byte_level_spec(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


def _build_split_pattern() -> re.Pattern:
    """Build the byte-level pre-tokenizer regex, with its character classes expanded to explicit ranges.

    Regex engines support different Unicode versions, so the classes are derived from the `tokenizers` engine
    that the vocabulary files target.
    """
    bmp = "".join(
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    )
    planes = [
        "".join(map(chr, range(start, start + 0x10000)))
        for start in range(0x10000, sys.maxunicode, 0x10000)
    ]

    def expand_class(char_class: str, *alphabets: str) -> str:
        splitter = Split(Regex(f"{char_class}+"), "removed", invert=True)
        runs = (
            run
            for alphabet in alphabets
            for run, _ in splitter.pre_tokenize_str(alphabet)
        )
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)

    # Ranges above U+FFFF are checked one by one, so a lookahead skips them for BMP characters.
    letters, digits, others = (
        rf"(?:[{expand_class(char_class, bmp)}]+|(?![\x00-\uffff])[{expand_class(char_class, *planes)}])+"
        for char_class in (r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]")
    )
    space = expand_class(r"\s", bmp)
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?{letters}| ?{digits}| ?{others}|[{space}]+(?![^{space}])|[{space}]+"
    )
