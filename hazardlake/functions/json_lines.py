"""Convert a JSON array to JSON Lines, preserving each element's source text.

Spark's JSON functions re-serialize values: 1e400 becomes "Infinity", a large integer loses precision, and an
unpaired surrogate becomes "?". A raw copy must be lossless, so the elements are sliced from the source document.
"""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATORS = re.compile(r"[ \t\r\n,:]*")
_LINE_BREAK = re.compile(r"[\r\n][ \t\r\n]*")
_ESCAPE = re.compile(r"\\ud[89ab]..\\ud[c-f]..|\\u....|\\.", re.IGNORECASE)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def array_to_json_lines(document: Column, field_name: str) -> Column:
    """Convert the array at `field_name` in a well-formed JSON object to one line per element; null for null input.

    If the key is duplicated, its last value is used. Elements are unchanged except that line breaks between
    tokens are removed and non-ASCII characters are unescaped.
    """

    @F.arrow_udf("string")
    def to_json_lines(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _extract_json_lines(text, field_name)
                for text in documents.to_pylist()
            ],
            pa.string(),
        )

    return to_json_lines(document)


def _extract_json_lines(document: str, field_name: str) -> str:
    parts = list(_split_container(document))
    raw_fields = dict(zip(map(json.loads, parts[::2]), parts[1::2], strict=True))
    return _ESCAPE.sub(
        _unescape_non_ascii,
        "\n".join(
            _LINE_BREAK.sub("", element)
            for element in _split_container(raw_fields[field_name])
        ),
    )


def _split_container(container: str) -> Iterator[str]:
    """Yield the raw text of an array's elements, or of an object's alternating keys and values."""
    decoder = json.JSONDecoder(parse_int=len, parse_float=len)
    end = _SEPARATORS.match(container).end() + 1
    while container[start := _SEPARATORS.match(container, end).end()] not in "]}":
        end = decoder.raw_decode(container, start)[1]
        yield container[start:end]


def _unescape_non_ascii(escape: re.Match) -> str:
    character = json.loads(f'"{escape[0]}"')
    return (
        escape[0]
        if character.isascii() or "\ud800" <= character <= "\udfff"
        else character
    )
