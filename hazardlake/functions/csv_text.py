"""Parse records and fields from CSV text stored in a column.

Spark's CSV reader is permissive: it skips blank lines, pads short rows and normalizes line
endings inside quotes. Validating a whole file, and loading exactly what was validated, requires
the unmodified records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.functions.columns import ColumnLike, as_column

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\n|\r|\z)"


def decode_body(body: ColumnLike) -> Column:
    """The bytes as a string, not yet checked for UTF-8, without a leading byte order mark.

    A null body is an empty one.
    """
    body = as_column(body)
    has_bom = F.substring(body, 1, len(BYTE_ORDER_MARK)) == F.lit(BYTE_ORDER_MARK)
    without_bom = F.when(
        has_bom, F.substr(body, F.lit(len(BYTE_ORDER_MARK) + 1))
    ).otherwise(body)
    return F.coalesce(without_bom.cast("string"), F.lit(""))


def split_records(text: ColumnLike) -> Column:
    """Split the text into records on LF, CRLF or CR outside quotes. Quoting is preserved."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def first_record(text: ColumnLike) -> Column:
    """Extract the first record without splitting the rest of the text. Quoting is preserved."""
    return F.regexp_extract(text, _RECORD, 1)


def field_count(record: Column) -> Column:
    """Count the fields in a record; a blank line has none."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return (
        F.when(record == "", 0)
        .when(record.contains('"'), F.array_size(_split_raw_fields(record)))
        .otherwise(comma_count + 1)
    )


def fields(record: ColumnLike) -> Column:
    """Split a record into unquoted field values."""
    record = as_column(record)
    return (
        F.when(record == "", F.array().cast("array<string>"))
        .when(record.contains('"'), F.transform(_split_raw_fields(record), _unquote))
        .otherwise(F.split(record, ","))
    )


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
