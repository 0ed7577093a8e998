"""String cleaning and strict parsing. Invalid input returns null rather than raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.functions.columns import ColumnLike, as_column, finite_or_null

# Accepted formats. Spark's casts alone would also accept "NaN", "1d" and "2024-3-9".
NUMBER_PATTERN = r"\A *-?[0-9]+(?:[.][0-9]+)? *\z"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP_PATTERN = (
    ISO_DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})"
)

# Object name sanitization: disallowed characters, characters trimmed from both ends, and the fallback name.
UNSAFE_TOKEN_PATTERN = "[^A-Za-z0-9._-]+"
TOKEN_TRIM_CHARS = "._-"
EMPTY_TOKEN = "unknown"

_DIGITS_TO_OVERFLOW = 309


def trim_to_null(text: ColumnLike) -> Column:
    """Trim leading and trailing spaces; null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def is_blank(text: ColumnLike) -> Column:
    """Return whether the text is empty or contains only ASCII whitespace."""
    return as_column(text).rlike(r"\A\s*\z")


def number(text: ColumnLike) -> Column:
    """Parse a plain decimal as a double. Missing-value markers such as "." or "NaN" return null."""
    text = as_column(text)
    value = text.try_cast("double")
    in_range = (F.octet_length(text) < _DIGITS_TO_OVERFLOW) | finite_or_null(
        value
    ).isNotNull()
    return F.when(text.rlike(NUMBER_PATTERN) & in_range, value)


def iso_date(text: ColumnLike) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_instant(text: ColumnLike) -> Column:
    """Parse an ISO 8601 timestamp with seconds and an explicit UTC offset."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{ISO_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp")
    )


def sanitize_token(text: ColumnLike) -> Column:
    """Sanitize the text for use in an object key."""
    sanitized = F.btrim(
        F.regexp_replace(text, UNSAFE_TOKEN_PATTERN, "_"), F.lit(TOKEN_TRIM_CHARS)
    )
    return F.when(sanitized != "", sanitized).otherwise(EMPTY_TOKEN)
