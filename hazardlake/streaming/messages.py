"""Decode payloads from the shared stream. These functions support both streaming and batch DataFrames."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import (
    all_matches,
    any_of,
    as_column,
    first_match,
    is_true,
    with_columns_evaluated_once,
)
from hazardlake.functions.json_text import with_json_object, with_json_fields
from hazardlake.functions.text import iso_instant, number, trim_to_null
from hazardlake.functions.times import to_micros, micros_between
from hazardlake.functions.xml_text import with_xml_element
from hazardlake.plans.silver.feeds import (
    ARRIVAL_ORDER,
    FEEDS,
    UPDATES,
    Feed,
    get_valid_messages,
)

# Maps each producer on the stream to its feed. One sends XML, the others JSON.
SOURCES = {source: feed for feed in FEEDS for source in feed.sources}
(XML_SOURCE,) = UPDATES.sources

# Maximum delay between event time and arrival before a message is considered late.
MAX_DELAY = timedelta(hours=24)


def payload_fields(feed: Feed) -> dict[str, str]:
    """Return the names and data types of the feed's payload fields."""
    return {
        field.name: field.dataType.simpleString()
        for field in feed.schema
        if field.name not in ARRIVAL_ORDER
    }


def source_or_unknown() -> Column:
    """Return `source_system`, mapping unrecognised sources to `unknown`."""
    source = F.col("source_system")
    return F.when(source.isin(*SOURCES), source).otherwise("unknown")


def decode(messages: DataFrame, sources: Sequence[str] = tuple(SOURCES)) -> DataFrame:
    """Parse each payload once, adding the fields of all `sources`, `event_time` and `rejection_reason`.

    `rejection_reason` is null for valid messages. Only structure is validated, so out-of-range values pass.
    """
    source = F.col("source_system")
    parsed, document_cols, fields = messages, [], {}
    if json_sources := [name for name in sources if name != XML_SOURCE]:
        parsed, fields = _parse_json(parsed, json_sources)
        document_cols.append("_json")
    if XML_SOURCE in sources:
        parsed, xml_fields = _parse_xml(parsed)
        fields |= {
            name: F.coalesce(fields[name], col) if name in fields else col
            for name, col in xml_fields.items()
        }
        document_cols.append("_xml")

    reason = first_match(
        {
            "unknown_source": ~is_true(source.isin(*sources)),
            "empty": ~is_true(F.col("payload") != ""),
            "malformed": ~any_of(map(F.isnotnull, document_cols)),
            "missing_field": any_of(
                (source == name) & _has_null_key(SOURCES[name]) for name in sources
            ),
        }
    )
    event_time = F.coalesce(
        *(F.when(source == name, F.col(SOURCES[name].time_column)) for name in sources)
    )
    return with_columns_evaluated_once(parsed, **fields).select(
        *messages.columns,
        *fields,
        event_time.alias("event_time"),
        reason.alias("rejection_reason"),
    )


def extract_valid_feed_rows(
    decoded: DataFrame, feed: Feed, *extra_cols: Column
) -> DataFrame:
    """Return the feed's structurally valid messages in its table schema, plus any `extra_cols`."""
    valid_messages = decoded.filter(
        F.col("source_system").isin(*feed.sources) & F.isnull("rejection_reason")
    )
    return valid_messages.select(
        "message_id", "arrived_at", *payload_fields(feed), *extra_cols
    )


def apply_rejection_rules(decoded: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Set `rejection_reason` on messages that match any rule, preserving existing reasons."""
    reason = F.when(any_of(rules.values()), all_matches(rules))
    return decoded.withColumn(
        "rejection_reason", F.coalesce("rejection_reason", reason)
    )


def decode_feed(messages: DataFrame, feed: Feed) -> DataFrame:
    """Decode one feed's messages without parsing payloads from other feeds."""
    return decode(
        messages.filter(F.col("source_system").isin(*feed.sources)), feed.sources
    )


def decode_valid_rows(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's cleaned, valid rows, including late arrivals."""
    return get_valid_messages(
        extract_valid_feed_rows(decode_feed(messages, feed), feed), feed
    )


def get_on_time_rows(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows that arrived within `MAX_DELAY` of their event time."""
    return decode_valid_rows(messages, feed).filter(~is_late(feed))


def is_late(feed: Feed) -> Column:
    return micros_between(feed.time_column, "arrived_at") > to_micros(MAX_DELAY)


def _parse_json(
    messages: DataFrame, sources: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    field_types = {
        name: data_type
        for source in sources
        for name, data_type in payload_fields(SOURCES[source]).items()
    }
    timestamp_fields = [
        name for name, data_type in field_types.items() if data_type == "timestamp"
    ]
    parsed = with_json_object(
        messages,
        "_json",
        F.when(F.col("source_system").isin(*sources), F.col("payload")),
    )
    parsed = with_json_fields(
        parsed, "_json", field_types | dict.fromkeys(timestamp_fields, "string")
    )
    return parsed, {
        name: iso_instant(name) if name in timestamp_fields else F.col(name)
        for name in field_types
    }


def _parse_xml(messages: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    def parse_boolean(text: Column) -> Column:
        return F.when(F.trim(text).isin("true", "false"), F.trim(text) == "true")

    parsers = {
        "string": as_column,
        "double": number,
        "timestamp": iso_instant,
        "boolean": parse_boolean,
    }
    field_types = payload_fields(SOURCES[XML_SOURCE])
    payload = F.when(F.col("source_system") == XML_SOURCE, F.col("payload"))
    parsed = with_xml_element(messages, "_xml", payload, "item", list(field_types))
    return parsed, {
        name: parsers[data_type](F.col(f"_xml.{name}"))
        for name, data_type in field_types.items()
    }


def _has_null_key(feed: Feed) -> Column:
    string_key_cols = (
        trim_to_null(name) for name in feed.key if name != feed.time_column
    )
    return any_of(col.isNull() for col in (*string_key_cols, F.col(feed.time_column)))
