"""Validate and parse paginated JSON responses from the statistics sources."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import (
    any_of,
    first_match,
    with_columns_evaluated_once,
)
from hazardlake.functions.json_text import (
    is_string_field,
    get_json_field,
    with_json_object,
    with_json_fields,
)
from hazardlake.plans.ingestion.calls import is_successful


@dataclass(frozen=True)
class PagedSource:
    """A source's record schema. `required` fields must be JSON strings, or the whole page is invalid."""

    name: str
    id_column: str
    members: Mapping[str, str]
    required: tuple[str, ...]

    def is_complete(self, record: Column) -> Column:
        return reduce(and_, (is_string_field(record, name) for name in self.required))


ECONOMIC_SERIES = PagedSource(
    name="economic_series",
    id_column="series_id",
    members={"date": "string", "value": "string"},
    required=("date",),
)
COUNTRY_INDICATORS = PagedSource(
    name="country_indicators",
    id_column="indicator_id",
    members={
        "country_id": "string",
        "country_name": "string",
        "year": "string",
        "value": "double",
    },
    required=("country_id", "year"),
)
PAGED_SOURCES = (ECONOMIC_SERIES, COUNTRY_INDICATORS)


def validate_pages(pages: DataFrame) -> DataFrame:
    """Add `records` (an array of variants) for valid pages and `error_message` for invalid ones."""
    source = F.col("source_system")
    parsed = with_json_object(pages, "_page", F.when(is_successful(), F.col("body")))
    parsed = with_columns_evaluated_once(
        parsed, _records=get_json_field("_page", "records", "array<variant>")
    )
    has_required_fields = any_of(
        (source == spec.name) & F.forall("_records", spec.is_complete)
        for spec in PAGED_SOURCES
    )
    error_message = first_match(
        {
            "The call was not answered": ~is_successful(),
            "The source is unknown": ~source.isin(
                [spec.name for spec in PAGED_SOURCES]
            ),
            "The body is not one JSON object": F.isnull("_page"),
            "The body reports an error": get_json_field("_page", "error").isNotNull(),
            "The body has no array of records": F.isnull("_records"),
            "A record lacks a required field": ~has_required_fields,
        }
    )
    records = F.when(F.isnull("error_message"), F.col("_records"))
    return with_columns_evaluated_once(parsed, error_message=error_message).select(
        *pages.columns, "error_message", records.alias("records")
    )


def parse_page_records(pages: DataFrame, source: PagedSource) -> DataFrame:
    """Explode the source's valid pages into one typed row per record, with its `record_no` within the page."""
    page_columns = [
        "source_system",
        "series_id",
        "batch_id",
        "requested_at",
        "response_id",
    ]
    validated = validate_pages(pages.filter(F.col("source_system") == source.name))
    records = validated.select(
        *page_columns, F.posexplode("records").alias("_place", "_record")
    )
    typed_records = with_json_fields(records, "_record", source.members)
    return typed_records.select(
        *page_columns, (F.col("_place") + 1).alias("record_no"), *source.members
    )
