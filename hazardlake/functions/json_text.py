"""Strictly typed JSON parsing using Spark's variant type.

`from_json` coerces the number 5 to the string "5" and accepts trailing content after a document.
Here, a field that does not match the requested type is null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import (
    ColumnLike,
    finite_or_null,
    is_true,
    with_columns_evaluated_once,
)


def with_json_object(df: DataFrame, output_col: str, text: ColumnLike) -> DataFrame:
    """Parse the text into a variant column; null unless it is exactly one well-formed JSON object.

    Duplicate keys resolve to the last value. Spark only supports this through a session config,
    which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so wrap the text in an array to force it to read on to a sentinel.
    # The sentinel is the text's own hash, which the input cannot forge.
    sentinel_df = with_columns_evaluated_once(
        df, _mark=F.when(F.rlike(text, F.lit(r"\A\s*\{")), F.md5(text))
    )
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), "_mark", F.lit('"]'))
    )
    parsed_df = with_columns_evaluated_once(sentinel_df, _wrapped=wrapped)
    is_fully_parsed = F.try_variant_get("_wrapped", "$[1]", "string") == F.col("_mark")
    document = F.when(is_fully_parsed, F.try_variant_get("_wrapped", "$[0]", "variant"))
    return with_columns_evaluated_once(parsed_df, **{output_col: document}).drop(
        "_wrapped", "_mark"
    )


def get_json_field(
    document: ColumnLike, name: str, data_type: str = "variant"
) -> Column:
    """Extract a top-level field. As a variant, JSON null is a value and only a missing field is SQL null."""
    return F.try_variant_get(document, f"$.{name}", data_type)


def is_string_field(document: ColumnLike, name: str) -> Column:
    """Return whether the field is a JSON string."""
    return is_true(F.schema_of_variant(get_json_field(document, name)) == "STRING")


def with_json_fields(
    df: DataFrame, document: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Add one column per field. Use type "string" for JSON strings and "double" for JSON numbers."""

    def parse_field(name: str, data_type: str) -> Column:
        # A field's serialized JSON gives both its type and its value, so the variant is read only once.
        field_json = F.col(name)
        if data_type == "double":
            return finite_or_null(
                F.when(
                    F.left(field_json, F.lit(1)).between("-", "9"),
                    field_json.cast("double"),
                )
            )
        is_string = field_json.startswith('"')
        has_escapes = field_json.contains("\\")
        unquoted = F.when(
            has_escapes, get_json_field(document, name, "string")
        ).otherwise(F.btrim(field_json, F.lit('"')))
        return F.when(is_string, unquoted)

    serialized_df = df.withColumns(
        {name: F.to_json(get_json_field(document, name)) for name in field_types}
    )
    return with_columns_evaluated_once(
        serialized_df,
        **{
            name: parse_field(name, data_type)
            for name, data_type in field_types.items()
        },
    )
