"""Parse a single flat XML element from a string column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlake.functions.columns import ColumnLike, with_columns_evaluated_once

_DECLARATION = r"\A\ufeff?(?:<\?xml\s[^>]*\?>)?"
_XML_MISC = r"(?:\s|<!--.*?-->|<\?.*?\?>)*+"
_OPTIONS = {"ignoreSurroundingSpaces": "false", "excludeAttribute": "true"}


def with_xml_element(
    df: DataFrame,
    output_col: str,
    text: ColumnLike,
    tag: str,
    child_tags: Sequence[str],
) -> DataFrame:
    """Add a struct with the text values of `child_tags`; null unless the input is one well-formed `tag` element."""
    element = F.regexp_replace(text, _DECLARATION, "")
    has_expected_root = element.rlike(
        rf"(?s)\A{_XML_MISC}<{tag}(?=[\s/>])(?:[^<]*/>|.*</{tag}\s*>){_XML_MISC}\z"
    )
    # The parser neither checks the root tag nor reads past its end. A wrapper element forces it to do both.
    wrapped = F.concat(
        F.lit("<wrapper>"), element, F.lit("<end_mark>1</end_mark></wrapper>")
    )
    child_fields = ", ".join(f"{child}: string" for child in child_tags)
    schema = (
        f"{tag} array<struct<{child_fields}>>, end_mark string, _corrupt_record string"
    )
    parsed_df = with_columns_evaluated_once(
        df, _wrapper=F.when(has_expected_root, F.from_xml(wrapped, schema, _OPTIONS))
    )
    wrapper = F.col("_wrapper")
    is_fully_parsed = (
        wrapper["_corrupt_record"].isNull() & wrapper["end_mark"].isNotNull()
    )
    parsed_element = F.when(
        is_fully_parsed & (F.array_size(wrapper[tag]) == 1), F.get(wrapper[tag], 0)
    )
    return parsed_df.withColumn(output_col, parsed_element).drop("_wrapper")
