import csv
import io
from datetime import UTC, date, datetime
from random import Random

from pyspark.sql import functions as F

from hazardlake.functions import csv_text
from hazardlake.functions.json_text import with_json_object, with_json_fields
from hazardlake.functions.masking import SecretMasker
from hazardlake.functions.text import (
    is_blank,
    iso_date,
    iso_instant,
    number,
    trim_to_null,
    sanitize_token,
)
from hazardlake.functions.xml_text import with_xml_element
from tests.support import collect_dicts, evaluate_expression, create_df

# Dummy secret used only in tests.
SECRET = "top.secret+1"


def assert_expression_results(spark, expression, cases):
    assert (
        dict(
            zip(cases, evaluate_expression(spark, expression, list(cases)), strict=True)
        )
        == cases
    )


def test_trim_to_null_strips_only_spaces(spark):
    assert_expression_results(
        spark,
        trim_to_null("value"),
        {" a b ": "a b", "\ta": "\ta", "  ": None, "": None, None: None},
    )


def test_is_blank_matches_only_ascii_whitespace(spark):
    assert_expression_results(
        spark,
        is_blank("value"),
        {"": True, " \t\r\n\x0b\f": True, "\u00a0": False, " a": False},
    )


def test_number_parses_only_plain_decimals(spark):
    invalid_inputs = [
        ".",
        "NaN",
        "1d",
        "1e3",
        "+1",
        "1.",
        ".5",
        "1\n",
        "\t1",
        "١",
        "9" * 309,
        "",
        None,
    ]
    assert_expression_results(
        spark,
        number("value"),
        {" -1.50 ": -1.5, "007": 7.0, "0" * 400: 0.0} | dict.fromkeys(invalid_inputs),
    )


def test_parse_iso_date_requires_valid_canonical_dates(spark):
    invalid_inputs = [
        "2026-11-7",
        "20261107",
        "2026-13-01",
        "2023-02-29",
        "0000-01-01",
        "2026-11-07T00:00:00",
        " 2026-11-07",
    ]
    assert_expression_results(
        spark,
        iso_date("value"),
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min}
        | dict.fromkeys(invalid_inputs),
    )


def test_iso_instant_requires_utc_offset(spark):
    noon = datetime(2024, 3, 10, 12, tzinfo=UTC)
    valid_cases = {
        "2024-03-10T12:00:00Z": noon,
        "2024-03-10T14:30:00.25+02:30": noon.replace(microsecond=250000),
    }
    invalid_inputs = [
        "2024-03-10T12:00:00",
        "2024-03-10 12:00:00Z",
        "2024-03-10T24:00:00Z",
        "2024-02-30T12:00:00Z",
    ]
    assert_expression_results(
        spark, iso_instant("value"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_sanitize_token_produces_key_safe_values(spark):
    cases = {
        "v1.2/data": "v1.2_data",
        "._-report._-": "report",
        "...": "unknown",
        "a  / año": "a_a_o",
    }
    assert_expression_results(spark, sanitize_token("value"), cases)


def test_csv_splitting_matches_standard_library(spark):
    rng = Random(5)
    texts = [
        "".join(rng.choices('ab,,""\r\n é\u2028', k=rng.randrange(16)))
        for _ in range(4000)
    ]
    expected = [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]
    records = csv_text.split_records("value")
    assert (
        evaluate_expression(spark, F.transform(records, csv_text.fields), texts)
        == expected
    )
    field_counts = evaluate_expression(
        spark, F.transform(records, csv_text.field_count), texts
    )
    assert field_counts == [list(map(len, rows)) for rows in expected]


def test_large_quoted_field_is_not_truncated(spark):
    field = 'line, "quoted"\n' * 50_000
    text = 'a,"' + field.replace('"', '""') + '"'
    assert evaluate_expression(
        spark, F.transform(csv_text.split_records("value"), csv_text.fields), [text]
    ) == [[["a", field]]]


def test_only_one_byte_order_mark_is_dropped(spark):
    bom = csv_text.BYTE_ORDER_MARK
    texts = evaluate_expression(
        spark, csv_text.decode_body("value"), [None, bom, bom + b"a", bom * 2], "binary"
    )
    assert texts == ["", "", "a", "\ufeff"]


def test_json_fields_are_strictly_typed(spark):
    cases = {
        '{"text": "a\\n\\"b\\"", "size": -1.5e2}': (True, 'a\n"b"', -150.0),
        ' {"text": "", "size": 3}\n': (True, "", 3.0),
        '{"text": 5, "size": "5"}': (True, None, None),
        '{"text": {"text": "x"}, "size": true}': (True, None, None),
        '{"text": "first", "text": "final", "size": 1e999}': (True, "final", None),
        '{"Text": "x", "size": null}': (True, None, None),
    }
    invalid_inputs = [
        '{"size": 1} x',
        '{"size": 1},{"size": 2}',
        '{"size": 1}]',
        "{'size': 1}",
        '{"size": NaN}',
        "[1]",
        "",
    ]
    cases |= dict.fromkeys(invalid_inputs, (False, None, None))
    parsed_df = with_json_object(
        create_df(spark, "raw string", [(raw,) for raw in cases]), "document", "raw"
    )
    typed_df = with_json_fields(
        parsed_df, "document", {"text": "string", "size": "double"}
    )
    rows = collect_dicts(typed_df.withColumn("document", F.isnotnull("document")))
    assert {
        row["raw"]: (row["document"], row["text"], row["size"]) for row in rows
    } == cases


def test_xml_requires_single_root_element(spark):
    cases = {
        "<item><name> a &amp; <![CDATA[<b>]]></name></item>": {"name": " a & <b>"},
        '<?xml version="1.0"?>\n<item id="1"><name lang="x">a</name></item><!-- end -->\n': {
            "name": "a"
        },
        "<item><other><name>nested</name></other></item>": {"name": None},
        "<item/>": {"name": None},
    }
    invalid_inputs = [
        "<item><name>a</name>",
        "<item/>x",
        "<item></item><item></item>",
        "<items></items>",
        "<item>&x;</item>",
    ]
    cases |= dict.fromkeys(
        [
            *invalid_inputs,
            "<item></item></item>",
            '<!DOCTYPE item [<!ENTITY e "x">]><item>&e;</item>',
        ]
    )
    parsed_df = with_xml_element(
        create_df(spark, "raw string", [(raw,) for raw in cases]),
        "item",
        "raw",
        "item",
        ["name"],
    )
    assert {row["raw"]: row["item"] for row in collect_dicts(parsed_df)} == cases


def test_masking_is_literal_and_case_sensitive(spark):
    masker = SecretMasker(spark, SECRET)
    assert_expression_results(
        spark,
        masker.mask("value"),
        {f"a{SECRET}{SECRET}": "a******", "topxsecret+1": "topxsecret+1", None: None},
    )
    assert_expression_results(
        spark, masker.occurrences("value"), {SECRET * 3: 3, SECRET.upper(): 0, None: 0}
    )


def test_masking_with_empty_secret_is_noop(spark):
    masker = SecretMasker(spark, "")
    assert_expression_results(spark, masker.mask("value"), {"abc": "abc"})
    assert_expression_results(spark, masker.occurrences("value"), {"abc": 0})


def test_secret_does_not_leak_into_query_plans(spark, capsys):
    masked_df = spark.range(3).select(
        SecretMasker(spark, SECRET).mask(F.col("id").cast("string"))
    )
    masked_df.collect()
    masked_df.explain("extended")
    masked_df.explain("formatted")
    assert SECRET not in capsys.readouterr().out


def test_samples_are_masked_before_truncation_and_lenient_decoding(spark):
    rng = Random(6)
    byte_values = [
        b"a",
        b"\x80",
        b"\xbf",
        b"\xc0",
        b"\xc3",
        b"\xe0",
        b"\xe2",
        b"\xed",
        b"\xa0",
        b"\xf0",
        b"\xf4",
        b"\x90",
    ]
    bodies = [
        b"".join(rng.choices(byte_values, k=rng.randrange(1, 7))) for _ in range(3000)
    ]
    bodies += [
        b"x" * 1995 + SECRET.encode() + b"yyy",
        b"x" * 1998 + "✓".encode(),
        b"\xff" + SECRET.encode(),
    ]
    bodies += [b"\xe2" + SECRET.encode(), csv_text.BYTE_ORDER_MARK]
    expected = [
        body.replace(SECRET.encode(), b"***")[:2000].decode(errors="replace")
        for body in bodies
    ]
    samples = evaluate_expression(
        spark,
        SecretMasker(spark, SECRET).sample("value"),
        [*bodies, b"", None],
        "binary",
    )
    assert samples == [*expected, None, None]
