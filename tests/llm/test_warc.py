"""Tests for WARC processing. All archives, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
import io
import json
import uuid
from email.parser import BytesParser

import pytest
from pyspark.sql import functions as F

from hazardlake.llm import warc_records
from hazardlake.llm.warc import derive_records, read_archives, write_archives
from hazardlake.llm.warc_records import parse_record, split_archive
from tests.llm.support import prose
from tests.support import collect_dicts, create_df

PAGE = "<title>Café</title><script>x='<p>no'</script><p>One &amp; <b>two</b><p><a href='/n?a=1&amp;b'>next</a>"
EXPECTED_TEXT = "Café\nOne & two\nnext"
HTML_CONTENT_TYPE = "Content-Type: text/html"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(
    body=PAGE.encode(),
    http=HTML_CONTENT_TYPE,
    status="200 OK",
    number=1,
    **header_overrides,
):
    block = f"HTTP/1.1 {status}\r\n{http}\r\n\r\n".encode() + body
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.UUID(int=number).urn}>",
        "WARC-Date": "2024-03-01T10:00:00Z",
        "WARC-Target-URI": f"https://site.example/é/{number}",
        "WARC-Block-Digest": sha1(block),
        "WARC-Payload-Digest": sha1(body),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in header_overrides.items()}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def parsed(record):
    """Return a WARC record's headers and content block, using the standard library's email header parser."""
    version, _, rest = record.partition(b"\r\n")
    headers = BytesParser().parsebytes(rest, headersonly=True)
    block = rest.partition(b"\r\n\r\n")[2][:-4]
    assert version.startswith(b"WARC/1.") and record.endswith(b"\r\n\r\n")
    assert int(headers["Content-Length"]) == len(block)
    return headers, block


def collect_derived_records(spark, records):
    records_df = create_df(
        spark, "number int, record binary", enumerate(records)
    ).withColumn("source", F.lit("clashes"))
    return sorted(
        collect_dicts(derive_records(records_df, F.col("number"))),
        key=lambda row: (row["origin"], row["warc_type"]),
    )


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    record = make_response_record(
        http=f"{HTML_CONTENT_TYPE}\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n  c"
    )
    source, _ = parsed(record)
    (conversion, text), (metadata, metadata_payload) = (
        parsed(row["record"]) for row in collect_derived_records(spark, [record])
    )
    for headers, block in ((conversion, text), (metadata, metadata_payload)):
        assert (headers["WARC-Refers-To"], headers["WARC-Date"]) == (
            source["WARC-Record-ID"],
            source["WARC-Date"],
        )
        assert headers["Source-Block-Digest"] == source["WARC-Block-Digest"]
        assert headers["Source-Payload-Digest"] == source["WARC-Payload-Digest"]
        assert (
            headers["WARC-Block-Digest"]
            == "sha256:" + hashlib.sha256(block).hexdigest()
        )
        assert uuid.UUID(headers["WARC-Record-ID"].strip("<>")).version == 8
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    assert text.decode() == EXPECTED_TEXT

    metadata_payload = json.loads(metadata_payload)
    assert [
        header["name"] for header in metadata_payload["warc_headers"]
    ] == source.keys()
    assert [header["value"] for header in metadata_payload["http_headers"]] == [
        "text/html",
        "a",
        "b, c",
    ]
    assert (
        metadata_payload["http_status"],
        metadata_payload["title"],
        metadata_payload["links"],
    ) == (200, "Café", [{"tag": "a", "target": "/n?a=1&b"}])


@pytest.mark.parametrize(
    "record",
    [
        make_response_record(
            PAGE.encode("cp1252"), f"{HTML_CONTENT_TYPE}; charset=windows-1252"
        ),
        make_response_record(b"<meta charset='latin-1'>" + PAGE.encode("latin-1")),
        make_response_record(
            PAGE.encode("utf-16"), f"{HTML_CONTENT_TYPE}; charset=utf-8"
        ),
        make_response_record(http=f"{HTML_CONTENT_TYPE}; charset=no-such"),
        make_response_record(http="Server: untyped"),
        make_response_record(
            gzip.compress(PAGE.encode()),
            f"{HTML_CONTENT_TYPE}\r\nContent-Encoding: gzip",
        ),
        make_response_record(
            b"".join(
                b"%x\r\n%s\r\n" % (len(chunk), chunk)
                for chunk in (PAGE.encode()[:11], PAGE.encode()[11:], b"")
            ),
            f"{HTML_CONTENT_TYPE}\r\nTransfer-Encoding: chunked",
        ),
    ],
    ids=[
        "header",
        "meta",
        "byte order mark",
        "unknown charset",
        "no type",
        "gzip",
        "chunks",
    ],
)
def test_decodes_response_body(record):
    assert parse_record(record)["text"] == EXPECTED_TEXT


def test_emits_metadata_row_for_every_input_record(spark):
    cases = {
        None: ("not a WARC record", False),
        b"junk": ("not a WARC record", False),
        make_response_record(WARC_Record_ID=None): (
            "a mandatory header is missing",
            False,
        ),
        make_response_record()[:-20]: ("the record is cut short", True),
        make_response_record().replace(b"One", b"Uno"): (
            "the block digest does not match",
            True,
        ),
        make_response_record(WARC_Payload_Digest=sha1(b"")): (
            "the payload digest does not match",
            True,
        ),
        make_response_record(http=f"{HTML_CONTENT_TYPE}\r\nContent-Encoding: br"): (
            "the content coding br is not supported",
            True,
        ),
        make_response_record(status="teapot"): ("not an HTTP response", True),
        make_response_record(status="404 Not Found"): (None, True),
        make_response_record(b"\x89PNG", "Content-Type: image/png"): (None, True),
        make_response_record(WARC_Type="request", WARC_Target_URI=None): (None, True),
    }
    rows = collect_derived_records(spark, cases)
    assert {row["warc_type"] for row in rows} == {"metadata"}
    assert [(row["problem"], row["record"] is not None) for row in rows] == list(
        cases.values()
    )


def test_reports_decompression_bomb_as_record_level_error(monkeypatch):
    monkeypatch.setattr(warc_records, "MAX_BODY_BYTES", 1000)
    assert (
        "inflates"
        in parse_record(
            make_response_record(
                gzip.compress(bytes(1001)),
                f"{HTML_CONTENT_TYPE}\r\nContent-Encoding: gzip",
            )
        )["problem"]
    )


def test_handles_empty_long_and_duplicate_records_and_empty_input(spark):
    long_text = prose(0, 300_000)
    rows = collect_derived_records(
        spark,
        [
            make_response_record(b""),
            *[make_response_record(long_text.encode(), "Content-Type: text/plain")] * 2,
        ],
    )
    assert [parsed(row["record"])[1].decode() for row in rows[::2]] == [
        "",
        long_text,
        long_text,
    ]
    assert [row["record"] for row in rows[2:4]] == [row["record"] for row in rows[4:]]
    assert collect_derived_records(spark, []) == []


def test_splits_archive_by_content_length_and_surfaces_corrupt_records():
    records = [
        make_response_record(b"\r\n\r\nWARC/1.0\r\n\r\n", number=1),
        make_response_record(number=2),
    ]
    assert list(split_archive(io.BytesIO(b"".join(records)))) == records
    assert list(split_archive(io.BytesIO(b"junk\r\n".join(records)))) == [
        records[0],
        b"junk\r\n",
        records[1],
    ]
    intact_record, truncated_record = split_archive(
        io.BytesIO(b"".join(map(gzip.compress, records))[:-40])
    )
    assert intact_record == records[0] and parse_record(truncated_record)["problem"]


def test_archives_round_trip_and_writes_are_idempotent(spark, tmp_path):
    crawl_dir = tmp_path / "my crawl %20"
    output_dir = tmp_path / "derived"
    crawl_dir.mkdir()
    records = [make_response_record(number=i) for i in range(12)]
    (crawl_dir / "a.warc").write_bytes(b"".join(records[:5]))
    (crawl_dir / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[5:])))

    derived_df = derive_records(read_archives(spark, str(crawl_dir)))
    first_run, second_run = (
        collect_dicts(write_archives(derived_df, str(output_dir), archive_bytes=4000))
        for _ in range(2)
    )
    assert (
        first_run == second_run
        and len(list(output_dir.iterdir())) == len(first_run) > 4
    )
    for warc_type, pattern in (("metadata", "*.wat.gz"), ("conversion", "*.wet.gz")):
        written_records = sorted(
            row["record"]
            for row in collect_dicts(read_archives(spark, f"{output_dir}/{pattern}"))
        )
        assert written_records == sorted(
            row["record"]
            for row in collect_dicts(derived_df)
            if row["warc_type"] == warc_type
        )
        assert len(written_records) == 12
