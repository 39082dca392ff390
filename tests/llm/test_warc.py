"""Tests for WARC I/O and derivatives. Records are synthetic; some are intentionally malformed."""

import gzip
import json
import random
from io import BytesIO
from unittest.mock import patch

import pyarrow as pa
import pytest

from tallyhouse.llm import warc
from tallyhouse.llm.derivatives import build_derivatives
from tallyhouse.llm.html_text import parse_html
from tallyhouse.llm.warc import (
    fields_to_dict,
    digest,
    make_head,
    parse_fields,
    read_warc,
    split_records,
    write_warc,
)
from tests.llm.corpus import table
from tests.support import collect_sorted_rows, settings

PAGE = """<!DOCTYPE html><HTML lang=fr><title>A &amp; B</title><script>x = "</p><p>no"</script>
    <!-- <p>no --><p title="a > b">One <b>caf&eacute;</b>,\n 1 < 2<br>Two
    <a href='/x?a=1&amp;b'>link</a>"""


def response(name, payload, *http_headers, kind="response"):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": name and f"<urn:test:{name}>",
        "WARC-Target-URI": name and f"https://example.org/{name}",
        "WARC-Date": "2020-02-02T00:00:00Z",
        "WARC-Payload-Digest": "sha256:as-stated",
    }
    return make_head(fields.items(), block), block


def records(spark, rows):
    return table(spark, rows, head=pa.binary(), block=pa.binary())


def stored(record):
    return b"".join(record) + b"\r\n\r\n"


def test_parse_html_extracts_visible_text_title_and_links():
    links = [{"url": "/x?a=1&b", "text": "link"}]
    assert parse_html(PAGE) == ("One café, 1 < 2\nTwo link", "A & B", "fr", links)


@pytest.mark.parametrize("unclosed", ["<!--", "<script>", "<a href='", "<p "])
def test_unclosed_markup_parses_in_linear_time(unclosed):
    assert parse_html("text" + unclosed * 100_000).text == "text"


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_warc_round_trip_preserves_arbitrary_bytes(spark, tmp_path, compression):
    nested_record = b"\r\n\r\n" + stored(response("in", b"x"))
    payloads = [b"", random.Random(1).randbytes(200_000), nested_record]
    rows = [response(str(i), payload) for i, payload in enumerate(payloads)]
    write_warc(records(spark, [*rows, (None, b"")]), f"{tmp_path}/crawl", compression)
    result_df = read_warc(spark, f"{tmp_path}/crawl")
    assert collect_sorted_rows(result_df, "head", "block", "problem") == sorted(
        (*row, None) for row in rows
    )


def test_split_records_reports_corruption_and_continues():
    valid = stored(response("a", b"text"))
    no_length = valid.replace(b"Content-Length", b"X")
    too_long = valid.replace(b"text", b"text!")
    corrupted = b"junk\nmore\n" + no_length + valid + too_long + valid[:-9]
    assert [error for *_, error in split_records(BytesIO(corrupted))] == [
        "bytes outside a record",
        "no valid Content-Length",
        None,
        "the block doesn't end at Content-Length",
        "the file ends inside the block",
    ]


def test_overstated_content_length_does_not_consume_later_records():
    header, block = response("a", b"text")
    later_records = [response(name, b"more\r\ntext") for name in "bcd"]
    trailing_bytes = b"".join(map(stored, later_records))
    for excess in [*range(5, len(trailing_bytes) + 9), 9_999_000_000]:
        bad_header = header.replace(
            b"Length: %d" % len(block), b"Length: %d" % (len(block) + excess)
        )
        content = stored((bad_header, block)) + trailing_bytes
        (*_, first_block, error), *remaining = split_records(BytesIO(content))
        if error is None:
            # A length that ends at a blank line is indistinguishable from a block of nested records.
            assert content[len(bad_header + first_block) :][:3].strip() in (
                b"",
                b"W",
                b"WA",
            )
        else:
            assert [record[1:] for record in remaining] == [
                (*record, None) for record in later_records
            ]
            assert all(
                content.startswith(parsed_header, offset)
                for offset, parsed_header, *_ in remaining
            )


def test_truncated_header_does_not_consume_next_block():
    truncated = response("a", b"one")[0].partition(b"WARC-Date")[0]
    valid = response("b", b"two")
    assert list(split_records(BytesIO(truncated + stored(valid)))) == [
        (0, truncated, None, "the head is cut short"),
        (len(truncated), *valid, None),
    ]


@pytest.mark.parametrize("ending", [b"\r\n", b"\n\n", b"\r\n" * 3])
def test_split_records_accepts_any_blank_line_terminator(ending):
    record = response("a", b"text")
    parsed = split_records(BytesIO((b"".join(record) + ending) * 3))
    assert [parts for _, *parts in parsed] == [[*record, None]] * 3


def test_reads_multi_member_gzip_and_uncompressed_files_together(spark, tmp_path):
    record = stored(response("a", b"\r\n\r\r\n\r\n\r\n"))
    (tmp_path / "members.warc.gz").write_bytes(gzip.compress(record) * 3)
    (tmp_path / "plain.warc").write_bytes(record * 3)
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "offset", "head", "block"
    )
    assert [(offset, stored(parts)) for offset, *parts in actual] == [
        (i * len(record), record) for i in (0, 0, 1, 1, 2, 2)
    ]


def test_uncompressed_file_is_streamed_in_chunks_without_splitting(spark, tmp_path):
    record = stored(response("a", b"\r\n\r\n" + stored(response("in", b"x" * 500))))
    content = record * 200 + b"".join(response("unfinished", b""))
    (tmp_path / "plain.warc").write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        with patch.object(warc, "map_rows", wraps=warc.map_rows) as map_rows_spy:
            result_df = read_warc(spark, str(tmp_path))
        assert result_df.sparkSession is spark
        assert collect_sorted_rows(result_df.drop("file")) == list(
            split_records(BytesIO(content))
        )
    assert max(
        len(chunk) for *_, chunk in map_rows_spy.call_args.args[0].collect()
    ) < len(record)


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    source = response(
        "a", PAGE.encode(), "Content-Type: text/html", "X-Tag: 1", "X-Tag: 2\r\n  3"
    )
    derivatives = build_derivatives(records(spark, [source, source])).collect()
    text, duplicate_text, metadata, duplicate_metadata = sorted(
        derivatives, key=lambda row: row.warc_type
    )
    assert (text, metadata) == (duplicate_text, duplicate_metadata)
    assert text.block.decode() == parse_html(PAGE).text
    assert metadata.concurrent_to == text.record_id != metadata.record_id

    for record in (text, metadata):
        ((_, header, block, error),) = split_records(
            BytesIO(record.head + record.block)
        )
        fields = fields_to_dict(parse_fields(header))
        assert error is None and fields["warc-block-digest"] == digest(block)
        assert fields["warc-refers-to"] == record.refers_to == "<urn:test:a>"
        assert fields["warc-target-uri"] == "https://example.org/a"
        assert fields["warc-source-payload-digest"] == "sha256:as-stated"

    parsed_metadata = json.loads(metadata.block)
    assert list(map(tuple, parsed_metadata["warc_headers"])) == parse_fields(source[0])
    assert parsed_metadata["http_headers"][1:] == [["X-Tag", "1"], ["X-Tag", "2 3"]]
    assert parsed_metadata["computed_digests"]["warc-payload-digest"] == digest(
        PAGE.encode()
    )
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_build_derivatives_handles_edge_case_responses(spark):
    compressed = gzip.compress("<p>Åby".encode("latin-1"))
    chunked = b"5\r\n%s\r\n%x;x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = "Transfer-Encoding: chunked", "Content-Encoding: gzip"
    rows = [
        response(
            "coded",
            chunked,
            *encoding_headers,
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        response("plain", b"a <b> \xff", "Content-Type: text/plain; charset=nonsense"),
        response(
            "joined",
            b"A face\nin the crowd",
            encoding_headers[0],
            "Content-Type: text/plain",
        ),
        response("empty", b""),
        response("long", b"<p>word " * 100_000),
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response("corrupt", b"not gzip", *encoding_headers),
        response(None, b"nameless"),
        response("request", b"", kind="request"),
        (None, b""),
        (b"", None),
    ]
    derivatives = build_derivatives(records(spark, rows)).collect()
    texts = {
        row.target_uri and row.target_uri.rpartition("/")[2]: row.block.decode()
        for row in derivatives
        if row.warc_type == "conversion"
    }
    assert texts.pop("joined") == "A face\nin the crowd"
    assert texts.pop("long") == "\n".join(["word"] * 100_000)
    assert texts == {
        "coded": "Åby",
        "plain": "a <b> \ufffd",
        "empty": "",
        None: "nameless",
    }
    metadata = [
        json.loads(row.block) for row in derivatives if row.warc_type == "metadata"
    ]
    assert (
        len(metadata) == 8 and sum("not_converted" in entry for entry in metadata) == 2
    )
    assert all(row.refers_to for row in derivatives)
    assert build_derivatives(records(spark, [])).isEmpty()
