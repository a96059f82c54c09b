"""Tests that WARC archives round-trip and that only corrupt records are lost. All corruption here is simulated."""

import base64
import gzip
import hashlib
import io
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, lit, try_element_at

from placewise.llm.warc import (
    filter_corrupt_ranges,
    resolve_revisits,
    scan_archives,
    filter_valid_records,
    write_archives,
)
from placewise.llm.warc_format import (
    CorruptRange,
    Record,
    format_record,
    recover_records,
)
from tests.llm.corpus import (
    collect_multiset,
    fetch,
    make_df,
    make_edge_case_rows,
    generate_text,
)

BLOCKS = [generate_text(seed, 20).encode() for seed in range(3)]


def make_record(block, compress=False):
    return format_record({"WARC-Type": "resource"}, block, compress)


def scan_records_and_gaps(content, max_bytes=1 << 24):
    results = list(recover_records(io.BytesIO(content), len(content), max_bytes))
    ranges = sorted({item[:2] for item in results})
    assert [*(offset for offset, _ in ranges), len(content)] == list(
        accumulate((n for _, n in ranges), initial=0)
    )
    return [item.block for item in results if isinstance(item, Record)], [
        item for item in results if isinstance(item, CorruptRange)
    ]


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.mark.parametrize("compress", [False, True])
def test_truncated_record_does_not_affect_other_records(compress):
    first, middle, last = (make_record(block, compress) for block in BLOCKS)
    for length in range(1, len(middle)):
        blocks, gaps = scan_records_and_gaps(first + middle[:length] + last)
        assert blocks == BLOCKS[::2] and [gap[:2] for gap in gaps] == [
            (len(first), length)
        ]
        assert scan_records_and_gaps(first + middle[:length])[0] == BLOCKS[:1]


@pytest.mark.parametrize("compress", [False, True])
def test_single_byte_corruption_never_yields_corrupt_block(compress):
    first, middle, last = (make_record(block, compress) for block in BLOCKS)
    for offset in range(len(middle)):
        blocks, gaps = scan_records_and_gaps(
            first
            + middle[:offset]
            + bytes([middle[offset] ^ 0x11])
            + middle[offset + 1 :]
            + last
        )
        assert blocks == (BLOCKS[::2] if gaps else BLOCKS)


def test_handles_spurious_headers_nested_records_and_mixed_compression():
    nested = make_record(make_record(b"inner"))
    junk = b"\x1f\x8b\x08 no member WARC/1.0\r\nno field\r\n\r\n" * 1000
    content = (
        junk
        + nested
        + gzip.compress(make_record(b"a") + make_record(b""))
        + b"\0" * 50_000
        + make_record(b"b", True)
    )
    blocks, gaps = scan_records_and_gaps(content)
    assert blocks == [make_record(b"inner"), b"a", b"", b"b"]
    assert [gap[1:] for gap in gaps] == [
        (len(junk), "corrupt gzip member"),
        (50_000, "no version line"),
    ]


def test_handles_third_party_digests_folded_headers_and_size_limits():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    third_party_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nWARC-Block-Digest: sha1:%b\r\n"
        % digest
    )
    third_party_record += b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    assert scan_records_and_gaps(third_party_record) == ([b"hello"], [])
    assert (
        scan_records_and_gaps(third_party_record.replace(b"hello", b"jello"))[1][
            0
        ].reason
        == "wrong block digest"
    )
    for compress in (False, True):
        blocks, [gap] = scan_records_and_gaps(
            make_record(b"x" * 5000, compress) + third_party_record, max_bytes=1000
        )
        assert blocks == [b"hello"] and gap.reason.endswith("too large")


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path, compress):
    rows = [
        (page_id, "http://example.com/é", html)
        for page_id, html in make_edge_case_rows()
    ]
    rows += [(page_id, None, "é" * 50) for page_id in (7, 3, 3, 5, None)]
    rows += [(n, "http://a.example/", "x" * 99) for n in (1, 2)]
    write_archives(
        make_pages_df(spark, rows), str(tmp_path / "a crawl"), compress=compress
    )
    scanned_df = scan_archives(spark, str(tmp_path / "a crawl"))
    records_df = filter_valid_records(scanned_df).withColumn(
        "page_id", try_element_at("fields", lit("page-id")).cast("long")
    )
    resolved_df = resolve_revisits(records_df, "page_id", "payload")
    payload = coalesce("original.payload", "payload")
    actual = collect_multiset(
        resolved_df, "page_id", "url", payload, "record_type", "original.page_id"
    )
    type_and_original_id = {True: ("revisit", 3), False: ("response", None)}
    assert actual == Counter(
        (n, url, (html or "").encode(), *type_and_original_id[url is None and n != 3])
        for n, url, html in rows
    )
    assert fetch(filter_corrupt_ranges(scanned_df)) == []


def test_corrupt_archive_yields_valid_records_and_corrupt_range(spark, tmp_path):
    rows = [
        (
            page_id,
            "http://example.com/\r\nWARC-Type: injected",
            generate_text(page_id, 300),
        )
        for page_id in range(30)
    ]
    write_archives(make_pages_df(spark, rows), str(tmp_path))
    archive = max(tmp_path.glob("*.warc.gz"), key=lambda path: path.stat().st_size)
    content = archive.read_bytes()
    assert gzip.decompress(content).startswith(b"WARC/1.1\r\n")
    archive.write_bytes(content[:100] + content[120:])
    scanned_df = scan_archives(spark, str(tmp_path))
    assert collect_multiset(filter_valid_records(scanned_df), "record_type") == {
        ("response",): 29
    }
    assert fetch(filter_corrupt_ranges(scanned_df), "archive", "offset") == [
        (f"file:{archive}", 0)
    ]


def test_empty_input_round_trip(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path))
    assert fetch(scan_archives(spark, str(tmp_path))) == []
