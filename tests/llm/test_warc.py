"""Test WARC round trips, third-party frame layouts and synthetically corrupted archives."""

import io
import struct

import pytest
import zstandard

from flowslice.llm import queries, sql, warc, warc_format
from flowslice.llm.warc_format import (
    ArchiveReader,
    WarcFormatError,
    format_record,
    parse_record,
)
from tests.llm.support import assert_matches_sql, generate_words, table, write_table
from tests.support import assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (9, "http://b.example/é ö", "<p>same</p>"),
    (4, None, "<p>same</p>"),
    (2, "", None),
    (3, "http://c.example/\r\nWARC-Type: forged", ""),
    (5, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀\0"),
    (-6, "http://e.example/", "long " * 1_500_000),
]
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-03-03T10:00:00Z",
    "WARC-Target-URI": "http://a.example/",
}
RECORDS = [
    format_record(FIELDS, " ".join(generate_words(seed, 300)).encode())
    for seed in range(40)
]
DICTIONARY = zstandard.train_dictionary(2048, RECORDS)


def read_frames(archive: bytes, max_record_bytes: int = 1 << 20):
    return list(ArchiveReader(io.BytesIO(archive), len(archive), max_record_bytes))


def compress_records(records, **options) -> list[bytes]:
    return list(map(zstandard.ZstdCompressor(**options).compress, records))


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_archived_pages_match_sql(spark, tmp_path, pages):
    write_table(tmp_path, "pages", pages, PAGE_SCHEMA)
    assert_matches_sql(
        queries.archive_pages(spark, str(tmp_path)), tmp_path, sql.ARCHIVED_PAGES
    )


def test_duplicate_pages_match_sql_without_broadcast(
    spark, tmp_path, nothing_broadcast
):
    write_table(tmp_path, "pages", EDGE_CASE_PAGES, PAGE_SCHEMA)
    assert_matches_sql(
        queries.archive_pages(spark, str(tmp_path)), tmp_path, sql.ARCHIVED_PAGES
    )


def test_payloads_round_trip_with_dictionary_compression(spark, tmp_path):
    pages = [
        (seed, f"http://a.example/{seed}", " ".join(generate_words(seed, 400)))
        for seed in range(60)
    ]
    pages += [pages[0], (None, "http://no-id.example/", "alone")]
    archive_dir = tmp_path / "crawl 1"
    warc.write_pages(table(spark, pages, PAGE_SCHEMA), str(archive_dir))
    assert {file.read_bytes()[:4] for file in archive_dir.iterdir()} == {
        b"\x5d\x2a\x4d\x18"
    }
    for streamed in (True, False):
        records = warc.read_records(spark, str(archive_dir), streamed=streamed)
        expected = [(url, html.encode(), None) for _, url, html in pages]
        assert_same_rows(records.select("url", "payload", "error"), expected)
    with pytest.raises(FileExistsError):
        warc.write_pages(table(spark, pages, PAGE_SCHEMA), str(archive_dir))


def test_corrupt_frames_yield_error_rows_without_aborting_read(spark, tmp_path):
    frames = compress_records([RECORDS[0], b"not a record", RECORDS[1]])
    (tmp_path / "a.warc.zst").write_bytes(b"".join(frames) + frames[0][:20])
    (tmp_path / "empty.warc.zst").touch()
    records = warc.read_records(spark, str(tmp_path))
    actual = sorted(collect_rows(records, "offset", "frame_bytes", "error"))
    assert [size for _, size, _ in actual] == [*map(len, frames), 20]
    expected_errors = [
        None,
        "unknown version line",
        None,
        "archive ends inside a frame",
    ]
    assert [error for *_, error in actual] == expected_errors


@pytest.mark.parametrize("dictionary_is_packed", [True, False])
@pytest.mark.parametrize("states_size", [True, False])
def test_reads_third_party_archives(dictionary_is_packed, states_size):
    dict_bytes = DICTIONARY.as_bytes()
    dict_bytes = zstandard.compress(dict_bytes) if dictionary_is_packed else dict_bytes
    records = [*RECORDS, format_record(FIELDS, bytes(500_000))]
    frames = compress_records(
        records, dict_data=DICTIONARY, write_content_size=states_size
    )
    frames.insert(3, struct.pack("<II", 0x184D2A50, 5) + b"extra")
    archive = (
        struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes + b"".join(frames)
    )
    assert [frame.content for frame in read_frames(archive)] == records


def test_single_byte_corruption_affects_only_one_record():
    dict_frame = warc_format.build_dictionary_frame(DICTIONARY.as_bytes())
    first, second, third = compress_records(
        RECORDS[:3], dict_data=DICTIONARY, write_checksum=True
    )
    for offset in range(len(second)):
        corrupted = bytearray(second)
        corrupted[offset] ^= 0xFF
        frames = read_frames(dict_frame + first + corrupted + third)
        assert [frame.content for frame in frames] == [RECORDS[0], None, RECORDS[2]]


def test_reports_missing_dictionary_and_oversized_record():
    [dict_compressed_frame] = compress_records(RECORDS[:1], dict_data=DICTIONARY)
    assert "ictionary" in read_frames(dict_compressed_frame)[0].error
    assert (
        "exceeds"
        in read_frames(zstandard.compress(bytes(5000)), max_record_bytes=1000)[0].error
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/2.0", "version"),
        (b"WARC-Date: 2025", b"WARC-Date: soon", "warc-date"),
        (b"WARC-Record-ID", b"Other", "warc-record-id"),
        (b"WARC-Target-URI", b"Other", "warc-target-uri"),
        (b"WARC-Type:", b"WARC Type:", "malformed header"),
        (b"Content-Length: 5", b"Content-Length: 6", "block has 5"),
        (b"Content-Length: 5", b"Content-Length: -5", "content-length"),
        (b"Content-Length: 5", b"Content-Length: 5\r\nContent-Length: 5", "repeated"),
        (b"hello\r\n\r\n", b"hello\r\n", "blank line"),
        (b"hello", b"jello", "digest"),
    ],
)
def test_rejects_invalid_records(old, new, complaint):
    with pytest.raises(WarcFormatError, match=complaint):
        parse_record(format_record(FIELDS, b"hello").replace(old, new))


def test_folded_header_lines_are_joined():
    fields, payload = parse_record(
        format_record({**FIELDS, "NOTE": "one\r\n\ttwo"}, b"")
    )
    assert (fields["note"], payload) == ("one two", b"")
