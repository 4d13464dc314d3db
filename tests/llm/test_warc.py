"""Tests for WARC reading and writing. All pages and corrupt archives are synthetic."""

import io
from datetime import UTC, datetime
from hashlib import sha1

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from cornerlot.llm import queries, queries_sql, warc_format
from cornerlot.llm.warc import read_warc, resolve_revisits, write_warc
from cornerlot.llm.warc_format import WarcError
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_clashing_columns

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-05-01T00:00:00Z",
    "WARC-Target-URI": "a:b",
}
RECORDS = [
    warc_format.serialise(FIELDS, generate_prose(seed, 200).encode())
    for seed in range(40)
]


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")


def read_records(archive, limit=2**20):
    return [record for _, _, record in warc_format.read_archive(archive, limit)]


def test_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), data_dir, queries_sql.ARCHIVED_PAGES
    )


def test_resolves_revisits_with_edge_case_pages_and_skewed_payload(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    long_html = "\r\n\r\nWARC/1.1\r\n" + generate_prose(1, 300_000)
    texts = [*EDGE_CASE_TEXTS, small_html, small_html, long_html]
    rows = [
        (n, f"http://example.org/{n} ü\r\nWARC-Type: x", text)
        for n, text in enumerate(texts)
    ]
    rows += [(n, None, large_html) for n in (None, *range(100, 400), 399)]
    write_warc(
        with_clashing_columns(create_pages_df(spark, rows)),
        f"{tmp_path}/out",
        archive_bytes=20_000,
    )
    records = read_warc(spark, f"{tmp_path}/out")

    def build_expected_row(page_id, html, is_revisit):
        data = (html or "").encode()
        return (
            page_id,
            len(data),
            sha1(data).hexdigest(),
            *(("revisit", 399) if is_revisit else ("response", None)),
        )

    expected = [
        build_expected_row(n, html, html == large_html) for n, _, html in rows[:-1]
    ] + [build_expected_row(399, large_html, False)]
    assert_same_rows(resolve_revisits(records).drop("record_id"), expected)
    assert records.select("record_id").distinct().count() == len(rows)
    assert (
        records.filter("page_id = 3").first().url
        == "http://example.org/3%20%C3%BC%0D%0AWARC-Type:%20x"
    )


def test_writes_standard_zstandard_with_leading_dictionary(spark, tmp_path):
    pages = create_pages_df(
        spark,
        [(n, f"http://example.org/{n}", generate_prose(n, 300)) for n in range(60)],
    )
    write_warc(pages, f"{tmp_path}/out", captured_at=datetime(2024, 5, 1, tzinfo=UTC))
    (archive_path,) = (tmp_path / "out").glob("*.warc.zst")
    data = archive_path.read_bytes()
    assert data[:4] == bytes.fromhex("5d2a4d18")
    dictionary = zstandard.ZstdCompressionDict(
        data[8 : 8 + int.from_bytes(data[4:8], "little")]
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    decompressed = decompressor.stream_reader(
        io.BytesIO(data), read_across_frames=True
    ).read()
    assert decompressed.count(b"WARC-Date: 2024-05-01T00:00:00Z\r\n") == 60
    for row in read_warc(spark, f"{tmp_path}/out").collect():
        record_bytes = decompressor.decompress(
            data[row.offset : row.offset + row.length]
        )
        assert row.payload == generate_prose(
            row.page_id, 300
        ).encode() and record_bytes.endswith(row.payload + b"\r\n\r\n")
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages, f"{tmp_path}/out")


def test_handles_compressed_or_missing_dictionary_and_unsized_frames():
    archive = warc_format.compress_archive(RECORDS, 3)
    expected = list(map(warc_format.parse, RECORDS))
    dict_end = 8 + int.from_bytes(archive[4:8], "little")
    compressed_dict = zstandard.compress(archive[8:dict_end])
    assert (
        read_records(
            archive[:4]
            + len(compressed_dict).to_bytes(4, "little")
            + compressed_dict
            + archive[dict_end:]
        )
        == expected
    )
    compressor = zstandard.ZstdCompressor(write_content_size=False)
    assert (
        read_records(
            (warc_format.skippable_frame_header(2) + b"..").join(
                map(compressor.compress, RECORDS)
            )
        )
        == expected
    )
    assert all(
        isinstance(result, WarcError) for result in read_records(archive[dict_end:])
    )


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [
        (b"WARC/1.1", b"WARC/9.9", "version"),
        (b"WARC-Record-ID", b"Other", "warc-record-id"),
        (b"WARC-Target-URI", b"Other", "warc-target-uri"),
        (b"2024-05-01T", b"May ", "warc-date"),
        (b"WARC-Type:", b"no colon\r\nWARC-Type:", "malformed"),
        (b"WARC-Type:", b"Content-Length: 5\r\nWARC-Type:", "repeated"),
        (b"Content-Length: 5", b"Content-Length: 4", "content-length"),
        (b"Content-Length: 5", b"Content-Length: 50", "content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORDS[0], "content-length"),
        (b"hello", b"jello", "digest"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_malformed_record_and_continues_reading(old, new, message):
    malformed_record = warc_format.serialise(FIELDS, b"hello").replace(old, new)
    error, next_record = read_records(
        warc_format.compress_archive([malformed_record, RECORDS[1]], 3)
    )
    assert message in str(error) and next_record == warc_format.parse(RECORDS[1])


def test_reports_truncated_corrupt_and_oversized_frames():
    archive = warc_format.compress_archive(RECORDS[:1], 3)
    for end in range(1, len(archive)):
        assert [type(result) for result in read_records(archive[:end])] == [WarcError]
    assert isinstance(
        read_records(archive[:50] + bytes([archive[50] ^ 1]) + archive[51:])[0],
        WarcError,
    )
    assert "more than 100 bytes" in str(read_records(archive, limit=100)[0])


def test_strict_mode_raises_and_lenient_mode_reports_errors(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        warc_format.compress_archive(RECORDS, 3)[:-9]
    )
    with pytest.raises(PythonException, match="ends inside a frame"):
        read_warc(spark, str(tmp_path)).collect()
    counts = read_warc(spark, str(tmp_path), strict=False).selectExpr(
        "count(payload)", "count(error)"
    )
    assert tuple(counts.first()) == (39, 1)


def test_empty_table(spark, tmp_path):
    write_warc(create_pages_df(spark, []), f"{tmp_path}/out")
    assert resolve_revisits(read_warc(spark, f"{tmp_path}/out")).collect() == []
