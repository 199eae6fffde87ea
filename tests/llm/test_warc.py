"""Tests for WARC reading, writing and recovery, using synthetic, deliberately corrupted archives."""

import gzip
import hashlib
import random
from itertools import accumulate, pairwise

import pytest

from hourbook.llm.salvage import Gap, Record, recover_records
from hourbook.llm.warc import index_archives, read_archives, write_archives
from tests.llm.corpus import table
from tests.support import assert_rows

BLOCKS = [
    random.Random(size).randbytes(size).hex().encode()
    for size in (40, 0, 30_000, 9, 500)
]


def pages(spark, rows):
    return table(spark, rows, "page_id bigint, url string, html string")


def record(block):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{len(block)}>\r\n"
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def read(data, chunk=1000):
    entries = list(
        recover_records(
            (data[offset : offset + chunk] for offset in range(0, len(data), chunk)),
            1 << 20,
        )
    )
    assert [0, *(entry.end for entry in entries)] == [
        *(entry.start for entry in entries),
        len(data),
    ]
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry[:2] for entry in entries if isinstance(entry, Gap)]


CORRUPTIONS = {
    "flipped bit": lambda data: data[:-12] + bytes([data[-12] ^ 1]) + data[-11:],
    "wrong trailer": lambda data: data[:-6] + b"xxxxxx",
    "lost start": lambda data: data[3:],
    "lost end": lambda data: data[: len(data) // 2],
    "cut in the header": lambda data: data[:28],
    "zeroed": lambda data: bytes(len(data)),
    "false starts": lambda data: b"\x1f\x8b\x08WARC/1.1\r\n" * 3,
}


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("damage", CORRUPTIONS)
@pytest.mark.parametrize("victim", [0, 2, 4])
def test_skips_only_the_corrupt_record(pack, damage, victim):
    records = [pack(record(block)) for block in BLOCKS]
    records[victim] = CORRUPTIONS[damage](records[victim])
    byte_ranges = list(pairwise(accumulate(map(len, records), initial=0)))
    assert read(b"".join(records)) == (
        BLOCKS[:victim] + BLOCKS[victim + 1 :],
        [byte_ranges[victim]],
    )


@pytest.mark.parametrize("length", [b"8", b"800", b"999999999999", b"-1"])
def test_skips_record_with_invalid_content_length(length):
    corrupt_record = record(BLOCKS[0]).replace(b"Length: 80", b"Length: " + length)
    assert read(corrupt_record + record(BLOCKS[4]), chunk=7) == (
        [BLOCKS[4]],
        [(0, len(corrupt_record))],
    )


def test_record_nested_in_payload_is_not_extracted():
    nested = record(BLOCKS[0]) + gzip.compress(record(BLOCKS[3]))
    assert read(record(nested)) == ([nested], [])


def test_reads_file_compressed_as_single_gzip_member():
    member = gzip.compress(b"".join(map(record, BLOCKS * 3)))
    assert read(member) == (BLOCKS * 3, [])
    blocks, gaps = read(member[: len(member) // 2] + gzip.compress(record(b"later")))
    assert blocks[:5] == BLOCKS and blocks[-1] == b"later" and len(gaps) == 1


@pytest.mark.parametrize("chunk", [1, 1 << 20])
def test_recovers_next_gzip_member_after_truncation_at_any_offset(chunk):
    member_blocks = [b"text %d " % i * i for i in range(12)]
    member = gzip.compress(b"".join(map(record, member_blocks)), mtime=0)
    for truncate_at in range(1, len(member)):
        blocks, gaps = read(
            member[:truncate_at] + gzip.compress(record(b"later"), mtime=0), chunk
        )
        assert blocks == [*member_blocks[: len(blocks) - 1], b"later"]
        assert gaps[-1][1] == truncate_at


def test_archive_nested_in_gzip_member_is_not_extracted():
    nested = gzip.compress(record(BLOCKS[3])) * 2
    assert read(gzip.compress(record(nested) * 3, compresslevel=0)) == (
        [nested] * 3,
        [],
    )


def test_http_headers_may_end_in_bare_line_feeds(spark, tmp_path):
    body = b"one\r\n\r\ntwo\n\nthree"
    blocks = [
        newline.join([b"HTTP/1.0 200 OK", b"Server: x", b"", body])
        for newline in (b"\n", b"\r\n")
    ]
    records = b"".join(map(record, [*blocks, b"HTTP/1.0 304 Not Modified\r\n"]))
    http_records = records.replace(
        b"resource\r\n", b"response\r\nContent-Type: application/http\r\n"
    )
    (tmp_path / "old.warc").write_bytes(http_records)
    rows = read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.payload for row in rows] == [body, body, b""]


def test_round_trip_with_revisits(spark, tmp_path, small_batches, like_a_cluster):
    min_size_html = "é" * 50
    short_html = "x" * 99
    long_html = "WARC/1.1\r\n\r\n" * 500_000
    expected = [
        (3, min_size_html, 2),
        (2, min_size_html, None),
        (2, min_size_html, None),
        (None, min_size_html, 2),
        (4, short_html, None),
        (5, short_html, None),
        (6, None, None),
        (7, "", None),
        (3, long_html, None),
        *(
            (page_id, min_size_html * 2, 10 if page_id > 10 else None)
            for page_id in range(10, 60)
        ),
    ]
    urls = [None, "https://example.com/a b\r\nWARC-Type: forged"]
    rows = [
        (page_id, urls[i % 2], html) for i, (page_id, html, _) in enumerate(expected)
    ]
    archive_dir = str(tmp_path / "web 100%")
    quarantine_dir = str(tmp_path / "gaps")
    assert write_archives(pages(spark, rows), archive_dir, file_bytes=1000) > 8

    def to_index_row(page_id, html, refers_to):
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        )

    index_df = index_archives(spark, archive_dir, quarantine_dir)
    assert_rows(
        index_df.drop("url", "path", "offset"), [to_index_row(*row) for row in expected]
    )
    assert {row.url for row in index_df.collect()} == {
        "about:blank",
        "https://example.com/a%20b%0D%0AWARC-Type:%20forged",
    }
    assert spark.read.parquet(quarantine_dir).count() == 0


def test_quarantines_gaps_and_keeps_orphaned_revisits(spark, tmp_path):
    rows = [(1, "u", "a" * 200), (2, "u", "a" * 200), (3, "u", "b" * 200)]
    archive_dir = tmp_path / "web"
    quarantine_dir = str(tmp_path / "gaps")
    write_archives(pages(spark, rows).coalesce(1), str(archive_dir))
    target_record = read_archives(spark, str(archive_dir)).where("page_id = 1").first()
    archive_path = archive_dir / target_record.path.rpartition("/")[2]
    data = bytearray(archive_path.read_bytes())
    data[target_record.offset + target_record.length // 2] ^= 0xFF
    archive_path.write_bytes(data)
    (archive_dir / "_abandoned-attempt.warc.gz").write_bytes(data)

    index_df = index_archives(spark, str(archive_dir), quarantine_dir)
    assert_rows(index_df.select("page_id", "payload_bytes"), [(2, None), (3, 200)])
    assert_rows(spark.read.parquet(quarantine_dir).drop("problem"), [target_record[:3]])


def test_empty_table(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path / "web")) == 0
    assert (
        index_archives(spark, str(tmp_path / "web"), str(tmp_path / "gaps")).count()
        == 0
    )
