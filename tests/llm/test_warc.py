"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import random
import struct
from collections import Counter
from itertools import islice, repeat

import pytest
import zstandard

from starmill.llm.tasks import SLICE_BYTES
from starmill.llm.warc import PAGE_ID_HEADER, read_archives, write_archives
from starmill.llm.warc_format import (
    DICTIONARY_MAGIC,
    FRAME_START,
    ArchiveCompressor,
    format_record,
    unpack_archive,
)
from starmill.session import session_settings
from tests.llm.corpora import documents, random_text

PAGE_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}
VALID_RECORD = format_record(HEADERS, b"hello")


def pack_archive(records: list[bytes], samples: list[bytes]) -> bytes:
    return ArchiveCompressor(samples).pack(records)


def generate_records() -> list[bytes]:
    rng = random.Random(4)
    return [format_record(HEADERS, random_text(rng, 80).encode()) for _ in range(100)]


def test_round_trip_through_real_files(spark_at_scale, tmp_path):
    rng = random.Random(5)
    page_rows = [
        (n, f"http://example.com/{n}", random_text(rng, 100)) for n in range(10, 400)
    ]
    page_rows += [
        (1, None, None),
        (2, "a\r\nWARC-Type: b", "\r\n\r\nWARC/1.1\x00é"),
        (3, "u", random_text(rng, 99_000)),
    ]
    page_rows += [
        (4, "u", "s" * 99),
        (5, "u", "s" * 99),
        (6, "u", "L" * 100),
        (6, "u", "L" * 100),
    ]
    folder = tmp_path / "archives [1]"
    pages = documents(
        spark_at_scale,
        page_rows + [(7, "u", "L" * 100), (None, "u", "L" * 100)],
        PAGE_SCHEMA,
    )
    write_archives(pages, str(folder), archive_bytes=50_000)

    records = read_archives(spark_at_scale, str(folder)).collect()
    actual = Counter(
        (r.record_type, r.headers.get(PAGE_ID_HEADER.lower()), bytes(r.payload))
        for r in records
    )
    responses = [
        ("response", str(page_id), (html or "").encode())
        for page_id, _, html in page_rows
    ]
    assert actual == Counter(
        [*responses, ("revisit", "7", b""), ("revisit", None, b"")]
    )
    original_ids = {
        r.headers["warc-record-id"]
        for r in records
        if r.headers.get(PAGE_ID_HEADER.lower()) == "6"
    }
    assert {
        r.headers["warc-refers-to"] for r in records if r.record_type == "revisit"
    } == original_ids

    contents = [path.read_bytes() for path in folder.glob("*.warc.zst")]
    content = next(
        content
        for content in contents
        if content.startswith(struct.pack("<I", DICTIONARY_MAGIC))
    )
    dictionary = zstandard.ZstdCompressionDict(
        content[8 : 8 + struct.unpack_from("<I", content, 4)[0]]
    )
    with zstandard.ZstdDecompressor(dictionary).stream_reader(
        content, read_across_frames=True
    ) as stream:
        assert stream.read().count(b"WARC/1.1\r\nWARC-Type") > 1
    assert len(contents) > 3


def test_each_multi_slice_file_has_its_own_dictionary(spark, tmp_path):
    pages = spark.range(2000, numPartitions=1).selectExpr(
        "id AS page_id", "'u' AS url", "lpad(id, 6000, 'ab') AS html"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_archives(pages, str(tmp_path / "out"), archive_bytes=2 * SLICE_BYTES)
    magic_numbers = [
        path.read_bytes()[:4] for path in (tmp_path / "out").glob("*.warc.zst")
    ]
    assert magic_numbers == [struct.pack("<I", DICTIONARY_MAGIC)] * 3
    payloads = Counter(
        record.payload.decode()
        for record in read_archives(spark, str(tmp_path / "out")).collect()
    )
    assert payloads == Counter(page.html for page in pages.collect())


def test_reads_compressed_dictionary_and_frames_without_content_size():
    records = [*generate_records(), format_record(HEADERS, b"z" * 1_000_000)]
    dictionary = zstandard.train_dictionary(2048, records[:-1])
    compressed_dictionary = zstandard.compress(dictionary.as_bytes())
    frames = map(
        zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False
        ).compress,
        records,
    )
    content = (
        struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dictionary))
        + compressed_dictionary
        + b"".join(frames)
    )
    assert [
        format_record(HEADERS, record.block) for record in unpack_archive(content)
    ] == records


@pytest.mark.parametrize(
    ("record", "error"),
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9"), "unknown version"),
        (
            VALID_RECORD.replace(b"WARC-Date:", b"WARC-Day:"),
            "missing headers: warc-date",
        ),
        (VALID_RECORD.replace(b"WARC-Type:", b"WARC-Type"), "malformed headers"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: x"), "Content-Length"),
        (VALID_RECORD[:-4], "Content-Length"),
        (VALID_RECORD + VALID_RECORD, "Content-Length"),
        (
            format_record({**HEADERS, "WARC-Block-Digest": "sha1:AAAA"}, b"hello"),
            "digest",
        ),
    ],
)
def test_reports_corrupt_record_and_continues_reading(record, error):
    first, corrupt, last = unpack_archive(
        pack_archive([VALID_RECORD, record, VALID_RECORD], [])
    )
    assert (first.block, last.block) == (b"hello", b"hello")
    assert error in corrupt.error


def test_detects_truncation_and_byte_flips_at_every_frame_offset():
    content = pack_archive([VALID_RECORD], [])
    for offset in range(1, len(content)):
        assert list(unpack_archive(content[:offset]))[-1].error
        flipped = (
            content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]
        )
        assert any(record.error for record in unpack_archive(flipped))


def test_corrupt_frame_does_not_affect_other_records():
    frame = pack_archive([VALID_RECORD], [])
    for offset in range(len(frame)):
        flipped = frame[:offset] + bytes([frame[offset] ^ 0xFF]) + frame[offset + 1 :]
        content = frame + flipped + frame * 2
        streamed_records = list(
            unpack_archive(content[i : i + 1] for i in range(len(content)))
        )
        assert [record.block for record in streamed_records] == [
            b"hello",
            None,
            b"hello",
            b"hello",
        ]
        assert streamed_records == list(unpack_archive(content))


def test_unpack_archive_yields_records_lazily():
    infinite_stream = repeat(pack_archive([VALID_RECORD], []))
    assert [record.block for record in islice(unpack_archive(infinite_stream), 3)] == [
        b"hello"
    ] * 3


def test_reads_files_exceeding_split_and_batch_size_with_embedded_frame_magic(
    spark, tmp_path
):
    rng = random.Random(6)
    noise = FRAME_START.join(
        rng.randbytes(size) + FRAME_START[: size % 4] for size in range(70_000, 70_004)
    )
    content = pack_archive(
        [*generate_records(), format_record(HEADERS, noise), VALID_RECORD],
        generate_records(),
    )
    assert content.count(FRAME_START) > 102
    files = {
        "large": content,
        "no dictionary": pack_archive([VALID_RECORD], []),
        "cut": content + FRAME_START,
    }
    for name, archive in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(archive)

    conf = {
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, conf):
        records = read_archives(spark, str(tmp_path), strict=False).collect()
    expected = Counter(
        (r.offset, r.block, r.error)
        for archive in files.values()
        for r in unpack_archive(archive)
    )
    assert (
        Counter((r.offset, r.payload and bytes(r.payload), r.error) for r in records)
        == expected
    )
    assert Counter(r.error for r in records) == {None: 205, "the frame is cut short": 1}


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "empty.warc.zst").touch()
    (tmp_path / "cut.warc.zst").write_bytes(
        pack_archive(generate_records(), generate_records())[:-9]
    )
    errors = Counter(
        record.error
        for record in read_archives(spark, str(tmp_path), strict=False).collect()
    )
    assert errors == {None: 99, "the frame is cut short": 1}
    with pytest.raises(Exception, match="cut.warc.zst at byte"):
        read_archives(spark, str(tmp_path)).collect()
