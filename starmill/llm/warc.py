"""Read and write Zstandard-compressed WARC files on any file system that Spark supports."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import warc_format
from starmill.llm.rows import look_up, materialize_and_clean_shuffle, text_or_empty
from starmill.llm.tasks import SLICE_BYTES, Columns, map_partitions, slice_batches
from starmill.sources.folders import Folder

ARCHIVE_SUFFIX = ".warc.zst"

# Approximate payload size at which a task rolls over to a new file.
ARCHIVE_BYTES = 1 << 30

# Each file's compression dictionary is trained on about this many of its first records, truncated to SAMPLE_BYTES.
DICTIONARY_SAMPLES = 500
SAMPLE_BYTES = 4096

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension headers that store the source table's page ids.
PAGE_ID_HEADER = "Starmill-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "Starmill-Refers-To-Page-ID"

RECORD_SCHEMA = "file string, offset long, record_type string, headers map<string,string>, payload binary, error string"

# Make Spark's text reader stream each file's raw bytes to a single task, split on the frame magic number.
# Without the pass-through codec, Spark would try to decompress the file itself, without the dictionary.
# The last option repeats the extension setting under the key used by Spark's shaded Hadoop client.
RAW_READ_OPTIONS = {
    "lineSep": warc_format.FRAME_START.decode("latin-1"),
    "encoding": "ISO-8859-1",
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".zst",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".zst",
}


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc.zst`` files under ``folder``, returning one ``RECORD_SCHEMA`` row per record.

    Header names are lowercased. Frames, checksums, versions, required headers, lengths and block
    digests are validated. A corrupt record fails the job unless ``strict`` is false, in which case it becomes
    a row with ``error`` set and reading resumes at the next frame. Empty files and folders produce no rows.

    Files are streamed, so they can be any size: a task buffers one batch of frames and a few decoded records.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for (path, file_size), file_chunks in groupby(
            chunks, itemgetter("file_path", "file_size")
        ):
            for record in warc_format.unpack_archive(
                _restore_separators(map(itemgetter("bytes"), file_chunks), file_size)
            ):
                if record.error and strict:
                    raise warc_format.CorruptArchiveError(
                        f"{path} at byte {record.offset}: {record.error}"
                    )
                payload = warc_format.extract_payload(record)
                record_type = record.headers.get("warc-type")
                rows.append(
                    (
                        path,
                        record.offset,
                        record_type,
                        record.headers,
                        payload,
                        record.error,
                    )
                )
                buffered_bytes += (
                    len(payload or b"")
                    + len(path)
                    + sum(map(len, record.headers.values()))
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))

    reader = spark.read.options(
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
        **RAW_READ_OPTIONS,
    )
    files = reader.format("text").load(Folder(spark, folder).pattern)
    chunks = files.select(
        "_metadata.file_path",
        "_metadata.file_size",
        F.col("value").cast("binary").alias("bytes"),
    )
    return map_partitions(chunks, decode_partition, RECORD_SCHEMA)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the smallest ``page_id``
    become response records, and the rest become revisit records that refer to that id. A null html is
    written as empty and a null url as ``about:blank``. A null id is never chosen as the original over
    a non-null id. Records are timestamped with ``captured_at``, which defaults to the current time.

    Files are written one slice of pages at a time, so ``archive_bytes`` does not affect task memory usage.
    """
    slice_bytes = min(SLICE_BYTES, archive_bytes)
    slices_per_file = archive_bytes // slice_bytes
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    originals = materialize_and_clean_shuffle(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("captures"))
        .filter(F.col("captures") > 1)
        .drop("captures")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for slice_index, batch in enumerate(
            slice_batches(batches, "payload", slice_bytes)
        ):
            records = [_record(warc_date, **page) for page in batch.to_pylist()]
            if slice_index % slices_per_file == 0:
                samples = records[:: len(records) // DICTIONARY_SAMPLES + 1]
                compressor = warc_format.ArchiveCompressor(
                    [record[:SAMPLE_BYTES] for record in samples]
                )
            yield ([compressor.pack(records)],)

    archives = map_partitions(
        look_up(captures, originals, "digest", "left"),
        encode_partition,
        "content binary",
    )
    # Spark has no binary writer, but its text writer passes bytes through and commits each task once.
    # It requires a line separator, so use an empty skippable frame, which all readers ignore.
    archives.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", slices_per_file
    ).text(folder, compression="none", lineSep=warc_format.EMPTY_FRAME.decode("ascii"))
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.names("part-*.txt"):
        output_folder.rename(name, name.removesuffix(".txt") + ARCHIVE_SUFFIX)


def _restore_separators(chunks: Iterable[bytes], file_size: int) -> Iterator[bytes]:
    """Reinsert the separators stripped by the text reader. ``file_size`` is needed to detect a trailing one."""
    separator = b""
    for chunk in chunks:
        file_size -= len(separator) + len(chunk)
        yield separator + chunk
        separator = warc_format.FRAME_START
    if file_size:
        yield separator


def _record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    is_revisit = original is not None and original != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: page_id,
    }
    if is_revisit:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(original, digest)
        headers[REFERS_TO_PAGE_ID_HEADER] = original
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return warc_format.format_record(
        headers, http_headers if is_revisit else http_headers + payload
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
