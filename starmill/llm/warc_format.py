"""Encode and decode the Zstandard-compressed WARC format (``.warc.zst``).

A file may begin with a skippable frame containing its compression dictionary. Each record is stored in
its own frame, so it can be read and validated independently. See RFC 8878 and ISO 28500.
"""

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Magic numbers for compressed frames, the sixteen skippable frame types, and the skippable dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

FRAME_START = struct.pack("<I", FRAME_MAGIC)
EMPTY_FRAME = struct.pack("<II", SKIPPABLE_MAGICS[0], 0)

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 64 << 10
MAX_FRAME_HEADER_BYTES = 18
MIN_FRAME_BYTES = 9
RLE_BLOCK_TYPE = 1


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A WARC record read from the frame at ``offset``.

    A valid record has ``headers`` (with lowercase names) and a content ``block``. A corrupt one has an ``error``.
    """

    offset: int
    headers: Mapping[str, str]
    block: bytes | None
    error: str | None = None


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize an uncompressed record, omitting null headers and percent-encoding line breaks in header values."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header_text = "\r\n".join([VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return header_text.encode() + BLANK_LINE + block + BLANK_LINE


class ArchiveCompressor:
    """Makes one archive, piece by piece. It has no dictionary if ``samples`` are too few to train one."""

    def __init__(self, samples: Sequence[bytes]):
        try:
            dictionary_size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
            dictionary = zstandard.train_dictionary(
                dictionary_size, list(samples), k=256, d=8
            )
            self._lead = (
                struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.as_bytes()))
                + dictionary.as_bytes()
            )
        except zstandard.ZstdError:
            dictionary, self._lead = None, b""
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, write_checksum=True
        )

    def pack(self, records: Iterable[bytes]) -> bytes:
        """Compress each serialized record into its own frame. The first call prepends the dictionary frame, if any."""
        dictionary_frame, self._lead = self._lead, b""
        return b"".join([dictionary_frame, *map(self._compressor.compress, records)])


def unpack_archive(content: bytes | Iterable[bytes]) -> Iterator[Record]:
    """Yield the records of an archive given as bytes or as chunks of any size, buffering one frame at a time.

    Corrupt records are yielded with ``error`` set. The size fields of an undecodable frame are unreliable,
    so reading resumes at the next frame magic number.
    """
    stream = _StreamBuffer([content] if isinstance(content, bytes) else content)
    decompressor = zstandard.ZstdDecompressor()
    while stream.peek(0, 1):
        offset = stream.offset
        try:
            magic, frame = stream.number(0, 4), _read_next_frame(stream)
            decompressed = (
                _decompress_frame(decompressor, frame) if magic == FRAME_MAGIC else None
            )
            stream.skip(len(frame))
            if magic == DICTIONARY_MAGIC:
                if offset:
                    raise CorruptArchiveError("the dictionary is not the first frame")
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=_load_dictionary(frame[8:])
                )
            elif magic == FRAME_MAGIC:
                yield Record(offset, *parse_record(decompressed))
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            yield Record(offset, {}, None, str(error))
            if stream.offset == offset:
                stream.skip_to_next(FRAME_START)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into headers and a content block, validating its version, headers, length and digest."""
    header_bytes, separator, body = record.partition(BLANK_LINE)
    version, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if version not in VERSIONS:
        raise CorruptArchiveError(f"unknown version {version[:20]!r}")
    if not separator or not all(":" in line for line in lines):
        raise CorruptArchiveError("malformed headers")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"missing headers: {', '.join(missing)}")
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptArchiveError(
            f"Content-Length {headers['content-length'][:20]} does not end where the record does"
        )
    algorithm, _, expected_digest = (
        headers.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if expected_digest.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptArchiveError("the block does not match its digest")
    return headers, block


def extract_payload(record: Record) -> bytes | None:
    """Return a record's content block, stripping the HTTP headers if it is an HTTP message."""
    is_http = record.headers.get("content-type", "").startswith("application/http")
    return record.block.partition(BLANK_LINE)[2] if is_http else record.block


class _StreamBuffer:
    """Lookahead buffer over a byte stream, positioned at ``offset``. Chunks are fetched lazily."""

    def __init__(self, chunks: Iterable[bytes]):
        self.offset = 0
        self._chunks = filter(None, chunks)
        self._held = bytearray()

    def peek(self, start: int, size: int) -> bytes:
        while len(self._held) < start + size and (chunk := next(self._chunks, None)):
            self._held += chunk
        return bytes(self._held[start : start + size])

    def number(self, start: int, size: int) -> int:
        if len(data := self.peek(start, size)) < size:
            raise CorruptArchiveError("the frame is cut short")
        return int.from_bytes(data, "little")

    def skip(self, size: int) -> None:
        del self._held[:size]
        self.offset += size

    def skip_to_next(self, marker: bytes) -> None:
        """Advance at least one byte, stopping at the next ``marker`` or the end of the stream."""
        self.skip(1)
        while (position := self._held.find(marker)) < 0:
            self.skip(max(len(self._held) - len(marker) + 1, 0))
            if not self.peek(len(self._held), 1):
                position = len(self._held)
                break
        self.skip(position)


def _read_next_frame(stream: _StreamBuffer) -> bytes:
    """Return the next frame without consuming or decompressing it, using its block headers to find the end."""
    magic = stream.number(0, 4)
    if magic in SKIPPABLE_MAGICS:
        end = 8 + stream.number(4, 4)
    elif magic == FRAME_MAGIC:
        if (
            len(frame_header := stream.peek(0, MAX_FRAME_HEADER_BYTES))
            < MIN_FRAME_BYTES
        ):
            raise CorruptArchiveError("the frame is cut short")
        end = zstandard.frame_header_size(frame_header)
        is_last = False
        while not is_last:
            block_header = stream.number(end, 3)
            is_last = block_header & 1
            block_type = (block_header >> 1) & 3
            block_size = block_header >> 3
            end += 3 + (1 if block_type == RLE_BLOCK_TYPE else block_size)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise CorruptArchiveError("no Zstandard frame starts here")
    if len(frame := stream.peek(0, end)) < end:
        raise CorruptArchiveError("the frame is cut short")
    return frame


def _decompress_frame(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    return decompressor.decompressobj().decompress(frame)


def _load_dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    is_compressed = data.startswith(FRAME_START)
    return zstandard.ZstdCompressionDict(
        _decompress_frame(zstandard.ZstdDecompressor(), data) if is_compressed else data
    )
