"""Parse and serialize WARC records (ISO 28500) and their Zstandard container.

An archive may begin with a skippable frame that holds a compression dictionary. After it, every
record is one Zstandard frame, so any record can be decoded from its offset and the dictionary.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for the sixteen skippable frame types and for the dictionary frame.
SKIPPABLE_MAGIC = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER = struct.Struct("<II")
MAX_FRAME_HEADER_BYTES = 18
RLE_BLOCK_TYPE = 1
SEARCH_CHUNK_BYTES = 1 << 16

# Supported versions, patterns for the mandatory fields, and required fields by record type.
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
FIELDS_BY_TYPE = {
    "request": ["warc-target-uri"],
    "response": ["warc-target-uri"],
    "resource": ["warc-target-uri"],
    "revisit": ["warc-target-uri", "warc-profile"],
}
FIELD_NAME = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)
FOLDED_LINE = re.compile(r"\r\n[ \t]+")
BLANK_LINE = b"\r\n\r\n"


class WarcFormatError(ValueError):
    """Raised when a frame or record is malformed."""


class Frame(NamedTuple):
    """A byte range of an archive, with either its decoded ``content`` or an ``error``."""

    offset: int
    size: int
    content: bytes | None
    error: str | None


def format_sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and adding the block's length and digest."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    return b"".join(
        ["\r\n".join([VERSIONS[-1], *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record and return its fields, keyed by lowercase name, and its payload.

    The payload is the block without its HTTP header, if it has one.
    """
    header, _, body = record.partition(BLANK_LINE)
    fields = _parse_fields(header.decode(errors="replace"))
    if not body.endswith(BLANK_LINE):
        raise WarcFormatError("record does not end with a blank line")
    block = body[: -len(BLANK_LINE)]
    if len(block) != int(fields["content-length"]):
        raise WarcFormatError(
            f"content-length is {fields['content-length']}, block has {len(block)} bytes"
        )
    _check_digest(fields, "warc-block-digest", block)
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if fields["warc-type"] != "revisit" and not is_partial:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(compressed)) + compressed


class ArchiveReader:
    """Iterates over the frames of a seekable archive, holding one frame in memory at a time.

    A corrupt byte range yields a `Frame` with an error, and reading resumes at the next frame.
    """

    def __init__(self, stream: BinaryIO, size: int, max_record_bytes: int):
        self._stream = stream
        self._size = size
        self._max_bytes = max_record_bytes
        self._decompressor = zstandard.ZstdDecompressor()

    def __iter__(self) -> Iterator[Frame]:
        offset = 0
        while offset < self._size:
            try:
                end, content = self._frame_at(offset)
                if content is not None:
                    yield Frame(offset, end - offset, content, None)
            except (WarcFormatError, zstandard.ZstdError) as error:
                end = self._next_frame_after(offset)
                yield Frame(offset, end - offset, None, str(error))
            offset = end

    def _frame_at(self, offset: int) -> tuple[int, bytes | None]:
        """Return the frame's end offset and its content, which is None for a skippable frame."""
        magic, length = SKIPPABLE_HEADER.unpack(
            self._read(offset, SKIPPABLE_HEADER.size)
        )
        if magic == zstandard.MAGIC_NUMBER:
            end = self._frame_end(offset)
            return end, self._decompress(self._read(offset, end - offset))
        if magic not in SKIPPABLE_MAGIC:
            raise WarcFormatError("not a Zstandard frame")
        frame_data = self._read(offset + SKIPPABLE_HEADER.size, length)
        if magic == DICTIONARY_MAGIC:
            self._load_dictionary(frame_data)
        return offset + SKIPPABLE_HEADER.size + length, None

    def _load_dictionary(self, data: bytes) -> None:
        content = (
            self._decompress(data) if data.startswith(zstandard.FRAME_HEADER) else data
        )
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content)
        )

    def _frame_end(self, offset: int) -> int:
        """Find the end offset by walking the block headers, as frames store no compressed size."""
        header = self._read(offset, min(MAX_FRAME_HEADER_BYTES, self._size - offset))
        checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
        position = offset + zstandard.frame_header_size(header)
        is_last = False
        while not is_last:
            block_header = int.from_bytes(self._read(position, 3), "little")
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            length = block_header >> 3
            position += 3 + (1 if block_type == RLE_BLOCK_TYPE else length)
        return position + checksum_bytes

    def _decompress(self, frame: bytes) -> bytes:
        if zstandard.frame_content_size(frame) > self._max_bytes:
            raise WarcFormatError(f"record exceeds {self._max_bytes} bytes")
        return self._decompressor.decompress(frame, max_output_size=self._max_bytes)

    def _read(self, offset: int, length: int) -> bytes:
        if offset + length > self._size:
            raise WarcFormatError("archive ends inside a frame")
        if length > self._max_bytes:
            raise WarcFormatError(f"frame exceeds {self._max_bytes} bytes")
        self._stream.seek(offset)
        return self._stream.read(length)

    def _next_frame_after(self, offset: int) -> int:
        for position in range(offset + 1, self._size, SEARCH_CHUNK_BYTES):
            self._stream.seek(position)
            match_index = self._stream.read(SEARCH_CHUNK_BYTES + 3).find(
                zstandard.FRAME_HEADER
            )
            if match_index >= 0:
                return position + match_index
        return self._size


def _parse_fields(header: str) -> dict[str, str]:
    version, *lines = FOLDED_LINE.sub(" ", header).split("\r\n")
    if version not in VERSIONS:
        raise WarcFormatError("unknown version line")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not FIELD_NAME.fullmatch(name):
            raise WarcFormatError("malformed header line")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name, pattern in MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise WarcFormatError(f"{name} is missing, repeated or malformed")
    for name in FIELDS_BY_TYPE.get(fields["warc-type"], []):
        if not fields.get(name):
            raise WarcFormatError(f"{name} is missing")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify a base-32 or base-16 digest, skipping it if absent or the algorithm is unknown."""
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        base32 = base64.b32encode(digest).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32, digest.hex()):
            raise WarcFormatError(f"{name} does not match")
