"""Read and write WARC 1.1 records in Zstandard archives, following the IIPC specifications.

An archive may begin with a skippable frame containing a compression dictionary. Each record is
stored in a separate frame, so it can be decompressed independently using that dictionary.
"""

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from itertools import chain
from math import inf
from typing import BinaryIO, NamedTuple

import zstandard

MAX_RECORD_BYTES = 1 << 30

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER = struct.Struct("<II")
_MAX_DICTIONARY_BYTES = 8 << 20
_READ_BYTES = 1 << 13

# Zstandard frame layout, from RFC 8878.
_MAX_FRAME_HEADER_BYTES = 18
_BLOCK_HEADER_BYTES = 3
_CHECKSUM_BYTES = 4
_RLE_BLOCK_TYPE = 1

_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_MIN_TRAINING_RECORDS = 16

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_TYPES_REQUIRING_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_BLANK_LINE = b"\r\n\r\n"


class ArchiveError(ValueError):
    """Raised when an archive or record is malformed."""


class Record(NamedTuple):
    """A parsed WARC record. Header names in ``fields`` and ``http`` are lowercased."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length headers."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in {**fields, **block_fields}.items()),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def write_archive(stream: BinaryIO, records: Iterable[bytes]) -> None:
    """Compress and write serialized records, one per frame.

    If there are enough samples, a dictionary is trained on the leading records and written first.
    """
    records = iter(records)
    samples = []
    sampled_bytes = 0
    while sampled_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sampled_bytes += len(record)
    dictionary = None
    if len(samples) >= _MIN_TRAINING_RECORDS:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(
            _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for record in chain(samples, records):
        stream.write(compressor.compress(record))


@contextmanager
def _wrap_zstd_errors() -> Iterator[None]:
    try:
        yield
    except zstandard.ZstdError as error:
        raise ArchiveError(f"the frame cannot be decoded: {error}") from error


class FrameReader:
    """Decompresses an archive one frame at a time. ``offset`` is the start of the current frame.

    Only frames starting in the byte range ``[start, end)`` are read, using the dictionary at the
    beginning of the archive. ``start`` must be a frame offset from ``boundaries``.
    """

    def __init__(
        self,
        stream: BinaryIO,
        max_record_bytes: int = MAX_RECORD_BYTES,
        start: int = 0,
        end: float = inf,
    ) -> None:
        self._stream = stream
        self._max_record_bytes = max_record_bytes
        self._start, self._end = start, end
        self._decompressor = zstandard.ZstdDecompressor()
        self._ahead, self._position = b"", 0
        self.offset = 0

    def __iter__(self) -> Iterator[bytes]:
        """Yield the content of each non-skippable frame. Raise ``ArchiveError`` on corrupt data."""
        with _wrap_zstd_errors():
            while self._reach_frame():
                yield self._decode(self._decompressor, self._max_record_bytes)

    def boundaries(self) -> Iterator[int]:
        """Yield record frame offsets by scanning block headers, without decompressing records.

        Stops silently at the first frame that cannot be scanned.
        """
        with suppress(ArchiveError), _wrap_zstd_errors():
            while self._reach_frame():
                yield self.offset
                self._pass_frame()

    def recover(self) -> bool:
        """Skip the frame that raised an error. Return False if its end cannot be determined."""
        self._seek(self.offset)
        with suppress(ArchiveError), _wrap_zstd_errors():
            if self._peek(4) == zstandard.FRAME_HEADER:
                self._pass_frame()
                return True
        return False

    def _reach_frame(self) -> bool:
        """Advance to the next record frame. Return False if none remain in the byte range."""
        while self._position < self._end and (magic_bytes := self._peek(4)):
            self.offset, magic = self._position, int.from_bytes(magic_bytes, "little")
            if magic == _DICTIONARY_MAGIC and not self.offset:
                self._decompressor = zstandard.ZstdDecompressor(self._dictionary())
            elif self._position < self._start:
                self._seek(self._start)
            elif magic_bytes == zstandard.FRAME_HEADER:
                return True
            elif magic == _DICTIONARY_MAGIC:
                raise ArchiveError("a dictionary is allowed only at the start")
            elif magic in _SKIPPABLE_MAGICS:
                self._take(self._skippable_size(MAX_RECORD_BYTES))
            else:
                raise ArchiveError("no Zstandard frame begins here")
        return False

    def _pass_frame(self) -> None:
        frame_header = self._peek(_MAX_FRAME_HEADER_BYTES)
        has_checksum = zstandard.get_frame_parameters(frame_header).has_checksum
        is_last = False
        self._take(zstandard.frame_header_size(frame_header))
        while not is_last:
            block_header = int.from_bytes(self._take(_BLOCK_HEADER_BYTES), "little")
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            size = block_header >> 3
            self._take(1 if block_type == _RLE_BLOCK_TYPE else size)
        self._take(_CHECKSUM_BYTES * has_checksum)

    def _dictionary(self) -> zstandard.ZstdCompressionDict:
        size = self._skippable_size(_MAX_DICTIONARY_BYTES)
        if self._peek(4) != zstandard.FRAME_HEADER:
            return zstandard.ZstdCompressionDict(self._take(size))
        content = self._decode(zstandard.ZstdDecompressor(), _MAX_DICTIONARY_BYTES)
        if self._position != _SKIPPABLE_HEADER.size + size:
            raise ArchiveError("the dictionary does not fill its frame")
        return zstandard.ZstdCompressionDict(content)

    def _skippable_size(self, max_bytes: int) -> int:
        _, size = _SKIPPABLE_HEADER.unpack(self._take(_SKIPPABLE_HEADER.size))
        if size > max_bytes:
            raise ArchiveError(f"the frame holds over {max_bytes} bytes")
        return size

    def _decode(
        self, decompressor: zstandard.ZstdDecompressor, max_bytes: int
    ) -> bytes:
        decoder = decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            chunk = self._ahead or self._stream.read(_READ_BYTES)
            if not chunk:
                raise ArchiveError("the archive ends inside a frame")
            content += decoder.decompress(chunk)
            self._ahead = decoder.unused_data
            self._position += len(chunk) - len(self._ahead)
            if len(content) > max_bytes:
                raise ArchiveError(f"the frame holds over {max_bytes} bytes")
        return bytes(content)

    def _seek(self, position: int) -> None:
        self._stream.seek(position)
        self._ahead, self._position = b"", position

    def _peek(self, size: int) -> bytes:
        while len(self._ahead) < size and (
            chunk := self._stream.read(max(size, _READ_BYTES))
        ):
            self._ahead += chunk
        return self._ahead[:size]

    def _take(self, size: int) -> bytes:
        data = self._peek(size)
        if len(data) < size:
            raise ArchiveError("the archive ends inside a frame")
        self._ahead, self._position = self._ahead[size:], self._position + size
        return data


def parse_record(frame: bytes) -> Record:
    """Parse a frame containing exactly one record, validating its content length and digests."""
    header, _, body = frame.partition(_BLANK_LINE)
    version, fields = _parse_head(header, strict=True)
    if version not in _VERSIONS:
        raise ArchiveError(f"unknown version line {version[:40]!r}")
    record_type = fields.get("warc-type")
    required = (
        *_MANDATORY_FIELDS,
        *["warc-target-uri"] * (record_type in _TYPES_REQUIRING_TARGET_URI),
    )
    if missing := [name for name in required if not fields.get(name)]:
        raise ArchiveError(f"missing {', '.join(missing)}")
    block = body.removesuffix(_BLANK_LINE)
    content_length = try_parse_int(fields["content-length"])
    if not body.endswith(_BLANK_LINE) or content_length != len(block):
        raise ArchiveError(
            f"Content-Length is {content_length}, but the frame holds {len(block)} bytes"
        )
    _check_digest(fields, "warc-block-digest", block)

    http_headers, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        _, http_headers = _parse_head(raw_http_headers, strict=False)
    is_partial = (
        record_type == "revisit"
        or {"warc-truncated", "warc-segment-number"} & fields.keys()
    )
    if not is_partial and "transfer-encoding" not in http_headers:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http_headers, payload)


def try_parse_int(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning ``None`` if missing, invalid or out of range."""
    digits = (text or "").removeprefix("-")
    is_number = digits.isascii() and digits.isdigit() and len(digits) < 20
    return int(text) if is_number and -(1 << 63) <= int(text) < 1 << 63 else None


def _parse_head(header: bytes, strict: bool) -> tuple[str, dict[str, str]]:
    """Return the start line and header fields, unfolding continuation lines."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    parts = [line.partition(":") for line in lines]
    if strict and not all(name and colon for name, colon, _ in parts):
        raise ArchiveError("a header line is not a named field")
    return start_line, {name.lower(): value.strip() for name, _, value in parts}


def _check_digest(fields: Mapping[str, str], field_name: str, data: bytes) -> None:
    algorithm, _, expected_digest = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        if expected_digest.rstrip("=") not in encoded_digests:
            raise ArchiveError(f"{field_name} does not match")
