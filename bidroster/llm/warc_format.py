"""The Zstandard WARC file format: an optional dictionary in a leading skippable frame, then one frame per record.

Records follow ISO 28500, frames follow RFC 8878, and the layout follows IIPC's "Zstandard Compression for WARC Files".
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for a standard frame, the 16 skippable frame types, and the skippable frame that holds the dictionary.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_RUN_LENGTH_BLOCK = 1
_CHECKSUM_FLAG = 0b100

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
# Patterns for the fields required in every record, followed by the additional fields required per record type.
_MANDATORY_FIELD_PATTERNS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-date": re.compile(
        r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
    ),
    "content-length": re.compile(r"\d{1,18}", re.ASCII),
}
_REQUIRED_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")

_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


@dataclass(frozen=True)
class Record:
    """A validated WARC record: header fields keyed by lowercase name, and the content block without HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def read_records(
    stream: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, Record | ArchiveError]]:
    """Yield each frame's offset with its parsed record or error, holding one record in memory at a time.

    Frame boundaries are found without decompressing, so a corrupt record does not affect the next one. Corrupt framing
    or a corrupt dictionary yields one final error and stops reading the archive.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in _iter_frames(stream, max_record_bytes):
            if magic == _FRAME_MAGIC:
                try:
                    yield offset, parse_record(
                        _decompress_frame(decompressor, frame, max_record_bytes)
                    )
                except ArchiveError as error:
                    yield offset, error
            elif magic == _DICTIONARY_FRAME_MAGIC and offset == 0:
                decompressor = _create_dictionary_decompressor(
                    frame[8:], max_record_bytes
                )
            offset += len(frame)
    except ArchiveError as error:
        yield offset, ArchiveError(f"{error}; the rest of the archive is unreadable")


def parse_record(data: bytes) -> Record:
    """Parse exactly one record, validating its version, fields, length and digests."""
    raw_header, separator, body = data.partition(_BLANK_LINE)
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", raw_header.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS or not separator:
        raise ArchiveError("the frame does not begin with a WARC header")
    headers = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if not (name and colon):
            raise ArchiveError(f"a header line is no field: {name[:80]!r}")
        if name.lower() in _MANDATORY_FIELD_PATTERNS and name.lower() in headers:
            raise ArchiveError(f"the field {name.lower()} is repeated")
        headers[name.lower()] = value.strip(" \t")
    invalid_fields = [
        name
        for name, pattern in _MANDATORY_FIELD_PATTERNS.items()
        if not pattern.fullmatch(headers.get(name, ""))
    ]
    invalid_fields += [
        name
        for name in _REQUIRED_FIELDS_BY_TYPE.get(headers.get("warc-type"), ())
        if not headers.get(name)
    ]
    if invalid_fields:
        raise ArchiveError(f"missing or malformed fields: {', '.join(invalid_fields)}")

    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ArchiveError(
            f"the record does not end after its Content-Length of {length}"
        )
    block = body[:length]
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(headers, payload)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and adding Content-Length. Fields must not contain line breaks."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"{_VERSIONS[-1]}\r\n{''.join(lines)}Content-Length: {len(block)}"
    return b"".join((header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def write_records(stream: BinaryIO, records: Iterable[bytes], level: int) -> int:
    """Compress and write the records, and return their count.

    The compression dictionary is trained on the first records, and omitted if there are too few samples.
    """
    records, samples, n_bytes = iter(records), [], 0
    while n_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None:
        samples.append(record)
        n_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(
            struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed_dictionary))
            + compressed_dictionary
        )
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    n_records = 0
    for record in chain(samples, records):
        stream.write(compressor.compress(record))
        n_records += 1
    return n_records


def _iter_frames(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Yield each frame's magic number and raw bytes, using the block headers to find frame boundaries."""
    frame = bytearray()

    def read_into_frame(n_bytes: int) -> bytes:
        if len(frame) + n_bytes > max_bytes:
            raise ArchiveError(f"a frame is longer than {max_bytes} bytes")
        chunk = stream.read(n_bytes)
        if len(chunk) < n_bytes:
            raise ArchiveError("the file ends inside a frame")
        frame.extend(chunk)
        return chunk

    while magic_bytes := stream.read(4):
        frame[:] = magic_bytes
        magic = int.from_bytes(magic_bytes, "little")
        if magic in _SKIPPABLE_MAGIC_RANGE:
            read_into_frame(int.from_bytes(read_into_frame(4), "little"))
        elif magic == _FRAME_MAGIC:
            (descriptor,) = read_into_frame(1)
            read_into_frame(zstandard.frame_header_size(bytes(frame)) - len(frame))
            is_last = False
            while not is_last:
                block_header = int.from_bytes(read_into_frame(3), "little")
                is_last = block_header & 1
                block_type = block_header >> 1 & 3
                block_size = block_header >> 3
                read_into_frame(1 if block_type == _RUN_LENGTH_BLOCK else block_size)
            read_into_frame(4 if descriptor & _CHECKSUM_FLAG else 0)
        else:
            raise ArchiveError("no Zstandard frame begins here")
        yield magic, bytes(frame)


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    """Decompress a frame incrementally, because its declared content size may be missing or incorrect."""
    chunks, n_bytes = [], 0
    try:
        for chunk in decompressor.read_to_iter(frame):
            chunks.append(chunk)
            if (n_bytes := n_bytes + len(chunk)) > max_bytes:
                raise ArchiveError(f"the frame decodes to more than {max_bytes} bytes")
    except zstandard.ZstdError as error:
        raise ArchiveError(f"the frame cannot be decoded: {error}") from error
    return b"".join(chunks)


def _create_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress_frame(zstandard.ZstdDecompressor(), content, max_bytes)
    try:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
        )
    except zstandard.ZstdError as error:
        raise ArchiveError("the leading frame holds no valid dictionary") from error


def _verify_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    """Verify the content against a base16 or base32 digest. Skipped if the field is absent or its algorithm unknown."""
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        if expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
            actual
        ).decode().lower().rstrip("="):
            raise ArchiveError(f"{field} does not match the content")
