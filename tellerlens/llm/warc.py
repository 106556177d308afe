"""Encoding and parsing of Zstandard WARC files: a dictionary frame, then one frame per record.

The formats are specified in ISO 28500 (WARC) and RFC 8878 (Zstandard).
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO

import zstandard

# Zstandard frame magic numbers. WARC reserves one skippable frame type for the dictionary.
DATA_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

# Supported versions, fields required in every record, and extra required fields by record type.
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REQUIRED_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "conversion": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1
_READ_BYTES = 1 << 17


class WarcError(ValueError):
    """Raised when a WARC file or record is malformed."""


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def read_records(stream: BinaryIO, max_bytes: int) -> Iterator[dict]:
    """Yield each record's `offset` and `frame_bytes`, with either its parsed fields or an `error`.

    A malformed record does not affect later records. A corrupt dictionary or frame boundary yields
    a final error and stops iteration, since the rest of the file cannot be read.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in _iter_frames(stream, max_bytes):
            if magic == DICTIONARY_MAGIC:
                if offset:
                    raise WarcError("the dictionary frame is not the first frame")
                decompressor = _build_decompressor(frame[8:], max_bytes)
            elif magic == DATA_MAGIC:
                try:
                    record = parse_record(_decompress(decompressor, frame, max_bytes))
                except (WarcError, zstandard.ZstdError) as exc:
                    record = {"error": str(exc)}
                yield record | {"offset": offset, "frame_bytes": len(frame)}
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as exc:
        yield {"offset": offset, "error": f"{exc}; the rest of the file is unreadable"}


def parse_record(data: bytes) -> dict:
    """Validate that `data` is exactly one well-formed record and return its parsed fields."""
    version, fields, body = _split_head(data)
    if version not in VERSIONS:
        raise WarcError(f"unknown version line {version[:20]!r}")
    record_type = fields.get("warc-type")
    for name in (*REQUIRED_FIELDS, *REQUIRED_BY_TYPE.get(record_type, ())):
        if not fields.get(name):
            raise WarcError(f"the field {name} is missing")
    try:
        datetime.fromisoformat(fields["warc-date"])
    except ValueError:
        raise WarcError("warc-date is not a time") from None
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or _parse_content_length(fields) != len(block):
        raise WarcError("content-length does not lead to the end of the record")
    _verify_digest(fields, "warc-block-digest", block)

    http_fields, payload = {}, block
    if block and fields.get("content-type", "").startswith("application/http"):
        _, http_fields, payload = _split_head(block, lenient=True)
    if record_type == "revisit":
        payload = None
        payload_bytes = _parse_content_length(http_fields)
        payload_digest = _get_declared_digest(fields, "warc-payload-digest")
    else:
        payload_bytes = len(payload)
        payload_digest = _verify_digest(fields, "warc-payload-digest", payload)
    return {
        "record_type": record_type,
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": payload_bytes,
        "payload_digest": payload_digest,
        "payload": payload,
    }


def _split_head(
    data: bytes, lenient: bool = False
) -> tuple[str, dict[str, str], bytes]:
    """Return the start line, the header fields keyed by lowercase name, and the body."""
    header, separator, body = data.partition(BLANK_LINE)
    if not separator and lenient:
        return "", {}, data
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name = name.lower()
        if not lenient and (not colon or (name in fields and name in REQUIRED_FIELDS)):
            raise WarcError(f"malformed or repeated header line {line[:40]!r}")
        fields[name] = value.strip()
    return start_line, fields, body


def _parse_content_length(fields: Mapping[str, str]) -> int | None:
    text = fields.get("content-length", "")
    return int(text) if text.isascii() and text.isdigit() and len(text) <= 18 else None


def _get_declared_digest(fields: Mapping[str, str], name: str) -> str | None:
    """Return the field's base32 SHA-1 digest, or None if it is missing or in another format."""
    algorithm, _, value = fields.get(name, "").upper().partition(":")
    return value if algorithm == "SHA1" and len(value) == 32 else None


def _verify_digest(fields: Mapping[str, str], name: str, data: bytes) -> str:
    actual = digest(data)
    if _get_declared_digest(fields, name) not in (None, actual):
        raise WarcError(f"{name} does not match the content")
    return actual


def _iter_frames(stream: BinaryIO, max_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Split a stream into frames using the sizes in their block headers, without decompressing."""

    def consume(num_bytes: int) -> int:
        if len(frame) + num_bytes > max_bytes:
            raise WarcError(f"a frame is longer than {max_bytes} bytes")
        data = stream.read(num_bytes)
        if len(data) < num_bytes:
            raise WarcError("the file ends within a frame")
        frame.extend(data)
        return int.from_bytes(data[:4], "little")

    while frame := bytearray(stream.read(4)):
        magic = int.from_bytes(frame, "little")
        if magic in SKIPPABLE_MAGICS:
            consume(consume(4))
        elif magic == DATA_MAGIC:
            has_checksum = consume(1) & 0b100
            consume(zstandard.frame_header_size(bytes(frame)) - len(frame))
            is_last = False
            while not is_last:
                header = consume(3)
                is_last = header & 1
                block_type = header >> 1 & 3
                size = header >> 3
                consume(1 if block_type == _RUN_LENGTH_BLOCK else size)
            consume(4 if has_checksum else 0)
        else:
            raise WarcError("no Zstandard frame starts here")
        yield magic, bytes(frame)


def _build_decompressor(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    """Build a decompressor from a dictionary frame's content, which may itself be compressed."""
    if int.from_bytes(content[:4], "little") == DATA_MAGIC:
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
    return zstandard.ZstdDecompressor(dictionary)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    data = bytearray()
    with decompressor.stream_reader(frame) as reader:
        while chunk := reader.read(_READ_BYTES):
            data += chunk
            if len(data) > max_bytes:
                raise WarcError(f"a frame unpacks to more than {max_bytes} bytes")
    return bytes(data)
