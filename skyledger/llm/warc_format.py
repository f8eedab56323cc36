"""WARC 1.1 records (ISO 28500), and `.warc.zst` files: a dictionary in a skippable frame, then one frame per record."""

import struct
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import zstandard

# The dictionary frame's magic number, the mask that identifies skippable frames, and a regular frame's magic number.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MASK = 0xFFFFFFF0
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SKIPPABLE_HEADER = "<II"

BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 2**13


class Record(NamedTuple):
    """A WARC record's header fields (excluding Content-Length) and content block."""

    fields: Mapping[str, object]
    block: bytes

    def encode(self) -> bytes:
        """Serialize the record, omitting fields whose value is None."""
        lines = [
            f"{name}: {value}"
            for name, value in self.fields.items()
            if value is not None
        ]
        header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(self.block)}"])
        return header.encode() + BLANK_LINE + self.block + BLANK_LINE


def parse_record(raw: bytes) -> Record:
    """Parse one record, lowercasing its field names. Raise ValueError if the block does not match Content-Length."""
    header, _, body = raw.partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(fields.pop("content-length", -1))
    if (
        not version.startswith("WARC/")
        or content_length < 0
        or body[content_length:] != BLANK_LINE
    ):
        raise ValueError(f"Not a whole WARC record: {raw[:80]!r}")
    return Record(fields, body[:content_length])


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable dictionary frame that starts a file, or return empty bytes if there is no dictionary."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed)) + compressed
        if dictionary
        else b""
    )


def build_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=level, dict_data=_load_dictionary(dictionary), write_checksum=True
    )


def read_frames(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's offset, compressed length and decompressed bytes. Raise on a corrupt or truncated frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(content):
        magic, size = struct.unpack(
            SKIPPABLE_HEADER, content[offset : offset + 8].ljust(8, b"\0")
        )
        if magic & SKIPPABLE_MASK == DICTIONARY_MAGIC & SKIPPABLE_MASK:
            if magic == DICTIONARY_MAGIC and offset == 0:
                payload = content[8 : 8 + size]
                dictionary = (
                    decompressor.decompressobj().decompress(payload)
                    if payload.startswith(FRAME_MAGIC)
                    else payload
                )
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=_load_dictionary(dictionary)
                )
            offset += 8 + size
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        end = offset
        while not frame_decoder.eof:
            if not (chunk := content[end : end + READ_BYTES]):
                raise ValueError(
                    f"The archive ends within the record at byte {offset}."
                )
            parts.append(frame_decoder.decompress(chunk))
            end += len(chunk)
        end -= len(frame_decoder.unused_data)
        yield offset, end - offset, b"".join(parts)
        offset = end


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
