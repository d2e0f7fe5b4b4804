"""Encode and decode WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

import base64
import gzip
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from ratemill.errors import LayoutError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def sha1_label(content: bytes) -> str:
    return f"sha1:{base32(hashlib.sha1(content).digest())}"


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and gzip a record, adding its length and digest and omitting None fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )
    return gzip.compress(record, compression_level, mtime=0)


def decode_records(compressed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and block. Raise on corruption."""
    with gzip.open(compressed) as stream:
        for version in iter(stream.readline, b""):
            if not version.startswith(b"WARC/1."):
                raise LayoutError(f"a WARC record cannot begin with {version[:20]!r}")
            fields = {}
            while line := stream.readline().strip():
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip()
            block = stream.read(int(fields.get("content-length", 0)))
            expected_digest = fields.get("warc-block-digest", "")
            digest_mismatch = expected_digest.startswith(
                "sha1:"
            ) and expected_digest != sha1_label(block)
            if stream.read(len(BLANK_LINE)) != BLANK_LINE or digest_mismatch:
                raise LayoutError(
                    f"the WARC record {fields.get('warc-record-id')} is damaged"
                )
            yield fields, block
