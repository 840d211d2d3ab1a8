"""Read and write WARC 1.1 files, with one gzip member per record and size-based file rollover."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
_END_OF_HEADERS = b"\r\n\r\n"


def format_digest(digest: bytes) -> str:
    """Encode a digest as Base32 for use in WARC headers."""
    return base64.b32encode(digest).decode()


def sha1(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of ``data``."""
    return format_digest(hashlib.sha1(data).digest())


def record_id(name: str) -> str:
    """Return a deterministic record id derived from ``name``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, or return ``about:blank`` if it is missing."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def build_http_header(payload_bytes: int) -> bytes:
    """Build the HTTP status line and headers for an HTML response of the given size."""
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {payload_bytes}",
    ]
    return "\r\n".join(lines).encode() + _END_OF_HEADERS


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a single gzip member with no timestamp.

    Adds the content length and block digest headers, and omits headers whose value is ``None``.
    """
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    record = _END_OF_HEADERS.join(["\r\n".join(lines).encode(), block, b""])
    return zlib.compress(record, wbits=16 + zlib.MAX_WBITS)


def write_files(
    folder: str, prefix: str, members: Iterable[bytes], max_bytes: int, date: str
) -> Iterator[dict]:
    """Write compressed records to numbered files, yielding a manifest entry per finished file.

    Files roll over before exceeding ``max_bytes``, but always contain at least one record. Each
    file is written to a temporary path unique to this attempt and then renamed, so it appears
    atomically.
    """
    filesystem, root = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(root)
    members = iter(members)
    member = next(members, None)
    for file_index in count():
        if member is None:
            return
        filename = f"{prefix}-{file_index:05d}.warc.gz"
        temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}.open"
        warcinfo = _build_warcinfo(filename, date)
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        record_count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            stream.write(warcinfo)
            while member is not None and (
                not record_count or size + len(member) <= max_bytes
            ):
                stream.write(member)
                checksum.update(member)
                size, record_count, member = (
                    size + len(member),
                    record_count + 1,
                    next(members, None),
                )
        filesystem.move(temp_path, f"{root}/{filename}")
        yield {
            "file": filename,
            "records": record_count,
            "bytes": size,
            "sha256": checksum.hexdigest(),
        }


def _build_warcinfo(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(f"{filename} {date}"),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return compress_record(
        headers, b"software: ferrylane\r\nformat: WARC File Format 1.1\r\n"
    )


def read_file(folder: str, entry: Mapping) -> Iterator[dict]:
    """Yield the pages in a manifest entry's file. Raises ``ValueError`` on any digest mismatch."""
    filesystem, root = fs.FileSystem.from_uri(folder)
    with filesystem.open_input_stream(
        f"{root}/{entry['file']}", compression=None
    ) as stream:
        reader = _HashingReader(stream)
        for headers, block in parse_records(gzip.GzipFile(fileobj=reader, mode="rb")):
            if headers["WARC-Type"] != "warcinfo":
                yield _parse_page(headers, block)
    if reader.checksum.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} differs from the manifest")


class _HashingReader:
    """Stream wrapper that computes a SHA-256 checksum of the bytes read."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.checksum.update(data)
        return data


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record in an uncompressed stream."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("not the start of a WARC record")
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        headers = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != _END_OF_HEADERS
            or headers["WARC-Block-Digest"] != f"sha1:{sha1(block)}"
        ):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        yield headers, block


def _parse_page(headers: Mapping[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(_END_OF_HEADERS)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and digest != sha1(payload):
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    return {
        "page_id": page_id,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http_header)[1]),
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "url": headers["WARC-Target-URI"],
        "payload": payload if is_response else None,
    }
