"""WARC 1.1 records, each compressed as a separate gzip member to allow random access."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO, Self
from urllib.parse import quote

_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_COMPRESSION_LEVEL = 3

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_URL = re.compile(
    r"""(?: (?P<scheme>[a-z][a-z0-9+.-]*) :// )?  (?: [^/?\#]* @ )?
        (?P<host>[^/?\#]*?)  (?: : (?P<port>\d+) )?
        (?P<path>/[^?\#]*)?  (?: \? (?P<query>[^\#]*) )?  (?: \# .* )?""",
    re.VERBOSE,
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


@dataclass(frozen=True)
class Record:
    """A WARC record, consisting of header fields and a content block."""

    fields: Mapping[str, str]
    block: bytes

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a single uncompressed record, lowercasing its field names."""
        header, _, rest = content.partition(_HEADER_TERMINATOR)
        fields = _parse_header_fields(header)
        length = int(fields.get("content-length", -1))
        if (
            not header.startswith(b"WARC/")
            or length < 0
            or rest[length:] != _HEADER_TERMINATOR
        ):
            raise ValueError("Not exactly one WARC record.")
        return cls(fields, rest[:length])

    def compressed(self) -> bytes:
        """Serialize the record as a gzip member."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        content = b"".join(
            [header.encode(), _HEADER_TERMINATOR, self.block, _HEADER_TERMINATOR]
        )
        return gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)

    def http_message(self) -> tuple[dict[str, str], bytes]:
        """Split the content block into HTTP headers and payload."""
        header, _, payload = self.block.partition(_HEADER_TERMINATOR)
        return _parse_header_fields(header), payload


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, length, record) for each record in the stream. Raises on a corrupt archive."""
    offset, chunk = 0, stream.read(_READ_BYTES)
    while chunk:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = []
        length = 0
        while not decompressor.eof:
            if not chunk:
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}."
                )
            parts.append(decompressor.decompress(chunk))
            length += len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data or stream.read(_READ_BYTES)
        yield offset, length, Record.parse(b"".join(parts))
        offset += length


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters for a header. Defaults to ``about:blank``."""
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or "about:blank")


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT key, such as ``org,example)/page?a=1&b=2``.

    Lowercases the URL, sorts the query parameters, and strips the scheme, user info, leading
    ``www``, default port, trailing slash and fragment.
    """
    scheme, host, port, path, query = _URL.fullmatch(target_uri(url).lower()).groups()
    key = ",".join(reversed(re.sub(r"^www\d*\.", "", host.strip(".")).split(".")))
    if port and port != _DEFAULT_PORTS.get(scheme):
        key += f":{port}"
    key += ")" + ((path or "").rstrip("/") or "/")
    return f"{key}?{'&'.join(sorted(query.split('&')))}" if query else key


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
