"""Record format and file system helpers shared by the WARC reader and writer."""

from collections.abc import Mapping
from urllib.parse import quote

from pyarrow import fs

END_OF_HEADER = b"\r\n\r\n"
END_OF_RECORD = b"\r\n\r\n"
RESPONSE, REVISIT = "response", "revisit"

# WARC extension fields that link records to their source rows.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + END_OF_HEADER


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase name. Values of repeated fields are comma-joined."""
    fields: dict[str, str] = {}
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    for line in unfolded.split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        if colon:
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
