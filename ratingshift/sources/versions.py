"""Versioned output with atomic commits.

Each run writes a new numbered directory under the output location, then adds a completion marker. Readers use the
latest complete version, so a failed run leaves the previous output current and a rerun never mixes its rows with
older ones. Old versions are never deleted; retention is up to the data owner.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ratingshift.sources import files

_COMPLETE_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


@contextmanager
def new_version(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the path for a new version, and commit it if the block exits without an error."""
    latest_version = max(
        (version for version, _ in _list_versions(spark, location)), default=0
    )
    version_dir = f"{location}/v{latest_version + 1:06d}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    files.create_marker(spark, f"{version_dir}/{_COMPLETE_MARKER}")


def find_latest_version(spark: SparkSession, location: str) -> str | None:
    """Return the directory of the latest complete version, or ``None`` if there is none."""
    for _, version_dir in sorted(_list_versions(spark, location), reverse=True):
        if files.exists(spark, f"{version_dir}/{_COMPLETE_MARKER}"):
            return version_dir
    return None


def require_latest_version(spark: SparkSession, location: str) -> str:
    """Return the directory of the latest complete version.

    Raises:
        FileNotFoundError: If ``location`` has no complete version.
    """
    version_dir = find_latest_version(spark, location)
    if version_dir is None:
        raise FileNotFoundError(f"No complete output in {location}")
    return version_dir


def _list_versions(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    matches = map(_VERSION_PATTERN.fullmatch, files.list_names(spark, location))
    return [(int(match[1]), f"{location}/{match[0]}") for match in matches if match]
