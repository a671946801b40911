"""Versioned outputs: each write goes to a new numbered directory and supersedes the previous one.

Overwriting in place would destroy the last good output before the new one is complete. A version is visible
only once its commit marker exists, so publishing is atomic for readers, even on object stores that cannot
rename directories. Versions are never deleted. Assumes a single writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tableaudit.sources.filesystem import create_marker, exists, list_names

MARKER_DIR = "_published"
VERSION_DIR_PATTERN = re.compile(r"v(\d+)")
MARKER_FILE_PATTERN = re.compile(r"v(\d+)\.(.*)\.done")


@dataclass(frozen=True, order=True)
class Version:
    """One version of the output under ``root``. Its ``label`` records its provenance."""

    root: str
    number: int
    label: str

    @property
    def path(self) -> str:
        """The version's data directory."""
        return f"{self.root}/v{self.number:06d}"

    @property
    def marker(self) -> str:
        """The path of the empty commit marker that signals the data is complete."""
        return f"{self.root}/{MARKER_DIR}/v{self.number:06d}.{quote(self.label, safe='')}.done"


def list_published_versions(spark: SparkSession, root: str) -> list[Version]:
    """List the published versions under ``root``, oldest first."""
    matches = filter(
        None,
        map(MARKER_FILE_PATTERN.fullmatch, list_names(spark, f"{root}/{MARKER_DIR}")),
    )
    return sorted(Version(root, int(match[1]), unquote(match[2])) for match in matches)


def get_latest_version(spark: SparkSession, root: str) -> Version | None:
    """Return the latest published version under ``root``, or None if there is none."""
    return max(list_published_versions(spark, root), default=None)


def get_latest_path(spark: SparkSession, root: str) -> str | None:
    """Return the data directory of the latest published version, or None if there is none."""
    version = get_latest_version(spark, root)
    return version and version.path


class VersionedDirectory:
    """A writer's view of ``root``: the versions published before it was opened, plus those it has published since."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        matches = filter(
            None, map(VERSION_DIR_PATTERN.fullmatch, list_names(spark, root))
        )
        self._last_started = max((int(match[1]) for match in matches), default=0)
        self.versions = list_published_versions(spark, root)

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been published."""
        return any(version.label == label for version in self.versions)

    def start(self, label: str = "") -> Version:
        """Allocate a new version, which is invisible to readers until published."""
        version = Version(self.root, self._last_started + 1, label)
        if exists(self.spark, version.path):
            raise RuntimeError(
                f"another writer has changed {self.root} since it was opened"
            )
        self._last_started = version.number
        return version

    def publish(self, version: Version) -> None:
        """Commit a version started by this writer, making it visible to readers."""
        create_marker(self.spark, version.marker)
        self.versions.append(version)

    @contextmanager
    def publishing(self, label: str = "") -> Iterator[Version]:
        """Yield a new version to write, and publish it if the block exits without an exception."""
        version = self.start(label)
        yield version
        self.publish(version)
