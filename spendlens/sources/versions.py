"""Atomic publishing on any file system, without overwriting or deleting.

Each attempt writes to its own subfolder and then creates an empty commit marker of the same name.
Readers rely on the markers, so incomplete writes are never visible and earlier output stays readable.
A folder supports only one writer at a time.

Markers are stored in a directory tree with a hundred entries per page, so the cost of a read or a write
does not grow with the number of batches that a stream has published.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import SparkSession

from spendlens.sources import filesystem

MARKERS = "_published"
PAGE_NAME = re.compile(r"[0-9]+x+")
VERSION_NAME = re.compile(
    r"(?P<number>[0-9]{10})-(?P<kind>[a-z]+)(?P<first>[0-9]*)-[0-9a-f]{12}-(?P<tag>[A-Za-z0-9_.-]+)"
)

# Tag lookups scan this many of the newest markers. Each older tag is indexed by an empty file named after it.
RECENT_VERSIONS = 100
OLDER_TAGS = "_tags"

# A version holds either a full snapshot (new, or compacted from earlier versions) or incremental changes
# (new, or merged from a range of versions: "merged7" covers version 7 onward).
FULL = "full"
COMPACTED = "compacted"
CHANGES = "changes"
MERGED = "merged"


@dataclass(frozen=True)
class Version:
    """One published subfolder. Its ``tag`` identifies the run or batch that wrote it.

    It covers versions ``first`` through ``number``. A ``first`` of 0 denotes a full snapshot.
    """

    number: int
    first: int
    kind: str
    tag: str
    path: str


def _marker_path(name: str) -> str:
    """Return a version's marker path: top level for version 45, under ``000001xxxx/00000123xx`` for 12345."""
    pages = [
        name[:digits].ljust(10, "x") for digits in (2, 4, 6, 8) if int(name[:digits])
    ]
    return "/".join([MARKERS, *pages, name])


class VersionedFolder:
    """A folder whose content is a sequence of published versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def history(self, max_version: float = math.inf) -> Iterator[Version]:
        """Iterate over published versions from ``max_version`` back to the oldest. Pages are listed lazily."""
        return (
            self._version(marker)
            for _, marker in self._markers(f"{self.path}/{MARKERS}", max_version)
        )

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first."""
        return list(self.history())[::-1]

    def _markers(
        self, page: str, max_version: float = math.inf
    ) -> Iterator[tuple[str, re.Match]]:
        for name in reversed(filesystem.list_names(self.spark, page)):
            if PAGE_NAME.fullmatch(name) and int(name.replace("x", "0")) <= max_version:
                yield from self._markers(f"{page}/{name}", max_version)
            elif (marker := VERSION_NAME.fullmatch(name)) and int(
                marker["number"]
            ) <= max_version:
                yield page, marker

    def _version(self, name: re.Match) -> Version:
        first = name["number"] if name["kind"] == CHANGES else name["first"] or 0
        return Version(
            int(name["number"]),
            int(first),
            name["kind"],
            name["tag"],
            f"{self.path}/{name[0]}",
        )

    def layers(self, as_of: int | None = None) -> list[Version]:
        """Return the versions that make up the current snapshot, or the one at ``as_of``, oldest first."""
        layers, number = [], self.latest_number() if as_of is None else as_of
        history = self.history(number)
        while number > 0:
            layer = next(
                (version for version in history if version.number == number), None
            )
            if layer is None:
                raise ValueError(f"Version {number} of {self.path} is no longer kept")
            layers.insert(0, layer)
            number = layer.first - 1
            if layer.first < layer.number:
                history = self.history(number)
        return layers

    def current(self) -> Version:
        """Return the latest published version."""
        latest = next(self.history(), None)
        if latest is None:
            raise FileNotFoundError(f"Nothing is published in {self.path}")
        return latest

    def has(self, tag: str) -> bool:
        """Return whether a run or batch with this ``tag`` has been published."""
        is_recent = any(
            version.tag == tag for version in islice(self.history(), RECENT_VERSIONS)
        )
        return is_recent or filesystem.exists(self.spark, self._tag_path(tag))

    def _tag_path(self, tag: str) -> str:
        return f"{self.path}/{OLDER_TAGS}/tag-{tag}"

    def stale_paths(self) -> list[str]:
        """List paths the current snapshot does not need: superseded markers, then superseded and uncommitted data.

        Nothing is deleted here, since a reader or a writer may still be active.
        """
        active_paths = {version.path for version in self.layers()}
        markers = [
            (page, marker[0])
            for page, marker in self._markers(f"{self.path}/{MARKERS}")
        ]
        attempts = [
            (self.path, name) for name in filesystem.list_names(self.spark, self.path)
        ]
        return [
            f"{folder}/{name}"
            for folder, name in [*reversed(markers), *attempts]
            if VERSION_NAME.fullmatch(name)
            and f"{self.path}/{name}" not in active_paths
        ]

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if nothing is published."""
        return next((version.number for version in self.history()), 0)

    @contextmanager
    def publishing(self, kind: str = FULL, tag: str | None = None) -> Iterator[str]:
        """Yield a new path to write to, and publish it if the block exits without an error."""
        recent = list(islice(self.history(), RECENT_VERSIONS))
        latest = recent[0].number if recent else 0
        name = f"{latest + 1:010d}-{kind}-{uuid.uuid4().hex[:12]}-{tag or 'untagged'}"
        if not VERSION_NAME.fullmatch(name):
            raise ValueError(
                f"A tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        yield f"{self.path}/{name}"
        # Index a tag before its version leaves the recent window, so a crash in between cannot lose it.
        if len(recent) == RECENT_VERSIONS and not filesystem.exists(
            self.spark, self._tag_path(recent[-1].tag)
        ):
            filesystem.create_marker(self.spark, self._tag_path(recent[-1].tag))
        if self.latest_number() != latest:
            raise RuntimeError(f"Another writer published in {self.path} meanwhile")
        filesystem.create_marker(self.spark, f"{self.path}/{_marker_path(name)}")
