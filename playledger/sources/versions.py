"""Atomic commits for Spark output, backed by a version log.

Plain files cannot be replaced atomically: Spark's overwrite mode deletes before it writes. Each
write therefore goes to a new folder under ``data/`` and becomes visible only when a numbered
manifest under ``_versions/`` lists it. A job that fails at any point leaves the previous version
intact, and readers keep the version they started with.

Nothing is deleted here. :meth:`Versions.retire_unused` archives unreferenced data instead.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from playledger.sources.folders import Folder

# Spark, Arrow and Hadoop all skip a folder whose name starts with an underscore.
RETIRED_MARKER = "_retired"


class Step(NamedTuple):
    """Identifies a write to apply exactly once, such as batch ``number`` of stream ``writer``."""

    writer: str
    number: int


@dataclass(frozen=True)
class Version:
    """A version's data folders (``parts``) and each writer's last transaction (``steps``)."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)

    def includes(self, txn: Step | None) -> bool:
        return txn is not None and self.steps.get(txn.writer, -1) >= txn.number


class Versions:
    """The log of committed versions at one location. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._index = Folder(spark, f"{self.location}/_versions")

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been committed."""
        return self.at(self._newest_number())

    def at(self, number: int) -> Version:
        if number == 0:
            return Version()
        return Version(
            number, **json.loads(self._index.read_text(_version_file_name(number)))
        )

    def new_part(self) -> str:
        """Return a unique data folder name, relative to the location."""
        return f"data/{uuid.uuid4().hex}"

    def path_of(self, part: str) -> str:
        return f"{self.location}/{part}" if is_own(part) else part

    def publish(self, base: Version, parts: list[str], txn: Step | None = None) -> None:
        """Commit ``parts`` as the version after ``base``. Fails if another job committed first."""
        last_txns = {**base.steps, txn.writer: txn.number} if txn else base.steps
        manifest = json.dumps({"parts": parts, "steps": last_txns}, indent=1)
        self._index.publish_text(_version_file_name(base.number + 1), manifest)

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a new folder, commit it as the only part and return its path."""
        base, part = self.current(), self.new_part()
        write_fn(self.path_of(part))
        self.publish(base, [part])
        return self.path_of(part)

    def current_paths(self) -> list[str]:
        """Return the paths to read. An unversioned location is assumed to hold plain files."""
        version = self.current()
        return (
            [self.path_of(part) for part in version.parts]
            if version.number
            else [self.location]
        )

    def unused_folders(self) -> list[str]:
        """List folders the current version does not reference: superseded or never committed."""
        referenced_parts = set(self.current().parts)
        referenced_parents = {part.rpartition("/")[0] for part in referenced_parts}

        def find_unused(folder: str) -> list[str]:
            unused_paths = []
            for name in Folder(self.spark, f"{self.location}/{folder}").names():
                part = f"{folder}/{name}"
                if part in referenced_parents:
                    unused_paths += find_unused(part)
                elif part not in referenced_parts:
                    unused_paths.append(self.path_of(part))
            return unused_paths

        return find_unused("data")

    def retire_unused(self) -> None:
        """Archive the :meth:`unused_folders` by moving them, unmodified, under ``_retired``.

        Readers of the location ignore that folder, and earlier versions become unreadable.
        Attached files are external and are never moved.
        """
        folder = Folder(self.spark, self.location)
        for path in self.unused_folders():
            part = path.removeprefix(f"{self.location}/")
            folder.move(part, f"{RETIRED_MARKER}/{self._newest_number():010}/{part}")

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search. Relies on contiguous numbering."""
        latest, stride = 0, 1
        while self._index.has(_version_file_name(latest + stride)):
            latest, stride = latest + stride, stride * 2
        while stride := stride // 2:
            if self._index.has(_version_file_name(latest + stride)):
                latest += stride
        return latest


def is_own(part: str) -> bool:
    """Return whether ``part`` is managed by the table, not the full path of an attached file."""
    return part.startswith("data/")


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
