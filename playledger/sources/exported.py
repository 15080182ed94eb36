"""Plain-file export directories for external tools that do not read the version log."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from playledger.sources.folders import Folder
from playledger.sources.versions import RETIRED_MARKER, Step, Versions

_EXPORTED_FILE_PATTERN = re.compile(r"export-[0-9]{10}-[0-9a-f]{32}(?=-)")


class ExportFolder:
    """A directory whose only visible files are the exported data.

    Spark writes to a hidden staging directory, and the files are moved into place once the write
    is committed to the version log. A failure before the commit leaves the previous export intact.
    If a job fails while moving files, the next run completes the export.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._versions = Versions(spark, location)
        self._folder = Folder(spark, location)

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Replace the export with the output of ``write_fn``, moving old files to ``_retired``."""
        export_name = self._stage(write_fn, None)
        for filename in filter(_EXPORTED_FILE_PATTERN.match, self._folder.names()):
            self._folder.move(filename, f"{RETIRED_MARKER}/{filename}")
        self._deliver(export_name)

    def append(self, write_fn: Callable[[str], None], txn: Step) -> None:
        """Append an increment idempotently, skipping the write if ``txn`` is already committed."""
        current_version = self._versions.current()
        for export_name in current_version.parts:
            self._deliver(export_name)
        if not current_version.includes(txn):
            self._deliver(self._stage(write_fn, txn))

    def path(self) -> str:
        """Return the export path, or raise if committed files are still in staging."""
        if any(map(self._staged_files, self._versions.current().parts)):
            raise RuntimeError(
                f"The export at {self._versions.location} is not complete yet."
            )
        return self._versions.location

    def _stage(self, write_fn: Callable[[str], None], txn: Step | None) -> str:
        base_version = self._versions.current()
        export_name = f"export-{base_version.number + 1:010}-{uuid.uuid4().hex}"
        write_fn(f"{self._versions.location}/_staging/{export_name}")
        self._versions.publish(base_version, [export_name], txn)
        return export_name

    def _staged_files(self, export_name: str) -> list[str]:
        return Folder(
            self._versions.spark, f"{self._versions.location}/_staging/{export_name}"
        ).names()

    def _deliver(self, export_name: str) -> None:
        for filename in self._staged_files(export_name):
            self._folder.move(
                f"_staging/{export_name}/{filename}", f"{export_name}-{filename}"
            )
