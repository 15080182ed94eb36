"""Task-level file I/O for formats that have no Spark writer.

Each task attempt writes to unique file names and reports them as rows. Spark commits these rows as
the *manifest*, and readers open only the files it lists. Uncommitted output from failed or
speculative attempts is therefore never read.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from playledger.sources.folders import Folder

_BUFFER_BYTES = 1 << 20


def get_attempt_file_name() -> str:
    """Return a file name unique to the current task attempt. Names sort by partition id."""
    context = TaskContext.get()
    return f"part-{context.partitionId():08}-{context.taskAttemptId()}"


def create_file(location: str, file_name: str) -> pa.NativeFile:
    filesystem, directory = _resolve_filesystem(location)
    filesystem.create_dir(directory)
    return filesystem.open_output_stream(
        f"{directory}/{file_name}", compression=None, buffer_size=_BUFFER_BYTES
    )


def open_file(path: str) -> pa.NativeFile:
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


def commit_manifest(manifest: DataFrame, location: str) -> None:
    """Write the manifest, triggering the tasks that produce its files.

    ``manifest`` must have a ``file`` column, and ``location`` must not already be in use.
    """
    manifest.write.parquet(f"{location}/manifest")


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest and add the full ``path`` of each file."""
    path_prefix = lit(f"{Folder(spark, location).full_name()}/")
    return spark.read.parquet(f"{location}/manifest").withColumn(
        "path", concat(path_prefix, "file")
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing, whose tiny rows Spark would otherwise keep in one partition."""
    return files.repartition(
        int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location, which is not URL-encoded, to an Arrow filesystem and path."""
    root_uri, path = re.fullmatch(
        r"([a-z][a-z0-9]*:(?://[^/]*)?)?(.*)", location, re.DOTALL
    ).groups()
    filesystem, root_path = fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", root_uri or "file:") + "/"
    )
    return filesystem, root_path.rstrip("/") + path
