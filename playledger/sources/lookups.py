"""Read and write CSV lookup tables. Values round-trip, except that empty strings become null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playledger.sources.exported import ExportFolder

# Standard CSV: quotes are escaped by doubling, with no other escape character. An explicit line
# separator stops Spark from auto-detecting it and normalizing line breaks inside values to match.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Multiline CSV files are not splittable, so read parallelism is limited by the number of files.
ROWS_PER_FILE = 500_000


def write_lookup(df: DataFrame, location: str) -> None:
    """Overwrite the lookup table at ``location``. Every file includes a header row."""
    writer = df.write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    ExportFolder(df.sparkSession, location).replace(writer.csv)


def read_lookup(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a lookup table or plain CSV files. A header mismatch or malformed value fails the job."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(ExportFolder(spark, location).path())
