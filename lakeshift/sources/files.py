"""Raw file readers with declared schemas.

A declared schema binds CSV columns by position (even with a header) and JSON
fields by name.  Fields that do not parse become NULL and the rest of the row
survives.  Text keeps its leading and trailing spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Layout of dated raw drops: one folder per batch date holding one entry per feed.
DATED_LAYOUT = "{root}/{file_date}/{feed}"

#: Spark's writer quotes empty text and leaves NULL blank; with a null mark that no text
#: holds, both come back as they were.
_CSV_TEXT_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\x01"}


def dated_path(root: str, file_date: str, feed: str, layout: str = DATED_LAYOUT) -> str:
    """Path of one feed in the drop for ``file_date``."""
    return layout.format(root=root.rstrip("/"), file_date=file_date, feed=feed)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    recursive: bool = False,
) -> DataFrame:
    """Read a CSV file or a folder of CSV parts against a declared schema."""
    reader = spark.read.schema(schema).option("header", header).options(**_CSV_TEXT_OPTIONS)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(path)


def read_csv_untyped(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read CSV without a schema: every column is text, named by the header or ``_c0...``."""
    return spark.read.option("header", header).options(**_CSV_TEXT_OPTIONS).csv(path)


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    multiline: bool = False,
    recursive: bool = False,
) -> DataFrame:
    """Read JSON lines, or multi-line JSON documents (one object or array per file)."""
    reader = spark.read.schema(schema).option("multiLine", multiline)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.json(path)


@contextmanager
def few_listing_tasks(spark: SparkSession, tasks: int = 32) -> Iterator[None]:
    """Streams that run inside list their folders in a few tasks; by default each folder or file gets one of its own."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(tasks))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def stream_csv(spark: SparkSession, folder: str, schema: StructType | str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream that picks up each new header CSV file under ``folder`` once.

    Files may sit in nested folders; their names carry no partition columns.
    ``max_files_per_trigger`` caps the files of one micro-batch.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .options(**_CSV_TEXT_OPTIONS)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)
