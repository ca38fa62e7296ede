"""Path-addressed Parquet tables.

Plain Parquet has no atomic commit, so each table has one writer at a time.
Tables that are merged are partitioned so that a merge rewrites only the
partitions its keys touch (dynamic partition overwrite).  Spark stages the new
files and swaps them in at job commit, so a job that fails before its commit
leaves the table as it was.  One that dies during the commit can leave partitions
missing: load the drops again with ``full_refresh``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    if not path_exists(spark, path):
        return False
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a stored table; a missing table reads as empty when a schema is given."""
    if schema is not None and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def _by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by table partition, so that a task doesn't write a file to each; large partitions are split."""
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table with a full load (the input must not read ``path``)."""
    writer = (_by_partition(df, partition_by) if partition_by else df).write.mode("overwrite").option(
        "partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table with rows that may be computed from the table itself.

    The rows are checkpointed to the shared checkpoint folder first, which cuts
    their lineage to the old files before those are replaced.
    """
    write_table(df.checkpoint(eager=True), path, partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], one: bool = False) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay.

    With ``one``, all rows lie in one partition and are written as they are dealt out.
    """
    (
        (df if one else _by_partition(df, partition_by)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_csv_table(df: DataFrame, name: str, path: str, mode: str = "error") -> None:
    """Save a CSV-backed catalog table at ``path``; by default it must not exist yet."""
    (
        df.write.format("csv")
        .mode(mode)
        .option("header", True)
        .option("path", path)
        .saveAsTable(name)
    )


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    path: str,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Create a missing Parquet table (and its database) empty, with schema and metadata.

    ``options`` are those of its reads and writes.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    given = f" OPTIONS ({', '.join(f"'{k}' = '{v}'" for k, v in options.items())})" if options else ""
    text = f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{given}{parts} LOCATION '{path}'"
    if comment:
        text += " COMMENT '" + comment.replace("'", "\\'") + "'"
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        text += f" TBLPROPERTIES ({props})"
    spark.sql(text)
