"""Small flows: the bronze -> silver circuits flow, ad-hoc CSV reads and a CSV-backed table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.session import run_dir
from lakeshift.sources.files import read_csv_untyped
from lakeshift.sources.tables import write_csv_table, write_table


def circuits_silver_rows(bronze: DataFrame, as_of: Column) -> DataFrame:
    """The circuit cleanup applied row by row: renamed, without url and lap length."""
    return bronze.select(
        "circuit_id", "circuit_ref", F.col("circuit_name").alias("name"), F.col("locality").alias("location"),
        "country", F.col("lat").alias("latitude"), F.col("lng").alias("longitude"), F.col("alt").alias("altitude"),
        "file_date", as_of.alias("ingestion_timestamp"),
    )


def bronze_silver(spark: SparkSession, raw: DataFrame, root: str, as_of: Column | None = None) -> DataFrame:
    """Copy raw rows into a bronze table, then derive silver from the bronze table."""
    as_of = as_of if as_of is not None else F.timestamp_seconds(F.lit(dt.datetime.now(dt.timezone.utc).timestamp()))
    write_table(raw, f"{root}/bronze/circuits")
    write_table(circuits_silver_rows(spark.read.parquet(f"{root}/bronze/circuits"), as_of), f"{root}/silver/circuits")
    return spark.read.parquet(f"{root}/silver/circuits")


def circuits_bronze_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze copy of every raw circuit row (repeats kept), and its silver table."""
    return bronze_silver(spark, spark.read.parquet(f"{sf_dir}/circuits.parquet"), run_dir(spark, "circuits_flow"))


def untyped_read(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV read with no schema: every column text, named by the header."""
    return read_csv_untyped(spark, path, header=True)


def employee_load(spark: SparkSession, csv_path: str, columns: Sequence[str], table: str, location: str) -> DataFrame:
    """Keep the named text columns of an employee CSV and save them as a new CSV-backed table."""
    df = read_csv_untyped(spark, csv_path).select(*columns)
    write_csv_table(df, table, location, mode="error")
    return spark.read.table(table)
