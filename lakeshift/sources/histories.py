"""A stored type 2 history whose closed rows are written once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift.functions.columns import align_schema, timestamp_date_text
from lakeshift.sources.tables import path_exists, replace_partitions, write_table

_ENDED = "ended_on"
_APPLIED = "applied_through"


@dataclass(frozen=True)
class StoredHistory:
    """Open rows in one table, closed rows in another, filed by the UTC day on which they ended.

    A load reads and replaces the open rows and adds those that it closed, so it reads and
    writes as much as a snapshot holds, however long the history is: of the closed rows it
    reads only those of the days on which it closes some.  The number of the last load applied
    is a row of its own among the open ones, so both change at once.  Closed rows are stored
    first: a load that stops in between can simply run again.
    """

    path: str
    schema: StructType
    end: str
    partition_by: Sequence[str] = ()

    def _table(self, spark: SparkSession, part: str) -> DataFrame:
        path = f"{self.path}/{part}"
        schema = StructType([*self.schema.fields]).add(*((_APPLIED, "long") if part == "open" else (_ENDED, "string")))
        df = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
        return df.select(*schema.names)

    def create(self, spark: SparkSession) -> None:
        """Create a missing history empty."""
        if not path_exists(spark, f"{self.path}/open"):
            write_table(spark.createDataFrame([], self.schema), f"{self.path}/open", list(self.partition_by))

    def open_rows(self, spark: SparkSession) -> DataFrame:
        return self._table(spark, "open").where(F.col(_APPLIED).isNull()).drop(_APPLIED)

    def applied_through(self, spark: SparkSession) -> int | None:
        """The number of the last load applied, None before the first."""
        return self._table(spark, "open").agg(F.max(_APPLIED)).first()[0]

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every version, open and closed."""
        return self.open_rows(spark).unionByName(self._table(spark, "closed").drop(_ENDED))

    def save(self, spark: SparkSession, versions: DataFrame, number: int) -> None:
        """Store what load ``number`` made of the open rows: those still or newly open, and those it closed."""
        versions = align_schema(versions, self.schema).checkpoint()
        ended = versions.where(F.col(self.end).isNotNull()).withColumn(_ENDED, timestamp_date_text(F.col(self.end)))
        days = [r[0] for r in ended.select(_ENDED).distinct().collect()]
        if days:
            same_days = self._table(spark, "closed").where(F.col(_ENDED).isin(days))
            closed = same_days.unionByName(ended).distinct().checkpoint()
            replace_partitions(closed, f"{self.path}/closed", [_ENDED, *self.partition_by])
        mark = align_schema(spark.range(1).select(F.lit(number).cast("long").alias(_APPLIED)),
                            StructType([*self.schema.fields]).add(_APPLIED, "long"))
        still_open = versions.where(F.col(self.end).isNull()).withColumn(_APPLIED, F.lit(None).cast("long"))
        write_table(still_open.unionByName(mark), f"{self.path}/open", list(self.partition_by))
