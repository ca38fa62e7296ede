"""Stored changes handed on by a stream: each once, from a given version."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from lakeshift.functions.columns import timestamp_date_text
from lakeshift.operators.merge import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION
from lakeshift.plans import snapshots
from lakeshift.session import run_dir
from lakeshift.sources.tables import path_exists, read_table, replace_partitions


@dataclass(frozen=True)
class ChangeStream:
    """Reads a change table from version ``start`` on; the checkpoint keeps what was taken.

    A run takes the versions written since the last one, each whole, and stops.  It should
    follow the writer's commit.  A version that is written again comes again, so ``take``
    should overwrite what it stores by version, or pass over versions that it has.
    """

    table: str
    schema: StructType
    checkpoint: str
    start: int = 0

    def run(self, spark: SparkSession, take: Callable[[DataFrame, int], None]) -> None:
        if path_exists(spark, self.table):
            (spark.readStream.schema(self.schema).parquet(self.table).where(F.col(COMMIT_VERSION) >= self.start)
             .writeStream.foreachBatch(take).option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start().awaitTermination())


def plain_number(value: Column) -> Column:
    """The shortest plain decimal of a number: 7, 45.2, 0.00001."""
    text = value.cast("string")
    mantissa, power = F.split_part(text, F.lit("E"), F.lit(1)), F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int")
    mantissa = F.regexp_replace(mantissa, r"\.0$", "")
    sign, digits = F.regexp_extract(mantissa, "^-?", 0), F.regexp_replace(mantissa, "[-.]", "")
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    fraction = F.substr(whole, power + 2)
    large = F.concat(F.substr(whole, F.lit(1), power + 1), F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power.isNull(), mantissa).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))


def _leaves(schema: StructType, names: Sequence[str]) -> list[tuple[str, str, bool]]:
    """Name, path and whether it is a number, for each column; fields of a struct stand for the struct."""
    found = []
    for name in names:
        kind = schema[name].dataType
        inner = [(f.name, f"{name}.{f.name}", f.dataType) for f in kind] if isinstance(kind, StructType) else [(name, name, kind)]
        found += [(leaf, path, isinstance(t, NumericType)) for leaf, path, t in inner]
    return found


def field_changes(changes: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """One row for each field that a version changed, old value beside new, as text.

    A new or vanished record is one row with an empty ``column_name``.  Returns ``file_date``,
    ``record_id``, ``change`` (added, removed or changed), ``column_name``, ``old_value`` and ``new_value``.
    """
    row, kind = F.struct(*tracked), F.col(CHANGE_TYPE)
    sides = changes.groupBy(key, COMMIT_VERSION, COMMIT_TIMESTAMP).agg(
        F.first(F.when(kind.isin("delete", "update_preimage"), row), ignorenulls=True).alias("old"),
        F.first(F.when(kind.isin("insert", "update_postimage"), row), ignorenulls=True).alias("new"))

    def entry(change: str, name: str, old: Column, new: Column) -> Column:
        return F.struct(F.lit(change).alias("change"), F.lit(name).alias("column_name"),
                        old.alias("old_value"), new.alias("new_value"))

    none = F.lit(None).cast("string")
    entries = [F.when(F.col("old").isNull(), entry("added", "", none, none)),
               F.when(F.col("new").isNull(), entry("removed", "", none, none))]
    for name, path, number in _leaves(changes.schema, tracked):
        old, new = F.col(f"old.{path}"), F.col(f"new.{path}")
        text = [plain_number(v) if number else v.cast("string") for v in (old, new)]
        both = F.col("old").isNotNull() & F.col("new").isNotNull()
        entries.append(F.when(both & ~old.eqNullSafe(new), entry("changed", name, *text)))
    return sides.select(timestamp_date_text(COMMIT_TIMESTAMP).alias("file_date"), F.col(key).alias("record_id"),
                        F.inline(F.array_compact(F.array(*entries))))


def reference_data_changes(spark: SparkSession, sf_dir: str, dates: Sequence[str] = snapshots.DROPS) -> DataFrame:
    """Every field that a drop changed in circuits, constructors, drivers and races, for data stewards.

    Each drop's changes are stored by version, and a stream adds those not yet reported to
    the log.  The first drop only fills the tables, so reporting starts with the second.
    """
    root, logs = run_dir(spark, "reference_data_changes"), []
    for table, keys in snapshots.KEYS.items():
        dim = snapshots.read_dimension(spark, sf_dir, table)
        schema, log = snapshots.change_schema(dim, keys), f"{root}/log/{table}"
        tracked = snapshots.tracked_columns(dim.columns, keys, ["file_date"])
        stream = ChangeStream(f"{root}/changes/{table}", schema, f"{root}/checkpoints/{table}", start=1)

        def report(batch: DataFrame, _: int) -> None:
            replace_partitions(field_changes(batch, keys[0], tracked), log, ["file_date"])

        for version in range(len(dates)):
            snapshots.write_version(spark, dim, keys, stream.table, version, dates)
            stream.run(spark, report)
        empty = field_changes(spark.createDataFrame([], schema), keys[0], tracked)
        logs.append(read_table(spark, log, empty.schema).select(
            F.date_format("file_date", "yyyy-MM-dd").alias("file_date"), F.lit(table).alias("table_name"),
            "record_id", "change", "column_name", "old_value", "new_value"))
    return reduce(DataFrame.unionByName, logs)


def _log_sql(table: str, key: str, columns: Sequence[str]) -> str:
    """Field changes of one table between consecutive drops."""
    def text(side: str, c: str) -> str:
        return f"regexp_replace(CAST({side}.{c} AS VARCHAR), '\\.0$', '')" if c in (
            "lat", "lng", "track_length_mi") else f"CAST({side}.{c} AS VARCHAR)"

    pair = f"""(SELECT DISTINCT * FROM {table}) a JOIN drops d ON a.file_date = d.file_date
      JOIN (SELECT DISTINCT * FROM {table}) b ON b.file_date = d.before AND a.{key} = b.{key}"""
    changed = [f"""SELECT a.file_date, '{table}', a.{key}, 'changed', '{c.split(".")[-1]}', {text("b", c)}, {text("a", c)}
      FROM {pair} WHERE a.{c} IS DISTINCT FROM b.{c}""" for c in columns]
    added = f"""SELECT DISTINCT a.file_date, '{table}', a.{key}, 'added', '', NULL, NULL FROM {table} a JOIN drops d USING (file_date)
      WHERE d.before IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {table} b WHERE b.file_date = d.before AND b.{key} = a.{key})"""
    removed = f"""SELECT DISTINCT d.file_date, '{table}', b.{key}, 'removed', '', NULL, NULL FROM {table} b JOIN drops d ON b.file_date = d.before
      WHERE NOT EXISTS (SELECT 1 FROM {table} a WHERE a.file_date = d.file_date AND a.{key} = b.{key})"""
    return "\n UNION ALL ".join([*changed, added, removed])


_FIELDS = {
    "circuits": snapshots.CIRCUIT_COLUMNS, "constructors": snapshots.CONSTRUCTOR_COLUMNS, "races": snapshots.RACE_COLUMNS,
    "drivers": [c for c in snapshots.DRIVER_COLUMNS if c != "name_parts"] + ["name_parts.forename", "name_parts.surname"],
}
REFERENCE_DATA_CHANGES_SQL = f"""
WITH drops AS (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS before
               FROM (VALUES {", ".join(f"('{d}')" for d in snapshots.DROPS)}) v(file_date)),
log(file_date, table_name, record_id, change, column_name, old_value, new_value) AS (
 {" UNION ALL ".join(_log_sql(t, snapshots.KEYS[t][0], c) for t, c in _FIELDS.items())})
SELECT * FROM log"""
