"""The racing batch pipeline: dated raw drops -> clean tables -> presentation tables.

Each drop (a ``file_date`` folder) carries full snapshots of circuits, races,
constructors and drivers, and fact feeds of results, pit stops, lap times and
qualifying.  :func:`load_drop` takes one drop through every table:

* dimension snapshots replace their clean tables (distinct rows, renamed);
* facts are deduplicated and upserted on their keys, rewriting only the hash
  buckets their keys touch;
* ``race_results`` joins the drop's results to its dimensions and is upserted;
* ``calculated_race_results`` scores the drop's top-ten finishes and merges
  only the result columns;
* standings recompute every season the drop touched, from all results of that
  season, and replace those seasons whole.

Running the drops in date order, rerunning a drop, or starting again from an
empty warehouse all give the same tables (apart from load timestamps).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakeshift.functions.columns import parse_timestamp, position_points, struct_concat_name, timestamp_date_text, utc_midnight
from lakeshift.operators.analytics import dominance, dominance_by_eras, ranked_dominance, standings, yearly_trend
from lakeshift.operators.dedup import DuplicateKeyError, drop_null_keys, keep_greatest
from lakeshift.operators.history import apply_changes
from lakeshift.plans import sqltext
from lakeshift.plans.snapshots import apply_snapshot, snapshot
from lakeshift.session import at_once, run_dir
from lakeshift.operators.merge import (
    BUCKET,
    range_bucket,
    read_merged,
    refresh_groups,
    upsert,
    upsert_columns,
)
from lakeshift.sources.files import DATED_LAYOUT, dated_path, read_csv, read_json
from lakeshift.sources.histories import StoredHistory
from lakeshift.sources.tables import replace_partitions, table_exists, write_table

#: The dated drops of the racing feeds, in load order.
DROPS = ("2021-03-21", "2021-03-28", "2021-04-18")
#: The drop loaded when no date is given to a single-feed load.
DEFAULT_DROP = "2021-03-21"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_S, _I, _L, _D, _DT = StringType(), IntegerType(), LongType(), DoubleType(), DateType()

#: Declared schemas of the raw feeds, in file column order (CSV binds by position).
CIRCUITS_SCHEMA = _schema(
    ("circuit_id", _L), ("circuit_ref", _S), ("circuit_name", _S), ("locality", _S), ("country", _S),
    ("lat", _D), ("lng", _D), ("alt", _I), ("url", _S), ("track_length_mi", _D),
)
RACES_SCHEMA = _schema(
    ("race_id", _L), ("season", _I), ("round_no", _I), ("circuit_id", _L), ("race_name", _S),
    ("race_date", _DT), ("start_time", _S), ("url", _S),
)
CONSTRUCTORS_SCHEMA = _schema(
    ("constructor_id", _L), ("constructor_ref", _S), ("team_name", _S), ("nationality", _S), ("url", _S),
)
DRIVERS_SCHEMA = _schema(
    ("driver_id", _L), ("driver_ref", _S), ("driver_code", _S), ("car_number", _I),
    ("name_parts", _schema(("forename", _S), ("surname", _S))), ("dob", _DT), ("nationality", _S), ("url", _S),
)
RESULTS_SCHEMA = _schema(
    ("result_id", _L), ("race_id", _L), ("driver_id", _L), ("constructor_id", _L), ("car_number", _I),
    ("grid", _I), ("finish_position", _I), ("position_text", _S), ("position_order", _I), ("points", _I),
    ("laps", _I), ("race_time", _S), ("milliseconds", _I), ("fastest_lap", _I), ("fastest_lap_rank", _I),
    ("fastest_lap_time", _S), ("fastest_lap_speed", _D), ("status_id", _I),
)
PIT_STOPS_SCHEMA = _schema(
    ("race_id", _L), ("driver_id", _L), ("stop", _I), ("lap", _I), ("local_time", _S), ("duration", _S),
    ("milliseconds", _I),
)
LAP_TIMES_SCHEMA = _schema(
    ("race_id", _L), ("driver_id", _L), ("lap", _I), ("lap_position", _I), ("lap_time", _S), ("milliseconds", _I),
)
QUALIFYING_SCHEMA = _schema(
    ("qualify_id", _L), ("race_id", _L), ("driver_id", _L), ("constructor_id", _L), ("car_number", _I),
    ("qual_position", _I), ("q1", _S), ("q2", _S), ("q3", _S),
)

#: Feed entry names inside a drop.
FEEDS = {
    "circuits": "circuits.csv",
    "races": "races.csv",
    "constructors": "constructors.json",
    "drivers": "drivers.json",
    "results": "results.json",
    "pit_stops": "pit_stops.json",
    "lap_times": "lap_times",
    "qualifying": "qualifying",
}
CLEAN_TABLES = tuple(FEEDS)
#: Fact tables that no presentation table reads; a load may leave them out.
TIMING_TABLES = ("pit_stops", "lap_times", "qualifying")
PRESENTATION_TABLES = ("race_results", "calculated_race_results", "driver_standings", "constructor_standings")
#: What the load audit counts.
AUDIT_COUNTS = ("delivered", "null_key", "distinct_rows", "written", "stored")
#: Column order of the standings tables (stored partitioned by season, which moves it last).
STANDINGS_COLUMNS = {
    "driver_standings": ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"],
    "constructor_standings": ["race_year", "team", "total_points", "wins", "rank"],
}


# ---------------------------------------------------------------- clean rows


def clean_circuits(raw: DataFrame, as_of: Column) -> DataFrame:
    """Distinct circuit rows, renamed, without url and lap length, stamped."""
    return raw.distinct().select(
        "circuit_id", "circuit_ref", F.col("circuit_name").alias("name"), F.col("locality").alias("location"),
        "country", F.col("lat").alias("latitude"), F.col("lng").alias("longitude"), F.col("alt").alias("altitude"),
        as_of.alias("ingestion_timestamp"),
    )


def clean_races(raw: DataFrame, as_of: Column) -> DataFrame:
    """Distinct races with date and start time joined into one UTC timestamp."""
    return raw.distinct().select(
        "race_id", F.col("season").alias("year"), F.col("round_no").alias("round"), "circuit_id",
        F.col("race_name").alias("name"), parse_timestamp("race_date", "start_time").alias("race_timestamp"),
        as_of.alias("ingestion_timestamp"),
    )


def clean_constructors(raw: DataFrame, as_of: Column) -> DataFrame:
    """Distinct team rows, renamed, without url."""
    return raw.distinct().select(
        "constructor_id", "constructor_ref", F.col("team_name").alias("name"), "nationality",
        as_of.alias("ingestion_timestamp"),
    )


def clean_drivers(raw: DataFrame, as_of: Column) -> DataFrame:
    """Distinct driver rows with the nested name flattened to one text."""
    return raw.distinct().select(
        F.col("driver_code").alias("code"), F.col("dob").alias("date_of_birth"), "driver_id",
        struct_concat_name("name_parts").alias("name"), "nationality", F.col("car_number").alias("number"),
        as_of.alias("ingestion_timestamp"),
    )


def _renamed_results() -> list[Column]:
    return [
        F.col("result_id"), F.col("race_id"), F.col("driver_id"), F.col("constructor_id"),
        F.col("car_number").alias("number"), F.col("grid"), F.col("finish_position").alias("position"),
        F.col("position_text"), F.col("position_order"), F.col("points"), F.col("laps"),
        F.col("race_time").alias("time"), F.col("milliseconds"), F.col("fastest_lap"),
        F.col("fastest_lap_rank").alias("rank"), F.col("fastest_lap_time"), F.col("fastest_lap_speed"),
    ]


def clean_results(raw: DataFrame, file_date: str, as_of: Column) -> DataFrame:
    """One row per race and driver (the highest ``result_id``), renamed and stamped."""
    best = keep_greatest(raw, ["race_id", "driver_id"], ["result_id"])
    return best.select(*_renamed_results(), F.lit(file_date).alias("file_date"), as_of.alias("ingestion_timestamp"))


def clean_pit_stops(raw: DataFrame, as_of: Column) -> DataFrame:
    """Distinct pit stops, ``local_time`` renamed to ``time``, stamped."""
    return raw.select(
        "race_id", "driver_id", "stop", "lap", F.col("local_time").alias("time"), "duration", "milliseconds",
    ).distinct().withColumn("ingestion_timestamp", as_of)


def clean_lap_times(raw: DataFrame, as_of: Column) -> DataFrame:
    """Distinct laps, running order and lap time renamed, stamped."""
    return raw.select(
        "race_id", "driver_id", "lap", F.col("lap_position").alias("position"), F.col("lap_time").alias("time"),
        "milliseconds",
    ).distinct().withColumn("ingestion_timestamp", as_of)


def clean_qualifying(raw: DataFrame, as_of: Column) -> DataFrame:
    """One row per ``qualify_id``, the greatest by its other columns; session times stay text exactly as delivered."""
    rows = raw.select(
        "qualify_id", "race_id", "driver_id", "constructor_id", F.col("car_number").alias("number"),
        F.col("qual_position").alias("position"), "q1", "q2", "q3",
    )
    return keep_greatest(rows, ["qualify_id"], []).withColumn("ingestion_timestamp", as_of)


# ------------------------------------------------------------- presentation


def race_results_rows(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                      constructors: DataFrame) -> DataFrame:
    """Results joined to race, circuit, driver and team; unmatched rows drop out.

    Written fact-first; the dimensions are small and Spark picks the join
    strategy from their measured size.
    """
    r = results.alias("res")
    return (
        r.join(races.alias("ra"), F.col("res.race_id") == F.col("ra.race_id"))
        .join(circuits.alias("ci"), F.col("ra.circuit_id") == F.col("ci.circuit_id"))
        .join(drivers.alias("dr"), F.col("res.driver_id") == F.col("dr.driver_id"))
        .join(constructors.alias("co"), F.col("res.constructor_id") == F.col("co.constructor_id"))
        .select(
            F.col("ra.year").alias("race_year"), F.col("ra.name").alias("race_name"),
            timestamp_date_text(F.col("ra.race_timestamp")).alias("race_date"),
            F.col("ci.name").alias("circuit_name"), F.col("dr.name").alias("driver_name"),
            F.col("dr.number").alias("driver_number"), F.col("dr.nationality").alias("driver_nationality"),
            F.col("co.name").alias("team"), F.col("res.grid"), F.col("res.fastest_lap"),
            F.col("res.time").alias("race_time"), F.col("res.position"), F.col("res.points"),
            F.col("res.result_id"), F.col("res.race_id"), F.col("res.file_date"),
        )
    )


def calculated_rows(results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame) -> DataFrame:
    """Top-ten finishes scored era-neutrally (``11 - position``)."""
    r = results.where(F.col("position") <= 10).alias("res")
    return (
        r.join(drivers.alias("dr"), F.col("res.driver_id") == F.col("dr.driver_id"))
        .join(constructors.alias("co"), F.col("res.constructor_id") == F.col("co.constructor_id"))
        .join(races.alias("ra"), F.col("res.race_id") == F.col("ra.race_id"))
        .select(
            F.col("ra.year").alias("race_year"), F.col("co.name").alias("team_name"), F.col("res.driver_id"),
            F.col("dr.name").alias("driver_name"), F.col("res.race_id"), F.col("res.position"),
            F.col("res.points"), position_points(F.col("res.position")).alias("calculated_points"),
            F.col("res.file_date"),
        )
    )


def driver_standings_rows(race_results: DataFrame) -> DataFrame:
    """Season standings per driver name and nationality."""
    return standings(race_results, ["driver_name", "driver_nationality"]).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"
    )


def constructor_standings_rows(race_results: DataFrame) -> DataFrame:
    """Season standings per team."""
    return standings(race_results, ["team"]).select("race_year", "team", "total_points", "wins", "rank")


# ----------------------------------------------------------------- reports


def dominant_drivers(calc: DataFrame, min_rows: int = 50) -> DataFrame:
    return dominance(calc, "driver_name", min_rows).orderBy(F.col("avg_points").desc())


def dominant_teams(calc: DataFrame, min_rows: int = 100) -> DataFrame:
    return dominance(calc, "team_name", min_rows).orderBy(F.col("avg_points").desc())


#: Eras of the driver report and of the team report (the team eras overlap in 2011).
DRIVER_ERAS = ((2011, 2020), (2001, 2010))
TEAM_ERAS = ((2011, 2020), (2001, 2011))


def dominant_drivers_by_era(calc: DataFrame, min_rows: int = 50) -> DataFrame:
    return dominance_by_eras(calc, "driver_name", min_rows, DRIVER_ERAS)


def dominant_teams_by_era(calc: DataFrame, min_rows: int = 100) -> DataFrame:
    return dominance_by_eras(calc, "team_name", min_rows, TEAM_ERAS)


def ranked_drivers(calc: DataFrame, min_rows: int = 50) -> DataFrame:
    return ranked_dominance(calc, "driver_name", min_rows, "driver_rank").orderBy("driver_rank")


def ranked_teams(calc: DataFrame, min_rows: int = 100) -> DataFrame:
    return ranked_dominance(calc, "team_name", min_rows, "team_rank").orderBy("team_rank")


def top_drivers_by_year(calc: DataFrame, min_rows: int = 50, top_k: int = 10) -> DataFrame:
    return yearly_trend(calc, "driver_name", min_rows, top_k).orderBy("race_year", F.col("avg_points").desc())


def top_teams_by_year(calc: DataFrame, min_rows: int = 100, top_k: int = 5) -> DataFrame:
    return yearly_trend(calc, "team_name", min_rows, top_k).orderBy("race_year", F.col("avg_points").desc())


#: The dominance report as SQL over a view of the scored finishes, with named parameters.
DOMINANCE_REPORT_SQL = """
SELECT {entity}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM {view}
WHERE race_year BETWEEN :first_year AND :last_year
GROUP BY {entity}
HAVING count(*) >= :min_rows
ORDER BY avg_points DESC"""


def dominance_report_sql(spark: SparkSession, calc: DataFrame, entity: str, min_rows: int,
                         years: tuple[int, int] = (0, 9999), view: str = "calculated_race_results",
                         global_view: bool = False) -> DataFrame:
    """The dominance report through a session (or global) temp view and parameterised SQL."""
    if entity not in ("driver_name", "team_name"):
        raise ValueError(f"unknown entity {entity}")
    if global_view:
        calc.createOrReplaceGlobalTempView(view)
        name = f"global_temp.{view}"
    else:
        calc.createOrReplaceTempView(view)
        name = view
    text = DOMINANCE_REPORT_SQL.format(entity=entity, view=name)
    return spark.sql(text, args={"min_rows": min_rows, "first_year": years[0], "last_year": years[1]})


#: The championship report over the published view.
CHAMPIONSHIP_REPORT_SQL = """
SELECT race_year, round, driver_name, driver_nationality, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year, round ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank,
       max(total_points) OVER (PARTITION BY race_year, round) - total_points AS points_behind
FROM {view}"""


def running_points(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's points and wins of the season after every round, from the driver's first round on.

    A race's round is the one of the latest ``races`` snapshot that has it.  An unknown round
    comes before all others.
    """
    rounds = races.groupBy("race_id").agg(F.max(F.struct("file_date", "round_no"))["round_no"].alias("round"))
    place = F.coalesce(F.col("round").cast("long"), F.lit(-(2**40)))
    driver = ["race_year", "driver_name", "driver_nationality"]
    scored = race_results.join(rounds, "race_id", "left").withColumn("place", place).groupBy(*driver, "round", "place").agg(
        F.sum(F.col("points").cast("long")).alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    by_round = Window.partitionBy(*driver).orderBy("place")
    so_far = by_round.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = scored.select(*driver, "place", F.sum("points").over(so_far).alias("total_points"),
                           F.sum("wins").over(so_far).alias("wins"), F.lead("place").over(by_round).alias("until"))
    # A driver's totals stand until the next round with a result of the driver.
    held = scored.select(F.col("race_year").alias("year"), "round", F.col("place").alias("at")).distinct()
    stands = F.col("race_year").eqNullSafe(F.col("year")) & (F.col("at") >= F.col("place")) & (
        F.col("until").isNull() | (F.col("at") < F.col("until")))
    return totals.join(held, stands).select("race_year", "round", "driver_name", "driver_nationality", "total_points", "wins")


def championship_progress(spark: SparkSession, race_results: DataFrame, races: DataFrame,
                          view: str = "championship_progress") -> DataFrame:
    """Championship table after every round, read by SQL from a view that other reports can use too."""
    running_points(race_results, races).createOrReplaceTempView(view)
    return spark.sql(CHAMPIONSHIP_REPORT_SQL.format(view=view))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per race and driver: pit stops made, total and longest stop time (ms)."""
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("total_pit_ms"),
        F.max("milliseconds").alias("longest_pit_ms"),
    )


def lap_time_pace(lap_times: DataFrame) -> DataFrame:
    """Per race and driver: laps timed, best, mean and median lap time (ms).

    One group is one driver's laps of one race, so the exact median sorts a
    bounded set of values.
    """
    ms = F.col("milliseconds")
    return lap_times.where(ms.isNotNull()).groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min(ms).alias("best_lap_ms"),
        F.avg(ms).alias("mean_lap_ms"),
        F.median(ms).alias("median_lap_ms"),
    )


def _milliseconds(time: str) -> Column:
    """A time of the form ``m:ss.mmm`` or ``mm:ss.mmm`` in milliseconds; NULL for any other text."""
    part = [F.regexp_extract(time, r"^(\d{1,2}):(\d\d)\.(\d{3})$", i).try_cast("int") for i in (1, 2, 3)]
    return part[0] * 60_000 + part[1] * 1_000 + part[2]


def fastest_lap_check(lap_times: DataFrame, results: DataFrame) -> DataFrame:
    """Per race, the fastest lap among the lap times against the one the results report.

    Ties go to the lowest lap and then driver.  ``agrees`` is NULL if one side is missing.
    """
    found = lap_times.where("milliseconds is not null").groupBy("race_id").agg(
        F.min(F.struct("milliseconds", "lap", "driver_id")).alias("found"))
    reported = results.withColumn("ms", _milliseconds("fastest_lap_time")).where("ms is not null").groupBy("race_id").agg(
        F.min(F.struct("ms", F.col("fastest_lap").isNull(), "fastest_lap", "driver_id")).alias("reported"))
    pairs = [("driver_id", "driver_id"), ("lap", "fastest_lap"), ("milliseconds", "ms")]
    same = [F.col(f"found.{a}").eqNullSafe(F.col(f"reported.{b}")) for a, b in pairs]
    both = F.col("found").isNotNull() & F.col("reported").isNotNull()
    return found.join(reported, "race_id", "full_outer").select(
        "race_id", F.col("found.driver_id").alias("lap_driver_id"), F.col("found.lap").alias("lap_number"),
        F.col("found.milliseconds").alias("lap_milliseconds"), F.col("reported.driver_id").alias("reported_driver_id"),
        F.col("reported.fastest_lap").alias("reported_lap"), F.col("reported.ms").alias("reported_milliseconds"),
        F.when(both, same[0] & same[1] & same[2]).alias("agrees"))


def qualifying_to_race(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Per race and driver: best qualifying time, gap to the fastest, grid, finish and places gained.

    A start from the pit lane (grid 0) gains no places.
    """
    best = F.least(*(F.coalesce(_milliseconds(q), F.lit(2**31 - 1)) for q in ("q1", "q2", "q3")))
    times = qualifying.where("race_id is not null and driver_id is not null").groupBy("race_id", "driver_id").agg(
        F.nullif(F.min(best), F.lit(2**31 - 1)).alias("best_milliseconds"))
    fastest = times.groupBy("race_id").agg(F.min("best_milliseconds").alias("fastest"))
    finish = results.groupBy("race_id", "driver_id").agg(F.max(F.struct("result_id", "grid", "position")).alias("result"))
    grid, position = F.col("result.grid"), F.col("result.position")
    return times.join(fastest, "race_id").join(finish, ["race_id", "driver_id"], "left").select(
        "race_id", "driver_id", "best_milliseconds", (F.col("best_milliseconds") - F.col("fastest")).alias("gap_milliseconds"),
        grid.alias("grid"), position.alias("position"), F.when(grid != 0, grid - position).alias("places_gained"))


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Per race, driver and stint: laps timed and mean lap time (ms).

    Stint ``n`` holds the laps after the driver's ``n``-th pit stop (a stop on
    lap L ends its stint with lap L).  Laps and stops are merged into one
    sequence per race and driver, and a running count of stops numbers the
    stints: a window over one driver's race, never a range join.
    """
    laps = lap_times.where(F.col("milliseconds").isNotNull()).select(
        "race_id", "driver_id", "lap", "milliseconds", F.lit(0).alias("_stop"))
    stops = pit_stops.where(F.col("lap").isNotNull()).select(
        "race_id", "driver_id", "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("_stop"))
    order = Window.partitionBy("race_id", "driver_id").orderBy("lap", "_stop").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    numbered = laps.unionByName(stops).withColumn("stint", F.sum("_stop").over(order).cast("int"))
    return numbered.where(F.col("_stop") == 0).groupBy("race_id", "driver_id", "stint").agg(
        F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_lap_ms"))


def row_counts(df: DataFrame, by: list[str] | None = None, name: str = "row_count") -> DataFrame:
    """Rows of a table, whole or per group (the load check after a merge)."""
    if not by:
        return df.agg(F.count(F.lit(1)).alias(name))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def seasons_touched(results: DataFrame, races: DataFrame) -> DataFrame:
    """Distinct (file_date, race_year) pairs: seasons each results drop touches.

    A result counts only through the races snapshot of its own drop.
    """
    return (
        results.select("file_date", "race_id")
        .join(races.select("file_date", "race_id", F.col("season").alias("race_year")), ["file_date", "race_id"])
        .select("file_date", "race_year")
        .distinct()
    )


# ---------------------------------------------------------------- pipeline


@dataclass
class LoadReport:
    """What one drop load did: rows dropped for a NULL key or a shared qualifying id, and tables that failed.

    ``result_partitions`` are those of the clean results that hold the drop; None if they weren't loaded.
    """

    file_date: str
    null_key_rows: dict[str, int] = field(default_factory=dict)
    passed_over: dict[str, int] = field(default_factory=dict)
    layers: tuple[str, ...] = ()
    errors: dict[str, str] = field(default_factory=dict)
    result_partitions: list[int] | None = None


class LoadError(RuntimeError):
    """One or more tables of a drop could not be loaded; the others were."""

    def __init__(self, report: LoadReport):
        super().__init__(f"drop {report.file_date}: " + "; ".join(f"{t}: {e}" for t, e in report.errors.items()))
        self.report = report


@dataclass(frozen=True)
class Warehouse:
    """Clean and presentation tables under one root folder.

    Race-keyed tables are partitioned by ranges of ``race_id`` and qualifying
    by ranges of ``qualify_id``: ids grow with time, so a drop adds new
    partitions and rewrites only the few old ones it corrects.  A full partition
    holds about 5 million laps or 80,000 results.
    """

    root: str
    races_per_partition: int = 4096
    qualify_ids_per_partition: int = 20 * 4096

    def bucket(self, table: str) -> Column:
        if table == "qualifying":
            return range_bucket("qualify_id", self.qualify_ids_per_partition)
        return range_bucket("race_id", self.races_per_partition)

    def clean(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/clean/{table}"

    def presentation(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/presentation/{table}"

    def read_clean(self, spark: SparkSession, table: str, partitions: list[int] | None = None) -> DataFrame:
        path = self.clean(table)
        return read_merged(spark, path, None if table_exists(spark, path) else _empty_clean(spark, table), partitions)

    def read_presentation(self, spark: SparkSession, table: str, partitions: list[int] | None = None) -> DataFrame:
        path = self.presentation(table)
        df = read_merged(spark, path, None if table_exists(spark, path) else _empty_presentation(spark, table), partitions)
        order = STANDINGS_COLUMNS.get(table)
        return df.select(*order) if order else df


_RAW_SCHEMAS = {
    "circuits": CIRCUITS_SCHEMA, "races": RACES_SCHEMA, "constructors": CONSTRUCTORS_SCHEMA,
    "drivers": DRIVERS_SCHEMA, "results": RESULTS_SCHEMA, "pit_stops": PIT_STOPS_SCHEMA,
    "lap_times": LAP_TIMES_SCHEMA, "qualifying": QUALIFYING_SCHEMA,
}


def _empty_clean(spark: SparkSession, table: str) -> DataFrame:
    """A clean table with no rows: the table's own row function over an empty feed."""
    # A range needs no Python worker, unlike an empty list of rows.
    raw = spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in _RAW_SCHEMAS[table]))
    no_time = F.lit(None).cast("timestamp")
    if table == "results":
        return clean_results(raw, "", no_time)
    cleaner = {
        "circuits": clean_circuits, "races": clean_races, "constructors": clean_constructors,
        "drivers": clean_drivers, "pit_stops": clean_pit_stops, "lap_times": clean_lap_times,
        "qualifying": clean_qualifying,
    }[table]
    return cleaner(raw, no_time)


def _empty_presentation(spark: SparkSession, table: str) -> DataFrame:
    """A presentation table with no rows, built by its row function over empty clean tables."""
    e = {t: _empty_clean(spark, t) for t in ("results", "races", "circuits", "drivers", "constructors")}
    rr = race_results_rows(e["results"], e["races"], e["circuits"], e["drivers"], e["constructors"])
    if table == "race_results":
        return rr
    if table == "calculated_race_results":
        return calculated_rows(e["results"], e["drivers"], e["constructors"], e["races"]).withColumns(
            {"created_date": F.lit(None).cast("timestamp"), "updated_date": F.lit(None).cast("timestamp")})
    if table == "driver_standings":
        return driver_standings_rows(rr)
    if table == "constructor_standings":
        return constructor_standings_rows(rr)
    return None


def _now() -> Column:
    return F.timestamp_seconds(F.lit(dt.datetime.now(dt.timezone.utc).timestamp()))


def _ensure_scored_results(spark: SparkSession, wh: Warehouse) -> None:
    """Create a missing table of scored finishes empty, with its columns and types."""
    path = wh.presentation("calculated_race_results")
    if not table_exists(spark, path):
        # An empty partitioned write leaves no file to hold the schema, so one partition is written by its path.
        write_table(_empty_presentation(spark, "calculated_race_results"), f"{path}/{BUCKET}=0")


def _start_afresh(spark: SparkSession, wh: Warehouse) -> None:
    """Empty every fact and presentation table, so that a table whose load fails keeps no old rows."""
    empty = [(_empty_clean(spark, t).withColumn(BUCKET, F.lit(0)), wh.clean(t), [BUCKET])
             for t in ("results", "pit_stops", "lap_times", "qualifying")]
    empty += [(_empty_presentation(spark, t).withColumn(BUCKET, F.lit(0)), wh.presentation(t), [BUCKET])
              for t in ("race_results", "calculated_race_results")]
    empty += [(_empty_presentation(spark, t), wh.presentation(t), ["race_year"])
              for t in ("driver_standings", "constructor_standings")]
    by_drop = _empty_presentation(spark, "driver_standings").withColumn("file_date", F.lit(""))
    empty.append((by_drop, wh.presentation("driver_standings_by_drop"), ["file_date"]))
    at_once(lambda table: write_table(*table), empty)


def _merge_fact(spark, wh: Warehouse, table: str, raw: DataFrame, cleaner, keys: list[str], report: LoadReport,
                full_refresh: bool) -> None:
    null_cond = F.lit(False)
    for k in keys:
        null_cond = null_cond | F.col(k).isNull()
    # Counted as delivered, before repeats collapse; an observed metric would be lost for an empty feed.
    report.null_key_rows[table] = raw.where(null_cond).count()
    kept = cleaner(drop_null_keys(raw, keys))
    if table == "qualifying":
        counts = drop_null_keys(raw, keys).distinct().agg(F.count("*") - F.count_distinct(*keys)).first()
        report.passed_over[table] = counts[0]
    if full_refresh:
        upsert(spark, kept, wh.clean(table), keys, bucket=wh.bucket(table), replace=True)
    else:
        upsert(spark, kept, wh.clean(table), keys, bucket=wh.bucket(table))


_DIMENSIONS = {
    "circuits": (CIRCUITS_SCHEMA, clean_circuits, "csv"),
    "races": (RACES_SCHEMA, clean_races, "csv"),
    "constructors": (CONSTRUCTORS_SCHEMA, clean_constructors, "json"),
    "drivers": (DRIVERS_SCHEMA, clean_drivers, "json"),
}


def ingest_dimension(spark: SparkSession, raw_root: str, wh: Warehouse, table: str,
                     file_date: str = DEFAULT_DROP, as_of: Column | None = None,
                     layout: str = DATED_LAYOUT) -> DataFrame:
    """Replace one clean dimension table with a drop's snapshot; returns the table."""
    schema, cleaner, fmt = _DIMENSIONS[table]
    path = dated_path(raw_root, file_date, FEEDS[table], layout)
    raw = read_csv(spark, path, schema) if fmt == "csv" else read_json(spark, path, schema)
    write_table(cleaner(raw, as_of if as_of is not None else _now()), wh.clean(table))
    return wh.read_clean(spark, table)


def circuits_sample(circuits: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` circuits with the lowest id (a small fixed sample for demonstrations)."""
    return circuits.orderBy("circuit_id").limit(n).drop("ingestion_timestamp")


def load_clean(spark: SparkSession, raw_root: str, wh: Warehouse, file_date: str, as_of: Column,
               full_refresh: bool = False, layout: str = DATED_LAYOUT, report: LoadReport | None = None,
               qualifying_multiline: bool = False, timing: Iterable[str] = TIMING_TABLES) -> LoadReport:
    """Load one drop into the eight clean tables, or leave out those of ``TIMING_TABLES`` that ``timing`` lacks.

    No clean table reads another, so they load side by side.
    """
    report = report or LoadReport(file_date)

    def path(feed: str) -> str:
        return dated_path(raw_root, file_date, FEEDS[feed], layout)

    if full_refresh:
        _start_afresh(spark, wh)

    def load_results() -> None:
        results = clean_results(drop_null_keys(read_json(spark, path("results"), RESULTS_SCHEMA),
                                               ["result_id", "race_id", "driver_id"]), file_date, as_of)
        report.result_partitions = upsert(spark, results, wh.clean("results"), ["result_id", "race_id"],
                                          bucket=wh.bucket("results"), replace=full_refresh)

    facts = {
        "pit_stops": (lambda: read_json(spark, path("pit_stops"), PIT_STOPS_SCHEMA, multiline=True, recursive=True),
                      clean_pit_stops, ["race_id", "driver_id", "stop"]),
        "lap_times": (lambda: read_csv(spark, path("lap_times"), LAP_TIMES_SCHEMA, header=False, recursive=True),
                      clean_lap_times, ["race_id", "driver_id", "lap"]),
        "qualifying": (lambda: read_json(spark, path("qualifying"), QUALIFYING_SCHEMA, multiline=qualifying_multiline,
                                         recursive=True), clean_qualifying, ["qualify_id"]),
    }
    # Each fact table loads on its own: a drop whose feed breaks its key promise
    # fails that table (reported, raised at the end of the drop), not the others.
    def load_fact(table: str) -> None:
        read, cleaner, keys = facts[table]
        try:
            _merge_fact(spark, wh, table, read(), lambda raw: cleaner(raw, as_of), keys, report, full_refresh)
        except DuplicateKeyError as e:
            report.errors[table] = str(e)

    loads = [load_results, *(partial(load_fact, t) for t in facts if t in timing),
             *(partial(ingest_dimension, spark, raw_root, wh, t, file_date, as_of, layout) for t in _DIMENSIONS)]
    at_once(lambda load: load(), loads)
    report.layers += ("clean",)
    return report


#: Columns that identify a row within a drop; a dimension keeps every distinct row.
_DROP_KEYS = {
    "results": ["race_id", "driver_id"], "pit_stops": ["race_id", "driver_id", "stop"],
    "lap_times": ["race_id", "driver_id", "lap"], "qualifying": ["qualify_id"],
}


def _read_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    schema = _RAW_SCHEMAS[table]
    if table in ("circuits", "races", "lap_times"):
        return read_csv(spark, path, schema, header=table != "lap_times", recursive=table == "lap_times")
    return read_json(spark, path, schema, multiline=table == "pit_stops", recursive=table in ("pit_stops", "qualifying"))


def audit_drop(spark: SparkSession, raw_root: str, wh: Warehouse, file_date: str, layout: str = DATED_LAYOUT,
               report: LoadReport | None = None) -> None:
    """Add a drop's row counts per clean table to the stored load audit; call it after the drop's clean load.

    Counts the rows delivered, those refused for a NULL key, the distinct others, the rows
    the load wrote and the rows stored after it.  A table that failed by the load's
    ``report`` wrote none.  Auditing a drop again replaces its counts.
    """
    zero, parts = F.lit(0).cast("long"), []
    for table, feed in FEEDS.items():
        raw = _read_feed(spark, dated_path(raw_root, file_date, feed, layout), table)
        keys = _DROP_KEYS.get(table, [])
        refused = F.lit(False)
        for k in keys:
            refused = refused | F.col(k).isNull()
        rows = raw.groupBy(*raw.columns).agg(F.count("*").alias("copies")).withColumn("refused", refused)
        distinct = F.count_if(~F.col("refused"))
        written = F.count_distinct(*keys) if keys else distinct
        if report and table in report.errors:
            written = zero
        parts.append(rows.agg(
            F.lit(table).alias("table_name"), F.coalesce(F.sum("copies"), zero).alias("delivered"),
            F.coalesce(F.sum(F.when(F.col("refused"), F.col("copies"))), zero).alias("null_key"),
            distinct.alias("distinct_rows"), written.alias("written"),
            zero.alias("stored")))
        parts.append(wh.read_clean(spark, table).agg(
            F.lit(table).alias("table_name"), *(zero.alias(c) for c in AUDIT_COUNTS[:-1]), F.count("*").alias("stored")))
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(*(F.sum(c).alias(c) for c in AUDIT_COUNTS))
    replace_partitions(counts.withColumn("file_date", F.lit(file_date)), wh.presentation("load_audit"), ["file_date"])


def load_audit(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The stored row counts of every audited drop and clean table."""
    return spark.read.parquet(wh.presentation("load_audit")).select(
        F.date_format("file_date", "yyyy-MM-dd").alias("file_date"), "table_name", *AUDIT_COUNTS)


def load_presentation(spark: SparkSession, wh: Warehouse, file_date: str, as_of: Column,
                      full_refresh: bool = False, report: LoadReport | None = None) -> LoadReport:
    """Refresh the four presentation tables from the drop's clean rows."""
    report = report or LoadReport(file_date)
    # Results and race results share their partitions, so both are read only where this drop has rows.
    touched_parts = report.result_partitions
    results = wh.read_clean(spark, "results", touched_parts).where(F.col("file_date") == file_date)
    races, circuits = wh.read_clean(spark, "races"), wh.read_clean(spark, "circuits")
    drivers, constructors = wh.read_clean(spark, "drivers"), wh.read_clean(spark, "constructors")

    batch = race_results_rows(results, races, circuits, drivers, constructors).persist(StorageLevel.MEMORY_AND_DISK)
    rr_path = wh.presentation("race_results")
    # Seasons this drop touches: its own, and those that its races were stored under before.
    stored = wh.read_presentation(spark, "race_results", touched_parts).join(batch.select("race_id"), "race_id", "left_semi")
    touched = [r[0] for r in batch.select("race_year").union(stored.select("race_year")).distinct().collect()]

    def refresh_standings(table: str) -> None:
        compute = {"driver_standings": driver_standings_rows, "constructor_standings": constructor_standings_rows}[table]
        refresh_groups(spark, wh.presentation(table), wh.read_presentation(spark, "race_results"), touched, "race_year", compute,
                       full=full_refresh)
        if table == "driver_standings":  # kept as they stand after this drop, one partition per drop
            by_drop = wh.read_presentation(spark, table).select(F.lit(file_date).alias("file_date"), "*")
            replace_partitions(by_drop, wh.presentation("driver_standings_by_drop"), ["file_date"])

    def load_race_results() -> None:
        upsert(spark, batch, rr_path, ["result_id", "race_id"], bucket=wh.bucket("race_results"), replace=full_refresh)
        batch.unpersist()
        at_once(refresh_standings, ["driver_standings", "constructor_standings"])

    def score_results() -> None:
        calc = calculated_rows(results, drivers, constructors, races)
        calc_path = wh.presentation("calculated_race_results")
        if full_refresh:
            first = calc.withColumns({"created_date": as_of, "updated_date": F.lit(None).cast("timestamp"),
                                      BUCKET: wh.bucket("calculated_race_results")})
            write_table(first, calc_path, [BUCKET])
        else:
            _ensure_scored_results(spark, wh)
            upsert_columns(spark, calc, calc_path, ["driver_id", "race_id"], ["position", "points", "calculated_points"],
                           as_of, batch_col="file_date", bucket=wh.bucket("calculated_race_results"))

    at_once(lambda load: load(), [load_race_results, score_results])
    report.layers += ("presentation",)
    return report


def load_drop(spark: SparkSession, raw_root: str, wh: Warehouse, file_date: str, as_of: Column | None = None,
              full_refresh: bool = False, layers: tuple[str, ...] = ("clean", "presentation"),
              layout: str = DATED_LAYOUT, raise_errors: bool = True, timing: Iterable[str] = TIMING_TABLES) -> LoadReport:
    """Take one dated drop through the clean and presentation tables.

    ``file_date`` is required.  ``full_refresh`` starts every table afresh from
    this drop instead of merging into what is stored (the first drop of a full
    reload).  ``layers`` can stop a run after the clean tables, and ``timing`` names
    the pit stop, lap and qualifying tables to load.
    """
    if not file_date:
        raise ValueError("file_date is required")
    as_of = as_of if as_of is not None else _now()
    report = LoadReport(file_date)
    if "clean" in layers:
        load_clean(spark, raw_root, wh, file_date, as_of, full_refresh, layout, report, timing=timing)
    if "presentation" in layers:
        load_presentation(spark, wh, file_date, as_of, full_refresh, report)
    if report.errors and raise_errors:
        raise LoadError(report)
    return report


def load_all(spark: SparkSession, raw_root: str, wh: Warehouse, drops=DROPS, full_refresh: bool = False,
             as_of_for=None, layout: str = DATED_LAYOUT) -> list[LoadReport]:
    """Load drops in date order; ``full_refresh`` starts from empty tables."""
    reports = []
    for i, d in enumerate(sorted(drops)):
        as_of = as_of_for(d) if as_of_for else None
        reports.append(load_drop(spark, raw_root, wh, d, as_of, full_refresh=full_refresh and i == 0, layout=layout))
    return reports


def standings_by_drop(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Driver standings as they stood after each drop, tagged with the drop date."""
    path = wh.presentation("driver_standings_by_drop")
    if table_exists(spark, path):
        df = spark.read.parquet(path)
    else:
        df = _empty_presentation(spark, "driver_standings").withColumn("file_date", F.lit(None).cast("string"))
    return df.select(F.col("file_date").cast("string").alias("file_date"), "race_year", "driver_name",
                     "driver_nationality", "total_points", "wins", "rank")


# ------------------------------------------------- queries over the tables


def seasons_touched_by_drop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seasons each dated results drop touches, through its own races snapshot."""
    results = spark.read.parquet(f"{sf_dir}/results.parquet")
    races = spark.read.parquet(f"{sf_dir}/races.parquet")
    return seasons_touched(results, races)


def results_versions(results: DataFrame) -> DataFrame:
    """Type 2 history of clean results across drops, keyed by result and race.

    Each drop contributes the rows its load would merge (one per race and
    driver, the highest ``result_id``), renamed as in the clean table.  A
    version opens at its drop date; an unchanged resend opens nothing and a
    key missing from a drop stays open.
    """
    best = keep_greatest(results, ["file_date", "race_id", "driver_id"], ["result_id"])
    renamed = best.select("file_date", *_renamed_results())
    tracked = [c for c in renamed.columns if c not in ("result_id", "race_id", "file_date")]
    return apply_changes(renamed, ["result_id", "race_id"], ["file_date"], tracked, F.to_date("file_date"))


def results_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 history of clean race results across the dated drops."""
    return results_versions(spark.read.parquet(f"{sf_dir}/results.parquet"))


#: The stored history of joined race results.
RACE_HISTORY_SCHEMA = _schema(
    ("race_year", _I), ("race_name", _S), ("race_date", _S), ("circuit_name", _S), ("driver_name", _S),
    ("driver_number", _I), ("driver_nationality", _S), ("team", _S), ("grid", _I), ("fastest_lap", _I), ("race_time", _S),
    ("position", _I), ("points", _I), ("result_id", _L), ("race_id", _L), ("start_at", TimestampType()),
    ("end_at", TimestampType()),
)


def results_as_of(results: DataFrame, file_date: str) -> DataFrame:
    """The clean results as they stand once the drops up to ``file_date`` are loaded."""
    delivered = drop_null_keys(results.where(F.col("file_date") <= file_date), ["result_id", "race_id", "driver_id"])
    best = keep_greatest(delivered, ["file_date", "race_id", "driver_id"], ["result_id"])
    return keep_greatest(best, ["result_id", "race_id"], ["file_date"]).select(*_renamed_results(), "file_date")


def race_results_history(spark: SparkSession, sf_dir: str, drops: Sequence[str] = DROPS) -> DataFrame:
    """Type 2 history of the joined race results, so that a corrected or renamed value can be traced.

    After each drop all results stored so far are joined to that drop's dimensions and
    compared with the open versions; a result whose race, circuit, driver or team has left is closed.
    """
    table = {t: spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("results", "races", "circuits", "drivers", "constructors")}
    history = StoredHistory(run_dir(spark, "race_results_history") + "/history", RACE_HISTORY_SCHEMA, "end_at", ["race_year"])
    history.create(spark)
    keys = ["result_id", "race_id"]
    tracked = [c for c in RACE_HISTORY_SCHEMA.names if c not in (*keys, "start_at", "end_at")]
    for d in drops:
        now = utc_midnight(d)
        dims = {t: clean(snapshot(table[t], d), now) for t, (_, clean, _) in _DIMENSIONS.items()}
        apply_snapshot(spark, history, race_results_rows(results_as_of(table["results"], d), **dims), keys, tracked, d)
    return history.rows(spark)


# ------------------------------------------------------------- oracle SQL
# DuckDB SQL over the racing tables stating the two table-level queries.

SEASONS_TOUCHED_BY_DROP_SQL = """
SELECT DISTINCT r.file_date, ra.season AS race_year
FROM results r JOIN races ra ON ra.file_date = r.file_date AND ra.race_id = r.race_id"""

_RESULT_TRACKED = ["driver_id", "constructor_id", "number", "grid", "position", "position_text", "position_order",
                   "points", "laps", "time", "milliseconds", "fastest_lap", "rank", "fastest_lap_time",
                   "fastest_lap_speed"]
_RESULT_ORDER = ", ".join(c + " DESC NULLS LAST" for c in [
    "result_id", "constructor_id", "car_number", "grid", "finish_position", "position_text", "position_order",
    "points", "laps", "race_time", "milliseconds", "fastest_lap", "fastest_lap_rank", "fastest_lap_time",
    "fastest_lap_speed", "status_id"])

RESULTS_HISTORY_SQL = sqltext.sequenced_versions(
    f"""SELECT file_date, result_id, race_id, driver_id, constructor_id, car_number AS number, grid,
               finish_position AS position, position_text, position_order, points, laps, race_time AS time,
               milliseconds, fastest_lap, fastest_lap_rank AS rank, fastest_lap_time, fastest_lap_speed
        FROM (SELECT DISTINCT * FROM results)
        QUALIFY row_number() OVER (PARTITION BY file_date, race_id, driver_id ORDER BY {_RESULT_ORDER}) = 1""",
    ["result_id", "race_id"], ["file_date"], _RESULT_TRACKED, "CAST(file_date AS DATE)")

_HISTORY_COLUMNS = [c for c in RACE_HISTORY_SCHEMA.names if c not in ("result_id", "race_id", "start_at", "end_at")]

RACE_RESULTS_HISTORY_SQL = sqltext.snapshot_versions(
    f"""(SELECT r.as_of AS file_date, ra.season AS race_year, ra.race_name,
               CASE WHEN regexp_full_match(ra.start_time, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                         AND try_strptime(ra.start_time, '%H:%M:%S') IS NOT NULL
                    THEN strftime(ra.race_date, '%Y-%m-%d') END AS race_date,
               ci.circuit_name, dr.name_parts.forename || ' ' || dr.name_parts.surname AS driver_name,
               dr.car_number AS driver_number, dr.nationality AS driver_nationality, co.team_name AS team, r.grid,
               r.fastest_lap, r.race_time, r.finish_position AS position, r.points, r.result_id, r.race_id
        FROM (SELECT d.as_of, b.*
              FROM (SELECT DISTINCT file_date AS as_of FROM results) d
              JOIN (SELECT DISTINCT * FROM results
                    QUALIFY row_number() OVER (PARTITION BY file_date, race_id, driver_id ORDER BY {_RESULT_ORDER}) = 1) b
                ON b.file_date <= d.as_of
              QUALIFY row_number() OVER (PARTITION BY d.as_of, b.result_id, b.race_id ORDER BY b.file_date DESC) = 1) r
        JOIN (SELECT DISTINCT * FROM races) ra ON ra.file_date = r.as_of AND ra.race_id = r.race_id
        JOIN (SELECT DISTINCT * FROM circuits) ci ON ci.file_date = r.as_of AND ci.circuit_id = ra.circuit_id
        JOIN (SELECT DISTINCT * FROM drivers) dr ON dr.file_date = r.as_of AND dr.driver_id = r.driver_id
        JOIN (SELECT DISTINCT * FROM constructors) co ON co.file_date = r.as_of AND co.constructor_id = r.constructor_id)""",
    ["result_id", "race_id"], _HISTORY_COLUMNS, "start_at", "end_at")
