"""Racing reports over the clean tables: lap charts, teammates, and results that found no match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def race_lap_chart(lap_times: DataFrame) -> DataFrame:
    """Running order, places gained and gaps after each lap of every race.

    A driver's time so far is known only while every lap from the first is timed; others
    take no place in the order.
    """
    driver = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    so_far = driver.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = F.when(F.col("lap") >= 1, F.col("milliseconds").cast("long"))
    elapsed = F.when((F.col("lap") >= 1) & (F.count(timed).over(so_far) == F.col("lap")), F.sum(timed).over(so_far))
    laps = lap_times.select("race_id", "driver_id", "lap", elapsed.alias("elapsed"))
    field = Window.partitionBy("race_id", "lap", F.col("elapsed").isNull()).orderBy("elapsed")
    known = F.col("elapsed").isNotNull()
    placed = laps.select(
        "*", F.when(known, F.rank().over(field)).alias("running_order"),
        (F.col("elapsed") - F.min("elapsed").over(field)).alias("gap_to_leader"),
        (F.col("elapsed") - F.max("elapsed").over(field.rangeBetween(Window.unboundedPreceding, -1))).alias("gap_ahead"))
    before = F.lag("running_order").over(driver)
    return placed.withColumn("places_gained", F.when(F.col("lap") > 1, before - F.col("running_order")))


def teammate_comparison(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Teammates compared over each season in qualifying, races and points.

    ``races`` holds the snapshots of all drops; a race's season is that of the latest one with it.
    """
    best = results.groupBy("race_id", "driver_id").agg(
        F.max_by(F.struct("constructor_id", "position", "points"), "result_id").alias("r")).select("race_id", "driver_id", "r.*")
    grid = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("qualified"))
    seasons = races.groupBy("race_id").agg(F.max(F.struct("file_date", "season"))["season"].alias("race_year"))
    entries = best.join(grid, ["race_id", "driver_id"], "left")
    mates = entries.withColumnsRenamed({"driver_id": "teammate_id", "position": "their_position", "points": "their_points",
                                        "qualified": "they_qualified"})
    pairs = entries.join(mates, ["race_id", "constructor_id"]).where("driver_id < teammate_id").join(seasons, "race_id", "left")

    def points(name: str) -> Column:
        return F.coalesce(F.sum(F.col(name).cast("long")), F.lit(0))

    return pairs.groupBy("race_year", "constructor_id", "driver_id", "teammate_id").agg(
        F.count("*").alias("races"), F.count_if(F.col("position") < F.col("their_position")).alias("finished_ahead"),
        F.count_if(F.col("position") > F.col("their_position")).alias("finished_behind"),
        F.count_if(F.col("qualified") < F.col("they_qualified")).alias("qualified_ahead"),
        F.count_if(F.col("qualified") > F.col("they_qualified")).alias("qualified_behind"),
        points("points").alias("points"), points("their_points").alias("teammate_points"))


def _lacking(results: DataFrame, drop: Column, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
             constructors: DataFrame) -> DataFrame:
    """Add what the snapshots of ``drop`` lack of each result: ``no_race``, ``no_circuit``, ``no_driver`` and ``no_team``."""
    found = results.withColumn("at", drop)
    for dim, key, name, more in ((races, "race_id", "race", ["circuit_id"]), (circuits, "circuit_id", "circuit", []),
                                 (drivers, "driver_id", "driver", []), (constructors, "constructor_id", "team", [])):
        known = dim.select(F.col("file_date").alias("at"), key, *more).distinct().withColumn(f"has_{name}", F.lit(True))
        found = found.join(known, ["at", key], "left").withColumn(f"no_{name}", F.col(f"has_{name}").isNull())
    return found.withColumn("no_circuit", F.when(~F.col("no_race"), F.col("no_circuit"))).select(
        *results.columns, "no_race", "no_circuit", "no_driver", "no_team")


def unmatched_results(results: DataFrame, race_results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                      constructors: DataFrame, latest: str) -> DataFrame:
    """Results that the joined table lacks or shows with old values, because their drop lacked a race, circuit, driver or team.

    The four dimensions hold the snapshots of all drops.  ``joins_now`` tells which results
    the snapshots of ``latest`` could complete.
    """
    dims, flags = (races, circuits, drivers, constructors), ["no_race", "no_circuit", "no_driver", "no_team"]
    lacks = F.col("no_race") | F.coalesce("no_circuit", F.lit(False)) | F.col("no_driver") | F.col("no_team")
    columns = ["result_id", "race_id", "driver_id", "constructor_id", "file_date"]
    lost = _lacking(results.select(*columns), F.col("file_date"), *dims).where(lacks)
    now = _lacking(lost.select(*columns), F.lit(latest), *dims).select("result_id", "race_id", (~lacks).alias("joins_now"))
    shown = race_results.select("result_id", "race_id", F.lit(True).alias("shown")).distinct()
    return lost.join(now, ["result_id", "race_id"]).join(shown, ["result_id", "race_id"], "left").select(
        *columns, *flags, F.coalesce("shown", F.lit(False)).alias("stale"), "joins_now")
