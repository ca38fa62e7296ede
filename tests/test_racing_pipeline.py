"""The racing pipeline on two tiny hand-written drops (made up for the test)."""

import json
import os
import threading

from lakeshift.functions.columns import utc_midnight
from lakeshift.plans import racing


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def _drop(root, day, results, pit_stops, laps):
    base = f"{root}/{day}"
    _write(f"{base}/circuits.csv", "id,ref,name,loc,country,lat,lng,alt,url,mi\n1,c1,Ring ,Town,Land,1.5,2.5,10,u,3.1\n")
    _write(f"{base}/races.csv", "id,year,round,circuit,name,date,time,url\n"
                                "10,2020,1,1,First GP,2020-03-01,13:00:00,u\n11,2020,2,1,Second GP,2020-04-01,\\N,u\n")
    _write(f"{base}/constructors.json", json.dumps({"constructor_id": 5, "constructor_ref": "t", "team_name": "Team"}))
    _write(f"{base}/drivers.json", "\n".join(json.dumps(d) for d in [
        {"driver_id": 7, "driver_code": "\\N", "name_parts": {"forename": "Ann", "surname": "Lee "}},
        {"driver_id": 8, "name_parts": {"forename": None, "surname": "Roe"}}]))
    _write(f"{base}/results.json", "\n".join(json.dumps(r) for r in results))
    _write(f"{base}/pit_stops.json/part-0.json", json.dumps(pit_stops, indent=2))
    _write(f"{base}/lap_times/part-0.csv", "".join(f"{r},{d},{lap},1,1:30.000,90000\n" for r, d, lap in laps))
    _write(f"{base}/qualifying/part-0.json", "")


def _result(result_id, race, driver, position, points):
    return {"result_id": result_id, "race_id": race, "driver_id": driver, "constructor_id": 5,
            "finish_position": position, "points": points}


def test_two_drops(spark, workdir):
    raw, wh = f"{workdir}/raw", racing.Warehouse(f"{workdir}/wh")
    _drop(raw, "2021-03-21", [_result(1, 10, 7, 1, 25), _result(2, 10, 8, 2, 18), _result(3, 10, 8, 3, 15)], [], [])
    _drop(raw, "2021-03-28", [_result(1, 10, 7, 2, 18), _result(4, 11, 7, 1, 25)],
          [{"race_id": 11, "driver_id": 7, "stop": 1, "lap": 20, "milliseconds": 23000}], [(11, 7, 1), (11, 7, 2)])
    racing.load_drop(spark, raw, wh, "2021-03-21", utc_midnight("2021-03-21"))
    assert wh.read_clean(spark, "pit_stops").count() == 0
    assert wh.read_clean(spark, "lap_times").count() == 0
    racing.load_drop(spark, raw, wh, "2021-03-28", utc_midnight("2021-03-28"))

    results = {r["result_id"]: r for r in wh.read_clean(spark, "results").collect()}
    assert sorted(results) == [1, 3, 4] and results[1]["position"] == 2 and results[1]["file_date"] == "2021-03-28"
    assert wh.read_clean(spark, "pit_stops").count() == 1 and wh.read_clean(spark, "lap_times").count() == 2
    drivers = {r["driver_id"]: r["name"] for r in wh.read_clean(spark, "drivers").collect()}
    assert drivers == {7: "Ann Lee ", 8: None}

    rr = {r["result_id"]: r for r in wh.read_presentation(spark, "race_results").collect()}
    assert rr[4]["race_date"] is None and rr[1]["race_date"] == "2020-03-01" and rr[1]["circuit_name"] == "Ring "
    calc = {(r["driver_id"], r["race_id"]): r for r in wh.read_presentation(spark, "calculated_race_results").collect()}
    assert calc[(7, 10)]["calculated_points"] == 9 and calc[(7, 10)]["updated_date"] is not None
    assert calc[(7, 11)]["updated_date"] is None
    standings = {r["team"]: (r["total_points"], r["wins"], r["rank"])
                 for r in wh.read_presentation(spark, "constructor_standings").collect()}
    assert standings == {"Team": (18 + 15 + 25, 1, 1)}
    by_drop = racing.standings_by_drop(spark, wh)
    assert sorted(r[0] for r in by_drop.select("file_date").distinct().collect()) == ["2021-03-21", "2021-03-28"]
    assert racing.standings_by_drop(spark, racing.Warehouse(f"{workdir}/empty")).count() == 0


def test_an_empty_first_drop_leaves_typed_tables_and_an_audit(spark, workdir):
    raw, wh = f"{workdir}/raw", racing.Warehouse(f"{workdir}/wh")
    _drop(raw, "2021-03-21", [], [], [])
    _drop(raw, "2021-03-28", [_result(1, 10, 7, 1, 25), _result(1, 10, 7, 1, 25), _result(2, 10, 7, 2, 18)], [],
          [(10, 7, 1), (10, 7, 1), (10, "", 2), (10, "", 2)])
    for day in ("2021-03-21", "2021-03-28"):
        racing.load_drop(spark, raw, wh, day, utc_midnight(day))
        racing.audit_drop(spark, raw, wh, day)
        if day == "2021-03-21":
            stored = spark.read.parquet(wh.presentation("calculated_race_results"))
            assert stored.count() == 0 and dict(stored.dtypes)["updated_date"] == "timestamp"
    counts = {(r.file_date, r.table_name): tuple(r)[2:] for r in racing.load_audit(spark, wh).collect()}
    assert len(counts) == 16 and counts["2021-03-21", "results"] == (0, 0, 0, 0, 0)
    assert counts["2021-03-28", "results"] == (3, 0, 2, 1, 1)
    assert counts["2021-03-28", "lap_times"] == (4, 2, 1, 1, 1)
    assert counts["2021-03-28", "races"] == (2, 0, 2, 2, 2)


def test_a_refused_feed_writes_nothing(spark, workdir):
    raw, wh = f"{workdir}/raw", racing.Warehouse(f"{workdir}/wh")
    stop = {"race_id": 10, "driver_id": 7, "stop": 1, "lap": 20}
    _drop(raw, "2021-03-21", [_result(1, 10, 7, 1, 25)], [{**stop, "milliseconds": 23000}, {**stop, "milliseconds": 24000}], [(10, 7, 1)])
    report = racing.load_drop(spark, raw, wh, "2021-03-21", utc_midnight("2021-03-21"), layers=("clean",), raise_errors=False)
    racing.audit_drop(spark, raw, wh, "2021-03-21", report=report)
    counts = {r.table_name: tuple(r)[2:] for r in racing.load_audit(spark, wh).collect()}
    assert counts["pit_stops"] == (2, 0, 2, 0, 0) and counts["lap_times"] == (1, 0, 1, 1, 1)


def test_the_greatest_of_rows_with_one_qualifying_id_stays(spark):
    rows = [(1, 5, 7, 2, 44, None, "1:20.000", None, None), (1, 5, 7, 2, 44, 3, "1:19.000", None, None),
            (1, 5, 7, 2, 44, 3, "1:19.000", None, None), (2, None, 7, 2, 44, 3, "", None, None)]
    kept = racing.clean_qualifying(spark.createDataFrame(rows, racing.QUALIFYING_SCHEMA), utc_midnight("2021-03-21")).collect()
    assert sorted((r.qualify_id, r.position, r.q1) for r in kept) == [(1, 3, "1:19.000"), (2, 3, "")]


def test_championship_after_each_round(spark):
    """Ann leads, misses the second round and shares the lead after it; a race without a round counts from the start."""
    columns = "race_year int, driver_name string, driver_nationality string, race_id long, position int, points int"
    results = spark.createDataFrame([
        (2020, "Ann", "FR", 1, 1, 25), (2020, "Bob", "IT", 1, 2, 18), (2020, "Bob", "IT", 2, 3, 7),
        (2020, "Cy", None, 2, None, None), (None, "Cy", None, 3, 4, 12)], columns)
    races = spark.createDataFrame([("a", 1, 9), ("b", 1, 1), ("b", 2, 2), ("b", 3, None)],
                                  "file_date string, race_id long, round_no int")
    found = racing.championship_progress(spark, results, races, view="progress_test")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        (2020, 1, "Ann", "FR", 25, 1, 1, 0), (2020, 1, "Bob", "IT", 18, 0, 2, 7),
        (2020, 2, "Ann", "FR", 25, 1, 1, 0), (2020, 2, "Bob", "IT", 25, 0, 2, 0),
        (2020, 2, "Cy", None, None, 0, 3, None), (None, None, "Cy", None, 12, 0, 1, 0)], key=repr)
    assert spark.table("progress_test").count() == 6


def test_clean_tables_of_a_drop_load_side_by_side(spark, monkeypatch):
    all_started = threading.Barrier(5, timeout=60)
    monkeypatch.setattr(racing, "read_json", lambda *_, **__: spark.createDataFrame([], racing.RESULTS_SCHEMA))
    for load in ("ingest_dimension", "upsert"):
        monkeypatch.setattr(racing, load, lambda *_, **__: all_started.wait())
    racing.load_clean(spark, "unused", racing.Warehouse("unused"), "2021-03-21", utc_midnight("2021-03-21"), timing=())
    assert not all_started.broken
