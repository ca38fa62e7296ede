"""Readers, sinks, views and small column helpers on rows the tests build."""

import datetime as dt
import json
import os

from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeshift.functions.columns import align_schema, partition_column_last, utc_midnight, with_audit
from lakeshift.operators.analytics import dominance
from lakeshift.plans import racing
from lakeshift.sources import (
    ensure_table,
    read_csv,
    read_csv_untyped,
    read_json,
    read_table,
    replace_partitions,
    table_exists,
    write_csv_table,
    write_table,
)


def test_csv_binds_by_position_and_keeps_spaces(spark, workdir):
    path = f"{workdir}/c.csv"
    with open(path, "w") as fh:
        fh.write("whatever,names\n1, padded \nx,2\n")
    df = read_csv(spark, path, "id long, name string")
    assert [tuple(r) for r in df.collect()] == [(1, " padded "), (None, "2")]
    assert read_csv_untyped(spark, path).columns == ["whatever", "names"]


def test_multiline_json_and_nested_struct(spark, workdir):
    os.makedirs(f"{workdir}/j")
    with open(f"{workdir}/j/a.json", "w") as fh:
        json.dump([{"id": 1, "name": {"forename": "A", "surname": "B"}}, {"id": "3"}], fh, indent=2)
    schema = "id long, name struct<forename:string,surname:string>"
    rows = read_json(spark, f"{workdir}/j", schema, multiline=True).collect()
    assert rows[0]["name"]["surname"] == "B" and rows[1]["id"] is None


def test_sinks_and_partition_overwrite(spark, workdir):
    path = f"{workdir}/t"
    assert not table_exists(spark, path)
    empty = read_table(spark, path, StructType([StructField("k", LongType()), StructField("p", StringType())]))
    assert empty.count() == 0
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "k long, p string"), path, ["p"])
    replace_partitions(spark.createDataFrame([(3, "b")], "k long, p string"), path, ["p"])
    assert sorted(r["k"] for r in read_table(spark, path).collect()) == [1, 3]


def test_ensure_table_and_csv_table(spark, workdir):
    schema = StructType([StructField("k", LongType()), StructField("v", StringType())])
    ensure_table(spark, "lakeshift_test_db.things", schema, f"{workdir}/things", comment="made by a test",
                 properties={"layer": "clean"})
    ensure_table(spark, "lakeshift_test_db.things", schema, f"{workdir}/things")
    assert spark.table("lakeshift_test_db.things").columns == ["k", "v"]
    df = spark.createDataFrame([("1", "x")], "a string, b string")
    write_csv_table(df, "lakeshift_test_csv", f"{workdir}/csvt")
    try:
        write_csv_table(df, "lakeshift_test_csv", f"{workdir}/csvt")
        raise AssertionError("a second save must fail")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "TABLE_OR_VIEW_ALREADY_EXISTS" in str(exc)


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, "x", 2)], "a long, p string, b long")
    assert partition_column_last(df, "p").columns == ["a", "b", "p"]
    aligned = align_schema(df, {"b": LongType(), "c": StringType(), "a": LongType()})
    assert aligned.columns == ["b", "c", "a"] and aligned.first()["c"] is None
    stamped = with_audit(df, utc_midnight("2021-03-21"), "2021-03-21").first()
    assert stamped["ingestion_timestamp"] == dt.datetime(2021, 3, 21) and stamped["file_date"] == "2021-03-21"


def test_dominance_sql_view_equals_dataframe(spark):
    calc = spark.createDataFrame(
        [(2011, "A", "T", 10), (2011, "A", "T", 8), (2012, "B", "U", 5), (2012, None, "U", 7), (2001, "A", "T", 1)],
        "race_year int, driver_name string, team_name string, calculated_points int")
    want = sorted(map(tuple, dominance(calc.where("race_year >= 2011"), "driver_name", 1).collect()), key=repr)
    for global_view in (False, True):
        got = racing.dominance_report_sql(spark, calc, "driver_name", 1, (2011, 2020), global_view=global_view)
        assert sorted(map(tuple, got.collect()), key=repr) == want
