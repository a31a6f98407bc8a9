import datetime as dt

from pyspark.sql import functions as F


def test_time_helpers(spark):
    from opsflow.functions.times import filter_dates, format_time, parse_time

    df = spark.createDataFrame([("06/30/2025:12:00:01", "2025-06-30 12:00:01"), ("bad", "nope")], "a string, b string")
    got = df.select(parse_time(F.col("a"), "search_time").alias("a"), parse_time(F.col("b")).alias("b")).collect()
    assert got[0].a == got[0].b == dt.datetime(2025, 6, 30, 12, 0, 1)
    assert got[1].a is None and got[1].b is None
    ts = spark.createDataFrame([(dt.datetime(2025, 6, 30, 0, 0),), (dt.datetime(2025, 6, 30, 0, 0, 1),)], "t timestamp")
    assert ts.where(filter_dates(F.col("t"), "2025-06-01", "2025-06-30")).count() == 1
    assert ts.select(format_time(F.col("t"), "compact").alias("x")).first().x == "20250630000000"


def test_hosts_in_multiline_text(spark):
    from opsflow.plans.compliance import hosts_in_text

    text = "job: x\n- Name: a.example.test\n  - a\n- Name:\n- Name: b.example.test extra\n"
    got = spark.createDataFrame([(text,)], "t string").select(hosts_in_text(F.col("t")).alias("h")).first().h
    assert got == ["a.example.test", "b.example.test"]


def test_service_level_and_preview(spark):
    from opsflow.functions.assets import service_level
    from opsflow.operators.relational import preview_rows, sort_rows

    df = spark.createDataFrame([("Gold offering",), ("other",), (None,)], "n string")
    got = [r.l for r in sort_rows(df.select(service_level(F.col("n"), {"Gold offering": "P1"}).alias("l")), ["l"]).collect()]
    assert got == ["P1", "other", None]
    assert preview_rows(spark.range(10).orderBy("id"), 3, offset=2).count() == 3
