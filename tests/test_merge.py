import datetime as dt

from pyspark.sql import functions as F

from opsflow.operators import merge


def test_upsert_replaces_inserts_and_reruns_change_nothing(spark, scratch_dir):
    path = scratch_dir + "/t"
    schema = "k string, v string"
    merge.create_table(spark.createDataFrame([("a", "1"), ("b", "1"), ("c", "1")], schema), path, ["k"], buckets=4)
    batch = spark.createDataFrame([("b", "2"), ("d", "2")], schema)
    merge.merge_into(spark, path, batch, ["k"], buckets=4)
    first = sorted(tuple(r) for r in merge.read_table(spark, path).collect())
    merge.merge_into(spark, path, batch, ["k"], buckets=4)
    second = sorted(tuple(r) for r in merge.read_table(spark, path).collect())
    assert first == second == [("a", "1"), ("b", "2"), ("c", "1"), ("d", "2")]


def test_ordered_upsert_never_replaces_newer(spark, scratch_dir):
    path = scratch_dir + "/t"
    schema = "k string, v string, updated timestamp"
    newer = spark.createDataFrame([("a", "new", dt.datetime(2025, 6, 2)), ("b", "new", None)], schema)
    older = spark.createDataFrame([("a", "old", dt.datetime(2025, 6, 1)), ("b", "old", dt.datetime(2025, 6, 1))],
                                  schema)
    order = [F.col("updated").desc_nulls_last(), F.col("v").desc()]
    merge.merge_into(spark, path, newer, ["k"], order, buckets=4)
    merge.merge_into(spark, path, older, ["k"], order, buckets=4)
    got = {r.k: r.v for r in merge.read_table(spark, path).collect()}
    # A NULL time counts oldest, so b takes the dated row.
    assert got == {"a": "new", "b": "old"}


def test_a_key_given_twice_is_stored_once(spark, scratch_dir):
    schema = "k string, v string"
    batch = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "1")], schema)
    for order, kept in ((None, {"1", "2"}), ([F.col("v").desc()], {"2"})):
        path = f"{scratch_dir}/{len(kept)}"
        for _ in range(2):  # into a new table, then into the stored one
            merge.merge_into(spark, path, batch, ["k"], order, buckets=4)
            rows = merge.read_table(spark, path).collect()
            assert sorted(r.k for r in rows) == ["a", "b"]
            assert {r.v for r in rows if r.k == "a"} <= kept
