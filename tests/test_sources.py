import os


def test_jdbc_round_trip_in_parallel_slices(spark, scratch_dir):
    """Embedded in-process database (no server): write a table, read it back split into slices."""
    from opsflow.sources.jdbc import Split, read_jdbc_table, read_query, write_jdbc_table

    url = f"jdbc:derby:memory:opsflow{os.getpid()};create=true"
    df = spark.range(0, 1000).selectExpr("id", "CAST(id % 7 AS INT) AS bucket")
    write_jdbc_table(df, url, "numbers", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = read_jdbc_table(spark, url, "numbers", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                           Split("id", 0, 1000, 4))
    assert back.rdd.getNumPartitions() == 4
    assert sorted(r[0] for r in back.collect()) == list(range(1000))
    q = read_query(spark, url, 'SELECT "bucket", COUNT(*) AS n FROM numbers GROUP BY "bucket"',
                   {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert sum(r[1] for r in q.collect()) == 1000


def test_decode_codes_uses_only_its_element(spark):
    from opsflow.operators.assets import decode_codes

    # Made-up code list for the test.
    codes = spark.createDataFrame([
        ("items", "service_level", "1", "Gold"), ("items", "service_level", "2", "Silver"),
        ("items", "other", "1", "Decoy"),
    ], "table_name string, element string, value string, label string")
    items = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "9"), ("d", None)], "item_id string, service_level string")
    got = {r.item_id: r.label for r in decode_codes(items, "service_level", codes, "items", "service_level").collect()}
    assert got == {"a": "Gold", "b": "Silver", "c": None, "d": None}


def test_widen_and_unpack(spark):
    from opsflow.sources.events import attr_keys, unpack_results, widen_attrs

    # Made-up search replies for the test.
    replies = spark.createDataFrame([('{"results": [{"a": "1"}, {"b": "2", "a": ""}]}',), ('{"results": []}',)],
                                    "body string")
    rows = unpack_results(replies, "body")
    assert sorted(sorted(r.result.items()) for r in rows.collect()) == [[("a", "")] + [("b", "2")], [("a", "1")]]
    keys = attr_keys(rows, "result")
    assert keys == ["a", "b"]
    wide = widen_attrs(rows, "result", keys).select("a", "b").collect()
    assert sorted((r.a, r.b) for r in wide) == sorted([("1", None), ("", "2")])


class NumberedPages:
    """Made-up search service: any number of pages with one result each."""

    asked = 0

    def page(self, query, start, end, position):
        NumberedPages.asked += 1
        return f'{{"results": [{{"n": "{position}"}}]}}'


def numbered_pages(options):
    return NumberedPages()


def test_each_search_reply_is_passed_on_before_the_next_is_asked_for():
    from opsflow.sources.search import SearchReader

    reader = SearchReader({"transport": f"{__name__}:numbered_pages", "start": "2025-06-01", "end": "2025-06-02", "slice_seconds": "86400"})
    replies = reader.read(reader.partitions()[0])
    for n in range(3):
        batch = next(replies)
        assert batch.num_rows == 1 and batch.column("body")[0].as_py() == f'{{"results": [{{"n": "{n}"}}]}}'
        assert NumberedPages.asked == n + 1
