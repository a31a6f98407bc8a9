"""Benchmark decontamination: find passages of benchmark items inside documents.

An item is a set of windows of ten consecutive words. A document holds a window when it holds all of its words in
a row, so it also holds each of the window's shingles (runs of five words) at the same offset. One necessary
shingle is therefore enough to look for: the one that the documents hold least often. Candidates found by it are
kept only where the window fits into the document, and are then compared word for word.

The words of the documents are never shuffled. The windows are sent to them instead, in parts of at most
``PART_ROWS`` rows, each with a pass of its own over the documents.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.session import materialize

WINDOW_WORDS, SHINGLE_WORDS = 10, 5
#: Windows or shingles that are sent to the documents at once.
PART_ROWS = 200_000

_SEPARATORS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A to Z in lower case; none for a null text."""
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase + _SEPARATORS,
                        string.ascii_lowercase + " " * len(_SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def item_windows(benchmark: DataFrame, width: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Distinct windows of all items: ``window`` (its words), ``items`` (sorted ids) and ``shingles``.

    An item with fewer than ``width`` words is one window, one without words has none. Each shingle is a struct of
    its hash and its offset in the window.
    """
    split = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    windows = split.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, width))).alias("window"))
    distinct = windows.groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    length = F.least(F.size("window"), F.lit(shingle))
    return distinct.withColumn("length", length).withColumn("shingles", F.transform(
        F.sequence(F.lit(0), F.size("window") - F.col("length")),
        lambda i: F.struct(_hash_words([F.get("window", i + k) for k in range(shingle)], F.col("length")).alias("hash"),
                           i.alias("offset"))))


def _hash_words(run: list[Column], length: Column | int) -> Column:
    """Hash of the first ``length`` words of a run."""
    length = F.lit(length) if isinstance(length, int) else length
    return F.xxhash64(length, *[F.when(F.lit(k) < length, word) for k, word in enumerate(run)])


def _positions(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """One row for every word of every document and each length: the hash of the shingle that starts there.

    The outer explode keeps Spark from splitting each text a second time to filter out empty ones.
    """
    at = docs.select("document", "words", F.posexplode_outer("words").alias("at", "word")).drop("word")
    hashes = [F.xxhash64(F.lit(n), *[F.get("words", F.col("at") + k) for k in range(n)]) for n in lengths]
    hashed = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    return at.select("document", "words", "at", hashed.alias("hash"))


def _in_parts(table: DataFrame) -> list[DataFrame]:
    """The rows of ``table``, dealt by ``hash`` into parts small enough to broadcast."""
    parts = max(1, math.ceil(table.count() / PART_ROWS * 1.2))
    return [F.broadcast(table.where(F.pmod("hash", F.lit(parts)) == part) if parts > 1 else table) for part in range(parts)]


def _necessary_shingles(windows: DataFrame, docs: DataFrame, lengths: list[int]) -> DataFrame:
    """The windows, each with the ``hash`` and ``offset`` of its shingle that the documents hold least often."""
    shingles = materialize(windows.select(F.explode("shingles.hash").alias("hash")).distinct(), "benchmark-shingles")
    counts = reduce(DataFrame.unionByName, [
        _positions(docs, lengths).join(part, "hash").groupBy("hash").agg(F.count(F.lit(1)).alias("places"))
        for part in _in_parts(shingles)])
    each = windows.select("id", F.explode("shingles").alias("s")).select("id", "s.hash", "s.offset").join(counts, "hash", "left")
    rarest = each.groupBy("id").agg(F.min(F.struct(F.coalesce("places", F.lit(0)), "hash", "offset")).alias("rarest"))
    return windows.join(rarest, "id").select("id", "window", "item_set", "rarest.hash", "rarest.offset")


def _merged_spans(hits: DataFrame) -> DataFrame:
    """Per document, its runs of hit words (``spans``), how many words they hold, and the item sets hit."""
    ordered = Window.partitionBy("document").orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= before, 0).otherwise(1)
    runs = hits.withColumn("opens", opens).withColumn("run", F.sum("opens").over(ordered))
    spans = runs.groupBy("document", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("item_set").alias("item_sets"))
    return spans.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_sets")))).alias("item_sets"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                            shingle: int = SHINGLE_WORDS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), the words that lie in a window of an item of ``benchmark`` (item_id, text).

    Returns doc_id, ``n_words``, ``n_hit`` (words inside windows), ``spans`` (their runs as structs of start and end,
    counted in words from 0, the end not included) and ``items`` (ids of the items hit, as text in code-point order).

    Null and empty texts have no words. Repeated rows get equal results, each a row of its own. An item without an id
    marks words, but isn't listed; items that share an id count as one. Without items nothing is hit. Other columns
    are ignored.
    """
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document"), words(F.col("text")).alias("words"))
    windows = materialize(item_windows(benchmark, width, shingle).withColumn("id", F.xxhash64("window")).withColumn(
        "item_set", F.xxhash64("items")), "benchmark-windows")
    lengths = sorted(row[0] for row in windows.select("length").distinct().collect()) or [shingle]
    wanted = materialize(_necessary_shingles(windows, texts, lengths), "benchmark-prefixes")
    start = F.col("at") - F.col("offset")
    hits = reduce(DataFrame.unionByName, [
        _positions(texts, lengths).join(part, "hash")
        .where((start >= 0) & (start + F.size("window") <= F.size("words")))
        .where(F.slice("words", start + 1, F.size("window")) == F.col("window"))
        .select("document", start.alias("start"), (start + F.size("window")).alias("end"), "item_set")
        for part in _in_parts(wanted)])
    found = materialize(_merged_spans(hits).withColumn("combination", F.xxhash64("item_sets")), "benchmark-hits")

    # Documents that hit the same windows share one list of items, however many they are.
    sets = windows.groupBy("item_set").agg(F.first("items").alias("items"))
    combinations = found.groupBy("combination").agg(F.first("item_sets").alias("item_sets"))
    listed = combinations.select("combination", F.explode("item_sets").alias("item_set")).join(sets, "item_set").select(
        "combination", F.explode(F.col("items").cast("array<string>")).alias("item")).groupBy("combination").agg(
        F.sort_array(F.collect_set("item")).alias("items"))
    found = found.join(listed, "combination", "left")
    counted = docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document"),
                          F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, "document", "left").select(
        "document.doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_benchmark_documents(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.0) -> DataFrame:
    """The rows of ``docs`` of whose words at most the share ``max_share`` lies in windows of benchmark items.

    All columns stay. Where rows share a doc_id, one that holds too much takes the others with it.
    """
    found = find_benchmark_passages(docs, benchmark).where(F.col("n_hit") > max_share * F.col("n_words"))
    hit = found.select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")
