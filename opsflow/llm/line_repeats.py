"""Lines that repeat an earlier line of the corpus, exactly or but for one edit.

Two lines one edit apart (a character replaced, added or left out) are equal in their first half or in their
second: one edit, two segments. So every line looks up lines of its own length and of one character less by the
hash of either half. Lines that meet there need to be one edit apart in the other half only. In a small group
these halves are compared; in a large one, such as the many versions of a boilerplate line, they are split again
the same way, until few lines are left that share all but a short piece. No group is ever paired up as a whole.

Short lines repeat in ordinary prose, and one edit changes much of them. They are only compared exactly, and count
as boilerplate when many documents of the corpus hold them.

Everything runs as DataFrame functions. The distance is Spark's own, which looks at a band around the diagonal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.session import materialize

#: Shorter lines are compared exactly only.
MIN_CHARS = 20
#: So many documents hold a short line that is boilerplate.
SHORT_DOCS = 10
#: A larger group of lines with an equal segment is split further.
SMALL_GROUP = 8


def _halves(key: Column, text: Column, base: Column) -> list[Column]:
    """The segments of ``text`` seen as a line of ``base`` characters with up to one more: key, rest and its base."""
    first = F.floor(base / 2).cast("int")
    second = base - first
    return [F.struct(F.xxhash64(key, F.lit("first"), F.left(text, first)).alias("key"), F.substring(text, first + 1, F.length(text)).alias("text"),
                     second.alias("base")),
            F.struct(F.xxhash64(key, F.lit("second"), F.right(text, second)).alias("key"), F.left(text, F.length(text) - second).alias("text"),
                     first.alias("base"))]


def _segments(line: Column) -> Column:
    """Both segments of a line as one of its own length, and as one with an added character."""
    length = F.length(line)
    return F.array(*(half for base in (length, length - 1) for half in _halves(base, line, base)))


def one_edit_pairs(lines: DataFrame) -> DataFrame:
    """All pairs (one, other) of distinct ``lines`` (node, text) that are one edit apart, each once."""
    groups = lines.select("node", F.explode(_segments(F.col("text"))).alias("s")).select("node", "s.*")
    pairs = []
    while True:
        groups = materialize(groups, "line-segments")
        sizes = groups.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        sized = materialize(groups.join(sizes, "key"), "line-groups")
        small = sized.where((F.col("n") <= SMALL_GROUP) | (F.col("base") <= 1))
        one, other = (small.select("key", F.col("node").alias(name), F.col("text").alias(f"{name}_text")) for name in ("one", "other"))
        near = F.levenshtein("one_text", "other_text", 1).between(0, 1)
        pairs.append(materialize(one.join(other, "key").where(F.col("one") < F.col("other")).where(near).select("one", "other"), "line-pairs"))
        large = sized.where((F.col("n") > SMALL_GROUP) & (F.col("base") > 1))
        if large.isEmpty():
            break
        groups = large.select("node", F.explode(F.array(*_halves(F.col("key"), F.col("text"), F.col("base")))).alias("s")).select("node", "s.*")
    found = pairs[0]
    for more in pairs[1:]:
        found = found.unionByName(more)
    return found.distinct()


def common_short_lines(lines: DataFrame, short_docs: int) -> DataFrame:
    """The ``lines`` (node, doc, text_hash, place) that ``short_docs`` documents or more hold: node and first place."""
    held = lines.groupBy("node", "doc", "text_hash").agg(F.min("place").alias("place"))
    return held.groupBy("node").agg(F.min(F.struct("doc", "text_hash", "place")).alias("first"), F.count("*").alias("n_docs")).where(
        F.col("n_docs") >= short_docs).select("node", "first")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, short_docs: int = SHORT_DOCS) -> DataFrame:
    """Places of the repeated lines in ``docs`` (doc_id, text): doc, text_hash and an array ``places`` from 0.

    A line of ``min_chars`` characters or more repeats if an equal line, or one with one edit, stands earlier:
    in a document with a smaller doc_id, or further up. A shorter line repeats if an equal line stands earlier and
    ``short_docs`` documents or more hold it; blank ones never do. ``doc`` is the doc_id, or the smallest long for null.
    """
    every = docs.select(_doc(), F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    is_long = F.length("line") >= min_chars
    every = every.where(is_long | F.col("line").rlike(r"\S"))
    lines = every.where(is_long)
    node = F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
    place = F.struct("doc", "text_hash", "place")
    keys = F.transform(_segments(F.col("line")), lambda s: s["key"])
    distinct = materialize(
        lines.select(node.alias("node"), place.alias("place"), keys.alias("keys")).groupBy("node.a", "node.b").agg(
            F.min("place").alias("first"), F.count("*").alias("n"), F.first("keys").alias("keys"))
        .select(F.struct("a", "b").alias("node"), "first", "n", "keys"), "lines")

    met = distinct.select("node", F.explode("keys").alias("key"))
    shared = met.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    wanted = met.join(shared, "key").select("node").distinct().join(distinct, "node").select("node", "first.*")
    texts = materialize(lines.join(wanted, ["doc", "text_hash", "place"]).select("node", F.col("line").alias("text")).distinct(), "line-texts")
    firsts = distinct.select("node", "first")
    pairs = (one_edit_pairs(texts).join(firsts.toDF("one", "one_first"), "one").join(firsts.toDF("other", "other_first"), "other"))
    later = pairs.select(F.when(F.col("one_first") < F.col("other_first"), F.col("other")).otherwise(F.col("one")).alias("node")).distinct()

    short = common_short_lines(every.where(~is_long).select(node.alias("node"), "doc", "text_hash", "place"), short_docs)
    judged = materialize(
        distinct.join(later.withColumn("later", F.lit(True)), "node", "left").where("n > 1 OR later").select("node", "first", "later")
        .unionByName(short, allowMissingColumns=True), "lines-repeated")
    found = every.select(node.alias("node"), "doc", "text_hash", "place").join(judged, "node").where(
        F.col("later").isNotNull() | (place != F.col("first")))
    return found.groupBy("doc", "text_hash").agg(F.collect_set("place").alias("places"))


def _doc() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, short_docs: int = SHORT_DOCS) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and with columns n_lines and n_dropped.

    All rows and columns stay; ``text`` has the remaining lines in order. A null text stays null and has no
    lines, an empty one has one. Lines are judged on the input, not on what is left of it. Rows that are equal in
    doc_id and text count as one document. Columns n_lines and n_dropped of ``docs`` are replaced.
    """
    places = repeated_lines(docs, min_chars, short_docs).select("places", F.struct("doc", "text_hash").alias("of"))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.struct(_doc(), F.xxhash64("text").alias("text_hash")).alias("of"))
    text = F.col("row.text")
    lines = F.split(text, "\n")
    dropped = F.coalesce("places", F.array().cast("array<int>"))
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(dropped, i)), "\n")
    return rows.join(places, "of", "left").select(
        *(F.when(F.col("places").isNull(), text).otherwise(kept).alias("text") if c == "text" else F.col(f"row.`{c}`") for c in names),
        F.coalesce(F.when(text.isNotNull(), F.size(lines)), F.lit(0)).cast("long").alias("n_lines"),
        F.size(dropped).cast("long").alias("n_dropped"))
