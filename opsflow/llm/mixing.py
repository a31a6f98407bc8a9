"""Mixing sources to target weights by weighted sampling without replacement.

Every source has a weight, and the sources share a budget of words by weight. A source whose budget is several
times its size is read through as often as it fits, and the rest of the budget is drawn from it: each document
gets a random exponential key divided by its quality weight (Efraimidis and Spirakis), the smallest keys come
first, and their sizes are summed up to the budget. The plan counts the words of the document at the edge up to
there; the drawn texts are all whole.

The keys of a source are never sorted as a whole. Sizes are summed by narrow ranges of the key first; only the
documents of the one range in which the budget ends are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.operators.relational import bounded_broadcast
from opsflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of the key for each source; a range of a source of a billion documents holds about 15,000.
KEY_RANGES = 65_536


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for texts whose words have 2 to 12 characters on average, as prose has, else 0.25."""
    return F.when(F.length(text).between(3 * size, 13 * size), 1.0).otherwise(0.25)


def share_budget(sources: DataFrame, max_repeats: float) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: the total size, shared by weight.

    No target exceeds ``max_repeats`` times its source's size; what is cut off goes to the others by weight.
    Sources are limited in the order of limit over weight. What an unlimited source gets for each unit of weight
    is the largest quotient of budget left and weight left along that order.
    """
    limit = max_repeats * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), "source_rank")
    spent = F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(spent, F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    highest = F.max("level").over(Window.partitionBy())
    return sources.withColumn("level", level).withColumn("level", highest).withColumn(
        "target", F.least(limit, F.col("level") * F.col("weight")).cast("double")).drop("level")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3, seed: int = 17) -> DataFrame:
    """How many words a mix of all sources takes from each document of ``docs`` (doc_id, source, text).

    Sources in code point order, null last, weigh ``weights`` in turn and share the size of all documents.
    Returns doc_id, source, text_hash, size (words), source_size, target (of the source) and taken: whole readings
    of the document, and the part of it that the draw takes. The taken words of a source are its target to the word.
    Reruns agree. Null and empty texts have size 0 and are never taken. Rows with equal doc_id and text share a
    key and are taken one after the other. Other columns are ignored.
    """
    size = word_count(F.col("text"))
    uniform = (F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    sized = materialize(
        docs.select("doc_id", "source", "text", size.alias("size"), uniform.alias("uniform")).select(
            "doc_id", "source", F.xxhash64("text").alias("text_hash"), "size",
            (-F.log("uniform") / quality_weight(F.col("text"), F.col("size"))).alias("key")), "mixing-sizes")
    # A key's range: how much of the exponential distribution with the smallest weight lies below it.
    ranged = sized.withColumn("range", F.least(
        F.floor((1 - F.exp(-F.col("key") * 0.25)) * KEY_RANGES), F.lit(KEY_RANGES - 1)).cast("int"))
    sums = materialize(ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mixing-ranges")

    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    sources = sums.groupBy("source").agg(F.sum("range_size").alias("source_size")).withColumn("source_rank", rank).withColumn(
        "weight", F.element_at(pattern, (F.col("source_rank") - 1) % len(weights) + 1))
    targets = share_budget(sources, max_repeats)
    budget = F.round("target").cast("long")
    repeats = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    plans = targets.select(F.col("source").alias("of"), "source_size", "target", repeats.alias("repeats"),
                           (budget - repeats * F.col("source_size")).alias("draw"))

    ascending = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    edge = (sums.withColumn("below", F.coalesce(F.sum("range_size").over(ascending), F.lit(0)))
            .join(plans, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("below") <= F.col("draw")) & (F.col("draw") < F.col("below") + F.col("range_size")))
            .select("of", F.col("range").alias("edge"), F.col("below").alias("edge_below")))
    plans = plans.join(edge.withColumnRenamed("of", "edge_of"), F.col("of").eqNullSafe(F.col("edge_of")), "left").drop("edge_of")
    # One row for each source: sent to all tasks if there are not very many, so that no source meets in one task.
    placed = ranged.join(bounded_broadcast(materialize(plans, "mixing-plans")), F.col("source").eqNullSafe(F.col("of")))

    at_edge = F.col("range") == F.col("edge")
    in_order = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.col("draw") - F.col("edge_below") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    columns = ["doc_id", "source", "text_hash", "size", "source_size", "target"]
    last = placed.where(at_edge).select(
        *columns, "repeats", F.greatest(F.lit(0), F.least(F.col("size"), drawn)).alias("part"))
    rest = placed.where(~F.coalesce(at_edge, F.lit(False))).select(
        *columns, "repeats", F.when(F.col("range") < F.col("edge"), F.col("size")).otherwise(0).alias("part"))
    return last.unionByName(rest).select(*columns, (F.col("repeats") * F.col("size") + F.col("part")).cast("long").alias("taken"))


def draw_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix that ``mix_sources`` plans, as rows of ``docs``: one for each reading of a document.

    All columns stay, and every text is whole: the document at the edge of a source's budget is taken or left out,
    whichever comes nearer to the budget. Documents that the mix doesn't take are left out. Rows equal in doc_id,
    source and text are taken alike.
    """
    by_row = F.struct("doc_id", "source", "text_hash")
    taken = mix_sources(docs, **options).where("taken > 0").groupBy(by_row.alias("of")).agg(
        F.max("size").alias("size_of"), F.max("taken").alias("taken_of"))
    nearer = (2 * (F.col("taken_of") % F.col("size_of")) > F.col("size_of")).cast("int")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias("of"))
    readings = F.array_repeat("row", F.floor(F.col("taken_of") / F.col("size_of")).cast("int") + nearer)
    return rows.join(taken, "of").select(F.explode(readings).alias("row")).select("row.*")
