"""Near-duplicate text clustering with MinHash and banding, without emitting pairs.

Each distinct text becomes a set of word 3-gram shingles; ``k`` seeded
64-bit hashes give its MinHash signature; the signature is cut into bands,
and texts whose band values agree in any band may be similar.  Instead of
comparing all pairs of a band (quadratic in a popular one), every text is
compared with the band's first few texts.  Those that share enough shingles
are linked, and clusters are the connected components of these links.

Between tasks a text is known by 16 bytes of its hash and a short sketch of
its shingles.  The sketch rules out most pairs that meet by chance, whose
number grows with the square of the texts; whole sets are fetched only for
the others, to be compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.operators.graph import connected_components
from opsflow.session import materialize

SHINGLE_WORDS = 3
BANDS = 8
ROWS_PER_BAND = 4
# Share of common shingles (Jaccard similarity) that a link needs.
SIMILARITY = 0.5
# Texts of a band that the others are compared with.
PIVOTS = 6


def normalized_words(text: Column) -> Column:
    """Lower-cased words (letters and digits of any script) separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def shingles(words: Column, width: int = SHINGLE_WORDS) -> Column:
    """Distinct runs of ``width`` consecutive words of a normalized text; a shorter text is one shingle.

    One native regular expression: at every word start, a look-ahead captures
    the next ``width`` words.
    """
    run = " ".join(["[^ ]+"] * width)
    runs = F.regexp_extract_all(words, F.lit(f"(?<![^ ])(?=({run}))"), 1)
    return F.when(F.size(runs) > 0, F.array_distinct(runs)).when(words != F.lit(""), F.array(words))


def minhash_signature(sets: Column, k: int) -> Column:
    """The minimum of ``k`` seeded 64-bit hashes over a set of shingles."""
    def smallest(seed: int) -> Column:
        return F.array_min(F.transform(sets, lambda s: F.xxhash64(F.lit(seed), s)))
    return F.array(*[smallest(seed) for seed in range(k)])


def band_keys(signature: Column, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> Column:
    """One key per band: a hash of its number and its ``rows`` signature values."""
    return F.array(*[F.xxhash64(F.lit(b), F.slice(signature, b * rows + 1, rows)) for b in range(bands)])


def parity_marks(hashes: Column) -> Column:
    """64 bits, each telling whether an odd number of ``hashes`` fall on it.

    Two sets differ in at least as many elements as their marks differ in bits.
    """
    def mark(h: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda marks, h: marks.bitwiseXOR(mark(h)))


def candidate_pairs(sets: DataFrame, bands: int, rows: int, similarity: float) -> DataFrame:
    """Pairs (text_id, rep) of ``sets`` (text_id, _sh): each text with the first texts of its bands that may be similar."""
    signed = sets.select("text_id", F.size("_sh").alias("n"), parity_marks(F.transform("_sh", lambda s: F.xxhash64(s))).alias("marks"),
                         minhash_signature(F.col("_sh"), bands * rows).alias("signature"))
    sketches = signed.select("text_id", "n", "marks", band_keys(F.col("signature"), bands, rows).alias("bands")).dropDuplicates(["text_id"])
    sketch, in_band = F.struct("text_id", "n", "marks"), Window.partitionBy("band").orderBy("text_id")
    met = sketches.select("text_id", "n", "marks", F.explode("bands").alias("band")).select(
        "text_id", "n", "marks", F.array(*[F.nth_value(sketch, k + 1).over(in_band) for k in range(PIVOTS)]).alias("pivots"))

    def may_be_similar(pivot: Column) -> Column:
        differing = F.bit_count(pivot["marks"].bitwiseXOR(F.col("marks")))
        return (pivot["text_id"] < F.col("text_id")) & (
            differing * (1 + similarity) <= (F.col("n") + pivot["n"]) * (1 - similarity) + 1e-6)

    return met.select("text_id", F.explode(F.filter("pivots", may_be_similar)).alias("pivot")).select(
        "text_id", F.col("pivot.text_id").alias("rep")).distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (text_id, rep) whose ``sets`` (text_id, _sh) have a Jaccard similarity of ``similarity`` or more."""
    wanted = materialize(pairs.select("text_id").unionByName(pairs.select(F.col("rep").alias("text_id"))).distinct(), "text-candidates")
    hashed = materialize(sets.select("text_id", F.transform("_sh", lambda s: F.xxhash64(s)).alias("_one")).join(
        wanted, "text_id", "left_semi").dropDuplicates(["text_id"]), "text-shingles")
    both = pairs.join(hashed, "text_id").join(hashed.select(F.col("text_id").alias("rep"), F.col("_one").alias("_other")), "rep")
    shared = F.size(F.array_intersect("_one", "_other"))
    return both.where(shared >= similarity * (F.size("_one") + F.size("_other") - shared)).select("text_id", "rep")


def cluster_rows(rows: DataFrame, id_col: str, text_col: str, bands: int = BANDS, rows_per_band: int = ROWS_PER_BAND,
                 similarity: float = SIMILARITY) -> DataFrame:
    """``(id_col, cluster, cluster_size)`` for each id whose text has words; rows with equal ids have equal texts.

    ``cluster`` is the smallest text id in it, ``cluster_size`` its number of ids. Each text of a cluster shares
    ``similarity`` or more of its word triples with another one of it. The texts themselves are not shuffled.
    """
    worded = rows.select(F.col(id_col), F.unhex(F.sha2(F.col(text_col), 256)).alias("name"),
                         normalized_words(F.col(text_col)).alias("_words")).where(F.col("_words") != "")
    text_id = F.substring("name", 1, 16).alias("text_id")
    sets = worded.select(text_id, shingles(F.col("_words")).alias("_sh"))
    pairs = materialize(candidate_pairs(sets, bands, rows_per_band, similarity), "text-pairs")
    links = materialize(similar_pairs(pairs, sets, similarity), "text-links")
    # Only linked texts need the component rounds; every other text is a cluster of its own.
    joined = materialize(connected_components(links, "text_id", "rep").withColumnRenamed("node_id", "text_id"), "text-components")
    named = materialize(worded.select(id_col, "name").dropDuplicates([id_col]).select(id_col, "name", text_id), "text-names")
    counted = materialize(named.groupBy("text_id").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("n")), "text-counts")
    clusters = joined.join(counted, "text_id").groupBy("component").agg(F.min("name").alias("first"), F.sum("n").alias("size"))
    labels = counted.join(joined.join(clusters, "component"), "text_id", "left").select(
        "text_id", F.coalesce("first", "name").alias("first"), F.coalesce("size", "n").alias("cluster_size"))
    return named.select(id_col, "text_id").join(labels, "text_id").select(id_col, "first", "cluster_size").withColumn(
        "cluster", _text_name(F.col("first"))).select(id_col, "cluster", "cluster_size")


def _text_name(digest: Column) -> Column:
    return F.concat(F.lit("a"), F.lower(F.hex(digest)))


def text_clusters(texts: DataFrame, text_col: str, bands: int = BANDS, rows: int = ROWS_PER_BAND,
                  similarity: float = SIMILARITY) -> DataFrame:
    """``(text, text_id, cluster)`` for each distinct text with words, clustered as by ``cluster_rows``."""
    distinct = texts.select(F.col(text_col).alias("text")).distinct()
    found = cluster_rows(distinct.withColumn("_of", F.col("text")), "text", "_of", bands, rows, similarity)
    return found.select("text", _text_name(F.unhex(F.sha2("text", 256))).alias("text_id"), "cluster")
