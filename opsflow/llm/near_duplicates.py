"""Near-duplicate documents by DartMinHash signatures, banded joining and exact comparison.

A document is a weighted set: its runs of five words, each weighing as often as it occurs. Darts are thrown at
the region of every element: their places follow from hashes of the element alone, so equal elements of two
documents are hit by equal darts. Each dart belongs to one coordinate of the signature, which keeps its earliest
dart. Two documents agree in a coordinate with the probability of their weighted Jaccard similarity, and the
number of darts depends on the length of the signature, not on that times the number of elements.

Documents that agree in a whole band of coordinates are compared exactly. A large group is never expanded into
pairs: its members are compared with a few pivots, which joins those of one class. Only members outside the main
class of their group are compared further, in the end with all that share enough rare elements to be similar, so
no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.llm.words import byte_slices, owners, split_words
from opsflow.operators.graph import connected_components
from opsflow.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands of five coordinates: of two documents of similarity 0.8, all but 1 in 20,000 share a band.
BANDS, BAND_ROWS = 25, 5
COORDINATES = BANDS * BAND_ROWS
#: A larger group of a band is not compared pair by pair, but with so many pivots first.
SMALL_GROUP, PIVOTS = 24, 4
#: Sets whose elements are counted to tell usual elements from rare ones, and how many usual ones are told apart.
SAMPLED_SETS, USUAL = 1000, 100_000
#: Bits that tell which elements several sets have: so many for each element, but no more than the limit, in blocks.
ELEMENT_BITS, MOST_BITS, BLOCK_BITS = 32, 1 << 27, 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's words begin, and a hash of every word."""
    bounds, codes, words = split_words(texts)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words.to_pylist()), np.uint64, len(words))
    return bounds, hashed[codes]


def elements(bounds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Elements of each text: where they begin, and a hash of each.

    An element is a run of five words and its number among equal runs of the text. A text of fewer words has one
    run of them all.
    """
    owner, at = owners(bounds), np.arange(len(words))
    end = bounds[1:][owner]
    runs = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k in range(SHINGLE_WORDS):
        runs = runs * np.uint64(0x100000001B3) + np.where(at + k < end, padded[k:k + len(words)], np.uint64(0))
    chosen = (at + SHINGLE_WORDS <= end) | (at == bounds[:-1][owner])
    runs, owner = mix(runs[chosen]), owner[chosen]
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])])) if len(runs) else np.zeros(0, np.int64)
    copy = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
    return np.searchsorted(owner, np.arange(len(bounds))), mix(runs ^ copy.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def signatures(bounds: np.ndarray, items: np.ndarray) -> np.ndarray:
    """A row of ``COORDINATES`` hashes for each text with elements, 0 for one without.

    Darts hit an element one after the other, at exponentially distributed distances. Those up to a limit are
    looked at; it is set so that each coordinate of a text gets a dart, and doubled for texts where one has none.
    """
    sizes = np.diff(bounds)
    found = np.zeros((len(sizes), COORDINATES), np.uint64)
    limit = COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(sizes, 1)
    todo = np.flatnonzero(sizes)
    while len(todo):
        place = np.full(len(sizes), -1)
        place[todo] = np.arange(len(todo))
        owner = place[owners(bounds)]
        item, owner = items[owner >= 0], owner[owner >= 0]
        time, reach = np.zeros(len(item)), limit[todo]
        earliest = np.full(len(todo) * COORDINATES, np.inf)
        thrown = []
        number = 0
        while len(item):
            number += 1
            dart = mix(item + np.uint64(number * 0xA24BAED4963EE407 % 2**64))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            near = time <= reach[owner]
            item, owner, time, dart = item[near], owner[near], time[near], dart[near]
            cell = owner * COORDINATES + (mix(dart) % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(earliest, cell, time)
            thrown.append((cell, time, dart))
        winners = np.zeros(len(earliest), np.uint64)
        for cell, time, dart in thrown:
            won = earliest[cell] == time
            winners[cell[won]] = dart[won]
        full = np.isfinite(earliest).reshape(-1, COORDINATES).all(axis=1)
        found[todo[full]] = winners.reshape(-1, COORDINATES)[full]
        todo = todo[~full]
        limit[todo] *= 2
    return found


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text with words: a hash of its sequence of words, and one of each band."""
    for batch in batches:
        for part in byte_slices(batch, "text", 8 << 20):
            bounds, words = word_hashes(part.column("text"))
            place = (np.arange(len(words)) - bounds[:-1][owners(bounds)]).astype(np.uint64)
            total = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words ^ mix(place + np.uint64(salt << 40))))]) for salt in (1, 2)]
            content = [(t[bounds[1:]] - t[bounds[:-1]]).view(np.int64) for t in total]
            bands = signatures(*elements(bounds, words)).reshape(-1, BANDS, BAND_ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bands), 1))
            for k in range(BAND_ROWS):
                keys = mix(keys ^ bands[:, :, k])
            worded = pa.array(np.diff(bounds) > 0)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, content), bands], ["doc_id", "content", "content2", "bands"]).filter(worded)


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in byte_slices(batch, "text", 8 << 20):
            starts, items = elements(*word_hashes(part.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(items.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("node"), lists], ["node", "items"])


def _compared(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """``pairs`` (node, pivot) with their distance, one less the weighted Jaccard similarity."""
    left, right = (items.select(F.col("node").alias(name), F.col("items").alias(f"{name}_items")) for name in ("node", "pivot"))
    shared = F.size(F.array_intersect("node_items", "pivot_items"))
    both = F.size("node_items") + F.size("pivot_items") - shared
    return pairs.join(left, "node").join(right, "pivot").select("node", "pivot", (1 - shared / both).alias("distance"))


def _links(pairs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (node, pivot) that are similar, each once."""
    once = pairs.select(F.least("node", "pivot").alias("node"), F.greatest("node", "pivot").alias("pivot")).where("node != pivot").distinct()
    return materialize(_compared(once, items).where(F.col("distance") <= 1 - similarity + 1e-9).select("node", "pivot"), "near-links")


def _central_members(groups: DataFrame, n: int) -> DataFrame:
    """The ``n`` members (key, pivot) of each group that meet most others in all their groups.

    The text that others are copies of meets its copies in most bands, so it is preferred to a changed copy.
    """
    met = groups.groupBy("node").agg(F.sum("n").alias("met"))
    order = Window.partitionBy("key").orderBy(F.desc("met"), F.xxhash64("node"), "node")
    return groups.select("key", "node").join(met, "node").withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).select(
        "key", F.col("node").alias("pivot"))


def _usual_elements(sets: DataFrame) -> np.ndarray:
    """Elements that several of ``SAMPLED_SETS`` sets (node, items) have, the most frequent last, at most ``USUAL``."""
    sampled = sets.orderBy(F.xxhash64("node"), "node").limit(SAMPLED_SETS).select(F.explode("items").alias("item"))
    usual = sampled.groupBy("item").agg(F.count("*").alias("n")).where("n > 1").orderBy(F.desc("n"), "item").limit(USUAL)
    return np.array([r.item for r in usual.collect()][::-1], np.int64)


def rarest_elements(bounds: np.ndarray, items: np.ndarray, usual: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The first elements of each set in an order common to all, ``usual`` ones last: where they begin, and which.

    They are one more than the set may have without a similar set having them too. So the first element that two
    similar sets share is among those of both.
    """
    known = np.argsort(usual)
    at = np.minimum(np.searchsorted(usual, items, sorter=known), max(len(usual) - 1, 0))
    place = np.where(usual[known[at]] == items, known[at] + 1, 0) if len(usual) else np.zeros(len(items), np.int64)
    owner, sizes = owners(bounds), np.diff(bounds)
    items = items[np.lexsort((items, place, owner))]
    wanted = np.where(sizes > 0, sizes - np.ceil(sizes * similarity - 1e-6).astype(np.int64) + 1, 0)
    first = np.arange(len(items)) - bounds[:-1][owner] < wanted[owner]
    return np.concatenate([[0], np.cumsum(wanted)]), items[first]


def _rarest(batches: Iterator[pa.RecordBatch], usual: np.ndarray, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in byte_slices(batch, "items", 1 << 20):
            lists = part.column("items")
            bounds = lists.offsets.to_numpy().astype(np.int64)
            starts, items = rarest_elements(bounds - bounds[0], lists.flatten().to_numpy(zero_copy_only=False), usual, similarity)
            rare = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(items))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("node", "class", "outside")), pa.array(np.diff(bounds)), rare], ["node", "class", "outside", "n", "items"])


def _held(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The bits of the elements of all sets by block, each doubled, and one more if the set is ``outside``."""
    for batch in batches:
        for part in byte_slices(batch, "items", 1 << 20):
            lists = part.column("items")
            bit = lists.flatten().to_numpy(zero_copy_only=False) & (bits - 1)
            outside = np.repeat(part.column("outside").to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy()))
            held = np.sort(bit * 2 + outside)
            blocks, starts = np.unique(held // (2 * BLOCK_BITS), return_index=True)
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(held)).astype(np.int32)), pa.array((held % (2 * BLOCK_BITS)).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(blocks), lists], ["block", "held"])


def _met(block: pa.Table) -> pa.Table:
    """The bits of one block that two sets or more hold, one of them ``outside``."""
    several, outside, seen = (np.zeros(BLOCK_BITS, bool) for _ in range(3))
    for chunk in block.column("held").chunks:
        held = chunk.flatten().to_numpy(zero_copy_only=False)
        times = np.bincount(held >> 1, minlength=BLOCK_BITS)
        several |= times + seen > 1
        seen |= times > 0
        outside[held[held & 1 == 1] >> 1] = True
    return pa.table({"block": block.column("block")[:1], "met": pa.array([np.packbits(several & outside, bitorder="little").tobytes()])})


def _meeting(batches: Iterator[pa.RecordBatch], met: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in byte_slices(batch, "items", 1 << 20):
            lists = part.column("items")
            bounds = lists.offsets.to_numpy().astype(np.int64)
            bounds -= bounds[0]
            items = lists.flatten().to_numpy(zero_copy_only=False)
            bit = items & (8 * len(met) - 1)
            kept = (met[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
            place = np.arange(len(items)) - bounds[:-1][owners(bounds)]
            starts = np.concatenate([[0], np.cumsum(kept)])[bounds]
            pairs = pa.StructArray.from_arrays([pa.array(place[kept]), pa.array(items[kept])], ["place", "item"])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("node", "class", "outside", "n")), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pairs)],
                ["node", "class", "outside", "n", "items"])


def shared_elements(sets: DataFrame) -> DataFrame:
    """A row (node, class, outside, n, place, item) for each element of ``sets`` that can join two of them.

    Those are the elements that two sets or more have, one of them ``outside``. Most elements are in one set only,
    such as those around a changed word. Elements are told apart by some bits of their hash, so a few others stay.
    """
    total = sets.agg(F.sum(F.size("items"))).first()[0] or 0
    bits = min(MOST_BITS, max(BLOCK_BITS, 1 << (ELEMENT_BITS * total - 1).bit_length()))
    met = np.zeros((bits // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    held = sets.select("outside", "items").mapInArrow(lambda b: _held(b, bits), "block long, held array<int>")
    for row in held.groupBy("block").applyInArrow(_met, "block long, met binary").collect():
        met[row.block] = np.frombuffer(row.met, np.uint8)
    met = met.ravel()
    meeting = sets.mapInArrow(
        lambda b: _meeting(b, met), "node long, class long, outside boolean, n long, items array<struct<place: long, item: long>>")
    return meeting.select("node", "class", "outside", "n", F.inline("items"))


def _sharing_rare_elements(members: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Pairs (node, pivot) of ``members`` (node, class, outside) that may be similar: all similar ones are among them.

    Pairs are of different classes, with a node that is ``outside``. Two sets of n and m elements and similarity s
    share s / (1 + s) * (n + m) elements or more, so each lacks only a few of the other's. They meet by the first
    element that they share in an order of all elements, which has as few before it in either set. The order puts
    elements last that many sets of a sample have. It decides how many pairs are compared, not which are found.
    """
    sets = members.join(items, "node").select("node", "class", "outside", "items")
    usual = _usual_elements(sets)
    rare = materialize(sets.mapInArrow(
        lambda b: _rarest(b, usual, similarity), "node long, class long, outside boolean, n long, items array<long>"), "near-sets")
    each = materialize(shared_elements(rare), "near-elements")
    shared = F.ceil((F.col("a.n") + F.col("b.n")) * (similarity / (1 + similarity)) - 1e-6)
    return each.where("outside").alias("a").join(each.alias("b"), "item").where("a.class != b.class").where(
        (F.col("a.place") <= F.col("a.n") - shared) & (F.col("b.place") <= F.col("b.n") - shared)).select(
        F.col("a.node").alias("node"), F.col("b.node").alias("pivot"))


def similar_links(groups: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (node, pivot) whose chains join all similar members of each group (key, node).

    ``items`` has the elements of each node. Small groups are compared pair by pair, the members of large ones with
    a few pivots. That leaves most members of a large class joined. Those outside the main class of their group are
    compared with pivots among themselves, and in the end with all members that share rare elements with them.
    """
    sizes = groups.groupBy("key").agg(F.count("*").alias("n"))
    sized = materialize(groups.join(sizes, "key"), "near-groups")
    small, large = sized.where(F.col("n") <= SMALL_GROUP).select("key", "node"), sized.where(F.col("n") > SMALL_GROUP)
    pairs = small.join(small.select("key", F.col("node").alias("pivot")), "key").where("node < pivot").unionByName(
        large.select("key", "node").join(_central_members(large, PIVOTS), "key")).select("node", "pivot")
    links = _links(pairs, items, similarity)
    if large.isEmpty():
        return links
    for last in (False, True):
        classes = connected_components(links, "node", "pivot").withColumnRenamed("node_id", "node")
        placed = materialize(large.join(classes, "node", "left").select("key", "node", "n", F.coalesce("component", "node").alias("class")), "near-groups")
        main = placed.groupBy("key", "class").agg(F.count("*").alias("n")).groupBy("key").agg(F.max_by("class", "n").alias("main"))
        outside = placed.join(main, "key").where("class != main").select("key", "node", "n")
        if last:
            members = placed.join(main, "key").groupBy("node", "class").agg(F.max(F.col("class") != F.col("main")).alias("outside"))
            pairs = _sharing_rare_elements(members, items, similarity)
        else:
            pairs = outside.select("key", "node").join(_central_members(outside, PIVOTS), "key").select("node", "pivot")
        links = links.unionByName(_links(pairs, items, similarity))
    return links


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates of every row of ``docs`` (doc_id, text).

    Returns doc_id and class_id, the smallest doc_id among the documents that chains of links join to it. A link
    is a weighted Jaccard similarity of ``similarity`` or more on runs of five words. Texts with the same words
    are one class from the start and compared once.

    Null and empty texts are alone in their class. Rows with equal doc_id count as one document. A row without a
    doc_id gets the class of its text, null if no other document has that text. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = materialize(texts.mapInArrow(_sign, "doc_id long, content long, content2 long, bands array<long>"), "near-signatures")
    same = signed.groupBy("content", "content2").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")).where("node IS NOT NULL")
    same = materialize(same, "near-texts")
    members = same.select("node", F.explode("bands").alias("key")).distinct()
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    groups = materialize(members.join(shared, "key"), "near-groups")
    wanted = groups.select("node").distinct()
    items = materialize(
        texts.withColumnRenamed("doc_id", "node").join(wanted, "node").mapInArrow(_elements, "node long, items array<long>"), "near-items")
    links = materialize(similar_links(groups, items, similarity), "near-links")
    classes = connected_components(links, "node", "pivot").select(F.col("node_id").alias("node"), "component")
    labelled = same.join(classes, "node", "left").select(
        "content", "content2", F.coalesce("component", "node").alias("class_id"))
    found = signed.select("doc_id", "content", "content2").join(labelled, ["content", "content2"], "left").groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"))
    return texts.select(F.col("doc_id")).join(
        found.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The row of ``docs`` with the smallest doc_id of each class, all columns; rows without a doc_id stay."""
    classes = near_duplicate_classes(docs.where("doc_id IS NOT NULL"), similarity)
    kept = classes.where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))
