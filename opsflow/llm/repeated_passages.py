"""Removal of passages that repeat earlier text of the corpus, byte for byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier. Each such string has an anchor,
the piece of ``ANCHOR`` bytes in it with the smallest hash. Equal strings have equal anchors, so only strings
whose anchor occurs twice in the corpus are looked at, next to those with the same anchor.

They are compared on a Burrows-Wheeler transform of the text around the anchors. All its suffixes start as one
interval. Breadth first, every interval is extended backwards by each character before it, which splits the
intervals by common prefixes of one character more each time. The expansion stops at ``LENGTH``: suffixes still in
one interval then share that many bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.near_duplicates import mix
from opsflow.llm.words import byte_slices
from opsflow.session import materialize

LENGTH, ANCHOR = 100, 32
#: Bytes around anchors that are compared at once, unless a single anchor has more.
COMPARED = 1 << 20
#: A place packs a hash of the text, the first start and the number of starts, so that it sorts by them.
TIE_BITS, START_BITS, COUNT_BITS = 20, 32, 8
_CODEC = pa.Codec("zstd", compression_level=3)


def anchored_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of starts of ``LENGTH``-byte strings with the same anchor: text, first start in it, number, hash."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashed = mix(np.arange(256, dtype=np.uint64))[data]
    factor, width = 0x9E3779B97F4A7C15, 1
    while width < ANCHOR:
        hashed = hashed[:-width] * np.uint64(factor) + hashed[width:]
        factor, width = factor * factor % 2**64, 2 * width
    hashed = mix(hashed)
    # The smallest hash, and of equal ones the first place, among the anchors of each string.
    least = (hashed >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashed), dtype=np.uint64)
    width = 1
    while 2 * width <= LENGTH - ANCHOR + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = LENGTH - ANCHOR + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])[:n]
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:n]
    inside = np.arange(n) + LENGTH <= bounds[1:][text]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    first, count = first[inside[first]], count[inside[first]]
    return text[first], first - bounds[text[first]], count, (hashed[anchor[first]] >> np.uint64(16)).view(np.int64)


def equal_strings(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A number for the string of ``length`` bytes at each place of ``data``, equal for equal strings.

    Strings that reach over the end are cut there.
    """
    n = len(data)
    rank, width = np.zeros(n, np.uint64), 8
    for k in range(min(width, n)):
        rank[:n - k] |= data[k:].astype(np.uint64) << np.uint64(56 - 8 * k)
    rank = np.unique(rank, return_inverse=True)[1] + 1
    while width < length:  # order of all suffixes by their first bytes, twice as many each time
        packed = rank * (n + 1)
        packed[:-width] += rank[width:]
        rank, width = np.unique(packed, return_inverse=True)[1] + 1, 2 * width
    suffixes = np.argsort(rank)
    place = np.empty(n + 1, np.int64)
    place[suffixes] = np.arange(n)
    place[n] = n
    # Reading the transform backwards, the suffix at place i follows the character before it: where the suffixes
    # after the first characters of two neighbours stand tells whether an extension keeps them together.
    following = place[suffixes + 1]
    split = np.ones(n + 1, bool)
    split[1:n] = data[suffixes[1:]] != data[suffixes[:-1]]
    ordered = rank[suffixes]  # neighbours that sorting left equal share more than enough
    open_ = np.flatnonzero(~split[:n] & np.concatenate([[False], ordered[1:] != ordered[:-1]]))
    for _ in range(length - 1):
        interval = np.cumsum(split)
        apart = interval[following[open_]] != interval[following[open_ - 1]]
        if not apart.any():
            break
        split[open_[apart]] = True
        open_ = open_[~apart]
    found = np.empty(n, np.int64)
    found[suffixes] = np.cumsum(split[:n])
    return found


def _packed(tie: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    return tie << START_BITS + COUNT_BITS | start << COUNT_BITS | count


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, one after the other, and where each begins."""
    values = texts.to_pylist()
    bounds = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int64)
    return np.frombuffer(b"".join(values), np.uint8), bounds


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchored runs of each text; ``seen`` is a hash of the text and the place, equal in whole copies only."""
    for batch in batches:
        for part in byte_slices(batch, "text", 4 << 20):
            text, start, count, anchor = anchored_runs(*_buffer(part.column("text")))
            doc, tie, hashed = (part.column(c).to_numpy() for c in ("doc", "tie", "hash"))
            place = _packed(tie[text], start, count)
            seen = mix(hashed.view(np.uint64)[text] ^ mix(place.view(np.uint64))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(doc[text]), pa.array(place), pa.array(seen)], ["anchor", "doc", "place", "seen"])


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        squeezed = pa.array([_CODEC.compress(t, asbytes=True) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc", "tie")), pa.array(map(len, texts), pa.int64()), squeezed],
                                         ["doc", "tie", "size", "text"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of all strings of each run, with a hash of it."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = _CODEC.decompress(batch.column("text")[i].as_py(), batch.column("size")[i].as_py(), asbytes=True)
            runs = batch.column("runs")[i].values
            anchors, places = runs.field("anchor"), runs.field("place")
            packed = places.to_numpy()
            start, count = packed >> COUNT_BITS & (1 << START_BITS) - 1, packed & (1 << COUNT_BITS) - 1
            strings = [text[a:b] for a, b in zip(start.tolist(), (start + count + LENGTH - 1).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [anchors, pa.array(np.full(len(packed), batch.column("doc")[i].as_py())), places, pa.array(strings, pa.binary())],
                ["anchor", "doc", "place", "text"])


def later_starts(rows: list[tuple[int, int, bytes]]) -> list[tuple[int, int]]:
    """Runs (doc, place) of starts at which a string begins that also starts earlier, among ``rows`` (doc, place, text)."""
    data, bounds = _buffer(pa.array([r[2] for r in rows], pa.binary()))
    size = np.diff(bounds) - LENGTH + 1
    row = np.repeat(np.arange(len(rows)), size)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    number = equal_strings(data)[bounds[:-1][row] + offset]
    doc, place = (np.array([r[i] for r in rows], np.int64) for i in (0, 1))
    start = (place[row] >> COUNT_BITS) + offset  # with the hash of the text above it
    order = np.lexsort((start, doc[row], number))
    later = np.zeros(len(row), bool)
    later[order[1:]] = number[order[1:]] == number[order[:-1]]
    edge = np.flatnonzero(np.diff(np.concatenate([[0], later.astype(np.int8), [0]])) | np.concatenate([[0], (np.diff(row) != 0) & later[1:] & later[:-1], [0]]))
    found = []
    for first, end in zip(edge, edge[1:]):
        if later[first]:
            found.append((int(doc[row[first]]), int(start[first]) << COUNT_BITS | int(end - first)))
    return found


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Later starts among rows sorted by anchor, text, doc and place.

    Of equal texts only the first is kept for comparison, so copies pass through without being gathered.
    """
    schema = pa.schema([("doc", pa.int64()), ("place", pa.int64())])
    anchor = text = None
    held: list[tuple[int, int, bytes]] = []
    group: list[tuple[int, int, bytes]] = []
    size = 0
    for batch in batches:
        out = []
        for a, d, p, t in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc", "place", "text")), strict=True):
            if a != anchor:
                if len(group) > 1:
                    held += group
                    size += sum(len(r[2]) for r in group)
                    if size > COMPARED:
                        out += later_starts(held)
                        held, size = [], 0
                anchor, group, text = a, [], None
            if t == text:
                out.append((d, p))
            else:
                group.append((d, p, t))
                text = t
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in (0, 1)], schema=schema)
    held += group if len(group) > 1 else []
    if held:
        out = later_starts(held)
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in (0, 1)], schema=schema)


def cut(text: bytes, places: list[int]) -> tuple[bytes, int]:
    """The text without the bytes of the strings at ``places``, and how many runs of bytes that were."""
    kept, at, spans = [], 0, 0
    end = -1
    for place in sorted(places, key=lambda p: p >> COUNT_BITS & (1 << START_BITS) - 1):
        start, count = place >> COUNT_BITS & (1 << START_BITS) - 1, place & (1 << COUNT_BITS) - 1
        if start > end:
            kept.append(text[at:start])
            spans += 1
        end = max(end, start + count + LENGTH - 1)
        at = end
    return b"".join([*kept, text[at:]]), spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_pylist()
        texts = [_CODEC.decompress(t, n, asbytes=True) for t, n in zip(batch.column("text").to_pylist(), sizes, strict=True)]
        found = [(b"", 1) if copy and len(t) >= LENGTH else cut(t, p or []) for t, p, copy in zip(
            texts, batch.column("places").to_pylist(), batch.column("copy").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array([n for _, n in found], pa.int64()), pa.array([k for k, _ in found], pa.binary())],
            ["doc", "n_bytes", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the passages that start earlier in the corpus too.

    Returns doc_id, n_bytes (of the text in UTF-8), n_removed, n_spans (runs of removed bytes) and kept, the other
    bytes. Texts are in order of doc_id, null first, equal ids in order of a hash of the text; they are judged as
    they were given, and passages never reach over two of them. Rows equal in doc_id and text are one text.
    Null and empty texts have no bytes. Other columns are ignored.
    """
    smallest = -(2**63)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(smallest)).alias("doc"),
                        F.pmod(F.xxhash64(text), F.lit(1 << TIE_BITS)).alias("tie"), text.cast("binary").alias("text"))
    # Whole copies of an earlier text go without being compared, and don't make their anchors shared ones: the
    # places of an anchor are the same in all copies.
    hashes = texts.select("doc", "tie", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    originals = hashes.groupBy("a", "b").agg(F.min("doc").alias("first"))
    copies = materialize(hashes.join(originals, ["a", "b"]).where("doc != first").select("doc", "tie").distinct(), "text-copies")
    runs = texts.withColumn("hash", F.xxhash64("text")).mapInArrow(_runs, "anchor long, doc long, place long, seen long")
    shared = runs.groupBy("anchor").agg(F.min("seen").alias("low"), F.max("seen").alias("high")).where("low != high").select("anchor")
    tie = F.shiftright("place", START_BITS + COUNT_BITS).alias("tie")
    by_text = runs.join(shared, "anchor").groupBy("doc", tie).agg(F.collect_set(F.struct("anchor", "place")).alias("runs")).join(
        copies, ["doc", "tie"], "left_anti")
    # Both joins need the texts dealt by document; with the same conditions, Spark deals them once.
    squeezed = texts.mapInArrow(_squeeze, "doc long, tie long, size long, text binary").where("doc IS NOT NULL AND tie IS NOT NULL")
    slices = squeezed.join(by_text, ["doc", "tie"]).dropDuplicates(["doc", "tie"]).select("doc", "size", "text", "runs").mapInArrow(
        _slices, "anchor long, doc long, place long, text binary")
    later = slices.repartition("anchor").sortWithinPartitions("anchor", "text", "doc", "place").mapInArrow(_later, "doc long, place long")
    places = later.groupBy("doc", tie).agg(F.collect_list("place").alias("places"))
    left = (squeezed.join(places, ["doc", "tie"], "left").join(copies.withColumn("copy", F.lit(True)), ["doc", "tie"], "left")
            .select("doc", "size", "text", "places", "copy").mapInArrow(_cut, "doc long, n_bytes long, n_spans long, kept binary"))
    return left.select(F.when(F.col("doc") != smallest, F.col("doc")).alias("doc_id"), "n_bytes",
                       (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), "n_spans", "kept")
