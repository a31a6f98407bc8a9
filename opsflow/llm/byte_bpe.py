"""Byte-level BPE over whole texts: encoding in overlapping chunks, and decoding.

A long text is cut into chunks that overlap a little. Each chunk is split into pre-tokens and encoded on its
own, so one document spreads over many tasks. The pre-tokens of a chunk may start wrongly, in the middle of a
word, but after a few of them their boundaries agree with those of the chunk before; there the two are joined.
Where they don't agree within the overlap (a word longer than a chunk), the splitting goes on from the last
sure boundary until they do, so the ids equal those of the text encoded at once.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.words import byte_slices

#: Pre-tokens: English contractions, words, numbers and other signs, each with a space before it, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and how many more it shares with the next one.
CHUNK, OVERLAP = 32_768, 512
#: Bytes of text that a task holds as Python objects at a time.
SLICE = 2 << 20
#: A pre-token that ends closer than this to the end of a chunk might have been longer.
_LOOK_AHEAD = 3


@functools.lru_cache(maxsize=4)
def load_encoding(ranks: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file: lines of a base64 token and its rank."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


@functools.lru_cache(maxsize=1 << 15)
def _piece_ids(ranks: str, pattern: str, piece: str) -> tuple[int, ...]:
    return tuple(load_encoding(ranks, pattern).encode_ordinary(piece))


def split_chunk(text: str, start: int, last: bool, ranks: str, pattern: str = PATTERN) -> dict:
    """Pre-token boundaries of one chunk that begins ``start`` characters into its document, with their ids.

    ``bounds[i]`` is where pre-token ``i`` starts, and the last one is where the last sure pre-token ends;
    ``firsts[i]`` counts the ids before it.
    """
    bounds, firsts, ids = [start], [0], []
    for match in regex.finditer(pattern, text):
        if not last and match.end() + _LOOK_AHEAD > len(text):
            break
        ids.extend(_piece_ids(ranks, pattern, match.group()))
        bounds.append(start + match.end())
        firsts.append(len(ids))
    return {"bounds": bounds, "firsts": firsts, "ids": ids}


def stitch(parts: list[dict], ranks: str, pattern: str = PATTERN, chunk: int = CHUNK) -> list[int]:
    """Ids of a whole document from its chunks in order: dicts with text, bounds, firsts and ids."""
    ids: list[int] = []
    at, whole = 0, None
    for part in parts:
        places = {place: i for i, place in enumerate(part["bounds"])}
        while at not in places and at < part["bounds"][-1]:
            whole = "".join(p["text"][:chunk] for p in parts) if whole is None else whole
            match = regex.compile(pattern).match(whole, at)
            ids.extend(_piece_ids(ranks, pattern, match.group()))
            at = match.end()
        if at in places:
            ids.extend(part["ids"][part["firsts"][places[at]]:])
            at = part["bounds"][-1]
    return ids


def _encode(batches: Iterator[pa.RecordBatch], ranks: str, pattern: str) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(ranks, pattern)
    for batch in batches:
        for part in byte_slices(batch, "text", SLICE):
            ids = [encoding.encode_ordinary(text) for text in pc.fill_null(part.column("text"), "").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(ids, pa.list_(pa.int32()))], ["row", "ids"])


def _cut(batches: Iterator[pa.RecordBatch], chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    """One row for each chunk of each text; only the first carries the document's other columns."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = batch.column("text")[i].as_py()
            starts = range(0, len(text), chunk)
            rows = pa.concat_arrays([batch.column("row").slice(i, 1), pa.nulls(len(starts) - 1, batch.column("row").type)])
            yield pa.RecordBatch.from_arrays([
                rows, pa.array([batch.column("document")[i].as_py()] * len(starts)), pa.array(starts, pa.int64()),
                pa.array([text[s:s + chunk + overlap] for s in starts]),
                pa.array([s + chunk >= len(text) for s in starts])], ["row", "document", "start", "text", "last"])


def _encode_chunks(batches: Iterator[pa.RecordBatch], ranks: str, pattern: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in byte_slices(batch, "text", SLICE // 4):
            found = [split_chunk(text, start, last, ranks, pattern) for text, start, last in zip(
                *(part.column(c).to_pylist() for c in ("text", "start", "last")), strict=True)]
            columns = [pa.array([f["bounds"] for f in found], pa.list_(pa.int64())),
                       *(pa.array([f[c] for f in found], pa.list_(pa.int32())) for c in ("firsts", "ids"))]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("row", "document", "start", "text")), *columns],
                ["row", "document", "start", "text", "bounds", "firsts", "ids"])


def _stitch(batches: Iterator[pa.RecordBatch], ranks: str, pattern: str, chunk: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids = stitch(batch.column("parts")[i].as_py(), ranks, pattern, chunk)
            yield pa.RecordBatch.from_arrays([batch.column("row").slice(i, 1), pa.array([ids], pa.list_(pa.int32()))], ["row", "ids"])


def encode(docs: DataFrame, ranks: str, pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with a column ``ids`` (array of int): the token ids of the whole text of each row.

    ``ranks`` is the path of a rank file. Texts of up to ``chunk`` characters are encoded where they are read,
    longer ones in chunks spread over the cluster. Null and empty texts have no ids; strings of special tokens
    are ordinary text; repeated rows stay; a column ``ids`` of ``docs`` is replaced.
    """
    names = [c for c in docs.columns if c != "ids"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col("text").cast("string"))
    kind = rows.schema["row"].dataType.simpleString()
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = rows.where(~is_long).mapInArrow(lambda b: _encode(b, ranks, pattern), f"row {kind}, ids array<int>")
    cut = rows.where(is_long).withColumn("document", F.monotonically_increasing_id()).mapInArrow(
        lambda b: _cut(b, chunk, overlap), f"row {kind}, document long, start long, text string, last boolean")
    encoded = cut.repartition("document", "start").mapInArrow(
        lambda b: _encode_chunks(b, ranks, pattern),
        f"row {kind}, document long, start long, text string, bounds array<long>, firsts array<int>, ids array<int>")
    gathered = encoded.groupBy("document").agg(
        F.first("row", ignorenulls=True).alias("row"),
        F.sort_array(F.collect_list(F.struct("start", "text", "bounds", "firsts", "ids"))).alias("parts"))
    long = gathered.select("row", "parts").mapInArrow(
        lambda b: _stitch(b, ranks, pattern, chunk), f"row {kind}, ids array<int>")
    return short.unionByName(long).select("row.*", "ids")


def _decode(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(ranks)
    for batch in batches:
        for part in byte_slices(batch, "ids", SLICE // 4):
            texts = [encoding.decode_bytes(ids) for ids in pc.fill_null(part.column("ids"), []).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("ids"), pa.array(texts, pa.binary())], ["row", "ids", "decoded"])


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """``tokens`` with a column ``decoded`` (binary): the bytes of each row's ``ids``, one after another.

    Null ids give no bytes. An id that the rank file lacks is an error.
    """
    names = [c for c in tokens.columns if c not in ("ids", "decoded")]
    rows = tokens.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), "ids")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>, decoded binary"
    return rows.mapInArrow(lambda b: _decode(b, ranks), schema).select("row.*", "ids", "decoded")
