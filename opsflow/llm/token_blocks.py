"""Token ids of a corpus in compressed blocks that can be decoded in parallel.

The ids of consecutive documents form blocks, and a few blocks form a row of a Parquet table, a chunk. A chunk
holds one frequency table that its blocks share. Each block is coded on its own by a range asymmetric numeral
system with many interleaved states: id ``i`` belongs to state ``i mod STATES``. Blocks have checkpoints, the
states and the place in the code after every ``CHECKPOINT`` steps, so decoding can start there, and a checksum of
their ids.

Layout of a block: number of ids, of steps between checkpoints, and of checkpoints (unsigned 32-bit); for each
checkpoint its place in the code (unsigned 32-bit) and the states (unsigned 64-bit); the code (unsigned 32-bit
words). All numbers are little-endian.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opsflow.llm.words import TokenCache, byte_slices

#: Interleaved states, steps between checkpoints, ids of a block, blocks of a chunk.
STATES, CHECKPOINT, BLOCK_IDS, CHUNK_BLOCKS = 2048, 256, 1 << 20, 4
#: Frequencies sum to 2 to this power; states stay from LOW to 2 to the power 53, where division by floats is exact.
SCALE_BITS, LOW = 20, np.uint64(1 << 21)
WORD_BITS = np.uint64(32)

CHUNKS = ("part int, chunk int, first_doc long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
          "frequencies binary, blocks array<binary>, checksums array<long>")


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to ``1 << SCALE_BITS``, at least 1 for each id that occurs."""
    total = 1 << SCALE_BITS
    scaled = np.where(counts > 0, np.maximum(1, counts * (total / max(int(counts.sum()), 1))), 0).astype(np.int64)
    spare = total - int(scaled.sum())
    by_size = np.argsort(-scaled, kind="stable")
    for i in by_size:
        if spare >= 0:
            break
        taken = min(-spare, int(scaled[i]) - max(1, int(scaled[i]) * 7 // 8))
        scaled[i] -= taken
        spare += taken
    scaled[by_size[0]] += spare
    return scaled


def encode_block(ids: np.ndarray, frequencies: np.ndarray) -> bytes:
    """Code of ``ids``, all of which have a frequency."""
    starts = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
    frequencies = frequencies.astype(np.uint64)
    rest, divisors = np.uint64(1 << SCALE_BITS) - frequencies, frequencies.astype(np.float64)
    limits = frequencies << np.uint64(53 - SCALE_BITS)
    steps = -(-len(ids) // STATES)
    states = np.full(STATES, LOW)
    words, places, saved = [], [], []
    written = 0
    for step in range(steps - 1, -1, -1):
        now = ids[step * STATES:(step + 1) * STATES]
        x = states[:len(now)]
        full = np.flatnonzero(x >= limits[now])
        out = x[full]
        words.append(out.astype(np.uint32))
        written += len(out)
        x[full] = out >> WORD_BITS
        x += starts[now] + (x / divisors[now]).astype(np.uint64) * rest[now]
        if step % CHECKPOINT == 0:
            places.append(written)
            saved.append(states.copy())
    head = np.array([len(ids), CHECKPOINT, len(places)], np.uint32)
    code = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    return b"".join([head.tobytes(), np.array([written - p for p in places[::-1]], np.uint32).tobytes(),
                     *(s.tobytes() for s in saved[::-1]), code.tobytes()])


def decode_block(block: bytes, frequencies: np.ndarray, checkpoint: int = 0, until: int | None = None) -> np.ndarray:
    """Ids of a block from ``checkpoint`` up to checkpoint ``until``, or to its end."""
    symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
    starts = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
    return _decode(block, symbols, starts, frequencies.astype(np.uint64), checkpoint, until)


def _decode(block: bytes, symbols: np.ndarray, starts: np.ndarray, frequencies: np.ndarray, checkpoint: int = 0,
            until: int | None = None) -> np.ndarray:
    n_ids, every, n_points = (int(n) for n in np.frombuffer(block, np.uint32, 3))
    if checkpoint >= n_points:
        return np.zeros(0, np.uint32)
    place = int(np.frombuffer(block, np.uint32, n_points, 12)[checkpoint])
    body = 12 + 4 * n_points
    states = np.frombuffer(block, np.uint64, STATES, body + 8 * STATES * checkpoint).copy()
    code = np.frombuffer(block, np.uint32, offset=body + 8 * STATES * n_points)
    first = checkpoint * every * STATES
    end = n_ids if until is None else min(n_ids, until * every * STATES)
    ids = np.empty(max(0, end - first), np.uint32)
    mask, scale = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
    for at in range(0, len(ids), STATES):
        x = states[:min(STATES, n_ids - first - at)]
        slot = x & mask
        now = symbols[slot]
        ids[at:at + len(x)] = now
        x[:] = frequencies[now] * (x >> scale) + slot - starts[now]
        short = np.flatnonzero(x < LOW)
        x[short] = x[short] << WORD_BITS | code[place:place + len(short)]
        place += len(short)
    return ids


def pack_table(frequencies: np.ndarray) -> bytes:
    return zlib.compress(frequencies.astype(np.uint32).tobytes(), 6)


def unpack_table(table: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(table), np.uint32).astype(np.int64)


#: Words whose ids don't depend on any rule but the merges: letters in lower case that no normal form changes.
_PLAIN = regex.compile("[a-zß-öø-ÿ]+")


@functools.lru_cache(maxsize=4)
def _word_ids(path: str) -> TokenCache:
    """Ids of words by a tokenizer that drops white space and lower-cases."""
    tokenizer = Tokenizer.from_file(path)
    end = json.loads(tokenizer.to_str())["model"]["end_of_word_suffix"] or ""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    model = tokenizer.model

    def encode(words: list[str]) -> list[list[int]]:
        found: list = [None] * len(words)
        for i, word in enumerate(words):
            if _PLAIN.fullmatch(word):
                found[i] = [t.id for t in model.tokenize(word.encode().decode("latin-1").translate(signs))]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, encoded in zip(rest, tokenizer.encode_batch([words[i] for i in rest], add_special_tokens=False), strict=True):
            found[i] = encoded.ids
        return found

    return TokenCache(encode)


def token_ids(texts: pa.Array, tokenizer: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end_id``, and how many each text has.

    For a tokenizer whose pieces never cross white space and that ignores case: every distinct word is encoded
    once. Sentence signs after a plain letter or digit are pieces of their own and are cut off first, which leaves
    fewer distinct words. Other letters may end in a mark that joins the sign. Texts that may hold a special token keep their case.
    """
    texts = pc.fill_null(texts, "")
    lowered = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    spaced = pc.replace_substring_regex(lowered, r"([a-z0-9])([,.;:!?\n])", r"\1 \2")
    lists = pc.split_pattern(pc.replace_substring(spaced, "\n", " "), " ")
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = lists.flatten().dictionary_encode()
    cache = _word_ids(tokenizer)
    ids, counts = cache.spread(cache.look_up(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)])
    ends = np.concatenate([[0], np.cumsum(counts)])[bounds[1:]]
    return np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1


def _chunk(part: int, number: int, docs: list, lengths: list, ids: np.ndarray) -> dict:
    frequencies = scale_frequencies(np.bincount(ids))
    blocks = [ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    return {"part": part, "chunk": number, "first_doc": docs[0], "n_ids": len(ids), "doc_ids": docs, "doc_lengths": lengths,
            "frequencies": pack_table(frequencies), "blocks": [encode_block(b, frequencies) for b in blocks],
            "checksums": [zlib.crc32(b.astype("<u4").tobytes()) for b in blocks]}


def _write(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("first_doc", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                        ("frequencies", pa.binary()), ("blocks", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64()))])
    part, number, docs, lengths, held, size = 0, 0, [], [], [], 0
    for batch in batches:
        for rows in byte_slices(batch, "text"):
            part = rows.column("part")[0].as_py()
            ids, counts = token_ids(rows.column("text"), tokenizer, end_id)
            docs += rows.column("doc_id").to_pylist()
            lengths += counts.tolist()
            held.append(ids)
            size += len(ids)
            if size >= CHUNK_BLOCKS * BLOCK_IDS:
                yield pa.RecordBatch.from_pylist([_chunk(part, number, docs, lengths, np.concatenate(held))], schema)
                number, docs, lengths, held, size = number + 1, [], [], [], 0
    if docs:
        yield pa.RecordBatch.from_pylist([_chunk(part, number, docs, lengths, np.concatenate(held))], schema)


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write the ids of every whole text of ``docs`` (doc_id, text), each ended by ``end_id``, in order of doc_id.

    ``tokenizer`` is the path of a tokenizer file as ``token_ids`` takes it. ``path`` must not exist yet; Spark
    commits the files when all tasks are done, so a lost executor leaves no half-written ones.

    Null and empty texts have the end id alone. Rows without a doc_id come first; rows with equal doc_id stand
    together, in order of their text's hash. Other columns are ignored. An empty table gives an empty one.
    """
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text", F.spark_partition_id().alias("part")))
    ordered.mapInArrow(lambda batches: _write(batches, tokenizer, end_id), CHUNKS).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            frequencies = unpack_table(row["frequencies"].as_py())
            symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
            starts = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
            ids = []
            for block, checksum in zip(row["blocks"].as_py(), row["checksums"].as_py(), strict=True):
                ids.append(_decode(block, symbols, starts, frequencies.astype(np.uint64)))
                if zlib.crc32(ids[-1].astype("<u4").tobytes()) != checksum:
                    raise ValueError(f"chunk {row['part']}/{row['chunk']}: a block does not match its checksum")
            flat = np.concatenate(ids).astype("<u4")
            lengths = row["doc_lengths"].values.to_numpy()
            ends = np.cumsum(lengths)
            data = pa.Array.from_buffers(pa.large_binary(), len(lengths), [
                None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int64)), pa.py_buffer(flat)]).cast(pa.binary())
            repeated = lambda name: pa.array(np.full(len(lengths), row[name].as_py(), np.int32))
            yield pa.RecordBatch.from_arrays(
                [repeated("part"), repeated("chunk"), row["doc_ids"].values, pa.array(ends - lengths), pa.array(lengths), data],
                ["part", "chunk", "doc_id", "before", "n_tokens", "ids"])


def read_tokens(spark, path: str) -> DataFrame:
    """Documents of a folder that ``write_tokens`` wrote: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it, ``ids`` is binary: unsigned 32-bit little-endian
    numbers. Chunks are decoded in parallel; a block that doesn't match its checksum is an error.
    """
    chunks = spark.read.schema(CHUNKS).parquet(path)
    order = Window.orderBy(F.col("first_doc").asc_nulls_first(), "part", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    begins = chunks.select("part", "chunk", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("begin"))
    docs = chunks.select("part", "chunk", "doc_ids", "doc_lengths", "frequencies", "blocks", "checksums").mapInArrow(
        _read, "part int, chunk int, doc_id long, before long, n_tokens long, ids binary")
    return docs.join(begins, ["part", "chunk"]).select(
        "doc_id", (F.col("begin") + F.col("before")).alias("start"), "n_tokens", "ids")
