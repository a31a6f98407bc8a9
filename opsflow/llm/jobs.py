"""Corpus jobs: each applies one operator to a whole table, ``job(spark, root) -> DataFrame``.

``root`` is the folder of the tables (``documents.parquet``, ``pages.parquet``, ...). Tokenizer files are read
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.llm import byte_bpe, chat_format, contamination, host_trust, line_repeats, mixing, near_duplicates, quality, repeated_passages, token_blocks, vector_search
from opsflow.session import materialize, run_dir
from opsflow.sources.tables import read_table

#: Id written after each document.
END_OF_DOCUMENT = 2

URL_RULES = (
    host_trust.UrlRule("net", "/", "block"),
    host_trust.UrlRule("example.net", "/en/", "allow"),
    host_trust.UrlRule("example.com", "/de/", "block"),
    host_trust.UrlRule("org", "/fr/", "allow"),
)


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents, write their ids in compressed blocks, read them back and describe each document.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of its ids as little-endian
    unsigned 32-bit numbers).
    """
    path = f"{run_dir(spark, 'token-blocks')}/tokens"
    token_blocks.write_tokens(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT, path)
    return token_blocks.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents by byte-level BPE and decode them again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256 (of the bytes).
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return byte_bpe.decode(byte_bpe.encode(docs, ranks).drop("text"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    return host_trust.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of the sources, weighing 1, 2, 3 in turn, takes from each document."""
    return mixing.mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge_quality(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def classify_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document, named after its smallest doc_id."""
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents"))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus: doc_id, n_lines, n_dropped, text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_repeats.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that start earlier in the corpus too.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256 (of the remaining bytes).
    """
    return repeated_passages.remove_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return vector_search.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in ten-word windows of benchmark items, and in which items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids joined by commas) and contaminated.
    """
    found = contamination.find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


CONVERSATION_DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                        "formatted_chars long")


def _digest(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    decoder = chat_format.load_tokenizer(tokenizer)
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    current, totals, hashes, rows = None, None, None, []

    def finished() -> dict:
        return {"conv_id": current, "n_turns": totals[0], "turns_sha256": hashes[0].hexdigest(), "loss_chars": totals[1],
                "loss_sha256": hashes[1].hexdigest(), "formatted_chars": totals[2]}

    for batch in batches:
        for row in batch.to_pylist():
            if totals is None or row["part"] == 0:
                rows += [finished()] if totals else []
                current, totals, hashes = row["conv_id"], [0, 0, 0], (hashlib.sha256(), hashlib.sha256())
            for role, text in chat_format.parse(row["text"]):
                hashes[0].update(f"{role}\n{text}\n".encode())
                totals[0] += 1
            for learned, tokens in groupby(zip(row["loss"], row["ids"], strict=True), key=lambda pair: pair[0]):
                if learned:
                    text = chat_format.unescape(decoder.decode([i for _, i in tokens], skip_special_tokens=False))
                    hashes[1].update(text.encode())
                    totals[1] += len(text)
            totals[2] += len(row["text"])
        yield pa.RecordBatch.from_pylist(rows, schema)
        rows = []
    if totals:
        yield pa.RecordBatch.from_pylist([finished()], schema)


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Format the conversations of ``turns``, write them, read them back and describe each.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end for each turn), loss_chars and
    loss_sha256 (of the text that the masked tokens decode to, unescaped) and formatted_chars.
    """
    written = materialize(chat_format.format_conversations(turns, tokenizer), "conversations")
    ordered = written.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(lambda batches: _digest(batches, tokenizer), CONVERSATION_DIGESTS)
