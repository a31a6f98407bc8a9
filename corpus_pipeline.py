"""From raw documents to training tokens in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame; ``root`` is the folder of the tables. All but the
last return the columns of ``documents``. Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.llm import byte_bpe, line_repeats, mixing, near_duplicates, quality
from opsflow.llm.jobs import tokenizer_file
from opsflow.session import materialize
from opsflow.sources.tables import read_table


def reject_junk(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, tokenizer_file("piece_bpe_32k.model"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that repeat an earlier line of the corpus."""
    left = line_repeats.drop_repeated_lines(docs).drop("n_lines", "n_dropped")
    return left.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn so that the sources have the target weights; a row for each time one is read."""
    return mixing.draw_mix(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text: doc_id, source, n_tokens and ids."""
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
