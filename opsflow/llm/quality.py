"""Quality rules: how well a public tokenizer's vocabulary fits a text.

Junk, broken encodings and machine output split into many short pieces, into pieces for single bytes, or
into few different pieces over and over. Ordinary prose of a language stays within a band. The measures are

* ``chars_per_token``: characters of the words per token,
* ``byte_share``: share of the tokens that stand for a single byte, because the vocabulary lacks a character,
* ``token_entropy``: Shannon entropy of the text's tokens in bits.

A text outside the band of its language, or with too few or too repetitive words, is rejected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.llm.words import TokenCache, byte_slices, owners, split_words, sums

SYMBOLS = "[#*$%&|<>]"
MEASURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "chars_per_token": "double", "byte_share": "double", "token_entropy": "double",
}


@dataclass(frozen=True)
class Band:
    """Bounds within which a text's measures must lie.

    Short texts have not shown all their tokens yet: of ``n`` words, the entropy may fall short of
    ``min_token_entropy`` by ``12 / sqrt(n)`` bits.
    """

    min_chars_per_token: float = 1.4
    max_chars_per_token: float = 12.0
    max_byte_share: float = 0.2
    min_token_entropy: float = 6.7


#: Entropy floors a little below those of prose labelled as good; all else as in any language.
LANGUAGE_BANDS = {
    "de": Band(min_token_entropy=6.8),
    "en": Band(min_token_entropy=7.0),
    "es": Band(min_token_entropy=6.85),
    "fr": Band(min_token_entropy=6.7),
}


@dataclass(frozen=True)
class QualityRules:
    """Limits of the word counts, and a band for each language (``bands``) or for any other."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Mapping[str, Band] = field(default_factory=lambda: LANGUAGE_BANDS)
    other: Band = Band()


@functools.lru_cache(maxsize=4)
def _pieces(model: str) -> tuple[TokenCache, np.ndarray]:
    """The vocabulary's word cache, and whether each id stands for a byte."""
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    is_byte = np.array([processor.is_byte(i) for i in range(processor.vocab_size())])
    return TokenCache(lambda words: processor.encode(words, num_threads=1)), is_byte


def _repeated_words(codes: np.ndarray, bounds: np.ndarray, n_distinct: int) -> np.ndarray:
    """Words of each text that lie in a window of three words found twice or more in it."""
    owner = owners(bounds)
    inside = np.arange(len(codes)) + 2 < bounds[1:][owner]
    at = np.flatnonzero(inside)
    base = n_distinct + 1
    _, window = np.unique((codes[at] * base + codes[at + 1]) * base + codes[at + 2], return_inverse=True)
    key = owner[at] * (len(at) + 1) + window
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    start = at[count[which] > 1]
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[start + shift] = True
    return sums(covered, bounds)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    coded = lines.dictionary_encode()
    worded = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    key = owners(bounds) * (len(worded) + 1) + codes
    first = np.zeros(len(codes), bool)
    first[np.unique(key, return_index=True)[1]] = True
    return sums(~first & worded[codes], bounds)


def _entropy(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shannon entropy of each text's ids in bits; 0 for fewer than two ids."""
    lengths = np.diff(bounds)
    key = np.sort(owners(bounds) << 32 | ids)
    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(start, len(key)))
    spread = np.bincount((key[start] >> 32).astype(np.int64), count * np.log2(count), len(lengths))
    n = np.maximum(lengths, 1)
    return np.log2(n) - spread / n


def _measure(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    cache, is_byte = _pieces(model)
    for batch in batches:
        for part in byte_slices(batch, "text", 4 << 20):
            texts = pc.fill_null(part.column("text"), "")
            bounds, codes, words = split_words(texts)
            ids, counts = cache.spread(cache.look_up(words)[codes])
            token_bounds = np.concatenate([[0], np.cumsum(counts)])[bounds]
            n_tokens = np.maximum(np.diff(token_bounds), 1)
            chars = sums(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)[codes], bounds)
            found = {
                "n_words": np.diff(bounds),
                "word_chars": chars,
                "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64),
                "n_dup_lines": _repeated_lines(texts),
                "n_repeat_words": _repeated_words(codes, bounds, len(words)),
                "chars_per_token": chars / n_tokens,
                "byte_share": sums(is_byte[ids], token_bounds) / n_tokens,
                "token_entropy": _entropy(ids.astype(np.int64), token_bounds),
            }
            kept = [part.column(i) for i, name in enumerate(part.schema.names) if name != "text"]
            names = [name for name in part.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(v) for v in found.values())], [*names, *found])


def _band_column(rules: QualityRules, name: str) -> Column:
    """The bound ``name`` of the row's language."""
    column = F.lit(asdict(rules.other)[name])
    for code, band in rules.bands.items():
        column = F.when(F.col("lang") == code, F.lit(asdict(band)[name])).otherwise(column)
    return column


def _judged(docs: DataFrame, carried: list[str], model: str, rules: QualityRules) -> DataFrame:
    """Columns row (a struct of the carried columns), lang, the measures, base_failed and kept of every text."""
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), F.col("lang").cast("string"),
                        F.col("text").cast("string"))
    schema = ", ".join([f"row {texts.schema['row'].dataType.simpleString()}", "lang string",
                        *(f"{k} {v}" for k, v in MEASURES.items())])
    measured = texts.mapInArrow(lambda batches: _measure(batches, model), schema)
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    bound = functools.partial(_band_column, rules)
    fits = (F.col("chars_per_token").between(bound("min_chars_per_token"), bound("max_chars_per_token"))
            & (F.col("byte_share") <= bound("max_byte_share")) & (F.col("token_entropy") + 12 / F.sqrt("n_words") >= bound("min_token_entropy")))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & fits)


def judge_quality(docs: DataFrame, model: str, rules: QualityRules = QualityRules()) -> DataFrame:
    """Measures of every whole text of ``docs`` (doc_id, text, lang), and whether it is kept.

    Returns doc_id, the columns of ``MEASURES``, ``base_failed`` (too few words, or too many of them in repeated
    windows of three) and ``kept``. ``model`` is the path of a sentencepiece model with byte fallback.

    One row in, one row out, without a shuffle. Null and empty texts have no words and are rejected; a null or
    unknown language gets the band ``rules.other``; repeated rows are judged alike; other columns are ignored.
    """
    return _judged(docs, ["doc_id"], model, rules).select("row.doc_id", *MEASURES, "base_failed", "kept")


def keep_good(docs: DataFrame, model: str, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    return _judged(docs, docs.columns, model, rules).where("kept").select("row.*")
