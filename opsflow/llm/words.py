"""Vectorised word handling inside Spark's Arrow batches.

A word is a run of characters other than the space and the control characters tab to carriage return.
Texts are split once per batch; each distinct word is then hashed or tokenised once, and numpy spreads the
outcome over all places where the word stands.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes (or numbers, if of lists), one row at least.

    Bounds the memory of a step when many long texts arrive together.
    """
    if not batch.num_rows:
        return
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = np.cumsum(pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(sizes):
        before = sizes[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(first, after - first)
        first = after


def plain_spaces(texts: pa.Array) -> pa.Array:
    """The texts with nulls as empty texts and every tab, line end and form feed as a space."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if texts.offset:
        texts = pa.concat_arrays([texts, pa.array([], pa.string())])
    _, offsets, data = texts.buffers()
    if data is None or not data.size:
        return texts
    raw = np.frombuffer(data, np.uint8)
    spaced = np.where((raw >= 9) & (raw <= 13), np.uint8(32), raw)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, pa.py_buffer(spaced)])


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of all texts as codes into an array of distinct words, and where each text's words begin.

    Returns (bounds, codes, words): text ``i`` holds ``words[codes[bounds[i]:bounds[i + 1]]]``.
    """
    lists = pc.split_pattern(plain_spaces(texts), " ")
    parts = lists.flatten()
    kept = pc.binary_length(parts).to_numpy(zero_copy_only=False) > 0
    bounds = np.concatenate([[0], np.cumsum(kept)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    coded = parts.filter(pa.array(kept)).dictionary_encode()
    return bounds, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring bounds."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def owners(bounds: np.ndarray) -> np.ndarray:
    """For every value, the index of the text that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


class TokenCache:
    """Token ids of words, each word encoded once per Python worker.

    ``encode`` takes a list of words and gives a list of id lists. The cache starts anew once it holds
    ``limit`` words, so its memory is bounded whatever the corpus holds.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 500_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Places of distinct ``words`` in the cache, for ``spread``."""
        if len(self.words) + len(words) > self.limit:
            self._clear()
        places = pc.index_in(words, value_set=self.words)
        new = words.filter(pc.is_null(places))
        places = pc.fill_null(places, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        if len(new):
            encoded = self.encode(new.to_pylist())
            places[places < 0] = len(self.words) + np.arange(len(new))
            lengths = np.fromiter(map(len, encoded), np.int64, len(new))
            flat = np.fromiter(itertools.chain.from_iterable(encoded), np.int32, int(lengths.sum()))
            self.words = pa.concat_arrays([self.words, new])
            self.ids = np.concatenate([self.ids, flat])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        return places

    def spread(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words at ``places``, one after another, and how many each word has."""
        starts = self.starts[places]
        counts = self.starts[places + 1] - starts
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(starts - (ends - counts), counts) + np.arange(total)], counts
