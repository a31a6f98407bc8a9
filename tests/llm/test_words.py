"""Splitting texts into words inside Arrow batches, and the cache of encoded words."""

import re

import numpy as np
import pyarrow as pa

from opsflow.llm.words import TokenCache, byte_slices, split_words, sums

TEXTS = ["a b  a", None, "", " \t\n", "é x\x0by", "one\ntwo one", "x" * 5000]


def test_words_equal_the_pattern():
    bounds, codes, words = split_words(pa.array(TEXTS))
    words = words.to_pylist()
    found = [[words[c] for c in codes[a:b]] for a, b in zip(bounds, bounds[1:])]
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    assert sums(np.ones(len(codes)), bounds).tolist() == [len(f) for f in found]


def test_slices_keep_all_rows():
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS)], ["text"])
    parts = list(byte_slices(batch, "text", 8))
    assert len(parts) > 2
    assert [t for p in parts for t in p.column("text").to_pylist()] == TEXTS


def test_cache_starts_anew_at_its_limit():
    cache = TokenCache(lambda words: [[ord(c) for c in w] for w in words], limit=3)
    for words in (["ab", "c"], ["c", ""], ["d", "e", "fg"]):
        ids, counts = cache.spread(cache.look_up(pa.array(words)))
        assert ids.tolist() == [ord(c) for w in words for c in w]
        assert counts.tolist() == [len(w) for w in words]
