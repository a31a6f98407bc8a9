"""Byte-level BPE in overlapping chunks gives the ids of the whole text, and the bytes back."""

import os
import random

import pytest

from opsflow.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SIGNS = ["a", "Bc", " ", "  ", "\n", "\t", "'", "'re", "'s", "1", "22", ".", "!?", "é", "日本", "😀", " ", "́", "<|endoftext|>"]


def chunked(text: str, chunk: int, overlap: int) -> list[int]:
    parts = []
    for start in range(0, len(text), chunk):
        piece = text[start:start + chunk + overlap]
        parts.append({"text": piece} | byte_bpe.split_chunk(piece, start, start + chunk >= len(text), RANKS))
    return byte_bpe.stitch(parts, RANKS, chunk=chunk)


@pytest.mark.parametrize("seed", range(60))
def test_chunks_join_to_the_ids_of_the_whole(seed):
    rng = random.Random(seed)
    text = "".join(rng.choice(SIGNS[:rng.randint(2, len(SIGNS))]) for _ in range(rng.randint(1, 300)))
    expected = byte_bpe.load_encoding(RANKS).encode_ordinary(text)
    for chunk, overlap in ((5, 4), (16, 8), (50, 0)):
        assert chunked(text, chunk, overlap) == expected


def test_words_longer_than_chunks():
    for text in ("a" * 500, " " * 300 + "x", "x" + "\n" * 200, "ab " + "z" * 90 + " cd" * 40):
        assert chunked(text, 20, 5) == byte_bpe.load_encoding(RANKS).encode_ordinary(text)


def test_documents_round_trip(spark):
    encoding = byte_bpe.load_encoding(RANKS)
    long = "The words' of a long text, 12 times.\n\n  " * 200
    texts = [None, "", "short", long, long, "é日本" * 900, "x" * 5000]
    docs = spark.createDataFrame([(i // 2, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = byte_bpe.decode(byte_bpe.encode(docs, RANKS, chunk=1000, overlap=50), RANKS).collect()
    assert sorted((r.text or "", r.ids) for r in found) == sorted((t or "", encoding.encode_ordinary(t or "")) for t in texts)
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).count() == 0
