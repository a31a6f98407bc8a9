"""Compressed token blocks: exact round trips, checkpoints, checksums and the order of documents."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer


from opsflow.llm.token_blocks import decode_block, encode_block, read_tokens, scale_frequencies, token_ids, write_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up to hold letters, signs and control strings that tokenizers treat in special ways.
TEXTS = ["", None, "It's DON'T I'M café CAFÉ café İx ǅ ΑΣ. a.b,c 12,5 1st!?", "<|endoftext|> <|ENDOFTEXT|>. A<|startoftext|>b",
         "x\ny\r\n\tz   q   r s", "日本語、テスト。 😀 a😀.", "word " * 3000, "ß-öø-ÿ naïve,x"]


@pytest.mark.parametrize("n", [0, 1, 2047, 2048, 2049, 600_000])
def test_block_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.01, n), 5000).astype(np.int32)
    frequencies = scale_frequencies(np.bincount(ids, minlength=5001))
    assert frequencies.sum() == 1 << 20 or n == 0
    if n:
        block = encode_block(ids, frequencies)
        assert (decode_block(block, frequencies) == ids).all()


def test_decoding_starts_at_a_checkpoint():
    ids = np.random.default_rng(1).integers(0, 900, 3 * 256 * 2048 + 77)
    frequencies = scale_frequencies(np.bincount(ids))
    block = encode_block(ids, frequencies)
    step = 256 * 2048
    assert (decode_block(block, frequencies, 2) == ids[2 * step:]).all()
    assert (decode_block(block, frequencies, 1, 2) == ids[step:2 * step]).all()


def test_frequencies_keep_rare_ids():
    scaled = scale_frequencies(np.array([10**12, 1, 0, *[1] * 40_000]))
    assert scaled.sum() == 1 << 20 and scaled[2] == 0 and (np.delete(scaled, 2) > 0).all()


def test_ids_equal_those_of_whole_texts():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids, counts = token_ids(pa.array(TEXTS), TOKENIZER, 2)
    ends = np.cumsum(counts)
    assert [ids[e - c:e].tolist() for e, c in zip(ends, counts)] == [
        tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS]


def test_signs_after_every_kind_of_letter():
    """Some letters end in a mark once normalised, which joins the sign after it."""
    letters = [chr(c) for c in range(0x80, 0x10000) if chr(c).isalnum()]
    texts = [f"a{letter}{sign} b" for letter in letters for sign in ".,!"]
    ids, _ = token_ids(pa.array(texts), TOKENIZER, 2)
    expected = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    assert ids.tolist() == [i for e in expected for i in [*e.ids, 2]]


def test_documents_come_back_in_order(spark, scratch_dir):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [(i * 7 % 50, TEXTS[i % len(TEXTS)], "x") for i in range(50)] + [(None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    write_tokens(docs, TOKENIZER, 2, f"{scratch_dir}/tokens")
    found = read_tokens(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    at = 0
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == at and row.n_tokens == len(ids) and ids[-1] == 2
        at += len(ids)
    expected = sorted(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in found) == expected


def test_a_damaged_block_is_noticed(spark, scratch_dir):
    write_tokens(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), TOKENIZER, 2, f"{scratch_dir}/tokens")
    wrong = spark.read.parquet(f"{scratch_dir}/tokens").withColumn("checksums", F.array(F.lit(zlib.crc32(b"other"))))
    wrong.write.parquet(f"{scratch_dir}/wrong")
    with pytest.raises(Exception, match="checksum"):
        read_tokens(spark, f"{scratch_dir}/wrong").collect()


def test_empty_table(spark, scratch_dir):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, 2, f"{scratch_dir}/tokens")
    assert read_tokens(spark, f"{scratch_dir}/tokens").count() == 0
