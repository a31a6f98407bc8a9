"""Repeated passages against every string of 100 bytes compared in plain Python."""

import random

import numpy as np
import pytest

from opsflow.llm import repeated_passages
from opsflow.llm.repeated_passages import equal_strings, remove_repeated_passages


def expected(rows: list[tuple]) -> list[tuple]:
    seen, found = set(), {}
    for doc, text in sorted({r[:2] for r in rows}, key=lambda r: -1 if r[0] is None else r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        found[doc, text] = (str(doc), len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return sorted(found[r[:2]] for r in rows)


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(2, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(10, 40))) for _ in range(6)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 350, "ab" * 200]
    for _ in range(40):
        parts = [rng.choice([rng.choice(passages)[rng.randint(0, 30):], word() * rng.randint(1, 5)]) for _ in range(rng.randint(1, 6))]
        texts.append("".join(parts))
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    return rows + [(100 + i, texts[i], 1) for i in (8, 9, 9, 10)] + [(100, texts[8], 1), (None, texts[11], 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_bytes_equal_plain_python(spark, seed):
    rows = corpus(seed)
    table = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(4)
    found = remove_repeated_passages(table).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == expected(rows)


def test_texts_that_begin_alike_are_told_apart(spark, monkeypatch):
    """Also where the short hash that a place carries is the same for both texts."""
    monkeypatch.setattr(repeated_passages, "TIE_BITS", 0)
    passage = "".join(random.Random(7).choices("abcdefgh ", k=150))
    table = spark.createDataFrame([(1, passage), (2, passage + "another end")], "doc_id long, text string")
    found = remove_repeated_passages(table).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == {1: passage.encode(), 2: b"another end"}


def test_equal_strings():
    rng = np.random.default_rng(1)
    for letters, length in ((2, 3), (2, 12), (1, 7), (200, 2)):
        data = rng.integers(0, letters, 400).astype(np.uint8)
        numbers, raw = equal_strings(data, length), data.tobytes()
        strings = [raw[i:i + length] for i in range(401 - length)]
        assert len(set(zip(strings, numbers))) == len(set(strings)) == len(set(numbers[:401 - length]))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
