"""Benchmark passages in documents against a brute-force search for every window."""

import random
import re

import pytest

from opsflow.llm import contamination
from opsflow.llm.contamination import drop_benchmark_documents, find_benchmark_passages

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    return WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, width=10):
    windows = {}
    for item, text in items:
        found = split(text)
        for i in range(max(1, len(found) - width + 1) if found else 0):
            windows.setdefault(tuple(found[i:i + width]), set()).add(item)
    rows = []
    for doc, text in docs:
        found, hit, ids = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(found) - n + 1):
                if tuple(found[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids |= {str(x) for x in windows[tuple(found[i:i + n])] if x is not None}
        rows.append((doc, len(found), len(hit), tuple(sorted(ids))))
    return sorted(rows, key=repr)


def made_up_tables():
    """Texts of few different words, so that windows repeat, overlap and almost match."""
    rng = random.Random(5)
    names = ["ab", "Öl", "été", "x1", "C", "d-e", "f"]

    def text(n):
        return "".join(rng.choice(names) + rng.choice([" ", ", ", "\n", "\t-"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 3, 4, 9, 10, 12, 25]))) for i in range(3, 25)]
    items += [(1, None), (2, " .,"), (None, "no id but ten words all the same so they count"), (3, text(11))]
    docs = [(i, text(rng.randrange(0, 40))) for i in range(60)]
    docs += [(100 + i, text(7) + item[1].upper() + text(5)) for i, item in enumerate(items) if item[1]]
    docs += [(200, None), (201, ""), (202, "Öl"), (203, items[0][1] * 300), (None, text(30)), docs[0], (0, text(20))]
    return docs, items


@pytest.mark.parametrize("part_rows", [200_000, 40])
def test_equals_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(contamination, "PART_ROWS", part_rows)
    docs, items = made_up_tables()
    table = spark.createDataFrame([(d, t, 9, "x") for d, t in docs], "doc_id long, text string, n_hit int, words string")
    found = find_benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r.items)) for r in found), key=repr) == brute_force(docs, items)
    for row in found:
        assert sum(s.end - s.start for s in row.spans) == row.n_hit
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_passages(docs, items).collect()] == [(1, 3, 0, [], [])]
    assert find_benchmark_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_contaminated_documents_are_dropped(spark):
    passage = "a passage of the benchmark that is exactly eleven words long here"
    docs = spark.createDataFrame([(1, f"before {passage} after", "a"), (2, "something else", "b"), (None, passage, "c")],
                                 "doc_id long, text string, hit_id string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert [tuple(r) for r in drop_benchmark_documents(docs, items).collect()] == [(2, "something else", "b")]
