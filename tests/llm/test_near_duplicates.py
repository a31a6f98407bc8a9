"""Near-duplicate classes against all pairs compared in plain Python."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from opsflow.llm import near_duplicates
from opsflow.llm.near_duplicates import COORDINATES, keep_one_of_each, near_duplicate_classes, rarest_elements, shared_elements, signatures


def weighted_set(text: str | None) -> Counter:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a: Counter, b: Counter) -> float:
    return (a & b).total() / max((a | b).total(), 1)


def classes(texts: dict[int, str | None]) -> dict[int, int]:
    sets, found = {i: weighted_set(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if similarity(sets[a], sets[b]) >= 0.8:
            low, high = sorted((found[a], found[b]))
            found = {i: low if c == high else c for i, c in found.items()}
    return found


def corpus(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " ", "one", "one", "two words", "two  words", "a b c d e", "a b c d e", "same " * 30, "same " * 34, "same " * 90]
    for _ in range(12):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(30, 300))]
        for _ in range(rng.choice([1, 2, 8])):  # a chain of changes
            texts.append(" ".join(words))
            for _ in range(max(1, len(words) // 70)):
                words[rng.randrange(len(words))] = "changed"
    return dict(enumerate(texts))


def test_classes_equal_all_pairs(spark):
    texts = corpus(2)
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, class_id int")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(table).collect()} == classes(texts)


def test_large_groups(spark, monkeypatch):
    """Groups count as large from three members, so all passes have work."""
    monkeypatch.setattr(near_duplicates, "SMALL_GROUP", 2)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 1)
    texts = corpus(5)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(table).collect()} == classes(texts)


def test_similar_sets_share_one_of_their_rarest_elements():
    rng = np.random.default_rng(4)
    usual = np.arange(40, 60)
    for size in [1, 2, 4, 5, 9, 40, 41] * 20:
        one = rng.choice(60, size, replace=False)
        other = np.unique(np.concatenate([one[rng.random(size) < 0.9], rng.integers(0, 60, size // 10)]))
        starts, rare = rarest_elements(np.array([0, len(one), len(one) + len(other)]), np.concatenate([one, other]), usual, 0.8)
        if len(np.intersect1d(one, other)) >= 0.8 * len(np.union1d(one, other)):
            assert np.intersect1d(rare[:starts[1]], rare[starts[1]:]).size
        assert starts[1] <= size // 5 + 1


def test_only_elements_that_can_join_sets_become_rows(spark):
    """Whatever the number of sets, elements of one set alone, or of sets in the main class alone, give no rows."""
    rng = np.random.default_rng(6)
    own = rng.integers(-2**63, 2**63, (400, 50))
    own[:200, 7] = 11  # in the main class only
    own[[3, 250], [4, 9]] = 12
    own[[260, 270], [0, 49]] = -13
    rows = [(i, max(i, 199), i >= 200, 250, items) for i, items in enumerate(own.tolist())]
    sets = spark.createDataFrame(rows, "node long, class long, outside boolean, n long, items array<long>").repartition(3)
    found = {(r.node, r.place, r.item) for r in shared_elements(sets).collect()}
    assert found >= {(3, 4, 12), (250, 9, 12), (260, 0, -13), (270, 49, -13)}
    assert all(own[node, place] == item for node, place, item in found)
    assert len(found) < own.size // 20
    assert shared_elements(sets.where("node < 0")).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 2**63, 900).astype(np.uint64)
    sets = [items[:600], items[150:750], items[:600], items[:2]]
    signed = signatures(np.concatenate([[0], np.cumsum([len(s) for s in sets])]), np.concatenate(sets))
    assert signed.shape == (4, COORDINATES) and (signed != 0).all()
    assert (signed[0] == signed[2]).all()
    assert abs((signed[0] == signed[1]).mean() - 450 / 750) < 0.15


def test_one_of_each_class_stays(spark):
    rows = [(5, "x " * 20, "b"), (3, "x " * 20, "a"), (3, "x " * 20, "a"), (8, "other text of six words here", None), (None, "no id", "c"), (9, None, "d")]
    table = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = keep_one_of_each(table)
    assert kept.columns == table.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["3", "8", "9", "None"]


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
