"""Mixing: targets against repeated sharing, exact budgets, whole readings first, and weighted draws."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from opsflow.llm.mixing import draw_mix, mix_sources, share_budget


def shared(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the budget by weight, stop those above their limit, and share the rest again."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in over or open_:
            targets[i] = most * sizes[i] if over else unit * weights[i]
        left -= sum(most * sizes[i] for i in over)
        open_ = open_ - over if over else set()
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(0.6) * 10) if rng.random() < 0.9 else 0 for _ in range(12)]
    weights = [float(i % 3 + 1) for i in range(12)]
    sources = spark.createDataFrame([(i, s, w) for i, (s, w) in enumerate(zip(sizes, weights))], "source_rank int, source_size long, weight double")
    found = [r.target for r in share_budget(sources, 3).orderBy("source_rank").collect()]
    assert found == pytest.approx(shared(sizes, weights, 3))


def test_budgets_are_met_to_the_word(spark):
    rng = random.Random(5)
    rows = [(i, "w\t" * rng.randint(0, 80), rng.choice(["a", "a", "a", "B", "é", None])) for i in range(600)]
    rows += [(1000, None, "a"), (1001, "", "empty"), (7, "same text", "a"), (7, "same text", "a"), (None, "no id", "B")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    by_source = defaultdict(list)
    for row in found:
        by_source[row.source].append(row)
    texts = {(r[0], r[2]): len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    names = sorted((s for s in by_source if s is not None), key=lambda s: s.encode()) + [None]
    sizes = [sum(r.size for r in by_source[s]) for s in names]
    for source, size, target in zip(names, sizes, shared(sizes, [float(i % 3 + 1) for i in range(len(names))], 3)):
        mine = by_source[source]
        assert all(r.source_size == size and r.target == pytest.approx(target) for r in mine)
        assert sum(r.taken for r in mine) == round(target)
        assert all(r.size == texts[r.doc_id, source] and r.taken <= 3 * r.size for r in mine)
        assert len({r.taken // r.size for r in mine if r.size and r.taken % r.size == 0}) <= 2
    again = mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_better_documents_are_drawn_more_often(spark):
    texts = ["good words here now", "x y z w"]  # the second has words of one letter
    docs = spark.createDataFrame([(i, texts[i % 2], "s" if i % 4 < 2 else "t") for i in range(8000)], "doc_id long, text string, source string")
    taken = {r[0]: r[1] for r in mix_sources(docs).where("source = 's'").groupBy(F.col("doc_id") % 2).agg(F.sum("taken")).collect()}
    assert taken[0] > 1.3 * taken[1]


def test_drawn_texts_are_whole(spark):
    rng = random.Random(8)
    rows = [(i, f"{i}" + " word" * rng.randint(20, 400), "abc"[i % 3]) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    named = docs.selectExpr("*", "doc_id AS of", "'x' AS taken_of")  # names that the draw uses itself
    assert {(r.of, r.taken_of) for r in draw_mix(named).collect()} <= {(i, "x") for i in range(90)}
    drawn = draw_mix(docs).collect()
    assert {tuple(r) for r in drawn} <= set(rows)
    for source, target in {(r.source, r.target) for r in mix_sources(docs).collect()}:
        words = sum(len(r.text.split()) for r in drawn if r.source == source)
        assert abs(words - target) <= 401 / 2 + 1


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
