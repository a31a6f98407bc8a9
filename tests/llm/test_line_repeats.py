"""Repeated lines against all pairs compared in plain Python."""

import random
from collections import Counter

from opsflow.llm.line_repeats import drop_repeated_lines, one_edit_pairs


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:]


def changed(rng: random.Random, line: str) -> str:
    i = rng.randrange(len(line))
    return line[:i] + rng.choice(["", "é", line[i] + "x"]) + line[i + 1:]


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    base = [" ".join(rng.choice(["alpha", "beta", "gamma", "delta", "é"]) for _ in range(rng.randint(1, 12))) for _ in range(25)]
    boilerplate = "all rights to this made-up page are reserved until further notice"
    rows = []
    for i in range(120):
        lines = [rng.choice(base) for _ in range(rng.randint(0, 5))]
        lines += [changed(rng, rng.choice(base)) for _ in range(2)]
        lines += [boilerplate.replace("page", rng.choice(["page", "site", "word"]) + str(rng.randint(0, 99)))] + ["", "short"]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), "x"))
    return [*rows, (200, None, "x"), (201, "", "x"), (202, "\n\n", None), (3, "same id, another text of some length", "x"),
            (5, rows[5][1], "x"), (None, "no id, but a line of some length", "x"), (203, "no id, but a line of some length", "x")]


def expected(rows: list[tuple]) -> list[tuple]:
    """Go through distinct documents in order, and compare each line with all before it."""
    earlier, texts = [], {}
    held = Counter(line for _, text in {r[:2] for r in rows if r[1] is not None} for line in set(text.split("\n")))
    for doc, text, _ in sorted({r[:2] + (0,) for r in rows if r[1] is not None}, key=lambda r: (-1 if r[0] is None else r[0], len(r[1]))):
        kept = []
        for line in text.split("\n"):
            if len(line) < 20:
                repeated = line.strip() and held[line] >= 10 and line in earlier
            else:
                repeated = any(line == e or one_edit(line, e) for e in earlier)
            if not repeated:
                kept.append(line)
            earlier.append(line)
        texts[doc, text] = "\n".join(kept)
    return sorted((str(r[0]), str(texts.get(r[:2]))) for r in rows)


def test_lines_equal_plain_python(spark):
    rows = corpus(1)
    table = spark.createDataFrame(rows, "doc_id long, text string, place string")
    found = drop_repeated_lines(table).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in found) == expected(rows)
    for row in found:
        assert row.n_lines - row.n_dropped >= (row.text is not None and row.n_lines > row.n_dropped)


def test_short_lines_of_many_documents(spark):
    rows = [(i, f"Share this.\n\nYes.\n{i}" if i < 9 else f"Share this.\n\n{i}\nShare this.") for i in range(12)]
    rows += [(20, "No.\n" * 30)]
    found = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: rows[0][1], **{i: f"\nYes.\n{i}" if i < 9 else f"\n{i}" for i in range(1, 12)}, 20: rows[-1][1]}


def test_clashing_names(spark):
    line = "a line that is long enough to count"
    docs = spark.createDataFrame([(1, line, "o", "p"), (2, line + "\nb", "o", "p")], "doc_id long, text string, of string, places string")
    assert sorted(map(tuple, drop_repeated_lines(docs).collect())) == [(1, line, "o", "p", 1, 0), (2, "b", "o", "p", 2, 1)]


def test_pairs_in_large_groups(spark):
    rng = random.Random(3)
    head, tail = "the same start of every line ", " and the same end"
    lines = sorted({head + "".join(rng.choice("ab") for _ in range(rng.randint(4, 7))) + tail for _ in range(150)})
    found = one_edit_pairs(spark.createDataFrame(list(enumerate(lines)), "node long, text string")).collect()
    assert {(r.one, r.other) for r in found} == {
        (i, j) for i, a in enumerate(lines) for j, b in enumerate(lines) if i < j and one_edit(a, b)}
    assert len(found) == len(set(found))


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
