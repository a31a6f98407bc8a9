"""Chat formatting: reversible text, and a loss mask that covers the assistant's texts exactly."""

import os

from opsflow.llm import chat_format
from opsflow.llm.chat_format import escape, format_conversations, load_tokenizer, parse, render, unescape

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up turns with control strings, edges of white space and empty texts.
TEXTS = ["<|endoftext|>", "<\\|endoftext|>", "a <", "| b", "  spaced  ", "\n\n", "", "é日本😀", "<|", "</s>[INST] ok [/INST]", "plain words"]


def test_escaping_is_reversible():
    for text in TEXTS + ["<\\\\|", "<<||", "\\<|\\"]:
        assert unescape(escape(text)) == text
        assert "<|" not in escape(text)
    turns = [("user" if i % 2 else "<|x|>", t) for i, t in enumerate(TEXTS)]
    assert parse(render(turns)[0]) == turns


def masked(row) -> list[str]:
    """Texts of the runs of learned tokens."""
    runs, run = [], []
    for token, learned in [*zip(row.ids, row.loss), (0, False)]:
        if learned:
            run.append(token)
        elif run:
            runs.append(unescape(load_tokenizer(TOKENIZER).decode(run, skip_special_tokens=False)))
            run = []
    return runs


def test_mask_covers_assistant_texts(spark, monkeypatch):
    rows = [(1, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(TEXTS * 2)]
    rows += [(2, 0, None, None, "x"), (2, 1, "assistant", "same", "x"), (2, 1, "assistant", "same", "x"), (None, 0, "assistant", "alone", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string").repartition(7)
    found = {r.conv_id: r for r in format_conversations(turns, TOKENIZER).collect()}
    assert set(found) == {None, 1, 2}
    for conversation, row in found.items():
        mine = sorted((r for r in rows if r[0] == conversation), key=lambda r: r[1])
        assert parse(row.text) == [(r[2] or "", r[3] or "") for r in mine]
        assert masked(row) == [r[3] for r in mine if r[2] == "assistant" and r[3]]


def test_long_conversations_go_on_in_another_row():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"conv_id": [5] * 6, "role": ["user", "assistant"] * 3, "text": ["w " * 300_000] * 6})
    rows = [r for b in chat_format._format(iter([batch]), TOKENIZER) for r in b.to_pylist()]
    assert [r["part"] for r in rows] == [0, 1, 2]
    assert [t for r in rows for t in parse(r["text"])] == [("user", "w " * 300_000), ("assistant", "w " * 300_000)] * 3


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_conversations(turns, TOKENIZER).count() == 0
