"""Chat formatting: conversations as one token sequence each, with a mask of the tokens to learn.

Every turn is written as ``mark role mark text``, and a last mark ends the conversation. The mark is the
tokenizer's special token ``<|endoftext|>``, which never merges with what stands beside it. The string of a
special token inside a role or text is escaped with a backslash after its ``<``, so it stays ordinary text and
can be restored.

The whole conversation is encoded once. The encoder says which characters each token covers; both these spans
and those of the assistant's texts are sorted, so a binary search finds the tokens of a text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MARK = "<|endoftext|>"
#: A conversation longer than this many characters goes on in another row.
PART_CHARS = 1_000_000
FORMATTED = "conv_id long, part int, text string, ids array<int>, loss array<boolean>"


def escape(text: str) -> str:
    """The text without any ``<|``: a backslash more follows each ``<`` before backslashes and a bar."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that was given to ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of some turns (role, text), and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = MARK + escape(role) + MARK, escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body]
        at += len(head) + len(body)
    return "".join(parts) + MARK, spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns that ``render`` wrote."""
    fields = [unescape(field) for field in text.split(MARK)[1:-1]]
    return list(zip(fields[::2], fields[1::2], strict=True))


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Whether each token, given by the characters it covers, lies in one of the sorted ``spans``."""
    starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
    mask = np.zeros(len(starts), bool)
    for first, end in spans:
        mask[np.searchsorted(ends, first, side="right"):np.searchsorted(starts, end, side="left")] = True
    return mask


def _format(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = load_tokenizer(tokenizer)

    def written(conversation: int | None, part: int, turns: list[tuple[str, str]]) -> dict:
        text, spans = render(turns)
        encoded = encoder.encode(text, add_special_tokens=False)
        return {"conv_id": conversation, "part": part, "text": text, "ids": encoded.ids, "loss": loss_mask(encoded.offsets, spans)}

    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
                        ("ids", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])
    current, part, turns, size, rows = None, 0, [], 0, []
    for batch in batches:
        for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if turns and (conversation != current or size > PART_CHARS):
                rows.append(written(current, part, turns))
                part, turns, size = (part + 1 if conversation == current else 0), [], 0
            current = conversation
            turns.append((role or "", text or ""))
            size += len(turns[-1][1])
        yield pa.RecordBatch.from_pylist(rows, schema)
        rows = []
    if turns:
        yield pa.RecordBatch.from_pylist([written(current, part, turns)], schema)


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Each conversation of ``turns`` (conv_id, turn, role, text) as text, token ids and loss mask.

    Returns conv_id, part, text, ids and loss. The turns of a conversation stand in order of ``turn``, equal
    ones in order of role and text. They pass through a task one after the other; a conversation of over
    ``PART_CHARS`` characters becomes several rows, cut between turns, so a very long one fits in memory.

    Null roles and texts are empty; an empty assistant text has no tokens under the mask; turns without a
    conv_id form one conversation; repeated rows are repeated turns; other columns are ignored. ``tokenizer`` is
    the path of a byte-level tokenizer that has the special token ``<|endoftext|>``.
    """
    ordered = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(lambda batches: _format(batches, tokenizer), FORMATTED)
