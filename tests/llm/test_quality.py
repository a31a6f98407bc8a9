"""Quality measures against plain Python, and the verdicts."""

import math
import os
import re
from collections import Counter

import sentencepiece

from opsflow.llm.quality import judge_quality, keep_good

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PROSE = ("The old harbour town wakes slowly while fishing boats return with their catch and gulls circle above. "
         "Children walk to school along the narrow street, past bakeries where fresh bread cools in open windows. "
         "By noon the market square fills with farmers, tourists and musicians who know every visitor's favourite tune.")
# Made-up junk: signs, repeated phrases and characters that the vocabulary lacks.
TEXTS = [PROSE, None, "", "one\none\n\n \n \none two", "buy now today " * 40, "% $ # | & " * 30, "\U00013000 \U00013001\U00013002 " * 30,
         "a b c a b c\n" * 3, "word", PROSE + "\n" + PROSE[:60]]


def expected(text: str, model: sentencepiece.SentencePieceProcessor) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    ids = [i for w in words for i in model.encode(w)]
    counts = Counter(ids).values()
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + k for i, w in enumerate(windows) if w in often for k in range(3)}),
        "chars_per_token": sum(map(len, words)) / max(len(ids), 1), "byte_share": sum(map(model.is_byte, ids)) / max(len(ids), 1),
        "token_entropy": -sum(c / len(ids) * math.log2(c / len(ids)) for c in counts)}


def test_measures_equal_plain_python(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, 7) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, n_words int")
    found = {r.doc_id: r.asDict() for r in judge_quality(docs, MODEL).collect()}
    for i, text in enumerate(TEXTS):
        for name, value in expected(text or "", model).items():
            assert math.isclose(found[i][name], value, abs_tol=1e-9), (i, name)
        n, repeated = found[i]["n_words"], found[i]["n_repeat_words"]
        assert found[i]["base_failed"] == (n < 50 or 100 * repeated > 50 * n)


def test_prose_stays_and_junk_goes(spark):
    docs = spark.createDataFrame([(i, t, "en", 7) for i, t in enumerate(TEXTS + [PROSE])], "doc_id long, text string, lang string, kept int")
    good = keep_good(docs, MODEL)
    assert good.columns == docs.columns
    assert sorted(r.doc_id for r in good.collect()) == [0, 9, 10]


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string"), MODEL).count() == 0
