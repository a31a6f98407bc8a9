"""The corpus pipeline: what each stage keeps, and what becomes of odd rows."""

import random

import corpus_pipeline
from opsflow.llm import byte_bpe
from opsflow.llm.jobs import tokenizer_file

WORDS = """harbour master repairs wooden boats before winter careful gardener plants tulips beside crooked fence oldest
neighbour tells long stories about distant islands village baker dark bread with walnuts every young sailor writes letters
to friends abroad while rain falls on slate roofs and children measure puddles using enamel cups from their grandmother who
once travelled by train across snowy mountains carrying nothing but an umbrella three apples some music paper silver coins
because she wanted songs for evening markets where lamps glow until midnight when quiet streets smell of oranges coffee salt
wool candles fresh ink summer hay honey smoke cedar leather pepper copper linen ginger marble velvet thunder""".split()


def prose(seed: int) -> str:
    """Made-up sentences, different for each seed."""
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choice(WORDS) for _ in range(14)).capitalize() + "." for _ in range(12))


def test_stages(spark):
    texts = {i: prose(i) for i in range(1, 9)}
    rows = [(i, t, "en", "a" if i < 5 else None, len(t)) for i, t in texts.items()]
    rows += [(20, texts[1], "en", "b", 1), (21, None, None, None, None), (22, "", "en", "a", 0), (23, "spam " * 200, "en", "a", 1),
             (None, prose(40), "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").cache()
        kept.append({r.doc_id for r in docs.collect()})
        if stage is not corpus_pipeline.encode_texts:
            assert docs.columns == columns
    assert kept[0] == {*texts, 20, None}
    assert kept[1] == kept[0]
    assert kept[2] <= kept[1] and kept[2] >= {*texts, None}
    assert kept[4] == kept[3] and kept[3]
    encoding = byte_bpe.load_encoding(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for row in docs.where("doc_id = 1").collect():
        assert row.n_tokens == len(row.ids) and texts[1] == encoding.decode(row.ids)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
