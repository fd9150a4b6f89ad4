"""Stages of the corpus pipeline on rows with missing and repeated ids."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: (doc_id, text, lang, source, same, copies), the last two only to clash."""
    draw = random.Random(11)
    words = [f"w{k}" for k in range(900)]
    texts = [" ".join(draw.choices(words, k=150)) for _ in range(8)]
    near = texts[0].replace(texts[0].split()[70], "changed", 1)
    return [
        (1, texts[0], "en", "a", "x", 1), (2, texts[0] + " ", "en", "a", "x", 1), (3, near, "en", "b", "x", 1),
        (None, texts[1], "en", "a", "x", 1), (None, texts[2], None, None, "x", 1),
        (7, texts[3], "en", "b", "x", 1), (7, texts[4], "en", "b", None, None), (7, texts[4], "en", "b", None, None),
        (8, None, "en", "b", "x", 1), (9, "too short", "en", "b", "x", 1), (7, "too short", "en", "b", "x", 1),
    ]


def test_rows_are_judged_one_by_one(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, same string, copies int")
    good = corpus_pipeline.keep_good(spark, docs, "")
    assert sorted(map(str, good.collect())) == sorted(str(r) for r in docs.collect() if len(r["text"] or "") > 20)

    single = corpus_pipeline.drop_copies(spark, good, "")
    texts = [r["text"] for r in single.collect()]
    assert sorted(texts) == sorted({r[1] for r in rows[1:7]})  # the longer of two equal texts stays

    apart = corpus_pipeline.drop_near_copies(spark, single, "")
    left = [r["text"] for r in apart.collect()]
    assert len(left) == len(texts) - 1 and set(texts) - set(left) <= {rows[1][1], rows[2][1]}

    mixed = corpus_pipeline.mix_sources(spark, apart, "")
    assert mixed.columns == docs.columns
    assert {r["text"] for r in mixed.collect()} <= set(left) and mixed.count() > 0
